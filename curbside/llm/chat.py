"""Format chat messages as training texts with a loss mask, using only built-in Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import lookup_join
from curbside.operators.ordering import add_global_row_number
from curbside.sources.scratch import stage

TURNS_PER_CHUNK = 256

# Rows may share a turn number, so a chunk's row count is capped at this multiple of the turns per chunk.
MAX_SKEW_FACTOR = 4

_NULL_TURN_CHUNK_ID = 2**63 - 1
_MERGED_TURNS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, the role, ``body``, its messages joined by ``separator``, and ``end``.

    If a text contains one of these markers or a ``reserved`` string, ``escape_mark`` is inserted after that
    string's first character, so content cannot be parsed as a control string. The escape mark itself is doubled.
    """

    start: str = "<s>"
    body: str = "<|text|>"
    separator: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        leading_chars = {control[:1] for control in self.controls} | {self.escape_mark}
        if len(self.escape_mark) != 1 or any(
            len(text) < 2 or leading_chars & set(text[1:]) for text in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, and no opening or escaping one inside it"
            )
        if any(
            sum(other.startswith(control) for other in self.controls) > 1
            for control in self.controls
        ):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return self.start, self.body, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Break up the control strings in a text. All other text stays as it is."""
        strings = [*self.controls, self.escape_mark]
        leading_chars = "".join(re.escape(string[0]) for string in strings)
        first_char_pattern = (
            f"(?=[{leading_chars}])(?={'|'.join(map(re.escape, strings))})(?s:.)"
        )
        return F.regexp_replace(text, first_char_pattern, f"$0\\{self.escape_mark}")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape_mark)}(.)", "$1")

    def read_messages(self, formatted: Column) -> Column:
        """Parse a complete formatted conversation back into the original ``role`` and ``text`` of each message."""

        def parse_turn(turn):
            role = self.unescape(
                F.substr(
                    F.substring_index(turn, self.body, 1), F.lit(len(self.start) + 1)
                )
            )
            texts = F.split(
                F.substring_index(turn, self.body, -1), re.escape(self.separator)
            )
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return F.flatten(
            F.transform(
                F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
            )
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss mask spans."""
        texts = F.transform(
            spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
        )
        return self.unescape(F.array_join(texts, ""))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, piece, text, loss_spans, is_whole``.

    Consecutive messages with the same role are merged into one turn. ``loss_spans`` holds the zero-based
    ``start`` and the ``length``, in code points, of every message from ``loss_roles``, excluding markers.

    Most conversations fit in one chunk, flagged ``is_whole``. Long ones are split across tasks in chunks
    of ``turns_per_piece`` turn numbers; concatenating the chunks in ``piece`` order gives the same text
    regardless of chunk boundaries. This also holds when many rows have the same or a null turn number.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    """
    message_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    df = _assign_chunks(
        messages_df.select("conv_id", F.col("turn").cast("long"), *message_cols),
        turns_per_piece,
    )
    chunks_df = (
        df.select("conv_id", "piece", F.struct("turn", "role", "text").alias("message"))
        .unionByName(_get_chunk_boundaries(df), allowMissingColumns=True)
        .groupBy("conv_id", "piece")
        .agg(
            F.sort_array(F.collect_list("message")).alias("messages"),
            *(
                (F.count_if(flag) > 0).alias(flag)
                for flag in ("is_cut", "resumes_turn", "leaves_turn_open")
            ),
        )
    )
    rendered_df = chunks_df.withColumn("turns", _merged(F.col("messages"))).withColumn(
        "parts", _render_messages(template)
    )
    texts = F.transform(
        "parts", lambda part: F.concat(part["before"], part["text"], part["after"])
    )
    return rendered_df.select(
        "conv_id",
        "piece",
        F.array_join(texts, "").alias("text"),
        _compute_loss_spans(F.col("parts"), loss_roles).alias("loss_spans"),
        (~F.col("is_cut")).alias("is_whole"),
    )


def _assign_chunks(df: DataFrame, turns_per_piece: int) -> DataFrame:
    """Add the chunk id column ``piece``. Conversations with an oversized chunk are first renumbered by a distributed sort."""
    chunk_id = F.coalesce(
        F.call_function("div", F.col("turn"), F.lit(turns_per_piece)),
        F.lit(_NULL_TURN_CHUNK_ID),
    )
    chunk_sizes_df = df.groupBy("conv_id", chunk_id).count()
    skewed_ids_df = chunk_sizes_df.filter(
        F.col("count") > MAX_SKEW_FACTOR * turns_per_piece
    ).select("conv_id")
    if not skewed_ids_df.isEmpty():
        skewed_ids_df = stage(skewed_ids_df.distinct())
        skewed_df = lookup_join(df, skewed_ids_df, ["conv_id"], "left_semi").withColumn(
            "unnumbered", F.isnull("turn")
        )
        ranked_df = add_global_row_number(
            skewed_df, ["conv_id", "unnumbered", "turn", "role", "text"]
        )
        renumbered_df = ranked_df.withColumn("turn", F.col("position")).select(
            *df.columns
        )
        df = lookup_join(df, skewed_ids_df, ["conv_id"], "left_anti").unionByName(
            renumbered_df
        )
    return df.withColumn("piece", chunk_id)


def _get_chunk_boundaries(df: DataFrame) -> DataFrame:
    """Flag whether each chunk of a split conversation starts or ends inside a merged turn, without reading ``text``."""
    sort_key = F.struct("turn", "role")
    boundary_roles_df = df.groupBy("conv_id", "piece").agg(
        F.min(sort_key)["role"].alias("first"), F.max(sort_key)["role"].alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy("piece")
    return boundary_roles_df.select(
        "conv_id",
        "piece",
        F.coalesce(F.lag("last").over(window), F.lead("first").over(window))
        .isNotNull()
        .alias("is_cut"),
        (F.lag("last").over(window) == F.col("first")).alias("resumes_turn"),
        (F.lead("first").over(window) == F.col("last")).alias("leaves_turn_open"),
    ).filter("is_cut")


def _merged(messages: Column) -> Column:
    """Merge sorted messages into turns, each holding a role and the texts of its consecutive messages."""

    def add_message(turns, message):
        last_turn = F.try_element_at(turns, F.lit(-1))
        merged_turn = last_turn.withField(
            "texts", F.array_append(last_turn["texts"], message["text"])
        )
        new_turn = F.struct(
            message["role"].alias("role"), F.array(message["text"]).alias("texts")
        )
        updated_turns = F.array_append(
            F.slice(turns, 1, F.size(turns) - 1), merged_turn
        )
        return F.when(last_turn["role"] == message["role"], updated_turns).otherwise(
            F.array_append(turns, new_turn)
        )

    return F.aggregate(messages, F.array().cast(_MERGED_TURNS_TYPE), add_message)


def _render_messages(template: ChatTemplate) -> Column:
    """Render each message in a chunk's ``turns`` as its role, escaped text and surrounding markers."""

    def render_turn(turn, turn_index):
        has_header = (turn_index > 0) | ~F.col("resumes_turn")
        has_end = (turn_index < F.size("turns") - 1) | ~F.col("leaves_turn_open")
        header = F.concat(
            F.lit(template.start), template.escape(turn["role"]), F.lit(template.body)
        )
        return F.transform(
            turn["texts"],
            lambda text, index: F.struct(
                turn["role"].alias("role"),
                F.when(has_header & (index == 0), header)
                .otherwise(template.separator)
                .alias("before"),
                template.escape(text).alias("text"),
                F.when(has_end & (index == F.size(turn["texts"]) - 1), template.end)
                .otherwise("")
                .alias("after"),
            ),
        )

    return F.flatten(F.transform("turns", render_turn))


def _compute_loss_spans(parts: Column, loss_roles: Sequence[str]) -> Column:
    def accumulate_spans(acc, part):
        start = acc["chars"] + F.length(part["before"])
        length = F.length(part["text"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(part["role"].isin(*loss_roles), updated_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + length + F.length(part["after"])).alias("chars"),
            spans.alias("spans"),
        )

    initial_value = F.struct(
        F.lit(0).alias("chars"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(parts, initial_value, accumulate_spans, lambda acc: acc["spans"])
