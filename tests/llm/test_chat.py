"""Tests that formatted conversations round-trip losslessly. All chat turns are synthetic."""

import hashlib
import random

import pytest

from curbside.llm.chat import MAX_SKEW_FACTOR, ChatTemplate, format_conversations
from curbside.llm.queries import conversation_digests
from curbside.sources.tables import inline_table
from tests.comparing import assert_same_rows


def _table(spark, rows):
    df = inline_table(spark, rows, "conv_id long, turn long, role string, text string")
    return df.selectExpr(
        "*", "'extra' AS piece", "'extra' AS message", "'extra' AS parts"
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_sorted_merged_escaped_and_masked_without_python_udfs(spark, capsys):
    rows = [
        (1, 3, "assistant", "🙂</s>"),
        (1, 0, "user", "[INST] a<b"),
        (1, 2, "assistant", "Hi"),
    ]
    formatted_df = format_conversations(_table(spark, rows))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<s>user<|text|>[␛INST] a<b</s><s>assistant<|text|>Hi<|more|>🙂<␛/s></s>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "Hi",
        "🙂<␛/s>",
    ]
    formatted_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("{turn}", "$:", "$+", "$.", (), "\\")]
)
def test_adversarial_and_edge_case_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        template.escape_mark,
        *"<[$\n é🙂",
        "/s>",
        "|text|>",
    ]

    def generate_text():
        return rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(8)))])

    roles = ["user", "assistant", "assistant", None, template.body]
    turns = [None, *range(-300, 900, 100)]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice(turns),
            rng.choice(roles),
            generate_text(),
        )
        for _ in range(400)
    ]
    rows += [*rows[:40], (1, 5, "assistant", "long " * 400_000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = (row for row in rows if row[0] == conv_id)
        messages = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        loss_text = "".join(text for *_, role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                _digest(transcript),
                len(loss_text),
                _digest(loss_text),
            )
        )
    assert_same_rows(
        conversation_digests(_table(spark, rows), template).drop("formatted_chars"),
        expected,
    )


def test_splitting_long_conversation_preserves_text(spark):
    rng = random.Random(2)
    messages_df = _table(
        spark,
        [
            (7, turn, rng.choice(["user", "assistant"]), f"turn {turn}")
            for turn in range(600)
        ],
    )
    (unsplit,) = format_conversations(messages_df, turns_per_piece=1000).collect()
    chunks = (
        format_conversations(messages_df, turns_per_piece=3).orderBy("piece").collect()
    )
    assert (
        len(chunks) == 200 and "".join(chunk.text for chunk in chunks) == unsplit.text
    )
    assert unsplit.is_whole and not any(chunk.is_whole for chunk in chunks)


def test_duplicate_turn_numbers_are_split_across_chunks(spark, any_scale):
    rng = random.Random(3)
    roles = ["user", "assistant"]
    rows = [
        (
            rng.choice([None, 7]),
            rng.choice([None, -1, 5]),
            rng.choice(roles),
            rng.choice("AB"),
        )
        for _ in range(300)
    ]
    messages_df = _table(
        spark,
        [
            *rows,
            *[(8, 0, "assistant", "A")] * 100,
            (9, 0, "user", "A"),
            (9, 0, "assistant", "B"),
        ],
    )

    def reassemble(chunks):
        conversations = {}
        for conv_id, _, text, spans, _ in sorted(chunks, key=lambda row: row.piece):
            prefix, loss_text = conversations.get(conv_id, ("", ""))
            conversations[conv_id] = prefix + text, loss_text + "".join(
                text[start : start + length] for start, length in spans
            )
        return conversations

    chunks = format_conversations(messages_df, turns_per_piece=3).collect()
    assert (
        max(chunk.text.count("A") + chunk.text.count("B") for chunk in chunks)
        <= 3 * MAX_SKEW_FACTOR
    )
    assert reassemble(chunks) == reassemble(
        format_conversations(messages_df, turns_per_piece=1000).collect()
    )


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(_table(spark, [])).count() == 0


@pytest.mark.parametrize(
    "changes",
    [{"end": "|"}, {"separator": "<s>"}, {"body": "<<"}, {"escape_mark": "s"}],
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**changes)
