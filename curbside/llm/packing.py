"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split only if it exceeds the sequence length. The packing plan is built from a histogram
of chunk lengths, so it covers the whole corpus and stays small regardless of corpus size. Each chunk
is then assigned to a slot by its rank among chunks of the same length.
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.bpe import ID_TYPE
from curbside.llm.tasks import materialize_and_clean_shuffle
from curbside.sources.tables import inline_table

SEQUENCE_TOKENS = 2048

_ID_BYTES = ID_TYPE.itemsize
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def split_into_chunks(
    documents: DataFrame, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append ``eos_id`` to each ``doc_id, token_ids`` row and split it into full-length chunks and a remainder.

    Returns ``doc_id, start, length, doc_tokens, token_ids``. Null or empty token ids produce one chunk
    containing only ``eos_id``. Each row is split independently, regardless of its ``doc_id``.
    """
    with_eos = documents.select(
        "doc_id",
        F.concat(F.coalesce("token_ids", F.lit(b"")), _token_id_literal(eos_id)).alias(
            "token_ids"
        ),
    )
    num_tokens = (F.length("token_ids") / _ID_BYTES).cast("long")
    chunk_starts = with_eos.withColumn(
        "start", F.explode(F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity)))
    )
    first_byte = (F.col("start") * _ID_BYTES + 1).cast("int")
    return chunk_starts.select(
        "doc_id",
        "start",
        F.least(num_tokens - F.col("start"), F.lit(capacity)).alias("length"),
        num_tokens.alias("doc_tokens"),
        F.substring("token_ids", first_byte, capacity * _ID_BYTES).alias("token_ids"),
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Other columns are passed through, so drop unneeded ones first. Duplicate rows each get their own
    slot, and assignments are deterministic regardless of partitioning. Raises ``ValueError`` if a
    length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    materialized = materialize_and_clean_shuffle(
        chunks.selectExpr(
            "bigint(length) AS length", "xxhash64(*) AS hash", "struct(*) AS piece"
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: the sizes of both tables depend on the capacity, not on the number of chunks.
    slots = F.broadcast(
        inline_table(
            spark, _generate_slots(plan_sequences(counts, capacity)), _SLOTS_SCHEMA
        )
    )
    salt_count_rows = [(length, math.isqrt(count)) for length, count in counts.items()]
    salt_counts = F.broadcast(
        inline_table(spark, salt_count_rows, "length long, lanes long")
    )
    assigned = (
        _rank_chunks_per_length(materialized.join(salt_counts, "length"))
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.select(
        *(
            F.col("piece")[name].alias(name)
            for name in chunks.drop("sequence_id", "offset").columns
        ),
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, padded ``token_ids`` and ordered ``piece_lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.call_function(
        "rpad", token_ids, F.lit(capacity * _ID_BYTES), _token_id_literal(pad_id)
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack all chunks, given their ``counts`` per length. Yields each multiset of lengths and its number of sequences.

    Each sequence takes the longest remaining chunk, plus the chunks that bring it closest to ``capacity``.
    """
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        candidates = reversed(lengths[: bisect.bisect(lengths, capacity - longest)])
        pattern = solve_subset_sum(
            (
                (length, remaining[length] - (length == longest))
                for length in candidates
            ),
            capacity - longest,
        )
        pattern[longest] += 1
        num_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        yield pattern, num_sequences
        for length, per_sequence in pattern.items():
            remaining[length] -= per_sequence * num_sequences
            if not remaining[length]:
                lengths.remove(length)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Given ``(length, count)`` pairs, return the multiset of lengths with the largest sum up to ``capacity``.

    Bit n of ``sums`` is set if the lengths seen so far can add up to n. Backtracking uses as few
    of the later lengths as possible, so short chunks are conserved if the input is sorted longest first.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, sums))
        for _ in range(min(count, capacity // length)):
            sums |= sums << length & capacity_mask
        if sums >> capacity:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        while not prev_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _generate_slots(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield one row per length in each pattern, mapping a range of chunk ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def _rank_chunks_per_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0. Rows are salted into ``lanes`` buckets to avoid skew on common lengths."""
    salted = chunks.withColumn("lane", F.pmod("hash", "lanes"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("hash", "piece")
    )
    joined = salted.join(bucket_offsets.hint("shuffle_hash"), ["length", "lane"])
    return joined.withColumn("rank", F.col("earlier") + rank_in_bucket - 1)


def _token_id_literal(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(_ID_BYTES, "little"))
