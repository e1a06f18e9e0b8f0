"""Tests that packing places every token exactly once and fills each sequence optimally from the available chunks."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbside.llm import packing, queries
from curbside.llm.bpe import ID_TYPE, tokenizer_path
from curbside.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.llm import corpus

LENGTH_COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


def padding_share(chunks, capacity: int = packing.SEQUENCE_TOKENS) -> float:
    """Assert that sequence IDs and chunk offsets are contiguous, and return the padding fraction."""
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return 1 - token_counts.total() / (capacity * len(token_counts))


@settings(max_examples=200, deadline=None)
@given(LENGTH_COUNTS, st.integers(0, 60))
def test_subset_sum_matches_brute_force(length_counts, capacity):
    sums = (
        int(np.dot(list(length_counts), counts))
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    selected = packing.solve_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(max_examples=100, deadline=None)
@given(LENGTH_COUNTS, st.sampled_from([1, 10**12]))
def test_plan_covers_all_chunks_with_bounded_pattern_count(length_counts, factor):
    counts = {length: count * factor for length, count in length_counts.items()}
    planned_counts = Counter()
    plan = list(packing.plan_sequences(counts, 30))
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 30
        planned_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert planned_counts == counts and len(plan) <= 30


def test_packed_documents_match_reference(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in corpus.stored(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], ID_TYPE
        )
        chunks = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        ]
    packed_chunks = queries.packed_documents(spark, data_dir).collect()
    assert_same_rows([chunk[:5] for chunk in packed_chunks], expected)
    assert padding_share(packed_chunks) < 0.005


def test_assembles_edge_case_documents_with_skewed_lengths(spark):
    rng = random.Random(1)
    arrays = [
        np.array(rng.choices(range(2, 99), k=rng.randrange(70)), ID_TYPE).tobytes()
        for _ in range(200)
    ]
    rows = [
        *enumerate([*arrays, None, b"", bytes(4 * 31), bytes(4 * 32), bytes(4 * 5000)]),
        *[(None, bytes(36))] * 150,
    ]
    documents_df = inline_table(
        spark, rows, "doc_id long, token_ids binary"
    ).selectExpr("*", "'extra' AS start")
    chunks_df = packing.split_into_chunks(documents_df, 1, 32).selectExpr(
        "*", "0 AS rank", "0 AS piece", "'old' AS offset"
    )
    assigned_df = packing.assign_chunks_to_sequences(chunks_df, 32)
    assert_same_rows(
        packing.assign_chunks_to_sequences(chunks_df.repartition(5), 32), assigned_df
    )
    assert padding_share(assigned_df.collect(), 32) < 0.03

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(assigned_df, 7, 32).collect()
    }
    for _, ids, lengths in sequences.values():
        assert ids[4 * sum(lengths) :] == b"\7\0\0\0" * (32 - sum(lengths))
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            sequences[chunk.sequence_id].token_ids[4 * chunk.offset :][
                : 4 * chunk.length
            ],
        )
        for chunk in assigned_df.collect()
    ]
    rows_with_eos = [(doc_id, (ids or b"") + b"\1\0\0\0") for doc_id, ids in rows]
    expected = [
        (doc_id, pos // 4, ids[pos : pos + 128])
        for doc_id, ids in rows_with_eos
        for pos in range(0, len(ids), 128)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("length", [None, 0, 33])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.assign_chunks_to_sequences(
            inline_table(spark, [(length,), (5,)], "length int"), 32
        )
