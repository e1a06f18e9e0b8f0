"""Tests substring deduplication against a dictionary of all windows, and the index against brute-force search."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import arrays, queries
from curbside.llm.repeats import find_repeated_spans, remove_repeats
from curbside.llm.run_index import RunLengthIndex, StringBatch
from tests.comparing import assert_same_rows
from tests.llm import corpus

STRINGS = st.lists(
    st.text("ab\x00é", min_size=1, max_size=25).map(str.encode), min_size=1, max_size=3
)


def _make_strings(collections: list[list[bytes]]) -> StringBatch:
    collection_ids = np.repeat(np.arange(len(collections)), list(map(len, collections)))
    return StringBatch(
        *arrays.unpack_binary(pa.array(sum(collections, []))), collection_ids
    )


def _longest_match(pattern: bytes, texts: list[bytes]) -> int:
    return max(
        length
        for length in range(len(pattern) + 1)
        if any(pattern[:length] in text for text in texts)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(STRINGS, STRINGS), min_size=1, max_size=3), st.integers(1, 12)
)
def test_matching_statistics_return_longest_matches_within_collection(
    collections, max_length
):
    indexed_texts, query_texts = map(list, zip(*collections))
    expected = [
        _longest_match(pattern[pos : pos + max_length], texts)
        for texts, patterns in collections
        for pattern in patterns
        for pos in range(len(pattern))
    ]
    assert (
        RunLengthIndex(_make_strings(indexed_texts))
        .matching_statistics(_make_strings(query_texts), max_length)
        .tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    text = corpus.generate_text(random.Random(1), 300).encode()
    assert (
        RunLengthIndex(_make_strings([[text] * 50])).runs
        <= RunLengthIndex(_make_strings([[text]])).runs + 3
    )


def test_repeated_passages_match_reference(spark, data_dir):
    rows = corpus.stored(data_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(rows, corpus.repeated_spans(rows, 50)):
        deduped = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize(
    "width, slice_bytes", [(50, 1 << 20), (50, 1000), (13, 4000), (1, 20_000)]
)
def test_spans_are_independent_of_slice_size(spark, width, slice_bytes):
    rng = random.Random(width)
    common = corpus.generate_text(rng, 15)
    base = corpus.generate_text(rng, 200)
    texts = [
        corpus.generate_text(rng, i % 4)
        + common[i // 2 :]
        + corpus.generate_text(rng, 9)
        for i in range(70)
    ]
    texts += [
        corpus.mutate_text(rng, base, rng.randint(0, 30)) for _ in range(25)
    ] + corpus.EDGE_CASE_TEXTS
    texts += ["".join(rng.choices("ab", weights=(9, 1), k=200)) for _ in range(10)]
    rng.shuffle(texts)
    duplicate = corpus.generate_text(rng, 30)
    rows = [
        *enumerate(texts),
        (None, base),
        (500, duplicate),
        (500, duplicate),
        (500, duplicate + base),
        (-(2**63), common),
    ]

    span_rows = find_repeated_spans(
        corpus.make_documents_df(spark, rows, clashing=True), width, slice_bytes
    ).collect()
    actual = [
        (*row.document[:2], str(list(map(tuple, row.spans)))) for row in span_rows
    ]
    assert_same_rows(
        actual,
        [
            (*row, str(spans))
            for row, spans in zip(rows, corpus.repeated_spans(rows, width))
        ],
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_only_full_duplicates(spark):
    rng = random.Random(3)
    shared = "0123456789abcdefghij" * 3
    long_text = corpus.generate_text(rng, 100_000)
    rows = [
        (1, f"é{shared}é"),
        (2, f"<©{shared}è>"),
        (3, shared),
        (4, shared[:49]),
        (5, None),
        (6, ""),
        (7, long_text),
    ]
    documents_df = corpus.make_documents_df(
        spark, [*rows, (8, f"<{long_text}>")], clashing=True
    )
    result_df = remove_repeats(documents_df)
    assert result_df.columns == documents_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text"), [rows[0], (2, "<©è>"), *rows[3:], (8, "<>")]
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(corpus.make_documents_df(spark, [])).count() == 0
