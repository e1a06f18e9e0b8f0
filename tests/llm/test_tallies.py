"""Tests that blocks receive the same key counts and owners as a naive count, with direct and relayed routing."""

import random
from collections import defaultdict

import numpy as np
import pytest

from curbside.llm import arrays, tallies
from curbside.llm.blocks import with_shared_keys
from curbside.sources.tables import inline_table
from tests.comparing import assert_same_rows


@pytest.fixture(params=["direct", "relayed"])
def any_route(request, monkeypatch):
    if request.param == "relayed":
        monkeypatch.setattr(tallies, "MAX_DIRECT_BLOCKS", 1)


def _compute_tally_rows(spark, documents: dict[int, set[int]], with_owners: bool):
    """Return (doc_id, number, count) rows, or (doc_id, number, owner) rows for shared numbers if ``with_owners``."""

    def unpack_numbers(block):
        numbers, offsets = arrays.unpack_binary(block["text"], np.uint64)
        return (
            numbers,
            block["doc_id"].to_numpy()[arrays.offsets_to_parent_indices(offsets)],
        )

    def extract_keys(block):
        numbers, doc_ids = unpack_numbers(block)
        return arrays.mix64(numbers), doc_ids if with_owners else None

    def process_block(block, key_stats):
        numbers, doc_ids = unpack_numbers(block)
        keys = arrays.mix64(numbers)
        selected, values = (
            key_stats.owners(keys)
            if with_owners
            else (slice(None), key_stats.counts(keys))
        )
        yield {
            "doc_id": doc_ids[selected],
            "number": numbers[selected],
            "value": values,
        }

    rows = [
        (doc_id, np.array(list(numbers), np.uint64).tobytes())
        for doc_id, numbers in documents.items()
    ]
    df = inline_table(spark, rows, "doc_id long, text binary")
    return with_shared_keys(
        df,
        extract_keys,
        process_block,
        "doc_id long, number long, value long",
        bytes_per_key=0.002,
    )


def test_counts_and_owners_are_computed_across_corpus(spark, any_route):
    rng = random.Random(1)
    documents = {
        doc_id: {7, *rng.sample(range(20_000), rng.randrange(60))}
        for doc_id in range(-5, 300)
    } | {300: set()}
    doc_ids_by_number = defaultdict(list)
    for doc_id, numbers in documents.items():
        for number in numbers:
            doc_ids_by_number[number].append(doc_id)

    counts = [
        (doc_id, number, len(ids))
        for number, ids in doc_ids_by_number.items()
        for doc_id in ids
    ]
    owners = [
        (doc_id, number, min(doc_ids_by_number[number]))
        for doc_id, number, count in counts
        if count > 1
    ]
    assert_same_rows(_compute_tally_rows(spark, documents, with_owners=False), counts)
    assert_same_rows(_compute_tally_rows(spark, documents, with_owners=True), owners)


@pytest.mark.parametrize("documents", [{}, {1: set()}, {1: {5}, 2: {6}}])
def test_returns_no_owners_without_shared_keys(spark, any_route, documents):
    assert _compute_tally_rows(spark, documents, with_owners=True).count() == 0
