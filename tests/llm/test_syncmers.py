"""Tests that anchors match the closed syncmer definition and fingerprints measure text overlap."""

import random

import numpy as np
import pytest

from curbside.llm import arrays
from curbside.llm.syncmers import Syncmers, fingerprint_similarity
from curbside.sources.tables import inline_table
from tests.llm import corpus

SCHEME = Syncmers()


def _reference_positions(text: str | None, scheme: Syncmers = SCHEME) -> list[int]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    hashes = arrays.short_hashes(data, scheme.s).tolist()
    windows = (
        hashes[pos : pos + scheme.k - scheme.s + 1]
        for pos in range(len(data) - scheme.k + 1)
    )
    return [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def _evaluate(spark, pairs, column) -> list:
    df = inline_table(spark, pairs, "text string, other string").coalesce(1)
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("scheme", [SCHEME, Syncmers(9, 8), Syncmers(40, 1)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, scheme):
    texts = [
        corpus.generate_text(random.Random(1), 15_000),
        *corpus.EDGE_CASE_TEXTS,
        "x" * scheme.k,
    ]
    actual = _evaluate(spark, [(text, None) for text in texts], scheme.anchors("text"))
    assert [[anchor.position for anchor in anchors] for anchors in actual] == [
        _reference_positions(text, scheme) for text in texts
    ]
    assert (
        np.diff([anchor.position for anchor in actual[0]]).max() <= scheme.k - scheme.s
    )


def test_fingerprint_similarity_equals_jaccard_of_anchor_kmers(spark):
    rng = random.Random(2)
    text = corpus.generate_text(rng, 500)
    others = [
        text,
        corpus.mutate_text(rng, text, 5),
        text[: len(text) // 2] + corpus.generate_text(rng, 250),
    ]
    others.append(corpus.generate_text(rng, 500))

    def get_syncmers(document):
        return {
            document.encode()[pos : pos + SCHEME.k]
            for pos in _reference_positions(document)
        }

    expected = [
        len(get_syncmers(text) & get_syncmers(other))
        / len(get_syncmers(text) | get_syncmers(other))
        for other in others
    ]
    assert expected == pytest.approx([1, 0.9, 1 / 3, 0], abs=0.07)
    pairs = [
        *((text, other) for other in others),
        (None, ""),
        ("short", "short"),
        ("short", "other"),
        ("", text),
    ]
    similarity = fingerprint_similarity(
        SCHEME.fingerprint("text"), SCHEME.fingerprint("other")
    )
    assert _evaluate(spark, pairs, similarity) == pytest.approx([*expected, 1, 1, 0, 0])


def test_moved_passages_are_located_in_both_texts(spark):
    rng = random.Random(3)
    first, second, filler = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (300, 500, 100)
    )
    pairs = [(first + second, second + filler + first), (first, filler), (None, first)]
    moved, *unrelated = _evaluate(spark, pairs, SCHEME.shared_passages("text", "other"))
    assert [passage.other_start - passage.start for passage in moved] == [600, -300]
    assert [passage.length for passage in moved] == pytest.approx(
        [300, 500], abs=2 * (SCHEME.k - SCHEME.s)
    )
    assert unrelated == [[], []]


def test_fingerprint_handles_empty_input(spark):
    assert _evaluate(spark, [], SCHEME.fingerprint("text")) == []
