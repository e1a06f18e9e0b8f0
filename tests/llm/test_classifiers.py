"""Tests the quality and toxicity classifiers on held-out documents and edge-case texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import arrays, queries
from curbside.llm.labelled import sample_by_label
from curbside.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from curbside.llm.tables import is_held_out, read_training_labels
from curbside.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    find_maximal_segments,
)
from curbside.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.llm import corpus

# Made-up words that stand in for insults in the tests.
INSULTS = ["grobnik", "grobnax", "grobnuz", "zlurf"]


def _make_labels_df(spark, rows):
    return inline_table(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "query, name, rare",
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_per_class_recall_on_held_out_documents(spark, data_dir, query, name, rare):
    labels = dict(corpus.stored(data_dir, "labels", "doc_id", name))
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(corpus.stored(data_dir, "documents", "doc_id"))
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    assert (held_out[held_out[:, 0] == rare, 1] == rare).mean() >= 0.7
    assert (held_out[held_out[:, 0] != rare, 1] != rare).mean() >= 0.95


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    labels_df = read_training_labels(spark, data_dir, "toxic")
    assert labels_df.filter(is_held_out()).isEmpty()
    assert (
        0.7 < labels_df.count() / len(corpus.stored(data_dir, "labels", "doc_id")) < 0.9
    )


def test_sample_is_capped_and_excludes_duplicates_and_conflicting_labels(spark):
    rng = random.Random(1)
    rows = [(n, corpus.generate_text(rng, 30)) for n in range(50)] + [
        (n, "one and the same text") for n in range(50, 90)
    ]
    labels = (
        [(n, 0) for n in range(40)]
        + [(n, 1) for n in range(50, 90)]
        + [(40, 0), (40, 1), (41, 7), (None, 1)]
    )
    sample_df = sample_by_label(
        corpus.make_documents_df(spark, rows * 2, clashing=True),
        _make_labels_df(spark, labels * 2),
        10,
    )
    assert_same_rows(sample_df.groupBy("label").count(), [(0, 10), (1, 1)])


def _reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse to its left and right."""
    spans = [
        (first, last)
        for first in range(len(scores))
        for last in range(first, len(scores))
    ]
    first, last = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[first : last + 1])) <= 0:
        return []
    right_segments = _reference_segments(scores[last + 1 :], offset + last + 1)
    return [
        *_reference_segments(scores[:first], offset),
        (offset + first, offset + last, total),
        *right_segments,
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(-5, 5), max_size=16), max_size=3))
def test_maximal_segments_match_brute_force(doc_scores):
    offsets = arrays.lengths_to_offsets(list(map(len, doc_scores)))
    expected = [
        segment
        for scores, offset in zip(doc_scores, offsets)
        for segment in _reference_segments(scores, offset)
    ]
    assert (
        list(zip(*find_maximal_segments(np.array(sum(doc_scores, []), float), offsets)))
        == expected
    )


def test_detects_toxic_passages_anywhere_in_long_text(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            f"{corpus.generate_text(rng, 60)} {' '.join(rng.sample(INSULTS, 2 * (n % 4 == 0)))}",
        )
        for n in range(200)
    ]
    labels_df = _make_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    model = fit_toxicity_model(
        corpus.make_documents_df(spark, rows, clashing=True), labels_df
    )

    passages = ["Zlurf, you GROBNIK of a grobnax", "grobnol and zlurf and grobnuz"]
    long_text = f"{corpus.generate_text(rng, 50_000)} {passages[0]} {corpus.generate_text(rng, 50_000)} {passages[1]}"
    test_df = corpus.make_documents_df(
        spark,
        list(
            enumerate(
                [long_text, corpus.generate_text(rng, 100_000), *corpus.EDGE_CASE_TEXTS]
            )
        ),
    )
    toxic_row, *clean_rows = (
        row[0] for row in test_df.orderBy("doc_id").select(model.assess()).collect()
    )
    assert toxic_row.score >= TOXICITY_THRESHOLD
    assert [
        long_text.encode()[span.start : span.end].decode()
        for span in toxic_row.passages
    ] == passages
    assert all(
        0 <= row.score < TOXICITY_THRESHOLD and not row.passages for row in clean_rows
    )


def test_separates_high_and_low_quality_text_at_any_length(spark):
    rng = random.Random(3)

    def make_text(num_words, is_good):
        return (
            corpus.generate_text(rng, num_words)
            if is_good
            else corpus.generate_text(rng, num_words).upper().replace(" ", "!! ")
        )

    rows = [(n, make_text(rng.randint(20, 200), n % 4)) for n in range(300)]
    labels_df = _make_labels_df(spark, [(n, min(n % 4, 1)) for n, _ in rows])
    model = fit_quality_model(
        corpus.make_documents_df(spark, rows, clashing=True), labels_df
    )
    texts = [
        make_text(30, True),
        make_text(50_000, True),
        make_text(30, False),
        make_text(500, True) + make_text(50_000, False),
    ]
    test_df = corpus.make_documents_df(
        spark, list(enumerate(texts + corpus.EDGE_CASE_TEXTS))
    )
    scores = [
        row[0] for row in test_df.orderBy("doc_id").select(model.score()).collect()
    ]
    assert [score >= QUALITY_THRESHOLD for score in scores[:4]] == [
        True,
        True,
        False,
        False,
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[4] == scores[5]


@pytest.mark.parametrize(
    "score",
    [
        lambda *dfs: fit_quality_model(*dfs, rows_per_label=100).score(),
        lambda *dfs: fit_quality_model(*dfs, bytes_per_label=12_000).score(),
        lambda *dfs: fit_toxicity_model(*dfs, rows_per_label=100).assess().score,
    ],
    ids=["quality_rows", "quality_bytes", "toxicity_rows"],
)
def test_uninformative_texts_score_class_prior_regardless_of_sample_cap(spark, score):
    rng = random.Random(4)
    train_df = corpus.make_documents_df(
        spark, [(n, corpus.generate_text(rng, 20)) for n in range(500)]
    )
    # IDs 500 and above have no matching documents, so their labels must not affect the prior.
    labels_df = _make_labels_df(
        spark, [(n, int(n % 5 == 0 or n >= 500)) for n in range(700)]
    )
    test_df = corpus.make_documents_df(
        spark, [(n, corpus.generate_text(rng, 20)) for n in range(200)]
    )
    assert np.mean(
        test_df.select(score(train_df, labels_df)).collect()
    ) == pytest.approx(0.2, abs=0.05)


@pytest.mark.parametrize(
    "label, good, toxic", [(None, True, False), (0, False, False), (1, True, True)]
)
def test_predictions_are_constant_with_single_class_or_no_labels(
    spark, label, good, toxic
):
    documents_df = corpus.make_documents_df(
        spark, list(enumerate(corpus.EDGE_CASE_TEXTS))
    )
    labels_df = _make_labels_df(
        spark, [(n, label) for n in range(len(corpus.EDGE_CASE_TEXTS))]
    )
    predictions = (
        fit_quality_model(documents_df, labels_df).score() >= QUALITY_THRESHOLD,
        fit_toxicity_model(documents_df, labels_df).assess().score
        >= TOXICITY_THRESHOLD,
    )
    assert_same_rows(documents_df.select(*predictions).distinct(), [(good, toxic)])
