"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from curbside.llm import queries, sql
from curbside.llm.jaccard import JaccardJoin
from curbside.llm.token_groups import TokenGroup
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def families():
    """Generate duplicates, near duplicates on both sides of the threshold, a transitive chain and shared boilerplate."""
    rng = random.Random(1)
    boilerplate = corpus.generate_text(rng, 30)
    texts = [
        f"{boilerplate} {corpus.generate_text(rng, rng.randint(0, 40))}"
        for _ in range(60)
    ]
    for cluster_size in (2, 3, 20, 150):
        base_text = corpus.generate_text(rng, 120)
        texts += [
            corpus.mutate_text(rng, base_text, rng.randint(0, 4))
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        texts.append(corpus.mutate_text(rng, texts[-1], 2))
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "",
        "Two WORDS",
        "two\twords\n",
        "words two",
        "É",
        "é",
        "no break",
        "no break",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicate_classes_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, data_dir),
        sql.NEAR_DUPLICATE_CLASSES,
        data_dir,
    )


@pytest.mark.parametrize(
    "words, threshold, group_bytes",
    [(5, 0.8, 1 << 20), (5, 0.8, 10_000), (2, 0.9, 4096)],
)
def test_classes_and_pairs_are_independent_of_group_size(
    spark, families, words, threshold, group_bytes
):
    join = JaccardJoin(
        corpus.make_documents_df(spark, families), words, threshold, group_bytes
    )
    assert_same_rows(join.classes(), corpus.jaccard_classes(families, words, threshold))

    pairs_df, membership_df = join.pairs()
    set_id_by_doc = dict(membership_df.collect())
    links = corpus.jaccard_links(families, words, threshold).items()
    expected = {
        (*sorted((set_id_by_doc[left], set_id_by_doc[right])), *sizes)
        for (left, right), sizes in links
        if sizes[0] < sizes[1]
    }
    assert_same_rows(pairs_df, list(expected))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 21)),
        (4, make_text("b", 17)),
    ]
    classes_df = JaccardJoin(
        corpus.make_documents_df(spark, rows), words=1, threshold=0.85
    ).classes()
    assert_same_rows(classes_df, [(1, 20, 1), (2, 17, 1), (3, 21, 3), (4, 17, 4)])


def test_handles_null_and_duplicate_ids_long_texts_and_column_collisions(spark):
    rng = random.Random(2)
    long_text = corpus.generate_text(rng, 150_000)
    short_text = "a b c d e f"
    expected = [
        (1, long_text),
        (3, short_text),
        (3, "another text"),
        (None, "only unnamed"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    rows = [
        *expected,
        (2, corpus.mutate_text(rng, long_text, 100)),
        (3, short_text),
        (None, short_text),
        (5, None),
    ]
    documents_df = corpus.make_documents_df(spark, rows, clashing=True)
    join = JaccardJoin(documents_df)
    assert_same_rows(join.classes(), corpus.jaccard_classes(rows, 5, 0.8))
    representatives_df = join.representatives()
    assert representatives_df.columns == documents_df.columns
    assert_same_rows(representatives_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin(corpus.make_documents_df(spark, [])).classes().count() == 0


def test_overlap_with_group_union_does_not_imply_match():
    candidate_group = TokenGroup.of_sets(
        np.array([5, 5]), [np.arange(5), np.arange(5, 10)]
    )
    query_group = TokenGroup.of_sets(np.array([6, 5]), [np.arange(2, 8), np.arange(5)])
    assert [
        values.tolist() for values in query_group.links(candidate_group, Fraction(4, 5))
    ] == [[1], [0], [5]]
