"""Tests nearest-neighbour search with binary quantization against brute-force search."""

import math

import numpy as np
import pytest

from curbside.llm import neighbours, queries
from curbside.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.llm import corpus


def _table(spark, rows):
    df = inline_table(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'extra' AS block", "'extra' AS dims", "'extra' AS score")


def _exact_neighbours(
    vectors: np.ndarray, query_ids, k: int = 5
) -> dict[tuple[int, int], float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = {}
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")
            if vec_id != query_id
        ][:k]
        scores |= {(query_id, vec_id): cosines[vec_id] for vec_id in nearest_ids}
    return scores


def _assert_recall(rows, expected: dict) -> None:
    actual = {(row.query_id, row.vec_id): row.score for row in rows}
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.98 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_recall_on_stored_embeddings(spark, data_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                corpus.stored(data_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    _assert_recall(
        queries.nearest_embeddings(spark, data_dir).collect(),
        _exact_neighbours(vectors, range(0, len(vectors), 50)),
    )


def test_recall_across_blocks_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 150_000)
    vectors = np.random.default_rng(1).normal(2, 1, (3000, 48))
    vectors[::3] = vectors[0]
    embeddings_df = _table(spark, enumerate(vectors.tolist()))
    results = neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0")
    ).collect()
    _assert_recall(results, _exact_neighbours(vectors, range(0, 3000, 10)))
    assert [row.vec_id for row in sorted(results) if row.query_id == 30] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_estimates_are_unbiased_and_upper_bounds_hold_and_prune_candidates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8000, 64))
    query_vectors = rng.normal(size=(50, 64))
    block = neighbours.CodeBlock(
        neighbours.build_index(_table(spark, enumerate(vectors.tolist())))
        .first()
        .asDict()
    )
    indexed_vectors = vectors[block.ids]
    cosines = (
        query_vectors
        @ indexed_vectors.T
        / np.outer(
            np.linalg.norm(query_vectors, axis=1),
            np.linalg.norm(indexed_vectors, axis=1),
        )
    )
    bounds = block.upper_bounds(query_vectors, 3)
    assert np.polyfit(
        cosines.ravel(), block.upper_bounds(query_vectors, 0).ravel(), 1
    ) == pytest.approx([1, 0], abs=0.02)
    assert (bounds >= cosines).mean() > 0.997
    assert (bounds >= np.sort(cosines)[:, [-5]]).mean() < 0.12


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (1, [1e-300, 0.0]),
        (1, [1e-300, 0.0]),
        (3, [-3.0, 4.0]),
    ]
    embeddings_df = _table(
        spark,
        [
            *rows,
            (4, [1.0, 0.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result_df = neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    assert_same_rows(result_df, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -0.6)])


def test_empty_index_returns_no_neighbours(spark):
    assert (
        neighbours.find_nearest_neighbours(
            _table(spark, []), _table(spark, [(0, [1.0])])
        ).count()
        == 0
    )
