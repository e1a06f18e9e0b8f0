"""Nearest-neighbour search by cosine similarity, using random rotation and one-bit quantization.

The method is from Gao and Long, "RaBitQ" (SIGMOD 2024). A unit vector's residual from its block's
centroid is randomly rotated and quantized to sign bits. With three correction factors, these give
an unbiased estimate of the inner product with any query, and an error bound. Only vectors
whose upper bound reaches a query's best exact scores are reranked.

Vectors and queries are hash-partitioned into blocks of bounded size. A task compares one block of each
and returns ``k`` rows per query, so duplicate vectors cost no more than any other rows.
"""

import math
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.tasks import map_cogroups, map_groups, materialize_and_clean_shuffle

# Shorter vectors are zero-padded before rotation; the error decreases with the square root of the code length.
MIN_CODE_BITS = 256

# Memory budget for one block in a task.
BLOCK_BYTES = 32 << 20

_QUERIES_AT_ONCE = 64
_SINGLE_PRECISION_SLACK = 1e-5

_INDEX = "dims int, block int, seed int, ids binary, centre binary, codes binary, corrections binary, vectors binary"


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and a non-null, non-zero ``embedding`` whose components are all finite."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"),
        vector.alias("embedding"),
        F.size(vector).alias("dims"),
    )


def build_index(vectors: DataFrame, seed: int = 42) -> DataFrame:
    """Encode all valid ``vec_id, embedding`` rows. The index has one row per block and can be stored as is."""
    valid_vectors = filter_valid_vectors(vectors)
    row_bytes = 8 * F.col("dims") + 4 * F.greatest("dims", F.lit(MIN_CODE_BITS))
    num_blocks = max(
        _estimate_num_blocks(valid_vectors, row_bytes),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    return map_groups(
        valid_vectors.withColumn("block", _block_id(num_blocks)),
        ["dims", "block"],
        partial(_encode_block, seed),
        _INDEX,
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, confidence: float = 3.0
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id, rank, vec_id, score``, breaking ties by smaller id.

    ``score`` is the exact cosine similarity in double precision. The error bound is ``confidence`` standard
    deviations wide, so by default a true neighbour is missed at most about 0.1% of the time.
    A query is compared with vectors of the same dimension, excluding those with its own id, and all
    are returned if there are fewer than ``k``. Invalid queries produce no rows. Rows that share
    an id are deduplicated, keeping the best score. ``index`` is read twice.
    """
    valid_queries = filter_valid_vectors(queries)
    num_query_blocks = _estimate_num_blocks(valid_queries, 24 * F.col("dims") + 32 * k)
    last_block = index.agg(F.max("block")).first()[0] or 0
    candidates = map_cogroups(
        index.withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
        ),
        valid_queries.withColumn("query_block", _block_id(num_query_blocks)).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(last_block)))
        ),
        ["dims", "block", "query_block"],
        partial(_search_block, k, confidence),
        "query_id long, vec_id long, score double",
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Index ``vectors`` and :func:`search` them once."""
    return search(materialize_and_clean_shuffle(build_index(vectors)), queries, k)


def _estimate_num_blocks(rows: DataFrame, row_bytes: Column) -> int:
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) // BLOCK_BYTES + 1


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)).cast("int")


@lru_cache(maxsize=4)
def _rotation(dims: int, seed: int) -> np.ndarray:
    """Return the first ``dims`` rows of a random orthogonal matrix with one column per code bit."""
    num_bits = max(MIN_CODE_BITS, 64 * math.ceil(dims / 64))
    q, r = np.linalg.qr(np.random.RandomState(seed).standard_normal((num_bits, dims)))
    return (q * np.sign(np.diag(r))).T


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the embeddings, each scaled by a power of two to keep squares finite without changing cosine similarity."""
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _encode_block(seed: int, rows: pa.Table):
    vectors = _to_scaled_matrix(rows)
    unit_vectors = vectors / _lengths(vectors)[:, None]
    centroid = unit_vectors.mean(axis=0)
    rotated = (unit_vectors - centroid) @ _rotation(len(centroid), seed)
    num_bits = rotated.shape[1]
    norms = _lengths(rotated)
    # Cosine similarity between a residual and its quantized code, about 0.8.
    alignment = np.divide(
        np.abs(rotated).sum(axis=1),
        norms * num_bits**0.5,
        out=np.ones(len(rows)),
        where=norms > 0,
    )
    scale = norms / (alignment * num_bits**0.5)
    shift = (unit_vectors - centroid) @ centroid
    deviation = norms * np.sqrt(np.maximum(alignment**-2 - 1, 0) / (num_bits - 1))
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "centre": centroid,
        "codes": np.packbits(rotated > 0),
        "corrections": np.array([scale, shift, deviation], np.float32),
        "vectors": vectors,
    }
    keys = {"dims": rows["dims"][:1], "block": rows["block"][:1], "seed": [seed]}
    yield keys | {name: [array.tobytes()] for name, array in arrays.items()}


class CodeBlock:
    """One index row, deserialized for searching."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self._centre = np.frombuffer(row["centre"])
        self._vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self._rotation = _rotation(row["dims"], row["seed"])
        self._scale, self._shift, self._deviation = np.frombuffer(
            row["corrections"], np.float32
        ).reshape(3, -1)
        bits = np.unpackbits(np.frombuffer(row["codes"], np.uint8)).reshape(
            len(self.ids), -1
        )
        self._signs = np.where(bits, np.float32(1), np.float32(-1))

    def upper_bounds(self, queries: np.ndarray, confidence: float) -> np.ndarray:
        """Return the estimated cosine similarity plus ``confidence`` standard errors for each query-vector pair."""
        unit_queries = queries / _lengths(queries)[:, None]
        rotated = ((unit_queries - self._centre) @ self._rotation).astype(np.float32)
        centroid_dots = (unit_queries @ self._centre).astype(np.float32)
        estimates = (
            rotated @ self._signs.T * self._scale + self._shift + centroid_dots[:, None]
        )
        return (
            estimates
            + np.outer(confidence * _lengths(rotated), self._deviation)
            + _SINGLE_PRECISION_SLACK
        )

    def rerank(
        self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ids and exact scores. Scores the ``k`` highest-bound candidates, then any that could beat them."""
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > k:
            bounds = bounds[candidates]
            top_k = np.argpartition(bounds, -k)[-k:]
            if len(set(self.ids[candidates[top_k]])) == k:
                candidates = candidates[
                    bounds
                    >= np.minimum(
                        self._cosines(candidates[top_k], query), bounds[top_k]
                    ).min()
                ]
        scores = self._cosines(candidates, query)
        order = np.lexsort((self.ids[candidates], -scores))
        best_idx = order[
            np.sort(np.unique(self.ids[candidates[order]], return_index=True)[1])[:k]
        ]
        return self.ids[candidates[best_idx]], scores[best_idx]

    def _cosines(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self._vectors[rows]
        return (vectors * query).sum(axis=1) / (_lengths(vectors) * _lengths(query))


def _search_block(k: int, confidence: float, index: pa.Table, queries: pa.Table):
    for block in map(CodeBlock, index.to_pylist()):
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = queries.slice(start, _QUERIES_AT_ONCE)
            query_ids = batch["vec_id"].to_numpy()
            vectors = _to_scaled_matrix(batch)
            queries_with_bounds = zip(
                query_ids, vectors, block.upper_bounds(vectors, confidence), strict=True
            )
            ids, scores = zip(
                *(block.rerank(*query, k) for query in queries_with_bounds), strict=True
            )
            yield {
                "query_id": np.repeat(query_ids, list(map(len, ids))),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
