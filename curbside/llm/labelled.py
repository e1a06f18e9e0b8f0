"""Shared utilities for both text classifiers: bounded sampling of labelled texts and score calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.tables import sanitize_text
from curbside.llm.tasks import make_arrow_udf, materialize_and_clean_shuffle
from curbside.llm.words import compute_shingle_sets

NUM_FOLDS = 4

_NUM_MINHASHES = 3
_MINHASH_SHINGLE_WORDS = 5
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 50


def sample_by_label(
    documents: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Sample up to ``rows_per_label`` full texts per label, as ``lot, fold, label, text``.

    ``lot`` is the hash used for sampling. Texts that share a min-hash are deduplicated, so that the
    model does not overfit to the words of a heavily duplicated text. Labels other than 0 and 1,
    null ids and ids with conflicting labels are excluded.
    """
    labelled_ids = _get_labelled_ids(documents, labels).withColumn(
        "lot", F.xxhash64("doc_id")
    )
    negatives, positives = (
        labelled_ids.filter(F.col("label") == label)
        .orderBy("lot")
        .limit(rows_per_label)
        for label in (0, 1)
    )
    sampled = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    texts = sampled.groupBy("lot", F.col("label").cast("int").alias("label")).agg(
        F.min("text").alias("text")
    )
    with_signatures = materialize_and_clean_shuffle(
        texts.withColumn(
            "signatures",
            make_arrow_udf(_compute_minhash_signatures, "array<long>")("text"),
        )
    )

    min_sample_key = F.min("lot").over(Window.partitionBy("place", "signature"))
    exploded = with_signatures.select(
        "lot", F.posexplode("signatures").alias("place", "signature")
    )
    duplicates = (
        exploded.withColumn("first", min_sample_key)
        .filter("lot != first")
        .select("lot")
    )
    deduplicated = with_signatures.join(F.broadcast(duplicates), "lot", "left_anti")
    return deduplicated.select(
        "lot",
        F.pmod("lot", F.lit(NUM_FOLDS)).cast("int").alias("fold"),
        "label",
        "text",
    )


def count_by_label(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Count the documents with label 0 and with label 1 that are eligible for :func:`sample_by_label`."""
    counts = (F.count_if(F.col("label") == label) for label in (0, 1))
    return np.array(_get_labelled_ids(documents, labels).agg(*counts).first())


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few features to the probability of label 1 (Platt, 1999)."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        population_counts: np.ndarray,
        default: float,
    ) -> "Calibration":
        """Fit the model on features of held-out texts. With no samples, it always predicts ``default``.

        ``population_counts`` is the population size for each label. If the sample contains both labels, the
        intercept is corrected by the log ratio of their sampling rates (King and Zeng, 2001), so that
        probabilities reflect the class balance of the population rather than the sample.
        """
        if not len(labels):
            return cls(np.log(default / (1 - default)), np.zeros(features.shape[1]))
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-6)
        design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
        penalty = np.diag([0] + [_RIDGE_PENALTY] * features.shape[1])
        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ coefs)
            hessian = design.T * (probs * (1 - probs)) @ design + penalty
            step = np.linalg.solve(
                hessian, design.T @ (probs - targets) + penalty @ coefs
            )
            coefs -= step / max(1, np.abs(step).max())
        if 0 < num_positives < len(labels):
            sampling_rates = (
                np.array([len(labels) - num_positives, num_positives])
                / population_counts
            )
            coefs[0] -= np.log(sampling_rates[1] / sampling_rates[0])
        return cls(coefs[0] - coefs[1:] @ (mean / std), coefs[1:] / std)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return _sigmoid(self.intercept + (features * self.weights).sum(axis=1))


def _get_labelled_ids(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled id in ``documents``. Its ``label`` is neither 0 nor 1 if its labels conflict."""
    valid_labels = labels.select("doc_id", F.col("label").try_cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return mean_labels.join(documents.select("doc_id").distinct(), "doc_id")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, _MINHASH_SHINGLE_WORDS)
    signatures = np.zeros((len(texts), _NUM_MINHASHES), np.int64)
    has_words = np.diff(offsets) > 0
    for hash_idx in range(_NUM_MINHASHES):
        hashes = arrays.mix64(hashes)
        signatures[has_words, hash_idx] = np.minimum.reduceat(
            hashes.view(np.int64), offsets[:-1][has_words]
        )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _NUM_MINHASHES, signatures.ravel()
    )
