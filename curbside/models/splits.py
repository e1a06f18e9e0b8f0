"""Splitting trips into training, validation and test sets.

A split is a column, not a pair of tables, so it needs no sort, shuffle or second scan.
Hash-based splits use the trip key: they are deterministic across runs and clusters, and
they never put two versions of one trip in different sets.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from curbside.functions.clock import format_timestamp

log = logging.getLogger(__name__)

SEED = 42
TRAIN_FRACTION = 0.8

_NUM_HASH_BUCKETS = 16**4


class SplitSizes(NamedTuple):
    """Row counts of the training and test sets."""

    train_rows: int
    test_rows: int


def split_hash(seed: int = SEED) -> Column:
    """Return the trip's hash bucket: the first four hex digits of the MD5 of the seed and trip key."""
    seeded_key = F.concat(
        F.lit(f"{seed}:"), "medallion", F.lit("|"), format_timestamp("pickup_datetime")
    )
    return F.substring(F.md5(seeded_key), 1, 4)


def split_hash_threshold(fraction: float) -> str:
    """Return the hex threshold below which ``fraction`` of all trip hashes sort."""
    if not 0 < fraction < 1:
        raise ValueError(f"A part's share must lie between 0 and 1, not {fraction}")
    return f"{min(round(fraction * _NUM_HASH_BUCKETS), _NUM_HASH_BUCKETS - 1):04x}"


def hash_split(
    trips: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a deterministic ``is_training`` flag based on the hash of the trip key."""
    return trips.withColumn(
        "is_training", split_hash(seed) < split_hash_threshold(train_fraction)
    )


def random_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``is_training`` flag, reproducible given the same input, partitioning and row order."""
    return df.withColumn("is_training", F.rand(seed) < train_fraction)


def assign_hash_folds(trips: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold`` index based on the hash of the trip key."""
    return trips.withColumn(
        "fold", F.conv(split_hash(seed), 16, 10).cast("int") % num_folds
    )


def get_train_set(split_df: DataFrame) -> DataFrame:
    """Return the training rows."""
    return split_df.filter("is_training")


def get_test_set(split_df: DataFrame) -> DataFrame:
    """Return the test rows."""
    return split_df.filter("NOT is_training")


def count_split_sizes(split_df: DataFrame) -> SplitSizes:
    """Count the training and test rows in one pass."""
    return SplitSizes(*split_df.agg(*_split_count_exprs()).first())


def report_split_sizes(
    split_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Report the ``train_rows`` and ``test_rows`` counts and return the same rows.

    By default the counts are computed eagerly, logged, and stored in the metadata of ``is_training``.
    Pass an observation to avoid that scan: it receives the counts from the first action on the result.
    """
    if observation is not None:
        return split_df.observe(observation, *_split_count_exprs())
    sizes = count_split_sizes(split_df)
    log.info("The split has %d training and %d held-out trips", *sizes)
    return split_df.withMetadata("is_training", sizes._asdict())


def _split_count_exprs() -> list[Column]:
    return [
        F.expr("count_if(is_training) AS train_rows"),
        F.expr("count_if(NOT is_training) AS test_rows"),
    ]
