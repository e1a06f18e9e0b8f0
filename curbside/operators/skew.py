"""Detecting skewed keys, which have too many rows for one task, and indexing duplicate rows.

Counting every key would shuffle as many rows as there are keys, so counts are estimated from a
small random sample. Sampling only affects partitioning; every row is still processed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.settings import rows_per_task, shuffle_partitions

# Expected sample count for a key at the skew threshold, giving a relative error of about 7%.
_SAMPLE_ROWS_AT_THRESHOLD = 200

# Maximum number of keys to split, largest first. Any other key has less than 1/100,000 of the rows.
_MAX_SKEWED_KEYS = 100_000


def key_hash(keys: Sequence[str], schema: StructType | None = None) -> Column:
    """Hash the key columns. Pass the same ``schema`` to get consistent hashes across tables."""
    return F.xxhash64(
        *(F.col(key).try_cast(schema[key].dataType) if schema else key for key in keys)
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed key to the estimated number of tasks it needs."""
    threshold = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    counts = (
        df.select(key_hash(keys).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    skewed_keys = (
        counts.filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
    )
    return {
        key: math.ceil(count / (threshold * fraction))
        for key, count in skewed_keys.collect()
    }


def build_skewed_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the skewed keys of ``df`` in any table, or ``None`` if there are none."""
    skewed_keys = find_skewed_keys(df, keys)
    return key_hash(keys, df.schema).isin(list(skewed_keys)) if skewed_keys else None


def add_duplicate_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index within each set of duplicate rows, distributing large sets across tasks.

    Duplicates are collapsed to counts before the shuffle and expanded afterwards. Unlike a running
    row number, the result depends only on row content, so it is deterministic across task retries.
    """
    chunk_size = rows_per_task(df.sparkSession)
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", F.expr(f"explode(sequence(0L, _copies - 1, {chunk_size}L))")
    )
    partitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *df.columns, "_first"
    )
    duplicate_index = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, _copies) - 1))"
    )
    return partitioned.select(*df.columns, duplicate_index.alias(name))
