"""Upserting versioned records into a large table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import lookup_join
from curbside.operators.ranking import get_top_n_per_group
from curbside.operators.skew import build_skewed_key_predicate, key_hash


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols``. Null versions sort as oldest."""
    return get_top_n_per_group(
        df, keys, [F.desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")


def overlay(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert each key's latest change into ``base``, replacing that key's rows unless one of them is newer.

    Only unversioned rows may have duplicate keys in ``base``, and keys containing a null never match.
    If the changed keys fit in a broadcast, ``base`` is not shuffled.
    """
    latest_versions = changes.groupBy(*keys).agg(
        F.max(F.struct(*version_cols)).alias("_change")
    )
    joined = lookup_join(base, latest_versions, keys, "left", match_nulls=False)
    is_newer = F.struct(*version_cols) > F.col("_change")
    upserts = get_latest_records(changes, keys, version_cols).join(
        joined.filter(is_newer).select(*keys), list(keys), "left_anti"
    )
    return (
        joined.filter(F.isnull("_change") | is_newer)
        .drop("_change")
        .unionByName(upserts)
    )


def upsert_bucketed(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    by: str,
    buckets_col: str,
) -> DataFrame:
    """Upsert like :func:`overlay`, using one shuffle to both resolve versions and partition rows for writing.

    ``by`` must be determined by the key. Each of its values goes to at most the number of tasks given in
    ``buckets_col``, which is dropped. Every row is shuffled once, regardless of how many keys changed.
    """
    merged_skewed = base.limit(0)
    if (is_skewed := build_skewed_key_predicate(base, keys)) is not None:
        merged_skewed = overlay(
            base.filter(is_skewed), changes.filter(is_skewed), keys, version_cols
        )
        base = base.filter(~is_skewed)
        changes = changes.filter(~is_skewed)

    # Salt rows by content if they need not be co-located with a change, so skewed and null keys spread across buckets.
    row_hash = F.hash(*base.columns)
    df = (
        base.withColumns(
            {"_is_change": F.lit(False), "_apart": F.when(_has_null(keys), row_hash)}
        )
        .unionByName(
            merged_skewed.withColumns({"_is_change": F.lit(False), "_apart": row_hash})
        )
        .unionByName(
            changes.withColumn("_is_change", F.lit(True)), allowMissingColumns=True
        )
    )
    bucketed = (
        df.withColumn("_bucket", F.pmod(F.hash(*keys, "_apart"), buckets_col))
        .drop(buckets_col)
        .repartition(by, "_bucket")
    )
    window = Window.partitionBy(by, "_bucket", *keys, "_apart").orderBy(
        *map(F.desc, (*version_cols, "_is_change"))
    )
    is_superseded = F.max("_is_change").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_current = F.when(
        F.col("_is_change"), F.row_number().over(window) == 1
    ).otherwise(~is_superseded)
    return (
        bucketed.withColumn("_stays", is_current)
        .filter("_stays")
        .drop("_is_change", "_apart", "_bucket", "_stays")
    )


def estimate_upsert_counts(
    base: DataFrame, changes: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Estimate the row ``count`` of :func:`overlay` per value of ``by`` for planning, comparing only key hashes."""
    projection = by, key_hash(keys).alias("_key")
    df = base.select(*projection, F.lit(False).alias("_replaces")).union(
        changes.select(*projection, ~_has_null(keys))
    )
    key_counts = df.groupBy(by, "_key").agg(
        F.expr("if(bool_or(_replaces), 1, count(*)) AS _rows")
    )
    return key_counts.groupBy(by).agg(F.sum("_rows").alias("count"))


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, keys))
