"""Distributed sorting, row numbering and prefix sums that avoid sending a large group to a single task."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbside.operators.joins import lookup_join
from curbside.operators.skew import build_skewed_key_predicate, add_duplicate_index
from curbside.settings import rows_per_task, shuffle_partitions
from curbside.sources.scratch import stage

SortColumns = Sequence[str | Column]

# Part files are numbered with five digits. Beyond this limit, file name order would not match row order.
MAX_SORTED_PARTITIONS = 100_000


def sort_with_salting(
    df: DataFrame, columns: Sequence[str], descending: Collection[str] = ()
) -> DataFrame:
    """Sort globally by ``columns``, spreading skewed sort keys across multiple partitions.

    A range partitioner cannot split equal keys, so rows that are skewed on the first two
    sort columns get a salt as an extra tiebreaker.
    """
    order = [F.desc(name) if name in descending else F.asc(name) for name in columns]
    num_partitions = shuffle_partitions(df.sparkSession)
    is_skewed = build_skewed_key_predicate(df, columns[:2])
    if is_skewed is not None:
        salted = add_duplicate_index(df.filter(is_skewed), "_tie").withColumn(
            "_tie", F.xxhash64("*")
        )
        df = df.filter(~is_skewed).unionByName(salted, allowMissingColumns=True)
        order = [*order, "_tie"]
    elif num_partitions <= MAX_SORTED_PARTITIONS:
        return df.orderBy(*order)
    # An explicit partition count also stops AQE from coalescing the salted rows, which compress very well.
    partitioned = df.repartitionByRange(
        min(num_partitions, MAX_SORTED_PARTITIONS), *order
    )
    return partitioned.sortWithinPartitions(*order).drop("_tie")


def get_first_n_rows(df: DataFrame, limit: int, order: SortColumns = ()) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, breaking ties on all columns for determinism.

    Each task keeps only its own top rows, which avoids a full sort.
    """
    return df.orderBy(*order, *df.columns).limit(limit)


def preceding_rows_window(by: Sequence[str], order: SortColumns) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_row_number_by_block(
    df: DataFrame, block_col: str, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Number the rows of each group from 1, ordered by ``block_col`` and then by position in the block.

    The rows of a block, such as a file or a sorted range, must be contiguous within one
    partition. Tasks number their rows locally; only the size of each block is exchanged.
    """
    keys = [*by, block_col]
    indexed = stage(df.withColumn("_id", F.monotonically_increasing_id()))
    block_sizes = indexed.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    preceding_count = F.zeroifnull(
        F.sum("_rows").over(preceding_rows_window(by, [block_col]))
    )
    offsets = stage(
        block_sizes.select(
            *keys, (preceding_count - F.col("_first_id") + 1).alias("_shift")
        )
    )
    return (
        lookup_join(indexed, offsets, keys)
        .withColumn(name, F.expr("_id + _shift"))
        .drop("_id", "_shift")
    )


def add_global_row_number(
    df: DataFrame,
    columns: Sequence[str],
    descending: Collection[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered globally by ``columns``."""
    sorted_df = sort_with_salting(df, columns, descending).withColumn(
        "_range", F.spark_partition_id()
    )
    return add_row_number_by_block(sorted_df, "_range", name=name).drop("_range")


def add_exclusive_prefix_sum(
    df: DataFrame, by: Sequence[str], order: SortColumns, value_col: str, name: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group. ``order`` must have no ties.

    Input too large for one task is range-partitioned. Each partition computes a local prefix
    sum and adds the total of the preceding partitions.
    """

    def prefix_sum(column, partition_cols, order_cols):
        return F.zeroifnull(
            F.sum(column).over(preceding_rows_window(partition_cols, order_cols))
        )

    if df.count() <= rows_per_task(df.sparkSession):
        return df.withColumn(name, prefix_sum(value_col, by, order))

    keys = [*by, "_range"]
    ranges = stage(df.orderBy(*by, *order).withColumn("_range", F.spark_partition_id()))
    totals = ranges.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    offsets = stage(
        totals.select(*keys, prefix_sum("_total", by, ["_range"]).alias("_offset"))
    )
    summed = lookup_join(ranges, offsets, keys).withColumn(
        name, F.col("_offset") + prefix_sum(value_col, keys, order)
    )
    return summed.drop("_range", "_offset")
