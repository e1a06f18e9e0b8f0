"""Rolling window aggregates over groups of any size."""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from curbside.operators.joins import anti_join
from curbside.operators.ordering import add_global_row_number
from curbside.operators.ranking import get_top_n_per_group
from curbside.operators.skew import find_skewed_keys, key_hash
from curbside.settings import rows_per_task, shuffle_partitions
from curbside.sources.scratch import stage

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

# Maximum slices per shuffle partition; more would not improve load balancing.
_SLICES_PER_PARTITION = 4


def trailing_mean(value_col: str, window: WindowSpec, size: int) -> Column:
    """Return the mean of ``value_col`` over the current and ``size - 1`` preceding rows, ignoring nulls."""
    return F.avg(value_col).over(window.rowsBetween(1 - size, 0))


def apply_trailing_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Add ``build_columns(window)``: window functions that read at most ``lookback`` preceding rows of a group.

    All groups share one shuffle and one window. Skewed groups are split into slices on the first
    column of ``order``, a timestamp or a number. Each slice is padded with overlap rows from the
    preceding slices, so the result is identical to a window over the whole group.

    ``excluded`` lists the keys of groups to drop. Even if it is too large to broadcast, ``df``
    needs no extra shuffle: the anti join reuses the window's partitioning.
    """

    def drop_excluded(subset: DataFrame, key_filter: Column) -> DataFrame:
        return (
            subset
            if excluded is None
            else anti_join(subset, excluded.filter(key_filter), *by)
        )

    window_cols = build_columns(Window.partitionBy(*by).orderBy(*order))
    skewed_keys = find_skewed_keys(df, by)
    if not skewed_keys:
        return drop_excluded(df.withColumns(window_cols), F.lit(True))

    is_skewed = key_hash(by, df.schema).isin(list(skewed_keys))
    sort_key = _numeric_sort_key(df, order[0])
    num_slices = min(
        sum(skewed_keys.values()),
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession),
    )
    probs = [i / num_slices for i in range(1, num_slices)]
    quantiles = Counter(
        df.filter(is_skewed)
        .select(sort_key.alias("time"))
        .approxQuantile("time", probs, 0.1 / num_slices)
    )
    if max(quantiles.values()) > 2:
        # A single sort key value spans several slices, and only a full sort can split those ties.
        skewed_df = _apply_window_by_position(
            stage(drop_excluded(df.filter(is_skewed), is_skewed)),
            by,
            order,
            lookback,
            build_columns,
        )
        return drop_excluded(
            df.filter(~is_skewed).withColumns(window_cols), ~is_skewed
        ).unionByName(skewed_df)

    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    with_sort_key = df.withColumn(
        "_time", F.when(is_skewed, sort_key).otherwise(-math.inf)
    )
    sliced = Bucketizer(splits=splits, inputCol="_time", outputCol="_slice").transform(
        with_sort_key
    )
    sliced = sliced.select(
        *df.columns, F.col("_slice").cast("int").alias("_slice", metadata={})
    )
    result = (
        sliced.unionByName(
            _get_overlap_rows(sliced.filter(is_skewed), by, order, lookback),
            allowMissingColumns=True,
        )
        .withColumns(build_columns(Window.partitionBy(*by, "_slice").orderBy(*order)))
        .filter(F.isnull("_borrowed"))
    )
    if excluded is not None:
        slice_ids = F.sequence(F.lit(0), F.when(is_skewed, len(splits)).otherwise(0))
        result = anti_join(
            result, excluded.withColumn("_slice", F.explode(slice_ids)), *by, "_slice"
        )
    return result.drop("_slice", "_borrowed")


def _numeric_sort_key(df: DataFrame, column: str) -> Column:
    """Map ``column`` to a monotonically non-decreasing double, with null first and NaN last."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        value = (value - F.expr("timestamp_ntz'1970-01-01'")).cast("bigint")
    return F.nanvl(F.coalesce(value.cast("double"), F.lit(-math.inf)), F.lit(math.inf))


def _get_overlap_rows(
    sliced: DataFrame, by: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """Return flagged overlap rows: the last ``lookback`` rows of each slice's ``lookback`` preceding slices."""
    keys, lookback = [*by, "_slice"], max(lookback, 1)
    last_rows = get_top_n_per_group(
        sliced, keys, [F.desc(name) for name in order], lookback, "_place"
    )
    tails = last_rows.groupBy(*keys).agg(
        F.collect_list(F.struct(*sliced.drop("_slice").columns)).alias("_tail")
    )
    prev_tails = F.collect_list("_tail").over(
        Window.partitionBy(*by).orderBy("_slice").rowsBetween(-lookback, -1)
    )
    overlap = tails.select("_slice", F.flatten(prev_tails).alias("_rows"))
    return overlap.select("_slice", F.inline("_rows"), F.lit(True).alias("_borrowed"))


def _apply_window_by_position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Number the rows with a distributed sort, then apply the window over equal-sized overlapping slices."""
    slice_size = max(rows_per_task(df.sparkSession), lookback)
    primary_slice = F.expr(f"_position div {slice_size}")
    last_overlap_slice = F.expr(f"(_position + {lookback}) div {slice_size}")
    return (
        add_global_row_number(df, [*by, *order], name="_position")
        .withColumn("_slice", F.explode(F.sequence(primary_slice, last_overlap_slice)))
        .withColumns(
            build_columns(Window.partitionBy("_slice", *by).orderBy("_position"))
        )
        .filter(F.col("_slice") == primary_slice)
        .drop("_position", "_slice")
    )


def moving_average(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    size: int,
    name: str,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Add the :func:`trailing_mean` of ``value_col`` within each group, dropping the groups in ``excluded``."""
    return apply_trailing_window(
        df,
        by,
        order,
        size - 1,
        lambda window: {name: trailing_mean(value_col, window, size)},
        excluded,
    )
