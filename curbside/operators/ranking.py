"""Ranking within groups of any size.

A row's rank is 1 plus the number of rows in its group with a greater value. NaN is greater
than every number and null is less. Since the rank depends only on the value, it is computed
from distinct value counts and joined back, so the input rows are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import join_on, lookup_join
from curbside.operators.ordering import (
    SortColumns,
    preceding_rows_window,
    add_exclusive_prefix_sum,
)
from curbside.settings import rows_per_task
from curbside.sources.scratch import stage


def get_top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: SortColumns,
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered from 1.

    Spark also applies limits of up to 1,000 in every task before the shuffle, so a
    skewed group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def rank_by_value(
    df: DataFrame, by: Sequence[str], value_col: str, name: str = "rank"
) -> DataFrame:
    """Add each row's rank within its group as a 64-bit integer."""
    counts = stage(_value_counts(df, by, value_col))
    ranks = add_exclusive_prefix_sum(
        counts, by, [F.desc(value_col)], "_rows", "_greater"
    )
    return lookup_join(
        df,
        ranks.select(*by, value_col, (F.col("_greater") + 1).alias(name)),
        [*by, value_col],
    )


def get_top_n_with_ties(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    limit: int,
    name: str = "rank",
    max_groups: int | None = None,
) -> DataFrame:
    """Return the rows whose rank within their group is at most ``limit``, including all ties.

    The rank lookup table has up to ``limit`` rows per group. If ``max_groups`` guarantees it is
    small, it is broadcast directly; otherwise it is staged and its size is checked first.
    """
    order = [F.desc(value_col)]
    top_values = get_top_n_per_group(
        _value_counts(df, by, value_col), by, order, limit, "_place"
    )
    rank = F.zeroifnull(F.sum("_rows").over(preceding_rows_window(by, order))) + 1
    ranks = (
        top_values.withColumn(name, rank)
        .filter(F.col(name) <= limit)
        .select(*by, value_col, F.col(name).cast("int"))
    )
    if max_groups is not None and max_groups * limit <= rows_per_task(df.sparkSession):
        return join_on(df, F.broadcast(ranks), [*by, value_col])
    return lookup_join(df, stage(ranks), [*by, value_col])


def _value_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*by, value_col).agg(F.count("*").alias("_rows"))
