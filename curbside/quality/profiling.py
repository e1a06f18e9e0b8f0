"""Single-pass data profiling for any DataFrame.

Columns are selected by type and aggregated together. Only the small aggregated result
is unpivoted into one row per column.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from curbside.sources.tables import inline_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

_STATISTICS = {
    "value_count": "count",
    "mean": "avg",
    "stddev": "stddev_samp",
    "min_value": "min",
    "max_value": "max",
}

# This size gives a quantile rank error below 0.04% with 99% confidence.
_SKETCH_SIZE = 8192

# Partial sketches are first merged into this many groups so that no single task receives them all.
_SKETCH_GROUPS = 512


def numeric_fields(df: DataFrame) -> list[StructField]:
    """Return the schema fields that have a numeric type."""
    return [field for field in df.schema if isinstance(field.dataType, NumericType)]


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's declared type, nullability and actual null count."""

    def build_exprs(field):
        return {
            **_field_metadata_exprs(df, field),
            "null_count": f"count_if({_quote_identifier(field)} IS NULL)",
        }

    return df.agg(_build_column_structs(df.schema, build_exprs)).select(
        F.inline("_columns")
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each numeric column."""
    numeric_cols = [field.name for field in numeric_fields(df)]
    return (
        profile_table(df)
        .filter(F.col("column_name").isin(numeric_cols))
        .select("column_name", *_STATISTICS)
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its schema metadata, the table shape and, if numeric, summary statistics.

    NaN is treated as a value, so it propagates to the statistics of any column that contains it.
    """

    def build_exprs(field):
        shape = {"row_count": "count(*)", "column_count": str(len(df.columns))}
        if isinstance(field.dataType, NumericType):
            summary = _summary_exprs(_cast_to_double(field))
        else:
            summary = {
                **dict.fromkeys(_STATISTICS, "double(NULL)"),
                "value_count": "bigint(NULL)",
            }
        return {**_field_metadata_exprs(df, field), **shape, **summary}

    return df.agg(_build_column_structs(df.schema, build_exprs)).select(
        F.inline("_columns")
    )


def profile_by_stage(df: DataFrame, is_clean: Column) -> DataFrame:
    """Summarize numeric columns for all (``raw``), ``clean`` and ``rejected`` rows, ignoring NaN."""
    fields = numeric_fields(df)
    summaries = (
        df.withColumn("_clean", is_clean.eqNullSafe(True))
        .rollup("_clean")
        .agg(
            _build_column_structs(
                fields, lambda field: _summary_exprs(_nan_to_null(field))
            )
        )
        .selectExpr(
            "decode(_clean, true, 'clean', false, 'rejected', 'raw') AS stage",
            "inline(_columns)",
        )
    )
    expected_keys = inline_table(
        df.sparkSession,
        [
            (stage, field.name)
            for stage in ("raw", "clean", "rejected")
            for field in fields
        ],
        "stage string, column_name string",
    )
    return expected_keys.join(summaries, expected_keys.columns, "left").fillna(
        {"value_count": 0}
    )


def missing_values(df: DataFrame, by: str) -> DataFrame:
    """Count null, NaN, zero and blank values in each column, grouped by the ``by`` column."""

    def build_exprs(field):
        def build_count_expr(condition, applicable_types):
            return (
                f"count_if({condition})"
                if isinstance(field.dataType, applicable_types)
                else "0L"
            )

        quoted_name = _quote_identifier(field)
        return {
            "row_count": "count(*)",
            "null_count": f"count_if({quoted_name} IS NULL)",
            "nan_count": build_count_expr(
                f"isnan({quoted_name})", (DoubleType, FloatType)
            ),
            "zero_count": build_count_expr(f"{quoted_name} = 0", NumericType),
            "blank_count": build_count_expr(f"trim({quoted_name}) = ''", StringType),
        }

    return (
        df.groupBy(by)
        .agg(_build_column_structs(df.schema, build_exprs))
        .select(by, F.inline("_columns"))
    )


def approx_quantiles(df: DataFrame, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Estimate percentiles of each numeric column using KLL sketches, ignoring null and NaN.

    Each quantile is an actual value from the column, and ``value_count`` is exact.
    """

    def build_exprs(field):
        expr = _nan_to_null(field)
        return {
            "value_count": f"count({expr})",
            "sketch": f"kll_sketch_agg_double({expr}, {_SKETCH_SIZE})",
        }

    fields = numeric_fields(df)
    sketches = (
        df.withColumn("_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("_group")
        .agg(_build_column_structs(fields, build_exprs))
        .select(F.inline("_columns"))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    probabilities = F.lit([percent / 100 for percent in percents])
    quantiles = F.when(
        F.col("value_count") > 0,
        F.kll_sketch_get_quantile_double("sketch", probabilities),
    )
    expected_keys = inline_table(
        df.sparkSession,
        [
            (field.name, index, percent)
            for field in fields
            for index, percent in enumerate(percents)
        ],
        "column_name string, index int, percent int",
    )
    estimates = sketches.select(
        "column_name", "value_count", quantiles.alias("quantiles")
    )
    return expected_keys.join(estimates, "column_name", "left").selectExpr(
        "column_name",
        "percent",
        "zeroifnull(value_count) AS value_count",
        "quantiles[index] AS quantile",
    )


def _build_column_structs(
    fields: Iterable[StructField], build_exprs: Callable[[StructField], dict[str, str]]
) -> Column:
    """Build an array with one struct per field, containing its name and the SQL expressions from ``build_exprs``."""
    structs = []
    for field in fields:
        exprs = {"column_name": _quote_literal(field.name), **build_exprs(field)}
        structs.append(
            "struct({})".format(
                ", ".join(f"{sql} AS {name}" for name, sql in exprs.items())
            )
        )
    if not structs:
        raise ValueError("The table has no column of the type to be profiled")
    return F.expr(f"array({', '.join(structs)})").alias("_columns")


def _field_metadata_exprs(df: DataFrame, field: StructField) -> dict[str, str]:
    return {
        "position": str(df.columns.index(field.name) + 1),
        "data_type": _quote_literal(field.dataType.simpleString()),
        "nullable": str(field.nullable),
    }


def _summary_exprs(expr: str) -> dict[str, str]:
    return {name: f"{agg_func}({expr})" for name, agg_func in _STATISTICS.items()}


def _quote_identifier(field: StructField) -> str:
    return "`{}`".format(field.name.replace("`", "``"))


def _cast_to_double(field: StructField) -> str:
    return f"double({_quote_identifier(field)})"


def _nan_to_null(field: StructField) -> str:
    return f"nanvl({_cast_to_double(field)}, NULL)"


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
