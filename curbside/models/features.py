"""Build features and labels for duration and rate code prediction from clean trips."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.trips import time_of_week
from curbside.schema import DROPOFF_POINT, PICKUP_POINT, TARIFFS

# The target column and the feature columns (in vector order) for each task.
DURATION_COLUMN = "trip_time_in_secs"
DURATION_FEATURES = ("trip_distance", "passenger_count", "pickup_hour", "day_of_week")
RATE_COLUMN = "rate_code"
RATE_FEATURES = ("trip_distance", "passenger_count", *PICKUP_POINT, *DROPOFF_POINT)


def with_features(trips: DataFrame) -> DataFrame:
    """Add the derived time features as plain numeric columns, without encoding."""
    return trips.withColumns(time_of_week())


def build_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles ``columns``, in order, into the ``features`` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def unpack_features(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``features`` vector with one column per feature, for tools that cannot read vectors."""
    array_df = examples.withColumn("features", vector_to_array("features"))
    other_columns = [name for name in examples.columns if name != "features"]
    return array_df.select(
        *(F.col("features")[i].alias(name) for i, name in enumerate(columns)),
        *other_columns,
    )


def build_label_index(trips: DataFrame) -> DataFrame:
    """Assign each rate code a zero-based class index by descending frequency, breaking ties by lowest code."""
    count_exprs = (
        f"struct(-count_if({RATE_COLUMN} = {code}) AS negated_count, {code} AS {RATE_COLUMN})"
        for code in TARIFFS
    )
    counts = trips.selectExpr(
        f"sort_array(array({', '.join(count_exprs)})) AS codes", "count(*) AS total"
    )
    ranked = counts.selectExpr("total", "posexplode(codes) AS (place, code)").filter(
        "code.negated_count < 0"
    )
    return ranked.selectExpr(
        f"code.{RATE_COLUMN}",
        "double(place) AS label",
        "-code.negated_count AS trip_count",
        "-code.negated_count / total AS share",
    )


def get_rate_classes(trips: DataFrame) -> list[int]:
    """Return the rate codes ordered by class index.

    Call this on all clean trips before splitting, so that a rare code has an index even
    if it appears only in the test set.
    """
    return [
        row[RATE_COLUMN]
        for row in sorted(build_label_index(trips).collect(), key=lambda row: row.label)
    ]


class Census(NamedTuple):
    """Row counts per split, and the classes across all splits as ordered by :func:`get_rate_classes`."""

    sizes: Counter
    classes: list[int]


def count_splits_and_classes(split: DataFrame, split_column: str) -> Census:
    """Count rows per value of ``split_column`` and rank the classes by frequency in a single pass."""
    sizes, code_counts = Counter(), Counter()
    for split_value, code, count in (
        split.groupBy(split_column, RATE_COLUMN).count().collect()
    ):
        sizes[split_value] += count
        code_counts[code] += count
    return Census(
        sizes,
        sorted(
            code_counts.keys() & TARIFFS.keys(),
            key=lambda code: (-code_counts[code], code),
        ),
    )


def class_index(classes: Sequence[int]) -> Column:
    """Return a ``label`` column holding the index of the trip's rate code in ``classes``.

    The column metadata lists the classes, so classifiers do not need an extra pass to count them.
    """
    index = (
        F.array_position(F.lit(list(classes)).cast("array<int>"), F.col(RATE_COLUMN))
        - 1
    )
    attribute = {
        "type": "nominal",
        "name": "label",
        "vals": [str(code) for code in classes],
    }
    return index.cast("double").alias("label", metadata={"ml_attr": attribute})


def build_duration_examples(trips: DataFrame) -> DataFrame:
    """Build a ``features`` vector and ``label`` per trip for duration regression."""
    vectors = build_assembler(DURATION_FEATURES).transform(with_features(trips))
    return vectors.select("features", F.col(DURATION_COLUMN).alias("label"))


def build_rate_examples(trips: DataFrame) -> DataFrame:
    """Build a ``features`` vector and class index ``label`` per trip for rate code classification."""
    return (
        build_assembler(RATE_FEATURES)
        .transform(trips)
        .select("features", class_index(get_rate_classes(trips)))
    )
