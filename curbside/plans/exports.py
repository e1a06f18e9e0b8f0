"""Export trips as CSV files globally sorted by time, for tools that read them sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.ordering import add_row_number_by_block, sort_with_salting
from curbside.schema import TRIP_COLUMNS
from curbside.sources.csv import read_export, write_export


def export_in_time_order(trips: DataFrame, export_dir: str) -> None:
    """Write the trips sorted by pickup time, then by descending distance, overwriting any existing export.

    The files are written in parallel and hold consecutive ranges in file name order.
    """
    write_export(
        sort_with_salting(
            trips, ["pickup_datetime", "trip_distance"], descending=["trip_distance"]
        ),
        export_dir,
    )


def read_with_positions(
    spark: SparkSession, export_dir: str, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Read ``columns`` from an export, adding each trip's 1-based physical ``position`` across the files."""
    export_df = read_export(spark, export_dir).select(
        *columns, F.col("_metadata.file_name").alias("part_file")
    )
    return add_row_number_by_block(export_df, "part_file").select("position", *columns)
