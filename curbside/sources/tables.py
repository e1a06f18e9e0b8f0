"""Readers for the Parquet tables in a data folder, and helpers for small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from curbside import schema

# Each table is stored in the data folder as ``<name>.parquet``, either a file or a folder of files.
TABLE_SCHEMAS = {
    "trips": schema.TRIP_SCHEMA,
    "trip_csv_lines": schema.LINE_SCHEMA,
    "excluded_drivers": schema.EXCLUSION_SCHEMA,
    "trip_feed": schema.FEED_SCHEMA,
    "trip_estimates": schema.ESTIMATE_SCHEMA,
}

# Maximum files per micro-batch, which limits how much of a backlog is reprocessed after a failure.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that ingests files of any age. By default Spark skips files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the named table from a data folder as a stream of its existing and new files."""
    reader = file_stream_reader(spark, files_per_batch).schema(TABLE_SCHEMAS[name])
    # The file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], table_schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows with the given schema.

    Converting through Arrow makes it a local relation: the planner knows its size, and reading
    it starts no Python workers.
    """
    struct = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_locally(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame into a local relation, so that it no longer depends on its source tables."""
    return inline_table(df.sparkSession, df.collect(), df.schema)
