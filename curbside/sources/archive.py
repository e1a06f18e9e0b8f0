"""Archive and restore delivered files using a table of ``file_name, line_no, line_text``.

The archive is the input to line-level validation. Restoring it lets the file-based
jobs reprocess past deliveries.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators.joins import anti_join
from curbside.operators.ordering import add_row_number_by_block
from curbside.schema import LINE_SCHEMA, TRIP_COLUMNS
from curbside.settings import rows_per_task
from curbside.sources.csv import delivery_name, relative_file_path
from curbside.sources.files import list_names, publishing
from curbside.sources.scratch import scratch_block, scratch_folder
from curbside.sources.tables import read_table


def archive_deliveries(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read all files under ``inbox_dir`` recursively, numbering each file's lines from 1.

    Large files are still read in parallel: each split is numbered independently and then offset.
    """
    lines = spark.read.text(inbox_dir, recursiveFileLookup=True).select(
        relative_file_path(spark, inbox_dir).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
    return add_row_number_by_block(
        lines, "split_start", by=["file_name"], name="line_no"
    ).select(*LINE_SCHEMA.names)


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are null, empty or contain only spaces."""
    return lines.filter(F.trim("line_text") != "")


def restore_deliveries(lines: DataFrame, inbox_dir: str) -> str:
    """Restore the archived deliveries that are missing from ``inbox_dir`` and return its path.

    Files are published atomically, so a job watching the inbox never sees a partial delivery.
    """
    spark = lines.sparkSession
    if list_names(spark, inbox_dir):
        existing_files = (
            spark.read.format("binaryFile")
            .load(inbox_dir, recursiveFileLookup=True)
            .select(delivery_name())
        )
        lines = anti_join(lines, existing_files, "file_name")
    with publishing(spark, f"{inbox_dir}/restored-{uuid.uuid4().hex}") as staging_dir:
        _split_into_chunks(lines).write.option("maxRecordsPerFile", 0).partitionBy(
            "file_name", "piece"
        ).text(staging_dir)
    return inbox_dir


@contextmanager
def restored_inbox(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> Iterator[str]:
    """Yield an inbox restored from the archive in ``data_dir``, kept under ``keep_in`` if set, otherwise temporary."""
    with scratch_block():
        parent_dir = keep_in or scratch_folder(spark, "deliveries")
        yield restore_deliveries(
            read_table(spark, data_dir, "trip_csv_lines"), f"{parent_dir}/inbox"
        )


def _split_into_chunks(lines: DataFrame) -> DataFrame:
    """Repartition non-blank lines into chunks so that large deliveries are written in parallel.

    Deliveries are split by line number, and a header row is added to each chunk after the first.
    """
    chunked_lines = drop_blank_lines(lines).withColumn(
        "piece", F.expr(f"line_no div {rows_per_task(lines.sparkSession)}")
    )
    headers = (
        chunked_lines.select("file_name", "piece")
        .distinct()
        .withColumn("first_piece", F.min("piece").over(Window.partitionBy("file_name")))
        .filter("piece > first_piece")
        .select("file_name", "piece", F.lit(",".join(TRIP_COLUMNS)).alias("line_text"))
    )
    return (
        chunked_lines.unionByName(headers, allowMissingColumns=True)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", F.asc_nulls_first("line_no"))
        .select("file_name", "piece", "line_text")
    )
