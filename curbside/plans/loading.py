"""Jobs that ingest each delivered CSV file exactly once.

A stored table commits its rows and the names of their source files atomically, so the two
stay consistent even if a run is interrupted. Files are identified by their path relative
to the inbox and must not change once delivered.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.clock import format_month
from curbside.operators.totals import merge_totals
from curbside.reports.vendors import TOTALS_SCHEMA, trip_means, trip_totals
from curbside.schema import LINE_SCHEMA, TRIP_SCHEMA
from curbside.sources.csv import list_deliveries, read_deliveries
from curbside.sources.stored import StoredTable, by_month
from curbside.sources.tables import FILES_PER_BATCH

log = logging.getLogger(__name__)


def _iter_new_delivery_batches(
    table: StoredTable, inbox: str, max_files: int | None, files_per_commit: int
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield ``(files, trips)`` batches for the files not yet ingested into ``table``."""
    pending_files = table.pending(list_deliveries(table.spark, inbox))
    log.info("%d files in %s are new to %s", len(pending_files), inbox, table.path)
    files_to_load = pending_files[:max_files]
    for start in range(0, len(files_to_load), files_per_commit):
        files = files_to_load[start : start + files_per_commit]
        yield files, read_deliveries(table.spark, inbox, files)


class DeliveredTrips:
    """Table of all raw delivered trips with their ``file_name``, partitioned by pickup month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*TRIP_SCHEMA, LINE_SCHEMA["file_name"]])
        self.table = StoredTable(spark, path, schema, by_month("pickup_datetime"))

    def load(
        self,
        inbox: str,
        max_files: int | None = None,
        files_per_commit: int = FILES_PER_BATCH,
    ) -> list[str]:
        """Load the new files in ``inbox`` and return their names.

        ``max_files`` caps the run so that it fits a batch window; the next run resumes from there.
        """
        loaded_files = []
        for files, trips in _iter_new_delivery_batches(
            self.table, inbox, max_files, files_per_commit
        ):
            self.table.append(trips, files)
            loaded_files += files
        return loaded_files

    def summary(self) -> DataFrame:
        """Return the trip count and total seconds per file and pickup month, for reconciling with the sender."""
        grouped = self.table.read().groupBy(
            "file_name", format_month("pickup_datetime").alias("pickup_month")
        )
        return grouped.agg(
            F.count("*").alias("trip_count"),
            F.sum("trip_time_in_secs").alias("total_secs"),
        )


class VendorReport:
    """Stored vendor totals, updated incrementally from new deliveries without rescanning earlier trips."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, f"vendor_id string, {TOTALS_SCHEMA}, new_trips bigint"
        )

    def start_from(self, trips: DataFrame) -> None:
        """Initialize the totals from the existing trips. Only the first call has an effect."""
        self._add(
            trip_totals(trips, "vendor_id").withColumn("new_trips", F.lit(0)),
            ["/earlier trips"],
        )

    def refresh(self, inbox: str) -> list[str]:
        """Merge the new files in ``inbox`` into the totals and return their names."""
        loaded_files = []
        for files, trips in _iter_new_delivery_batches(
            self.table, inbox, None, FILES_PER_BATCH
        ):
            self._add(
                trip_totals(trips, "vendor_id").withColumn(
                    "new_trips", F.col("trip_count")
                ),
                files,
            )
            loaded_files += files
        return loaded_files

    def averages(self) -> DataFrame:
        """Return each vendor's initial and newly delivered trip counts, and the means over all its trips."""
        means = [mean.alias(name) for name, mean in trip_means().items()]
        old_trips = F.expr("trip_count - new_trips AS old_trips")
        return self.table.read().select("vendor_id", old_trips, "new_trips", *means)

    def _add(self, totals: DataFrame, inputs: list[str]) -> None:
        self.table.merge(
            totals,
            lambda existing, updates: merge_totals(existing, updates, ["vendor_id"]),
            inputs,
        )
