"""Maintaining the current version of every trip by upserting from the meter feed.

Each message is a full trip record. The latest message for a trip is chosen by ``sent_at``,
with ties broken by the highest ``message_id``. Both are stored with each row, so merges are
idempotent and independent of order and batching.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.trips import has_trip_key, pickup_date
from curbside.operators.joins import join_on
from curbside.operators.versions import get_latest_records
from curbside.schema import FEED_SCHEMA, TRIP_KEY
from curbside.sources.stored import StoredTable, by_date

# Messages without ``sent_at`` sort as older than the others, and rows that predate the feed sort as oldest.
_VERSION = ("sent_at", "message_id")


class CurrentTrips:
    """The trip table under ``base_path``, partitioned by pickup date, and a quarantine for invalid messages."""

    def __init__(self, spark: SparkSession, base_path: str):
        partitioning = by_date("pickup_datetime")
        self.table = StoredTable(
            spark, f"{base_path}/trips", FEED_SCHEMA, partitioning, TRIP_KEY, _VERSION
        )
        self.quarantine = StoredTable(
            spark, f"{base_path}/quarantine", FEED_SCHEMA, by_date("sent_at")
        )

    def start_from(self, trips: DataFrame) -> None:
        """Load the trips that predate the feed, including duplicates. Subsequent calls are no-ops."""
        initial_trips = trips.selectExpr(
            "bigint(NULL) AS message_id", "cast(NULL AS timestamp_ntz) AS sent_at", "*"
        )
        self.table.append(initial_trips, ["/earlier trips"])

    def merge(self, feed: DataFrame, inputs: Collection[str] = ()) -> None:
        """Upsert feed messages and quarantine those without a trip key.

        Only the latest message per trip is written, regardless of table size. Pass ``inputs``
        to skip a repeated merge; the merge is idempotent either way.
        """
        invalid_messages = feed.filter(~has_trip_key()).select(*FEED_SCHEMA.names)
        self.quarantine.append(
            invalid_messages.subtract(self.quarantine.read_beside(invalid_messages)),
            inputs,
        )
        self.table.upsert(
            get_latest_records(feed.filter(has_trip_key()), TRIP_KEY, _VERSION), inputs
        )

    def storage_by_date(self) -> DataFrame:
        """Return current trip totals per pickup date, with stored row and file counts that include superseded data."""
        trips_by_date = self.table.read().groupBy(pickup_date())
        counts = F.count("*").alias("trip_count"), F.count("message_id").alias(
            "feed_rows"
        )
        reader = self.table.spark.read.schema(FEED_SCHEMA).option(
            "recursiveFileLookup", True
        )
        records = reader.parquet(f"{self.table.path}/data").select(
            pickup_date(), "_metadata.file_path"
        )
        storage_stats = records.groupBy("pickup_date").agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("file_path").alias("file_count"),
        )
        return join_on(
            trips_by_date.agg(*counts, F.sum("trip_time_in_secs").alias("total_secs")),
            storage_stats,
            ["pickup_date"],
        )
