"""Streaming jobs on the meter feed, in which any message can be redelivered at any time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import hour_start
from curbside.functions.trips import is_zero_trip
from curbside.models.duration import fit_linear
from curbside.models.features import DURATION_COLUMN, with_features
from curbside.models.linear import LinearModel
from curbside.operators.totals import merge_totals
from curbside.plans.corrections import CurrentTrips
from curbside.quality.cleaning import clean_trips
from curbside.schema import FEED_SCHEMA
from curbside.sources.scratch import stage
from curbside.sources.stored import StoredTable, by_date, by_month
from curbside.streaming.job import StreamJob


def deduplicate_messages(batch: DataFrame, seen_table: StoredTable) -> DataFrame:
    """Deduplicate ``batch`` and drop messages already in ``seen_table``, which is partitioned by send date.

    A redelivery is an exact duplicate, so only the date partitions present in the batch are scanned.
    """
    seen_ids = seen_table.read_beside(batch).select("message_id")
    return batch.distinct().join(seen_ids, "message_id", "left_anti")


class FeedUpsert(StreamJob):
    """Maintains the latest version of every trip in the feed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = CurrentTrips(spark, folder)
        self.tables += [self.trips.table, self.trips.quarantine]

    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        self.trips.merge(batch, inputs)

    def result(self) -> DataFrame:
        return self.trips.table.read()


class ZeroTripMonitor(StreamJob):
    """Tracks each vendor's hourly share of zero trips and records those messages in an audit table."""

    _KEYS = ("sent_hour", "vendor_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self._table(
            "seen", "message_id bigint, sent_at timestamp_ntz", by_date("sent_at")
        )
        self.audit = self._table("audit", FEED_SCHEMA, by_month("sent_at"))
        self.hours = self._table(
            "hours",
            "sent_hour timestamp_ntz, vendor_id string, message_count bigint, zero_count bigint",
            by_month("sent_hour"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset="sent_at")

    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        messages = stage(deduplicate_messages(batch, self.seen))
        counts = messages.groupBy(
            hour_start("sent_at").alias("sent_hour"), "vendor_id"
        ).agg(
            F.count("*").alias("message_count"),
            F.count_if(is_zero_trip()).alias("zero_count"),
        )
        self.hours.merge(
            counts,
            lambda existing, new: merge_totals(existing, new, self._KEYS),
            inputs,
        )
        self.audit.append(messages.filter(is_zero_trip()), inputs)
        # Mark messages as seen last, so that a replayed batch deduplicates to the same messages.
        self.seen.append(messages, inputs)

    def result(self) -> DataFrame:
        return self.hours.read().withColumn(
            "zero_share", F.expr("zero_count / message_count")
        )


class DurationScoring(StreamJob):
    """Predicts the trip duration for every clean feed message, using a model saved with the job."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model_dir = f"{folder}/model"
        schema = f"message_id bigint, sent_at timestamp_ntz, {DURATION_COLUMN} int, prediction double"
        self.predictions = self._table("predictions", schema, by_date("sent_at"))

    def train(self, trips: DataFrame) -> None:
        """Fit the model on all clean ``trips`` and save it, unless a saved model already exists."""
        if not LinearModel.is_saved(self.spark, self.model_dir):
            fit_linear(with_features(clean_trips(trips))).model.save(
                self.spark, self.model_dir
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        model = LinearModel.load(self.spark, self.model_dir)
        return model.transform(with_features(clean_trips(stream))).select(
            *self.predictions.schema.names
        )

    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        self.predictions.append(deduplicate_messages(batch, self.predictions), inputs)

    def result(self) -> DataFrame:
        return self.predictions.read().drop("sent_at")
