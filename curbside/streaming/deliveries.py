"""Streaming job that cleans CSV deliveries as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.execution import cached
from curbside.quality.cleaning import first_failed_rule
from curbside.schema import TRIP_SCHEMA
from curbside.sources.stored import by_month
from curbside.streaming.job import StreamJob


class DeliveryCleaning(StreamJob):
    """Routes each delivered trip to the clean table, or to the quarantine table with the first rule it failed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{TRIP_SCHEMA.toDDL()}, file_name string"
        partition_expr = by_month("pickup_datetime")
        self.clean = self._table("clean", schema, partition_expr)
        self.quarantine = self._table(
            "quarantine", f"{schema}, rule string", partition_expr
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("rule", first_failed_rule())

    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        with cached(batch):
            self.clean.append(batch.filter("rule IS NULL"), inputs)
            self.quarantine.append(batch.filter("rule IS NOT NULL"), inputs)

    def result(self) -> DataFrame:
        """Count trips by delivery and outcome, which is the failed rule's name or ``clean``."""
        valid = self.clean.read().select("file_name", F.lit("clean").alias("outcome"))
        rejected = self.quarantine.read().select(
            "file_name", F.col("rule").alias("outcome")
        )
        return (
            valid.unionByName(rejected)
            .groupBy("file_name", "outcome")
            .agg(F.count("*").alias("trip_count"))
        )
