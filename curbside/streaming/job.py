"""Base class for streaming jobs.

Trips can arrive days late and must all be counted, so no watermark could safely evict
state. The jobs therefore do not use Spark's state store. Each micro-batch is aggregated
and merged into the affected partitions of a stored table or, when its changes span the
whole table, written as an upsert delta.

The stream's checkpoint replays an interrupted batch with the same batch ID, and each table
commits a batch ID only once. Together they provide exactly-once processing.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curbside.sources.commits import batch_input
from curbside.sources.files import exists, remove_owned_paths
from curbside.sources.scratch import scratch_block
from curbside.sources.stored import StoredTable

# Once a day at the default trigger interval.
BATCHES_BETWEEN_MAINTENANCE = 1440


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``folder``. They must be kept or deleted together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[StoredTable] = []
        self.batches_between_upkeep = BATCHES_BETWEEN_MAINTENANCE
        self._superseded: list[str] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level filters and projections, which Spark pushes down to the source."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        """Update the tables with one prepared micro-batch, identified in their commit logs by ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        checkpoint = f"{self.folder}/checkpoint"
        if not exists(self.spark, checkpoint) and not all(
            table.pending([batch_input(0)]) for table in self.tables
        ):
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint, so new batches would pass for old ones"
            )
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._take_in)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_block():
            self.apply(batch, [batch_input(batch_id)])
        if (batch_id + 1) % self.batches_between_upkeep == 0:
            self._keep_up()

    def _keep_up(self) -> None:
        """Compact the tables. Delete this run's superseded folders one cycle later, when no reader needs them."""
        remove_owned_paths(self.spark, self._superseded)
        for table in self.tables:
            table.compact()
        self._superseded = [
            folder for table in self.tables for folder in table.unused_folders()
        ]

    def _table(
        self, name: str, schema: str | StructType, *partition: str, **upsert_options
    ) -> StoredTable:
        self.tables.append(
            StoredTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                *partition,
                **upsert_options,
            )
        )
        return self.tables[-1]
