"""Parquet tables with exactly-once updates across job failures and reruns.

Plain Parquet folders cannot guarantee this: a retried append duplicates rows, and an
interrupted overwrite loses them. Here every update writes a new folder and then publishes
one small commit file, which records the folder's contents and the inputs (files or
micro-batches) that produced it::

    <table>/commits/00000000.json
    <table>/data/<id>/part=<partition>/*.parquet

Readers see the previous snapshot until the commit file appears. Files are never overwritten.
A table supports one writer at a time.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.operators.joins import join_on
from curbside.operators.versions import overlay, upsert_bucketed, estimate_upsert_counts
from curbside.sources import files
from curbside.sources.commits import CommitLog
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.tables import inline_table

ROWS_PER_COMPACT_FILE = 2_000_000

_COMPACT = "compact"


def by_date(timestamp_column: str) -> str:
    """Return a SQL expression that partitions by a column's calendar date."""
    return f"to_date({timestamp_column})"


def by_month(timestamp_column: str) -> str:
    """Return a SQL expression that partitions by a column's month, as ``yyyy-MM``."""
    return f"left(string(to_date({timestamp_column})), 7)"


class StoredTable:
    """A table at ``path``, partitioned by ``partition``, a low-cardinality SQL expression such as a date or month.

    To support :meth:`upsert`, a table also needs its ``key`` columns and the ``version`` columns
    that determine the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str | StructType,
        partition: str = "'all'",
        key: Sequence[str] = (),
        version: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self._layout = {
            "partition": partition,
            "key": list(key),
            "version": list(version),
        }
        self._log = CommitLog(spark, f"{self.path}/commits")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using the schema and layout recorded in its commit log."""
        layout = CommitLog(spark, f"{path}/commits").state().layout
        if not layout:
            raise FileNotFoundError(f"{path} is not a stored table")
        return cls(
            spark, path, **layout | {"columns": StructType.fromJson(layout["columns"])}
        )

    def pending(self, inputs: Iterable[str]) -> list[str]:
        """Return the ``inputs`` that have not been committed yet."""
        return self._log.state().pending(inputs)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        state = self._log.state()
        selected_partitions = state.folders if partitions is None else partitions
        base = self._read_folders(
            [
                folder
                for name in selected_partitions
                for folder in state.folders.get(name, [])
            ]
        )
        if not state.deltas:
            return base
        changes = self._read_folders(state.deltas)
        if partitions is not None:
            changes = changes.filter(self._partition().isin(list(partitions)))
        return overlay(base, changes, self._layout["key"], self._layout["version"])

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the committed rows of the partitions that occur in ``df``."""
        return self.read(self._partitions_of(df) if self._log.state().folders else [])

    def read_last_changed(self) -> DataFrame:
        """Read the committed rows of the partitions that the latest inputs were merged into or appended to."""
        return self.read(self._log.state().last_changed)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._commit(
            replaced=list(self._log.state().folders),
            added=self._write(self._divided(df)),
            folded=True,
        )

    def append(self, df: DataFrame, inputs: Collection[str] = ()) -> None:
        """Append ``df``, unless its ``inputs`` are already committed."""
        if not self._holds(inputs):
            self._commit(inputs, added=self._write(self._divided(df)))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        inputs: Collection[str] = (),
    ) -> None:
        """Merge ``changes`` into the affected partitions, unless their ``inputs`` are already committed.

        ``merge_fn(existing, changes)`` returns the new contents of those partitions; if none of them
        exists yet, the changes are written as is. Other partitions are not read.
        """
        if self._holds(inputs):
            return
        with scratch_block():
            replaced = []
            if existing_partitions := self._log.state().folders:
                changes = stage(changes)
                replaced = [
                    name
                    for name in self._partitions_of(changes)
                    if name in existing_partitions
                ]
            merged = merge_fn(self.read(replaced), changes) if replaced else changes
            self._commit(
                inputs,
                replaced,
                self._write(self._divided(merged).hint("rebalance", "part")),
            )

    def upsert(self, changes: DataFrame, inputs: Collection[str] = ()) -> None:
        """Upsert ``changes``, which must have unique keys, unless their ``inputs`` are already committed.

        Only the changes are written, however many partitions they span, and no existing data is read. They
        are merged on read until :meth:`compact` applies them. A row's key must determine its partition.
        """
        if self._holds(inputs):
            return
        if self._log.state().folders:
            delta = changes.to(self.schema).withColumn("part", F.lit("changes"))
            self._commit(inputs, deltas=self._write(delta).values())
        else:
            self._commit(
                inputs,
                added=self._write(self._divided(changes).hint("rebalance", "part")),
            )

    def compact(self) -> None:
        """Apply all upsert deltas and rewrite each partition changed since the last compaction into a few files.

        Both steps share a single shuffle of the rows.
        """
        state = self._log.state()
        changes = self._divided(self._read_folders(state.deltas))
        dirty = {
            name
            for name, folders in state.folders.items()
            if not folders[-1].startswith(f"data/{_COMPACT}")
        }
        dirty.update(self._partitions_of(changes))
        if not dirty:
            return
        base = self._divided(
            self._read_folders(
                [folder for name in dirty for folder in state.folders.get(name, [])]
            )
        )
        file_counts = F.broadcast(self._files_needed(base, changes))
        base, changes = (join_on(df, file_counts, ["part"]) for df in (base, changes))
        if state.deltas:
            compacted = upsert_bucketed(
                base,
                changes,
                self._layout["key"],
                self._layout["version"],
                "part",
                "_files",
            )
        else:
            compacted = base.repartition(
                "part", F.pmod(F.hash(*self.schema.names), "_files")
            ).drop("_files")
        self._commit(
            replaced=dirty & state.folders.keys(),
            added=self._write(compacted, _COMPACT),
            folded=True,
        )

    def unused_folders(self) -> list[str]:
        """List the folders superseded by later commits or orphaned by interrupted runs."""
        state = self._log.state()
        referenced = {
            folder
            for folders in (*state.folders.values(), state.deltas)
            for folder in folders
        }
        write_dirs = (
            f"data/{name}" for name in files.list_names(self.spark, f"{self.path}/data")
        )
        all_folders = (
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir).values()
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _files_needed(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the target ``_files`` count per ``part``. Subtract replaced rows only where that can save a file."""
        base_counts, change_counts = (
            Counter(dict(df.groupBy("part").count().collect()))
            for df in (base, changes)
        )
        row_counts = dict(base_counts + change_counts)
        if large_partitions := [
            name for name in change_counts if row_counts[name] > ROWS_PER_COMPACT_FILE
        ]:
            filtered_dfs = (
                df.filter(F.col("part").isin(large_partitions))
                for df in (base, changes)
            )
            row_counts.update(
                estimate_upsert_counts(
                    *filtered_dfs, self._layout["key"], "part"
                ).collect()
            )
        file_counts = [
            (name, math.ceil(count / ROWS_PER_COMPACT_FILE))
            for name, count in row_counts.items()
        ]
        return inline_table(self.spark, file_counts, "part string, _files int")

    def _holds(self, inputs: Collection[str]) -> bool:
        pending = self.pending(inputs)
        if 0 < len(pending) < len(inputs):
            raise ValueError(
                f"Some of the inputs are already in {self.path}; pass only the pending ones"
            )
        return bool(inputs) and not pending

    def _partition(self) -> Column:
        return F.expr(f"nvl(string({self._layout['partition']}), 'none')")

    def _divided(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn("part", self._partition())

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select(self._partition()).distinct().collect()]

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = (
            name
            for name in files.list_names(self.spark, f"{self.path}/{write_dir}")
            if name.startswith("part=")
        )
        return {
            unquote(name.removeprefix("part=")): f"{write_dir}/{name}" for name in names
        }

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, label: str = "rows") -> dict[str, str]:
        """Write ``df`` to a new folder and return its partition subfolders, keyed by ``part``."""
        folder = files.allocate_owned_folder(f"{self.path}/data", label)
        df.write.partitionBy("part").parquet(folder)
        return self._partition_folders(folder.removeprefix(f"{self.path}/"))

    def _commit(
        self, inputs=(), replaced=(), added=(), deltas=(), folded: bool = False
    ) -> None:
        """Publish a commit recording the replaced partitions, the new folders, and whether all deltas are applied."""
        commit = {
            "inputs": list(inputs),
            "replaced": list(replaced),
            "added": dict(added),
            "deltas": list(deltas),
        }
        self._log.publish(
            commit
            | {
                "folded": folded,
                "layout": self._layout | {"columns": self.schema.jsonValue()},
            }
        )


def write_stored(df: DataFrame, path: str, partition: str = "'all'") -> DataFrame:
    """Replace the contents of the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema, partition)
    table.replace(df)
    return table.read()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the stored table at ``path``."""
    return StoredTable.open(spark, path).read()
