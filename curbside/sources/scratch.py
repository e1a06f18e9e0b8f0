"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.files import TemporaryFolder

_block_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "scratch folders of the innermost block"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, scoped to the enclosing :func:`scratch_block` or the application."""
    folder = TemporaryFolder(spark, shared_folder(spark), f"curbside-{label}")
    _block_scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_block() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created inside the ``with`` block when it exits.

    Yields a variant of :func:`stage` for results that must outlive the block.
    """
    folders: list[TemporaryFolder] = []
    outer_context = copy_context()
    token = _block_scratch_folders.set(folders)
    try:
        yield lambda rows: outer_context.copy().run(stage, rows)
    finally:
        _block_scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    This truncates the lineage. Unlike a cache, the table survives executor loss, and unlike
    an RDD checkpoint, it supports column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
