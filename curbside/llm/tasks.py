"""Helpers for running NumPy transforms in Spark tasks on size-limited Arrow batches.

A transform takes a batch or a group and yields mappings from column names to arrays.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.sources import files, scratch

BatchTransform = Callable[..., Iterable[Mapping]]

# Transforms need tens of bytes of working memory per byte of text in a batch.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LIBRARY_ARCHIVE = "curbside-tasks.zip"


def map_batches(
    df: DataFrame, transform: BatchTransform, output_schema: str
) -> DataFrame:
    """Apply ``transform`` to each Arrow batch of ``df`` without a shuffle."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, output_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(chunk, arrow_schema)
            for batch in batches
            for chunk in transform(batch)
        ),
        output_schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], transform: BatchTransform, output_schema: str
) -> DataFrame:
    """Apply ``transform`` to each group as a single Arrow table. The caller must keep groups small."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, output_schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _table(transform(group), arrow_schema), output_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    transform: BatchTransform,
    output_schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``transform`` to each pair of Arrow tables. Either side may be empty."""
    arrow_schema = _prepare_arrow_schema(left.sparkSession, output_schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: _table(
            transform(left_table, right_table), arrow_schema
        ),
        output_schema,
    )


def make_arrow_udf(func: Callable[..., pa.Array], return_type: str) -> Callable:
    """Wrap a function of Arrow arrays as a UDF for the active session."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch block in which successful writes delete their shuffle files without waiting for GC."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        with scratch.scratch_block() as materialize:
            yield materialize
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder and delete its upstream shuffle files."""
    with workspace(df.sparkSession) as materialize:
        return materialize(df)


def _table(chunks: Iterable[Mapping], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables(
        [schema.empty_table(), *(pa.table(chunk, schema) for chunk in chunks)]
    ).combine_chunks()


def _prepare_arrow_schema(spark: SparkSession, schema_ddl: str) -> pa.Schema:
    _prepare_session(spark)
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship this library to the executors once."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{files.TemporaryFolder(spark, scratch.shared_folder(spark), 'curbside-code').path}/{_LIBRARY_ARCHIVE}"
    files.write_bytes_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
