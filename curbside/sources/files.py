"""File utilities built on the Hadoop FileSystem API, so they work on any shared storage."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_named_in_this_run: set[str] = set()


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute path, without scheme or host."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Return the sorted entry names in a folder, if it exists. ``hidden`` includes those that Spark ignores."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, then rename it to ``path``, which must not already exist.

    Readers never see a partially written file or folder.
    """
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f".draft-{uuid.uuid4().hex}"
    )
    yield staging_path
    file_system, target = _get_filesystem_and_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _get_filesystem_and_path(spark, staging_path)[1], target
    ):
        raise FileExistsError(f"{path} exists already")


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file containing ``content``."""
    with publishing(spark, path) as staging_path:
        file_system, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(content)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes_atomically(spark, path, text.encode())


def get_storage_usage(spark: SparkSession, folder: str) -> StorageUsage:
    """Return the count and total size of the data files under a folder, if it exists. Reads metadata only."""
    if not exists(spark, folder):
        return StorageUsage(0, 0)
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return StorageUsage(
        *files_df.selectExpr("count(*)", "zeroifnull(sum(length))").first()
    )


def allocate_owned_folder(parent: str, label: str) -> str:
    """Return a unique folder path under ``parent`` whose children :func:`remove_owned_paths` may delete."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    _named_in_this_run.add(path)
    return path


def remove_owned_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the ``paths`` directly under this run's :func:`allocate_owned_folder` folders; return those skipped."""
    skipped_paths = []
    for path in paths:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        if posixpath.dirname(path) in _named_in_this_run and not posixpath.basename(
            path
        ).startswith("."):
            file_system.delete(hadoop_path, True)
        else:
            skipped_paths.append(path)
    return skipped_paths


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
