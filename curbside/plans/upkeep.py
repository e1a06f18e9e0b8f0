"""Compact and vacuum stored tables to speed up reads and reclaim disk space."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from curbside.sources import files
from curbside.sources.stored import StoredTable

log = logging.getLogger(__name__)


class MaintenanceResult(NamedTuple):
    """Storage usage before and after maintenance, and the unused directories left for the table's owner to remove."""

    before: files.StorageUsage
    after: files.StorageUsage
    left_over: list[str]


def run_maintenance(spark: SparkSession, path: str) -> MaintenanceResult:
    """Compact an existing table and delete superseded data files, without changing any rows.

    Only directories written in this run are removed; those of earlier runs are reported instead.
    Existing readers must reopen the table. Safe to rerun if interrupted at any point.
    """
    table = StoredTable.open(spark, path)
    usage_before = files.get_storage_usage(spark, f"{table.path}/data")
    table.compact()
    remaining_paths = files.remove_owned_paths(spark, table.unused_folders())
    usage_after = files.get_storage_usage(spark, f"{table.path}/data")
    log.info(
        "%s had %d files of %d bytes, and has %d files of %d bytes",
        path,
        *usage_before,
        *usage_after,
    )
    return MaintenanceResult(usage_before, usage_after, remaining_paths)
