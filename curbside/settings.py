"""Size thresholds for choosing between execution strategies.

All are regular Spark settings and can be overridden with ``--conf`` or ``spark.conf.set``.
"""

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.curbside.rowsPerTask"
BROADCAST_BYTES = "spark.curbside.broadcastBytes"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))
