"""Two partitioning strategies that bound how much of a corpus a task processes at once, regardless of skew.

:func:`with_shared_keys` provides each block of texts with those of its keys that also occur elsewhere.
:func:`assign_shards` groups rows by key and salts hot keys that are too large for one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.tallies import Census, KeyExtractor
from curbside.llm.tasks import BATCH_BYTES, BatchTransform, map_cogroups
from curbside.operators.joins import lookup_join
from curbside.settings import shuffle_partitions

SHARD_BYTES = 3 << 19

# More tasks are used if the session's shuffle partition count would give each task more bytes than this.
TASK_BYTES = 128 << 20

# Maximum factor by which the requested slice size is reduced when it exceeds the mean bytes per task.
_MAX_REFINEMENT = 8

_KEYS_PER_BLOCK = 1 << 20


def with_shared_keys(
    rows: DataFrame,
    extract_keys: KeyExtractor,
    transform: BatchTransform,
    columns: str,
    bytes_per_key: float = 6,
) -> DataFrame:
    """Hash ``rows`` into blocks, count keys globally, and apply ``transform`` to each block and its :class:`SharedKeys`.

    ``rows`` has a binary ``text`` column, with about one key per ``bytes_per_key`` bytes. The other
    columns identify a row, and rows are deduplicated on them.

    Rare hash collisions affect all blocks consistently, and can only make a key appear more
    widely shared than it is.
    """
    id_cols = rows.drop("text").columns
    total_bytes = rows.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    num_tasks, num_blocks = _plan_partitions(
        rows.sparkSession,
        total_bytes,
        min(BATCH_BYTES, int(_KEYS_PER_BLOCK * bytes_per_key)),
    )
    partitioned_df = rows.withColumn(
        "block", _hash_to_bucket(num_blocks, F.xxhash64(*id_cols))
    ).repartitionById(num_tasks, "block")
    row_number = F.row_number().over(
        Window.partitionBy("block", *id_cols).orderBy("block")
    )
    deduped_df = (
        partitioned_df.withColumn("copy", row_number).filter("copy = 1").drop("copy")
    )

    census = Census.of(num_blocks, num_tasks)
    shared_keys_df = census.answers(deduped_df, extract_keys)
    return map_cogroups(
        deduped_df,
        shared_keys_df,
        ["block"],
        lambda block, key_stats: transform(block, census.shared_keys(key_stats)),
        columns,
    )


def assign_shards(
    rows: DataFrame, key: str, salt: Column, slice_bytes: int
) -> DataFrame:
    """Add ``group``, ``sliced`` and ``shard`` to staged rows that have a ``weight`` in bytes.

    Rows with the same key form one group, unless they total more than ``slice_bytes``. Such hot keys are
    marked ``sliced`` and split by ``salt`` into groups of about that size, or smaller if tasks would otherwise
    be idle. A shard is a batch of whole groups that a task processes at once; the result is partitioned by shard.
    """
    total_bytes = rows.agg(F.sum("weight")).first()[0] or 0
    num_tasks, num_shards = _plan_partitions(
        rows.sparkSession, total_bytes, SHARD_BYTES
    )
    slice_bytes = min(
        slice_bytes, max(total_bytes // num_tasks, slice_bytes // _MAX_REFINEMENT, 1)
    )
    hot_keys_df = (
        rows.groupBy(key)
        .agg(F.ceil(F.sum("weight") / slice_bytes).alias("slices"))
        .filter("slices > 1")
    )
    group_id = F.xxhash64(key, F.pmod(salt, "slices"))
    shard_cols = {
        "group": group_id,
        "sliced": F.isnotnull("slices"),
        "shard": _hash_to_bucket(num_shards, group_id),
    }
    sharded_df = (
        lookup_join(rows, hot_keys_df, [key], "left", match_nulls=False)
        .withColumns(shard_cols)
        .drop("slices")
    )
    return sharded_df.repartitionById(num_tasks, "shard")


def _plan_partitions(
    spark: SparkSession, size: int, portion_bytes: int
) -> tuple[int, int]:
    """Return the task count and bucket count for ``size`` bytes.

    Buckets are assigned round-robin by id, so every task gets the same number. Hash partitioning
    so few values would overload some tasks and leave others empty.
    """
    num_tasks = max(size // TASK_BYTES + 1, shuffle_partitions(spark))
    return num_tasks, num_tasks * (size // (num_tasks * portion_bytes) + 1)


def _hash_to_bucket(num_buckets: int, hash_col: Column) -> Column:
    return F.pmod(hash_col, F.lit(num_buckets)).cast("int")
