"""Joining a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from curbside.operators.skew import find_skewed_keys, key_hash
from curbside.settings import broadcast_bytes
from curbside.sources.tables import inline_table

# Estimated per-row overhead and per-field size in a join's hash table.
_ROW_BYTES = 48
_FIELD_BYTES = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the estimated size of ``table``, including variable-length fields, fits the broadcast limit."""
    row_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes(
        table.sparkSession
    )


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join on ``keys``, preserving the column order of ``rows``. The join is null-safe by default."""
    aliases = {key: f"_table_{key}" for key in keys}
    condition = [
        F.expr(f"`{key}` {'<=>' if match_nulls else '='} `{alias}`")
        for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``. The join is null-safe by default.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result has the columns
    of ``rows``, then the table's non-key columns.

    If ``table`` fits the broadcast limit, it is broadcast and ``rows`` is not shuffled.
    Otherwise both sides are shuffled, and skewed keys are salted across several tasks.
    ``table`` is evaluated twice, so stage it first if it is expensive to compute.
    """
    join = partial(join_on, how=how, match_nulls=match_nulls)
    if fits_broadcast(table):
        return join(rows, F.broadcast(table), keys)
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys).distinct()
    skewed_keys = find_skewed_keys(rows, keys)
    if not skewed_keys:
        return join(rows, table, keys)

    # Safe to broadcast: the number of skewed keys is bounded regardless of data size.
    salt_counts = F.broadcast(
        inline_table(rows.sparkSession, skewed_keys.items(), "_hash bigint, _tasks int")
    )
    num_salts = F.coalesce("_tasks", F.lit(1))

    def add_salt(df, salt):
        joined = df.join(
            salt_counts, key_hash(keys, rows.schema) == F.col("_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hash", "_tasks")

    # Including the input partition ID in the hash spreads duplicate rows too. Unlike a random
    # salt, this one is deterministic across task retries.
    row_salt = F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
    salted_rows = add_salt(rows, F.when(num_salts > 1, row_salt).otherwise(0))
    salted_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join(salted_rows, salted_table, [*keys, "_salt"]).drop("_salt")


def anti_join(rows: DataFrame, excluded: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``excluded``. Null keys on either side never match."""
    return lookup_join(
        rows, excluded.select(*keys), keys, "left_anti", match_nulls=False
    )
