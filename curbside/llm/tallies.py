"""Distributed key counting across the blocks of a corpus, using packed rows and bounded group sizes.

Keys are hashed into as many buckets as there are blocks. Each block pre-aggregates its keys, sends them to their
buckets, and receives totals only for shared keys. Even a key found in every text costs just one entry per block.

With very many blocks, each row would hold a single key and a hot key's bucket would receive a row from every
block. In that case the counts go through *relays*: intermediate aggregators that each sum a range of buckets
for a range of blocks. This limits every group to about sqrt(number of blocks) rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.tasks import map_cogroups, map_groups

# Returns a block's 64-bit keys, and either the document id for each key or None.
KeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]

# Maximum block count for single-level aggregation. Relays add two shuffles and do not affect the result.
MAX_DIRECT_BLOCKS = 1 << 14

_ROWS = "block int, bucket int, keys binary, counts binary, owners binary"
_MAX_COUNT = np.iinfo(np.uint32).max


class Tally(NamedTuple):
    """Keys with their counts and, unless ``owners`` is empty, the minimum document id for each key."""

    keys: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    def take(self, entries: np.ndarray) -> "Tally":
        """Return the entries at the given indices."""
        return Tally(*(values[entries] if len(values) else values for values in self))

    def summed(self, run_starts: np.ndarray) -> "Tally":
        """Aggregate each run of equal keys into one entry, summing the counts and taking the minimum owner."""
        owners = (
            np.minimum.reduceat(self.owners, run_starts)
            if len(self.owners)
            else self.owners
        )
        return Tally(
            self.keys[run_starts],
            np.add.reduceat(self.counts, run_starts, dtype=np.int64),
            owners,
        )


class SharedKeys:
    """Lookup of corpus-wide counts and owners for the keys of one block."""

    def __init__(self, shared: Tally, num_buckets: int):
        self._index = pd.Index(shared.keys)
        self._shared = shared
        self._buckets = num_buckets

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each key."""
        return np.append(self._shared.counts, 1)[self._find(hashes)]

    def owners(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the shared keys in ``hashes`` and the minimum document id for each."""
        entries = self._find(hashes)
        shared_idx = np.flatnonzero(entries >= 0)
        return shared_idx, self._shared.owners[entries[shared_idx]]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(_to_bucketed_keys(hashes, self._buckets))


@dataclass(frozen=True)
class Census:
    """Plan for shuffling key counts from ``blocks`` blocks to their buckets and back, using ``tasks`` partitions."""

    blocks: int
    tasks: int
    span: int

    @classmethod
    def of(cls, num_blocks: int, num_tasks: int) -> "Census":
        """Create a plan, setting ``span`` to the number of blocks and buckets per relay, or 1 without relays."""
        return cls(
            num_blocks,
            num_tasks,
            1 if num_blocks <= MAX_DIRECT_BLOCKS else math.isqrt(num_blocks) + 1,
        )

    def answers(self, rows: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
        """Return the shared keys of each ``block`` in ``rows``, partitioned by block. Decode with :meth:`shared_keys`."""
        reports = map_groups(
            rows, ["block"], partial(self._report, extract_keys), _ROWS
        )
        totals_df = (
            self._answered(reports) if self.span == 1 else self._relayed(reports)
        )
        return totals_df.repartitionById(self.tasks, "block")

    def shared_keys(self, totals_table: pa.Table) -> SharedKeys:
        """Deserialize one block's rows from :meth:`answers` into a lookup."""
        return SharedKeys(_deserialize_tally(totals_table, self.span)[0], self.blocks)

    def _answered(self, reports: DataFrame) -> DataFrame:
        return map_groups(
            reports.repartitionById(self.tasks, "bucket"),
            ["bucket"],
            _aggregate_key_counts,
            _ROWS,
        )

    def _relayed(self, reports: DataFrame) -> DataFrame:
        """Aggregate in two levels. Blocks treat a relay as a single bucket, and buckets treat it as a single block."""

        def partition_by_relay(rows, relay_expr):
            return rows.withColumn(
                "relay", F.expr(relay_expr).cast("int")
            ).repartitionById(self.tasks, "relay")

        relay_partials_df = partition_by_relay(
            reports, f"block div {self.span} * {self.span} + bucket"
        )
        totals_df = self._answered(
            map_groups(relay_partials_df, ["relay"], self._pass_on, _ROWS)
        )
        relay_totals_df = partition_by_relay(
            totals_df, f"block * {self.span} + bucket div {self.span}"
        )
        return map_cogroups(
            relay_partials_df, relay_totals_df, ["relay"], self._pass_back, _ROWS
        )

    def _report(self, extract_keys: KeyExtractor, block: pa.Table):
        hashes, doc_ids = extract_keys(block)
        keys = _to_bucketed_keys(hashes, self.blocks)
        if doc_ids is None:
            block_counts = Tally(
                *np.unique(keys, return_counts=True), np.empty(0, np.int64)
            )
        else:
            order = np.argsort(keys)
            run_starts = arrays.run_offsets(keys[order])[:-1]
            owners = np.minimum.reduceat(doc_ids[order], run_starts)
            block_counts = Tally(
                keys[order[run_starts]],
                1 + (np.maximum.reduceat(doc_ids[order], run_starts) > owners),
                owners,
            )
        yield _build_key_count_rows(block["block"][0].as_py(), block_counts, self.span)

    def _pass_on(self, reports: pa.Table):
        partials, _ = _deserialize_tally(reports, self.span)
        ordered = partials.take(np.argsort(partials.keys))
        block_range_id = reports["block"][0].as_py() // self.span
        yield _build_key_count_rows(
            block_range_id,
            ordered.summed(arrays.run_offsets(ordered.keys)[:-1]),
            span=1,
        )

    def _pass_back(self, reports: pa.Table, totals_table: pa.Table):
        (partials, offsets), (totals, _) = _deserialize_tally(
            reports, self.span
        ), _deserialize_tally(totals_table, span=1)
        entries = pd.Index(totals.keys).get_indexer(partials.keys)
        shared_idx = np.flatnonzero(entries >= 0)
        yield _build_shared_key_rows(
            reports,
            totals.take(entries[shared_idx]),
            np.searchsorted(shared_idx, offsets),
            self.span,
        )


def _to_bucketed_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return 64-bit keys made of each hash's bucket id followed by its low 32 bits."""
    return (
        (hashes >> 32) * np.uint64(num_buckets) >> 32 << 32
        | hashes & np.uint64(0xFFFFFFFF)
    ).view(np.int64)


def _aggregate_key_counts(reports: pa.Table):
    partials, offsets = _deserialize_tally(reports, span=1)
    # Sorting keys with their indices packed into the low bits is several times faster than an argsort.
    ordered = np.sort(
        partials.keys.view(np.uint64) << 32
        | np.arange(len(partials.keys), dtype=np.uint64)
    )
    order = ordered.astype(np.uint32)
    run_offsets = arrays.run_offsets(ordered >> 32)
    totals = partials.take(order).summed(run_offsets[:-1])
    entries = np.empty(len(order), np.int64)
    entries[order] = np.repeat(
        np.where(totals.counts > 1, np.arange(len(run_offsets) - 1), -1),
        np.diff(run_offsets),
    )
    shared_idx = np.flatnonzero(entries >= 0)
    yield _build_shared_key_rows(
        reports,
        totals.take(entries[shared_idx]),
        np.searchsorted(shared_idx, offsets),
        span=1,
    )


def _build_key_count_rows(block: int, ordered: Tally, span: int) -> dict:
    """Pack a block's sorted key counts into one row per non-empty range of ``span`` buckets."""
    buckets = (ordered.keys >> 32) // span
    offsets = arrays.run_offsets(buckets)
    partition_cols = {
        "block": np.full(len(offsets) - 1, block),
        "bucket": buckets[offsets[:-1]],
    }
    return partition_cols | _serialize_tally(ordered, offsets, span)


def _build_shared_key_rows(
    reports: pa.Table, shared: Tally, offsets: np.ndarray, span: int
) -> dict:
    return {"block": reports["block"], "bucket": reports["bucket"]} | _serialize_tally(
        shared, offsets, span
    )


def _key_dtype(span: int) -> type:
    """Return the serialized key dtype. Keys in single-bucket rows omit the bucket id and fit in four bytes."""
    return np.uint32 if span == 1 else np.int64


def _serialize_tally(tally: Tally, offsets: np.ndarray, span: int) -> dict:
    return {
        "keys": arrays.pack_binary(tally.keys.astype(_key_dtype(span)), offsets),
        "counts": arrays.pack_binary(
            np.minimum(tally.counts, _MAX_COUNT).astype(np.uint32), offsets
        ),
        "owners": (
            arrays.pack_binary(tally.owners, offsets)
            if len(tally.owners)
            else pa.nulls(len(offsets) - 1, pa.binary())
        ),
    }


def _deserialize_tally(rows: pa.Table, span: int) -> tuple[Tally, np.ndarray]:
    keys, offsets = arrays.unpack_binary(rows["keys"], _key_dtype(span))
    if span == 1:
        keys = (
            np.repeat(
                rows["bucket"].to_numpy().astype(np.int64) << 32, np.diff(offsets)
            )
            | keys
        )
    return (
        Tally(
            keys,
            arrays.unpack_binary(rows["counts"], np.uint32)[0],
            arrays.unpack_binary(rows["owners"], np.int64)[0],
        ),
        offsets,
    )
