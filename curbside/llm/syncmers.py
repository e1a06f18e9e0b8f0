"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer (``k`` consecutive bytes) is an anchor if its first or last s-mer has the minimum hash of all
its s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors at any
position, and every passage of ``2k - s - 1`` bytes contains at least one. No shuffle is required.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from curbside.llm import arrays
from curbside.llm.tasks import make_arrow_udf

# Number of positions hashed per iteration, sized to keep the working arrays in the CPU cache.
_STRIDE = 1 << 15


@dataclass(frozen=True)
class Syncmers:
    """Syncmer column functions for a given ``k`` and ``s``. Anchor density is about ``2 / (k - s + 1)``.

    Texts are read as UTF-8 bytes, null is treated as empty, and positions are zero-based byte offsets.
    """

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not 1 <= self.s <= min(8, self.k - 1):
            raise ValueError("s must be between 1 and 8, and below k")

    def anchors(self, text: Column | str) -> Column:
        """Return the ``position`` and 64-bit ``hash`` of every anchor in the text, ordered by position."""
        return make_arrow_udf(
            self._anchor_lists, "array<struct<position: long, hash: long>>"
        )(text)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's distinct 32-bit anchor hashes, sorted and base64-encoded.

        A text too short to have an anchor falls back to a hash of all its bytes, so it only matches identical text.
        """
        return make_arrow_udf(self._fingerprints, "string")(text)

    def shared_passages(self, text: Column | str, other: Column | str) -> Column:
        """Return the ``start``, ``other_start`` and ``length`` of each run of overlapping anchors found in both texts.

        Each anchor is matched to its first occurrence in ``other``. The actual shared passage may extend
        up to ``k - s`` bytes beyond the reported range on each side.
        """
        passages_udf = make_arrow_udf(
            self._passages,
            "array<struct<start: long, other_start: long, length: long>>",
        )
        return passages_udf(text, other)

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, position and hash of every anchor in a batch."""
        data, offsets = arrays.unpack_binary(texts)
        is_anchor = np.zeros(len(data), bool)
        for start in range(0, len(data), _STRIDE):
            smer_hashes = arrays.short_hashes(
                data[start : start + _STRIDE + self.k], self.s
            )
            minima = arrays.sliding_window_min(smer_hashes, self.k - self.s + 1)
            is_anchor[start : start + len(minima)] = (
                smer_hashes[: len(minima)] == minima
            ) | (smer_hashes[self.k - self.s :] == minima)
        tail_lengths = np.minimum(np.diff(offsets), self.k - 1)
        is_anchor[arrays.expand_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        starts = np.flatnonzero(is_anchor)
        rows = arrays.offsets_to_parent_indices(np.searchsorted(starts, offsets))
        return (
            rows,
            starts - offsets[rows],
            arrays.substring_hashes(data, starts, self.k),
        )

    def _anchor_lists(self, texts: pa.Array) -> pa.Array:
        rows, positions, hashes = self._find(texts)
        return arrays.build_struct_lists(
            len(texts), rows, {"position": positions, "hash": hashes.view(np.int64)}
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        rows, _, hashes = self._find(texts)
        keys = np.sort(rows << 32 | (hashes >> 32).astype(np.int64))
        keys = keys[arrays.run_start_mask(keys)]
        packed = arrays.pack_binary(
            keys.astype("<u4"), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        ).to_pylist()
        fingerprints = (
            anchors or xxhash.xxh32_digest(text.as_buffer() or b"")
            for anchors, text in zip(packed, texts)
        )
        return pa.array(map(base64.b64encode, fingerprints), pa.string())

    def _passages(self, texts: pa.Array, others: pa.Array) -> pa.Array:
        rows, starts, hashes = self._find(texts)
        other_rows, other_starts, other_hashes = self._find(others)
        keys = hashes + rows.astype(np.uint64)
        other_keys = other_hashes + other_rows.astype(np.uint64)
        match_idx = (
            pc.index_in(keys, value_set=pa.array(other_keys)).fill_null(-1).to_numpy()
        )
        rows = rows[match_idx >= 0]
        starts = starts[match_idx >= 0]
        other_starts = other_starts[match_idx[match_idx >= 0]]
        segment_ids = np.cumsum(np.diff(starts, prepend=0) > self.k)
        run_offsets = arrays.run_offsets(rows, other_starts - starts, segment_ids)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        length = starts[last] - starts[first] + self.k
        fields = {
            "start": starts[first],
            "other_start": other_starts[first],
            "length": length,
        }
        return arrays.build_struct_lists(len(texts), rows[first], fields)


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 for identical texts, 0 if disjoint or either is null."""
    return make_arrow_udf(_fingerprint_similarity_batch, "double")(fingerprint, other)


def _fingerprint_similarity_batch(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
    def decode_keys(column):
        hashes, offsets = arrays.unpack_binary(
            pa.array(map(base64.b64decode, column.fill_null("").to_pylist())), "<u4"
        )
        return arrays.offsets_to_parent_indices(offsets) << 32 | hashes

    all_keys = np.sort(np.concatenate([decode_keys(fingerprints), decode_keys(others)]))
    total_sizes = np.diff(np.searchsorted(all_keys, np.arange(len(others) + 1) << 32))
    intersection_sizes = np.bincount(
        all_keys[~arrays.run_start_mask(all_keys)] >> 32, minlength=len(others)
    )
    return pa.array(
        intersection_sizes / np.maximum(total_sizes - intersection_sizes, 1)
    )
