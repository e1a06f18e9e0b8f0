"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

The BWT is run-length encoded, and the suffix array is sampled only at run boundaries (Gagie,
Navarro and Prezza, 2018). Patterns are matched by backward search. A match is extended while the
BWT symbol equals the next pattern byte; on a mismatch, the longest match resumes from the boundary
of the nearest run of that byte above or below (Boucher et al., "PHONI", 2021).

One index concatenates many numbered collections of strings. Each has its own alphabet, so a
pattern only matches its own collection, while the search is vectorized across all patterns.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbside.llm import arrays

# Sentinel symbols outside the byte range, followed by the alphabet size.
_END_OF_STRING, _END_OF_COLLECTION, _END_OF_PATTERN, _ALPHABET = range(256, 260)

_SYMBOLS_IN_FIRST_SORT = 5

# Long patterns are split into overlapping lanes, each computing the results for this many positions.
_LANE_SIZE = 256


class StringBatch(NamedTuple):
    """Non-empty byte strings stored as a flat buffer with offsets, sorted by collection id."""

    data: np.ndarray
    offsets: np.ndarray
    collections: np.ndarray


class RunLengthIndex:
    """Run-length encoded BWT of a batch of strings, with runs sorted by symbol and then by row."""

    def __init__(self, strings: StringBatch):
        is_collection_end = np.roll(arrays.run_start_mask(strings.collections), -1)
        self._text = _append_terminators(
            strings, np.where(is_collection_end, _END_OF_COLLECTION, _END_OF_STRING)
        )
        collection_ids = np.repeat(strings.collections, np.diff(strings.offsets) + 1)
        suffix_array = _build_suffix_array(self._text, collection_ids)

        bwt = collection_ids * _ALPHABET + self._text[suffix_array - 1]
        run_offsets = arrays.run_offsets(bwt)
        keys = bwt[run_offsets[:-1]] * len(suffix_array) + run_offsets[:-1]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._lengths = np.diff(run_offsets)[order]
        # LF mapping of the first row of each run.
        self._targets = arrays.lengths_to_offsets(self._lengths)
        # Each run's symbol and the text positions of its first and last occurrence. Appended values are sentinels.
        self._heads = np.append(self._keys // len(suffix_array), -1)
        self._first_samples = np.append(suffix_array[run_offsets[order]] - 1, 0)
        self._last_samples = suffix_array[run_offsets[order + 1] - 1] - 1

    @property
    def runs(self) -> int:
        """The number of BWT runs, which scales with the amount of distinct content rather than total length."""
        return len(self._keys)

    def matching_statistics(self, patterns: StringBatch, max_length: int) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, capped at ``max_length``."""
        pattern = np.append(
            _append_terminators(patterns, _END_OF_PATTERN),
            np.zeros(max_length, np.uint16),
        )
        sizes = np.diff(patterns.offsets)
        lane_counts = -(-sizes // _LANE_SIZE)
        pattern_idx = np.repeat(np.arange(len(sizes)), lane_counts)
        lane_starts = arrays.expand_ranges(0, lane_counts) * _LANE_SIZE
        lane_lengths = np.minimum(
            sizes[pattern_idx] - lane_starts, _LANE_SIZE + max_length - 1
        )
        longest_first = np.argsort(-lane_lengths, kind="stable")
        positions = (
            patterns.offsets[pattern_idx] + pattern_idx + lane_starts + lane_lengths
        )[longest_first]
        alphabet_offsets = patterns.collections[pattern_idx[longest_first]] * _ALPHABET

        statistics = np.zeros(len(pattern), np.int32)
        pattern_windows = sliding_window_view(pattern, max_length + 1)
        text_windows = sliding_window_view(
            np.append(self._text, np.zeros(max_length, np.uint16)), max_length + 1
        )
        row = match_length = np.zeros(len(positions), np.int64)
        for num_active in np.cumsum(np.bincount(lane_lengths)[::-1])[-2::-1]:
            positions = positions[:num_active] - 1
            symbol = alphabet_offsets[:num_active] + pattern[positions]
            search_key = symbol * len(self._text) + row[:num_active]
            run = self._keys.searchsorted(search_key, "right") - 1
            offset_in_run = search_key - self._keys[run]
            row = self._targets[run] + offset_in_run
            match_length = np.minimum(match_length[:num_active] + 1, max_length)
            mismatches = np.flatnonzero(
                (offset_in_run >= self._lengths[run]) | (run < 0)
            )
            if len(mismatches):
                above = run[mismatches]
                below = run[mismatches] + 1
                symbol = symbol[mismatches]
                suffix = pattern_windows[positions[mismatches]]
                lcp_above = _common_prefix_length(
                    suffix, text_windows[self._last_samples[above]]
                ) * (self._heads[above] == symbol)
                lcp_below = _common_prefix_length(
                    suffix, text_windows[self._first_samples[below]]
                ) * (self._heads[below] == symbol)
                row[mismatches] = (
                    self._targets[below] - (lcp_above >= lcp_below)
                ) % len(self._text)
                match_length[mismatches] = np.maximum(lcp_above, lcp_below)
            statistics[positions] = match_length
        return np.delete(
            statistics[:-max_length], patterns.offsets[1:] + np.arange(len(sizes))
        )


def _append_terminators(strings: StringBatch, terminators) -> np.ndarray:
    return np.insert(strings.data.astype(np.uint16), strings.offsets[1:], terminators)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of rows, ignoring the last column."""
    is_mismatch = left != right
    is_mismatch[:, -1] = True
    return is_mismatch.argmax(axis=1)


def _build_suffix_array(text: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by collection and text using prefix doubling, re-sorting only those that are still tied."""
    keys = collection_ids.astype(np.int64)
    prefix_length = _SYMBOLS_IN_FIRST_SORT
    for shift in range(prefix_length):
        keys *= _ALPHABET
        keys += np.roll(text, -shift)
    suffix_array = np.arange(len(text))
    tied_rows = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    while len(tied_rows):
        order = np.argsort(keys)
        suffix_array[tied_rows] = sorted_suffixes = suffix_array[tied_rows][order]
        is_run_start = arrays.run_start_mask(keys[order])
        rank[sorted_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            rank[suffix_array[tied_rows]] * len(text)
            + rank[suffix_array[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
