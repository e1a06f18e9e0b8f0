"""Content-defined selection of one substring, the anchor, from each sliding window of a text."""

from dataclasses import dataclass

import numpy as np

from curbside.llm import arrays

# Windows per batch, chosen so that a position within a batch fits in 16 bits.
_STRIDE = 1 << 15


@dataclass(frozen=True)
class Anchors:
    """Anchor selector for ``width``-byte windows. Each anchor starts within its window's first ``choices`` bytes.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): the position of the window's smallest
    t-mer (short substring) by hash, modulo ``choices``. Consecutive windows therefore usually share an anchor.
    """

    width: int
    choices: int

    def __post_init__(self):
        if not 1 <= self.width <= _STRIDE:
            raise ValueError(f"A window must have between 1 and {_STRIDE} bytes")

    @classmethod
    def sparse(cls, width: int) -> "Anchors":
        """Create a low-density selector whose anchors are still too long to repeat by chance.

        For 50-byte windows, anchors are 29 bytes long, with about one per 15 windows.
        """
        return cls(width, max(1, (width - 6) // 2))

    @property
    def spacing(self) -> float:
        """The mean number of windows per anchor."""
        return (2 * self.choices + 1) / 3

    def runs(self, data: np.ndarray, offsets: np.ndarray):
        """Return the row index, start, end and anchor hash of each run of windows that share an anchor."""
        anchor_length = self.width - self.choices + 1
        tmer_length = min(8, max(1, anchor_length - self.choices))
        anchor_positions = np.empty(len(data), np.int32)
        for start in range(0, len(data), _STRIDE):
            hashes = arrays.short_hashes(
                data[start : start + _STRIDE + self.width], tmer_length
            )
            positions = np.arange(len(hashes), dtype=np.uint32)
            minimizers = (
                arrays.sliding_window_min(
                    hashes >> 16 << 16 | positions, self.width - tmer_length + 1
                )
                & 0xFFFF
            )
            minimizers -= (
                (minimizers - positions[: len(minimizers)])
                // self.choices
                * self.choices
            )
            anchor_positions[start : start + len(minimizers)] = minimizers + start
        tail_lengths = np.minimum(np.diff(offsets), self.width - 1)
        anchor_positions[
            arrays.expand_ranges(offsets[1:] - tail_lengths, tail_lengths)
        ] = -1
        bounds = arrays.run_offsets(anchor_positions)
        valid_runs = np.flatnonzero(anchor_positions[bounds[:-1]] >= 0)
        starts = bounds[valid_runs]
        row_indices = arrays.offsets_to_parent_indices(np.searchsorted(starts, offsets))
        return (
            row_indices,
            starts,
            bounds[valid_runs + 1],
            arrays.substring_hashes(data, anchor_positions[starts], anchor_length),
        )
