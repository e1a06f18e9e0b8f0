"""Groups of shingle sets, each stored as its token union and a member-by-token bit matrix."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

# Token columns per matrix multiplication. Bounds memory use and keeps float32 counts exact.
_TOKEN_BATCH_SIZE = 8192


@dataclass(frozen=True)
class TokenGroup:
    """``holds[m, t]`` is true if member ``m`` contains ``union[t]``. ``sizes`` also counts unshared tokens."""

    sizes: np.ndarray
    union: np.ndarray
    holds: np.ndarray

    @classmethod
    def of_sets(cls, sizes: np.ndarray, token_sets: list[np.ndarray]) -> "TokenGroup":
        """Build a group from token sets and their full sizes."""
        union, columns = np.unique(np.concatenate(token_sets), return_inverse=True)
        membership = np.zeros((len(sizes), len(union)), bool)
        membership[
            np.repeat(np.arange(len(sizes)), list(map(len, token_sets))), columns
        ] = True
        return cls(sizes, union, membership)

    @classmethod
    def from_fields(cls, fields: dict) -> "TokenGroup":
        """Deserialize a group from the output of :meth:`fields`."""
        sizes = np.array(fields["sizes"])
        union = np.frombuffer(fields["union"], np.int64)
        bits = np.unpackbits(
            np.frombuffer(fields["holds"], np.uint8), count=len(sizes) * len(union)
        )
        return cls(sizes, union, bits.view(bool).reshape(len(sizes), -1))

    def fields(self) -> dict:
        """Serialize the group to row fields."""
        return {
            "sizes": self.sizes,
            "union": self.union.tobytes(),
            "holds": np.packbits(self.holds).tobytes(),
        }

    def only(self, members: np.ndarray) -> "TokenGroup":
        """Return the subgroup containing ``members``, dropping unused tokens."""
        token_mask = self.holds[members].any(axis=0)
        return TokenGroup(
            self.sizes[members],
            self.union[token_mask],
            self.holds[members][:, token_mask],
        )

    def links(
        self, other: "TokenGroup", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and intersection sizes of member pairs with Jaccard similarity >= ``threshold``.

        A member's overlap with the other group's union is an upper bound on its overlap with any
        member of that group. Both sides are pruned with this bound before the pairwise comparison.
        """
        _, left_token_idx, right_token_idx = np.intersect1d(
            self.union, other.union, assume_unique=True, return_indices=True
        )
        left, left_membership = self._within_reach(left_token_idx, threshold)
        right, right_membership = other._within_reach(right_token_idx, threshold)
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for start in range(
            0, len(left_token_idx) if overlaps.size else 0, _TOKEN_BATCH_SIZE
        ):
            chunk = np.s_[:, start : start + _TOKEN_BATCH_SIZE]
            overlaps += (
                left_membership[chunk].astype(np.float32)
                @ right_membership[chunk].astype(np.float32).T
            ).astype(np.int64)
        union_sizes = self.sizes[left, None] + other.sizes[right] - overlaps
        rows, columns = np.nonzero(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        return left[rows], right[columns], overlaps[rows, columns]

    def roots(self, threshold: Fraction) -> np.ndarray:
        """Label each member with the smallest index in its connected component within the group."""
        left, right, _ = self.links(self, threshold)
        roots = np.arange(len(self.sizes))
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, left, roots[right])
            roots = roots[roots]
        return roots

    def _within_reach(
        self, token_idx: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        membership = self.holds[:, token_idx]
        candidates = np.flatnonzero(
            membership.sum(axis=1) * threshold.denominator
            >= self.sizes * threshold.numerator
        )
        return candidates, membership[candidates]
