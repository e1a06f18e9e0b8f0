"""Sufficient statistics (means and cross products) for least squares and correlation.

Spark aggregates each group to a few dozen sums in one pass. Moments can be merged across groups,
so models for any number of folds, weeks or rate codes can be fitted and evaluated from that pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Moments are collected to the driver, so group only by low-cardinality keys such as fold, week or rate code.
MAX_GROUPS = 100_000


@dataclass(frozen=True)
class Moments:
    """The total weight, means, centred cross products and ranges of a set of columns."""

    columns: tuple[str, ...]
    count: float
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        num_columns = len(columns)
        zeros = np.zeros(num_columns)
        return cls(
            tuple(columns),
            0,
            zeros,
            np.zeros((num_columns, num_columns)),
            zeros + np.inf,
            zeros - np.inf,
        )

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant columns. Checks min and max because variance is subject to rounding error."""
        return (self.low < self.high) & (np.diag(self.scatter) > 0)

    @property
    def spread(self) -> np.ndarray:
        """Each column's scale: the square root of its sum of squared deviations, or 1 if it is constant."""
        return np.sqrt(np.where(self.varies, np.diag(self.scatter), 1.0))

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with zeros for entries involving a constant column."""
        return np.where(
            np.outer(self.varies, self.varies),
            self.scatter / np.outer(self.spread, self.spread),
            0.0,
        )

    def __add__(self, other: "Moments") -> "Moments":
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


class MomentsAggregator:
    """Builds the aggregate expression for :class:`Moments` and parses its result. Input values must be non-null.

    ``weight`` names a column of row weights. Values are shifted by ``origin`` before summing; pass a
    typical row to preserve precision for columns that vary little relative to their magnitude, such as coordinates.
    """

    def __init__(
        self,
        columns: Sequence[str],
        weight: str | None = None,
        origin: Sequence[float] | None = None,
    ):
        self.columns = tuple(columns)
        self._weight = weight
        self._origin = (
            np.zeros(len(columns)) if origin is None else np.array(origin, dtype=float)
        )

    def aggregate(self) -> Column:
        """Return a struct of aggregate expressions to pass to ``agg``."""
        values = [
            f"(`{name}` - double('{shift}'))"
            for name, shift in zip(self.columns, self._origin, strict=True)
        ]
        weight_prefix = f"`{self._weight}` * " if self._weight else ""
        arrays = {
            "sums": [f"sum({weight_prefix}{value})" for value in values],
            "products": [
                f"sum({weight_prefix}{a} * {b})"
                for a, b in combinations_with_replacement(values, 2)
            ],
            "low": [f"double(min(`{name}`))" for name in self.columns],
            "high": [f"double(max(`{name}`))" for name in self.columns],
        }
        total = f"sum(`{self._weight}`)" if self._weight else "count(*)"
        fields = ", ".join(
            f"array({', '.join(exprs)}) AS {name}" for name, exprs in arrays.items()
        )
        return F.expr(f"struct({total} AS total, {fields})")

    def read(self, sums: Row) -> Moments:
        """Convert a collected result of :meth:`aggregate` to :class:`Moments`."""
        if not sums.total:
            return Moments.empty(self.columns)
        products = np.zeros((len(self.columns),) * 2)
        products[np.triu_indices(len(self.columns))] = sums.products
        products += np.triu(products, 1).T
        offset = np.array(sums.sums) / sums.total
        scatter = products - sums.total * np.outer(offset, offset)
        mean = self._origin + offset
        return Moments(
            self.columns,
            sums.total,
            mean,
            scatter,
            np.array(sums.low),
            np.array(sums.high),
        )


def compute_moments(
    rows: DataFrame, columns: Sequence[str], origin: Sequence[float] | None = None
) -> Moments:
    """Compute the moments of ``columns`` over all rows."""
    aggregator = MomentsAggregator(columns, origin=origin)
    return aggregator.read(rows.agg(aggregator.aggregate()).first()[0])


def compute_moments_by_group(
    rows: DataFrame, columns: Sequence[str], *keys: str | Column
) -> dict[tuple, Moments]:
    """Compute the moments of each group, keyed by the tuple of its grouping values."""
    aggregator = MomentsAggregator(columns)
    groups = rows.groupBy(*keys).agg(aggregator.aggregate()).take(MAX_GROUPS + 1)
    if len(groups) > MAX_GROUPS:
        raise ValueError(f"Grouping by {keys} gives more than {MAX_GROUPS} groups")
    return {group[:-1]: aggregator.read(group[-1]) for group in groups}
