"""Pace outlier limits per tariff, estimated by iterative sigma clipping."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbside.execution import cached
from curbside.schema import TARIFFS
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.tables import inline_table

_LIMITS_SCHEMA = (
    "rate_code int, trip_count bigint, kept_count bigint, rounds int, "
    "mean_pace double, min_pace double, max_pace double"
)


class _PaceBounds(NamedTuple):
    """Inclusive pace bounds. Squares are summed about ``centre`` to avoid catastrophic cancellation."""

    low: float
    centre: float
    high: float


def pace_limits(trips: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each tariff's pace range (seconds per mile) from clean trips, excluding outliers.

    Trips more than ``sigmas`` sample standard deviations from the mean pace are removed
    iteratively until convergence. The input is scanned once and reduced to counts per distinct
    pace. The retained paces always form an interval, so each iteration is a single aggregation
    over those counts for all tariffs.
    """
    pace = F.expr("trip_time_in_secs / trip_distance AS pace")
    history: dict[int, list[Row]] = {}
    with scratch_block(), cached(
        stage(trips.groupBy("rate_code", pace).agg(F.count("*").alias("trips")))
    ) as counts:
        initial_stats = _summarize_within_bounds(
            counts, dict.fromkeys(TARIFFS, _PaceBounds(-math.inf, 0.0, math.inf))
        )
        bounds_by_code = {
            row.rate_code: _PaceBounds(row.low, row.mean, row.high)
            for row in initial_stats
        }
        while bounds_by_code:
            summaries = _summarize_within_bounds(counts, bounds_by_code)
            for row in summaries:
                history.setdefault(row.rate_code, []).append(row)
            bounds_by_code = {
                row.rate_code: bounds
                for row in summaries
                if (bounds := _tighten_bounds(row, sigmas))
            }

    limits = [
        (
            code,
            steps[0].trips,
            steps[-1].trips,
            len(steps) - 1,
            steps[-1].mean,
            steps[-1].low,
            steps[-1].high,
        )
        for code, steps in sorted(history.items())
    ]
    return inline_table(trips.sparkSession, limits, _LIMITS_SCHEMA)


def _tighten_bounds(stats: Row, sigmas: float) -> _PaceBounds | None:
    """Return narrower bounds that exclude the current outliers, or ``None`` if there are none."""
    max_deviation = sigmas * math.sqrt(max(stats.variance or 0.0, 0.0))
    low = max(stats.low, stats.mean - max_deviation)
    high = min(stats.high, stats.mean + max_deviation)
    has_outliers = stats.low < stats.high and (low, high) != (stats.low, stats.high)
    return _PaceBounds(low, stats.mean, high) if has_outliers else None


def _summarize_within_bounds(
    counts: DataFrame, bounds_by_code: dict[int, _PaceBounds]
) -> list[Row]:
    """Collect one row of pace statistics per tariff in ``bounds_by_code``, for trips within its bounds."""
    map_entries = (
        "{}, array({})".format(
            code, ", ".join(f"double('{pace!r}')" for pace in bounds)
        )
        for code, bounds in bounds_by_code.items()
    )
    inliers = counts.selectExpr(
        "*", f"map({', '.join(map_entries)})[rate_code] AS band"
    ).filter("pace BETWEEN band[0] AND band[2]")
    stats = inliers.groupBy("rate_code").agg(
        F.expr("sum(trips) AS trips"),
        F.expr("sum(trips * pace) / sum(trips) AS mean"),
        F.expr("sum(trips * (pace - band[1])) AS offsets"),
        F.expr("sum(trips * (pace - band[1]) * (pace - band[1])) AS squares"),
        F.expr("min(pace) AS low"),
        F.expr("max(pace) AS high"),
    )
    return stats.selectExpr(
        "*", "try_divide(squares - offsets * offsets / trips, trips - 1) AS variance"
    ).collect()
