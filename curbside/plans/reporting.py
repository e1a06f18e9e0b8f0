"""Job that profiles the delivered trips and writes the six standard reports as CSV."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.execution import run_concurrently
from curbside.functions.numbers import nan_to_null
from curbside.quality.profiling import profile_table
from curbside.reports import questions
from curbside.sources import csv
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.tables import materialize_locally

log = logging.getLogger(__name__)

# Maps each report's output subdirectory to the function that builds it.
REPORTS = {
    "q1_top_rush_hour_pickups": lambda trips, excluded_drivers: questions.rush_hour_hotspots(
        trips
    ),
    "q2_avg_stats_by_vendor": lambda trips, excluded_drivers: questions.vendor_averages(
        trips
    ),
    "q3_zero_trips_sample": lambda trips, excluded_drivers: questions.zero_trip_sample(
        trips
    ),
    "q4_distance_by_rate_type": lambda trips, excluded_drivers: questions.distance_by_rate(
        trips
    ),
    "q5_top_3_trips_per_day": lambda trips, excluded_drivers: questions.daily_longest_trips(
        trips
    ),
    "q6_sliding_avg_distance": questions.driver_moving_average_sample,
}


class ReportRun(NamedTuple):
    """The data profile and zero-trip count computed alongside the reports."""

    profile: DataFrame
    zero_trip_count: int


def run_reports(
    spark: SparkSession, input_path: str, excluded_drivers: DataFrame, results_dir: str
) -> ReportRun:
    """Write the six reports and the ``profile`` under ``results_dir``, overwriting existing ones.

    The CSV is parsed once, into a columnar scratch table from which each report reads only
    the columns it needs. A missing input raises before any existing output is modified.
    """
    with scratch_block():
        trips = stage(csv.read_trips(spark, input_path))

        def write_report(name):
            csv.write_export(
                REPORTS[name](trips, excluded_drivers), f"{results_dir}/{name}"
            )

        def write_profile():
            summary = materialize_locally(profile_table(trips))
            csv.write_export(summary.coalesce(1), f"{results_dir}/profile")
            return summary

        steps = [
            write_profile,
            questions.zero_trip_count(trips).first,
            *(partial(write_report, name) for name in REPORTS),
        ]
        profile, (zero_trip_count,), *_ = run_concurrently(
            spark, lambda step: step(), steps
        )
    log.info(
        "Wrote %d reports to %s; the input has %d zero trips",
        len(REPORTS),
        results_dir,
        zero_trip_count,
    )
    return ReportRun(profile, zero_trip_count)


def describe_reports(spark: SparkSession, results_dir: str) -> DataFrame:
    """Return the row count, header and control total of each written report."""

    def summarize_report(name):
        report = csv.read_export_as_text(spark, f"{results_dir}/{name}")
        last_column_df = report.select(report[-1].cast("double").alias("value"))
        return last_column_df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("rows_written"),
            F.lit(",".join(report.columns)).alias("header"),
            F.zeroifnull(F.sum(nan_to_null("value"))).alias("last_column_sum"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, summarize_report, REPORTS)
    )
