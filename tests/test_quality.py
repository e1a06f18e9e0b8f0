"""Test cleaning, profiling and audits against hand-computed or brute-force results."""

import random
import statistics

import numpy as np
import pytest

from curbside.quality import audits, cleaning, outliers, profiling, queries
from curbside.quality.sql import CLEAN_TRIPS
from curbside.sources.tables import inline_table, read_table
from tests.comparing import as_rows, assert_same_rows, run_sql
from tests.samples import NAN, SUNDAY_EVENING, make_df, make_trip

CORNERS = {
    "pickup_longitude": -74.25,
    "pickup_latitude": 40.49,
    "dropoff_longitude": -73.7,
    "dropoff_latitude": 40.91,
}
OUTCOMES = [
    (make_trip(), None),
    (make_trip(rate_code=6, vendor_id="", **CORNERS), None),
    (make_trip(store_and_fwd_flag=None), "complete"),
    (make_trip(trip_distance=NAN), "complete"),
    (make_trip(passenger_count=None, trip_distance=0.0), "complete"),
    (make_trip(passenger_count=0), "positive"),
    (make_trip(trip_distance=0.0, rate_code=9), "positive"),
    (make_trip(trip_time_in_secs=0), "positive"),
    (make_trip(trip_distance=-1.0), "positive"),
    (make_trip(rate_code=0), "rate_code"),
    (make_trip(rate_code=7, pickup_latitude=0.0), "rate_code"),
    (make_trip(pickup_longitude=0.0, pickup_latitude=0.0), "area"),
    (make_trip(dropoff_latitude=40.9101), "area"),
]


@pytest.fixture
def trips(spark):
    return make_df(spark, [record for record, _ in OUTCOMES])


def test_trips_are_kept_or_rejected_with_first_failed_rule(trips):
    assert_same_rows(
        cleaning.clean_trips(trips),
        [record.values() for record, rule in OUTCOMES if not rule],
    )
    assert_same_rows(
        cleaning.rejected_trips(trips),
        [(*record.values(), rule) for record, rule in OUTCOMES if rule],
    )


def test_funnel_counts_remaining_rows_after_each_rule(trips):
    assert [
        row.rows_left
        for row in cleaning.cleaning_funnel(trips).orderBy("step").collect()
    ] == [13, 10, 6, 4, 2]


def test_custom_rule_evaluating_to_null_rejects_row(trips):
    rules = {"flagged": "store_and_fwd_flag = 'N'"}
    assert cleaning.clean_trips(trips, rules).count() == 12
    assert_same_rows(
        cleaning.cleaning_funnel(trips, rules),
        [(0, "start", 13, 0, 0), (1, "flagged", 12, 1, 1)],
    )


def test_cleaning_is_idempotent(spark, odd_dir):
    clean_df = queries.clean_trips(spark, odd_dir)
    assert_same_rows(cleaning.clean_trips(clean_df), clean_df)


def test_numeric_summary_selects_columns_by_type_and_handles_special_characters(spark):
    rows = [(1, 1.0, "x"), (2, None, "y"), (3, None, None)]
    df = inline_table(spark, rows, "a bigint, b float, c string").toDF(
        "it's.big", "one`value", "text"
    )
    assert_same_rows(
        profiling.numeric_summary(df),
        [("it's.big", 3, 2.0, 1.0, 1.0, 3.0), ("one`value", 1, 1.0, None, 1.0, 1.0)],
    )
    assert profiling.numeric_summary(df.select("text")).count() == 0


def test_duplicate_audit_distinguishes_exact_duplicates_from_conflicts(spark):
    duplicates = [make_trip(medallion="copied", trip_distance=NAN, vendor_id=None)] * 3
    conflicts = [
        make_trip(medallion="changed"),
        make_trip(medallion="changed", vendor_id=None, trip_distance=NAN),
    ]
    audit_df = audits.duplicate_trips(
        make_df(
            spark,
            [*duplicates, *conflicts, make_trip(), *[make_trip(medallion=None)] * 2],
        )
    )
    assert_same_rows(
        audit_df,
        [
            ("copied", SUNDAY_EVENING, 3, 1, ""),
            ("changed", SUNDAY_EVENING, 2, 2, "vendor_id,trip_distance"),
        ],
    )


def assert_quantiles_are_close(df):
    arrow_table = df.toArrow()
    quantiles = profiling.approx_quantiles(df).orderBy("percent").collect()
    assert len(quantiles) == len(profiling.numeric_fields(df)) * len(profiling.PERCENTS)
    previous_quantiles = {}
    for column, percent, count, quantile in quantiles:
        values = arrow_table[column].to_numpy().astype(float)
        values = values[~np.isnan(values)]
        assert count == len(values)
        if not count:
            assert quantile is None
            continue
        assert quantile in values and quantile >= previous_quantiles.get(
            column, -np.inf
        )
        assert (values < quantile).sum() <= (percent / 100 + 0.001) * count + 1
        assert (values <= quantile).sum() >= (percent / 100 - 0.001) * count - 1
        previous_quantiles[column] = quantile


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_trip_quantiles_are_within_tolerance(spark, request, folder):
    assert_quantiles_are_close(
        read_table(spark, request.getfixturevalue(folder), "trips")
    )


def test_quantiles_are_within_tolerance_when_input_exceeds_sketch_size(spark):
    df = spark.range(0, 600_000, 1, 12).selectExpr(
        "id", "exp(randn(1)) AS skewed", "double('NaN') AS unknown"
    )
    assert_quantiles_are_close(df)


def reference_sigma_clipping(trips):
    paces_by_code = {}
    for code, secs, miles in trips:
        paces_by_code.setdefault(code, []).append(secs / miles)
    for code, all_paces in paces_by_code.items():
        inliers, iterations = all_paces, 0
        while len(inliers) > 1:
            mean, max_deviation = statistics.mean(inliers), 3 * statistics.stdev(
                inliers
            )
            next_inliers = [
                pace for pace in inliers if abs(pace - mean) <= max_deviation
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, iterations = next_inliers, iterations + 1
        yield code, len(all_paces), len(inliers), iterations, statistics.mean(
            inliers
        ), min(inliers), max(inliers)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_pace_limits_match_reference_sigma_clipping(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    clean_trips = run_sql(
        f"SELECT rate_code, trip_time_in_secs, trip_distance FROM ({CLEAN_TRIPS})",
        tables_dir,
    )
    assert_same_rows(
        queries.pace_outlier_limits(spark, tables_dir),
        reference_sigma_clipping(as_rows(clean_trips)),
    )


def test_pace_limits_handle_single_trip_zero_variance_and_extreme_outliers(spark):
    rng = random.Random(3)
    cases = [
        (1, 600, 2.5),
        *[(2, 100, 0.3)] * 30,
        *[(3, 100, 0.3)] * 30,
        (3, 9000, 0.3),
    ]
    cases += [(4, rng.randrange(595, 605), 2.0) for _ in range(200)] + [
        (4, 600, 10.0**-n) for n in (3, 6, 12)
    ]
    clean_df = make_df(
        spark,
        [
            make_trip(rate_code=c, trip_time_in_secs=s, trip_distance=m)
            for c, s, m in cases
        ],
    )
    assert_same_rows(outliers.pace_limits(clean_df), reference_sigma_clipping(cases))
