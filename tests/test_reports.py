"""Tests for report behavior the SQL comparisons miss: row order, boundaries, approximations and query plans."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from curbside.reports import demand, drivers, queries, questions, sketches, sql, views
from curbside.settings import BROADCAST_BYTES, ROWS_PER_TASK
from curbside.sources.tables import read_table
from tests.comparing import as_rows, assert_same_rows, run_sql, settings
from tests.samples import SUNDAY_EVENING, make_df, make_trip


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "statement", "columns"),
    [
        (
            queries.rush_hour_hotspots,
            sql.RUSH_HOUR_HOTSPOTS,
            ["pickup_longitude", "pickup_latitude"],
        ),
        (queries.distance_by_rate, sql.DISTANCE_BY_RATE, ["rate_name"]),
        (
            queries.daily_longest_trips,
            sql.DAILY_LONGEST_TRIPS,
            ["pickup_datetime", "rank"],
        ),
        (
            views.trip_log_in_time_order,
            sql.TRIP_LOG_IN_TIME_ORDER,
            ["pickup_datetime", "trip_distance"],
        ),
        (views.longest_trips, sql.LONGEST_TRIPS, ["trip_distance"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_sorted_reports_match_sql_row_order(spark, odd_dir, query, statement, columns):
    actual = query(spark, odd_dir).toArrow()
    expected = run_sql(statement, odd_dir)
    assert_same_rows(actual.select(columns), expected.select(columns), ordered=True)


def test_rush_hour_window_includes_start_and_excludes_end(spark):
    times = [(16, 59, 59), (17, 0, 0), (19, 59, 59), (20, 0, 0)]
    trips = [
        make_trip(
            pickup_datetime=datetime(2024, 1, 7, *time), pickup_latitude=float(time[0])
        )
        for time in times
    ]
    assert [
        row.pickup_latitude
        for row in questions.rush_hour_hotspots(make_df(spark, trips)).collect()
    ] == [17, 19]


def test_zero_trips_are_counted_before_limit(spark):
    zero_trips = [
        make_trip(passenger_count=0),
        make_trip(passenger_count=None, trip_distance=0.0),
        make_trip(trip_distance=-0.0),
    ]
    other_trips = [
        make_trip(trip_distance=-1.0),
        make_trip(trip_time_in_secs=0),
        make_trip(passenger_count=None),
    ]
    assert_same_rows(
        questions.zero_trip_audit(make_df(spark, zero_trips + other_trips), limit=1),
        [(*zero_trips[1].values(), 3)],
    )


def test_daily_longest_trips_partitions_by_day_of_month_unless_overridden(spark):
    trips_df = make_df(
        spark,
        [
            make_trip(pickup_datetime=datetime(2024, m, 5), trip_distance=float(m))
            for m in (1, 2)
        ],
    )
    assert [row.rank for row in questions.daily_longest_trips(trips_df).collect()] == [
        2,
        1,
    ]
    assert [
        row.rank
        for row in questions.daily_longest_trips(trips_df, day_of=F.to_date).collect()
    ] == [1, 1]


def test_moving_average_sample_matches_first_rows_of_full_report(spark, data_dir):
    trips_df = read_table(spark, data_dir, "trips").distinct()
    excluded_df = read_table(spark, data_dir, "excluded_drivers")
    full_df = questions.driver_moving_average(trips_df, excluded_df).orderBy(
        "hack_license", *questions.TRIP_ORDER
    )
    assert_same_rows(
        questions.driver_moving_average_sample(trips_df, excluded_df),
        full_df.limit(1000),
    )


def test_shift_ends_only_when_gap_exceeds_four_hours(spark):
    offsets = [
        timedelta(0),
        timedelta(hours=4),
        timedelta(hours=8),
        timedelta(hours=12, seconds=1),
    ]
    shifts_df = drivers.driver_shifts(
        make_df(
            spark,
            [make_trip(pickup_datetime=SUNDAY_EVENING + offset) for offset in offsets],
        )
    )
    assert_same_rows(
        shifts_df.select("shift_start", "trip_count"),
        [(SUNDAY_EVENING, 3), (SUNDAY_EVENING + offsets[3], 1)],
    )


def test_hotspot_areas_connect_diagonally_but_not_across_low_demand_cells(spark):
    def make_pickups(x, y, count):
        return [
            make_trip(
                pickup_longitude=-73.9995 + x / 1000, pickup_latitude=40.7005 + y / 1000
            )
        ] * count

    trips = (
        make_pickups(0, 1, 5)
        + make_pickups(1, 0, 5)
        + make_pickups(2, 1, 6)
        + make_pickups(3, 1, 1)
        + make_pickups(4, 1, 5)
    )
    areas_df = demand.hotspot_areas(make_df(spark, trips)).select(
        "area_x", "area_y", "area_cells", "area_trips"
    )
    assert_same_rows(areas_df, [(-74000, 40701, 3, 16)] * 3 + [(-73996, 40701, 1, 5)])


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_fleet_estimates_are_close_to_exact_counts(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT period, count(*), count(DISTINCT hack_license), count(DISTINCT medallion),
               count(DISTINCT (x, y)) FILTER (NOT isnan(x + y))
        FROM (SELECT *, pickup_longitude AS x, pickup_latitude AS y, strftime(pickup_datetime, '%Y-%m-%d') AS day,
                     unnest([day, day[:7], 'all']) AS period
              FROM trips WHERE pickup_datetime IS NOT NULL)
        GROUP BY 1
    """
    estimates = sorted(as_rows(queries.approx_daily_fleet(spark, input_dir)))
    for estimated, exact in zip(
        estimates, sorted(as_rows(run_sql(exact_sql, input_dir))), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_fleet_estimates_ignore_duplicates_and_row_order(spark, data_dir):
    trips_df = read_table(spark, data_dir, "trips")
    duplicated_df = trips_df.unionByName(trips_df).repartition(7)
    assert_same_rows(
        *(
            sketches.fleet_activity(df).drop("trip_count")
            for df in (trips_df, duplicated_df)
        )
    )


@pytest.mark.parametrize(
    ("folder", "share"), [("data_dir", 0.002), ("odd_dir", 0.02), ("empty_dir", 0.002)]
)
def test_frequent_points_are_exactly_those_meeting_share_threshold(
    spark, request, folder, share
):
    input_dir = request.getfixturevalue(folder)
    exact_sql = f"""
        SELECT pickup_longitude, pickup_latitude, count(*), (sum(count(*)) OVER ())::BIGINT AS total
        FROM trips WHERE {sql.IN_RUSH} AND NOT isnan(pickup_longitude + pickup_latitude)
        GROUP BY 1, 2 QUALIFY count(*) >= {share} * total
    """
    assert_same_rows(
        sketches.frequent_rush_points(read_table(spark, input_dir, "trips"), share),
        run_sql(exact_sql, input_dir),
    )


def test_hotspots_prune_columns_and_avoid_global_sort(spark, data_dir, capsys):
    plan = get_query_plan(queries.rush_hour_hotspots(spark, data_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert (
        "ReadSchema: struct<pickup_datetime:timestamp_ntz,pickup_longitude:double,pickup_latitude:double>"
        in plan
    )


def test_cleaning_filters_are_pushed_down_to_scan(spark, data_dir, capsys):
    plan = get_query_plan(queries.weekday_hour_demand(spark, data_dir), capsys)
    assert (
        "GreaterThan(trip_distance,0.0)" in plan
        and "LessThanOrEqual(dropoff_latitude,40.91)" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.trips_with_rate_name,
        queries.trips_without_excluded,
        queries.daily_distance_ranks,
    ],
)
def test_small_lookups_use_broadcast_join(spark, data_dir, capsys, query):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_exclusion_list_uses_salted_sort_merge_join(
    spark, at_scale, odd_dir, capsys
):
    plan = get_query_plan(queries.trips_without_excluded(spark, odd_dir), capsys)
    assert "SortMergeJoin LeftAnti" in plan and "_salt" in plan


def test_moving_average_with_large_exclusion_list_shuffles_trips_once(
    spark, data_dir, capsys
):
    with settings(
        spark, {BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_query_plan(queries.driver_moving_average(spark, data_dir), capsys)
    assert "SortMergeJoin LeftAnti" in plan
    assert len(re.findall(r"\) Exchange\nInput .*medallion", plan)) == 1


def test_skewed_license_adds_one_scan_without_staging(spark, data_dir, capsys):
    baseline_df = queries.driver_moving_average(spark, data_dir)
    with settings(spark, {ROWS_PER_TASK: 500}):
        sliced_df = queries.driver_moving_average(spark, data_dir)
    plan = get_query_plan(sliced_df, capsys)
    assert "_slice" in plan and plan.count("ReadSchema: struct<medallion") == 2
    assert sorted(sliced_df.inputFiles()) == sorted(baseline_df.inputFiles())
    assert_same_rows(sliced_df, baseline_df)


def test_top_drivers_applies_partial_limit_before_shuffle(spark, data_dir, capsys):
    assert "3, Partial" in get_query_plan(
        queries.top_drivers_by_date(spark, data_dir), capsys
    )
