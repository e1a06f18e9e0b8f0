"""Test the jobs that write training examples, refresh the live models and forecast demand."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from curbside.models.demand import forecast_demand
from curbside.plans import queries
from curbside.plans.examples import write_examples
from curbside.plans.refresh import ModelRegistry
from curbside.quality.cleaning import clean_trips
from curbside.sources import csv
from curbside.sources.stored import read_stored
from tests.comparing import assert_same_rows
from tests.samples import HEADER, make_df, make_csv_line, make_trip

FORECAST_ORIGIN = datetime(2024, 3, 8)


def test_write_examples_stores_feature_order_and_label_mapping_and_overwrites_on_rerun(
    spark, tmp_path
):
    write_examples(make_df(spark, [make_trip(rate_code=3)] * 3), str(tmp_path))
    write_examples(
        make_df(spark, [make_trip(rate_code=5), make_trip(rate_code=0)]), str(tmp_path)
    )
    (duration,), (rate,) = (
        read_stored(spark, f"{tmp_path}/{task}").collect()
        for task in ("duration", "rate")
    )
    assert (list(duration.features), duration.label) == ([2.5, 1, 17, 1], 600)
    assert (list(rate.features), rate.label) == (
        [2.5, 1, -73.98, 40.75, -73.95, 40.78],
        0,
    )
    assert_same_rows(read_stored(spark, f"{tmp_path}/labels"), [(5, 0.0)])
    assert ("duration", 2, "pickup_hour") in read_stored(
        spark, f"{tmp_path}/features"
    ).collect()


def test_candidate_is_promoted_only_if_better_and_refresh_completes(
    spark, tmp_path, stop_at_commit
):
    history_df = make_df(spark, [make_trip(medallion=f"A{n}") for n in range(50)])
    slower_df = make_df(
        spark, [make_trip(medallion=f"B{n}", trip_time_in_secs=900) for n in range(50)]
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.start_from(history_df)
    with stop_at_commit(2):
        registry.refresh(history_df, slower_df)
    assert ModelRegistry(spark, str(tmp_path)).live(
        "duration"
    ).intercept == pytest.approx(600)

    live_df = (
        registry.refresh(history_df, slower_df)
        .filter("is_live")
        .select("task", "version")
    )
    assert_same_rows(live_df, [("duration", "candidate"), ("rate", "current")])
    assert ModelRegistry(spark, str(tmp_path)).live("duration").intercept > 700


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_refresh_evaluates_both_versions_on_same_test_set(spark, request, folder):
    rows = {
        row[:2]: row
        for row in queries.model_refresh_job(
            spark, request.getfixturevalue(folder)
        ).collect()
    }
    for task in ("duration", "rate"):
        current = rows[task, "current"]
        candidate = rows[task, "candidate"]
        assert (
            current.test_rows == candidate.test_rows
            and current.is_live != candidate.is_live
        )
        assert (
            (current.loss is None)
            == (candidate.train_rows == current.train_rows)
            == (folder == "empty_dir")
        )
        assert candidate.is_live == (
            current.loss is not None and candidate.loss < current.loss
        )


def test_each_version_scans_history_once_for_both_tasks(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda _: rows_read.add(1) or 2.5, "double"
    ).asNondeterministic()
    make_df(spark, [make_trip(medallion=f"A{n}") for n in range(20)]).write.parquet(
        str(tmp_path / "trips")
    )
    history_df = spark.read.parquet(str(tmp_path / "trips")).withColumn(
        "trip_distance", counting_udf("medallion")
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.start_from(history_df)
    assert rows_read.value == 20
    registry.refresh(
        history_df, make_df(spark, [make_trip(medallion=f"B{n}") for n in range(20)])
    )
    assert rows_read.value == 40


def test_cleaning_csv_trips_parses_each_field_once(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{make_csv_line()}\n{make_csv_line(passenger_count=0)}\n"
    )
    clean_df = clean_trips(csv.read_trips(spark, str(tmp_path)))
    clean_df.explain()
    assert capsys.readouterr().out.count("cast(pickup_latitude#") == 1
    assert_same_rows(clean_df, [tuple(make_trip().values())])


def test_forecast_learns_hourly_demand_per_cell_without_data_leakage(spark):
    def make_pickups(days, hour, longitude):
        times = (
            FORECAST_ORIGIN + timedelta(days=day, hours=hour, minutes=minute)
            for day in days
            for minute in range(12)
        )
        return [
            make_trip(pickup_datetime=time, pickup_longitude=longitude)
            for time in times
        ]

    history = make_pickups(range(-28, 0), 8, -73.985) + make_pickups(
        range(-28, 0), 2, -73.795
    )
    history.append(
        make_trip(pickup_datetime=datetime(2010, 1, 1), pickup_longitude=-74.105)
    )
    # 02:00 on the third day falls in the DST gap. Grid cells with no history get no forecast rows.
    future = (
        make_pickups([2], 2, -73.795)
        + make_pickups([0], 0, -73.905)
        + make_pickups([7], 0, -73.795)
    )
    forecast = forecast_demand(
        make_df(spark, history + future), FORECAST_ORIGIN
    ).collect()

    assert len(forecast) == 3 * 168
    for row in forecast:
        is_peak = (row.cell_x, row.hour_start.hour) in {(-7399, 8), (-7380, 2)}
        assert row.forecast_trips == pytest.approx(12 * is_peak, abs=0.3)
        assert row.baseline_trips == (0 if row.cell_x == -7411 else 0.5)
        assert row.actual_trips == 12 * (
            (row.cell_x, row.hour_start) == (-7380, datetime(2024, 3, 10, 2))
        )
    assert_same_rows(
        forecast_demand(make_df(spark, history), FORECAST_ORIGIN).drop("actual_trips"),
        [row[:-1] for row in forecast],
    )


def _morning_pickups(days, trips_per_day: int, longitude: float) -> list[dict]:
    times = (
        FORECAST_ORIGIN + timedelta(days=day, hours=8, minutes=minute)
        for day in days
        for minute in range(trips_per_day)
    )
    return [
        make_trip(pickup_datetime=time, pickup_longitude=longitude) for time in times
    ]


def _morning_forecast(spark, history: list[dict]) -> dict[int, list[float]]:
    rows = (
        forecast_demand(make_df(spark, history), FORECAST_ORIGIN)
        .filter("hour(hour_start) = 8")
        .orderBy("hour_start")
        .collect()
    )
    return {
        cell: [row.forecast_trips for row in rows if row.cell_x == cell]
        for cell in {row.cell_x for row in rows}
    }


def test_forecast_is_robust_to_heavily_duplicated_trip(spark):
    regular_trips = _morning_pickups(range(-28, 0), 12, -73.985)
    duplicate = make_trip(
        pickup_datetime=FORECAST_ORIGIN + timedelta(days=-10, hours=15),
        pickup_longitude=-73.795,
    )
    forecast = _morning_forecast(
        spark, regular_trips + [duplicate] * (len(regular_trips) // 2)
    )
    assert forecast[-7399] == pytest.approx([12] * 7, rel=0.05)


def test_low_volume_days_get_full_weight_and_outlier_dates_add_trips_but_little_exposure(
    spark,
):
    daily_counts = [60, 60, 15, 60, 60, 60, 60]
    regular_trips = [
        row
        for day in range(-28, 0)
        for row in _morning_pickups([day], daily_counts[day % 7], -73.985)
    ]
    forecast = _morning_forecast(
        spark, regular_trips + _morning_pickups(range(-5000, -4993), 1, -74.105)
    )
    assert forecast[-7399] == pytest.approx(daily_counts, rel=0.05)
    assert sum(forecast[-7411]) == pytest.approx(7 / 4, rel=0.1)


def test_empty_input_returns_empty_forecast(spark, empty_dir):
    assert queries.demand_forecast(spark, empty_dir).count() == 0
