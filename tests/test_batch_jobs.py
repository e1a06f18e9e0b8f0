"""End-to-end tests for batch job output, including after interruptions and reruns."""

import csv as python_csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from curbside import cli
from curbside.models.features import RATE_FEATURES
from curbside.models.sql import BASELINE_SCORES
from curbside.plans import modelling, quarantine, queries, reporting, sql
from curbside.plans.corrections import CurrentTrips
from curbside.plans.loading import DeliveredTrips, VendorReport
from curbside.plans.upkeep import run_maintenance
from curbside.quality.sql import CLEANING_FUNNEL, FAILED_RULE
from curbside.reports import sql as report_sql
from curbside.schema import EXCLUSION_SCHEMA, FEED_SCHEMA, TRIP_COLUMNS
from curbside.sources.archive import restore_deliveries
from curbside.sources.stored import read_stored
from curbside.sources.tables import read_table
from tests.comparing import (
    as_rows,
    assert_matches_sql,
    assert_same_rows,
    count_rows_on_disk,
    run_sql,
    sort_key,
)
from tests.samples import HEADER, make_df, make_csv_line, make_message, make_trip


def read_rows_from_files(output_dir) -> list[dict]:
    rows = []
    for part_path in sorted(Path(output_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += python_csv.DictReader(csv_file)
    return rows


def with_delivered_trips_cte(statement: str) -> str:
    return f"WITH trips AS ({sql.DELIVERED_TRIPS}) FROM ({statement})"


@pytest.fixture
def odd_inbox(spark, odd_dir, tmp_path):
    return restore_deliveries(
        read_table(spark, odd_dir, "trip_csv_lines"), str(tmp_path / "inbox")
    )


def test_reports_preserve_row_order_and_overwrite_previous_output(
    spark, at_scale, odd_dir, odd_inbox, tmp_path
):
    results_dir = tmp_path / "results"
    (results_dir / "q2_avg_stats_by_vendor").mkdir(parents=True)
    (results_dir / "q2_avg_stats_by_vendor" / "part-earlier.csv").write_text(
        "vendor_id\nstale\n"
    )
    run = reporting.run_reports(
        spark,
        odd_inbox,
        read_table(spark, odd_dir, "excluded_drivers"),
        str(results_dir),
    )

    assert_matches_sql(
        reporting.describe_reports(spark, str(results_dir)), sql.REPORT_JOB, odd_dir
    )
    for report_name, statement, column in (
        ("q1_top_rush_hour_pickups", report_sql.RUSH_HOUR_HOTSPOTS, "count"),
        ("q4_distance_by_rate_type", report_sql.DISTANCE_BY_RATE, "rate_name"),
        ("q5_top_3_trips_per_day", report_sql.DAILY_LONGEST_TRIPS, "rank"),
    ):
        expected = run_sql(with_delivered_trips_cte(statement), odd_dir)[
            column
        ].to_pylist()
        assert [
            row[column] for row in read_rows_from_files(results_dir / report_name)
        ] == list(map(str, expected))
    assert [
        row["column_name"] for row in read_rows_from_files(results_dir / "profile")
    ] == list(TRIP_COLUMNS)
    assert run.profile.count() == len(TRIP_COLUMNS)
    assert (
        run.zero_trip_count
        == run_sql(with_delivered_trips_cte(report_sql.ZERO_TRIPS), odd_dir).num_rows
    )


def test_jobs_fail_on_missing_input_before_writing_output(spark, tmp_path):
    missing_dir = str(tmp_path / "absent")
    with pytest.raises(AnalysisException):
        reporting.run_reports(
            spark,
            missing_dir,
            make_df(spark, [], EXCLUSION_SCHEMA),
            str(tmp_path / "out"),
        )
    with pytest.raises(AnalysisException):
        modelling.run_modelling(spark, missing_dir)
    assert not (tmp_path / "out").exists()


def test_modelling_job_cleans_once_and_all_models_beat_baseline(
    spark, data_dir, tmp_path
):
    inbox = restore_deliveries(
        read_table(spark, data_dir, "trip_csv_lines"), str(tmp_path / "inbox")
    )
    run = modelling.run_modelling(spark, inbox)
    assert_matches_sql(run.funnel, with_delivered_trips_cte(CLEANING_FUNNEL), data_dir)

    (baseline,) = run_sql(
        with_delivered_trips_cte(BASELINE_SCORES), data_dir
    ).to_pylist()
    scores = run.scores.collect()
    assert sorted((row.task, row.model) for row in scores) == sorted(
        (t, m) for t in run.models for m in run.models[t]
    )
    assert len(scores) == 6
    for row in scores:
        assert (row.train_rows, row.test_rows, row.error) == (
            baseline["train_rows"],
            baseline["test_rows"],
            None,
        )
        if row.task == "duration":
            assert row.accuracy is None and row.rmse <= 0.7 * baseline["rmse"]
        else:
            assert row.rmse is None and 1 - row.accuracy <= 0.7 * (
                1 - baseline["accuracy"]
            )


def test_saved_rate_model_scores_each_valid_message_once(spark, data_dir, tmp_path):
    rows = queries.saved_rate_model_scoring(spark, data_dir, str(tmp_path)).collect()
    messages = run_sql(
        f"SELECT DISTINCT message_id, rate_code FROM trip_feed WHERE {FAILED_RULE} IS NULL",
        data_dir,
    )
    assert_same_rows([row[:2] for row in rows], messages)
    num_misclassified = sum(row.predicted_rate_code != row.rate_code for row in rows)
    assert num_misclassified <= 0.8 * sum(row.rate_code != 1 for row in rows)

    stages = PipelineModel.load(str(tmp_path / "rate_model")).stages
    assert tuple(stages[0].getInputCols()) == RATE_FEATURES
    assert sorted(stages[-1].getLabels()) == list("123456")


def test_union_of_clean_and_quarantined_rows_equals_input_after_rerun(
    spark, odd_dir, tmp_path
):
    trips_df = read_table(spark, odd_dir, "trips")
    quarantine.quarantine_trips(
        make_df(spark, [make_trip(), make_trip(rate_code=0)]), str(tmp_path)
    )
    clean_df, rejected_df = quarantine.quarantine_trips(trips_df, str(tmp_path))
    assert_same_rows(clean_df.unionByName(rejected_df.drop("rule")), trips_df)


def test_repairs_preserve_originals_and_are_idempotent(spark, tmp_path):
    # These trips are corrupted on purpose.
    faults = [
        {"pickup_longitude": 40.75, "pickup_latitude": -73.98},
        {"dropoff_longitude": 73.95},
        {"trip_time_in_secs": -5},
        {"dropoff_datetime": None},
    ]
    repairable = [make_trip(**fault) for fault in faults]
    unrepairable = make_trip(
        pickup_longitude=40.75, pickup_latitude=73.98, store_and_fwd_flag=None
    )
    clean_df, rejected_df = quarantine.quarantine_unrepairable(
        make_df(spark, [make_trip(), *repairable, unrepairable]), str(tmp_path)
    )

    assert_same_rows(clean_df.select(*TRIP_COLUMNS), make_df(spark, [make_trip()] * 5))
    assert_same_rows(
        clean_df.filter("outcome = 'repaired'").select("original.*"),
        make_df(spark, repairable),
    )
    assert_same_rows(
        rejected_df.select("store_and_fwd_flag", "repaired_columns"),
        [("U", "store_and_fwd_flag")],
    )
    rerun = quarantine.quarantine_unrepairable(
        clean_df.union(rejected_df).select(*TRIP_COLUMNS), str(tmp_path)
    )
    assert_same_rows(
        rerun.clean.union(rerun.rejected).select("repaired_columns"), [("",)] * 6
    )


def test_sorted_export_is_globally_ordered_across_files(
    spark, any_scale, odd_dir, tmp_path
):
    exported = sorted(
        as_rows(queries.sorted_trip_export(spark, odd_dir, str(tmp_path))), key=sort_key
    )
    expected = run_sql(report_sql.TRIP_LOG_IN_TIME_ORDER, odd_dir).drop_columns(
        "hack_license"
    )
    assert [row[0] for row in exported] == list(range(1, expected.num_rows + 1))
    assert_same_rows([row[1:3] for row in exported], expected, ordered=True)
    assert_same_rows(
        [row[3:] for row in exported],
        run_sql("SELECT trip_time_in_secs FROM trips", odd_dir),
    )

    written = [
        row["trip_time_in_secs"]
        for row in read_rows_from_files(tmp_path / "sorted_trips")
    ]
    assert written == ["" if row[3] is None else str(row[3]) for row in exported]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, odd_inbox, tmp_path, stop_at_commit
):
    def make_loader():
        return DeliveredTrips(spark, str(tmp_path / "table"))

    with stop_at_commit(2):
        make_loader().load(odd_inbox, files_per_commit=1)
    assert len(make_loader().load(odd_inbox)) == 3
    assert make_loader().load(odd_inbox) == []
    assert_matches_sql(make_loader().table.read(), sql.DELIVERIES, odd_dir)
    assert {
        row.pickup_datetime.month
        for row in make_loader().table.read(["2024-03"]).collect()
    } == {3}


def test_vendor_report_processes_each_input_once(spark, tmp_path):
    def open_report():
        return VendorReport(spark, str(tmp_path / "report"))

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    open_report().start_from(
        make_df(
            spark, [make_trip(trip_time_in_secs=100), make_trip(trip_time_in_secs=None)]
        )
    )
    open_report().start_from(make_df(spark, [make_trip(trip_time_in_secs=9999)]))
    (inbox / "a.csv").write_text(f"{HEADER}\n{make_csv_line(trip_time_in_secs=200)}\n")
    assert open_report().refresh(str(inbox)) == ["a.csv"]
    (inbox / "b.csv").write_text(
        f"{HEADER}\n{make_csv_line(trip_time_in_secs=600, trip_distance=6.5)}\n"
    )
    assert open_report().refresh(str(inbox)) == ["b.csv"]
    assert open_report().refresh(str(inbox)) == []
    assert_same_rows(open_report().averages(), [("V1", 2, 2, 300.0, 3.5)])


def test_merge_is_atomic_and_idempotent(spark, odd_dir, tmp_path, stop_at_commit):
    trips_df = read_table(spark, odd_dir, "trips")
    feed_df = read_table(spark, odd_dir, "trip_feed")
    CurrentTrips(spark, str(tmp_path)).start_from(trips_df)
    with stop_at_commit(2):
        CurrentTrips(spark, str(tmp_path)).merge(feed_df)

    current_trips = CurrentTrips(spark, str(tmp_path))
    assert_same_rows(current_trips.table.read().select(*TRIP_COLUMNS), trips_df)
    current_trips.merge(feed_df)
    assert_matches_sql(
        queries.merge_trip_feed(spark, odd_dir, str(tmp_path)),
        sql.MERGE_TRIP_FEED,
        odd_dir,
    )
    null_key_sql = "SELECT DISTINCT * FROM trip_feed WHERE medallion IS NULL OR pickup_datetime IS NULL"
    assert_matches_sql(current_trips.quarantine.read(), null_key_sql, odd_dir)


def test_merge_replaces_all_duplicates_of_matching_trip_only(
    spark, any_scale, tmp_path
):
    current_trips = CurrentTrips(spark, str(tmp_path))
    current_trips.start_from(
        make_df(
            spark,
            [make_trip(), make_trip(medallion="M2"), make_trip(medallion=None)] * 50,
        )
    )
    current_trips.merge(
        make_df(
            spark,
            [make_message(7, None), make_message(8, None, medallion=None)],
            FEED_SCHEMA,
        )
    )
    counts_df = current_trips.table.read().groupBy("medallion", "message_id").count()
    assert_same_rows(counts_df, [("M1", 7, 1), ("M2", None, 50), (None, None, 50)])


def test_merge_across_partitions_writes_only_updated_rows(spark, tmp_path):
    pickup = F.expr("pickup_datetime + make_dt_interval(int(id % 91))")
    key_cols = {"medallion": F.expr("string(id)"), "pickup_datetime": pickup}
    trips_df = (
        make_df(spark, [make_trip()])
        .withColumn("id", F.expr("explode(sequence(1L, 150000L))"))
        .withColumns(key_cols)
    )
    current_trips = CurrentTrips(spark, str(tmp_path))
    current_trips.start_from(trips_df.drop("id"))
    updates_df = trips_df.filter("id % 150 = 0")
    current_trips.merge(
        updates_df.selectExpr(
            "id AS message_id", "pickup_datetime AS sent_at", *TRIP_COLUMNS
        )
    )
    assert count_rows_on_disk(current_trips.table.path) == 151_000
    assert_same_rows(
        current_trips.table.read().selectExpr("count(*)", "count(message_id)"),
        [(150_000, 1000)],
    )


@pytest.mark.parametrize("upkeep", [False, True])
def test_late_arriving_message_does_not_overwrite_newer_record(spark, tmp_path, upkeep):
    current_trips = CurrentTrips(spark, str(tmp_path))
    friday = datetime(2024, 3, 1)
    saturday = datetime(2024, 3, 2)
    for message_id, sent_at in ((5, saturday), (9, friday), (10, None), (4, saturday)):
        current_trips.merge(
            make_df(
                spark,
                [make_message(message_id, sent_at, passenger_count=message_id)],
                FEED_SCHEMA,
            )
        )
        if upkeep:
            run_maintenance(spark, current_trips.table.path)
    assert_same_rows(
        current_trips.table.read().select("message_id", "passenger_count"), [(5, 5)]
    )


class TestCommandLine:
    @pytest.fixture
    def inbox(self, spark, tmp_path):
        (tmp_path / "inbox").mkdir()
        # The last line is corrupted on purpose.
        lines = [
            HEADER,
            make_csv_line(),
            make_csv_line(hack_license="D2", passenger_count=0),
            make_csv_line(rate_code="two"),
        ]
        (tmp_path / "inbox" / "day1.csv").write_text("\n".join(lines))
        return str(tmp_path / "inbox")

    def test_report(self, inbox, tmp_path, capsys):
        (tmp_path / "excluded.csv").write_text("hack_license\nD1\n")
        cli.main(
            [
                "report",
                inbox,
                str(tmp_path / "out"),
                "--exclusions",
                str(tmp_path / "excluded.csv"),
            ]
        )
        assert "Zero trips: 1" in capsys.readouterr().out
        assert [
            row["hack_license"]
            for row in read_rows_from_files(
                tmp_path / "out" / "q6_sliding_avg_distance"
            )
        ] == ["D2"]

    def test_load_and_validate(self, spark, inbox, tmp_path, capsys):
        for _ in range(2):
            cli.main(["load", inbox, str(tmp_path / "table")])
        assert capsys.readouterr().out == "Loaded 1 files\nLoaded 0 files\n"
        cli.main(["validate", inbox, str(tmp_path / "faults")])
        faults_df = read_stored(spark, str(tmp_path / "faults")).drop("line_text")
        assert_same_rows(faults_df, [("day1.csv", 4, 14, "bad_field", "rate_code")])
        cli.main(["show", str(tmp_path / "table")])
        assert capsys.readouterr().out.count("day1.csv") == 3
        cli.main(["upkeep", str(tmp_path / "table")])
        assert "After: 1 files" in capsys.readouterr().out

    def test_model_writes_funnel_and_scores(self, inbox, tmp_path):
        cli.main(["model", inbox, "--results", str(tmp_path / "out")])
        assert [
            row["rows_left"]
            for row in read_rows_from_files(tmp_path / "out" / "cleaning_funnel")
        ] == list("32111")
        assert len(read_rows_from_files(tmp_path / "out" / "model_scores")) == 6

    def test_list_and_query(self, spark, odd_dir, tmp_path, capsys):
        cli.main(["list"])
        assert "vendor_averages" in capsys.readouterr().out
        cli.main(
            ["query", "vendor_averages", odd_dir, "--save", str(tmp_path / "saved")]
        )
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "saved")),
            report_sql.VENDOR_AVERAGES,
            odd_dir,
        )
        with pytest.raises(SystemExit):
            cli.main(["query", "no_such_query", odd_dir])
