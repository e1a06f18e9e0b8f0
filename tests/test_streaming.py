"""Tests that streaming jobs match batch results regardless of input order, micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pytest

from curbside.models.duration import fit_linear
from curbside.models.features import DURATION_COLUMN, with_features
from curbside.quality.cleaning import clean_trips
from curbside.reports.sql import IS_ZERO
from curbside.sources.csv import stream_deliveries
from curbside.sources.tables import read_table, stream_table
from curbside.streaming import queries, sql
from curbside.streaming.deliveries import DeliveryCleaning
from curbside.streaming.feed import FeedUpsert, ZeroTripMonitor
from curbside.streaming.totals import DailyRateDistance
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import HEADER, make_csv_line

# Job name -> (source table, number of table commits per micro-batch).
JOBS = {
    "stream_rush_hour_hotspots": ("trips", 2),
    "stream_vendor_averages": ("trips", 1),
    "stream_distance_by_rate": ("trips", 1),
    "stream_daily_longest_trips": ("trips", 1),
    "stream_driver_moving_average": ("trips", 1),
    "stream_zero_trip_monitor": ("trip_feed", 3),
    "stream_feed_upsert": ("trip_feed", 2),
    "stream_duration_scoring": ("trip_feed", 1),
    "stream_estimate_quality": ("trip_estimates", 1),
}


@pytest.fixture
def run_in_instalments(spark, tmp_path, stop_at_commit):
    """Run a job on out-of-order input split into three parts, failing the second run before its last commit."""

    def run_job(name):
        source_table, commits_per_batch = JOBS[name]
        query = getattr(queries, name)
        tables = samples.make_edge_case_tables()
        output_dir = str(tmp_path / "job")
        for static_table in tables.keys() - {source_table}:
            samples.write_part(tmp_path, static_table, tables[static_table])

        def ingest_part(part):
            samples.write_part(
                tmp_path, source_table, tables[source_table][part::3], part
            )
            return query(spark, str(tmp_path), output_dir)

        first_result_df = ingest_part(0)
        if hasattr(sql, name.upper()):
            assert_matches_sql(
                first_result_df, getattr(sql, name.upper()), str(tmp_path)
            )
        with stop_at_commit(commits_per_batch):
            ingest_part(1)
        return ingest_part(2), output_dir

    return run_job


@pytest.mark.parametrize(
    "name", [name for name, (source, _) in JOBS.items() if source != "trip_feed"]
)
def test_restarted_job_matches_batch_result(run_in_instalments, odd_dir, name):
    result_df, _ = run_in_instalments(name)
    assert_matches_sql(result_df, getattr(sql, name.upper()), odd_dir)


def test_monitor_counts_and_audits_each_message_once(
    spark, run_in_instalments, odd_dir
):
    result_df, output_dir = run_in_instalments("stream_zero_trip_monitor")
    assert_matches_sql(result_df, sql.STREAM_ZERO_TRIP_MONITOR, odd_dir)
    zero_trips_sql = (
        f"SELECT DISTINCT * FROM trip_feed WHERE sent_at IS NOT NULL AND {IS_ZERO}"
    )
    assert_matches_sql(
        ZeroTripMonitor(spark, output_dir).audit.read(), zero_trips_sql, odd_dir
    )


def test_upsert_keeps_latest_records_and_quarantines_null_keys(
    spark, run_in_instalments, odd_dir
):
    result_df, output_dir = run_in_instalments("stream_feed_upsert")
    assert_matches_sql(result_df, sql.STREAM_FEED_UPSERT, odd_dir)
    null_keys_sql = "SELECT DISTINCT * FROM trip_feed WHERE medallion IS NULL OR pickup_datetime IS NULL"
    assert_matches_sql(
        FeedUpsert(spark, output_dir).trips.quarantine.read(), null_keys_sql, odd_dir
    )


def test_scores_each_clean_message_once_with_model_trained_on_stored_trips(
    spark, run_in_instalments, odd_dir
):
    result_df, _ = run_in_instalments("stream_duration_scoring")
    trips_df, feed_df = (
        with_features(clean_trips(read_table(spark, odd_dir, name)))
        for name in ("trips", "trip_feed")
    )
    expected_df = fit_linear(trips_df).model.transform(
        feed_df.dropDuplicates(["message_id"])
    )
    assert_same_rows(
        result_df, expected_df.select("message_id", DURATION_COLUMN, "prediction")
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, odd_dir, tmp_path):
    result_df = DailyRateDistance(spark, str(tmp_path)).catch_up(
        stream_table(spark, odd_dir, "trips", files_per_batch=1)
    )
    assert len(list(Path(tmp_path, "totals", "commits").glob("*.json"))) == 3
    assert_matches_sql(result_df, sql.STREAM_DISTANCE_BY_RATE, odd_dir)


def test_cleaning_stream_recovers_from_failure_between_table_commits(
    spark, tmp_path, stop_at_commit
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "job")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line(), make_csv_line(), make_csv_line(rate_code=0)]
        )
    )
    with stop_at_commit(2):
        DeliveryCleaning(spark, output_dir).catch_up(
            stream_deliveries(spark, str(input_dir))
        )

    job = DeliveryCleaning(spark, output_dir)
    streaming_query = job.start(
        stream_deliveries(spark, str(input_dir)), processingTime="100 milliseconds"
    )
    (tmp_path / "b.csv").write_text(
        "\n".join([HEADER, make_csv_line(vendor_id=None), make_csv_line()])
    )
    (tmp_path / "b.csv").rename(input_dir / "b.csv")
    streaming_query.processAllAvailable()
    streaming_query.stop()
    expected = [
        ("a.csv", "clean", 2),
        ("a.csv", "rate_code", 1),
        ("b.csv", "clean", 1),
        ("b.csv", "complete", 1),
    ]
    assert_same_rows(job.result(), expected)


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    for part in range(2):
        samples.write_part(tmp_path, "trips", [samples.make_trip()], part)
        if part:
            os.utime(tmp_path / "trips.parquet" / "part-1.parquet", (10**9, 10**9))
        result_df = queries.stream_distance_by_rate(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert result_df.first().trip_count == 2


def test_running_job_compacts_tables_and_deletes_superseded_files(
    spark, odd_dir, tmp_path
):
    job = FeedUpsert(spark, str(tmp_path))
    job.batches_between_upkeep = 1
    result_df = job.catch_up(
        stream_table(spark, odd_dir, "trip_feed", files_per_batch=1)
    )
    assert_matches_sql(result_df, sql.STREAM_FEED_UPSERT, odd_dir)
    assert all("/compact-" in path for path in result_df.inputFiles())
    # Files from the first two batches are deleted; those from the last batch remain until the next maintenance run.
    assert [
        path.name for path in Path(job.trips.table.path).glob("data/rows-*/part=*")
    ] == ["part=changes"]
