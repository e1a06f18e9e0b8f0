"""Tests that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from curbside.cli import get_query_catalog
from curbside.models import sql as model_sql
from curbside.plans import sql as job_sql
from curbside.quality import sql as quality_sql
from curbside.reports import sql as report_sql
from curbside.streaming import sql as stream_sql
from tests.comparing import assert_matches_sql

QUERIES = get_query_catalog()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (job_sql, report_sql, quality_sql, model_sql, stream_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Queries that use a different execution plan for large or skewed input.
SIZE_DEPENDENT = [
    "report_job",
    "delivered_trips",
    "resumable_csv_load",
    "merge_trip_feed",
    "daily_longest_trips",
    "daily_distance_ranks",
    "driver_moving_average",
    "driver_zero_trip_rates",
    "trips_without_excluded",
    "longest_trips_by_date_and_rate",
    "repeated_trip_audit",
    "overlapping_trips",
    "hotspot_areas",
    "stream_daily_longest_trips",
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, folder):
    input_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, input_dir), STATEMENTS[name], input_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_plan_matches_reference_sql(spark, at_scale, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)
