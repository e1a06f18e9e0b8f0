"""Boundary tests with hand-computed results for each cab, licence, distance, coordinate and drift audit threshold."""

import math
from datetime import timedelta

import pytest

from curbside.quality.audits import coordinate_faults, distance_mismatches
from curbside.quality.drift import feature_drift
from curbside.reports.cabs import overlapping_trips, waiting_by_hour
from curbside.reports.drivers import shared_licences
from tests.comparing import assert_same_rows
from tests.samples import NAN, SUNDAY_EVENING, make_df, make_trip


def time_at_offset(seconds: int):
    return SUNDAY_EVENING + timedelta(seconds=seconds)


def make_trips_with_gaps(*gaps: int) -> list[dict]:
    """For each gap, build two trips for one cab: one ending at 17:10 and one starting that many seconds later."""
    return [
        make_trip(
            medallion=str(gap),
            pickup_datetime=time_at_offset(start),
            dropoff_datetime=time_at_offset(start + 600),
        )
        for gap in gaps
        for start in (0, 600 + gap)
    ]


def test_shared_licence_requires_three_cabs_in_one_clock_hour(spark):
    pickups_by_licence = {
        "two cabs": [("A", 0), ("B", 1), (" b ", 2), (None, 3)],
        "three cabs": [("A", 0), ("B", 1), ("C", 3599), ("A", 3600)],
        "third in the next hour": [("A", 3598), ("B", 3599), ("C", 3600)],
    }
    records = [
        make_trip(
            hack_license=licence,
            medallion=cab,
            pickup_datetime=time_at_offset(offset_secs),
        )
        for licence, pickups in pickups_by_licence.items()
        for cab, offset_secs in pickups
    ]
    assert_same_rows(
        shared_licences(make_df(spark, records)), [("three cabs", 4, 2, 1, 3)]
    )


def test_flags_overlaps_over_60_seconds_and_ignores_duplicates(spark):
    overlaps_df = overlapping_trips(
        make_df(spark, make_trips_with_gaps(-61, -60, 0, 61) * 2)
    )
    assert_same_rows(
        overlaps_df,
        [("-61", time_at_offset(539), time_at_offset(0), time_at_offset(600), 61)],
    )


def test_splits_waits_from_long_gaps_at_two_hours(spark):
    hourly_df = waiting_by_hour(
        make_df(spark, make_trips_with_gaps(-1, 0, 7200, 7201, 9999))
    )
    assert hourly_df.columns == [
        "dropoff_hour",
        "waits",
        "avg_wait_secs",
        "long_gaps",
        "avg_long_gap_secs",
    ]
    assert_same_rows(hourly_df, [(17, 2, 3600.0, 2, 8600.0)])


def test_flags_distances_outside_straight_line_tolerance(spark):
    # A tenth of a degree due north is 6.9 miles, so 6.4 to 29.6 miles are accepted.
    dropoff = {"dropoff_longitude": -73.98, "dropoff_latitude": 40.85}
    trips_df = make_df(
        spark,
        [
            make_trip(trip_distance=miles, **dropoff)
            for miles in (6.39, 6.41, 29.59, 29.61)
        ],
    )
    faults_df = distance_mismatches(trips_df).select(
        "trip_distance", "straight_miles", "fault"
    )
    assert_same_rows(faults_df, [(6.39, 6.9, "too_short"), (29.61, 6.9, "too_long")])


def test_classifies_points_outside_service_area_by_fault_type(spark):
    points_by_fault = {
        None: [(-74.25, 40.49), (-73.70, 40.91)],
        "missing": [(None, 40.75), (0.0, NAN)],
        "zero": [(0.0, 0.0), (-73.98, 0.0)],
        "swapped": [(40.75, -73.98), (40.49, -74.25)],
        "wrong_sign": [(73.98, 40.75), (-73.98, -40.75), (73.98, -40.75)],
        "impossible": [(-180.01, 40.75), (-73.98, 90.01)],
        "elsewhere": [
            (-180.0, 90.0),
            (-74.26, 40.75),
            (-73.69, 40.75),
            (-73.98, 40.48),
            (-73.98, 40.92),
        ],
    }
    records = [
        make_trip(vendor_id=fault, pickup_longitude=longitude, pickup_latitude=latitude)
        for fault, points in points_by_fault.items()
        for longitude, latitude in points
    ]
    expected = [
        (fault, "pickup", fault, len(points))
        for fault, points in points_by_fault.items()
        if fault
    ]
    faults_df = coordinate_faults(
        make_df(spark, [*records, make_trip(dropoff_latitude=0.0)])
    )
    assert_same_rows(faults_df, [*expected, ("V1", "dropoff", "zero", 1)])


def test_stability_index_for_passenger_count_shift(spark):
    baseline = [make_trip(passenger_count=6, trip_distance=2.0)] * 3 + [
        make_trip(passenger_count=7)
    ]
    recent = [make_trip(passenger_count=6, trip_distance=3.99)] + [
        make_trip(passenger_count=9)
    ] * 3
    drift_df = feature_drift(make_df(spark, baseline), make_df(spark, recent))
    # Passenger counts of 7+ share a bin, as do 2 to 4 miles. With additive smoothing of 0.5, 70:30 shifts to 30:70.
    expected_psi = (0.3 - 0.7) * math.log(0.3 / 0.7) + (0.7 - 0.3) * math.log(0.7 / 0.3)
    assert expected_psi == pytest.approx(0.6778, abs=1e-4)
    assert_same_rows(
        drift_df.filter("stability_index != 0"),
        [("passenger_count", 4, 4, expected_psi)],
    )


def test_detects_distance_drift_across_power_of_two_bin_boundary(spark):
    drift_df = feature_drift(
        make_df(spark, [make_trip(trip_distance=3.99)]),
        make_df(spark, [make_trip(trip_distance=4.0)]),
    )
    assert_same_rows(
        drift_df.filter("stability_index != 0"), [("trip_distance", 1, 1, math.log(3))]
    )
