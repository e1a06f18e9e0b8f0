"""Audits of faults that the cleaning rules and the standard reports do not show."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import seconds_between
from curbside.functions.geo import in_service_area, straight_miles
from curbside.functions.numbers import nan_to_null
from curbside.functions.trips import has_trip_key
from curbside.operators.joins import lookup_join
from curbside.schema import DROPOFF_POINT, PICKUP_POINT, TARIFFS, TRIP_COLUMNS, TRIP_KEY
from curbside.sources.scratch import stage


def unknown_rate_codes(trips: DataFrame) -> DataFrame:
    """Totals per code and vendor of the trips whose rate code names no tariff."""
    unknown = trips.filter(
        F.isnull("rate_code") | ~F.col("rate_code").isin(list(TARIFFS))
    )
    return unknown.groupBy("rate_code", "vendor_id").agg(
        F.count("*").alias("trip_count"),
        F.sum(nan_to_null("trip_distance")).alias("total_distance"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """The trips recorded more than once, with their number of versions and where these differ.

    Few trips are repeated, so a narrow pass over identity hashes picks the candidates and
    only those are compared in full. A hash collision merely adds a candidate.
    """
    identified = trips.filter(has_trip_key()).withColumn(
        "identity", F.xxhash64(*TRIP_KEY)
    )
    shared = stage(
        identified.groupBy("identity").count().filter("count > 1").select("identity")
    )
    versions = (
        lookup_join(identified, shared, ["identity"], "left_semi")
        .groupBy(*TRIP_COLUMNS)
        .count()
    )

    differing = (
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in TRIP_COLUMNS
        if name not in TRIP_KEY
    )
    audit = versions.groupBy(*TRIP_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.concat_ws(",", *map(F.expr, differing)).alias("differing_columns"),
    )
    return audit.filter("row_count > 1")


def duration_mismatches(clean: DataFrame, tolerance_secs: int = 60) -> DataFrame:
    """The trips whose metered duration disagrees with the time between their two timestamps."""
    clock_secs = seconds_between("pickup_datetime", "dropoff_datetime")
    compared = clean.select(
        *TRIP_KEY,
        "vendor_id",
        "trip_time_in_secs",
        clock_secs.alias("clock_secs"),
        (F.col("trip_time_in_secs") - clock_secs).alias("difference_secs"),
    )
    return compared.filter(F.abs("difference_secs") > tolerance_secs)


def distance_mismatches(
    clean: DataFrame, tolerance_miles: float = 0.5, max_detour: float = 4.0
) -> DataFrame:
    """The trips whose metered distance does not fit the beeline between their two ends.

    ``too_short`` is less than the beeline, which no road allows. ``too_long`` is more than
    ``max_detour`` times it, which takes a round trip or a meter left running.
    """
    metered = F.col("trip_distance")
    beeline = F.col("straight_miles")
    fault = F.when(metered < beeline - tolerance_miles, "too_short").when(
        metered > max_detour * (beeline + tolerance_miles), "too_long"
    )
    measured = clean.withColumn(
        "straight_miles", straight_miles(PICKUP_POINT, DROPOFF_POINT)
    )
    return measured.select(
        *TRIP_KEY, "vendor_id", metered, beeline, fault.alias("fault")
    ).dropna(subset="fault")


def coordinate_faults(trips: DataFrame) -> DataFrame:
    """Per vendor and trip end, why points fall outside the service area.

    ``swapped`` and ``wrong_sign`` could be repaired; ``missing``, ``zero`` and ``impossible``
    point to the GPS unit; ``elsewhere`` may well be a real trip out of town.
    """

    def diagnosis(longitude, latitude):
        return f"""CASE
            WHEN {in_service_area(longitude, latitude)} THEN NULL
            WHEN nanvl({longitude}, NULL) IS NULL OR nanvl({latitude}, NULL) IS NULL THEN 'missing'
            WHEN {longitude} = 0 OR {latitude} = 0 THEN 'zero'
            WHEN {in_service_area(latitude, longitude)} THEN 'swapped'
            WHEN {in_service_area(f"-abs({longitude})", f"abs({latitude})")} THEN 'wrong_sign'
            WHEN abs({longitude}) > 180 OR abs({latitude}) > 90 THEN 'impossible'
            ELSE 'elsewhere' END"""

    ends = f"stack(2, 'pickup', {diagnosis(*PICKUP_POINT)}, 'dropoff', {diagnosis(*DROPOFF_POINT)})"
    faults = trips.selectExpr("vendor_id", f"{ends} AS (trip_end, fault)").dropna(
        subset="fault"
    )
    return faults.groupBy(*faults.columns).agg(F.count("*").alias("trip_count"))
