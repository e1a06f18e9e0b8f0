"""What the quality checks return, stated independently in DuckDB's SQL. The tests compare the two."""

from curbside.schema import TRIP_SCHEMA

_TYPES = {field.name: field.dataType.simpleString() for field in TRIP_SCHEMA}
_NUMERIC = [name for name, kind in _TYPES.items() if kind in ("int", "double")]


def _completeness_predicate(*optional: str) -> str:
    filled = [f"{name} IS NOT NULL" for name in _TYPES if name not in optional]
    return " AND ".join(filled + [f"NOT isnan({name})" for name in _NUMERIC])


def _union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


_POSITIVE = "trip_distance > 0 AND passenger_count > 0 AND trip_time_in_secs > 0"
_KNOWN_RATE = "rate_code IN (1, 2, 3, 4, 5, 6)"
_IN_AREA = """pickup_latitude BETWEEN 40.49 AND 40.91 AND dropoff_latitude BETWEEN 40.49 AND 40.91
    AND pickup_longitude BETWEEN -74.25 AND -73.70 AND dropoff_longitude BETWEEN -74.25 AND -73.70"""

FAILED_RULE = f"""CASE WHEN NOT ({_completeness_predicate()}) THEN 'complete' WHEN NOT ({_POSITIVE}) THEN 'positive'
    WHEN NOT ({_KNOWN_RATE}) THEN 'rate_code' WHEN NOT ({_IN_AREA}) THEN 'area' END"""

_CHECKED = f"(SELECT *, {FAILED_RULE} AS rule FROM trips)"

COMPLETE_TRIPS = f"SELECT * FROM trips WHERE {_completeness_predicate()}"

POSITIVE_TRIPS = f"SELECT * FROM trips WHERE {_POSITIVE}"

KNOWN_RATE_TRIPS = f"SELECT * FROM trips WHERE {_KNOWN_RATE}"

SERVICE_AREA_TRIPS = f"SELECT * FROM trips WHERE {_IN_AREA}"

CLEAN_TRIPS = f"SELECT * EXCLUDE (rule) FROM {_CHECKED} WHERE rule IS NULL"

CLEANING_FUNNEL = f"""
WITH steps(step, rule) AS (VALUES (0, 'start'), (1, 'complete'), (2, 'positive'), (3, 'rate_code'), (4, 'area')),
removed AS (
    SELECT step, steps.rule, count(checked.rule) AS rows_removed,
           (sum(count(checked.rule)) OVER (ORDER BY step))::BIGINT AS total_removed
    FROM steps LEFT JOIN {_CHECKED} checked ON checked.rule = steps.rule
    GROUP BY step, steps.rule
)
SELECT step, rule, (SELECT count(*) FROM trips) - total_removed AS rows_left, rows_removed, total_removed
FROM removed
"""

CLEANING_LOSS_BY_VENDOR = f"""
SELECT vendor_id, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       count(*) FILTER (rule = 'complete') AS lost_complete,
       count(*) FILTER (rule = 'positive') AS lost_positive,
       count(*) FILTER (rule = 'rate_code') AS lost_rate_code,
       count(*) FILTER (rule = 'area') AS lost_area,
       count(*) FILTER (rule IS NULL) AS kept,
       count(*) FILTER (store_and_fwd_flag IS NULL AND {_completeness_predicate("store_and_fwd_flag")}
                        AND {_POSITIVE} AND {_KNOWN_RATE} AND {_IN_AREA}) AS lost_for_flag_only,
       avg((rule IS NULL)::INT) AS kept_share
FROM {_CHECKED} GROUP BY 1, 2
"""

TABLE_SHAPE = "SELECT count(*) AS row_count, 14 AS column_count FROM trips"

NUMERIC_COLUMNS = f"SELECT {', '.join(_NUMERIC)} FROM trips"

SCHEMA_PROFILE = _union_all(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{kind}' AS data_type, true AS nullable,
               count(*) - count({name}) AS null_count FROM trips"""
    for position, (name, kind) in enumerate(_TYPES.items(), start=1)
)

NUMERIC_SUMMARY = _union_all(
    f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean,
               CASE WHEN count(v) > 1 AND bool_or(isnan(v)) THEN 'NaN'::DOUBLE
                    ELSE stddev_samp(v) FILTER (NOT isnan(v)) END AS stddev,
               min(v) AS min_value, CASE WHEN bool_or(isnan(v)) THEN 'NaN'::DOUBLE ELSE max(v) END AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM trips)""" for name in _NUMERIC
)

PROFILE_TABLE = f"""
SELECT * EXCLUDE (null_count)
FROM (SELECT *, (SELECT count(*) FROM trips) AS row_count, 14 AS column_count FROM ({SCHEMA_PROFILE}))
LEFT JOIN ({NUMERIC_SUMMARY}) USING (column_name)
"""

PROFILE_BEFORE_AFTER_CLEANING = f"WITH checked AS MATERIALIZED {_CHECKED}\n" + _union_all(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean,
               stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM checked WHERE {condition} AND NOT isnan({name}))"""
    for stage, condition in (
        ("raw", "true"),
        ("clean", "rule IS NULL"),
        ("rejected", "rule IS NOT NULL"),
    )
    for name in _NUMERIC
)

MISSING_VALUES_BY_VENDOR = _union_all(
    f"""SELECT vendor_id, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(*) FILTER (isnan(number)) AS nan_count, count(*) FILTER (number = 0) AS zero_count,
               count(*) FILTER (trim(text, ' ') = '') AS blank_count
        FROM (SELECT *, {name if name in _NUMERIC else "NULL"}::DOUBLE AS number,
                     {name if kind == "string" else "NULL"}::VARCHAR AS text FROM trips)
        GROUP BY vendor_id"""
    for name, kind in _TYPES.items()
)

UNKNOWN_RATE_CODES = """
SELECT rate_code, vendor_id, count(*) AS trip_count,
       sum(trip_distance) FILTER (NOT isnan(trip_distance)) AS total_distance,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM trips WHERE coalesce(rate_code, 0) NOT BETWEEN 1 AND 6 GROUP BY 1, 2
"""

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in _TYPES
)

REPEATED_TRIP_AUDIT = f"""
SELECT medallion, pickup_datetime, count(*) AS row_count, count(DISTINCT trips) AS version_count,
       concat_ws(',', {_DIFFERING}) AS differing_columns
FROM trips WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

DURATION_MISMATCH_AUDIT = f"""
SELECT medallion, pickup_datetime, vendor_id, trip_time_in_secs,
       trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)::BIGINT AS clock_secs,
       trip_time_in_secs - clock_secs AS difference_secs
FROM ({CLEAN_TRIPS}) WHERE abs(difference_secs) > 60
"""

DISTANCE_MISMATCH_AUDIT = f"""
SELECT medallion, pickup_datetime, vendor_id, trip_distance,
       sqrt((52.4 * (dropoff_longitude - pickup_longitude)) ** 2
            + (69 * (dropoff_latitude - pickup_latitude)) ** 2) AS straight_miles,
       if(trip_distance < straight_miles, 'too_short', 'too_long') AS fault
FROM ({CLEAN_TRIPS}) WHERE trip_distance NOT BETWEEN straight_miles - 0.5 AND 4 * straight_miles + 2
"""

COORDINATE_FAULTS = """
SELECT vendor_id, trip_end,
       CASE WHEN coalesce(isnan(x + y), true) THEN 'missing' WHEN 0 IN (x, y) THEN 'zero'
            WHEN y BETWEEN -74.25 AND -73.70 AND x BETWEEN 40.49 AND 40.91 THEN 'swapped'
            WHEN abs(x) BETWEEN 73.70 AND 74.25 AND abs(y) BETWEEN 40.49 AND 40.91 THEN 'wrong_sign'
            WHEN abs(x) <= 180 AND abs(y) <= 90 THEN 'elsewhere' ELSE 'impossible' END AS fault,
       count(*) AS trip_count
FROM (SELECT vendor_id, 'pickup' AS trip_end, pickup_longitude AS x, pickup_latitude AS y FROM trips
      UNION ALL SELECT vendor_id, 'dropoff', dropoff_longitude, dropoff_latitude FROM trips)
WHERE (x BETWEEN -74.25 AND -73.70 AND y BETWEEN 40.49 AND 40.91) IS NOT TRUE
GROUP BY 1, 2, 3
"""

FEATURE_DRIFT = f"""
WITH binned AS (
    SELECT recent, floor(log2(trip_time_in_secs)) AS trip_time_in_secs, floor(log2(trip_distance)) AS trip_distance,
           least(passenger_count, 7) AS passenger_count, rate_code, hour(pickup_datetime) AS pickup_hour,
           dayofweek(pickup_datetime) AS day_of_week, floor(100 * COLUMNS('.*itude'))
    FROM (SELECT *, false AS recent FROM ({CLEAN_TRIPS})
          UNION ALL BY NAME SELECT DISTINCT *, true AS recent FROM trip_feed WHERE {FAILED_RULE} IS NULL)
), shares AS (
    SELECT variable, count(*) FILTER (NOT recent) AS earlier, count(*) FILTER (recent) AS later,
           (2 * earlier + 1) / sum(2 * earlier + 1) OVER (PARTITION BY variable) AS p,
           (2 * later + 1) / sum(2 * later + 1) OVER (PARTITION BY variable) AS q
    FROM (UNPIVOT binned ON COLUMNS(* EXCLUDE (recent)) INTO NAME variable VALUE bin) GROUP BY variable, bin
)
SELECT variable, sum(earlier)::BIGINT AS earlier_trips, sum(later)::BIGINT AS recent_trips,
       if(least(earlier_trips, recent_trips) > 0, sum((q - p) * (ln(q) - ln(p))), NULL) AS stability_index
FROM shares GROUP BY 1
"""
