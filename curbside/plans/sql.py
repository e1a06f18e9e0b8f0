"""What the batch jobs return, stated independently in DuckDB's SQL. The tests compare the two."""

from curbside.models.sql import INDEX_LABELS, IS_TRAINING
from curbside.quality.sql import CLEAN_TRIPS, FAILED_RULE
from curbside.reports import sql as reports
from curbside.schema import TRIP_COLUMNS, TRIP_SCHEMA

# Each non-text column type as DuckDB names it, and the form that its fields must have.
_FORMS = {
    "int": ("INT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?",
    ),
}


def _parse_field_sql(position: int, kind: str) -> str:
    field = f"fields[{position}]"
    if kind not in _FORMS:
        return field
    sql_type, form = _FORMS[kind]
    return f"if(regexp_full_match({field}, '{form}'), TRY_CAST({field} AS {sql_type}), NULL)"


_FIELDS = list(enumerate(TRIP_SCHEMA, start=1))
_VALUES = ", ".join(
    f"{_parse_field_sql(n, field.dataType.simpleString())} AS {field.name}"
    for n, field in _FIELDS
)
_BAD = ", ".join(
    f"if(fields[{n}] NOT NULL AND {field.name} IS NULL, '{field.name}', NULL)"
    for n, field in _FIELDS
)

_SPLIT_LINES = """
SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM trip_csv_lines WHERE trim(line_text, ' ') != ''
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
"""

DELIVERIES = f"SELECT {_VALUES}, file_name FROM ({_SPLIT_LINES})"

DELIVERED_TRIPS = f"SELECT {_VALUES} FROM ({_SPLIT_LINES})"

CSV_VALIDATION = f"""
SELECT file_name, line_no, line_text, len(fields)::INT AS field_count,
       CASE WHEN field_count < 14 THEN 'too_few_fields' WHEN field_count > 14 THEN 'too_many_fields'
            ELSE 'bad_field' END AS fault,
       concat_ws(',', {_BAD}) AS bad_columns
FROM (SELECT *, {_VALUES} FROM ({_SPLIT_LINES}))
WHERE field_count != 14 OR bad_columns != ''
"""

_DRIVER_FIRST = [
    "hack_license",
    *(name for name in TRIP_COLUMNS if name != "hack_license"),
]
_DRIVER_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in ["hack_license", "pickup_datetime", *TRIP_COLUMNS]
)
_FIRST_MOVING_AVERAGES = f"""
WITH trips AS (FROM delivered ANTI JOIN excluded_drivers USING (hack_license) ORDER BY {_DRIVER_ORDER} LIMIT 1000)
{reports.TRIPS_WITH_MOVING_DISTANCE}
"""
_REPORTS = {
    "q1_top_rush_hour_pickups": (
        reports.RUSH_HOUR_HOTSPOTS,
        ["pickup_longitude", "pickup_latitude", "count"],
    ),
    "q2_avg_stats_by_vendor": (
        reports.VENDOR_AVERAGES,
        ["vendor_id", "avg_duration_secs", "avg_distance_miles"],
    ),
    "q3_zero_trips_sample": (reports.ZERO_TRIP_AUDIT, TRIP_COLUMNS),
    "q4_distance_by_rate_type": (
        reports.DISTANCE_BY_RATE,
        ["rate_name", "total_distance"],
    ),
    "q5_top_3_trips_per_day": (
        reports.DAILY_LONGEST_TRIPS,
        ["pickup_datetime", "trip_distance", "rank"],
    ),
    "q6_sliding_avg_distance": (
        _FIRST_MOVING_AVERAGES,
        [*_DRIVER_FIRST, "sliding_avg_distance"],
    ),
}

REPORT_JOB = (
    f"WITH delivered AS MATERIALIZED ({DELIVERED_TRIPS}), trips AS (FROM delivered)"
    + "UNION ALL".join(f"""
    SELECT '{name}' AS report, count(*) AS rows_written, '{",".join(columns)}' AS header,
           coalesce(sum({columns[-1]}::DOUBLE) FILTER (NOT isnan({columns[-1]})), 0) AS last_column_sum
    FROM ({report})
    """ for name, (report, columns) in _REPORTS.items())
)

REJECTED_TRIPS = f"SELECT *, {FAILED_RULE} AS rule FROM trips WHERE rule IS NOT NULL"

RESUMABLE_CSV_LOAD = f"""
SELECT file_name, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       sum(trip_time_in_secs)::BIGINT AS total_secs
FROM ({DELIVERIES}) GROUP BY 1, 2
"""

INCREMENTAL_VENDOR_REPORT = f"""
SELECT vendor_id, count(*) FILTER (NOT is_new) AS old_trips, count(*) FILTER (is_new) AS new_trips,
       avg(trip_time_in_secs) AS avg_duration_secs, avg(trip_distance) AS avg_distance_miles
FROM (SELECT *, false AS is_new FROM trips UNION ALL SELECT *, true FROM ({DELIVERED_TRIPS})) GROUP BY 1
"""

WINNING_MESSAGES = """
SELECT DISTINCT ON (medallion, pickup_datetime) * FROM trip_feed
WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL
ORDER BY sent_at DESC NULLS LAST, message_id DESC
"""

MERGE_TRIP_FEED = f"""
WITH winners AS ({WINNING_MESSAGES})
SELECT *, NULL::BIGINT AS message_id FROM trips ANTI JOIN winners USING (medallion, pickup_datetime)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at) FROM winners
"""

TRIP_TABLE_UPKEEP = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, count(message_id) AS feed_rows,
       sum(trip_time_in_secs)::BIGINT AS total_secs, count(*) AS stored_rows, 1::BIGINT AS file_count
FROM ({MERGE_TRIP_FEED}) GROUP BY 1
"""

MODEL_DATA_JOB = f"""
WITH examples AS (
    SELECT rate_code AS code, trip_distance, if({IS_TRAINING}, 'train', 'test') AS drawn FROM ({CLEAN_TRIPS})
), classes AS (SELECT 'rate' AS task, rate_code, label FROM ({INDEX_LABELS}) UNION ALL SELECT 'duration', NULL, NULL)
SELECT task, part, rate_code, label, count(code) AS row_count,
       (sum(count(code)) OVER (PARTITION BY task, part))::BIGINT AS part_rows, avg(trip_distance) AS mean_distance
FROM (SELECT *, unnest(['train', 'test']) AS part FROM classes)
LEFT JOIN examples ON part = drawn AND code = coalesce(rate_code, code)
GROUP BY task, part, rate_code, label
"""


def _repair_point_sql(end: str) -> str:
    x, y = f"{end}_longitude", f"{end}_latitude"
    readings = [(x, y), (y, x), (f"-{x}", y), (x, f"-{y}"), (f"-{x}", f"-{y}")]
    inside = (
        "WHEN {0} BETWEEN -74.25 AND -73.70 AND {1} BETWEEN 40.49 AND 40.91 THEN {2}"
    )
    return ", ".join(
        f"CASE {' '.join(inside.format(*point, point[axis]) for point in readings)} ELSE {name} END AS {name}"
        for axis, name in enumerate((x, y))
    )


_CHANGED = ", ".join(
    f"if({name} IS DISTINCT FROM original.{name}, '{name}', NULL)"
    for name in TRIP_COLUMNS
)

REPAIR_TRIPS = f"""
WITH checked AS (
    SELECT *, trips AS original, {FAILED_RULE} IS NULL AS was_clean,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS clock_secs
    FROM trips
), mended AS (
    SELECT * REPLACE (
        coalesce(store_and_fwd_flag, 'U') AS store_and_fwd_flag, {_repair_point_sql("pickup")}, {_repair_point_sql("dropoff")},
        if(dropoff_datetime IS NULL AND trip_time_in_secs > 0,
           pickup_datetime + to_seconds(trip_time_in_secs), dropoff_datetime) AS dropoff_datetime,
        if(coalesce(trip_time_in_secs, 0) <= 0 AND clock_secs BETWEEN 1 AND 86400,
           clock_secs, trip_time_in_secs)::INT AS trip_time_in_secs
    ) FROM checked
)
SELECT * EXCLUDE (original, was_clean, clock_secs), concat_ws(',', {_CHANGED}) AS repaired_columns,
       CASE WHEN was_clean THEN 'clean' WHEN {FAILED_RULE} IS NULL THEN 'repaired' ELSE 'rejected' END AS outcome
FROM mended
"""
