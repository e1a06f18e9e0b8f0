"""What the reports and views return, stated independently in DuckDB's SQL. The tests compare the two."""

from curbside.quality.sql import CLEAN_TRIPS
from curbside.schema import TRIP_COLUMNS


def round_to_two_decimals(value: str) -> str:
    """SQL that rounds a double's shortest decimal form to two places, halves away from zero."""
    exact = f"TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 20))"
    return f"coalesce(round({exact}, 2)::VARCHAR::DOUBLE, {value})"


RATES = """(VALUES (1, 'Standard'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau/Westchester'),
    (5, 'Negotiated'), (6, 'Group')) rates(rate_code, rate_name)"""
IN_RUSH = "hour(pickup_datetime) IN (17, 18, 19)"
IS_ZERO = "(passenger_count = 0 OR trip_distance = 0)"

_CLEAN = f"({CLEAN_TRIPS}) clean"
_ALL_COLUMNS = ", ".join(f"{name} NULLS FIRST" for name in TRIP_COLUMNS)
_BLOCK = "floor(pickup_longitude * 1000)::INT AS cell_x, floor(pickup_latitude * 1000)::INT AS cell_y"

RUSH_HOUR_HOTSPOTS = f"""
SELECT pickup_longitude, pickup_latitude, count(*) AS count FROM trips WHERE {IN_RUSH}
GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 100
"""

VENDOR_AVERAGES = f"""
SELECT vendor_id, {round_to_two_decimals("avg(trip_time_in_secs)")} AS avg_duration_secs,
       {round_to_two_decimals("avg(trip_distance)")} AS avg_distance_miles
FROM trips GROUP BY 1
"""

ZERO_TRIP_AUDIT = f"""
SELECT *, count(*) OVER () AS zero_trip_count FROM trips WHERE {IS_ZERO} ORDER BY {_ALL_COLUMNS} LIMIT 1000
"""

DISTANCE_BY_RATE = f"""
SELECT rate_name, {round_to_two_decimals("sum(trip_distance)")} AS total_distance
FROM trips JOIN {RATES} USING (rate_code) GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
"""

DAILY_DISTANCE_RANKS = """
SELECT medallion, pickup_datetime, trip_distance, day(pickup_datetime)::INT AS day_of_month,
       rank() OVER (PARTITION BY day(pickup_datetime) ORDER BY trip_distance DESC NULLS LAST) AS rank
FROM trips
"""

DAILY_LONGEST_TRIPS = f"""
SELECT pickup_datetime, trip_distance, rank::INT AS rank FROM ({DAILY_DISTANCE_RANKS})
WHERE rank <= 3 ORDER BY 1 NULLS FIRST, 3
"""

TRIPS_WITH_MOVING_DISTANCE = f"""
SELECT * EXCLUDE (before), {round_to_two_decimals("coalesce((before + trip_distance) / 2, before, trip_distance)")}
       AS sliding_avg_distance
FROM (SELECT *, lag(trip_distance) OVER (
          PARTITION BY hack_license ORDER BY pickup_datetime NULLS FIRST, {_ALL_COLUMNS}) AS before
      FROM trips)
"""

DRIVER_MOVING_AVERAGE = f"""
SELECT hack_license, * EXCLUDE (hack_license)
FROM ({TRIPS_WITH_MOVING_DISTANCE}) ANTI JOIN excluded_drivers USING (hack_license)
"""

TRIPS_WITH_RATE_NAME = (
    f"SELECT rate_code, * EXCLUDE (rate_code) FROM trips JOIN {RATES} USING (rate_code)"
)

TRIPS_WITHOUT_EXCLUDED = """
SELECT hack_license, * EXCLUDE (hack_license) FROM trips ANTI JOIN excluded_drivers USING (hack_license)
"""

TARIFF_USAGE = f"""
SELECT *, (SELECT count(*) FROM trips WHERE trips.rate_code = rates.rate_code) AS trip_count FROM {RATES}
"""

LONGEST_TRIPS_BY_DATE_AND_RATE = f"""
SELECT pickup_datetime::DATE AS pickup_date, rate_name, hack_license, pickup_datetime, trip_distance,
       (rank() OVER (PARTITION BY pickup_date, rate_name ORDER BY trip_distance DESC))::INT AS rank
FROM {_CLEAN} JOIN {RATES} USING (rate_code) QUALIFY rank <= 3
"""

RATE_DISTANCE_TREND = f"""
WITH daily AS (
    SELECT rate_name, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
           sum(trip_distance) AS total_distance
    FROM {_CLEAN} JOIN {RATES} USING (rate_code) GROUP BY 1, 2
)
SELECT *, (SELECT sum(total_distance) / 7 FROM daily earlier
           WHERE earlier.rate_name = daily.rate_name
             AND daily.pickup_date - earlier.pickup_date BETWEEN 0 AND 6) AS moving_avg_distance
FROM daily
"""

DRIVER_ZERO_TRIP_RATES = f"""
WITH drivers AS (
    SELECT hack_license, count(*) AS trip_count, count(*) FILTER ({IS_ZERO}) AS zero_trips,
           zero_trips / trip_count AS zero_share
    FROM trips WHERE hack_license IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
)
SELECT *, rank() OVER (ORDER BY zero_share DESC) AS rank,
       EXISTS (FROM excluded_drivers listed WHERE listed.hack_license = drivers.hack_license) AS is_excluded
FROM drivers
"""

EXCLUDED_DRIVER_ACTIVITY = """
SELECT listed.hack_license, list_entries, count(trips.hack_license) AS trip_count,
       sum(trip_distance) FILTER (NOT isnan(trip_distance)) AS total_distance, max(pickup_datetime) AS last_pickup
FROM (SELECT hack_license, count(*) AS list_entries FROM excluded_drivers GROUP BY 1) listed
LEFT JOIN trips ON trips.hack_license = listed.hack_license
WHERE listed.hack_license IS NOT NULL GROUP BY 1, 2
"""

TOP_DRIVERS_BY_DATE = f"""
SELECT *, (rank() OVER (PARTITION BY pickup_date ORDER BY total_distance DESC))::INT AS rank
FROM (SELECT pickup_datetime::DATE AS pickup_date, hack_license, count(*) AS trip_count,
             {round_to_two_decimals("sum(trip_distance)")} AS total_distance
      FROM {_CLEAN} ANTI JOIN excluded_drivers USING (hack_license) GROUP BY 1, 2)
QUALIFY rank <= 3
"""

DRIVER_SHIFTS = f"""
WITH paused AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER by_time + INTERVAL 4 HOUR AS after_break
    FROM {_CLEAN} WINDOW by_time AS (PARTITION BY hack_license ORDER BY pickup_datetime)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift
    FROM paused
)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end,
       count(*) AS trip_count, sum(trip_time_in_secs)::BIGINT AS occupied_secs, sum(trip_distance) AS total_distance
FROM numbered GROUP BY hack_license, shift
"""

SHARED_LICENCES = """
SELECT hack_license, sum(trips)::BIGINT AS trip_count, count(*) AS active_hours,
       count(*) FILTER (cabs > 2) AS crowded_hours, max(cabs) AS peak_cabs
FROM (SELECT hack_license, count(*) AS trips, count(DISTINCT upper(trim(medallion, ' '))) AS cabs FROM trips
      WHERE hack_license IS NOT NULL AND medallion IS NOT NULL AND pickup_datetime IS NOT NULL
      GROUP BY hack_license, date_trunc('hour', pickup_datetime))
GROUP BY 1 HAVING peak_cabs > 2
"""

_GAPS = """(
    SELECT medallion, pickup_datetime, lag(pickup_datetime) OVER cab AS previous_pickup,
           lag(max(dropoff_datetime)) OVER cab AS previous_dropoff,
           trunc((epoch_us(pickup_datetime) - epoch_us(previous_dropoff)) / 1e6)::BIGINT AS gap_secs
    FROM trips WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2
    WINDOW cab AS (PARTITION BY medallion ORDER BY pickup_datetime)
)"""

OVERLAPPING_TRIPS = f"SELECT * EXCLUDE (gap_secs), -gap_secs AS overlap_secs FROM {_GAPS} WHERE gap_secs < -60"

CAB_WAITING_BY_HOUR = f"""
SELECT hour(previous_dropoff)::INT AS dropoff_hour,
       count(*) FILTER (gap_secs <= 7200) AS waits, avg(gap_secs) FILTER (gap_secs <= 7200) AS avg_wait_secs,
       count(*) FILTER (gap_secs > 7200) AS long_gaps, avg(gap_secs) FILTER (gap_secs > 7200) AS avg_long_gap_secs
FROM {_GAPS} WHERE gap_secs >= 0 GROUP BY 1
"""

HOURLY_HOTSPOT_CELLS = f"""
SELECT pickup_hour,
       (row_number() OVER (PARTITION BY pickup_hour ORDER BY trip_count DESC, cell_x, cell_y))::INT AS position,
       cell_x, cell_y, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY pickup_hour) AS share
FROM (SELECT hour(pickup_datetime)::INT AS pickup_hour, {_BLOCK}, count(*) AS trip_count
      FROM {_CLEAN} GROUP BY 1, 2, 3)
QUALIFY position <= 10
"""

RUSH_HOUR_TOP_ROUTES = f"""
SELECT floor(100 * pickup_longitude)::INT AS from_x, floor(100 * pickup_latitude)::INT AS from_y,
       floor(100 * dropoff_longitude)::INT AS to_x, floor(100 * dropoff_latitude)::INT AS to_y,
       count(*) FILTER ({IN_RUSH}) AS rush_trips, count(*) FILTER (NOT {IN_RUSH}) AS other_trips,
       avg(trip_time_in_secs) FILTER ({IN_RUSH}) AS rush_avg_secs,
       avg(trip_time_in_secs) FILTER (NOT {IN_RUSH}) AS other_avg_secs
FROM {_CLEAN} GROUP BY 1, 2, 3, 4 HAVING rush_trips > 0 ORDER BY 5 DESC, 1, 2, 3, 4 LIMIT 100
"""

WEEKDAY_HOUR_DEMAND = f"""
SELECT dayofweek(pickup_datetime)::INT + 1 AS day_of_week, hour(pickup_datetime)::INT AS pickup_hour,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
       count(DISTINCT hack_license) AS drivers, avg(trip_time_in_secs) AS avg_duration_secs,
       3600 * sum(trip_distance) / sum(trip_time_in_secs) AS speed_mph
FROM {_CLEAN} GROUP BY 1, 2
"""

HOTSPOT_AREAS = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT {_BLOCK}, count(*) AS trip_count FROM {_CLEAN} GROUP BY 1, 2 QUALIFY count(*) > avg(count(*)) OVER ()
), touches AS MATERIALIZED (
    SELECT [a.cell_x, a.cell_y] AS cell, [b.cell_x, b.cell_y] AS neighbour
    FROM busy a JOIN busy b
      ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
), reached(origin, cell) AS (
    SELECT cell, cell FROM touches GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN touches USING (cell)
)
SELECT busy.*, area[1] AS area_x, area[2] AS area_y, count(*) OVER (PARTITION BY area) AS area_cells,
       (sum(trip_count) OVER (PARTITION BY area))::BIGINT AS area_trips
FROM busy JOIN (SELECT cell, min(origin) AS area FROM reached GROUP BY cell) ON cell = [cell_x, cell_y]
"""

TRIP_LOG = "SELECT hack_license, pickup_datetime, trip_distance FROM trips"

TRIP_LOG_IN_TIME_ORDER = (
    f"{TRIP_LOG} ORDER BY pickup_datetime NULLS FIRST, trip_distance DESC NULLS LAST"
)

TRIPS_WITH_TIME_OF_WEEK = """
SELECT *, hour(pickup_datetime)::INT AS pickup_hour, dayofweek(pickup_datetime)::INT + 1 AS day_of_week FROM trips
"""

TRIPS_LABELLED_BY_DURATION = "SELECT * RENAME (trip_time_in_secs AS label) FROM trips"

RUSH_HOUR_TRIPS = f"SELECT * FROM trips WHERE {IN_RUSH}"

ZERO_TRIPS = f"SELECT * FROM trips WHERE {IS_ZERO}"

TRIPS_PER_PICKUP_POINT = "SELECT pickup_longitude, pickup_latitude, count(*) AS count FROM trips GROUP BY 1, 2"

TRIPS_PER_HOUR_OF_DAY = (
    f"SELECT pickup_hour, count(*) AS count FROM ({TRIPS_WITH_TIME_OF_WEEK}) GROUP BY 1"
)

TRIPS_PER_DAY_OF_WEEK = (
    f"SELECT day_of_week, count(*) AS count FROM ({TRIPS_WITH_TIME_OF_WEEK}) GROUP BY 1"
)

TRIPS_PER_DAY_OF_MONTH = "SELECT day(pickup_datetime)::INT AS day_of_month, count(*) AS count FROM trips GROUP BY 1"

AVERAGES_PER_PARTY_SIZE = """
SELECT passenger_count, avg(trip_time_in_secs) AS avg_duration_secs, avg(trip_distance) AS avg_distance_miles
FROM trips GROUP BY 1
"""

DISTANCE_PER_RATE_CODE = (
    "SELECT rate_code, sum(trip_distance) AS total_distance FROM trips GROUP BY 1"
)

COARSE_PICKUP_POINTS = f"""
SELECT medallion, pickup_datetime, {round_to_two_decimals("pickup_longitude")} AS pickup_longitude,
       {round_to_two_decimals("pickup_latitude")} AS pickup_latitude
FROM trips
"""

LONGEST_TRIPS_PER_VENDOR = """
SELECT *, (rank() OVER (PARTITION BY vendor_id ORDER BY trip_distance DESC))::INT AS rank
FROM trips WHERE NOT isnan(trip_distance) QUALIFY rank <= 3
"""

LONGEST_TRIPS = f"""
SELECT * FROM trips WHERE NOT isnan(trip_distance) ORDER BY trip_distance DESC, {_ALL_COLUMNS} LIMIT 100
"""

TRIP_SAMPLE = f"SELECT * FROM trips ORDER BY {_ALL_COLUMNS} LIMIT 1000"
