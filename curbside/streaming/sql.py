"""DuckDB batch queries defining each streaming job's expected result once all input is processed.

Tests compare the jobs against these queries under different arrival orders and after restarts.
"""

from curbside.plans.sql import DELIVERIES, WINNING_MESSAGES
from curbside.quality.sql import FAILED_RULE
from curbside.reports.sql import IN_RUSH, IS_ZERO, RATES, round_to_two_decimals

STREAM_CSV_CLEANING = f"""
SELECT file_name, coalesce({FAILED_RULE}, 'clean') AS outcome, count(*) AS trip_count
FROM ({DELIVERIES}) GROUP BY 1, 2
"""

STREAM_RUSH_HOUR_HOTSPOTS = f"""
SELECT pickup_date,
       (row_number() OVER (PARTITION BY pickup_date
                           ORDER BY trip_count DESC, pickup_longitude, pickup_latitude))::INT AS position,
       pickup_longitude, pickup_latitude, trip_count
FROM (SELECT pickup_datetime::DATE AS pickup_date, pickup_longitude, pickup_latitude, count(*) AS trip_count
      FROM trips WHERE {IN_RUSH} AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude) GROUP BY 1, 2, 3)
QUALIFY position <= 5
"""

STREAM_VENDOR_AVERAGES = """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(minutes_back) AS window_start, vendor_id,
       count(*) AS trip_count, avg(trip_time_in_secs) AS avg_duration_secs, avg(trip_distance) AS avg_distance_miles
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM trips WHERE pickup_datetime IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_DISTANCE_BY_RATE = f"""
SELECT pickup_datetime::DATE AS pickup_date, rate_name, count(*) AS trip_count,
       {round_to_two_decimals("sum(trip_distance)")} AS total_distance
FROM trips JOIN {RATES} USING (rate_code) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_LONGEST_TRIPS = """
SELECT pickup_datetime::DATE AS pickup_date, medallion, pickup_datetime, trip_distance,
       (rank() OVER (PARTITION BY pickup_date ORDER BY trip_distance DESC))::INT AS rank
FROM trips WHERE pickup_datetime IS NOT NULL AND NOT isnan(trip_distance) QUALIFY rank <= 3
"""

STREAM_DRIVER_MOVING_AVERAGE = """
SELECT hack_license, count(*) AS trip_count, max(pickup_datetime) AS last_pickup,
       max(trip_distance) FILTER (age = 1) AS last_distance,
       avg(trip_distance) FILTER (age <= 2) AS sliding_avg_distance
FROM (SELECT *, row_number() OVER (PARTITION BY hack_license
                                   ORDER BY pickup_datetime DESC, trip_distance DESC NULLS LAST) AS age
      FROM trips ANTI JOIN excluded_drivers USING (hack_license)
      WHERE hack_license IS NOT NULL AND pickup_datetime IS NOT NULL)
GROUP BY 1
"""

STREAM_ZERO_TRIP_MONITOR = f"""
SELECT date_trunc('hour', sent_at) AS sent_hour, vendor_id, count(DISTINCT message_id) AS message_count,
       count(DISTINCT message_id) FILTER ({IS_ZERO}) AS zero_count, zero_count / message_count AS zero_share
FROM trip_feed WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_FEED_UPSERT = WINNING_MESSAGES

STREAM_ESTIMATE_QUALITY = """
SELECT estimated_at::DATE AS estimate_date, estimator, count(miss) AS duration_rows, sqrt(avg(miss * miss)) AS rmse,
       count(hit) AS rate_rows, avg(hit::INT) AS accuracy
FROM (SELECT *, if(isnan(estimated_secs), NULL, estimated_secs - actual_secs) AS miss,
             estimated_rate_code = actual_rate_code AS hit
      FROM trip_estimates WHERE estimated_at IS NOT NULL)
GROUP BY 1, 2
"""
