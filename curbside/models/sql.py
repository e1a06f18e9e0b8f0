"""What the features, splits and metrics return, stated independently in DuckDB's SQL.

The tests compare the two. Fitted models are tested against NumPy and on held-out trips instead.
"""

from curbside.quality.sql import CLEAN_TRIPS

_CLEAN = f"({CLEAN_TRIPS}) clean"
IS_TRAINING = "md5('42:' || medallion || '|' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) < 'cccd'"
_RATE_VECTOR = """trip_distance, passenger_count::DOUBLE AS passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"""

FEATURE_VECTORS = f"SELECT {_RATE_VECTOR}, medallion, pickup_datetime FROM {_CLEAN}"

DURATION_FEATURES = f"""
SELECT trip_distance, passenger_count::DOUBLE AS passenger_count, hour(pickup_datetime)::DOUBLE AS pickup_hour,
       (dayofweek(pickup_datetime) + 1)::DOUBLE AS day_of_week, trip_time_in_secs AS label
FROM {_CLEAN}
"""

INDEX_LABELS = f"""
SELECT rate_code, (rank() OVER (ORDER BY count(*) DESC, rate_code) - 1)::DOUBLE AS label,
       count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS share
FROM {_CLEAN} GROUP BY rate_code
"""

RATE_FEATURES = f"SELECT {_RATE_VECTOR}, label FROM {_CLEAN} JOIN ({INDEX_LABELS}) USING (rate_code)"

KEYED_TRAIN_TEST_SPLIT = (
    f"SELECT medallion, pickup_datetime, {IS_TRAINING} AS is_training FROM {_CLEAN}"
)

BASELINE_SCORES = f"""
WITH training AS (SELECT * FROM {_CLEAN} WHERE {IS_TRAINING}),
guess AS (
    SELECT count(*) AS train_rows, avg(trip_time_in_secs) AS mean_secs,
           (SELECT rate_code FROM training GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest_rate_code
    FROM training
)
SELECT train_rows, count(rate_code) AS test_rows, mean_secs, commonest_rate_code,
       sqrt(avg((trip_time_in_secs - mean_secs) ** 2)) AS rmse,
       1 - rmse ** 2 / nullif(var_pop(trip_time_in_secs), 0) AS r2,
       avg((rate_code = commonest_rate_code)::INT) AS accuracy,
       2 * accuracy ** 2 / (accuracy + 1) AS weighted_f1, accuracy ** 2 AS weighted_precision
FROM guess LEFT JOIN {_CLEAN} ON NOT {IS_TRAINING}
GROUP BY train_rows, mean_secs, commonest_rate_code
"""

_ERRORS = """(
    SELECT estimator, if(NOT isnan(estimated_secs), actual_secs, NULL) AS actual, actual - estimated_secs AS miss
    FROM trip_estimates
)"""
_RMSE = "sqrt(avg(miss * miss)) AS rmse"
_R2 = (
    "if(count(DISTINCT actual) > 1, 1 - avg(miss * miss) / var_pop(actual), NULL) AS r2"
)

REGRESSION_METRICS = f"""
SELECT estimator, count(miss) AS scored_rows, count(*) - count(miss) AS skipped_rows, {_RMSE}, {_R2}
FROM {_ERRORS} GROUP BY 1
"""

OVERALL_RMSE = f"SELECT count(miss) AS scored_rows, {_RMSE} FROM {_ERRORS}"

OVERALL_R2 = f"SELECT count(miss) AS scored_rows, {_R2} FROM {_ERRORS}"

_CODES = "(FROM trip_estimates WHERE actual_rate_code IS NOT NULL AND estimated_rate_code IS NOT NULL)"

CONFUSION_MATRIX = f"""
SELECT estimator, actual_rate_code, estimated_rate_code, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY estimator, actual_rate_code) AS share_of_actual,
       count(*) / sum(count(*)) OVER (PARTITION BY estimator, estimated_rate_code) AS share_of_estimated
FROM {_CODES} GROUP BY 1, 2, 3
"""


def _class_scores_sql(tool: str) -> str:
    """Each scored row with the precision, recall and F1 of its actual class within ``tool``."""
    return f"""(
    WITH codes AS (SELECT {tool} AS estimator, actual_rate_code AS actual, estimated_rate_code AS said FROM {_CODES})
    SELECT estimator, (actual = said)::INT AS hit,
           coalesce((SELECT avg((other.actual = other.said)::INT) FROM codes other
                     WHERE other.estimator IS NOT DISTINCT FROM codes.estimator AND other.said = codes.actual), 0) AS p,
           avg((actual = said)::INT) OVER (PARTITION BY estimator, actual) AS r
    FROM codes
)"""


_F1 = "avg(if(p + r = 0, 0, 2 * p * r / (p + r))) AS weighted_f1"
_POOLED = _class_scores_sql("'all'")

CLASSIFICATION_METRICS = f"""
SELECT estimator, count(*) AS scored_rows, avg(hit) AS accuracy, {_F1},
       avg(p) AS weighted_precision, avg(r) AS weighted_recall
FROM {_class_scores_sql("estimator")} GROUP BY 1
"""

OVERALL_ACCURACY = (
    f"SELECT count(*) AS scored_rows, avg(hit) AS accuracy FROM {_POOLED}"
)

OVERALL_WEIGHTED_F1 = f"SELECT count(*) AS scored_rows, {_F1} FROM {_POOLED}"

OVERALL_WEIGHTED_PRECISION = (
    f"SELECT count(*) AS scored_rows, avg(p) AS weighted_precision FROM {_POOLED}"
)

OVERALL_WEIGHTED_RECALL = (
    f"SELECT count(*) AS scored_rows, avg(r) AS weighted_recall FROM {_POOLED}"
)
