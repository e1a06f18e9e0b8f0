"""Fit and evaluate linear models of trip duration.

All functions take clean trips with feature columns. Those that fit multiple models still scan
the trips only once, because they use moments aggregated per fold, week or rate code.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import week_start
from curbside.models.features import DURATION_COLUMN, DURATION_FEATURES, RATE_COLUMN
from curbside.models.linear import (
    LinearModel,
    RegressionScores,
    has_unique_fit,
    fit_least_squares,
    score,
)
from curbside.models.moments import Moments, compute_moments_by_group, compute_moments
from curbside.models.robust import RobustFit, fit_huber
from curbside.models.splits import assign_hash_folds
from curbside.sources.tables import inline_table

_VARIABLES = (*DURATION_FEATURES, DURATION_COLUMN)
_EMPTY_MOMENTS = Moments.empty(_VARIABLES)
_EVALUATION_SCHEMA = "train_rows bigint, test_rows bigint, rmse double, r2 double"


class LinearFit(NamedTuple):
    """A least-squares model and the number of trips it was fitted on."""

    model: LinearModel
    train_rows: int


def fit_linear(train_df: DataFrame) -> LinearFit:
    """Regress duration on distance, passenger count, hour and weekday using all the given trips."""
    moments = compute_moments(train_df, _VARIABLES)
    return LinearFit(fit_least_squares(moments), moments.count)


def fit_robust(train_df: DataFrame, threshold_secs: float = 300) -> RobustFit:
    """Fit the duration model with Huber loss to limit the effect of outliers, such as meters left running."""
    return fit_huber(train_df, DURATION_FEATURES, DURATION_COLUMN, threshold_secs)


def compute_errors_by_hour(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Compute the model's bias and RMSE per rate code and pickup hour."""
    errors = trips.withColumn("error", model.prediction() - F.col(DURATION_COLUMN))
    return errors.groupBy(RATE_COLUMN, "pickup_hour").agg(
        F.count("*").alias("test_rows"),
        F.avg("error").alias("mean_error"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
    )


def fit_models_by_rate(split: DataFrame, min_train_rows: int = 30) -> DataFrame:
    """Fit one model per rate code and return its coefficients and test RMSE, or nulls if data is insufficient."""
    group_moments = compute_moments_by_group(
        split, _VARIABLES, RATE_COLUMN, "is_training"
    )
    result_columns = [
        "intercept",
        "per_mile",
        "per_passenger",
        "per_hour",
        "per_weekday",
        "rmse",
    ]
    rows = []
    for code in sorted({code for code, _ in group_moments}):
        train_moments = group_moments.get((code, True), _EMPTY_MOMENTS)
        test_moments = group_moments.get((code, False), _EMPTY_MOMENTS)
        values = [None] * len(result_columns)
        if train_moments.count >= min_train_rows and has_unique_fit(train_moments):
            model = fit_least_squares(train_moments)
            values = [
                model.intercept,
                *model.coefficients.values(),
                score(model, test_moments).rmse,
            ]
        rows.append((code, train_moments.count, test_moments.count, *values))
    schema = "rate_code int, train_rows bigint, test_rows bigint, " + ", ".join(
        f"{c} double" for c in result_columns
    )
    return inline_table(split.sparkSession, rows, schema)


def cross_validate(trips: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return the metrics for each fold."""
    fold_moments = compute_moments_by_group(
        assign_hash_folds(trips, num_folds), _VARIABLES, "fold"
    )
    rows = []
    for fold in sorted(fold_moments):
        train_moments = sum(
            (
                moments
                for other_fold, moments in fold_moments.items()
                if other_fold != fold
            ),
            _EMPTY_MOMENTS,
        )
        rows.append((*fold, *_fit_and_score(train_moments, fold_moments[fold])))
    return inline_table(trips.sparkSession, rows, f"fold int, {_EVALUATION_SCHEMA}")


def run_weekly_backtest(trips: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """Run an expanding-window backtest, evaluating each week with a model fitted on all earlier weeks."""
    weekly_moments = compute_moments_by_group(
        trips, _VARIABLES, week_start("pickup_datetime")
    )
    rows, train_moments = [], _EMPTY_MOMENTS
    for week in sorted(weekly_moments):
        rows.append(
            (
                *week,
                *_fit_and_score(train_moments, weekly_moments[week], min_train_rows),
            )
        )
        train_moments += weekly_moments[week]
    return inline_table(
        trips.sparkSession, rows, f"week_start date, {_EVALUATION_SCHEMA}"
    )


def _fit_and_score(train: Moments, test: Moments, min_train_rows: int = 0) -> tuple:
    can_fit = train.count >= min_train_rows and has_unique_fit(train)
    return (
        train.count,
        test.count,
        *(score(fit_least_squares(train), test) if can_fit else RegressionScores()),
    )
