"""Test the linear models against NumPy least squares on trip-level data and against MLlib."""

import hashlib
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from curbside.models import duration, moments, queries, relevance, training
from curbside.models.features import DURATION_COLUMN, DURATION_FEATURES, with_features
from curbside.models.linear import LinearModel
from curbside.quality.queries import clean_trips
from curbside.quality.sql import CLEAN_TRIPS
from tests.comparing import assert_same_rows, run_sql
from tests.samples import SUNDAY_EVENING, make_df, make_trip


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def clean(tables) -> pd.DataFrame:
    trips = run_sql(CLEAN_TRIPS, tables).to_pandas()
    pickups = trips.pickup_datetime.dt
    keys = "42:" + trips.medallion + "|" + pickups.strftime("%Y-%m-%d %H:%M:%S")
    split_hashes = keys.map(
        lambda key: int(hashlib.md5(key.encode()).hexdigest()[:4], 16)
    )
    return trips.assign(
        pickup_hour=pickups.hour,
        day_of_week=(pickups.dayofweek + 1) % 7 + 1,
        is_training=split_hashes < 0xCCCD,
        fold=split_hashes % 5,
        week=(pickups.normalize() - pd.to_timedelta(pickups.dayofweek, "D")).dt.date,
    )


def build_design_matrix(trips):
    return np.column_stack(
        [np.ones(len(trips)), trips[list(DURATION_FEATURES)].to_numpy(float)]
    )


def fit(trips, min_rows=1):
    if len(trips) < min_rows or np.linalg.matrix_rank(build_design_matrix(trips)) < 5:
        return None
    return np.linalg.lstsq(
        build_design_matrix(trips), trips[DURATION_COLUMN].to_numpy(float)
    )[0]


def scores(coefficients, trips):
    if coefficients is None or trips.empty:
        return None, None
    mse = (
        (build_design_matrix(trips) @ coefficients - trips[DURATION_COLUMN]) ** 2
    ).mean()
    return mse**0.5, (
        1 - mse / trips[DURATION_COLUMN].var(ddof=0)
        if trips[DURATION_COLUMN].nunique() > 1
        else None
    )


def test_coefficients_match_numpy(spark, tables, clean):
    train = clean[clean.is_training]
    expected = [
        (*term, len(train))
        for term in zip(["intercept", *DURATION_FEATURES], fit(train), strict=True)
    ]
    assert_same_rows(queries.linear_regression(spark, tables), expected)


def test_holdout_predictions_and_errors_match_numpy(spark, tables, clean):
    holdout = clean[~clean.is_training]
    holdout = holdout.assign(
        prediction=build_design_matrix(holdout) @ fit(clean[clean.is_training])
    )
    scored_df = queries.score_holdout(spark, tables)
    assert_same_rows(scored_df, holdout[scored_df.columns].itertuples(index=False))

    grouped_errors = (holdout.prediction - holdout[DURATION_COLUMN]).groupby(
        [holdout.rate_code, holdout.pickup_hour]
    )
    expected = [
        (*key, len(errors), errors.mean(), (errors**2).mean() ** 0.5)
        for key, errors in grouped_errors
    ]
    assert_same_rows(queries.duration_errors_by_hour(spark, tables), expected)


def test_models_by_rate_code_match_numpy(spark, tables, clean):
    expected = []
    for code, trips in clean.groupby("rate_code"):
        train = trips[trips.is_training]
        test = trips[~trips.is_training]
        solution = fit(train, min_rows=30)
        coefficients = [None] * 5 if solution is None else solution
        expected.append(
            (code, len(train), len(test), *coefficients, scores(solution, test)[0])
        )
    assert_same_rows(queries.duration_models_by_rate(spark, tables), expected)


def test_cross_validation_matches_numpy(spark, tables, clean):
    expected = [
        (
            fold,
            len(clean) - len(test),
            len(test),
            *scores(fit(clean[clean.fold != fold]), test),
        )
        for fold, test in clean.groupby("fold")
    ]
    assert_same_rows(queries.cross_validate_duration(spark, tables), expected)


def test_weekly_backtest_matches_numpy(spark, tables, clean):
    expected = [
        (
            week,
            (clean.week < week).sum(),
            len(test),
            *scores(fit(clean[clean.week < week], min_rows=100), test),
        )
        for week, test in clean.groupby("week")
    ]
    assert_same_rows(queries.weekly_duration_backtest(spark, tables), expected)


def test_correlations_match_pandas(spark, tables, clean):
    matrix = clean[list(relevance.VARIABLES)].corr()
    names = relevance.VARIABLES
    expected = [
        (a, b, matrix[a][b], len(clean))
        for i, a in enumerate(names)
        for b in names[i + 1 :]
    ]
    assert_same_rows(queries.feature_correlations(spark, tables), expected)


def test_robust_regression_minimizes_huber_loss(spark, tables, clean):
    x = build_design_matrix(clean)
    y = clean[DURATION_COLUMN].to_numpy(float)

    def huber_loss(coefficients):
        abs_errors = np.abs(x @ coefficients - y)
        return np.where(
            abs_errors <= 300, abs_errors**2 / 2, 300 * (abs_errors - 150)
        ).mean()

    reference_coefficients = fit(clean)
    pseudoinverse = np.linalg.pinv(x)
    for _ in range(500):
        reference_coefficients -= pseudoinverse @ np.clip(
            x @ reference_coefficients - y, -300, 300
        )

    terms = queries.robust_duration_regression(spark, tables).collect()
    assert terms[0].trip_count == len(clean)
    assert terms[0].mean_loss == pytest.approx(
        huber_loss(np.array([term.coefficient for term in terms])), rel=1e-9
    )
    assert terms[0].mean_loss == pytest.approx(
        huber_loss(reference_coefficients), rel=1e-6
    )


def test_fit_from_moments_matches_mllib(spark, data_dir):
    trips = with_features(clean_trips(spark, data_dir))
    mllib_model = training.get_model_stage(
        training.fit_duration_model(trips, training.LINEAR)
    )
    coefficients = [value for _, value in duration.fit_linear(trips).model.terms()]
    assert coefficients == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-8
    )


def test_collinear_features_fit_but_cross_validation_scores_are_null(spark):
    rng = random.Random(5)
    records = [
        make_trip(
            pickup_datetime=SUNDAY_EVENING + timedelta(hours=rng.randrange(999)),
            passenger_count=(passengers := rng.randrange(1, 7)),
            trip_distance=0.1 + 0.7 * passengers,
            trip_time_in_secs=100 * passengers,
        )
        for _ in range(80)
    ]
    trips = with_features(make_df(spark, records))
    predictions = duration.fit_linear(trips).model.transform(trips).collect()
    assert [row.prediction for row in predictions] == pytest.approx(
        [row[DURATION_COLUMN] for row in predictions]
    )
    assert {(row.rmse, row.r2) for row in duration.cross_validate(trips).collect()} == {
        (None, None)
    }


def test_constant_columns_give_intercept_only_model_and_null_correlations(spark):
    trips = with_features(
        make_df(spark, [make_trip(trip_distance=0.1)] * 7).repartition(3)
    )
    assert duration.fit_linear(trips).model == LinearModel(
        600.0, dict.fromkeys(DURATION_FEATURES, 0.0)
    )
    assert {
        row.correlation
        for row in relevance.compute_feature_correlations(trips).collect()
    } == {None}


def test_empty_input_returns_empty_or_null_results(spark, empty_dir):
    for query in (
        queries.score_holdout,
        queries.cross_validate_duration,
        queries.duration_models_by_rate,
    ):
        assert query(spark, empty_dir).count() == 0
    assert [
        row.train_rows for row in queries.linear_regression(spark, empty_dir).collect()
    ] == [0] * 5
    assert [
        row.mean_loss
        for row in queries.robust_duration_regression(spark, empty_dir).collect()
    ] == [None] * 5
    assert [
        row.correlation
        for row in queries.feature_correlations(spark, empty_dir).collect()
    ] == [None] * 36


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel(0.1 + 0.2, {"b": -1e-17, "a": 151.07})
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)).terms() == model.terms()


def test_moments_by_group_raises_on_too_many_groups(spark, monkeypatch):
    monkeypatch.setattr(moments, "MAX_GROUPS", 3)
    with pytest.raises(ValueError, match="groups"):
        moments.compute_moments_by_group(spark.range(4), ["id"], "id")
