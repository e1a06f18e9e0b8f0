"""Test train/test splits, evaluation metrics, and the holdout accuracy and structure of the models."""

import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Observation

from curbside.models import (
    clusters,
    comparison,
    features,
    metrics,
    queries,
    rate,
    splits,
    training,
)
from curbside.models.features import DURATION_COLUMN, DURATION_FEATURES, RATE_FEATURES
from curbside.quality.queries import clean_trips
from curbside.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.samples import SUNDAY_EVENING, make_df, make_trip, write_tables

# Maximum allowed ratio of model error to baseline error.
MAX_ERROR_RATIO = 0.7


@pytest.fixture(scope="module")
def baseline(spark, data_dir):
    return queries.baseline_scores(spark, data_dir).first()


def make_train_test_split(spark, tables_dir):
    return splits.hash_split(features.with_features(clean_trips(spark, tables_dir)))


def assert_beats_mean_baseline(holdout, baseline):
    assert len(holdout) == baseline.test_rows
    assert (
        np.sqrt(((holdout.prediction - holdout[DURATION_COLUMN]) ** 2).mean())
        <= MAX_ERROR_RATIO * baseline.rmse
    )


def assert_beats_majority_baseline(holdout, baseline):
    assert len(holdout) == baseline.test_rows
    assert (
        holdout.predicted_rate_code != holdout.rate_code
    ).mean() <= MAX_ERROR_RATIO * (1 - baseline.accuracy)


def test_examples_have_ordered_features_and_frequency_indexed_labels(spark):
    clean_df = make_df(spark, [make_trip(rate_code=code) for code in (5, 5, 3, 2)])
    example = features.build_duration_examples(clean_df).first()
    assert (list(example.features), example.label) == ([2.5, 1, 17, 1], 600)
    assert features.get_rate_classes(clean_df) == [5, 2, 3]
    examples = features.build_rate_examples(clean_df).collect()
    assert [row.label for row in examples] == [0, 0, 2, 1]
    assert list(examples[0].features) == [2.5, 1, -73.98, 40.75, -73.95, 40.78]


def test_class_order_matches_string_indexer(spark, data_dir):
    clean_df = clean_trips(spark, data_dir)
    mllib_labels = (
        StringIndexer(inputCol="rate_code", outputCol="label").fit(clean_df).labels
    )
    assert features.get_rate_classes(clean_df) == list(map(int, mllib_labels))


def test_random_split_is_complete_balanced_and_deterministic(spark, data_dir, caplog):
    with caplog.at_level("INFO", "curbside"):
        split_df = queries.train_test_split(spark, data_dir)
    assert_same_rows(split_df.drop("is_training"), clean_trips(spark, data_dir))
    assert_same_rows(split_df, queries.train_test_split(spark, data_dir))
    pdf = split_df.toArrow().to_pandas()
    assert f"{pdf.is_training.sum()} training" in caplog.text
    for _, group in [(None, pdf), *pdf.groupby("rate_code"), *pdf.groupby("vendor_id")]:
        assert (
            abs(group.is_training.sum() - 0.8 * len(group)) <= 2 * len(group) ** 0.5 + 1
        )


def test_metrics_match_mllib_evaluators(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0), (1, 7)]
    df = inline_table(spark, pairs, "label double, prediction double")
    regression = metrics.regression_scores(df, "label", "prediction").first()
    for name in metrics.REGRESSION_METRICS:
        assert regression[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(df)
        )
    classification = metrics.classification_scores(df, "label", "prediction").first()
    mllib_names = ["accuracy", "f1", "weightedPrecision", "weightedRecall"]
    for metric, mllib_name in zip(
        metrics.CLASSIFICATION_METRICS, mllib_names, strict=True
    ):
        assert classification[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(df)
        )


def test_duration_tree_leaves_predict_training_mean(spark, data_dir, baseline):
    pdf = queries.tree_regression(spark, data_dir).toArrow().to_pandas()
    leaf_means = pdf[pdf.is_training].groupby("prediction")[DURATION_COLUMN].mean()
    assert pdf.prediction.nunique() == len(leaf_means) <= 32
    assert list(leaf_means) == pytest.approx(list(leaf_means.index))
    assert_beats_mean_baseline(pdf[~pdf.is_training], baseline)


def test_duration_forest_beats_baseline_and_is_deterministic(spark, data_dir, baseline):
    predictions = queries.forest_regression(spark, data_dir).toArrow()
    assert_beats_mean_baseline(predictions.to_pandas(), baseline)
    assert_same_rows(queries.forest_regression(spark, data_dir), predictions)


def test_rate_tree_leaves_predict_majority_class(spark, data_dir, baseline):
    pdf = queries.tree_classification(spark, data_dir).toArrow().to_pandas()
    assert pdf.leaf_id.nunique() <= 32
    for _, leaf in pdf.groupby("leaf_id"):
        (code,) = leaf.predicted_rate_code.unique()
        counts = leaf[leaf.is_training].rate_code.value_counts()
        assert counts[code] == counts.max()
    leaf_bounds = [
        (leaf.min(), leaf.max())
        for _, leaf in pdf.groupby("leaf_id")[list(RATE_FEATURES)]
    ]
    for (low, high), (other_low, other_high) in combinations(leaf_bounds, 2):
        assert ((high < other_low) | (other_high < low)).any()
    assert_beats_majority_baseline(pdf[~pdf.is_training], baseline)


def test_rate_forest_beats_baseline(spark, data_dir, baseline):
    pdf = queries.forest_classification(spark, data_dir).toArrow().to_pandas()
    assert pdf.probability.between(1 / 6, 1).all()
    assert_beats_majority_baseline(pdf, baseline)


def test_logistic_regression_beats_baseline_and_is_calibrated(
    spark, data_dir, baseline
):
    pdf = queries.logistic_classification(spark, data_dir).toArrow().to_pandas()
    assert_beats_majority_baseline(pdf, baseline)
    assert pdf.probability.mean() == pytest.approx(
        (pdf.predicted_rate_code == pdf.rate_code).mean(), abs=0.02
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.tree_regression,
        queries.forest_regression,
        queries.tree_classification,
        queries.forest_classification,
    ],
)
def test_predictions_are_independent_of_size_thresholds(
    spark, request, data_dir, query
):
    expected = query(spark, data_dir).toArrow()
    request.getfixturevalue("at_scale")
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [queries.train_test_split, queries.keyed_train_test_split]
)
def test_split_reports_row_counts_in_observation_and_metadata(spark, data_dir, query):
    observation = Observation()
    is_training = (
        query(spark, data_dir, observation).toArrow()["is_training"].to_numpy()
    )
    expected = {"train_rows": is_training.sum(), "test_rows": (~is_training).sum()}
    assert (
        observation.get
        == query(spark, data_dir).schema["is_training"].metadata
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        "tree_classification",
        "compare_classifiers",
        "tune_rate_tree",
        "forest_feature_importance",
    ],
)
def test_classes_are_indexed_before_split(spark, tmp_path, monkeypatch, query):
    split_rows = splits.hash_split(
        make_df(spark, [make_trip(medallion=f"M{n}") for n in range(40)])
    ).collect()
    # Rate code 2 is the most frequent overall but appears only in the holdout set.
    train = [
        make_trip(medallion=row.medallion) for row in split_rows if row.is_training
    ]
    holdout = [
        make_trip(medallion=row.medallion, rate_code=2)
        for row in split_rows
        if not row.is_training
    ]
    class_orders = []
    monkeypatch.setattr(
        training,
        "class_index",
        lambda codes: class_orders.append(codes) or features.class_index(codes),
    )
    getattr(queries, query)(
        spark, write_tables(tmp_path, {"trips": train + holdout * 40}, parts=1)
    )
    assert class_orders == [[2, 1]]


def test_every_forest_tree_samples_heavily_duplicated_trip(spark):
    records = [
        make_trip(
            trip_distance=1.0 + n % 20, passenger_count=1 + n % 3, trip_time_in_secs=600
        )
        for n in range(600)
    ]
    duplicate = make_trip(
        pickup_datetime=SUNDAY_EVENING + timedelta(hours=30),
        trip_distance=50.0,
        passenger_count=6,
    )
    trips = features.with_features(
        make_df(spark, records + [duplicate | {DURATION_COLUMN: 9000}] * 300)
    )
    forest = training.fit_duration_model(trips, training.FOREST)
    assert forest.transform(
        trips.where("trip_distance = 50")
    ).first().prediction == pytest.approx(9000)


@pytest.mark.parametrize("kind", training.CLASSIFIERS)
def test_single_class_model_scores_trips_with_unseen_rate_code(spark, kind):
    model = training.fit_rate_model(
        make_df(
            spark, [make_trip(rate_code=4), make_trip(rate_code=4, trip_distance=9.0)]
        ),
        kind,
    )
    scored = training.predict_rates(
        model, make_df(spark, [make_trip(rate_code=2)])
    ).first()
    assert (scored.rate_code, scored.predicted_rate_code, scored.probability) == (
        2,
        4,
        1.0,
    )


def test_regressors_use_same_split_and_beat_baseline(spark, data_dir, baseline):
    scores = {
        row.model: row for row in queries.compare_regressors(spark, data_dir).collect()
    }
    assert list(scores) == list(training.REGRESSORS)
    for row in scores.values():
        assert (row.train_rows, row.test_rows, row.error) == (
            baseline.train_rows,
            baseline.test_rows,
            None,
        )
        assert row.rmse <= MAX_ERROR_RATIO * baseline.rmse
    expected = metrics.regression_scores(
        queries.score_holdout(spark, data_dir), DURATION_COLUMN, "prediction"
    ).first()
    assert (scores[training.LINEAR].rmse, scores[training.LINEAR].r2) == pytest.approx(
        (expected.rmse, expected.r2)
    )


def test_classifiers_use_same_split_and_beat_baseline(spark, data_dir, baseline):
    scores = queries.compare_classifiers(spark, data_dir).collect()
    assert [row.model for row in scores] == list(training.CLASSIFIERS)
    for row in scores:
        assert (row.train_rows, row.test_rows, row.error) == (
            baseline.train_rows,
            baseline.test_rows,
            None,
        )
        assert 1 - row.accuracy <= MAX_ERROR_RATIO * (1 - baseline.accuracy)
        assert row.weighted_f1 > baseline.weighted_f1


def test_comparison_continues_after_model_failure(spark, odd_dir):
    result = comparison.compare_regressors(
        make_train_test_split(spark, odd_dir),
        {training.TREE: {"featuresCol": "absent"}},
    )
    scores = {row.model: row for row in result.scores.collect()}
    assert (
        scores[training.TREE].rmse is None and "absent" in scores[training.TREE].error
    )
    assert set(result.models) == {training.LINEAR, training.FOREST}
    assert all(
        scores[kind].rmse > 0 and scores[kind].error is None for kind in result.models
    )


def test_empty_training_set_reports_clear_error(spark, empty_dir):
    for query in (queries.compare_regressors, queries.compare_classifiers):
        assert [row.error for row in query(spark, empty_dir).collect()] == [
            "ValueError: There are no trips to train on"
        ] * 3
    with pytest.raises(ValueError, match="no trips"):
        training.fit_rate_model(clean_trips(spark, empty_dir), training.TREE)


@pytest.mark.parametrize(
    "query",
    [
        queries.tree_regression,
        queries.tree_classification,
        queries.forest_classification,
    ],
)
def test_empty_input_returns_no_predictions_and_preserves_schema(
    spark, empty_dir, odd_dir, query
):
    empty_df = query(spark, empty_dir)
    assert empty_df.count() == 0
    assert empty_df.dtypes == query(spark, odd_dir).dtypes


def test_tuning_evaluates_only_best_validation_model_on_holdout(
    spark, data_dir, baseline
):
    tuning = rate.tune_tree_depth(clean_trips(spark, data_dir))
    rows = tuning.scores.collect()
    best = max(rows, key=lambda row: (row.validation_accuracy, -row.max_depth))
    assert [(row.is_best, row.test_accuracy is not None) for row in rows] == [
        (row == best,) * 2 for row in rows
    ]
    assert (best.train_rows + best.validation_rows, best.test_rows) == (
        baseline.train_rows,
        baseline.test_rows,
    )
    assert training.get_model_stage(tuning.model).getMaxDepth() == best.max_depth
    assert 1 - best.test_accuracy <= MAX_ERROR_RATIO * (1 - baseline.accuracy)
    assert (splits.split_hash_threshold(0.6), splits.split_hash_threshold(0.8)) == (
        "999a",
        "cccd",
    )


def test_feature_importances_sum_to_one_and_rank_distance_first_for_duration(
    spark, data_dir
):
    pdf = queries.forest_feature_importance(spark, data_dir).toArrow().to_pandas()
    for task, feature_names in (
        ("duration", DURATION_FEATURES),
        ("rate", RATE_FEATURES),
    ):
        assert set(pdf[pdf.task == task].feature) == set(feature_names)
        assert pdf[pdf.task == task].importance.sum() == pytest.approx(1)
    assert (
        pdf[(pdf.task == "duration") & (pdf.position == 1)].feature.item()
        == "trip_distance"
    )


def make_rides(
    vendor_id: str, count: int, rate_code: int, to_airport: bool
) -> list[dict]:
    """Build trips with low-cardinality features so that no tree bin mixes city and airport trips."""
    rng, (miles, longitude) = random.Random(vendor_id), (
        (17, -73.79) if to_airport else (1, -73.98)
    )
    base_trip = make_trip(
        vendor_id=vendor_id, rate_code=rate_code, dropoff_longitude=longitude
    )
    return [
        base_trip
        | {
            "medallion": f"{vendor_id}{i}",
            "trip_distance": miles + rng.randrange(3) / 3,
        }
        | {
            column: base_trip[column] + rng.randrange(3) / 300
            for column in RATE_FEATURES[2:]
        }
        for i in range(count)
    ]


def suspects_by_vendor(spark, records: list[dict]):
    suspects_df = rate.find_suspect_rate_codes(make_df(spark, records))
    return suspects_df.groupBy(
        "vendor_id", "rate_code", "predicted_rate_code", "tariff_recall"
    ).count()


def test_recall_distinguishes_negotiated_fares_from_miscoded_trips(spark):
    records = (
        make_rides("city", 1500, 1, False)
        + make_rides("air", 500, 2, True)
        + make_rides("agreed", 20, 5, False)
    )
    records += make_rides("over", 1, 2, False) + make_rides("under", 1, 1, True)
    expected = [
        ("over", 2, 1, 500 / 501, 1),
        ("under", 1, 2, 1500 / 1501, 1),
        ("agreed", 5, 1, 0.0, 20),
    ]
    assert_same_rows(suspects_by_vendor(spark, records), expected)


def test_flags_overbilled_trips_even_when_they_outnumber_airport_trips(spark):
    records = (
        make_rides("city", 15_000, 1, False)
        + make_rides("air", 200, 2, True)
        + make_rides("over", 250, 2, False)
    )
    assert_same_rows(
        suspects_by_vendor(spark, records), [("over", 2, 1, 200 / 450, 250)]
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_cluster_stats_match_nearest_centroid_assignment(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    cluster_rows = queries.pickup_clusters(spark, tables_dir).collect()
    assert [
        row.cluster_id for row in sorted(cluster_rows, key=lambda row: row[1:3])
    ] == list(range(1, 13))

    miles_per_degree = np.array([52.4, 69.0])
    points = np.array(
        clean_trips(spark, tables_dir)
        .select("pickup_longitude", "pickup_latitude")
        .collect()
    )
    centroids = np.array([row[1:3] for row in cluster_rows])
    squared_distances = (((points[:, None] - centroids) * miles_per_degree) ** 2).sum(
        axis=2
    )
    for index, cluster in enumerate(cluster_rows):
        is_member = squared_distances.argmin(axis=1) == index
        assert (cluster.trip_count, cluster.total_trips) == (
            is_member.sum(),
            len(points),
        )
        assert cluster.squared_miles == pytest.approx(
            squared_distances[is_member, index].sum(), abs=1e-9
        )
        assert (
            np.linalg.norm(
                (points[is_member].mean(axis=0) - centroids[index]) * miles_per_degree
            )
            <= 0.05
        )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.12 * (((points - points.mean(axis=0)) * miles_per_degree) ** 2).sum()
    )


@pytest.mark.parametrize(("points", "expected"), [(0, 0), (1, 1), (3, 3), (9, 4)])
def test_points_in_same_grid_cell_get_separate_centroids(spark, points, expected):
    trips = make_df(
        spark, [make_trip(pickup_latitude=40.7501 + n / 1e5) for n in range(points)] * 2
    )
    cluster_rows = clusters.cluster_pickups(trips, count=4).collect()
    assert len(cluster_rows) == expected
    assert sum(row.trip_count for row in cluster_rows) == 2 * points
