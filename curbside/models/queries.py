"""Entry points for running the models on a data directory. Each query takes ``(spark, data_dir)``.

Queries return DataFrames. Call the underlying functions to get the fitted models as well.
"""

from pyspark.sql import DataFrame, Observation, SparkSession

from curbside.models import (
    clusters,
    comparison,
    duration,
    features,
    metrics,
    rate,
    relevance,
    splits,
    training,
)
from curbside.models.features import (
    DURATION_COLUMN,
    DURATION_FEATURES,
    RATE_COLUMN,
    RATE_FEATURES,
)
from curbside.models.splits import get_test_set, get_train_set
from curbside.quality.queries import clean_trips
from curbside.schema import TRIP_KEY
from curbside.sources.tables import inline_table, read_table

_DURATION_COLUMNS = (*TRIP_KEY, *DURATION_FEATURES, DURATION_COLUMN)
_RATE_COLUMNS = (*TRIP_KEY, *RATE_FEATURES, RATE_COLUMN)


def _load_trips_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_features(clean_trips(spark, data_dir))


def _load_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.hash_split(_load_trips_with_features(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's key and rate code features for external scoring."""
    vectors = features.build_assembler(RATE_FEATURES).transform(
        clean_trips(spark, data_dir)
    )
    return features.unpack_features(
        vectors.select("features", *TRIP_KEY), RATE_FEATURES
    )


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled examples for duration regression, with one column per feature."""
    return features.unpack_features(
        features.build_duration_examples(clean_trips(spark, data_dir)),
        DURATION_FEATURES,
    )


def rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled examples for rate code classification, with one column per feature."""
    return features.unpack_features(
        features.build_rate_examples(clean_trips(spark, data_dir)), RATE_FEATURES
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class index and frequency of each rate code."""
    return features.build_label_index(clean_trips(spark, data_dir))


def train_test_split(
    spark: SparkSession, data_dir: str, sizes: Observation | None = None
) -> DataFrame:
    """Randomly split the clean trips, assigning each to the training set with probability 0.8.

    Split sizes are stored in the ``is_training`` metadata, or reported to ``sizes`` without an extra pass.
    """
    return splits.report_split_sizes(
        splits.random_split(clean_trips(spark, data_dir)), sizes
    )


def keyed_train_test_split(
    spark: SparkSession, data_dir: str, sizes: Observation | None = None
) -> DataFrame:
    """Return each clean trip's assignment in the hash-based train/test split shared by all models.

    Split sizes are stored in the ``is_training`` metadata, or reported to ``sizes`` without an extra pass.
    """
    return splits.report_split_sizes(
        _load_train_test_split(spark, data_dir).select(*TRIP_KEY, "is_training"), sizes
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the linear duration model, in seconds per unit of each feature."""
    model, train_rows = duration.fit_linear(
        get_train_set(_load_train_test_split(spark, data_dir))
    )
    rows = [(*term, train_rows) for term in model.terms()]
    return inline_table(
        spark, rows, "term string, coefficient double, train_rows bigint"
    )


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each test trip with the linear model."""
    split = _load_train_test_split(spark, data_dir)
    model = duration.fit_linear(get_train_set(split)).model
    return model.transform(get_test_set(split).select(*_DURATION_COLUMNS))


def _fit_and_predict_durations(
    split: DataFrame, kind: str, trips: DataFrame
) -> DataFrame:
    if trips.isEmpty():
        return trips.selectExpr("*", "double(NULL) AS prediction")
    return training.fit_duration_model(get_train_set(split), kind).transform(trips)


def _fit_and_predict_rates(split: DataFrame, kind: str, trips: DataFrame) -> DataFrame:
    if trips.isEmpty():
        null_columns = [
            "int(NULL) AS leaf_id",
            "int(NULL) AS predicted_rate_code",
            "double(NULL) AS probability",
        ]
        return trips.selectExpr("*", *null_columns)
    model = training.fit_rate_model(
        get_train_set(split), kind, features.get_rate_classes(split)
    )
    return training.predict_rates(model, trips)


def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each training and test trip with a decision tree."""
    split = _load_train_test_split(spark, data_dir)
    return _fit_and_predict_durations(split, training.TREE, split).select(
        *_DURATION_COLUMNS, "is_training", "prediction"
    )


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each test trip with a random forest."""
    split = _load_train_test_split(spark, data_dir)
    return _fit_and_predict_durations(
        split, training.FOREST, get_test_set(split)
    ).select(*_DURATION_COLUMNS, "prediction")


def logistic_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's predicted rate code and its probability for each test trip."""
    split = _load_train_test_split(spark, data_dir)
    predictions = _fit_and_predict_rates(split, training.LOGISTIC, get_test_set(split))
    return predictions.select(*_RATE_COLUMNS, "predicted_rate_code", "probability")


def tree_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's leaf ID and predicted rate code for each training and test trip."""
    split = _load_train_test_split(spark, data_dir)
    predictions = _fit_and_predict_rates(split, training.TREE, split)
    return predictions.select(
        *_RATE_COLUMNS, "is_training", "leaf_id", "predicted_rate_code"
    )


def forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's predicted rate code and its probability for each test trip."""
    split = _load_train_test_split(spark, data_dir)
    predictions = _fit_and_predict_rates(split, training.FOREST, get_test_set(split))
    return predictions.select(*_RATE_COLUMNS, "predicted_rate_code", "probability")


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the linear, decision tree and random forest duration models."""
    return comparison.compare_regressors(_load_train_test_split(spark, data_dir)).scores


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the logistic, decision tree and random forest rate code models."""
    return comparison.compare_classifiers(
        _load_train_test_split(spark, data_dir)
    ).scores


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline metrics for always predicting the mean duration and the most frequent rate code."""
    return comparison.compute_baseline_scores(_load_train_test_split(spark, data_dir))


def robust_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a linear duration model that is robust to outliers, such as meters left running."""
    fit = duration.fit_robust(_load_trips_with_features(spark, data_dir))
    rows = [(*term, fit.rows, fit.mean_loss) for term in fit.model.terms()]
    return inline_table(
        spark,
        rows,
        "term string, coefficient double, trip_count bigint, mean_loss double",
    )


def duration_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's test bias and RMSE by rate code and hour, for error analysis."""
    split = _load_train_test_split(spark, data_dir)
    return duration.compute_errors_by_hour(
        duration.fit_linear(get_train_set(split)).model, get_test_set(split)
    )


def duration_models_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear duration model per rate code and return its coefficients and test RMSE."""
    return duration.fit_models_by_rate(_load_train_test_split(spark, data_dir))


def cross_validate_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model to show how its metrics vary between splits."""
    return duration.cross_validate(_load_trips_with_features(spark, data_dir))


def weekly_duration_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model on each week after training it on all earlier weeks."""
    return duration.run_weekly_backtest(_load_trips_with_features(spark, data_dir))


def tune_rate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation accuracy of rate code trees at four depths, and the best model's test accuracy."""
    return rate.tune_tree_depth(clean_trips(spark, data_dir)).scores


def suspect_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible billing errors: trips whose route strongly suggests a different rate code."""
    return rate.find_suspect_rate_codes(clean_trips(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations of the features with trip duration and with each other."""
    return relevance.compute_feature_correlations(
        _load_trips_with_features(spark, data_dir)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the duration and rate code random forests."""
    return relevance.compute_forest_importances(_load_train_test_split(spark, data_dir))


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickups into twelve clusters and return each cluster's centroid, size and spread."""
    return clusters.cluster_pickups(clean_trips(spark, data_dir))


def _score_duration_estimates(
    spark: SparkSession, data_dir: str, *by: str
) -> DataFrame:
    estimates = read_table(spark, data_dir, "trip_estimates")
    return metrics.regression_scores(estimates, "actual_secs", "estimated_secs", by)


def _score_rate_estimates(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    estimates = read_table(spark, data_dir, "trip_estimates")
    return metrics.classification_scores(
        estimates, "actual_rate_code", "estimated_rate_code", by
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for each booking tool's duration estimates."""
    return _score_duration_estimates(spark, data_dir, "estimator")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1, precision and recall for each booking tool's rate code estimates."""
    return _score_rate_estimates(spark, data_dir, "estimator")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate code confusion matrix for each booking tool."""
    estimates = read_table(spark, data_dir, "trip_estimates")
    return metrics.confusion_matrix(
        estimates, "actual_rate_code", "estimated_rate_code", ["estimator"]
    )


def overall_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE across all duration estimates."""
    return _score_duration_estimates(spark, data_dir).select("scored_rows", "rmse")


def overall_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared across all duration estimates."""
    return _score_duration_estimates(spark, data_dir).select("scored_rows", "r2")


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy across all rate code estimates."""
    return _score_rate_estimates(spark, data_dir).select("scored_rows", "accuracy")


def overall_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted F1 across all rate code estimates."""
    return _score_rate_estimates(spark, data_dir).select("scored_rows", "weighted_f1")


def overall_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted precision across all rate code estimates."""
    return _score_rate_estimates(spark, data_dir).select(
        "scored_rows", "weighted_precision"
    )


def overall_weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted recall across all rate code estimates."""
    return _score_rate_estimates(spark, data_dir).select(
        "scored_rows", "weighted_recall"
    )
