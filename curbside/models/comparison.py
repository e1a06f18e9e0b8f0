"""Train several models on the same split and compare their test metrics."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from curbside.execution import cached, run_concurrently
from curbside.models import metrics, training
from curbside.models.features import (
    DURATION_COLUMN,
    DURATION_FEATURES,
    RATE_COLUMN,
    RATE_FEATURES,
    count_splits_and_classes,
)
from curbside.models.splits import (
    SplitSizes,
    get_test_set,
    count_split_sizes,
    get_train_set,
)
from curbside.schema import TARIFFS
from curbside.sources.tables import inline_table

log = logging.getLogger(__name__)

# Estimator parameter overrides, keyed by model name.
ParamOverrides = Mapping[str, dict]


class ComparisonResult(NamedTuple):
    """One row of metrics per model, and the models that were fitted and evaluated successfully."""

    scores: DataFrame
    models: dict[str, PipelineModel]


def compare_regressors(
    split: DataFrame, overrides: ParamOverrides | None = None
) -> ComparisonResult:
    """Compare linear, decision tree and random forest duration models by RMSE and R-squared."""
    examples = split.select(*DURATION_FEATURES, DURATION_COLUMN, "is_training")

    def evaluate(model):
        return metrics.regression_scores(
            model.transform(get_test_set(examples)), DURATION_COLUMN, "prediction"
        )

    with cached(examples):
        sizes = count_split_sizes(examples)
        fit = training.make_duration_trainer(get_train_set(examples))
        return _compare_models(
            examples,
            sizes,
            training.REGRESSORS,
            overrides,
            fit,
            evaluate,
            metrics.REGRESSION_METRICS,
        )


def compare_classifiers(
    split: DataFrame, overrides: ParamOverrides | None = None
) -> ComparisonResult:
    """Compare logistic, decision tree and random forest rate code models by accuracy and weighted metrics."""
    examples = split.select(*RATE_FEATURES, RATE_COLUMN, "is_training")

    def evaluate(model):
        predictions = training.predict_rates(model, get_test_set(examples))
        return metrics.classification_scores(
            predictions, RATE_COLUMN, "predicted_rate_code"
        )

    with cached(examples):
        counts, classes = count_splits_and_classes(examples, "is_training")
        sizes = SplitSizes(counts[True], counts[False])
        fit = training.make_rate_trainer(get_train_set(examples), classes)
        return _compare_models(
            examples,
            sizes,
            training.CLASSIFIERS,
            overrides,
            fit,
            evaluate,
            metrics.CLASSIFICATION_METRICS,
        )


def _compare_models(
    examples: DataFrame,
    sizes: SplitSizes,
    kinds: Iterable[str],
    overrides: ParamOverrides | None,
    fit: training.Trainer,
    evaluate: Callable[[PipelineModel], DataFrame],
    metric_names: Sequence[str],
) -> ComparisonResult:
    """Fit and evaluate the models concurrently, recording any failure in the ``error`` column."""
    models = {}

    def fit_and_evaluate(kind):
        try:
            model = fit(kind, **(overrides or {}).get(kind, {}))
            metric_values = evaluate(model).select(*metric_names).first()
        except Exception as exc:
            log.exception("%s failed; the other models go on", kind)
            return (
                kind,
                *sizes,
                *[None] * len(metric_names),
                _format_error_message(exc),
            )
        models[kind] = model
        return (kind, *sizes, *metric_values, None)

    spark = examples.sparkSession
    metric_columns = ", ".join(f"{name} double" for name in metric_names)
    schema = f"model string, train_rows bigint, test_rows bigint, {metric_columns}, error string"
    return ComparisonResult(
        inline_table(spark, run_concurrently(spark, fit_and_evaluate, kinds), schema),
        models,
    )


def _format_error_message(exc: Exception) -> str:
    """Format an exception as a single line, dropping any JVM stack trace."""
    message = str(exc).split("\n\tat ")[0]
    return f"{type(exc).__name__}: {' '.join(message.split())}"


def compute_baseline_scores(split: DataFrame) -> DataFrame:
    """Compute test metrics for always predicting the training set's mean duration and most frequent rate code.

    The predictions are constant, so the metrics are derived from train and test aggregates in a single pass.
    """
    rate_count_exprs = ", ".join(
        f"struct(-count_if(is_training AND {RATE_COLUMN} = {code}) AS negated_train_rows, {code} AS {RATE_COLUMN}, "
        f"count_if(NOT is_training AND {RATE_COLUMN} = {code}) AS test_rows)"
        for code in TARIFFS
    )
    totals = split.selectExpr(
        "*", f"if(is_training, NULL, {DURATION_COLUMN}) AS test_secs"
    ).selectExpr(
        "count_if(is_training) AS train_rows",
        "count(test_secs) AS test_rows",
        f"avg({DURATION_COLUMN}) FILTER (WHERE is_training) AS mean_secs",
        f"if(any(is_training), least({rate_count_exprs}), NULL) AS commonest",
        "avg(test_secs) AS test_mean",
        "var_pop(test_secs) AS variance",
        "min(test_secs) < max(test_secs) AS varies",
    )
    errors = totals.selectExpr(
        "*",
        "variance + pow(test_mean - mean_secs, 2) AS squared_error",
        "try_divide(commonest.test_rows, test_rows) AS accuracy",
    )
    # The only predicted class has recall 1, and its precision and weight both equal the accuracy.
    return errors.selectExpr(
        "train_rows",
        "test_rows",
        "mean_secs",
        f"commonest.{RATE_COLUMN} AS commonest_rate_code",
        "sqrt(squared_error) AS rmse",
        "if(varies, 1 - squared_error / variance, NULL) AS r2",
        "accuracy",
        "accuracy * 2 * accuracy / (1 + accuracy) AS weighted_f1",
        "accuracy * accuracy AS weighted_precision",
    )
