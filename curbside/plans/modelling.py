"""Jobs that compare models, publish a rate code model and use it for batch scoring."""

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.execution import run_concurrently
from curbside.models.comparison import compare_classifiers, compare_regressors
from curbside.models.features import (
    DURATION_COLUMN,
    DURATION_FEATURES,
    RATE_COLUMN,
    RATE_FEATURES,
    with_features,
)
from curbside.models.metrics import CLASSIFICATION_METRICS, REGRESSION_METRICS
from curbside.models.splits import hash_split
from curbside.models.training import FOREST, fit_rate_model, predict_rates
from curbside.quality.cleaning import (
    clean_trips,
    first_failed_rule,
    cleaning_funnel_from_checked,
)
from curbside.sources.csv import read_trips
from curbside.sources.files import publishing
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.stored import write_stored
from curbside.sources.tables import materialize_locally

log = logging.getLogger(__name__)


class ModellingRun(NamedTuple):
    """The scores of all models, the cleaning funnel, and the fitted models by task and name."""

    scores: DataFrame
    funnel: DataFrame
    models: dict[str, dict[str, PipelineModel]]


def run_modelling(spark: SparkSession, input_path: str) -> ModellingRun:
    """Clean the delivered trips, then compare three duration and three rate code models on the same split.

    A single pass over the CSV parses, validates and splits every trip. It stages only the columns
    that the models need, plus each trip's first failed rule, which is all the funnel needs.
    """
    trips = hash_split(with_features(read_trips(spark, input_path))).withColumn(
        "rule", first_failed_rule()
    )
    required_columns = dict.fromkeys(
        [
            *DURATION_FEATURES,
            DURATION_COLUMN,
            *RATE_FEATURES,
            RATE_COLUMN,
            "is_training",
            "rule",
        ]
    )
    with scratch_block():
        checked_df = stage(trips.select(*required_columns))
        funnel = materialize_locally(cleaning_funnel_from_checked(checked_df))
        for step in funnel.collect():
            log.info(
                "Cleaning step '%s' removes %d trips and leaves %d",
                step.rule,
                step.rows_removed,
                step.rows_left,
            )

        clean_df = checked_df.filter("rule IS NULL")
        comparisons = [compare_regressors, compare_classifiers]
        duration_result, rate_result = run_concurrently(
            spark, lambda compare: compare(clean_df), comparisons
        )

    scores = (
        duration_result.scores.withColumn("task", F.lit("duration"))
        .unionByName(
            rate_result.scores.withColumn("task", F.lit("rate")),
            allowMissingColumns=True,
        )
        .select(
            "task",
            "model",
            "train_rows",
            "test_rows",
            *REGRESSION_METRICS,
            *CLASSIFICATION_METRICS,
            "error",
        )
    )
    return ModellingRun(
        scores, funnel, {"duration": duration_result.models, "rate": rate_result.models}
    )


def publish_rate_model(
    trips: DataFrame, model_dir: str, probe: DataFrame
) -> PipelineModel:
    """Train the rate code random forest on all clean trips and save it to the new directory ``model_dir``.

    The saved pipeline includes its feature order and label mapping. The directory is published
    only after the reloaded model reproduces the original's predictions for the ``probe`` trips.
    """
    model = fit_rate_model(clean_trips(trips), FOREST)
    expected_df = predict_rates(model, clean_trips(probe)).selectExpr(
        *RATE_FEATURES, "predicted_rate_code AS expected"
    )
    with publishing(trips.sparkSession, model_dir) as staging_dir:
        model.save(staging_dir)
        actual_df = predict_rates(PipelineModel.load(staging_dir), expected_df)
        if mismatch_count := actual_df.filter(
            "predicted_rate_code != expected"
        ).count():
            raise RuntimeError(
                f"Once saved and loaded, the model predicts {mismatch_count} trips differently"
            )
    return model


def score_feed_rates(feed: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Predict the rate code of each clean feed message with a saved model and return the written table."""
    messages = (
        clean_trips(feed).select("message_id", RATE_COLUMN, *RATE_FEATURES).distinct()
    )
    predictions = predict_rates(PipelineModel.load(model_dir), messages)
    return write_stored(
        predictions.select("message_id", RATE_COLUMN, "predicted_rate_code"), output_dir
    )
