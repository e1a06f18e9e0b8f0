"""Tree depth tuning and detection of miscoded trips using the rate code classifiers."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.execution import cached, run_concurrently
from curbside.models.features import (
    RATE_COLUMN,
    RATE_FEATURES,
    count_splits_and_classes,
    class_index,
    get_rate_classes,
)
from curbside.models.splits import (
    TRAIN_FRACTION,
    assign_hash_folds,
    split_hash,
    split_hash_threshold,
)
from curbside.models.training import FOREST, TREE, predict_rates, make_rate_trainer
from curbside.schema import TRIP_KEY
from curbside.sources.scratch import stage
from curbside.sources.tables import inline_table

_TUNING_SCHEMA = (
    "max_depth int, train_rows bigint, validation_rows bigint, test_rows bigint, "
    "validation_accuracy double, is_best boolean, test_accuracy double"
)
_SUSPECT_COLUMNS = (
    *TRIP_KEY,
    "hack_license",
    "vendor_id",
    *RATE_FEATURES,
    RATE_COLUMN,
    "predicted_rate_code",
    "probability",
)


class TuningResult(NamedTuple):
    """One row of metrics per candidate, and the best model."""

    scores: DataFrame
    model: PipelineModel


def tune_tree_depth(
    trips: DataFrame, depths: Sequence[int] = (3, 5, 7, 9), train_fraction: float = 0.6
) -> TuningResult:
    """Select the tree depth by validation accuracy and evaluate the best model on the test set.

    Ties go to the shallower tree. The validation set is taken from the standard training split,
    so the standard test set is never used for fitting or model selection.
    """
    split_name = (
        F.when(F.col("ticket") < split_hash_threshold(train_fraction), "train")
        .when(F.col("ticket") < split_hash_threshold(TRAIN_FRACTION), "validation")
        .otherwise("test")
    )
    spark = trips.sparkSession
    hashed_trips = trips.withColumn("ticket", split_hash())
    with cached(
        hashed_trips.select(*RATE_FEATURES, RATE_COLUMN, split_name.alias("part"))
    ) as examples:
        split_names = ("train", "validation", "test")
        sizes, classes = count_splits_and_classes(examples, "part")
        train_df, validation_df, test_df = (
            examples.filter(F.col("part") == name) for name in split_names
        )
        fit = make_rate_trainer(train_df, classes)
        models = run_concurrently(
            spark, lambda depth: fit(TREE, maxDepth=depth), depths
        )
        accuracies = run_concurrently(
            spark, lambda model: _compute_accuracy(model, validation_df), models
        )
        best_idx = max(
            range(len(depths)), key=lambda i: (accuracies[i] or 0.0, -depths[i])
        )
        test_accuracy = _compute_accuracy(models[best_idx], test_df)

    rows = [
        (
            depth,
            *(sizes[name] for name in split_names),
            accuracies[i],
            i == best_idx,
            test_accuracy if i == best_idx else None,
        )
        for i, depth in enumerate(depths)
    ]
    return TuningResult(inline_table(spark, rows, _TUNING_SCHEMA), models[best_idx])


def _compute_accuracy(model: PipelineModel, trips: DataFrame) -> float | None:
    return (
        predict_rates(model, trips)
        .selectExpr(f"avg(double(predicted_rate_code = {RATE_COLUMN}))")
        .first()[0]
    )


def find_suspect_rate_codes(
    trips: DataFrame, min_probability: float = 0.9, num_folds: int = 2
) -> DataFrame:
    """Find trips for which a random forest confidently predicts a rate code other than the recorded one.

    Predictions are out-of-fold, so an incorrect label cannot leak into the model that scores it.
    ``tariff_recall`` is the recall for the recorded code across all trips. A value near zero means
    the code cannot be inferred from the route, as with negotiated fares, so a mismatch is weak
    evidence of an error.
    """
    trips_with_folds = assign_hash_folds(trips, num_folds)
    with cached(
        trips_with_folds.select(*RATE_FEATURES, RATE_COLUMN, "fold")
    ) as examples:
        classes = get_rate_classes(examples)

        def fit_fold_forest(fold):
            return make_rate_trainer(examples.filter(F.col("fold") != fold), classes)(
                FOREST
            )

        forests = run_concurrently(
            trips.sparkSession, fit_fold_forest, range(num_folds)
        )

    fold_predictions = (
        predict_rates(forest, trips_with_folds.filter(F.col("fold") == fold))
        for fold, forest in enumerate(forests)
    )
    predictions = reduce(DataFrame.unionByName, fold_predictions)
    recorded_probability = F.col("chances")[class_index(classes).cast("int")]
    is_match = F.col("predicted_rate_code") == F.col(RATE_COLUMN)
    details = F.struct(
        *_SUSPECT_COLUMNS, recorded_probability.alias("recorded_probability")
    )
    suspect = F.when(~is_match & (F.col("probability") >= min_probability), details)
    outcomes = stage(
        predictions.select(
            RATE_COLUMN, is_match.alias("agrees"), suspect.alias("suspect")
        )
    )

    # Small enough to broadcast: one row per rate code.
    recall = F.broadcast(
        outcomes.groupBy(RATE_COLUMN).agg(
            F.expr("avg(double(agrees)) AS tariff_recall")
        )
    )
    return (
        outcomes.filter(F.isnotnull("suspect"))
        .join(recall, RATE_COLUMN)
        .select("suspect.*", "tariff_recall")
    )
