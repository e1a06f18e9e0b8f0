"""Feature correlations and feature importances for the prediction targets."""

from itertools import combinations

from pyspark.sql import DataFrame

from curbside.execution import cached, run_concurrently
from curbside.models.features import (
    DURATION_COLUMN,
    DURATION_FEATURES,
    RATE_COLUMN,
    RATE_FEATURES,
    get_rate_classes,
)
from curbside.models.moments import compute_moments
from curbside.models.splits import get_train_set
from curbside.models.training import (
    FOREST,
    make_duration_trainer,
    get_model_stage,
    make_rate_trainer,
)
from curbside.schema import DROPOFF_POINT, PICKUP_POINT
from curbside.sources.tables import inline_table

VARIABLES = (DURATION_COLUMN, *DURATION_FEATURES, *PICKUP_POINT, *DROPOFF_POINT)


def compute_feature_correlations(trips: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the duration and features; null for constant columns."""
    moments = compute_moments(trips, VARIABLES, origin=trips.select(*VARIABLES).first())
    corr_matrix = moments.correlations().clip(-1, 1)
    has_variance = moments.varies
    pairs = [
        (
            VARIABLES[i],
            VARIABLES[j],
            corr_matrix[i, j] if has_variance[i] and has_variance[j] else None,
            moments.count,
        )
        for i, j in combinations(range(len(VARIABLES)), 2)
    ]
    schema = (
        "variable_a string, variable_b string, correlation double, trip_count bigint"
    )
    return inline_table(trips.sparkSession, pairs, schema)


def compute_forest_importances(split_df: DataFrame) -> DataFrame:
    """Fit the duration and rate code random forests and rank their impurity-based feature importances."""
    spark = split_df.sparkSession
    features_by_task = {"duration": DURATION_FEATURES, "rate": RATE_FEATURES}
    with cached(split_df.select(*VARIABLES, RATE_COLUMN, "is_training")) as examples:
        train_df = get_train_set(examples)
        trainers = [
            make_duration_trainer(train_df),
            make_rate_trainer(train_df, get_rate_classes(examples)),
        ]
        forests = run_concurrently(
            spark, lambda fit: get_model_stage(fit(FOREST)), trainers
        )

    rows = []
    for task, forest in zip(features_by_task, forests, strict=True):
        importances = dict(
            zip(
                features_by_task[task], forest.featureImportances.toArray(), strict=True
            )
        )
        ranked = sorted(importances, key=importances.get, reverse=True)
        rows += [
            (task, position, name, importances[name])
            for position, name in enumerate(ranked, start=1)
        ]
    return inline_table(
        spark, rows, "task string, position int, feature string, importance double"
    )
