"""Training MLlib models for duration regression and rate code classification.

A fitted model is a pipeline that takes trips with their feature columns and includes everything
needed for scoring, such as the feature order and label mapping. It can be saved and reused.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel, Transformer, classification, regression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.execution import cached
from curbside.models.features import (
    DURATION_COLUMN,
    DURATION_FEATURES,
    RATE_COLUMN,
    RATE_FEATURES,
    build_assembler,
    class_index,
    get_rate_classes,
)
from curbside.models.splits import SEED

LINEAR = "Linear Regression"
LOGISTIC = "Logistic Regression"
TREE = "Decision Tree"
FOREST = "Random Forest"

# Default tree and forest hyperparameters. The seed makes training reproducible.
TREE_SETTINGS = {"maxDepth": 5, "maxBins": 32, "seed": SEED}
FOREST_SETTINGS = {**TREE_SETTINGS, "numTrees": 20}

REGRESSORS = {
    LINEAR: (regression.LinearRegression, {"solver": "normal", "tol": 1e-14}),
    TREE: (regression.DecisionTreeRegressor, TREE_SETTINGS),
    FOREST: (regression.RandomForestRegressor, FOREST_SETTINGS),
}
CLASSIFIERS = {
    LOGISTIC: (
        classification.LogisticRegression,
        {"family": "multinomial", "maxIter": 100},
    ),
    TREE: (classification.DecisionTreeClassifier, {**TREE_SETTINGS, "leafCol": "leaf"}),
    FOREST: (classification.RandomForestClassifier, FOREST_SETTINGS),
}

# ``fit(kind, **overrides)`` fits the named model, optionally overriding its estimator's parameters.
Trainer = Callable[..., PipelineModel]


def make_duration_trainer(train_df: DataFrame) -> Trainer:
    """Return a function that fits any of ``REGRESSORS`` on all of ``train_df``, which should be cached."""
    return _make_trainer(
        train_df.withColumn("label", F.col(DURATION_COLUMN)),
        DURATION_FEATURES,
        REGRESSORS,
    )


def make_rate_trainer(train_df: DataFrame, classes: Sequence[int]) -> Trainer:
    """Return a function that fits any of ``CLASSIFIERS`` on all of ``train_df``, which should be cached.

    ``classes`` lists the rate codes in class index order.
    """
    decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_code",
        labels=list(map(str, classes)),
    )
    return _make_trainer(
        train_df.select("*", class_index(classes)), RATE_FEATURES, CLASSIFIERS, decoder
    )


def _make_trainer(
    train_df: DataFrame,
    features: Sequence[str],
    estimators: dict,
    *post_stages: Transformer
) -> Trainer:
    def fit(kind: str, **overrides) -> PipelineModel:
        if train_df.isEmpty():
            raise ValueError("There are no trips to train on")
        estimator_type, default_params = estimators[kind]
        estimator = estimator_type(**{**default_params, **overrides})
        assembler = build_assembler(features)
        return PipelineModel(
            [assembler, estimator.fit(assembler.transform(train_df)), *post_stages]
        )

    return fit


def fit_duration_model(train_df: DataFrame, kind: str, **overrides) -> PipelineModel:
    """Fit one of ``REGRESSORS`` on all of ``train_df``. The model's ``transform`` adds ``prediction``."""
    with cached(train_df.select(*DURATION_FEATURES, DURATION_COLUMN)) as examples:
        return make_duration_trainer(examples)(kind, **overrides)


def fit_rate_model(
    train_df: DataFrame, kind: str, classes: Sequence[int] = (), **overrides
) -> PipelineModel:
    """Fit one of ``CLASSIFIERS`` on all of ``train_df``, for use with :func:`predict_rates`.

    When training on part of a split, pass the ``classes`` of the full dataset. Cached input is not cached again.
    """
    with cached(
        train_df if train_df.is_cached else train_df.select(*RATE_FEATURES, RATE_COLUMN)
    ) as cached_df:
        examples = cached_df.select(*RATE_FEATURES, RATE_COLUMN)
        return make_rate_trainer(examples, classes or get_rate_classes(examples))(
            kind, **overrides
        )


def get_model_stage(model: PipelineModel) -> Transformer:
    """Return the stage of a fitted pipeline that holds the coefficients or trees."""
    return next(stage for stage in model.stages if stage.hasParam("labelCol"))


def predict_rates(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_rate_code``, its ``probability`` and ``chances``, the probabilities by class index.

    A decision tree model also adds the trip's ``leaf_id``.
    """
    scored = model.transform(trips).withColumn(
        "chances", vector_to_array("probability")
    )
    leaf_cols = (
        [F.col("leaf").cast("int").alias("leaf_id")] if "leaf" in scored.columns else []
    )
    rate_code = F.col("predicted_code").cast("int").alias("predicted_rate_code")
    return scored.select(
        *trips.columns,
        *leaf_cols,
        rate_code,
        F.array_max("chances").alias("probability"),
        "chances"
    )
