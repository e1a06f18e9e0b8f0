"""Retrain and promote the duration and rate code models as new trips are delivered."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from curbside.execution import cached, run_concurrently
from curbside.models.duration import fit_linear
from curbside.models.features import (
    DURATION_COLUMN,
    DURATION_FEATURES,
    RATE_COLUMN,
    RATE_FEATURES,
    with_features,
)
from curbside.models.linear import LinearModel
from curbside.models.splits import (
    get_test_set,
    hash_split,
    count_split_sizes,
    get_train_set,
)
from curbside.models.training import FOREST, fit_rate_model, predict_rates
from curbside.quality.cleaning import clean_trips
from curbside.sources.files import allocate_owned_folder
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.stored import StoredTable
from curbside.sources.tables import inline_table

TASKS = ("duration", "rate")

# Both tasks train on one cached copy of these columns, so the trips are read and cleaned only once.
_EXAMPLE_COLUMNS = tuple(
    dict.fromkeys((*DURATION_FEATURES, DURATION_COLUMN, *RATE_FEATURES, RATE_COLUMN))
)

_VERSIONS_SCHEMA = "task string, version string, train_rows bigint, test_rows bigint, loss double, is_live boolean, model string"


class ModelRegistry:
    """Models saved under ``folder``, with a table tracking the latest versions' losses and which are live.

    Models are never overwritten and the table is updated in a single commit, so an interrupted or
    failed refresh leaves the previous models live.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.versions = StoredTable(spark, f"{folder}/versions", _VERSIONS_SCHEMA)

    def start_from(self, trips: DataFrame) -> None:
        """Train the initial models on all clean ``trips``. Only the first call has an effect."""
        if self.versions.read().isEmpty():
            with cached(
                with_features(clean_trips(trips)).select(*_EXAMPLE_COLUMNS)
            ) as train_df:
                train_rows = train_df.count()
                model_paths = run_concurrently(
                    self.spark,
                    lambda task: self._train(task, train_df, train_rows),
                    TASKS,
                )
            self._record(
                [
                    (task, "current", train_rows, 0, None, True, path)
                    for task, path in zip(TASKS, model_paths)
                ]
            )

    def refresh(self, old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
        """Train a candidate for each task, promote it if it beats the current model, and return the versions.

        Candidates train on the old trips plus the new trips' training split. Both versions are
        evaluated on the new trips' test split, by RMSE (duration) or misclassification rate (rate code).
        """
        with scratch_block():
            new_df = stage(hash_split(with_features(clean_trips(new_trips))))
            old_df = with_features(clean_trips(old_trips))
            split_sizes = count_split_sizes(new_df)
            examples = old_df.select(*_EXAMPLE_COLUMNS).union(
                get_train_set(new_df).select(*_EXAMPLE_COLUMNS)
            )

            def train_and_compare(task):
                current = self._live_version(task)
                candidate_path = self._train(task, train_df, train_rows)
                losses = [
                    self._loss(task, path, get_test_set(new_df))
                    for path in (current.model, candidate_path)
                ]
                should_promote = None not in losses and losses[1] < losses[0]
                return [
                    (
                        task,
                        "current",
                        current.train_rows,
                        split_sizes.test_rows,
                        losses[0],
                        not should_promote,
                        current.model,
                    ),
                    (
                        task,
                        "candidate",
                        train_rows,
                        split_sizes.test_rows,
                        losses[1],
                        should_promote,
                        candidate_path,
                    ),
                ]

            with cached(examples) as train_df:
                train_rows = train_df.count()
                self._record(
                    [
                        row
                        for rows in run_concurrently(
                            self.spark, train_and_compare, TASKS
                        )
                        for row in rows
                    ]
                )
        return self.versions.read().drop("model")

    def live(self, task: str) -> LinearModel | PipelineModel:
        """Load the live model for ``task``."""
        model_path = self._live_version(task).model
        if model_path is None:
            raise LookupError(f"There were no trips to train a {task} model on")
        return self._load(task, model_path)

    def _live_version(self, task: str):
        live_versions = {
            row.task: row for row in self.versions.read().filter("is_live").collect()
        }
        if task not in live_versions:
            raise LookupError(f"{self.folder} has no live {task} model")
        return live_versions[task]

    def _record(self, versions: list[tuple]) -> None:
        self.versions.replace(inline_table(self.spark, versions, _VERSIONS_SCHEMA))

    def _train(self, task: str, train_df: DataFrame, train_rows: int) -> str | None:
        """Fit and save a model with its feature order and label mapping, and return its path relative to ``folder``."""
        if not train_rows:
            return None
        path = allocate_owned_folder(f"{self.folder}/models", task)
        if task == "duration":
            fit_linear(train_df).model.save(self.spark, path)
        else:
            fit_rate_model(train_df, FOREST).save(path)
        return path.removeprefix(f"{self.folder}/")

    def _load(self, task: str, model_path: str) -> LinearModel | PipelineModel:
        full_path = f"{self.folder}/{model_path}"
        return (
            LinearModel.load(self.spark, full_path)
            if task == "duration"
            else PipelineModel.load(full_path)
        )

    def _loss(
        self, task: str, model_path: str | None, trips: DataFrame
    ) -> float | None:
        if model_path is None:
            return None
        model = self._load(task, model_path)
        if task == "duration":
            return (
                model.transform(trips)
                .selectExpr(f"sqrt(avg(pow(prediction - {DURATION_COLUMN}, 2)))")
                .first()[0]
            )
        return (
            predict_rates(model, trips)
            .selectExpr(f"avg(double(predicted_rate_code != {RATE_COLUMN}))")
            .first()[0]
        )
