"""Job that writes the train and test examples of both tasks, for training models externally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.execution import run_concurrently
from curbside.models import features
from curbside.models.features import (
    DURATION_COLUMN,
    DURATION_FEATURES,
    RATE_COLUMN,
    RATE_FEATURES,
)
from curbside.models.splits import hash_split
from curbside.operators.joins import join_on
from curbside.quality.cleaning import clean_trips
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.stored import read_stored, write_stored
from curbside.sources.tables import inline_table

FEATURES = {"duration": DURATION_FEATURES, "rate": RATE_FEATURES}


def write_examples(trips: DataFrame, output_dir: str) -> None:
    """Clean and split the trips once, then overwrite four tables under ``output_dir``.

    ``duration`` and ``rate`` hold ``features`` and ``label``, partitioned by ``is_training``.
    ``labels`` maps class indices to rate codes, and ``features`` maps vector positions to feature names.
    """
    spark = trips.sparkSession
    split_df = hash_split(features.with_features(clean_trips(trips)))
    required_columns = dict.fromkeys(
        [
            *DURATION_FEATURES,
            *RATE_FEATURES,
            DURATION_COLUMN,
            RATE_COLUMN,
            "is_training",
        ]
    )
    with scratch_block():
        staged_df = stage(split_df.select(*required_columns))
        classes = features.get_rate_classes(staged_df)
        labels = {
            "duration": F.col(DURATION_COLUMN).cast("double").alias("label"),
            "rate": features.class_index(classes),
        }

        def write_task_examples(task):
            assembled_df = features.build_assembler(FEATURES[task]).transform(staged_df)
            write_stored(
                assembled_df.select("features", labels[task], "is_training"),
                f"{output_dir}/{task}",
                "is_training",
            )

        run_concurrently(spark, write_task_examples, FEATURES)
    label_rows = [(code, float(label)) for label, code in enumerate(classes)]
    write_stored(
        inline_table(spark, label_rows, f"{RATE_COLUMN} int, label double"),
        f"{output_dir}/labels",
    )
    feature_rows = [
        (task, position, name)
        for task, names in FEATURES.items()
        for position, name in enumerate(names)
    ]
    write_stored(
        inline_table(spark, feature_rows, "task string, position int, feature string"),
        f"{output_dir}/features",
    )


def describe_examples(spark: SparkSession, examples_dir: str) -> DataFrame:
    """Return the example count and mean distance per task, split and class, including empty groups."""

    def summarize_task(task: str, classes: DataFrame, label_expr: str) -> DataFrame:
        examples = features.unpack_features(
            read_stored(spark, f"{examples_dir}/{task}"), FEATURES[task]
        )
        totals = examples.groupBy("is_training", F.expr(label_expr).alias("label")).agg(
            F.count("*").alias("row_count"),
            F.avg("trip_distance").alias("mean_distance"),
        )
        expected_groups = classes.selectExpr(
            f"'{task}' AS task", "*", "explode(array(true, false)) AS is_training"
        )
        return join_on(
            expected_groups, totals, ["is_training", "label"], "left"
        ).fillna(0, ["row_count"])

    labels = read_stored(spark, f"{examples_dir}/labels")
    placeholder_labels = inline_table(spark, [(None, None)], labels.schema)
    summary_df = summarize_task("duration", placeholder_labels, "double(NULL)").union(
        summarize_task("rate", labels, "label")
    )
    return summary_df.select(
        "task",
        F.expr("if(is_training, 'train', 'test') AS part"),
        RATE_COLUMN,
        "label",
        "row_count",
        F.sum("row_count")
        .over(Window.partitionBy("task", "is_training"))
        .alias("part_rows"),
        "mean_distance",
    )
