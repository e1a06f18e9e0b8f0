"""Evaluation metrics as grouped aggregates.

Results match MLlib's evaluators, but all metrics for all groups are computed in a single pass,
and undefined metrics are null instead of raising an error or returning infinity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.numbers import is_not_null_or_nan

REGRESSION_METRICS = ("rmse", "r2")
CLASSIFICATION_METRICS = (
    "accuracy",
    "weighted_f1",
    "weighted_precision",
    "weighted_recall",
)


def regression_scores(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows, skipped_rows, rmse, r2`` per group, skipping rows where either value is null or NaN.

    ``r2`` is 1 - SSE/SST, so it can be negative. It is null where all actual values are equal.
    """
    is_valid = is_not_null_or_nan(actual) & is_not_null_or_nan(predicted)
    label = F.when(is_valid, F.col(actual).cast("double"))
    errors = df.select(
        *by, label.alias("truth"), (F.col(predicted) - label).alias("error")
    )
    return errors.groupBy(*by).agg(
        F.expr("count(truth) AS scored_rows"),
        F.expr("count_if(truth IS NULL) AS skipped_rows"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr(
            "if(min(truth) < max(truth), 1 - try_divide(avg(error * error), var_pop(truth)), NULL) AS r2"
        ),
    )


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` for each observed pair of actual and predicted class, per group."""
    scored = df.dropna(subset=[actual, predicted])
    return scored.groupBy(*by, actual, predicted).agg(F.count("*").alias("row_count"))


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts with per-class shares, which equal recall and precision on the diagonal."""

    def share_within(column):
        return F.col("row_count") / F.sum("row_count").over(
            Window.partitionBy(*by, column)
        )

    shares = {
        "share_of_actual": share_within(actual),
        "share_of_estimated": share_within(predicted),
    }
    return confusion_counts(df, actual, predicted, by).withColumns(shares)


def classification_scores(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows``, accuracy, and support-weighted F1, precision and recall per group.

    A class that is never predicted has precision 0, and a class with no support has weight 0.
    """
    # Each cell of the confusion matrix counts towards both its actual and its predicted class.
    stacked_counts = F.expr(f"""
        stack(2,
            `{actual}`, row_count, 0L, if(`{actual}` = `{predicted}`, row_count, 0L),
            `{predicted}`, 0L, row_count, 0L
        ) AS (class, occurred, claimed, correct)
    """)
    class_counts = (
        confusion_counts(df, actual, predicted, by)
        .select(*by, stacked_counts)
        .groupBy(*by, "class")
        .agg(*(F.sum(name).alias(name) for name in ("occurred", "claimed", "correct")))
    )

    def weighted_average(metric_expr):
        return F.expr(f"sum(occurred * zeroifnull({metric_expr})) / sum(occurred)")

    accuracy = F.expr("sum(correct) / sum(occurred)")
    return class_counts.groupBy(*by).agg(
        F.zeroifnull(F.sum("occurred")).alias("scored_rows"),
        accuracy.alias("accuracy"),
        weighted_average("2 * correct / (occurred + claimed)").alias("weighted_f1"),
        weighted_average("try_divide(correct, claimed)").alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
    )
