"""Cleaning rules that select valid trips for modelling, and reports on the rows they remove.

Rules are named SQL predicates in a fixed order. A trip is clean if it passes them all, and
a rejected trip is attributed to the first rule that it fails.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from curbside.functions.clock import format_month
from curbside.functions.geo import in_service_area
from curbside.schema import (
    DROPOFF_POINT,
    PICKUP_POINT,
    TARIFFS,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)

Rules = Mapping[str, str]


def _completeness_predicate(columns: Iterable[str]) -> str:
    conditions = []
    for name in columns:
        conditions.append(f"{name} IS NOT NULL")
        if isinstance(TRIP_SCHEMA[name].dataType, DoubleType):
            conditions.append(f"NOT isnan({name})")
    return " AND ".join(conditions)


RULES: Rules = {
    "complete": _completeness_predicate(TRIP_COLUMNS),
    "positive": "trip_distance > 0 AND passenger_count > 0 AND trip_time_in_secs > 0",
    "rate_code": f"rate_code BETWEEN {min(TARIFFS)} AND {max(TARIFFS)}",
    "area": f"{in_service_area(*PICKUP_POINT)} AND {in_service_area(*DROPOFF_POINT)}",
}


def passes_rules(rules: Rules = RULES) -> Column:
    """Return whether a trip passes all ``rules``, as a plain conjunction to allow predicate pushdown."""
    return F.expr(" AND ".join(f"({condition})" for condition in rules.values()))


def first_failed_rule(rules: Rules = RULES) -> Column:
    """Return the name of the first rule that a trip fails, or null for a clean trip."""
    return F.coalesce(
        *(
            F.when(F.expr(f"({condition}) IS NOT TRUE"), name)
            for name, condition in rules.items()
        )
    )


def clean_trips(trips: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the trips that pass all rules, unchanged."""
    return trips.filter(passes_rules(rules))


def rejected_trips(trips: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the trips that fail any rule, with the first failed rule's name in ``rule``."""
    return trips.withColumn("rule", first_failed_rule(rules)).filter("rule IS NOT NULL")


def cleaning_funnel(trips: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count the remaining and removed rows at the start and after each rule, in a single pass."""
    return cleaning_funnel_from_checked(
        trips.select(first_failed_rule(rules).alias("rule")), rules
    )


def cleaning_funnel_from_checked(
    checked_df: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute the cleaning funnel for rows that already have a ``rule`` column from :func:`first_failed_rule`."""
    removed_counts = [F.lit(0), *(F.count_if(F.col("rule") == name) for name in rules)]
    totals = checked_df.agg(
        F.count("*").alias("total"), F.array(*removed_counts).alias("removed")
    )
    steps = totals.select(
        "*", F.posexplode(F.lit(["start", *rules])).alias("step", "rule")
    )
    total_removed = F.expr(
        "aggregate(slice(removed, 1, step + 1), 0L, (so_far, n) -> so_far + n)"
    )
    return steps.select(
        "step",
        "rule",
        (F.col("total") - total_removed).alias("rows_left"),
        F.expr("removed[step] AS rows_removed"),
        total_removed.alias("total_removed"),
    )


def cleaning_loss_by_vendor(trips: DataFrame) -> DataFrame:
    """Count the trips each rule rejects per vendor and month, and those rejected only for a missing flag.

    No model uses ``store_and_fwd_flag``, so ``lost_for_flag_only`` counts the training rows that
    a vendor could recover just by populating it.
    """
    flag_column = "store_and_fwd_flag"
    rules_without_flag = {
        **RULES,
        "complete": _completeness_predicate(
            name for name in TRIP_COLUMNS if name != flag_column
        ),
    }
    checked_df = trips.select(
        "vendor_id",
        format_month("pickup_datetime").alias("pickup_month"),
        first_failed_rule().alias("rule"),
        (F.isnull(flag_column) & passes_rules(rules_without_flag)).alias("flag_only"),
    )
    counts_df = checked_df.groupBy("vendor_id", "pickup_month").agg(
        F.count("*").alias("trip_count"),
        *(F.count_if(F.col("rule") == name).alias(f"lost_{name}") for name in RULES),
        F.count_if(F.isnull("rule")).alias("kept"),
        F.count_if("flag_only").alias("lost_for_flag_only"),
    )
    return counts_df.withColumn("kept_share", F.expr("kept / trip_count"))
