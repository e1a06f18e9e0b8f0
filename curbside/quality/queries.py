"""Entry points for running data quality checks on a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from curbside.quality import audits, cleaning, drift, outliers, profiling
from curbside.schema import TRIP_COLUMNS
from curbside.sources.tables import read_table


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def _read_trips_passing_rule(
    spark: SparkSession, data_dir: str, rule: str
) -> DataFrame:
    return cleaning.clean_trips(
        _read_trips(spark, data_dir), {rule: cleaning.RULES[rule]}
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass all four cleaning rules and are suitable for modelling."""
    return cleaning.clean_trips(_read_trips(spark, data_dir))


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with no null or NaN in any column."""
    return _read_trips_passing_rule(spark, data_dir, "complete")


def positive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive distance, passenger count and duration."""
    return _read_trips_passing_rule(spark, data_dir, "positive")


def known_rate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose rate code is one of the six tariffs."""
    return _read_trips_passing_rule(spark, data_dir, "rate_code")


def service_area_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that both start and end in the service area."""
    return _read_trips_passing_rule(spark, data_dir, "area")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips removed and remaining as each cleaning rule is applied in order."""
    return cleaning.cleaning_funnel(_read_trips(spark, data_dir))


def cleaning_loss_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected trips per vendor and month to show how cleaning biases the training data."""
    return cleaning.cleaning_loss_by_vendor(_read_trips(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw trips: schema, shape and summary statistics for each numeric column."""
    return profiling.profile_table(_read_trips(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw trips."""
    return profiling.table_shape(_read_trips(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip column's declared type, nullability and actual null count."""
    return profiling.schema_profile(_read_trips(spark, data_dir))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trip columns that have a numeric type."""
    trips = _read_trips(spark, data_dir)
    return trips.select(*(field.name for field in profiling.numeric_fields(trips)))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each numeric column of the raw trips."""
    return profiling.numeric_summary(_read_trips(spark, data_dir))


def profile_before_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric summary statistics across raw, clean and rejected trips."""
    return profiling.profile_by_stage(
        _read_trips(spark, data_dir), cleaning.passes_rules()
    )


def missing_values_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, zero and blank values per vendor and column."""
    return profiling.missing_values(_read_trips(spark, data_dir), "vendor_id")


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric column, giving a summary that is robust to outliers."""
    return profiling.approx_quantiles(_read_trips(spark, data_dir))


def unknown_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trips excluded from the tariff reports, per rate code and vendor."""
    return audits.unknown_rate_codes(_read_trips(spark, data_dir))


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips and report whether their records are identical or conflicting."""
    return audits.duplicate_trips(_read_trips(spark, data_dir))


def duration_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose metered duration disagrees with their timestamps by more than a minute."""
    return audits.duration_mismatches(clean_trips(spark, data_dir))


def distance_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose metered distance is below the straight-line distance or several times longer."""
    return audits.distance_mismatches(clean_trips(spark, data_dir))


def coordinate_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coordinates outside the service area by vendor and cause to show how many are repairable."""
    return audits.coordinate_faults(_read_trips(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between stored trips and clean feed messages to indicate when to retrain."""
    feed_trips = cleaning.clean_trips(
        read_table(spark, data_dir, "trip_feed")
    ).distinct()
    return drift.feature_drift(
        clean_trips(spark, data_dir), feed_trips.select(*TRIP_COLUMNS)
    )


def pace_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible pace range (seconds per mile) per tariff, for detecting faulty meters."""
    return outliers.pace_limits(clean_trips(spark, data_dir))
