"""Entry points for the batch jobs. Each function takes ``(spark, data_dir)``.

Jobs that read CSV files restore them from the line archive in ``data_dir``. Jobs that write do so
under ``output_dir``, or in scratch space if none is given, and return what they wrote.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.models.demand import forecast_demand
from curbside.plans import examples, exports, modelling, quarantine, reporting
from curbside.plans.corrections import CurrentTrips
from curbside.plans.loading import DeliveredTrips, VendorReport
from curbside.plans.refresh import ModelRegistry
from curbside.plans.upkeep import run_maintenance
from curbside.quality.cleaning import clean_trips
from curbside.schema import TRIP_COLUMNS
from curbside.sources import csv, files
from curbside.sources.archive import restored_inbox
from curbside.sources.scratch import scratch_block, scratch_folder
from curbside.sources.stored import write_stored
from curbside.sources.tables import read_table

FORECAST_ORIGIN = datetime(2024, 2, 23)


def delivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips from the delivered CSV files, parsing invalid fields as null without dropping rows."""
    with restored_inbox(
        spark, data_dir, keep_in=scratch_folder(spark, "deliveries")
    ) as inbox:
        return csv.read_trips(spark, inbox)


def report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the delivered trips, write the six standard reports as CSV, and return a summary of the output."""
    output_dir = output_dir or scratch_folder(spark, "reports")
    with restored_inbox(spark, data_dir) as inbox:
        reporting.run_reports(
            spark, inbox, read_table(spark, data_dir, "excluded_drivers"), output_dir
        )
    return reporting.describe_reports(spark, output_dir)


def modelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered trips and compare three duration and three rate code models on them."""
    with restored_inbox(spark, data_dir) as inbox:
        return modelling.run_modelling(spark, inbox).scores


def csv_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the delivered lines that the load would silently pad, truncate or parse as nulls."""
    output_dir = output_dir or scratch_folder(spark, "validation")
    return quarantine.quarantine_lines(
        read_table(spark, data_dir, "trip_csv_lines"), f"{output_dir}/faulty_lines"
    )


def rejected_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the trips into clean and quarantine tables, and return the quarantined trips."""
    output_dir = output_dir or scratch_folder(spark, "cleaning")
    return quarantine.quarantine_trips(
        read_table(spark, data_dir, "trips"), output_dir
    ).rejected


def repair_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair invalid trips from their own values where possible, quarantine the rest, and return all trips."""
    output_dir = output_dir or scratch_folder(spark, "repairs")
    clean_df, rejected_df = quarantine.quarantine_unrepairable(
        read_table(spark, data_dir, "trips"), output_dir
    )
    return clean_df.unionByName(rejected_df).drop("original")


def sorted_trip_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all trips as CSV in time order, and return each trip's position in the export."""
    export_dir = f"{output_dir or scratch_folder(spark, 'export')}/sorted_trips"
    exports.export_in_time_order(read_table(spark, data_dir, "trips"), export_dir)
    return exports.read_with_positions(
        spark, export_dir, ["pickup_datetime", "trip_distance", "trip_time_in_secs"]
    )


def resumable_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every delivered file exactly once, and return the totals per file and month.

    The first run is a smoke test on two files, the second loads the rest, and the third
    picks up any files that arrived in the meantime.
    """
    table_path = f"{output_dir or scratch_folder(spark, 'load')}/delivered_trips"
    with restored_inbox(spark, data_dir, output_dir) as inbox:
        for max_files in (2, None, None):
            DeliveredTrips(spark, table_path).load(inbox, max_files)
    return DeliveredTrips(spark, table_path).summary()


def incremental_vendor_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the vendor averages from the trips, then update them incrementally from the delivered files."""
    report = VendorReport(
        spark, f"{output_dir or scratch_folder(spark, 'vendors')}/vendor_report"
    )
    report.start_from(read_table(spark, data_dir, "trips"))
    with restored_inbox(spark, data_dir, output_dir) as inbox:
        report.refresh(inbox)
    return report.averages()


def merge_trip_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the trips, upsert the feed's new trips and corrections, and return the merged table."""
    current_trips = CurrentTrips(spark, output_dir or scratch_folder(spark, "merge"))
    current_trips.start_from(read_table(spark, data_dir, "trips"))
    current_trips.merge(read_table(spark, data_dir, "trip_feed"))
    return current_trips.table.read().select(*TRIP_COLUMNS, "message_id")


def trip_table_maintenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into the stored trips in batches, compact the table, and return storage statistics per date."""
    current_trips = CurrentTrips(spark, output_dir or scratch_folder(spark, "upkeep"))
    current_trips.start_from(read_table(spark, data_dir, "trips"))
    for batch in range(batches):
        current_trips.merge(
            read_table(spark, data_dir, "trip_feed").filter(
                f"pmod(hash(message_id), {batches}) = {batch}"
            )
        )
    run_maintenance(spark, current_trips.table.path)
    return current_trips.storage_by_date()


def model_data_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test examples of both tasks, and return the size of every split and class."""
    output_dir = output_dir or scratch_folder(spark, "examples")
    examples.write_examples(read_table(spark, data_dir, "trips"), output_dir)
    return examples.describe_examples(spark, output_dir)


def model_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the saved models with the delivered trips, promoting each candidate only if it scores better."""
    registry = ModelRegistry(spark, output_dir or scratch_folder(spark, "models"))
    trips = read_table(spark, data_dir, "trips")
    registry.start_from(trips)
    with restored_inbox(spark, data_dir, output_dir) as inbox:
        return registry.refresh(trips, csv.read_trips(spark, inbox))


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    origin: datetime = FORECAST_ORIGIN,
) -> DataFrame:
    """Write a one-week forecast of hourly pickups per district, with a simple average baseline and the actuals."""
    output_dir = output_dir or scratch_folder(spark, "forecast")
    with scratch_block():
        return write_stored(
            forecast_demand(clean_trips(read_table(spark, data_dir, "trips")), origin),
            f"{output_dir}/demand",
        )


def saved_rate_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each feed message's rate code with the saved random forest, training and saving it if missing."""
    output_dir = output_dir or scratch_folder(spark, "scoring")
    feed = read_table(spark, data_dir, "trip_feed")
    model_dir = f"{output_dir}/rate_model"
    if not files.exists(spark, model_dir):
        modelling.publish_rate_model(
            read_table(spark, data_dir, "trips"), model_dir, probe=feed
        )
    return modelling.score_feed_rates(feed, model_dir, f"{output_dir}/rate_predictions")
