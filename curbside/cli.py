"""Command-line interface for running jobs on CSV deliveries and queries on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.models import queries as model_queries
from curbside.plans import queries as job_queries
from curbside.plans.loading import DeliveredTrips
from curbside.plans.modelling import run_modelling
from curbside.plans.quarantine import quarantine_lines
from curbside.plans.reporting import describe_reports, run_reports
from curbside.plans.upkeep import run_maintenance
from curbside.quality import queries as quality_queries
from curbside.reports import queries as report_queries
from curbside.reports import views
from curbside.schema import EXCLUSION_SCHEMA
from curbside.sources import csv
from curbside.sources.archive import archive_deliveries
from curbside.sources.stored import read_stored
from curbside.sources.tables import inline_table
from curbside.streaming import queries as stream_queries
from curbside.streaming.deliveries import DeliveryCleaning

PREVIEW_ROWS = 30


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (
        job_queries,
        report_queries,
        views,
        quality_queries,
        model_queries,
        stream_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=40)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile trip CSV files and write the six standard reports."""
    if options.exclusions:
        exclusions_df = csv.read_exclusions(spark, options.exclusions)
    else:
        exclusions_df = inline_table(spark, [], EXCLUSION_SCHEMA)
    result = run_reports(spark, options.input, exclusions_df, options.results)
    _show_preview(result.profile)
    print(f"Zero trips: {result.zero_trip_count}")
    _show_preview(describe_reports(spark, options.results))


def _model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean trip CSV files and compare the duration and tariff models."""
    result = run_modelling(spark, options.input)
    for name, df in (
        ("cleaning_funnel", result.funnel),
        ("model_scores", result.scores),
    ):
        _show_preview(df)
        if options.results:
            csv.write_export(df.coalesce(1), f"{options.results}/{name}")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new CSV files from an inbox into a stored table, each exactly once."""
    loaded_files = DeliveredTrips(spark, options.table).load(
        options.inbox, options.max_files
    )
    print(f"Loaded {len(loaded_files)} files")


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write invalid lines from the CSV files in an inbox to a quarantine table."""
    invalid_df = quarantine_lines(
        archive_deliveries(spark, options.inbox), options.quarantine
    )
    _show_preview(invalid_df.groupBy("fault").count())


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean CSV files as they arrive in an inbox, until stopped."""
    DeliveryCleaning(spark, options.folder).start(
        csv.stream_deliveries(spark, options.inbox)
    ).awaitTermination()


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preview a table that a job has stored."""
    _show_preview(read_stored(spark, options.table))


def _upkeep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a stored table, and list the folders that it no longer uses."""
    result = run_maintenance(spark, options.table)
    print(f"Before: {result.before.files} files, {result.before.bytes} bytes")
    print(f"After: {result.after.files} files, {result.after.bytes} bytes")
    print(
        f"{len(result.left_over)} folders from earlier runs are unused and can be removed",
        *result.left_over,
        sep="\n",
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query on a folder of Parquet tables."""
    output_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    result_df = get_query_catalog()[options.name](
        spark, options.data_dir, **output_kwargs
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show_preview(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, *positional_args):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    add_command("report", _report, "input", "results").add_argument(
        "--exclusions", help="headered CSV of licences"
    )
    add_command("model", _model, "input").add_argument(
        "--results", help="folder for the funnel and scores as CSV"
    )
    add_command("load", _load, "inbox", "table").add_argument(
        "--max-files", type=int, help="stop after this many"
    )
    add_command("validate", _validate, "inbox", "quarantine")
    add_command("watch", _watch, "inbox", "folder")
    add_command("show", _preview, "table")
    add_command("upkeep", _upkeep, "table")
    query_parser = add_command("query", _query, "name", "data_dir")
    query_parser.add_argument(
        "--save", help="new Parquet folder for the result, instead of a preview"
    )
    query_parser.add_argument(
        "--output-dir", help="where a job keeps the tables that it writes"
    )
    subparsers.add_parser("list", help="List the queries and what they are for.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other Spark settings are supplied at submit time."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    queries = get_query_catalog()
    if options.command == "list":
        for name, query in queries.items():
            print(f"{name:32} {query.__doc__.splitlines()[0]}")
        return
    if options.command == "query":
        if options.name not in queries:
            parser.error(
                f"there is no query {options.name!r}; 'curbside list' shows them all"
            )
        if (
            options.output_dir
            and "output_dir" not in inspect.signature(queries[options.name]).parameters
        ):
            parser.error(
                f"{options.name} writes no tables of its own; use --save to keep its result"
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    options.run(
        SparkSession.builder.appName(f"curbside {options.command}").getOrCreate(),
        options,
    )
