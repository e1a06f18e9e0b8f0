"""Jobs that quarantine invalid input with a rejection reason instead of dropping it silently."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from curbside.execution import run_concurrently
from curbside.quality.cleaning import clean_trips, rejected_trips
from curbside.quality.repairs import repair_trips
from curbside.quality.validation import find_malformed_lines
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.stored import write_stored


class QuarantineResult(NamedTuple):
    """The two output tables. Every input row is in exactly one of them."""

    clean: DataFrame
    rejected: DataFrame


def quarantine_trips(trips: DataFrame, output_dir: str) -> QuarantineResult:
    """Write ``clean`` and ``quarantine`` tables under ``output_dir``, overwriting existing ones."""
    return _write_clean_and_quarantine(
        clean_trips(trips), rejected_trips(trips), output_dir
    )


def quarantine_unrepairable(trips: DataFrame, output_dir: str) -> QuarantineResult:
    """Like :func:`quarantine_trips`, but attempt repairs first. Both tables keep changed trips' original values."""
    with scratch_block():
        repaired_df = stage(repair_trips(trips))
        return _write_clean_and_quarantine(
            repaired_df.filter("outcome != 'rejected'"),
            repaired_df.filter("outcome = 'rejected'"),
            output_dir,
        )


def quarantine_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the malformed archived CSV lines and return it."""
    return write_stored(find_malformed_lines(lines), quarantine_dir)


def _write_clean_and_quarantine(
    clean_df: DataFrame, rejected_df: DataFrame, output_dir: str
) -> QuarantineResult:
    tables = {f"{output_dir}/clean": clean_df, f"{output_dir}/quarantine": rejected_df}
    return QuarantineResult(
        *run_concurrently(
            clean_df.sparkSession, lambda path: write_stored(tables[path], path), tables
        )
    )
