"""Wall-clock arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` first convert to the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(F.col(timestamp_col).cast("string"), ".", 1)


def format_month(timestamp_col: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp_col).cast("string"), 1, 7)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(timestamp_col), "week")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds from ``start_col`` to ``end_col``, truncated towards zero."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")
