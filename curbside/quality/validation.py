"""Line-level CSV validation to detect data that the permissive loader pads, truncates or sets to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curbside.schema import LINE_SCHEMA, TRIP_SCHEMA
from curbside.sources.archive import drop_blank_lines
from curbside.sources.csv import QUOTED_FIELD, parse_field, split_fields


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return archived data lines that have an unparsable field or the wrong number of fields.

    Splitting and parsing use the same code as the loader, so ``bad_columns`` lists
    exactly the columns whose values are lost on load.
    """
    non_blank_lines = drop_blank_lines(lines)
    bad_columns = [
        F.when(F.isnotnull(field.name) & F.isnull(parse_field(field)), field.name)
        for field in TRIP_SCHEMA
        if not isinstance(field.dataType, StringType)
    ]
    check_results = F.struct(
        _field_count(F.col("line_text")).alias("field_count"),
        F.concat_ws(",", *bad_columns).alias("bad_columns"),
    )
    # The generator blocks predicate pushdown, so each line is split once rather than once per field.
    checked_lines = (
        non_blank_lines.withColumn("fields", split_fields(F.col("line_text")))
        .select(*LINE_SCHEMA.names, "fields.*")
        .select(*LINE_SCHEMA.names, F.inline(F.array(check_results)))
    )

    count_diff = F.col("field_count") - len(TRIP_SCHEMA)
    fault = (
        F.when(count_diff < 0, "too_few_fields")
        .when(count_diff > 0, "too_many_fields")
        .otherwise("bad_field")
    )
    malformed_lines = checked_lines.filter(
        (count_diff != 0) | (F.col("bad_columns") != "")
    ).select(*LINE_SCHEMA.names, "field_count", fault.alias("fault"), "bad_columns")
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    return malformed_lines.join(headers, ["file_name", "line_no"], "left_anti")


def _field_count(line: Column) -> Column:
    unquoted_text = F.when(
        line.contains('"'), F.regexp_replace(line, QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, F.lit(",")))
        + 1
    )
