"""CSV with headers: permissive parsing of trip deliveries and lossless export.

A delivery is a CSV file, or a ``file_name=<name>`` folder of part files, each with a header.
Blank lines are skipped, each file's first non-blank line is always treated as its header, and
fields map to the trip columns by position. Empty, missing and unparsable fields become null,
and extra fields are ignored, so malformed rows are never dropped.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from curbside.schema import EXCLUSION_SCHEMA, TRIP_SCHEMA
from curbside.sources.files import absolute_path, list_names
from curbside.sources.tables import FILES_PER_BATCH, file_stream_reader

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is a literal character.
DIALECT = {"escape": '"'}

# Matches a double-quoted field, in which commas are not delimiters.
QUOTED_FIELD = r'"(?<![^,]")[^"]*+(?:""[^"]*+)*+"'

# The parser fails on lines with about 20,000 fields, so extra fields are stripped from long lines before parsing.
_LONG_LINE_BYTES = 10_000
_TRIP_FIELDS = rf"(?s)^((?:(?:{QUOTED_FIELD})?+[^,]*+,){{{len(TRIP_SCHEMA)}}}).*"

# Matches the file names that a completed or interrupted Spark CSV write leaves in its output folder.
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")

# SQL templates for parsing a string into each type. Plain casts would also accept Java literals ("3f", "0x1p3")
# and "nan" as numbers, and "2024" or a time zone in timestamps. A regex could reject those
# numbers more concisely, but it doubles the cost of reading.
_FIELD_PARSERS = {
    "double": """
        CASE WHEN {text} = 'NaN' THEN double('NaN')
             WHEN endswith({text}, 'd') OR endswith({text}, 'f') OR contains({text}, 'x') THEN NULL
             WHEN endswith({text}, 'D') OR endswith({text}, 'F') OR contains({text}, 'X') THEN NULL
             ELSE nanvl(try_cast({text} AS double), NULL) END
    """,
    "timestamp_ntz": r"""
        if({text} RLIKE r'^\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?\z', try_cast({text} AS timestamp_ntz), NULL)
    """,
}


def parse_field(field: StructField) -> Column:
    """Parse the string column named by ``field`` into the field's type. Invalid values become null."""
    type_name = field.dataType.simpleString()
    parser = _FIELD_PARSERS.get(type_name, "try_cast({text} AS {type})")
    return F.expr(parser.format(text=f"`{field.name}`", type=type_name))


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def split_fields(line: Column) -> Column:
    """Split a CSV line into a struct of string fields named after the trip columns."""
    truncated = F.when(
        F.octet_length(line) > _LONG_LINE_BYTES,
        F.regexp_replace(line, _TRIP_FIELDS, "$1"),
    ).otherwise(line)
    return F.from_csv(truncated, to_string_schema(TRIP_SCHEMA).simpleString(), DIALECT)


def _parse_fields(schema: StructType) -> list[Column]:
    return [parse_field(field).alias(field.name) for field in schema]


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def delivery_name() -> Column:
    """Return the source delivery name for each row of a file scan."""
    path = F.col("_metadata.file_path")
    folder = F.substring_index(F.substring_index(path, "/file_name=", -1), "/", 1)
    folder = F.replace(folder, F.lit("__HIVE_DEFAULT_PARTITION__"))
    # A folder name is escaped twice: as a partition value, and again as part of a URI.
    partition_value = F.when(
        path.contains("/file_name="), _percent_decode(_percent_decode(folder))
    )
    return partition_value.otherwise(
        _percent_decode(F.col("_metadata.file_name"))
    ).alias("file_name")


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the source file path, relative to ``folder``, for each row of a file scan."""
    path = _percent_decode(F.col("_metadata.file_path"))
    root = absolute_path(spark, folder).rstrip("/") + "/"
    return F.substr(path, F.instr(path, root) + len(root))


def _is_header() -> Column:
    """Flag the first remaining row of each file in a file scan.

    Spark's CSV reader also detects headers, but it drops lines that contain only tabs. The UDF
    receives one file path hash per line and detects where it changes; the text stays in the JVM.
    """

    def flag_file_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            file_hashes = np.append(previous_hash, batch.to_numpy())
            yield pa.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )
            previous_hash = file_hashes[-1]

    in_first_split = F.col("_metadata.file_block_start") == 0
    file_hash = F.when(
        in_first_split, F.xxhash64("_metadata.file_path").bitwiseOR(1)
    ).otherwise(0)
    return F.arrow_udf(flag_file_starts, "boolean").asNondeterministic()(file_hash)


def _load_delivered_trips(reader, paths: str | list[str]) -> DataFrame:
    lines = reader.text(paths, recursiveFileLookup=True).filter(F.trim("value") != "")
    data_lines = lines.select(
        "value", delivery_name(), _is_header().alias("is_header")
    ).filter("NOT is_header")
    # Generators block predicate pushdown, so each line is split once rather than once per field,
    # and each field is parsed once rather than once per filter condition.
    fields = data_lines.select(
        F.inline(F.array(split_fields(F.col("value")))), "file_name"
    )
    return fields.select(
        F.inline(F.array(F.struct(*_parse_fields(TRIP_SCHEMA)))), "file_name"
    )


def read_deliveries(
    spark: SparkSession, input_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read the trips under ``input_dir``, each with the ``file_name`` of its delivery.

    ``files`` restricts the read to a subset of the paths returned by :func:`list_deliveries`.
    """
    if files is None:
        return _load_delivered_trips(spark.read, input_dir)
    escaped_names = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in files)
    return _load_delivered_trips(
        spark.read, [f"{input_dir}/{name}" for name in escaped_names]
    )


def stream_deliveries(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new files in ``input_dir``, parsed as in :func:`read_deliveries`."""
    return _load_delivered_trips(file_stream_reader(spark, files_per_batch), input_dir)


def list_deliveries(spark: SparkSession, input_dir: str) -> list[str]:
    """List the files under ``input_dir`` recursively, as sorted relative paths."""
    file_uris = spark.read.text(input_dir, recursiveFileLookup=True).inputFiles()
    root = absolute_path(spark, input_dir).rstrip("/")
    return sorted(
        unquote(urlsplit(uri).path).removeprefix(f"{root}/") for uri in file_uris
    )


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from a CSV file or folder. Raises immediately if the path does not exist."""
    return read_deliveries(spark, path).drop("file_name")


def read_exclusions(spark: SparkSession, path: str) -> DataFrame:
    """Read an exclusion list from a CSV with a header and one licence per line."""
    return spark.read.csv(path, EXCLUSION_SCHEMA, header=True, **DIALECT)


def write_export(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a folder of CSV files with headers, overwriting any previous export.

    All values round-trip through :func:`read_export`, except that empty strings become null.
    Each partition becomes one file, so sorted rows stay sorted in file name order. Raises if
    the folder contains anything but an export, so that a mistyped path cannot cause data loss.
    """
    unexpected = [
        name
        for name in list_names(df.sparkSession, folder, hidden=True)
        if not _EXPORT_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, which is not part of an export"
        )
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    export_df = df.withColumns(
        {name: df[name].cast("string") for name in timestamp_columns}
    )
    export_df.write.options(maxRecordsPerFile=0, **DIALECT).csv(
        folder,
        mode="overwrite",
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Read a folder written by :func:`write_export`.

    Values may contain line breaks, so files are not splittable: each is read sequentially by one task.
    """
    raw_df = spark.read.csv(
        folder,
        to_string_schema(schema),
        header=True,
        multiLine=True,
        lineSep="\n",
        **DIALECT,
    )
    return raw_df.select(*_parse_fields(schema))


def read_export_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export without a schema, as string columns named by the header."""
    return spark.read.csv(folder, header=True, multiLine=True, lineSep="\n", **DIALECT)
