"""A content-addressed web archive that reconstructs WARC records byte for byte.

An archive is a folder with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed
by SHA-256. ``heads`` stores each record's exact header bytes (the WARC header and any HTTP
header) and its payload's content address. Joining the tables reconstructs the records.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import text_bytes
from curbside.llm.tasks import BATCH_BYTES, map_batches, workspace
from curbside.operators.joins import lookup_join
from curbside.sources.files import publishing
from curbside.sources.scratch import stage

# WARC 1.1 (ISO 28500) format constants. The same blank line sequence terminates both headers and records.
VERSION = "WARC/1.1"
CRLF = "\r\n"
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_PAGE_URN = "urn:curbside:page:"


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write a new archive with one record for each row of ``page_id, url, html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets the
    ``response`` record and the rest get ``revisit`` records. Null html or url is treated as empty, null
    ids sort last, and exact duplicate rows produce duplicate records. Line breaks in a url are percent-encoded.
    """
    payloads = pages.select(
        "page_id", "url", text_bytes("html").alias("payload")
    ).withColumn("address", _content_address())
    url = F.coalesce("url", F.lit(""))
    for character in CRLF:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    record_id_prefix = F.concat_ws(
        "", F.lit(f"<{_PAGE_URN}"), F.col("page_id").cast("string"), F.lit(":")
    )
    metadata = payloads.select(
        "page_id",
        "address",
        url.alias("url"),
        F.concat(
            record_id_prefix, F.md5(F.concat(url, F.hex("address"))), F.lit(">")
        ).alias("record_id"),
        F.length("payload").alias("size"),
        base32_sha1(F.col("payload")).alias("digest"),
    )
    with workspace(pages.sparkSession):
        metadata = stage(metadata)
        first_record_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
            "record_id"
        ]
        by_address = metadata.filter(F.col("size") >= min_revisit_bytes).groupBy(
            "address"
        )
        originals = (
            by_address.agg(
                first_record_id.alias("original"), F.count("*").alias("pages")
            )
            .filter("pages > 1")
            .drop("pages")
        )
        joined = lookup_join(
            metadata, originals, ["address"], "left", match_nulls=False
        )
        headers = joined.withColumn(
            "refers_to", F.nullif("original", "record_id")
        ).select(
            _build_page_headers(captured_at).alias("head"),
            F.when(F.isnull("refers_to"), F.col("address")).alias("address"),
        )
        _write_archive_tables(headers, payloads, folder)


def archive_files(spark: SparkSession, path: str, folder: str) -> None:
    """Write a new archive from plain or gzipped WARC files.

    Each file is loaded fully into memory by a single task. A malformed file fails the job.
    """
    warc_files = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed = map_batches(warc_files, _split_files, "head binary, payload binary")
    with workspace(spark):
        records = stage(parsed.withColumn("address", _content_address()))
        _write_archive_tables(records.select("head", "address"), records, folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the original bytes of every archived record into a ``record`` column.

    Each payload is verified against its content address; a missing payload or checksum mismatch
    fails the job. Adaptive query execution handles join skew from heavily duplicated payloads.
    """
    headers = spark.read.schema("head binary, address binary").parquet(
        f"{folder}/heads"
    )
    payloads = spark.read.schema("address binary, payload binary").parquet(
        f"{folder}/payloads"
    )
    # Salt null addresses with a key that cannot match, so records without a payload do not skew one partition.
    join_key = F.coalesce("address", F.unhex(F.md5("head")))
    joined = headers.join(
        payloads.toDF("stored", "payload").hint("merge"),
        join_key == F.col("stored"),
        "left",
    )
    record = F.concat(
        "head", F.coalesce("payload", F.lit(b"")), F.lit(BLANK_LINE.encode())
    )
    integrity_error = F.raise_error(
        F.concat(
            F.lit("The archive has a missing or damaged payload: "), F.hex("address")
        )
    )
    return joined.select(
        F.when(_content_address().eqNullSafe(F.col("address")), record)
        .otherwise(integrity_error)
        .alias("record")
    )


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Export ``record`` bytes to a new folder as standard WARC files, one per partition."""
    unterminated = F.substring("record", 1, F.length("record") - len(BLANK_LINE))
    records.select(unterminated.cast("string")).write.text(
        folder, compression=compression, lineSep=BLANK_LINE
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``record`` into ``record_type, record_id, url, refers_to, payload, payload_bytes, payload_digest``.

    The size and base-32 SHA-1 are computed from the payload. Revisit records have an empty payload,
    so they use the size and digest that their headers declare for the original payload.
    """
    parsed = records.select(
        "record",
        F.substring_index(F.col("record").cast("string"), BLANK_LINE, 1).alias("warc"),
    )
    parsed = parsed.select(
        "warc",
        F.substring(
            "record",
            _body_start_position("warc"),
            _extract_header_field("warc", "Content-Length").cast("int"),
        ).alias("block"),
    )
    http_header = F.substring_index(F.col("block").cast("string"), BLANK_LINE, 1)
    parsed = parsed.withColumn(
        "http",
        F.when(
            _extract_header_field("warc", "Content-Type").ilike("application/http%"),
            http_header,
        ),
    )
    payload = F.coalesce(
        F.substring("block", _body_start_position("http"), F.length("block")), "block"
    )
    parsed = parsed.withColumns(
        {"payload": payload, "record_type": _extract_header_field("warc", "WARC-Type")}
    )
    is_revisit = F.col("record_type") == "revisit"
    declared_size = _extract_header_field("http", "Content-Length").try_cast("long")
    declared_digest = F.substring_index(
        _extract_header_field("warc", "WARC-Payload-Digest"), ":", -1
    )
    return parsed.select(
        "record_type",
        _extract_header_field("warc", "WARC-Record-ID").alias("record_id"),
        _extract_header_field("warc", "WARC-Target-URI").alias("url"),
        _extract_header_field("warc", "WARC-Refers-To").alias("refers_to"),
        "payload",
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(base32_sha1(F.col("payload")))
        .alias("payload_digest"),
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record id generated by :func:`archive_pages`; null for other ids."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+):", 1).try_cast("long")


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 in the uppercase base 32 used by web archives. Ten hex digits map to eight base-32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit("(.{10})"))
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def _content_address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _write_archive_tables(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Publish both tables together, deduplicating payloads by content and failing on a hash collision."""
    spark = headers.sparkSession
    with publishing(spark, folder) as staging_folder:
        payloads.select("address", "payload").distinct().write.parquet(
            f"{staging_folder}/payloads", compression="zstd"
        )
        headers.write.parquet(f"{staging_folder}/heads", compression="zstd")
        addresses = spark.read.schema("address binary").parquet(
            f"{staging_folder}/payloads"
        )
        if not addresses.groupBy("address").count().filter("count > 1").isEmpty():
            raise ValueError("Different payloads have the same SHA-256")


def _build_page_headers(captured_at: datetime) -> Column:
    def format_header(start_line, fields):
        lines = [
            F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
            for name, value in fields.items()
        ]
        return F.concat(F.concat_ws(CRLF, F.lit(start_line), *lines), F.lit(BLANK_LINE))

    is_revisit = F.isnotnull("refers_to")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(format_header(VERSION, warc_fields), http_header).cast("binary")


def _extract_header_field(header_column: str, field_name: str) -> Column:
    """Return the value of the first header field named ``field_name``, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header_column, rf"(?i)\n{field_name}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def _body_start_position(header_column: str) -> Column:
    """Return the 1-based position of the first byte after a header and its terminating blank line."""
    return F.octet_length(header_column) + len(BLANK_LINE) + 1


def _split_files(batch: pa.RecordBatch):
    headers, payloads, buffered_bytes = [], [], 0
    for path, content in zip(batch["path"], batch["content"], strict=True):
        for header, payload in _split_records(path.as_py(), content.as_buffer()):
            headers.append(header)
            payloads.append(payload)
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= BATCH_BYTES:
                yield {"head": headers, "payload": payloads}
                headers, payloads, buffered_bytes = [], [], 0
    yield {"head": headers, "payload": payloads}


def _split_records(path: str, content: pa.Buffer) -> Iterator[tuple[bytes, bytes]]:
    blank_line = BLANK_LINE.encode()
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while (
            not header.endswith(blank_line)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"{path} has a malformed or truncated record: {header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", header)
        http_header, separator, payload = (
            block.partition(blank_line) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload
