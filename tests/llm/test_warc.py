"""Tests that WARC records round-trip through an archive byte for byte. All pages and records here are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest

from curbside.llm import queries, sql, warc
from curbside.sources.tables import inline_table
from tests.comparing import assert_matches_sql, assert_same_rows, count_rows_on_disk

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)


def _round_trip_warc(spark, rows, archive_dir, **options):
    pages_df = inline_table(spark, rows, "page_id long, url string, html string")
    warc.archive_pages(
        pages_df.selectExpr("*", "0 AS payload", "0 AS address"),
        str(archive_dir),
        CAPTURED_AT,
        **options,
    )
    return warc.read_records(spark, str(archive_dir))


def _record(record_type: bytes, content_type: bytes, block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type:  %s\r\nX-Odd: \xff\r\nContent-Type: %s\r\ncontent-length:%d\r\n\r\n"
    return header % (record_type, content_type, len(block)) + block + b"\r\n\r\n"


def test_archived_pages_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), sql.ARCHIVED_PAGES, data_dir
    )


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, {3: -1, 5: 4, None: -1}), (1, {3: -1, None: -1})]
)
def test_deduplicates_payloads_with_revisit_records(
    spark, tmp_path, min_bytes, revisits
):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = "<p>" * 1_000_000
    rows = [
        (3, "a", nested_warc),
        (-1, "b\r\nWARC-Refers-To: c", nested_warc),
        (None, "d", nested_warc),
    ]
    rows += [(4, None, None), (5, "é", ""), (6, "f", long_html), (6, "f", long_html)]
    parsed_df = warc.parse_records(
        _round_trip_warc(spark, rows, tmp_path / "archive", min_revisit_bytes=min_bytes)
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = revisits.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, record_payload = (
            ("response", payload) if original_id is None else ("revisit", b"")
        )
        expected.append(
            (page_id, original_id, record_type, record_payload, len(payload), digest)
        )
    id_cols = warc.extract_page_id("record_id").alias("page"), warc.extract_page_id(
        "refers_to"
    ).alias("original")
    assert_same_rows(
        parsed_df.select(
            *id_cols, "record_type", "payload", "payload_bytes", "payload_digest"
        ),
        expected,
    )
    assert count_rows_on_disk(tmp_path / "archive" / "payloads") == 3


def test_external_records_round_trip_unchanged(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    records = [
        _record(b"warcinfo", b"text/plain", b""),
        _record(b"resource", b"image/png", image),
        _record(b"request", b"application/http", b"GET / HTTP/1.1"),
        *(
            _record(
                b"response",
                b"application/http",
                b"HTTP/1.1 20%d OK\r\n\r\n" % n + image,
            )
            for n in range(9)
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:5]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[5:]))
    )

    warc.archive_files(spark, f"{tmp_path}/in", f"{tmp_path}/first")
    warc.write_warc_files(
        warc.read_records(spark, f"{tmp_path}/first"), f"{tmp_path}/out"
    )
    warc.archive_files(spark, f"{tmp_path}/out", f"{tmp_path}/second")
    assert_same_rows(
        warc.read_records(spark, f"{tmp_path}/second"),
        [(record,) for record in records],
    )
    assert count_rows_on_disk(tmp_path / "second" / "payloads") == 2


@pytest.mark.parametrize(
    "damage",
    ["SELECT address, binary('altered') AS payload FROM {rows}", "FROM {rows} LIMIT 0"],
)
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, damage):
    _round_trip_warc(spark, [(1, "a", "text")], tmp_path / "good")
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    spark.sql(
        damage, rows=spark.read.parquet(f"{tmp_path}/good/payloads")
    ).write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_records(spark, f"{tmp_path}/bad").collect()


def test_truncated_file_fails_without_leaving_partial_archive(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        _record(b"resource", b"text/plain", b"some text")[:-6]
    )
    with pytest.raises(Exception, match="truncated"):
        warc.archive_files(spark, f"{tmp_path}/cut.warc", f"{tmp_path}/archive")
    assert not (tmp_path / "archive").exists()


def test_empty_archive_is_valid_and_cannot_be_overwritten(spark, tmp_path):
    assert _round_trip_warc(spark, [], tmp_path / "archive").count() == 0
    with pytest.raises(FileExistsError):
        _round_trip_warc(spark, [(1, "a", "text")], tmp_path / "archive")
