"""Synthetic trips, feed messages and CSV lines for tests, many of them deliberately corrupted."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from curbside.schema import TRIP_COLUMNS, TRIP_SCHEMA
from curbside.sources.tables import TABLE_SCHEMAS, inline_table

NAN = math.nan
HEADER = ",".join(TRIP_COLUMNS)
SUNDAY_EVENING = datetime(2024, 1, 7, 17, 0, 0)

# Falls in New York's daylight saving gap. It is a wall-clock timestamp and must not be shifted.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0)


def make_trip(**overrides) -> dict:
    """Build a trip record from valid defaults and the given field overrides."""
    values = [
        "M1",
        "D1",
        "V1",
        1,
        "N",
        SUNDAY_EVENING,
        SUNDAY_EVENING + timedelta(minutes=10),
        1,
        600,
        2.5,
    ]
    return {
        **dict(zip(TRIP_COLUMNS, [*values, -73.98, 40.75, -73.95, 40.78], strict=True)),
        **overrides,
    }


def make_message(message_id: int, sent_at: datetime | None, **overrides) -> dict:
    """Build a feed message containing a :func:`make_trip` record."""
    return {"message_id": message_id, "sent_at": sent_at, **make_trip(**overrides)}


def make_csv_line(**overrides) -> str:
    """Format a :func:`make_trip` record as a CSV line, writing overrides without quoting or escaping."""
    return ",".join(
        "" if v is None else "NaN" if v != v else str(v)
        for v in make_trip(**overrides).values()
    )


def make_df(spark, records: list[dict], schema=TRIP_SCHEMA) -> DataFrame:
    """Create a DataFrame from records with the given schema."""
    return inline_table(
        spark, ([record[name] for name in schema.names] for record in records), schema
    )


def write_part(data_dir, table_name: str, records: list[dict], part: int = 0) -> None:
    """Write one Parquet part file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_tables(data_dir, tables: dict[str, list[dict]], parts: int = 3) -> str:
    """Write each table as ``parts`` Parquet files and return the data directory path."""
    for table_name in TABLE_SCHEMAS:
        for part in range(parts):
            write_part(
                data_dir, table_name, tables.get(table_name, [])[part::parts], part
            )
    return str(data_dir)


_EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "m1",
    " M1",
    "Ö",
    "a,b",
    'say "hi"',
    "back\\",
    "\U0001f695",
    "Ａ",
]
_EDGE_CASE_VALUES = {
    "string": _EDGE_CASE_STRINGS,
    "int": [None, 0, 0, -1, 7, 250],
    "double": [None, NAN, NAN, 0.0, -0.0, -1.5, 40.91, 40.9101, -74.25, -73.7],
    "timestamp_ntz": [
        None,
        None,
        DST_GAP_TIME,
        datetime(1969, 12, 31, 18, 59, 59),
        datetime(2024, 2, 9, 19, 59, 59),
    ],
}


def _make_edge_case_trip(rng: random.Random) -> dict:
    pickup = datetime(2024, 3, 1) + timedelta(
        days=rng.randrange(20), minutes=30 * rng.randrange(48)
    )
    miles = rng.randrange(1, 40) / 4
    duration_secs = int(
        60 + 150 * miles + rng.choice([rng.randrange(200)] * 20 + [9000])
    )
    record = make_trip(
        medallion=rng.choice(["M1", "M2", "M3"]),
        hack_license=rng.choice(
            ["SHARED", "SHARED", "SHARED", "D1", "D2", "D3", "d3", None]
        ),
        vendor_id=rng.choice(["V1", "V2"]),
        rate_code=rng.choice([1, 1, 1, 1, 1, 2, 2, 3, 5]),
        pickup_datetime=pickup
        + timedelta(microseconds=rng.choice([0] * 9 + [700_000])),
        dropoff_datetime=pickup
        + timedelta(seconds=duration_secs + rng.choice([0, 0, 60, 61, -61, -9000])),
        passenger_count=rng.randrange(1, 5),
        trip_time_in_secs=duration_secs,
        trip_distance=miles,
        pickup_longitude=round(-73.99 + rng.randrange(9) / 1000, 3),
        pickup_latitude=round(40.75 + rng.randrange(9) / 1000, 3),
        dropoff_longitude=rng.choice([-73.95, -73.78, -74.17]),
    )
    for field in rng.sample(TRIP_SCHEMA.fields, rng.choice([0, 0, 0, 1, 1, 5])):
        record[field.name] = rng.choice(
            _EDGE_CASE_VALUES[field.dataType.simpleString()]
        )
    return record


def _make_edge_case_lines(rng: random.Random) -> list[str]:
    def quote_field(value):
        return (
            '"{}"'.format(value.replace('"', '""')) if isinstance(value, str) else value
        )

    lines = [
        make_csv_line(
            **{
                name: quote_field(value)
                for name, value in _make_edge_case_trip(rng).items()
            }
        )
        for _ in range(80)
    ]
    lines += [
        HEADER,
        "",
        "   ",
        "," * 13,
        ",",
        "M1,D1",
        make_csv_line().replace(",", ";"),
    ]
    lines += ["\t", make_csv_line() + ",", make_csv_line() + ",x" * 30_000]
    lines += [
        make_csv_line(rate_code=text)
        for text in ("1.5", "+2", "two", "2147483648", "-0", '"3"', '""')
    ]
    lines += [
        make_csv_line(trip_distance=text)
        for text in (".85", "5.", "1e1", "3f", "2D", "0x1p3", "nan", '"2,5"', "--")
    ]
    lines += [
        make_csv_line(pickup_datetime=text)
        for text in ("2024", "2024-02-30 10:00:00", "2024-04-02 24:00:00", "soon")
    ]
    lines += [
        make_csv_line(medallion="#1"),
        make_csv_line(passenger_count="?", dropoff_latitude="north"),
    ]
    rng.shuffle(lines)
    return lines


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small versions of all five tables, filled with the edge cases they permit."""
    rng = random.Random(7)
    trips = [_make_edge_case_trip(rng) for _ in range(700)]
    trips += (
        rng.sample(trips, 40)
        + [make_trip(trip_distance=99.0)] * 70
        + [dict.fromkeys(TRIP_COLUMNS)] * 25
    )
    rng.shuffle(trips)

    timestamps = [
        None,
        DST_GAP_TIME,
        *(datetime(2024, 3, day, 9, 15) for day in (1, 2, 3, 31)),
    ]
    feed = []
    for i in range(200):
        target_trip = rng.choice(trips[:60])
        merge_key = {
            name: target_trip[name]
            for name in ("medallion", "pickup_datetime")
            if i % 2
        }
        feed.append(
            make_message(
                3 * i,
                rng.choice(timestamps),
                **{**_make_edge_case_trip(rng), **merge_key},
            )
        )
    feed += rng.sample(feed, 30) + feed[:1] * 60
    rng.shuffle(feed)

    files = {
        "plain.csv": [HEADER, *_make_edge_case_lines(rng)],
        "_a b+c%20/ü=[1].csv": [""] * 45 + ["x,y,z", *_make_edge_case_lines(rng)],
        "007": [make_csv_line(), make_csv_line(), make_csv_line()],
        "header_only.csv": [HEADER],
        "blank.csv": ["", " "],
    }
    estimates = [
        {
            "estimate_id": estimate_id,
            "estimator": (
                estimator := rng.choice(
                    ["app", "app", "App", "constant", "silent", None]
                )
            ),
            "estimated_at": rng.choice(timestamps),
            "estimated_secs": (
                None
                if estimator == "silent"
                else rng.choice([None, NAN, 300.0, 610.5, 1200.0])
            ),
            "actual_secs": (
                700 if estimator == "constant" else rng.choice([None, 280, 600, 1500])
            ),
            "estimated_rate_code": (
                None if estimator == "silent" else rng.choice([None, 1, 1, 2, 9])
            ),
            "actual_rate_code": rng.choice([None, 1, 1, 2, -3]),
        }
        for estimate_id in range(300)
    ]
    return {
        "trips": trips,
        "trip_feed": feed,
        "excluded_drivers": [
            {"hack_license": licence}
            for licence in ("D2", "D2", None, "d1", " D3", "nobody", "")
        ],
        "trip_csv_lines": [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for file_name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "trip_estimates": estimates,
    }
