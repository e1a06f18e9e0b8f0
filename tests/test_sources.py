"""Tests for CSV reading and writing, the line archive, scratch directories and stored tables."""

import itertools
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from curbside.execution import run_concurrently
from curbside.operators.totals import merge_totals
from curbside.plans.upkeep import run_maintenance
from curbside.quality.validation import find_malformed_lines
from curbside.schema import LINE_SCHEMA, TRIP_COLUMNS
from curbside.sources import csv, files
from curbside.sources.archive import archive_deliveries, restore_deliveries
from curbside.sources.scratch import scratch_block, scratch_folder, shared_folder, stage
from curbside.sources.stored import StoredTable, read_stored, write_stored
from curbside.sources.tables import inline_table, read_table
from tests.comparing import assert_same_rows, settings
from tests.samples import HEADER, NAN, DST_GAP_TIME, make_df, make_csv_line, make_trip


def values(*records):
    return [tuple(record.values()) for record in records]


def test_malformed_fields_become_null_without_dropping_rows(spark, tmp_path):
    null_record = dict.fromkeys(TRIP_COLUMNS)
    # These lines are synthetic and intentionally malformed.
    cases = {
        make_csv_line(): make_trip(),
        make_csv_line() + ",extra": make_trip(),
        make_csv_line(rate_code="1.5", trip_distance=".85"): make_trip(
            rate_code=None, trip_distance=0.85
        ),
        make_csv_line(trip_distance="3f", pickup_datetime="2024"): make_trip(
            trip_distance=None, pickup_datetime=None
        ),
        make_csv_line(trip_distance="NaN", pickup_datetime=DST_GAP_TIME): make_trip(
            trip_distance=NAN, pickup_datetime=DST_GAP_TIME
        ),
        make_csv_line(medallion='"a,""b"""', vendor_id=" Ö "): make_trip(
            medallion='a,"b"', vendor_id=" Ö "
        ),
        "M9,D9": {**null_record, "medallion": "M9", "hack_license": "D9"},
        ",,,": null_record,
        "x,y,z": {
            **null_record,
            "medallion": "x",
            "hack_license": "y",
            "vendor_id": "z",
        },
    }
    (tmp_path / "a.csv").write_text(
        "\r\n".join(["", "  ", "x,y,z", "", *cases]), encoding="utf-8"
    )
    assert_same_rows(
        csv.read_trips(spark, str(tmp_path / "a.csv")), values(*cases.values())
    )


def test_invalid_timestamps_become_null_and_are_reported_as_malformed(spark, tmp_path):
    # These timestamps are intentionally malformed.
    timestamps = [
        "2024-03-01 10:00:00 EST",
        "2024" + " " * 15,
        "2024-3-1 10:00:00.0",
        "2024-02-30 10:00:00",
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(make_csv_line(pickup_datetime=ts) for ts in timestamps)])
    )
    assert_same_rows(
        csv.read_trips(spark, str(tmp_path)),
        values(make_trip(pickup_datetime=None)) * 4,
    )
    malformed_df = find_malformed_lines(
        archive_deliveries(spark, str(tmp_path))
    ).select("line_no", "bad_columns")
    assert_same_rows(
        malformed_df, [(line_no, "pickup_datetime") for line_no in range(2, 6)]
    )


def test_reads_tab_only_and_very_wide_lines(spark, tmp_path):
    # These lines are intentionally malformed. In b.csv, the tab-only line is treated as the header.
    wide_line = make_csv_line(medallion='"a,b"') + ",x" * 300_000
    (tmp_path / "a.csv").write_text("\n".join([HEADER, "\t", wide_line]))
    (tmp_path / "b.csv").write_text("\n".join([" ", "\t", make_csv_line()]))
    expected = values(
        dict.fromkeys(TRIP_COLUMNS) | {"medallion": "\t"},
        make_trip(medallion="a,b"),
        make_trip(),
    )
    assert_same_rows(csv.read_trips(spark, str(tmp_path)), expected)
    malformed_df = find_malformed_lines(
        archive_deliveries(spark, str(tmp_path))
    ).select("field_count", "bad_columns")
    assert_same_rows(malformed_df, [(1, ""), (300_014, "")])


def test_large_file_is_read_in_parallel_skipping_only_header(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "\n".join(make_csv_line(passenger_count=n) for n in range(300))
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, small_split_conf | {"spark.sql.files.openCostInBytes": 0}):
        rows = (
            csv.read_trips(spark, str(tmp_path))
            .selectExpr("passenger_count", "spark_partition_id()")
            .collect()
        )
    assert sorted(count for count, _ in rows) == sorted([*range(1, 300)] * 2)
    assert len({partition_id for _, partition_id in rows}) > 10


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv.read_trips(spark, str(tmp_path / "absent"))


def test_paths_with_special_characters_are_listed_and_read_individually(
    spark, tmp_path
):
    input_dir = tmp_path / "in box#1"
    names = ["a b+%20.csv", "day[1].csv", "day1.csv", "sub/{x}*.csv"]
    for name in names:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(f"{HEADER}\n{make_csv_line()}\n")
    assert csv.list_deliveries(spark, str(input_dir)) == sorted(names)
    for name in names:
        assert_same_rows(
            csv.read_deliveries(spark, str(input_dir), [name]).select("file_name"),
            [(Path(name).name,)],
        )


def test_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        ' pad "x" ',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "#",
        "Ü\U0001f695",
        "x" * 50_000,
    ]
    records = [make_trip(medallion=text, store_and_fwd_flag=text) for text in texts] + [
        dict.fromkeys(TRIP_COLUMNS)
    ]
    records += [
        make_trip(trip_distance=miles)
        for miles in (NAN, math.inf, -math.inf, 0.1 + 0.2, 1e-300, 1.7e308)
    ]
    records += [
        make_trip(
            pickup_datetime=DST_GAP_TIME,
            dropoff_datetime=datetime(1900, 1, 2, 3, 4, 5, 678_901),
        )
    ]
    export_dir = str(tmp_path / "export")
    csv.write_export(spark.range(5), export_dir)
    csv.write_export(
        make_df(spark, [*records, make_trip(vendor_id="")]).repartition(3), export_dir
    )

    exported_rows = csv.read_export(spark, export_dir).collect()
    assert sorted(repr(tuple(row)) for row in exported_rows) == sorted(
        map(repr, values(*records, make_trip(vendor_id=None)))
    )
    assert all(
        part.read_bytes().startswith(f"{HEADER}\n".encode())
        for part in Path(export_dir).glob("*.csv")
    )


@pytest.mark.parametrize("name", ["delivery.csv", ".git"])
def test_export_rejects_directory_with_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("precious")
    with pytest.raises(FileExistsError, match=name):
        csv.write_export(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "precious"


def test_repeated_restore_adds_only_new_files(spark, tmp_path):
    def make_archive(*names):
        return inline_table(
            spark,
            [(name, n, make_csv_line()) for name in names for n in (1, 2)],
            LINE_SCHEMA,
        )

    restore_deliveries(make_archive("a:1.csv", ""), str(tmp_path))
    restore_deliveries(make_archive("a:1.csv", "", "../b.csv"), str(tmp_path))
    file_names_df = csv.read_deliveries(spark, str(tmp_path)).select("file_name")
    assert_same_rows(file_names_df, [("a:1.csv",), ("",), ("../b.csv",)])


def test_archive_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "big.csv": [HEADER, "", *(make_csv_line(medallion=n) for n in range(200))],
        "late +1/big.csv": ["only"],
    }
    (tmp_path / "late +1").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        archive_df = archive_deliveries(spark, str(tmp_path))
    assert_same_rows(
        archive_df,
        [
            (name, n, line)
            for name in lines_by_file
            for n, line in enumerate(lines_by_file[name], start=1)
        ],
    )


def test_large_file_is_restored_in_small_chunks(spark, at_scale, odd_dir, tmp_path):
    restore_deliveries(
        read_table(spark, odd_dir, "trip_csv_lines"), str(tmp_path / "inbox")
    )
    chunks = list((tmp_path / "inbox").glob("*/file_name=plain.csv/*/*.txt"))
    assert len(chunks) > 3
    assert max(len(chunk.read_bytes().splitlines()) for chunk in chunks) <= 21


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_scratch_block_deletes_only_its_own_directories(spark):
    outer_dir = scratch_folder(spark, "outside")
    with scratch_block():
        inner_dirs = run_concurrently(
            spark, lambda label: scratch_folder(spark, label), ["a", "b"]
        )
        assert all(files.exists(spark, path) for path in inner_dirs)
    assert [files.exists(spark, path) for path in (outer_dir, *inner_dirs)] == [
        True,
        False,
        False,
    ]


def test_local_session_falls_back_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_folder(session) == shared_folder(session)
    assert Path(checkpoint_dirs[-1]).parent == tmp_path


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


class TestStoredTable:
    COLUMNS = "day string, total bigint"

    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: StoredTable(spark, str(tmp_path / "table"), self.COLUMNS, "day")

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: inline_table(spark, pairs, self.COLUMNS)

    @staticmethod
    def add(existing_df, new_df):
        return merge_totals(existing_df, new_df, ["day"])

    def test_inputs_are_ingested_exactly_once_across_runs(self, open_table, rows):
        assert open_table().read().count() == 0
        open_table().append(rows(("mon", 1)), ["a", "b"])
        open_table().append(rows(("mon", 1)), ["a", "b"])
        open_table().merge(rows(("mon", 1)), self.add, ["a"])
        assert open_table().pending(["a", "c"]) == ["c"]
        assert_same_rows(open_table().read(), [("mon", 1)])
        with pytest.raises(ValueError, match="already"):
            open_table().append(rows(("mon", 1)), ["a", "c"])

    def test_merge_rewrites_only_affected_partitions(self, open_table, rows):
        table = open_table()
        table.append(rows(("mon", 1), ("a/b: c", 2), (None, 3)))
        snapshot_df = table.read()
        unaffected_files = table.read(["mon"]).inputFiles()
        table.merge(rows(("a/b: c", 10), (None, 10), ("wed", 10)), self.add)
        assert_same_rows(
            table.read(), [("mon", 1), ("a/b: c", 12), (None, 13), ("wed", 10)]
        )
        assert table.read(["mon"]).inputFiles() == unaffected_files
        assert_same_rows(snapshot_df, [("mon", 1), ("a/b: c", 2), (None, 3)])
        assert len(table.unused_folders()) == 2

    def test_failure_before_commit_leaves_table_unchanged(
        self, open_table, rows, stop_at_commit
    ):
        open_table().append(rows(("mon", 1)))
        with stop_at_commit(1):
            open_table().merge(rows(("mon", 5)), self.add, ["a"])
        assert_same_rows(open_table().read(), [("mon", 1)])
        open_table().merge(rows(("mon", 5)), self.add, ["a"])
        assert_same_rows(open_table().read(), [("mon", 6)])

    def test_compaction_preserves_rows_and_processed_input_ids(self, open_table, rows):
        table = open_table()
        for batch_id in range(3):
            table.append(rows(("mon", batch_id)), [str(batch_id)])
        table.compact()
        assert len(open_table().read().inputFiles()) == 1
        assert_same_rows(open_table().read(), [("mon", 0), ("mon", 1), ("mon", 2)])
        assert open_table().pending(["0", "1", "2"]) == []

    def test_maintenance_deletes_only_files_from_current_run(
        self, spark, open_table, rows, monkeypatch, stop_at_commit
    ):
        table = open_table()
        table.append(rows(("mon", 1)))
        monkeypatch.setattr(files, "_named_in_this_run", set())
        (previous_run_dir,) = Path(table.path).glob("data/*/part=mon")
        (unrelated_dir := Path(table.path, "data", "notes", "part=mon")).mkdir(
            parents=True
        )
        table.merge(rows(("mon", 5)), self.add)
        with stop_at_commit(1):
            run_maintenance(spark, table.path)

        report = run_maintenance(spark, table.path)
        assert (report.before.files, report.after.files) == (3, 2)
        assert (
            report.left_over == [str(unrelated_dir), str(previous_run_dir)]
            and unrelated_dir.exists()
            and previous_run_dir.exists()
        )
        assert run_maintenance(spark, table.path).after == report.after
        assert_same_rows(open_table().read(), [("mon", 6)])


class TestCompactingUpserts:
    COLUMNS = "day string, cab string, version int, fare int"

    @pytest.fixture
    def table_of(self, spark, tmp_path):
        def build_table(base_rows, *batches):
            table = StoredTable(
                spark, str(tmp_path), self.COLUMNS, "day", ["day", "cab"], ["version"]
            )
            table.append(inline_table(spark, base_rows, self.COLUMNS))
            for batch in batches:
                table.upsert(inline_table(spark, batch, self.COLUMNS))
            return table

        return build_table

    @pytest.fixture
    def small_files(self, monkeypatch):
        monkeypatch.setattr("curbside.sources.stored.ROWS_PER_COMPACT_FILE", 10)

    def test_shuffles_once_when_changes_exceed_broadcast_threshold(
        self, at_scale, table_of, monkeypatch, capsys
    ):
        table = table_of(
            [("mon", str(n), None, 1) for n in range(9)],
            [("mon", str(n), 1, 2) for n in range(5, 12)],
        )
        original_write = table._write
        monkeypatch.setattr(
            table, "_write", lambda df, label: df.explain() or original_write(df, label)
        )
        table.compact()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
        assert_same_rows(table.read().groupBy("fare").count(), [(1, 5), (2, 7)])

    def test_preserves_rows_across_key_and_version_combinations(
        self, any_scale, small_files, table_of
    ):
        cases = list(
            itertools.product(
                ([], [None], [None] * 3, [1], [2], [3]), (None, 1, 2), (None, 2)
            )
        )
        base_rows = [
            ("mon", str(n), version, 0)
            for n, case in enumerate(cases)
            for version in case[0]
        ]
        batches = [
            [("mon", str(n), case[i], 1) for n, case in enumerate(cases)]
            for i in (1, 2)
        ]
        counts_by_key = {
            ("mon", None): 2,
            (None, "a"): 30,
            (None, None): 2,
            ("tue", "changed"): 30,
            ("tue", "left"): 30,
        }
        base_rows += [
            (*key, None, n % 7)
            for key, count in counts_by_key.items()
            for n in range(count)
        ]
        upsert_keys = [*counts_by_key.keys() - {("tue", "left")}, ("wed", "new")]
        table = table_of(
            base_rows,
            *(
                rows + [(*key, n, 9) for key in upsert_keys]
                for n, rows in enumerate(batches)
            ),
        )
        expected = table.read().collect()
        table.compact()
        assert_same_rows(table.read(), expected)

    def test_sizes_files_by_live_row_count_and_splits_skewed_keys(
        self, at_scale, small_files, table_of
    ):
        keys = [("mon", "replaced"), ("tue", "left"), ("wed", None)]
        table = table_of(
            [(*key, None, n) for key in keys for n in range(100)],
            [("mon", "replaced", 1, 0)],
        )
        table.upsert(
            inline_table(
                table.spark, [("mon", str(n), 1, 0) for n in range(9)], self.COLUMNS
            )
        )
        table.compact()
        assert len(table.read(["mon"]).inputFiles()) == 1
        for day in ("tue", "wed"):
            rows_per_file = [
                count
                for _, count in table.read([day])
                .groupBy(F.input_file_name())
                .count()
                .collect()
            ]
            assert sum(rows_per_file) == 100 and max(rows_per_file) <= 60


def test_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    snapshot_df = write_stored(spark.range(2), str(tmp_path))
    write_stored(spark.range(5, 6), str(tmp_path))
    assert_same_rows(read_stored(spark, str(tmp_path)), [(5,)])
    assert_same_rows(snapshot_df, [(0,), (1,)])
    with pytest.raises(FileNotFoundError):
        read_stored(spark, str(tmp_path / "absent"))


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_text(spark, str(tmp_path / "note"), "first ✓")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path / "note"), "second")
    assert files.read_text(spark, str(tmp_path / "note")) == "first ✓"
