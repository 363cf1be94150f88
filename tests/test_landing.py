"""Tests for reading landing directories. The malformed files are synthetic test data."""

import csv
import gzip
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwise.errors import EmptyInputError
from layerwise.functions.delimited import count_fields, split_fields
from layerwise.lineage import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    ROW_NUMBER,
    SOURCE_FILE,
    SOURCE_ORDER,
)
from layerwise.operators import joins
from layerwise.plans.bronze import PROBLEM_REPORT_DIR, ingest_bronze
from layerwise.plans.lean import ingest_typed_bronze
from layerwise.presets import EXAMINATIONS
from layerwise.session import default_settings
from layerwise.sources import line_tables
from layerwise.sources.batches import BatchTable
from layerwise.sources.landing import open_landing
from layerwise.sources.layers import create_small_dataframe
from layerwise.sources.line_tables import write_files
from layerwise.streaming.layers import stream_bronze
from layerwise.streaming.runtime import Schedule
from tests.helpers import (
    HEADER,
    NOON,
    DEFAULT_EXAM,
    csv_line,
    collect_sorted_rows,
    write_landing,
)


def ingest(spark, tmp_path, files, **options):
    landing_dir = write_landing(tmp_path / "land ing", files)
    return ingest_bronze(spark, landing_dir, str(tmp_path / "bronze"), **options)


def test_csv_dialects_yield_identical_raw_values(spark, tmp_path, caplog):
    readable = {
        "plain.csv": 'age,note\n 50,"a,""b"";"\n\n \t\nNA,\n',
        "Semi colon+%41.CSV": '\ufeff Note ;AGE\r\n"a,""b"";"; 50\r\n\r\n"";NA',
        "2025/plain.csv": '\n"age","note"\n" 50","a,""b"";"\nNA\n',
    }
    unreadable = {
        "long.csv": "age\n1\n2,\n",
        "twice.csv": "age,Age \n1,2\n",
        "bare.csv": "age\n",
    }
    result = ingest(
        spark, tmp_path, readable | unreadable | {"nothing.csv": ""}, at=NOON
    )

    assert result.bronze.rows.columns == ["age", "note", *LINEAGE_COLUMNS]
    assert collect_sorted_rows(
        result.bronze.rows, *SOURCE_ORDER, "age", "note", INGESTED_AT
    ) == [
        (name, *row, NOON)
        for name in sorted(readable)
        for row in [(1, " 50", 'a,"b";'), (2, "NA", None)]
    ]
    rejections = [("long.csv", "long_lines"), ("twice.csv", "repeated_column_names")]
    assert collect_sorted_rows(result.refused_files) == rejections
    assert all(name in caplog.text for name, _ in rejections)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_preserves_row_order_across_file_splits(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    body = "".join(f"{n};x\n" + "\n" * (n % 7 == 0) for n in range(1, 5001))
    files = {
        "big.csv": "\n" * 5000 + "n;pad\n" + body,
        "bad end.csv": f"n;pad\n{body}1;2;3",
    }
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        result = ingest(spark, tmp_path, files)
    assert collect_sorted_rows(result.bronze.rows, ROW_NUMBER, "n") == [
        (n, str(n)) for n in range(1, 5001)
    ]


def test_raises_when_file_changes_between_read_passes(spark, tmp_path):
    landing_dir = write_landing(tmp_path, {"a.csv": "n\n123\n"})
    with open_landing(spark, landing_dir) as landing:
        df = landing.read_by_header().rows
        write_landing(tmp_path, {"a.csv": "n\n1\n2\n"})
        with pytest.raises(Exception, match="changed while it was read"):
            df.collect()


def test_landing_path_can_be_single_compressed_file(spark, tmp_path):
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b"n\n7\n"))
    result = ingest_bronze(
        spark, str(tmp_path / "one.csv.gz"), str(tmp_path / "bronze")
    )
    assert collect_sorted_rows(result.bronze.rows, SOURCE_FILE, "n") == [
        ("one.csv.gz", "7")
    ]


def test_preserves_unnamed_and_reserved_fields_as_json(spark, tmp_path):
    files = {"a.csv": "a.b,,_source_file,rare\n1,2,3,4\n", "b.csv": "a.b\n5\n"}
    df = ingest(spark, tmp_path, files).bronze.rows
    assert df.columns == ["a.b", "rare", "_other_fields", *LINEAGE_COLUMNS]
    first, second = collect_sorted_rows(df)
    assert (first[1], json.loads(first[2])) == ("4", {"": "2", "_source_file": "3"})
    assert second[:4] == ("5", None, None, "b.csv")


def test_preserves_all_values_from_wide_and_narrow_files(spark, tmp_path):
    wide_row = {f"lab_{n:03}": str(n) for n in range(500)} | {
        k: str(v) for k, v in DEFAULT_EXAM.items()
    }
    files = {
        "a.csv": f"{','.join(wide_row)}\n{','.join(wide_row.values())}",
        "b.csv": "visit_note\nfine",
    }
    batch_df = ingest(spark, tmp_path, files).bronze.rows
    sink = BatchTable(spark, f"{tmp_path}/streamed")
    schedule = Schedule(f"{tmp_path}/progress")
    stream_bronze(spark, str(tmp_path / "land ing"), sink, schedule).awaitTermination()
    for bronze_df in (batch_df, sink.read()):
        expected = [(None, *wide_row.values()), ("fine", *[None] * 514)]
        assert collect_sorted_rows(bronze_df, "visit_note", *wide_row) == expected


def test_problem_report_lists_skipped_and_suspect_files(spark, tmp_path, caplog):
    hidden_files = [".c.csv", "2025/_b.csv", "_b.csv", "x._COPYING_"]
    files = dict.fromkeys([*hidden_files, "_SUCCESS"], "n\n1")
    files |= {"open.csv": 'n;note\n1;"one\ntwo"', "closed.csv": 'n;note\n1;5" nail,"'}
    ingest(spark, tmp_path, files)
    report = dict(
        spark.read.parquet(f"{tmp_path}/bronze/{PROBLEM_REPORT_DIR}").collect()
    )
    assert report == dict.fromkeys(hidden_files, "hidden_name") | {"open.csv": None}
    assert "open.csv ends inside quotes" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 3


def test_infers_types_when_enabled(spark, tmp_path):
    files = {"a.csv": "whole,gappy,real,text\n1,2,3.5,NA\n +4,NA,inf,5 y\n"}
    df = ingest(spark, tmp_path, files, infer_types=True).bronze.rows.drop(
        *LINEAGE_COLUMNS
    )
    assert [sql_type for _, sql_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (1, 2.0, 3.5, None),
        (4, None, float("inf"), "5 y"),
    ]


@pytest.mark.parametrize("files", [{}, {"a.csv": "age\n\n"}, {"a.csv": "age\n1,2\n"}])
def test_raises_without_writing_when_no_rows_are_readable(spark, tmp_path, files):
    with pytest.raises(EmptyInputError):
        ingest(spark, tmp_path, files)
    assert not (tmp_path / "bronze").exists()


def test_rejects_missing_landing_dir_or_overlapping_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_bronze(spark, str(tmp_path / "absent"), str(tmp_path / "bronze"))
    with pytest.raises(ValueError, match="would replace"):
        ingest_bronze(
            spark, write_landing(tmp_path / "in", {"a.csv": "n\n1"}), str(tmp_path)
        )
    with pytest.raises(ValueError, match="would add files"):
        ingest_bronze(spark, str(tmp_path), str(tmp_path / "bronze"))


def test_does_not_overwrite_non_layer_directory(spark, tmp_path):
    write_landing(tmp_path / "bronze", {"notes.txt": "keep me"})
    with pytest.raises(ValueError, match="Will not replace"):
        ingest(spark, tmp_path, {"a.csv": "n\n1"})
    assert (tmp_path / "bronze" / "notes.txt").read_text() == "keep me"


def test_typed_ingest_maps_by_position_and_keeps_malformed_rows(spark, tmp_path):
    lines = [
        "ignored",
        csv_line(age='"61"') + ",surplus",
        "63.0,1",
        csv_line().replace(",", ";"),
    ]
    landing_dir = write_landing(
        tmp_path / "in", {"a.csv": "\n".join(lines), "b.csv": HEADER}
    )
    bronze = ingest_typed_bronze(
        spark, landing_dir, str(tmp_path / "bronze"), EXAMINATIONS
    )
    assert collect_sorted_rows(bronze.rows, ROW_NUMBER, "age", "sex", "oldpeak") == [
        (1, 61, 1, 1.0),
        (2, None, 1, None),
        (3, None, None, None),
    ]


def test_line_table_round_trips_through_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_tables, "PART_LINES", 29)
    line_counts = {
        "hot.csv": 300,
        "_a/b=%2F+c?.csv": 2,
        "x._COPYING_": 1,
        "": 3,
        "1-of-(a)": 1,
    }
    lines = [
        (
            name,
            line_number,
            ["", " \r", f'{line_number};"é"\r', "\ufeff50"][line_number % 4],
        )
        for name, line_count in line_counts.items()
        for line_number in range(1, line_count + 1)
    ]
    lines_df = create_small_dataframe(
        spark, lines[::-1], "file_name string, line_number long, line_text string"
    )
    write_files(lines_df, str(tmp_path / "files"))
    assert len(list(tmp_path.glob("files/*hot.csv*/part-*"))) > 4
    with open_landing(spark, str(tmp_path / "files")) as landing:
        assert collect_sorted_rows(landing.read_lines()) == sorted(lines)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a,;" \\é', max_size=5), min_size=1, max_size=5), min_size=50
    ),
    st.sampled_from(",;"),
)
def test_csv_writer_fields_round_trip(spark, records, delimiter):
    records = [*records, ['long "quoted", text;' * 3000]]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(records)
    lines = [(line, delimiter) for line in buffer.getvalue().splitlines()]
    parsed_df = create_small_dataframe(
        spark, lines, "text string, sep string"
    ).selectExpr(split_fields("text", "sep"), count_fields("text", delimiter))
    assert parsed_df.collect() == [(fields, len(fields)) for fields in records]
