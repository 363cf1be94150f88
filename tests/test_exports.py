"""Tests for multiline CSV exports, checked against Python's CSV reader and hardcoded results."""

import csv
import io
import random
from itertools import groupby

import pytest

from layerwise.lineage import REJECTION_REASON, SOURCE_FILE, SOURCE_ORDER
from layerwise.operators.inference import MISSING_MARKERS
from layerwise.plans.layout import Layout
from layerwise.plans.per_file import refresh_each_file
from layerwise.presets import EXAMINATIONS
from layerwise.queries import refreshes
from layerwise.queries.tables import restore_landing
from layerwise.sources import exports
from layerwise.sources.landing import open_landing
from tests.helpers import collect_sorted_rows, run_sql, write_landing


def parse_with_csv_reader(text):
    """Return the non-missing fields of each data row, or an empty list if the file is rejected."""
    text = text.removeprefix("\ufeff")
    header = next((line for line in text.split("\n") if line.strip()), "")
    delimiter = ";" if header.count(";") > header.count(",") else ","
    try:
        reader = csv.reader(
            io.StringIO(text, newline="\n"), delimiter=delimiter, strict=True
        )
        columns, *rows = [row for row in reader if len(row) > 1 or "".join(row).strip()]
    except (csv.Error, ValueError):
        return []
    columns = [
        name.strip().lower().replace(" ", "_") or index
        for index, name in enumerate(columns)
    ]
    if len(set(columns)) < len(columns) or any(len(row) > len(columns) for row in rows):
        return []
    return [
        {k: v for k, v in zip(columns, row) if v not in MISSING_MARKERS} for row in rows
    ]


@pytest.mark.parametrize("block_bits", [0, 2, exports.BLOCK_BITS])
def test_arbitrary_fields_round_trip_across_blocks(
    spark, tmp_path, monkeypatch, block_bits
):
    monkeypatch.setattr(exports, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    files = {}
    expected = []
    for name, (delimiter, line_ending) in {
        "a.csv": (",", "\r\n"),
        "b.csv": (";", "\n"),
    }.items():
        fields = (
            "".join(rng.choices('x"",;\n\n\r ', k=rng.randrange(7))) for _ in range(900)
        )
        rows = list(zip(fields, fields, fields))
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, lineterminator=line_ending).writerows(
            ["abc", *rows]
        )
        files[name] = buffer.getvalue() + f'\n \n5" nail{delimiter}y'
        for row_number, row in enumerate([*rows, ('5" nail', "y", "")], start=1):
            expected.append((name, row_number, *(field or None for field in row)))
    with open_landing(spark, write_landing(tmp_path, files)) as landing:
        assert (
            collect_sorted_rows(
                exports.read_exports(landing).rows, *SOURCE_ORDER, *"abc"
            )
            == expected
        )


def test_sample_exports_match_python_csv_reader(spark, sample_dir):
    lines = collect_sorted_rows(run_sql(sample_dir, "FROM export_lines"))
    expected = [
        (
            name,
            row_number,
            float(row["age"]) if "age" in row else None,
            row.get("visit_note"),
        )
        for name, file_lines in groupby(lines, lambda line: line[0])
        for row_number, row in enumerate(
            parse_with_csv_reader("\n".join(text for *_, text in file_lines)), start=1
        )
    ]
    bronze_df = refreshes.bronze_ingest_inferred(spark, sample_dir)
    assert (
        collect_sorted_rows(bronze_df, *SOURCE_ORDER, "age", "visit_note") == expected
    )


def test_infers_types_from_all_values_of_ingested_files(spark, odd_dir):
    bronze_df = refreshes.bronze_ingest_inferred(spark, odd_dir)
    [(encoded_types,)] = set(collect_sorted_rows(bronze_df, "column_types"))
    types = dict(entry.split("=") for entry in encoded_types.split("|"))
    double_columns = [*EXAMINATIONS.columns, "device", "unnamed:_0"]
    assert types == dict.fromkeys(double_columns, "double") | {
        "sex": "bigint",
        "visit_note": "string",
    }
    assert list(types) == sorted(types) and bronze_df.count() == 12


def test_bad_file_does_not_block_other_files(spark, odd_dir, tmp_path):
    landing = restore_landing(spark, odd_dir, "export_lines")
    layout = Layout.under(str(tmp_path))
    outcomes = collect_sorted_rows(
        refresh_each_file(spark, landing, layout, EXAMINATIONS)
    )
    assert [[value for value in row if value is not None] for row in outcomes] == [
        ["_again.csv", "ok", 4, 1, 2, 1, 50.0, 55.5, 200.0, 120.0],
        ["blank.csv", "empty", 0],
        ["broken off.csv", "refused"],
        ["colliding.csv", "refused"],
        ["fraction.csv", "fractions", 2],
        ["good.csv", "ok", 4, 1, 2, 1, 50.0, 55.5, 200.0, 120.0],
        ["header only.csv", "empty", 0],
        ["invalid.csv", "no_valid_record", 1, 0, 0, 1],
        ["lacking.csv", "missing_columns", 1],
        ["long.csv", "refused"],
    ]
    successful_files = ("_again.csv", "good.csv")
    read_parquet = spark.read.parquet
    assert collect_sorted_rows(
        read_parquet(layout.gold), SOURCE_FILE, "patient_record_id", "age"
    ) == [(name, *record) for name in successful_files for record in [(1, 50), (2, 61)]]
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            read_parquet(layout.quarantine), REJECTION_REASON
        )
    ]
    assert reasons == ["invalid_sex;", "missing_chol;", "missing_chol;"]
    assert read_parquet(layout.silver).count() == 4
    assert spark.read.csv(layout.summary, header=True).count() == 16


def test_refresh_succeeds_when_all_files_are_rejected(spark, tmp_path):
    landing = write_landing(tmp_path / "in", {"a.csv": 'n\n"', "_b.csv": "n\n1"})
    outcomes_df = refresh_each_file(
        spark, landing, Layout.under(str(tmp_path)), EXAMINATIONS
    )
    assert collect_sorted_rows(
        outcomes_df.filter("outcome = 'refused'"), "file_name"
    ) == [("_b.csv",), ("a.csv",)]
