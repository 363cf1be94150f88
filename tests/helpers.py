"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from layerwise.operators import components, joins, ordering, rule_tables
from layerwise.session import default_settings
from layerwise.sources.layers import create_small_dataframe

# A synthetic, valid exam record with typical values.
DEFAULT_EXAM = {
    "age": 50,
    "sex": 1,
    "cp": 0,
    "trestbps": 120,
    "chol": 200,
    "fbs": 0,
    "restecg": 1,
    "thalach": 150,
    "exang": 0,
    "oldpeak": 1.0,
    "slope": 1,
    "ca": 0,
    "thal": 2,
    "target": 1,
}
HEADER = ",".join(DEFAULT_EXAM)
NOON = datetime(2025, 1, 15, 12, tzinfo=UTC)


def make_exam(**overrides) -> dict:
    return DEFAULT_EXAM | overrides


def csv_line(**overrides) -> str:
    return ",".join(str(value) for value in make_exam(**overrides).values())


def make_exam_table(
    spark: SparkSession, rows: Iterable[dict], value_type: str = "bigint"
) -> DataFrame:
    """Build an exam DataFrame whose lineage columns default to consecutive lines of one file."""
    column_types = dict.fromkeys(DEFAULT_EXAM, value_type) | {
        "oldpeak": "string" if value_type == "string" else "double"
    }
    lineage_types = {
        "_source_file": "string",
        "_ingestion_timestamp_utc": "timestamp",
        "_source_row_number": "bigint",
    }
    records = []
    for row_number, row in enumerate(rows, start=1):
        values = [row[name] for name in DEFAULT_EXAM]
        if value_type == "string":
            values = [None if value is None else str(value) for value in values]
        lineage_values = (
            row.get("file", "a.csv"),
            row.get("at", NOON),
            row.get("row", row_number),
        )
        records.append((*values, *lineage_values))
    schema = ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in (column_types | lineage_types).items()
    )
    return create_small_dataframe(spark, records, schema)


def write_landing(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    if columns:
        table = table.select(list(columns))
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def _sort_key(row: Sequence) -> list:
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables of a data folder registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def large_data_strategies(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts, rule inlining and coalescing, and treat keys with three rows as hot."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, default_settings(spark, settings):
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 2)
        patch.setattr(ordering, "BLOCK_BITS", 3)
        patch.setattr(components, "FINAL_EDGES", 3)
        patch.setattr(rule_tables, "MAX_INLINED_RULES", 0)
        yield


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics of each of its tasks."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stage_tasks = [
        jvm_sc.statusStore().taskList(stage_id, 0, 2**31 - 1) for stage_id in stage_ids
    ]
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in stage_tasks
        for i in range(tasks.size())
    ]
