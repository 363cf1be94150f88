"""Tests for streaming behavior across micro-batches, restarts and failures."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from layerwise import Field
from layerwise.errors import SchemaError
from layerwise.lineage import (
    INGESTED_AT,
    REJECTION_REASON,
    ROW_NUMBER,
    SILVER_PROCESSED_AT,
    SOURCE_FILE,
    SOURCE_ORDER,
)
from layerwise.presets import EXAMINATIONS
from layerwise.queries import streams
from layerwise.queries.tables import read_table
from layerwise.sources.batches import BatchTable
from layerwise.streaming import dedup, replay, resends
from layerwise.streaming.dedup import stream_recent_dedup
from layerwise.streaming.figures import stream_cohorts
from layerwise.streaming.layers import stream_bronze, stream_silver
from layerwise.streaming.runtime import Schedule, read_parquet_stream
from tests.helpers import (
    NOON,
    DEFAULT_EXAM,
    make_exam,
    make_exam_table,
    physical_plan,
    collect_sorted_rows,
    collect_task_metrics,
    write_landing,
)


class CrashingTable(BatchTable):
    """Raises after writing a batch, before the stream commits it to the checkpoint."""

    def write(self, rows, batch_id):
        super().write(rows, batch_id)
        raise OSError("a crash that is made up for the test")


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_source(rows, value_type):
        df = make_exam_table(spark, rows, value_type)
        df.coalesce(1).write.parquet(str(tmp_path / "inbox"), mode="append")
        return read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema)

    return append_to_source


def read_state_stores(spark, schedule):
    operator_dirs = sorted(Path(schedule.checkpoint_path, "state").iterdir())
    return [
        spark.read.load(
            schedule.checkpoint_path, "statestore", operatorId=operator_dir.name
        )
        for operator_dir in operator_dirs
    ]


def test_bronze_ingests_files_once_and_logs_rejected_files(
    spark, tmp_path, schedule, caplog
):
    bronze = BatchTable(spark, str(tmp_path / "bronze"))
    batches = [
        {"bad.csv": "a,a\n1,2"},
        {"z.csv": "age\n1\n\n2"},
        {"a.csv": "ward;age\nw;3"},
        {},
    ]
    for files in batches:
        landing_dir = write_landing(tmp_path / "landing", files)
        stream_bronze(spark, landing_dir, bronze, schedule).awaitTermination()
    assert collect_sorted_rows(
        bronze.read(), SOURCE_FILE, ROW_NUMBER, "age", "ward"
    ) == [
        ("a.csv", 1, "3", "w"),
        ("z.csv", 1, "1", None),
        ("z.csv", 2, "2", None),
    ]
    assert caplog.text.count("bad.csv") == 1


def test_silver_writes_records_exactly_once_after_crash(
    spark, tmp_path, schedule, deliver
):
    silver, quarantine = (
        BatchTable(spark, str(tmp_path / name)) for name in ("silver", "bad")
    )

    def run_stream(stream_df, sink):
        stream_silver(
            stream_df, sink, quarantine, EXAMINATIONS, schedule
        ).awaitTermination()

    run_stream(
        deliver([make_exam(file="z"), make_exam(chol="?", file="z")], "string"), silver
    )
    second_stream_df = deliver(
        [
            make_exam(age="50.0"),
            make_exam(chol=None),
            make_exam(age=60),
            make_exam(age=6.5),
        ],
        "string",
    )
    with pytest.raises(StreamingQueryException):
        run_stream(second_stream_df, CrashingTable(spark, silver.path))
    run_stream(second_stream_df, silver)

    assert collect_sorted_rows(silver.read(), "age", SOURCE_FILE) == [
        (50, "z"),
        (60, "a.csv"),
    ]
    assert len(set(collect_sorted_rows(silver.read(), SILVER_PROCESSED_AT))) == 2
    assert collect_sorted_rows(quarantine.read(), REJECTION_REASON) == [
        ("missing_age;",),
        ("missing_chol;",),
    ]
    [state_df] = read_state_stores(spark, schedule)
    assert state_df.count() == 4 and SOURCE_FILE not in state_df.schema.simpleString()


def test_cohort_aggregates_do_not_double_count_retried_batch(
    spark, tmp_path, schedule, deliver
):
    aggregates = BatchTable(spark, str(tmp_path / "figures"))

    def run_stream(stream_df, sink):
        stream_cohorts(
            stream_df,
            sink,
            EXAMINATIONS,
            schedule,
            cohort=["sex"],
            averages={"mean_age": "age"},
        ).awaitTermination()

    run_stream(deliver([make_exam(age=50)], "int"), aggregates)
    second_stream_df = deliver(
        [make_exam(age=50), make_exam(age=61), make_exam(age=61), make_exam(age=6)],
        "int",
    )
    with pytest.raises(StreamingQueryException):
        run_stream(second_stream_df, CrashingTable(spark, aggregates.path))
    run_stream(second_stream_df, aggregates)
    assert collect_sorted_rows(
        aggregates.read_latest(), "number_of_records", "mean_age"
    ) == [(2, 55.5)]


def test_upserts_remain_correct_across_snapshots(
    spark, tmp_path, schedule, deliver, monkeypatch
):
    monkeypatch.setattr(resends, "SNAPSHOT_EVERY", 2)
    table = BatchTable(spark, str(tmp_path / "table"))
    stale_time = NOON - timedelta(days=1)
    batches = [
        (
            [make_exam(row=1, age=51), make_exam(row=2, age=52)],
            [(1, 51, 1), (2, 52, 1)],
        ),
        (
            [make_exam(row=1, age=51), make_exam(row=1, age=53, at=stale_time)],
            [(1, 51, 2), (2, 52, 1)],
        ),
        ([make_exam(row=3, age=54)], [(1, 51, 2), (2, 52, 1), (3, 54, 1)]),
        ([make_exam(row=1, age=55)], [(1, 55, 3), (2, 52, 1), (3, 54, 1)]),
    ]
    for rows, expected in batches:
        resends_df = deliver(rows, "string").selectExpr("*", "BIGINT(age) AS resend_id")
        resends.stream_resends(
            resends_df, table, EXAMINATIONS, schedule
        ).awaitTermination()
        assert (
            collect_sorted_rows(
                resends.read_current_rows(table), ROW_NUMBER, "age", "version_count"
            )
            == expected
        )
    assert [state_df.count() for state_df in read_state_stores(spark, schedule)] == [
        3,
        5,
    ]


def test_deduplicates_arrow_batches_before_shuffle(spark, capsys):
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "IF(id % 3 = 0, NULL, id % 3) AS key", "id"
    )
    assert (
        collect_sorted_rows(dedup._deduplicate_arrow_batches(df, ["key"]), "key")
        == [(None,)] * 4 + [(1,)] * 4 + [(2,)] * 4
    )
    plan = physical_plan(dedup.deduplicate_stream(df, ["key"]), capsys)
    assert plan.index(") MapInArrow") < plan.index(") Exchange")


@pytest.mark.parametrize(
    ("deal", "options", "waves"),
    [
        (replay.replay_rows, (), 3),
        (replay.replay_rows_in_order, ("at", timedelta(days=7)), 12),
    ],
    ids=["unordered", "in_order"],
)
def test_replay_avoids_in_memory_sort(spark, tmp_path, deal, options, waves):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "id", "timestamp_seconds(id * 3600) AS at"
    )
    batch_dirs = []
    task_metrics = collect_task_metrics(
        spark, lambda: batch_dirs.extend(deal(df, str(tmp_path), *options))
    )
    assert max(metrics.peakExecutionMemory() for metrics in task_metrics) == 0
    assert len(batch_dirs) == waves and collect_sorted_rows(
        spark.read.parquet(*batch_dirs)
    ) == collect_sorted_rows(df)


def test_dedup_emits_record_again_after_state_expires(
    spark, tmp_path, schedule, deliver
):
    output = BatchTable(spark, str(tmp_path / "output"))
    for batch in [[(0, 50), (0, 50)], [(1, 50), (30, 60)], [(31, 50), (31, 60)]]:
        rows = [
            make_exam(age=age, row=day, at=NOON + timedelta(days=day))
            for day, age in batch
        ]
        stream_recent_dedup(
            deliver(rows, "int"),
            output,
            EXAMINATIONS,
            schedule,
            time_column=INGESTED_AT,
        ).awaitTermination()
    assert collect_sorted_rows(output.read(), ROW_NUMBER, "age") == [
        (0, 50),
        (30, 60),
        (31, 50),
    ]


def test_processing_time_dedup_keeps_late_records(spark, tmp_path, schedule, deliver):
    output = BatchTable(spark, str(tmp_path / "output"))
    for years, age in enumerate([50, 51, 52]):
        rows = [
            make_exam(age=50),
            make_exam(age=age, at=NOON - timedelta(days=365 * years)),
        ]
        stream_recent_dedup(
            deliver(rows, "int"), output, EXAMINATIONS, schedule
        ).awaitTermination()
    assert collect_sorted_rows(output.read(), "age") == [(50,), (51,), (52,)]


@pytest.mark.parametrize(
    ("folder", "days"), [("odd_dir", 1), ("odd_dir", 99), ("sample_dir", 20)]
)
def test_expiring_dedup_is_independent_of_batch_boundaries(
    spark, request, monkeypatch, folder, days
):
    monkeypatch.setattr(streams, "REPLAY_STEP", timedelta(days=days))
    data_dir = request.getfixturevalue(folder)
    columns = [INGESTED_AT, *SOURCE_ORDER, *DEFAULT_EXAM]
    source_df = read_table(spark, data_dir, "typed_records").replace(float("nan"), None)
    last_seen, expected = {}, []
    for row in collect_sorted_rows(source_df, *columns):
        ingested_at, dedup_key = row[0], row[3:]
        if dedup_key not in last_seen or ingested_at - last_seen[dedup_key] > timedelta(
            days=7
        ):
            expected.append(row)
        last_seen[dedup_key] = ingested_at
    assert (
        collect_sorted_rows(streams.stream_dedup_expiring(spark, data_dir), *columns)
        == expected
    )


def test_expiring_dedup_state_is_bounded(spark, tmp_path, schedule, deliver):
    output = BatchTable(spark, str(tmp_path / "output"))
    for month in range(5):
        stream_df = deliver(
            [make_exam(age=50 + month, at=NOON + timedelta(days=30 * month))], "int"
        )
        stream_recent_dedup(
            stream_df, output, EXAMINATIONS, schedule, time_column=INGESTED_AT
        ).awaitTermination()
    [state_df] = read_state_stores(spark, schedule)
    assert state_df.count() == 4 and output.read().count() == 5


def test_checkpoint_rejects_changed_field_bounds(spark, schedule):
    widened_fields = (Field("age", bounds=(0, 120)), *EXAMINATIONS.fields[1:])
    for _ in range(2):
        schedule.pin_fields(spark, EXAMINATIONS)
    with pytest.raises(SchemaError, match="another contract"):
        schedule.pin_fields(spark, replace(EXAMINATIONS, fields=widened_fields))


def test_batch_table_skips_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in (2, 10, 11):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    Path(table.folder(11), "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(2,), (10,)]
    assert collect_sorted_rows(table.read_latest()) == [(10,)]
