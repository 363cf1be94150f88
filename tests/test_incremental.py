"""Tests that incremental jobs are idempotent and restartable."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from layerwise.lineage import (
    REJECTION_REASON,
    RESEND_ID,
    ROW_NUMBER,
    SILVER_PROCESSED_AT,
    SOURCE_FILE,
    add_timestamp,
)
from layerwise.operators.gate import assert_publishable
from layerwise.plans import incremental
from layerwise.plans.layout import Layout
from layerwise.plans.silver import get_rejected_records
from layerwise.presets import EXAMINATIONS
from layerwise.sources.batches import BatchTable
from tests.helpers import NOON, make_exam, make_exam_table, collect_sorted_rows

EARLIER = NOON - timedelta(days=1)
LATER = NOON + timedelta(days=1)


def make_resends(spark, rows):
    """Build a DataFrame of resends, using each row's age as its resend ID."""
    return make_exam_table(spark, rows, "string").withColumn(
        RESEND_ID, col("age").cast("long")
    )


def test_silver_merge_is_idempotent(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    add_timestamp(
        make_exam_table(spark, [make_exam(file="z")]), SILVER_PROCESSED_AT, EARLIER
    ).write.parquet(layout.silver)
    incoming_rows = [
        make_exam(age="50.0"),
        make_exam(age=60),
        make_exam(age=60),
        make_exam(age=6),
    ]
    make_exam_table(spark, incoming_rows, "string").write.parquet(layout.bronze)

    for processed_at in (NOON, LATER):
        merged_df = incremental.merge_into_silver(
            spark,
            layout.bronze,
            layout.silver,
            layout.quarantine,
            EXAMINATIONS,
            at=processed_at,
        )
        actual = collect_sorted_rows(
            merged_df, "age", SOURCE_FILE, ROW_NUMBER, SILVER_PROCESSED_AT
        )
        assert actual == [(50, "z", 1, EARLIER), (60, "a.csv", 2, NOON)]
        assert collect_sorted_rows(
            spark.read.parquet(layout.quarantine), REJECTION_REASON
        ) == [("out_of_range_age;",)]


def test_deduplicates_small_batch_against_large_silver_table(spark, tmp_path, caplog):
    layout = Layout.under(str(tmp_path))
    existing_df = make_exam_table(
        spark, [make_exam(chol=chol, oldpeak=-0.0) for chol in range(100, 200)], "int"
    )
    add_timestamp(existing_df, SILVER_PROCESSED_AT).write.parquet(layout.silver)
    incoming_rows = [make_exam(chol=chol, oldpeak=0) for chol in (199, 200)]
    make_exam_table(spark, incoming_rows, "string").withColumn(
        "ward", lit(1)
    ).write.parquet(layout.bronze)
    merged_df = incremental.merge_into_silver(
        spark, layout.bronze, layout.silver, layout.quarantine, EXAMINATIONS
    )
    assert collect_sorted_rows(merged_df, "chol") == [
        (chol,) for chol in range(100, 201)
    ]
    assert "not merged: ward" in caplog.text


def test_gold_ids_are_stable_across_interrupted_and_repeated_appends(spark, tmp_path):
    gold = BatchTable(spark, str(tmp_path))
    incremental.initialise_gold(
        make_exam_table(spark, [make_exam(age=70, file="z")]), gold, EXAMINATIONS
    )
    incoming_df = make_exam_table(
        spark, [make_exam(age=age) for age in (62, 70, 61, 62, 5)], "int"
    )
    # Simulate an append that failed mid-commit: partial output and no _SUCCESS marker.
    gold.write(
        gold.read().withColumns({"patient_record_id": lit(3), "age": lit(61)}), 1
    )
    Path(gold.folder(1), "_SUCCESS").unlink()

    for expected_count in (2, 0):
        assert (
            incremental.initialise_gold(incoming_df, gold, EXAMINATIONS).row_count == 1
        )
        assert (
            incremental.append_to_gold(incoming_df, gold, EXAMINATIONS).row_count
            == expected_count
        )
        assert collect_sorted_rows(gold.read(), "patient_record_id", "age") == [
            (1, 70),
            (2, 62),
            (3, 61),
        ]


def test_gold_append_validates_only_new_batch(spark, tmp_path, monkeypatch):
    gold = BatchTable(spark, str(tmp_path))
    validated_rows = []
    incremental.initialise_gold(
        make_exam_table(spark, [make_exam(age=70)]), gold, EXAMINATIONS
    )

    def spy(df, contract):
        validated_rows.extend(collect_sorted_rows(df, "patient_record_id", "age"))
        return assert_publishable(df, contract)

    monkeypatch.setattr("layerwise.plans.gold.assert_publishable", spy)
    incremental.append_to_gold(
        make_exam_table(spark, [make_exam(age=70), make_exam()]), gold, EXAMINATIONS
    )
    assert validated_rows == [(2, 50)]


def test_bronze_upsert_is_idempotent(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("bronze", "once", "twice")]
    resends_path = str(tmp_path / "resends")
    make_exam_table(
        spark, [make_exam(), make_exam(), make_exam()], "string"
    ).write.parquet(paths[0])
    messages = [
        make_exam(row=1, age=61, at=EARLIER),
        make_exam(row=2, age=62),
        make_exam(row=2, age=63),
    ]
    make_resends(spark, 2 * [*messages, make_exam(row=9, age=64)]).write.parquet(
        resends_path
    )

    for source_path, output_path in zip(paths, paths[1:]):
        upserted = incremental.upsert_bronze(
            spark, source_path, resends_path, output_path
        )
        assert collect_sorted_rows(upserted.rows, ROW_NUMBER, "age", RESEND_ID) == [
            (1, "50", None),
            (2, "63", 63),
            (3, "50", None),
            (9, "64", 64),
        ]
    with pytest.raises(ValueError, match="would replace"):
        incremental.upsert_bronze(spark, paths[0], resends_path, paths[0])


def test_replay_writes_recovered_rows_and_remaining_quarantine(spark, tmp_path):
    bronze_df = make_exam_table(
        spark, [make_exam(age=age) for age in range(1, 7)], "string"
    )
    silver_df = add_timestamp(
        make_exam_table(spark, [make_exam(age=40)]), SILVER_PROCESSED_AT
    )
    messages = [
        make_exam(row=1, age=60),
        make_exam(row=2, age="060"),
        make_exam(row=3, age=40),
        make_exam(row=4, age=61, sex=7),
        make_exam(row=5, age=62, at=EARLIER),
    ]
    quarantine_df = get_rejected_records(bronze_df, EXAMINATIONS)
    output_paths = str(tmp_path / "recovered"), str(tmp_path / "remaining")
    result = incremental.replay_quarantine(
        quarantine_df,
        make_resends(spark, messages),
        silver_df,
        *output_paths,
        EXAMINATIONS
    )

    outcomes = [
        "recovered",
        "duplicate",
        "duplicate",
        "still_rejected",
        "not_resent",
        "not_resent",
    ]
    assert collect_sorted_rows(result.outcomes, ROW_NUMBER, "outcome") == list(
        enumerate(outcomes, start=1)
    )
    assert result.recovered.rows.dtypes == silver_df.dtypes
    assert collect_sorted_rows(result.recovered.rows, ROW_NUMBER, "age") == [(1, 60)]
    assert result.remaining.rows.dtypes == quarantine_df.dtypes
    assert collect_sorted_rows(
        result.remaining.rows, ROW_NUMBER, "age", REJECTION_REASON
    ) == [
        (4, 61, "invalid_sex;"),
        (5, 5, "out_of_range_age;"),
        (6, 6, "out_of_range_age;"),
    ]
