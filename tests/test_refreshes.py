"""Whole refreshes and single layer jobs, on a dirty file that is made up for the tests."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerwise.cli import main
from layerwise.errors import (
    EmptyInputError,
    FractionError,
    QualityGateError,
    RefreshError,
    SchemaError,
)
from layerwise.lineage import (
    GOLD_PROCESSED_AT,
    LINEAGE_COLUMNS,
    REJECTION_REASON,
    ROW_NUMBER,
    SILVER_PROCESSED_AT,
)
from layerwise.operators.profiles import summarise_long, summarise_wide
from layerwise.plans.audited import run_audited_refresh
from layerwise.plans.bronze import ingest_bronze
from layerwise.plans.gold import build_gold, publish_gold
from layerwise.plans.layout import Layout
from layerwise.plans.lean import clean_records, run_lean_refresh
from layerwise.plans.silver import FunnelCounts, build_silver
from layerwise.presets import EXAMINATIONS
from layerwise.queries.tables import read_table
from tests.helpers import (
    HEADER,
    DEFAULT_EXAM,
    csv_line,
    make_exam,
    make_exam_table,
    collect_sorted_rows,
    write_landing,
)

DIRTY_LINES = [
    HEADER + ",Ward Code",
    csv_line() + ",first",
    csv_line() + ",second",
    csv_line(age="50.0"),
    csv_line(chol=""),
    csv_line(chol="?"),
    csv_line(sex=2),
    csv_line(age=17),
    csv_line(age=101, ca="", thal=7),
    "18,0,0,50,50,0,0,40,0,0,0,0,0,0",
    "100,1,3,250,700,1,2,250,1,10,2,4,3,1",
    csv_line(oldpeak="NaN"),
    csv_line(oldpeak=10.1),
]


def write_landing_lines(base_dir: Path, lines: list[str]) -> str:
    return write_landing(base_dir / "landing", {"exams.csv": "\n".join(lines)})


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refreshed")
    layout = Layout.under(str(base_dir))
    return layout, run_audited_refresh(
        spark, write_landing_lines(base_dir, DIRTY_LINES), layout, EXAMINATIONS
    )


@pytest.fixture
def layout(tmp_path):
    return Layout.under(str(tmp_path))


def test_funnel_and_quarantine_reconcile_with_bronze(refreshed):
    _, result = refreshed
    assert result.silver.funnel == FunnelCounts(12, 3, 3, 6, missing_cells=4)
    assert collect_sorted_rows(
        result.silver.quarantine.rows, ROW_NUMBER, REJECTION_REASON
    ) == [
        (4, "missing_chol;"),
        (6, "invalid_sex;"),
        (7, "out_of_range_age;"),
        (8, "missing_ca;invalid_thal;out_of_range_age;"),
        (11, "missing_oldpeak;"),
        (12, "out_of_range_oldpeak;"),
    ]


def test_silver_deduplication_keeps_first_row_with_extra_columns(refreshed):
    silver_df = refreshed[1].silver.silver.rows
    assert silver_df.columns == [
        *DEFAULT_EXAM,
        "ward_code",
        *LINEAGE_COLUMNS,
        SILVER_PROCESSED_AT,
    ]
    assert collect_sorted_rows(silver_df, ROW_NUMBER, "ward_code") == [
        (1, "first"),
        (9, None),
        (10, None),
    ]
    assert len(set(collect_sorted_rows(silver_df, SILVER_PROCESSED_AT))) == 1


def test_gold_ids_follow_file_order(refreshed):
    gold_df = refreshed[1].gold.gold.rows
    assert len(gold_df.columns) == 21
    assert collect_sorted_rows(gold_df.drop(*DEFAULT_EXAM, GOLD_PROCESSED_AT)) == [
        (1, "50_59", "elevated", "borderline_high", 0, 0),
        (2, "under_40", "normal", "desirable", 1, 0),
        (3, "70_plus", "hypertensive_crisis", "high", 0, 4),
    ]


def test_summary_is_written_as_single_csv_file(refreshed):
    (summary_file,) = Path(refreshed[0].summary).glob("*.csv")
    assert summary_file.read_text().splitlines() == [
        "metric,value",
        "number_of_records,3.0",
        "number_of_features,13.0",
        "target_0_count,1.0",
        "target_1_count,2.0",
        "target_1_percentage,66.67",
        "average_age,56.0",
        "average_cholesterol,316.67",
        "average_resting_blood_pressure,140.0",
    ]


def test_long_and_wide_summaries_round_ties_differently(spark):
    gold_df = make_exam_table(spark, [make_exam(age=54)] * 7 + [make_exam(age=55)])
    assert dict(summarise_long(gold_df, EXAMINATIONS).collect())["average_age"] == 54.12
    assert summarise_wide(gold_df, EXAMINATIONS).first().average_age == 54.13


def test_downstream_layers_are_preserved_on_failure_and_overwritten_on_success(
    spark, tmp_path, layout
):
    for stale_path in (layout.silver, layout.quarantine, layout.gold):
        spark.range(7).write.parquet(stale_path)
    landing_dir = write_landing_lines(tmp_path, [HEADER, csv_line(age=63.5)])
    with pytest.raises(RefreshError, match="silver layer.*age: 63.5") as exc_info:
        run_audited_refresh(spark, landing_dir, layout, EXAMINATIONS)
    assert isinstance(exc_info.value.__cause__, FractionError)
    assert (
        spark.read.parquet(layout.silver, layout.quarantine, layout.gold).count() == 21
    )

    run_audited_refresh(
        spark, write_landing_lines(tmp_path, [HEADER, csv_line()]), layout, EXAMINATIONS
    )
    assert spark.read.parquet(layout.quarantine).select(REJECTION_REASON).count() == 0
    assert spark.read.parquet(layout.gold).count() == 1


def test_silver_is_empty_and_gold_fails_without_valid_records(spark, tmp_path, layout):
    with pytest.raises(RefreshError) as exc_info:
        run_audited_refresh(
            spark,
            write_landing_lines(tmp_path, [HEADER, csv_line(age=1)]),
            layout,
            EXAMINATIONS,
        )
    assert exc_info.value.layer == "gold"
    assert spark.read.parquet(layout.silver).count() == 0
    assert not Path(layout.gold).exists()


def test_column_missing_from_all_files_fails_silver_before_any_write(
    spark, tmp_path, layout
):
    lines = [HEADER.removesuffix(",target"), csv_line().removesuffix(",1")]
    with pytest.raises(RefreshError, match="silver layer.*absent: target"):
        run_audited_refresh(
            spark, write_landing_lines(tmp_path, lines), layout, EXAMINATIONS
        )
    assert not Path(layout.silver).exists() and not Path(layout.quarantine).exists()


def test_bronze_schema_inference_does_not_change_silver(
    spark, tmp_path, layout, refreshed
):
    ingest_bronze(
        spark,
        write_landing_lines(tmp_path, DIRTY_LINES),
        layout.bronze,
        infer_types=True,
    )
    result = build_silver(
        spark, layout.bronze, layout.silver, layout.quarantine, EXAMINATIONS
    )
    expected = refreshed[1].silver
    assert result.funnel == expected.funnel
    assert collect_sorted_rows(
        result.silver.rows, *DEFAULT_EXAM
    ) == collect_sorted_rows(expected.silver.rows, *DEFAULT_EXAM)


def test_layers_without_lineage_fall_back_to_storage_order(spark, layout):
    Path(layout.bronze).mkdir()
    for name, ages in {"a!.parquet": [60, 71, 61], "a b.parquet": [71, 70, 71]}.items():
        pq.write_table(
            pa.Table.from_pylist([make_exam(age=n) for n in ages]),
            f"{layout.bronze}/{name}",
        )
    build_silver(spark, layout.bronze, layout.silver, layout.quarantine, EXAMINATIONS)
    for source, ages in {
        layout.silver: [71, 70, 60, 61],
        layout.bronze: [71, 70, 71, 60],
    }.items():
        gold_df = build_gold(
            spark, source, layout.gold, layout.summary, EXAMINATIONS
        ).gold.rows
        assert collect_sorted_rows(gold_df, "patient_record_id", "age")[:4] == list(
            enumerate(ages, start=1)
        )


def test_refresh_does_not_resume_from_partially_written_layer(spark, layout):
    make_exam_table(spark, [DEFAULT_EXAM], "string").write.parquet(layout.bronze)
    Path(layout.bronze, "_SUCCESS").unlink()
    with pytest.raises(RefreshError, match="No completely written layer"):
        run_audited_refresh(spark, None, layout, EXAMINATIONS, start_at="silver")


@pytest.mark.parametrize("build", [build_silver, build_gold])
def test_job_rejects_missing_empty_or_incomplete_input_layer(spark, layout, build):
    args = (spark, layout.bronze, layout.silver, layout.summary, EXAMINATIONS)
    with pytest.raises(FileNotFoundError):
        build(*args)
    Path(layout.bronze).mkdir()
    with pytest.raises(EmptyInputError):
        build(*args)
    make_exam_table(spark, []).write.parquet(layout.bronze, mode="overwrite")
    with pytest.raises(EmptyInputError):
        build(*args)
    make_exam_table(spark, [DEFAULT_EXAM]).drop("chol", "thal").write.parquet(
        layout.bronze, mode="overwrite"
    )
    with pytest.raises(SchemaError, match="chol, thal"):
        build(*args)


@pytest.mark.parametrize(
    "rows, message",
    [
        (
            [make_exam(row=1, oldpeak=math.nan), make_exam(row=1, target=2)],
            r"not_null .*\(oldpeak: 1\)",
        ),
        (
            [make_exam(row=1), make_exam(row=1, target=2)],
            r"unique_id .*\(patient_record_id: 1\)",
        ),
        (
            [make_exam(row=1), make_exam(row=65, target=2)],
            r"label_domain .*\(target: 1\)",
        ),
    ],
)
def test_first_failed_quality_check_blocks_gold_write(spark, layout, rows, message):
    candidate_df = make_exam_table(spark, rows).withColumnRenamed(
        ROW_NUMBER, "patient_record_id"
    )
    with pytest.raises(QualityGateError, match=message):
        publish_gold(candidate_df, layout.gold, EXAMINATIONS)
    assert not Path(layout.gold).exists()


def test_lean_refresh_matches_audited_refresh(spark, tmp_path, layout, refreshed):
    result = run_lean_refresh(
        spark, write_landing_lines(tmp_path, DIRTY_LINES), layout, EXAMINATIONS
    )
    shapes = [
        (layer.row_count, len(layer.rows.columns))
        for layer in (result.bronze, result.silver)
    ]
    assert shapes == [(12, 17), (3, 18)]
    audited_df = refreshed[1].gold.gold.rows
    ignored_columns = ("patient_record_id", GOLD_PROCESSED_AT)
    assert collect_sorted_rows(
        result.gold.rows.drop(*ignored_columns)
    ) == collect_sorted_rows(audited_df.drop(*ignored_columns))
    assert (
        len(
            {
                i
                for (i,) in collect_sorted_rows(result.gold.rows, "patient_record_id")
                if i > 0
            }
        )
        == 3
    )
    assert collect_sorted_rows(result.summary) == [(3, 56.0, 316.67, 140.0, 66.67)]


def test_lean_refresh_accepts_empty_input(spark, tmp_path, layout):
    result = run_lean_refresh(
        spark, write_landing_lines(tmp_path, [HEADER]), layout, EXAMINATIONS
    )
    assert collect_sorted_rows(result.summary) == [(0, None, None, None, None)]


def test_lean_cleaning_returns_subset_of_input_and_is_idempotent(spark, odd_dir):
    typed_df = read_table(spark, odd_dir, "typed_records")
    cleaned_df = clean_records(typed_df.repartition(4), EXAMINATIONS)
    assert set(collect_sorted_rows(cleaned_df.drop(SILVER_PROCESSED_AT))) < set(
        collect_sorted_rows(typed_df)
    )
    assert clean_records(cleaned_df, EXAMINATIONS).count() == cleaned_df.count()


def test_cli_runs_each_layer(spark, tmp_path, layout, capsys):
    landing_dir = write_landing_lines(tmp_path, DIRTY_LINES)
    paths = vars(layout) | {"landing": landing_dir, "report": tmp_path / "check"}

    def run_cli(command, *options):
        return main([command, *(f"--{option}={paths[option]}" for option in options)])

    write_landing(Path(landing_dir), {"short.csv": "age\n63.5,1\n"})
    assert run_cli("check-landing", "landing", "report") == 0
    stdout = capsys.readouterr().out
    assert "short.csv" in stdout and "exams.csv" not in stdout

    assert run_cli("gold", "silver", "gold", "summary") == 1
    assert run_cli("bronze", "landing", "bronze") == 0
    assert run_cli("silver", "bronze", "silver", "quarantine") == 0
    assert main(["refresh", f"--output={tmp_path}", "--start-at=gold"]) == 0
    assert "316.67" in capsys.readouterr().out
