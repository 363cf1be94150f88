"""End-to-end tests of the incremental CLI commands, run in the order an operator would use."""

from datetime import UTC, datetime, timedelta

from layerwise.cli import main
from layerwise.lineage import SILVER_PROCESSED_AT, add_timestamp
from tests.helpers import (
    HEADER,
    csv_line,
    make_exam,
    make_exam_table,
    collect_sorted_rows,
    write_landing,
)


def test_batch_and_correction_reach_gold_with_stable_ids(spark, tmp_path):
    def run_cli(command, *option_names, **dir_by_option):
        dir_by_option |= {name: name for name in option_names}
        options = [
            f"--{option}={tmp_path / directory}"
            for option, directory in dir_by_option.items()
        ]
        assert main([command, *options]) == 0

    def read_rows(directory, *columns):
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / directory)), *columns
        )

    add_timestamp(
        make_exam_table(spark, [make_exam(age=70)]), SILVER_PROCESSED_AT
    ).write.parquet(str(tmp_path / "silver"))
    run_cli("start-gold", "silver", "gold")

    lines = [HEADER, csv_line(age=70), csv_line(age=60), csv_line(age=5)]
    write_landing(tmp_path / "landing", {"A.csv": "\n".join(lines)})
    run_cli("watch", "landing", "bronze", "progress")
    run_cli("merge-silver", "bronze", "silver", "quarantine")
    run_cli("append-gold", "gold", delivery="silver")

    tomorrow = datetime.now(UTC) + timedelta(days=1)
    corrected_df = make_exam_table(
        spark, [make_exam(age=50, file="A.csv", row=3, at=tomorrow)], "string"
    )
    corrected_df.selectExpr("1L AS resend_id", "*").write.parquet(
        str(tmp_path / "resends")
    )
    run_cli("upsert-bronze", "bronze", "resends", "output")
    run_cli(
        "replay-quarantine", "quarantine", "resends", "silver", "recovered", "remaining"
    )
    run_cli("append-gold", "gold", delivery="recovered")

    assert read_rows("output", "age") == [("50",), ("60",), ("70",)]
    assert read_rows("remaining") == []
    assert read_rows("gold", "patient_record_id", "age") == [(1, 70), (2, 60), (3, 50)]


def test_run_command_writes_builtin_query_output(spark, odd_dir, tmp_path):
    assert (
        main(["run", "layer_preview", f"--data={odd_dir}", f"--output={tmp_path}"]) == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 5
