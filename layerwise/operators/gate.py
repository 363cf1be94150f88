"""Data quality checks that must pass before writing to the Gold layer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from layerwise.contract import TableContract
from layerwise.errors import QualityGateError
from layerwise.functions.sql import quoted
from layerwise.operators.columns import is_missing
from layerwise.operators.joins import prefilter_by_keys
from layerwise.sources.scratch import stage


class CheckResult(NamedTuple):
    """The result of one check on one column."""

    name: str
    column: str
    violations: int


class GateReport(NamedTuple):
    """The number of rows checked and the result of every check, in evaluation order."""

    row_count: int
    checks: list[CheckResult]


def run_checks(df: DataFrame, contract: TableContract) -> GateReport:
    """Count `not_null`, `unique_id` and `label_domain` violations in a single pass."""
    row_count, violations = count_violations(df, contract).first()
    checks = zip(_build_bitmap_word_checks(df, contract), violations, strict=True)
    return GateReport(
        row_count, [CheckResult(*check, count) for check, count in checks]
    )


def count_violations(
    df: DataFrame, contract: TableContract, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `row_count` and its number of `violations` per check.

    Distinct ids are counted exactly using a bitmap with 64 consecutive ids per word, so contiguous
    ids shuffle only 1/64 of the rows. All null ids count as one distinct id.
    """
    count_exprs = _build_bitmap_word_checks(df, contract).values()
    total_exprs = (
        f"coalesce(sum(found[{index}]), 0)" for index in range(len(count_exprs))
    )
    return (
        df.groupBy(*group_cols, expr(f"shiftright({quoted(contract.id_column)}, 6)"))
        .agg(
            F.count("*").alias("size"),
            expr(f"array({', '.join(count_exprs)}) AS found"),
        )
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(size), 0) AS row_count"),
            expr(f"array({', '.join(total_exprs)}) AS violations"),
        )
    )


def _build_bitmap_word_checks(
    df: DataFrame, contract: TableContract
) -> dict[tuple[str, str], str]:
    record_id = quoted(contract.id_column)
    check_exprs = {
        ("not_null", name): f"count_if({is_missing(df, name)})" for name in df.columns
    }
    distinct_ids = (
        f"coalesce(bit_count(bit_or(shiftleft(1L, INT({record_id} & 63)))), 1)"
    )
    check_exprs["unique_id", contract.id_column] = f"count(*) - {distinct_ids}"
    if contract.label:
        is_binary = f"{quoted(contract.label)} IN (0, 1)"
        check_exprs["label_domain", contract.label] = (
            f"count_if(({is_binary}) IS NOT TRUE)"
        )
    return check_exprs


def assert_publishable(df: DataFrame, contract: TableContract) -> GateReport:
    """Return the report if all checks pass, or raise `QualityGateError` for the first failure."""
    report = run_checks(df, contract)
    if failed := [check for check in report.checks if check.violations]:
        check_name = failed[0].name
        counts = ", ".join(
            f"{check.column}: {check.violations}"
            for check in failed
            if check.name == check_name
        )
        raise QualityGateError(
            f"The check {check_name} failed ({counts})", report.checks
        )
    return report


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that violate uniqueness; `distinct_rows` is 1 for exact duplicates.

    Keys are counted first so that, when few are duplicated, only their rows are shuffled in full.
    """
    key_counts = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_copies"))
    return (
        prefilter_by_keys(df, stage(key_counts.filter("_copies > 1")), keys)
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*map(quoted, keys))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )
