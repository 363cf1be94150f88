"""Validation against rule sets that are defined in a table instead of in code.

The table has one row per rule: `rule_id`, `rule_set`, `column_name`, `rule_kind` (`required`,
`domain` or `range`), `allowed_values`, `min_value` and `max_value`. Rules of another kind or on an
unknown column are ignored. A small table is inlined as expressions, so that validation needs no
shuffle. A larger one is joined to the unpivoted input instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from layerwise.contract import Between, OneOf, Required, Rule, TableContract
from layerwise.functions.sql import (
    array_literal,
    literal,
    count_occurrences,
    quoted,
    stack_rows,
)
from layerwise.lineage import REJECTION_REASON
from layerwise.operators.columns import nan_to_null
from layerwise.operators.dedup import keep_any
from layerwise.operators.features import melt
from layerwise.operators.joins import apply_join_hint
from layerwise.operators.rules import passes_all_rules, reason
from layerwise.sources.scratch import stage_with_metrics

MAX_INLINED_RULES = 200

# Tag prefix for each rule kind, in the order that tags appear in a rejection reason.
_TAG_PREFIXES = {"required": "missing_", "domain": "invalid_", "range": "out_of_range_"}


def validate(
    rows: DataFrame,
    rule_table: DataFrame,
    columns: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Return one row per rule set and failing row, with the `failed_rules` count and the reason."""
    rule_sets = _collect_rules_if_small(rule_table, columns)
    if not rule_sets:
        return _validate_by_join(rows, rule_table, columns, row_key)
    reasons = ", ".join(reason(rows, rules) for rules in rule_sets.values())
    return (
        rows.selectExpr(*map(quoted, row_key), f"array({reasons}) AS reasons")
        .selectExpr(
            *map(quoted, row_key),
            f"posexplode_outer(reasons) AS (set_index, {REJECTION_REASON})",
        )
        .filter(col(REJECTION_REASON) != "")
        .selectExpr(
            f"{array_literal(rule_sets)}[set_index] AS rule_set",
            *map(quoted, row_key),
            f"{count_occurrences(REJECTION_REASON, ';')} AS failed_rules",
            REJECTION_REASON,
        )
    )


def compare_with_contract(
    rows: DataFrame, rule_table: DataFrame, contract: TableContract
) -> DataFrame:
    """Count the distinct records on which each rule set agrees and disagrees with the contract."""
    records = nan_to_null(rows.select(*contract.columns), contract.columns)
    records = keep_any(records, contract.fields)
    records = records.selectExpr(
        "*", f"{passes_all_rules(records, contract.rules)} AS is_valid"
    )
    if rule_sets := _collect_rules_if_small(rule_table, contract.columns):
        failure_counts = _count_failures_inline(records, rule_sets)
    else:
        failure_counts = _count_failures_by_join(records, rule_table, contract.columns)
    return failure_counts.selectExpr(
        "rule_set",
        "valid - valid_failing AS passes_both",
        "invalid_failing AS fails_both",
        "valid_failing AS newly_rejected",
        "invalid - invalid_failing AS newly_admitted",
    )


def _collect_rules_if_small(
    rule_table: DataFrame, columns: Sequence[str]
) -> dict[str, list[Rule]] | None:
    rule_rows = rule_table.take(MAX_INLINED_RULES + 1)
    if len(rule_rows) > MAX_INLINED_RULES:
        return None
    rule_sets = {row.rule_set: [] for row in rule_rows}
    applicable = [
        row
        for row in rule_rows
        if row.rule_kind in _TAG_PREFIXES and row.column_name in columns
    ]
    for row in sorted(
        applicable, key=lambda r: (list(_TAG_PREFIXES).index(r.rule_kind), r.rule_id)
    ):
        rule_sets[row.rule_set].append(_parse_rule(row))
    return rule_sets


def _parse_rule(row: Row) -> Rule:
    if row.rule_kind == "required":
        return Required(row.column_name)
    if row.rule_kind == "domain":
        values = (value for value in row.allowed_values or () if value is not None)
        return OneOf(row.column_name, tuple(values))
    bounds = (row.min_value, row.max_value)
    low, high = (
        None if bound is None or math.isnan(bound) else bound for bound in bounds
    )
    return Between(row.column_name, low, high)


def _validate_by_join(
    rows: DataFrame,
    rule_table: DataFrame,
    columns: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    is_violated = """CASE rule_kind
        WHEN 'required' THEN value IS NULL
        WHEN 'domain' THEN value IS NOT NULL AND array_contains(allowed_values, value) IS NOT TRUE
        WHEN 'range' THEN value < nanvl(min_value, NULL) OR value > nanvl(max_value, NULL)
    END"""
    kind_position = f"INT(array_position({array_literal(_TAG_PREFIXES)}, rule_kind))"
    tag = f"concat(get({array_literal(_TAG_PREFIXES.values())}, {kind_position} - 1), column_name, ';')"
    sorted_tags = f"sort_array(collect_list(struct({kind_position} AS kind, rule_id, {tag} AS tag))).tag"
    return (
        melt(nan_to_null(rows, columns), columns, "column_name", *row_key)
        .join(apply_join_hint(rule_table), "column_name")
        .filter(is_violated)
        .groupBy("rule_set", *row_key)
        .agg(
            expr("INT(count(*)) AS failed_rules"),
            expr(f"array_join({sorted_tags}, '') AS {REJECTION_REASON}"),
        )
    )


def _count_failures_inline(
    records: DataFrame, rule_sets: dict[str, list[Rule]]
) -> DataFrame:
    predicates = [
        (literal(name), passes_all_rules(records, rules))
        for name, rules in rule_sets.items()
    ]
    return (
        records.selectExpr("is_valid", stack_rows(predicates, "rule_set", "is_passed"))
        .groupBy("rule_set")
        .agg(
            expr("count_if(is_valid) AS valid"),
            expr("count_if(NOT is_valid) AS invalid"),
            expr("count_if(is_valid AND NOT is_passed) AS valid_failing"),
            expr("count_if(NOT is_valid AND NOT is_passed) AS invalid_failing"),
        )
    )


def _count_failures_by_join(
    records: DataFrame, rule_table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    records, totals = stage_with_metrics(
        records, valid="count_if(is_valid)", invalid="count_if(NOT is_valid)"
    )
    failures = _validate_by_join(records, rule_table, columns, records.columns)
    return (
        failures.select("rule_set", "is_valid")
        .unionByName(rule_table.select("rule_set"), allowMissingColumns=True)
        .groupBy("rule_set")
        .agg(
            expr("count_if(is_valid) AS valid_failing"),
            expr("count_if(NOT is_valid) AS invalid_failing"),
        )
        .withColumns({name: lit(total) for name, total in totals.asDict().items()})
    )
