"""Row validation against data quality rules. Each operator is one projection or filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from layerwise.contract import Required, Rule
from layerwise.functions.sql import all_of, any_of, isolate_codegen, literal
from layerwise.lineage import REJECTION_REASON
from layerwise.operators.columns import is_missing

_TAGS_PER_METHOD = 32


def violates_rule(df: DataFrame, rule: Rule) -> str:
    """Return a SQL predicate for rows that violate the rule. It never evaluates to null."""
    missing = is_missing(df, rule.column)
    return (
        missing
        if isinstance(rule, Required)
        else f"(NOT {missing} AND NOT {rule.accepts})"
    )


def violates_any_rule(
    df: DataFrame, rules: Sequence[Rule], rule_type: type | None = None
) -> str:
    """Return a SQL predicate for rows that violate any rule, optionally limited to `rule_type`."""
    return any_of(
        violates_rule(df, rule)
        for rule in rules
        if rule_type is None or isinstance(rule, rule_type)
    )


def passes_all_rules(df: DataFrame, rules: Sequence[Rule]) -> str:
    """Return a SQL predicate for rows that pass every rule, in a form that allows Parquet pushdown."""
    required_columns = {rule.column for rule in rules if isinstance(rule, Required)}

    def build_predicate(rule: Rule) -> str:
        missing = is_missing(df, rule.column)
        if isinstance(rule, Required):
            return f"NOT {missing}"
        return (
            rule.accepts
            if rule.column in required_columns
            else f"{missing} OR {rule.accepts}"
        )

    return all_of(map(build_predicate, rules))


def reason(df: DataFrame, rules: Sequence[Rule]) -> str:
    """Return SQL for the semicolon-terminated tags of all violated rules; empty for a valid row."""
    tags = [
        f"IF({violates_rule(df, rule)}, {literal(rule.tag + ';')}, NULL)"
        for rule in rules
    ]
    chunks = [
        isolate_codegen(
            f"concat_ws('', {', '.join(tags[start : start + _TAGS_PER_METHOD])})"
        )
        for start in range(0, len(tags), _TAGS_PER_METHOD)
    ]
    return f"concat({', '.join(chunks)})" if chunks else "''"


def add_rejection_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `REJECTION_REASON` column without dropping any rows."""
    return df.selectExpr("*", f"{reason(df, rules)} AS {REJECTION_REASON}")


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_all_rules(df, rules))


def filter_rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `filter_valid` drops, each with its `REJECTION_REASON`."""
    return add_rejection_reasons(df.filter(violates_any_rule(df, rules)), rules)


def filter_missing_only(df: DataFrame, rules: Sequence[Rule], column: str) -> DataFrame:
    """Return the rows where `column` is missing and all other columns are valid."""
    other_rules = [rule for rule in rules if rule.column != column]
    return filter_valid(df, other_rules).filter(is_missing(df, column))
