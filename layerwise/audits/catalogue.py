"""Registry of audits that require only a Bronze layer and its contract, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from layerwise.audits import duplicates, quality
from layerwise.contract import TableContract
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.profiles import funnel, profile_missing

Audit = Callable[[DataFrame, TableContract], DataFrame]


def _with_type_coercion(audit: Audit) -> Audit:
    return lambda bronze, contract: audit(coerce_numbers(bronze, contract), contract)


BRONZE_AUDITS: dict[str, Audit] = {
    "funnel": _with_type_coercion(funnel),
    "missing-values": _with_type_coercion(
        lambda df, contract: profile_missing(df, contract.columns)
    ),
    "broken-rules": _with_type_coercion(quality.count_rule_violations),
    "unreadable-texts": quality.rank_unreadable_texts,
    "files": _with_type_coercion(quality.score_files),
    "days": quality.follow_funnel_by_day,
    "rows": _with_type_coercion(duplicates.trace_rows),
    "duplicates": _with_type_coercion(duplicates.list_duplicate_groups),
    "file-overlap": _with_type_coercion(duplicates.measure_file_overlap),
    "file-families": duplicates.group_redeliveries,
    "label-conflicts": _with_type_coercion(duplicates.find_label_conflicts),
}
