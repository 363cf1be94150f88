"""Upserts of resends: full replacements of source rows, which may arrive late or more than once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from layerwise.contract import TableContract
from layerwise.functions.sql import column_list, quoted
from layerwise.lineage import (
    ROW_KEY,
    ROW_NUMBER,
    SOURCE_FILE,
    SOURCE_ORDER,
    VERSION_ORDER,
)
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.dedup import aggregate_by, keep_last
from layerwise.operators.joins import prefilter_by_keys, split_by_keys
from layerwise.operators.rules import filter_valid
from layerwise.sources.scratch import stage


class _UpsertPlan(NamedTuple):
    untouched: DataFrame
    before: DataFrame
    after: DataFrame


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each source row, breaking ties in favour of the last resend."""
    return keep_last(versions, ROW_KEY, VERSION_ORDER)


def apply_resends(bronze: DataFrame, resends: DataFrame) -> DataFrame:
    """Upsert resends into Bronze, returning each source row's latest version and its `resend_id`."""
    upsert = _plan_upsert(bronze, resends)
    return upsert.untouched.unionByName(upsert.after, allowMissingColumns=True)


def compute_silver_changes(
    bronze: DataFrame, resends: DataFrame, contract: TableContract
) -> DataFrame:
    """Return the Silver changes caused by resends: `insert`, `delete` or `move` to another source row.

    Only records that match the old or new values of a resent row can change, so for a small set of
    resends, only the rows of those records are shuffled. Neither the old nor the new Silver is built.
    """

    def add_version_flags(df: DataFrame, is_old: bool, is_new: bool) -> DataFrame:
        return df.select(*contract.columns, *SOURCE_ORDER).withColumns(
            {"is_old": lit(is_old), "is_new": lit(is_new)}
        )

    upsert = _plan_upsert(bronze, resends)
    resent = add_version_flags(upsert.before, True, False).union(
        add_version_flags(upsert.after, False, True)
    )
    resent = stage(filter_valid(coerce_numbers(resent, contract), contract.rules))
    unchanged = coerce_numbers(
        add_version_flags(upsert.untouched, True, True), contract
    )
    duplicate_candidates = prefilter_by_keys(
        filter_valid(unchanged, contract.rules), resent, contract.columns
    )

    source_position = f"struct({column_list(SOURCE_ORDER)})"
    first_occurrences = aggregate_by(
        resent.union(duplicate_candidates),
        contract.fields,
        expr(f"min({source_position}) FILTER (WHERE is_old) AS old"),
        expr(f"min({source_position}) FILTER (WHERE is_new) AS new"),
    )
    return first_occurrences.filter("old IS DISTINCT FROM new").selectExpr(
        *map(quoted, contract.columns),
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'move' END"
        " AS change_type",
        f"old.{SOURCE_FILE} AS old_file",
        f"old.{ROW_NUMBER} AS old_row_number",
        f"new.{SOURCE_FILE} AS new_file",
        f"new.{ROW_NUMBER} AS new_row_number",
    )


def _plan_upsert(bronze: DataFrame, resends: DataFrame) -> _UpsertPlan:
    """Split off the Bronze rows that may have a resend, so that only those are deduplicated."""
    affected, unchanged = split_by_keys(bronze, resends, ROW_KEY)
    latest_versions = get_latest_versions(
        affected.unionByName(resends, allowMissingColumns=True)
    )
    return _UpsertPlan(unchanged, affected, latest_versions)
