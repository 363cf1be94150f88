"""Streaming jobs that maintain small metrics tables. Every batch writes a full snapshot."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from layerwise.contract import Between, OneOf, Required, TableContract
from layerwise.functions.sql import quoted
from layerwise.lineage import INGESTED_AT
from layerwise.operators.features import add_features
from layerwise.operators.rules import violates_any_rule, filter_valid, passes_all_rules
from layerwise.sources.batches import BatchTable
from layerwise.streaming.dedup import deduplicate_stream
from layerwise.streaming.runtime import Schedule


def stream_cohorts(
    typed_df: DataFrame,
    metrics_table: BatchTable,
    contract: TableContract,
    schedule: Schedule,
    *,
    cohort: Sequence[str],
    averages: Mapping[str, str],
) -> StreamingQuery:
    """Maintain per-cohort counts and `averages` of distinct valid records, including late data.

    Each snapshot also stores exact sums in columns prefixed with `_sum_`. Each batch adds its new
    records to the totals of the previous snapshot.
    """
    increment_exprs = {
        "number_of_records": "1L",
        f"{contract.label}_1_count": f"BIGINT({quoted(contract.label)})",
        **{f"_sum_{column}": quoted(column) for column in averages.values()},
    }
    average_exprs = {
        metric: col(f"_sum_{column}") / col("number_of_records")
        for metric, column in averages.items()
    }

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch_df = batch_df.union(
                metrics_table.read([batch_id - 1]).select(*batch_df.columns)
            )
        totals_df = batch_df.groupBy(*cohort).agg(
            *(F.sum(name).alias(name) for name in increment_exprs)
        )
        metrics_table.write(totals_df.withColumns(average_exprs), batch_id)

    schedule.pin_fields(typed_df.sparkSession, contract)
    valid_df = filter_valid(typed_df, contract.rules).select(*contract.columns)
    new_records_df = add_features(
        deduplicate_stream(valid_df, contract.fields), contract.derived
    )
    increments_df = new_records_df.selectExpr(
        *map(quoted, cohort),
        *(f"{sql} AS {quoted(name)}" for name, sql in increment_exprs.items()),
    )
    return schedule.start(increments_df, update_metrics, large_state=True)


def stream_quality_monitor(
    typed_df: DataFrame,
    metrics_table: BatchTable,
    contract: TableContract,
    schedule: Schedule,
    *,
    window_days: int = 7,
) -> StreamingQuery:
    """Count valid and invalid rows in sliding ingestion-time windows starting every UTC midnight.

    State is one row per day, small enough to retain indefinitely, so late rows are counted too.
    The daily aggregates, rather than individual rows, are then expanded into overlapping windows.
    """
    conditions = {
        "row_count": "true",
        "valid_rows": passes_all_rules(typed_df, contract.rules),
        "missing_rows": violates_any_rule(typed_df, contract.rules, Required),
        "invalid_code_rows": violates_any_rule(typed_df, contract.rules, OneOf),
        "out_of_range_rows": violates_any_rule(typed_df, contract.rules, Between),
    }

    def write_window_counts(batch_df: DataFrame, batch_id: int) -> None:
        window_counts_df = (
            batch_df.groupBy(window("day", f"{window_days} days", "1 day"))
            .agg(*(F.sum(name).alias(name) for name in conditions))
            .selectExpr(
                "window.start AS window_start", "window.end AS window_end", *conditions
            )
        )
        metrics_table.write(window_counts_df, batch_id)

    daily_counts_df = (
        typed_df.groupBy(window(INGESTED_AT, "1 day"))
        .agg(*(expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()))
        .selectExpr("window.start AS day", *conditions)
    )
    return schedule.start(daily_counts_df, write_window_counts, mode="complete")
