"""Refresh that treats each file as a separate dataset, so a bad file does not block the others.

All files are still processed together at each step, with the file name included in every key.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from layerwise.contract import TableContract
from layerwise.functions.numbers import is_fraction
from layerwise.functions.sql import any_of, array_literal, isolate_codegen, quoted
from layerwise.lineage import (
    REJECTION_REASON,
    ROW_NUMBER,
    SILVER_PROCESSED_AT,
    SOURCE_FILE,
    add_timestamp,
)
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.columns import select_or_null
from layerwise.operators.dedup import COPY_COUNT, keep_first
from layerwise.operators.gate import count_violations
from layerwise.operators.joins import GroupTable
from layerwise.operators.profiles import (
    funnel_aggregates,
    unpivot_metrics,
    compute_metrics,
    mean_aggregates,
)
from layerwise.operators.rules import filter_rejected, filter_valid
from layerwise.plans.bronze import store_bronze
from layerwise.plans.gold import derive_gold
from layerwise.plans.layout import Layout, refresh_step
from layerwise.sources.exports import read_exports
from layerwise.sources.filesystem import require_disjoint_paths
from layerwise.sources.landing import open_landing
from layerwise.sources.layers import write_layer, write_report
from layerwise.sources.scratch import cached, stage


def refresh_each_file(
    spark: SparkSession, landing_path: str, layout: Layout, contract: TableContract
) -> DataFrame:
    """Overwrite all layers from a folder of exports; return each file's outcome, counts and means.

    The outcome is the first match among `refused`, `empty`, `missing_columns`, `fractions`,
    `no_valid_record`, `gate_failed` and `ok`. A file is excluded from the layer where it failed
    and from downstream layers, and its metrics for them are null. Bad data never fails the job.
    """
    require_disjoint_paths(spark, inputs=[landing_path], outputs=astuple(layout))
    with refresh_step("bronze"), open_landing(spark, landing_path) as landing:
        delivery = read_exports(landing)
        bronze_df = store_bronze(delivery, layout.bronze, infer_types=True).rows
        files_df = delivery.files.unionByName(
            landing.hidden_files(), allowMissingColumns=True
        )
    with refresh_step("silver"):
        bronze_df = select_or_null(
            bronze_df, dict.fromkeys([*contract.columns, *bronze_df.columns])
        )
        files_df = stage(_add_early_failures(files_df, bronze_df, contract))
        eligible_df = _join_file_rows(
            files_df.filter("failure IS NULL"), "data_rows", bronze_df, ROW_NUMBER
        )
        silver_df, funnels_df = _build_silver(
            eligible_df.drop(REJECTION_REASON, COPY_COUNT), layout, contract
        )
    with refresh_step("gold"):
        metrics_df = _build_gold(silver_df, layout, contract)
    outcome_expr = """coalesce(failure, CASE
        WHEN valid_rows = 0 THEN 'no_valid_record'
        WHEN number_of_records IS NULL THEN 'gate_failed'
        ELSE 'ok' END)"""
    return (
        files_df.join(funnels_df, SOURCE_FILE, "left")
        .join(metrics_df, SOURCE_FILE, "left")
        .selectExpr(
            f"{SOURCE_FILE} AS file_name",
            f"{outcome_expr} AS outcome",
            "IF(refusal IS NULL, data_rows, NULL) AS bronze_rows",
            "duplicate_rows",
            "valid_rows",
            "rejected_rows",
            *map(quoted, mean_aggregates(contract)),
        )
    )


def _add_early_failures(
    files_df: DataFrame, bronze_df: DataFrame, contract: TableContract
) -> DataFrame:
    """Add a `failure` column with the reason a file is excluded from Silver, or null if none."""
    has_fraction = any_of(
        isolate_codegen(is_fraction(f"STRING({quoted(name)})"))
        for name, sql_type in bronze_df.dtypes
        if name in contract.integers and sql_type != "bigint"
    )
    fraction_flags_df = (
        bronze_df.selectExpr(SOURCE_FILE, f"{has_fraction} AS has_fraction")
        .groupBy(SOURCE_FILE)
        .agg(bool_or("has_fraction").alias("has_fraction"))
    )
    failure_expr = f"""CASE
        WHEN refusal IS NOT NULL THEN 'refused'
        WHEN data_rows = 0 THEN 'empty'
        WHEN size(array_except({array_literal(contract.columns)}, names)) > 0 THEN 'missing_columns'
        WHEN has_fraction THEN 'fractions'
    END"""
    return files_df.join(fraction_flags_df, SOURCE_FILE, "left").withColumn(
        "failure", expr(failure_expr)
    )


def _join_file_rows(
    files_df: DataFrame, count_column: str, rows_df: DataFrame, salt_column: str
) -> DataFrame:
    file_sizes_df = files_df.select(SOURCE_FILE, col(count_column).alias("_size"))
    joined_df = GroupTable(file_sizes_df, [SOURCE_FILE], weight="_size").attach_to(
        rows_df, spread=[salt_column]
    )
    return joined_df.drop("_size")


def _build_silver(
    bronze_df: DataFrame, layout: Layout, contract: TableContract
) -> tuple[DataFrame, DataFrame]:
    """Write Silver and the quarantine; return Silver and the per-file funnel counts."""
    typed_df = coerce_numbers(bronze_df, contract)
    dedup_keys = [*contract.fields, SOURCE_FILE]
    with cached(
        keep_first(typed_df, dedup_keys, [ROW_NUMBER], with_copies=True)
    ) as deduped_df:
        count_exprs = map(expr, funnel_aggregates(deduped_df, contract))
        funnels_df = stage(deduped_df.groupBy(SOURCE_FILE).agg(*count_exprs))
        records_df = deduped_df.drop(COPY_COUNT)
        valid_df = add_timestamp(
            filter_valid(records_df, contract.rules), SILVER_PROCESSED_AT
        )
        silver = write_layer(valid_df, layout.silver, "Silver")
        write_layer(
            filter_rejected(records_df, contract.rules), layout.quarantine, "Quarantine"
        )
    return silver.rows, funnels_df


def _build_gold(
    silver_df: DataFrame, layout: Layout, contract: TableContract
) -> DataFrame:
    """Write Gold for files that pass the quality gate, then write and return their metrics."""
    with cached(derive_gold(silver_df, contract, per_file=True)) as candidates_df:
        violations_df = count_violations(candidates_df, contract, [SOURCE_FILE])
        passed_files_df = violations_df.filter("array_max(violations) = 0")
        publishable_df = _join_file_rows(
            passed_files_df, "row_count", candidates_df, contract.id_column
        )
        gold = write_layer(publishable_df, layout.gold, "Gold")
    metrics_df = stage(compute_metrics(gold.rows, contract, SOURCE_FILE))
    write_report(
        unpivot_metrics(metrics_df, SOURCE_FILE), layout.summary, single_file=False
    )
    return metrics_df
