"""Layer builds and full refreshes. Each query returns the data it wrote."""

import logging

from pyspark.sql import DataFrame, SparkSession

from layerwise.errors import QualityGateError
from layerwise.functions.sql import literal
from layerwise.lineage import LINEAGE_COLUMNS, REJECTION_REASON
from layerwise.operators.columns import select_or_null
from layerwise.operators.features import add_features
from layerwise.plans import audited, bronze, gold, keyed, lean, per_file, silver
from layerwise.plans.layout import refresh_step
from layerwise.presets import EXAMINATIONS, ORDERS
from layerwise.queries.tables import (
    read_table,
    restore_landing,
    create_scratch_layout,
    table_path,
)
from layerwise.sources.layers import read_layer, create_small_dataframe, write_layer

log = logging.getLogger(__name__)

BRONZE_COLUMNS = (*EXAMINATIONS.columns, "visit_note", *LINEAGE_COLUMNS)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files into Bronze by header; return raw clinical values, notes and lineage."""
    landing_path = restore_landing(spark, data_dir)
    result = bronze.ingest_bronze(
        spark, landing_path, create_scratch_layout(spark).bronze
    )
    return select_or_null(result.bronze.rows, BRONZE_COLUMNS)


def bronze_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports into Bronze with schema inference; return the values and stored column types."""
    landing_path = restore_landing(spark, data_dir, "export_lines")
    bronze_path = create_scratch_layout(spark).bronze
    bronze.ingest_bronze(
        spark, landing_path, bronze_path, infer_types=True, multiline=True
    )
    bronze_df = read_layer(spark, bronze_path)
    column_types = dict(sorted(bronze_df.drop(*LINEAGE_COLUMNS).dtypes))

    def cast_or_null(name: str, sql_type: str, *source_types: str) -> str:
        return f"{sql_type}({name if column_types.get(name) in source_types else 'NULL'}) AS {name}"

    return bronze_df.selectExpr(
        *(
            cast_or_null(name, "DOUBLE", "bigint", "double")
            for name in EXAMINATIONS.columns
        ),
        cast_or_null("visit_note", "STRING", "string"),
        *LINEAGE_COLUMNS,
        f"{literal('|'.join(map('='.join, column_types.items())))} AS column_types",
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and its quarantine from `bronze_records`."""
    layout = create_scratch_layout(spark)
    source_path = table_path(data_dir, "bronze_records")
    result = silver.build_silver(
        spark, source_path, layout.silver, layout.quarantine, EXAMINATIONS
    )
    return result.silver.rows


def quarantine_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each distinct invalid record in `bronze_records`, with all its rule violations."""
    layout = create_scratch_layout(spark)
    source_path = table_path(data_dir, "bronze_records")
    return silver.build_quarantine(
        spark, source_path, layout.quarantine, EXAMINATIONS
    ).rows


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and its summary report from `silver_records`."""
    layout = create_scratch_layout(spark)
    source_path = table_path(data_dir, "silver_records")
    return gold.build_gold(
        spark, source_path, layout.gold, layout.summary, EXAMINATIONS
    ).gold.rows


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary report for `silver_records` as CSV."""
    silver_df = read_layer(spark, table_path(data_dir, "silver_records"))
    return gold.write_summary(
        silver_df, create_scratch_layout(spark).summary, EXAMINATIONS
    )


def gold_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish `gold_candidates` and report every quality check, even if the gate fails."""
    candidates_df = add_features(
        read_table(spark, data_dir, "gold_candidates"), EXAMINATIONS.bandings
    )
    try:
        _, checks = gold.publish_gold(
            candidates_df, create_scratch_layout(spark).gold, EXAMINATIONS
        )
    except QualityGateError as error:
        log.warning("Gold was not written. %s", error)
        checks = error.checks
    schema = "check_name string, column_name string, violations bigint, passed boolean"
    return create_small_dataframe(
        spark, [(*check, check.violations == 0) for check in checks], schema
    )


def refresh_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audited refresh on the landing files and return Gold."""
    landing_path = restore_landing(spark, data_dir)
    result = audited.run_audited_refresh(
        spark, landing_path, create_scratch_layout(spark), EXAMINATIONS
    )
    return result.gold.gold.rows


def refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an audited refresh after Bronze, resume over stale Silver and count rows per layer."""
    layout = create_scratch_layout(spark)
    read_table(spark, data_dir, "silver_records").write.parquet(layout.silver)
    landing_path = restore_landing(spark, data_dir)
    audited.run_audited_refresh(
        spark, landing_path, layout, EXAMINATIONS, stop_after="bronze"
    )
    audited.run_audited_refresh(spark, None, layout, EXAMINATIONS, start_at="silver")
    return audited.count_stored_layers(spark, layout)


def refresh_without_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold from `gold_candidates`, which has no lineage columns; return Gold."""
    layout = create_scratch_layout(spark)
    source_path = table_path(data_dir, "gold_candidates")
    with refresh_step("silver"):
        silver.build_silver(
            spark, source_path, layout.silver, layout.quarantine, EXAMINATIONS
        )
    with refresh_step("gold"):
        result = gold.build_gold(
            spark, layout.silver, layout.gold, layout.summary, EXAMINATIONS
        )
    return result.gold.rows


def refresh_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each export as a separate dataset and return its outcome, counts and means."""
    landing_path = restore_landing(spark, data_dir, "export_lines")
    return per_file.refresh_each_file(
        spark, landing_path, create_scratch_layout(spark), EXAMINATIONS
    )


def bronze_ingest_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files into Bronze with an explicit schema, matching columns by position."""
    landing_path = restore_landing(spark, data_dir)
    return lean.ingest_typed_bronze(
        spark, landing_path, create_scratch_layout(spark).bronze, EXAMINATIONS
    ).rows


def silver_build_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid `typed_records` rows into Silver, keeping an arbitrary row per record."""
    cleaned_df = lean.clean_records(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS
    )
    return write_layer(cleaned_df, create_scratch_layout(spark).silver, "Silver").rows


def gold_build_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid records in `typed_records` to Gold with unique IDs and derived features."""
    cleaned_df = lean.clean_records(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS
    )
    enriched_df = lean.enrich_records(cleaned_df, EXAMINATIONS)
    return write_layer(enriched_df, create_scratch_layout(spark).gold, "Gold").rows


def refresh_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lean refresh on the landing files and return its single-row summary."""
    landing_path = restore_landing(spark, data_dir)
    return lean.run_lean_refresh(
        spark, landing_path, create_scratch_layout(spark), EXAMINATIONS
    ).summary


def orders_contract_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate `orders` against its contract, assign IDs and bands, and return per-order outcomes."""
    layout = create_scratch_layout(spark)
    source_path = table_path(data_dir, "orders")
    valid, rejected = keyed.refresh_keyed_table(
        spark, source_path, layout.gold, layout.quarantine, ORDERS, key="o_orderkey"
    )
    return (
        valid.rows.unionByName(rejected.rows, allowMissingColumns=True)
        .select("o_orderkey", REJECTION_REASON, ORDERS.id_column, "price_band")
        .fillna({REJECTION_REASON: ""})
    )
