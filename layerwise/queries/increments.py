"""Incremental updates of stored layers from new batches and resent rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from layerwise.lineage import GOLD_PROCESSED_AT, SILVER_PROCESSED_AT
from layerwise.operators.resends import compute_silver_changes
from layerwise.plans import incremental
from layerwise.plans.silver import build_quarantine
from layerwise.presets import EXAMINATIONS
from layerwise.queries.tables import (
    read_table,
    create_scratch_layout,
    table_path,
    read_typed_bronze,
)
from layerwise.sources.batches import BatchTable


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `bronze_records` into a copy of `silver_records`; `is_new` flags inserted rows."""
    layout = create_scratch_layout(spark)
    bronze_path = table_path(data_dir, "bronze_records")
    read_table(spark, data_dir, "silver_records").write.parquet(layout.silver)
    now = datetime.now(UTC)
    merged_df = incremental.merge_into_silver(
        spark, bronze_path, layout.silver, layout.quarantine, EXAMINATIONS, at=now
    )
    return merged_df.withColumn("is_new", col(SILVER_PROCESSED_AT) == now)


def gold_append_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise Gold from `silver_records` and append `typed_records`; `is_new` flags appended rows."""
    gold_table = BatchTable(spark, create_scratch_layout(spark).gold)
    silver_df = read_table(spark, data_dir, "silver_records")
    initial_load = incremental.initialise_gold(silver_df, gold_table, EXAMINATIONS)
    incremental.append_to_gold(
        read_table(spark, data_dir, "typed_records"), gold_table, EXAMINATIONS
    )
    is_new = col(EXAMINATIONS.id_column) > initial_load.row_count
    return gold_table.read().drop(GOLD_PROCESSED_AT).withColumn("is_new", is_new)


def bronze_upsert_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert `bronze_resends` into a copy of `bronze_records`, keeping each row's latest version."""
    bronze_path = table_path(data_dir, "bronze_records")
    resends_path = table_path(data_dir, "bronze_resends")
    return incremental.upsert_bronze(
        spark, bronze_path, resends_path, create_scratch_layout(spark).bronze
    ).rows


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined `bronze_records` rows with `bronze_resends` and return their outcomes."""
    initial_layout = create_scratch_layout(spark)
    replay_layout = create_scratch_layout(spark)
    bronze_path = table_path(data_dir, "bronze_records")
    return incremental.replay_quarantine(
        quarantine=build_quarantine(
            spark, bronze_path, initial_layout.quarantine, EXAMINATIONS
        ).rows,
        resends=read_table(spark, data_dir, "bronze_resends"),
        known=read_typed_bronze(spark, data_dir),
        recovered_path=replay_layout.silver,
        remaining_path=replay_layout.quarantine,
        contract=EXAMINATIONS,
    ).outcomes


def silver_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Silver change set from applying `bronze_resends` to `bronze_records`."""
    bronze_df = read_table(spark, data_dir, "bronze_records")
    return compute_silver_changes(
        bronze_df, read_table(spark, data_dir, "bronze_resends"), EXAMINATIONS
    )
