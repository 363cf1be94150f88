"""Streaming jobs driven by replaying static tables.

Each table is replayed in chunks. The stream processes one chunk, stops before the next arrives,
and then resumes from its checkpoint. Each job returns the stored output after the final chunk.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from layerwise.lineage import INGESTED_AT
from layerwise.operators.columns import select_or_null
from layerwise.presets import EXAMINATIONS
from layerwise.queries.refreshes import BRONZE_COLUMNS
from layerwise.queries.tables import read_table
from layerwise.session import SMALL_FILE_SETTINGS, default_settings, local_settings
from layerwise.sources.batches import BatchTable
from layerwise.sources.scratch import scratch_folder
from layerwise.streaming import dedup, figures, layers, replay, resends
from layerwise.streaming.runtime import Schedule, read_parquet_stream

# Time span of each batch in a time-ordered replay. Does not affect results.
REPLAY_STEP = timedelta(days=7)


class _Workspace:
    """Scratch directories for a single streaming run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = scratch_folder(spark, "stream")
        self.inbox = f"{self._root}/inbox"
        self.schedule = Schedule(f"{self._root}/progress")

    def table(self, name: str) -> BatchTable:
        return BatchTable(self._spark, f"{self._root}/{name}")

    def arrivals_like(self, rows: DataFrame) -> DataFrame:
        return read_parquet_stream(self._spark, self.inbox, rows.schema)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to Bronze as they arrive."""
    workspace = _Workspace(spark)
    bronze = workspace.table("bronze")
    with default_settings(spark, local_settings(spark) | SMALL_FILE_SETTINGS):
        for _ in replay.replay_files(
            read_table(spark, data_dir, "landing_lines"), workspace.inbox
        ):
            layers.stream_bronze(
                spark, workspace.inbox, bronze, workspace.schedule
            ).awaitTermination()
    return select_or_null(bronze.read(), BRONZE_COLUMNS)


def stream_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `bronze_records` into the Silver and quarantine tables."""
    workspace = _Workspace(spark)
    source_df = read_table(spark, data_dir, "bronze_records")
    silver = workspace.table("silver")
    quarantine = workspace.table("quarantine")
    for _ in replay.replay_rows(source_df, workspace.inbox):
        layers.stream_silver(
            workspace.arrivals_like(source_df),
            silver,
            quarantine,
            EXAMINATIONS,
            workspace.schedule,
        ).awaitTermination()
    return silver.read()


def stream_gold_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate `typed_records` by age group and blood pressure category."""
    workspace = _Workspace(spark)
    source_df = read_table(spark, data_dir, "typed_records")
    cohorts = workspace.table("cohorts")
    averages = {
        "average_age": "age",
        "average_cholesterol": "chol",
        "average_risk_factor_count": "risk_factor_count",
    }
    for _ in replay.replay_rows(source_df, workspace.inbox):
        figures.stream_cohorts(
            workspace.arrivals_like(source_df),
            cohorts,
            EXAMINATIONS,
            workspace.schedule,
            cohort=["age_group", "blood_pressure_category"],
            averages=averages,
        ).awaitTermination()
    return cohorts.read_latest().drop(
        *(f"_sum_{column}" for column in averages.values())
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows in the `typed_records` stream over sliding seven-day windows."""
    workspace = _Workspace(spark)
    source_df = read_table(spark, data_dir, "typed_records")
    windows = workspace.table("windows")
    for _ in replay.replay_rows(source_df, workspace.inbox):
        figures.stream_quality_monitor(
            workspace.arrivals_like(source_df),
            windows,
            EXAMINATIONS,
            workspace.schedule,
        ).awaitTermination()
    return windows.read_latest()


def stream_resend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each row in the `bronze_resends` stream, typed and validated."""
    workspace = _Workspace(spark)
    source_df = read_table(spark, data_dir, "bronze_resends")
    versions = workspace.table("versions")
    for _ in replay.replay_rows(source_df, workspace.inbox):
        resends.stream_resends(
            workspace.arrivals_like(source_df),
            versions,
            EXAMINATIONS,
            workspace.schedule,
        ).awaitTermination()
    return resends.read_current_rows(versions)


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the `typed_records` stream against records ingested in the preceding week."""
    workspace = _Workspace(spark)
    source_df = read_table(spark, data_dir, "typed_records")
    deduped = workspace.table("fresh")
    for _ in replay.replay_rows_in_order(
        source_df, workspace.inbox, INGESTED_AT, REPLAY_STEP
    ):
        # A chunk is unsorted, so splitting it across micro-batches would make some rows late.
        stream_df = read_parquet_stream(
            spark, workspace.inbox, source_df.schema, max_batch_bytes=None
        )
        dedup.stream_recent_dedup(
            stream_df,
            deduped,
            EXAMINATIONS,
            workspace.schedule,
            time_column=INGESTED_AT,
        ).awaitTermination()
    return deduped.read()
