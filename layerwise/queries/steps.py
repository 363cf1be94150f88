"""Individual refresh steps, exposed as standalone queries for inspection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from layerwise.lineage import REJECTION_REASON, SOURCE_ORDER
from layerwise.operators import dedup, profiles
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.columns import nan_to_null
from layerwise.operators.features import add_features
from layerwise.operators.gate import find_duplicate_keys
from layerwise.operators.ordering import get_top_rows
from layerwise.operators.rules import add_rejection_reasons, filter_valid
from layerwise.presets import EXAMINATIONS
from layerwise.queries.tables import read_table, read_typed_bronze
from layerwise.sources.scratch import stage_with_metrics

log = logging.getLogger(__name__)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `bronze_records` to numeric types, failing on fractional values in integer columns."""
    bronze_df = read_table(spark, data_dir, "bronze_records")
    selected_df = bronze_df.select(*SOURCE_ORDER, *EXAMINATIONS.columns)
    return coerce_numbers(selected_df, EXAMINATIONS, fail_on_fractions=True)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in `bronze_records` after type coercion, per column and in total."""
    return profiles.profile_missing(
        read_typed_bronze(spark, data_dir), EXAMINATIONS.columns
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate `typed_records`, keeping the first row, valid or not. Log the removed count."""
    typed_df = nan_to_null(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS.columns
    )
    deduped_df = dedup.keep_first(
        typed_df, EXAMINATIONS.fields, SOURCE_ORDER, with_copies=True
    )
    deduped_df, metrics = stage_with_metrics(
        deduped_df, removed=f"coalesce(sum({dedup.COPY_COUNT} - 1), 0)"
    )
    log.info("Removed %d duplicate rows", metrics["removed"])
    return deduped_df.drop(dedup.COPY_COUNT)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated records in `typed_records` and the rows deduplication would remove."""
    typed_df = nan_to_null(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS.columns
    )
    return dedup.count_duplicates(typed_df, EXAMINATIONS.fields)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed validation rules for each row of `typed_records`."""
    typed_df = read_table(spark, data_dir, "typed_records")
    return add_rejection_reasons(typed_df, EXAMINATIONS.rules).select(
        *SOURCE_ORDER, REJECTION_REASON
    )


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, valid and rejected rows in `bronze_records`."""
    return profiles.funnel(read_typed_bronze(spark, data_dir), EXAMINATIONS)


def features_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold features for every row of `typed_records`, including invalid rows."""
    features_df = add_features(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS.derived
    )
    return features_df.select(
        *SOURCE_ORDER, *(feature.name for feature in EXAMINATIONS.derived)
    )


def gold_summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of `silver_records`."""
    return profiles.summarise_wide(
        read_table(spark, data_dir, "silver_records"), EXAMINATIONS
    )


def summary_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary report for a refresh of `bronze_records` without writing any layers."""
    valid_df = filter_valid(read_typed_bronze(spark, data_dir), EXAMINATIONS.rules)
    deduped_df = dedup.keep_any(
        valid_df.select(*EXAMINATIONS.columns), EXAMINATIONS.fields
    )
    return profiles.summarise_long(deduped_df, EXAMINATIONS)


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order key, line number) pairs in `lineitem`."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    return find_duplicate_keys(lineitem_df, ["l_orderkey", "l_linenumber"])


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, columns, types and nulls of the four stored layers."""
    layers = ("bronze_records", "typed_records", "silver_records", "gold_candidates")
    return profiles.profile_layers(
        {name: read_table(spark, data_dir, name) for name in layers}
    )


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of `bronze_records` in source order."""
    return get_top_rows(read_table(spark, data_dir, "bronze_records"), SOURCE_ORDER)
