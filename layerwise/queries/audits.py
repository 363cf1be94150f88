"""Audits of landing files, quality rules and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from layerwise.audits import duplicates, gaps, landing, quality
from layerwise.lineage import SOURCE_ORDER
from layerwise.operators import rule_tables
from layerwise.presets import EXAMINATIONS
from layerwise.queries.tables import read_table, read_typed_bronze


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's delimiter, column names and missing clinical columns."""
    return landing.check_headers(
        read_table(spark, data_dir, "landing_lines"), EXAMINATIONS
    )


def landing_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's malformed lines and whether they would fail a refresh."""
    return landing.check_rows(
        read_table(spark, data_dir, "landing_lines"), EXAMINATIONS
    )


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each readable landing file from all of its values."""
    return landing.infer_types(read_table(spark, data_dir, "landing_lines"))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing records accepted by either the audited or the lean refresh, but not both."""
    return landing.reconcile_refreshes(
        read_table(spark, data_dir, "landing_lines"), EXAMINATIONS
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, files and distinct records in `bronze_records` that violate each rule."""
    return quality.count_rule_violations(
        read_typed_bronze(spark, data_dir), EXAMINATIONS
    )


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel counts, missing cells and the top violation per file in `bronze_records`."""
    return quality.score_files(read_typed_bronze(spark, data_dir), EXAMINATIONS)


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report `bronze_records` funnel counts by ingestion date, with a seven-day rejection rate."""
    return quality.follow_funnel_by_day(
        read_table(spark, data_dir, "bronze_records"), EXAMINATIONS
    )


def unreadable_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent unparseable values in each clinical column of `bronze_records`."""
    bronze_df = read_table(spark, data_dir, "bronze_records")
    return quality.rank_unreadable_texts(bronze_df, EXAMINATIONS)


def lean_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in `typed_records` silently dropped by each lean cleaning step."""
    return quality.count_lean_drops_by_step(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS
    )


def rule_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the `typed_records` rows rejected by each rule set in `quality_rules`, with reasons."""
    typed_df = read_table(spark, data_dir, "typed_records")
    rules_df = read_table(spark, data_dir, "quality_rules")
    return rule_tables.validate(typed_df, rules_df, EXAMINATIONS.columns, SOURCE_ORDER)


def rule_set_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records in `typed_records` that each alternative rule set would newly reject or accept."""
    typed_df = read_table(spark, data_dir, "typed_records")
    rules_df = read_table(spark, data_dir, "quality_rules")
    return rule_tables.compare_with_contract(typed_df, rules_df, EXAMINATIONS)


def row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each `bronze_records` row to its outcome, the row deduplication kept and its Gold ID."""
    return duplicates.trace_rows(read_typed_bronze(spark, data_dir), EXAMINATIONS)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate records in `typed_records` with their counts, sources and ingestion times."""
    typed_df = read_table(spark, data_dir, "typed_records")
    return duplicates.list_duplicate_groups(typed_df, EXAMINATIONS)


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the record overlap between each file in `bronze_records` and earlier files."""
    return duplicates.measure_file_overlap(
        read_typed_bronze(spark, data_dir), EXAMINATIONS
    )


def redelivery_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files in `bronze_records` into clusters of redelivered and overlapping exports."""
    bronze_df = read_table(spark, data_dir, "bronze_records")
    return duplicates.group_redeliveries(bronze_df, EXAMINATIONS)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find examinations in `bronze_records` with conflicting diagnosis labels."""
    return duplicates.find_label_conflicts(
        read_typed_bronze(spark, data_dir), EXAMINATIONS
    )


def incomplete_record_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match `typed_records` rows missing one value against Silver to suggest a fill value."""
    typed_df = read_table(spark, data_dir, "typed_records")
    silver_df = read_table(spark, data_dir, "silver_records")
    return gaps.match_incomplete_rows(typed_df, silver_df, EXAMINATIONS)
