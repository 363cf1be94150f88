"""Descriptive statistics for the patient population and approximate queries on unvalidated data."""

from pyspark.sql import DataFrame, SparkSession

from layerwise.analytics import (
    cohorts,
    distributions,
    membership,
    multivariate,
    sketches,
)
from layerwise.lineage import INGESTED_AT, SOURCE_FILE, SOURCE_ORDER
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.columns import nan_to_null
from layerwise.operators.dedup import keep_first
from layerwise.operators.features import count_by_band_table
from layerwise.operators.rules import filter_valid
from layerwise.presets import EXAMINATIONS
from layerwise.queries.tables import (
    read_analysis_records,
    read_table,
    read_typed_bronze,
)
from layerwise.sources.layers import write_layer
from layerwise.sources.scratch import scratch_folder

# About the 99.9th percentile of chi-square with five degrees of freedom (one per measure).
OUTLIER_THRESHOLD = 20.5
FREQUENCY_THRESHOLD = 0.002
FILE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of diagnosis rate and mean risk score by age, sex, blood pressure and cholesterol."""
    dimensions = ["age_group", "sex", "blood_pressure_category", "cholesterol_category"]
    records_df = read_analysis_records(spark, data_dir)
    return cohorts.build_cohort_cube(
        records_df, dimensions, EXAMINATIONS.label, "risk_factor_count"
    )


def band_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid Silver rows and positive diagnoses in each band of `band_edges`."""
    records_df = read_analysis_records(spark, data_dir)
    bands_df = read_table(spark, data_dir, "band_edges")
    return count_by_band_table(
        records_df, bands_df, EXAMINATIONS.columns, EXAMINATIONS.label
    )


def risk_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix at each risk score threshold, per age group and overall."""
    records_df = read_analysis_records(spark, data_dir)
    score = EXAMINATIONS.feature("risk_factor_count")
    return cohorts.compute_confusion_matrices(
        records_df, score, EXAMINATIONS.label, "age_group"
    )


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square association of each categorical or derived feature with the diagnosis."""
    categorical_columns = [
        name for name in EXAMINATIONS.codes if name != EXAMINATIONS.label
    ]
    derived_columns = [feature.name for feature in EXAMINATIONS.derived]
    records_df = read_analysis_records(spark, data_dir)
    return cohorts.compute_chi_square(
        records_df, categorical_columns + derived_columns, EXAMINATIONS.label
    )


def gold_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative summary snapshot of `typed_records` as of each ingestion date."""
    return cohorts.compute_daily_summary_snapshots(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS
    )


def measure_profile_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion and exact quartiles of each measure by diagnosis."""
    records_df = read_analysis_records(spark, data_dir)
    return distributions.describe_measures(
        records_df, EXAMINATIONS.measures, EXAMINATIONS.label
    )


def peer_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blood pressure, cholesterol and heart rate percentile ranks by age group and sex."""
    measures = ["trestbps", "chol", "thalach"]
    peer_keys = ["age_group", "sex"]
    ranked_df = distributions.add_peer_percentile_ranks(
        read_analysis_records(spark, data_dir), measures, peer_keys
    )
    return ranked_df.select(
        *SOURCE_ORDER, *peer_keys, "peer_count", *(f"{m}_rank" for m in measures)
    )


def file_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's drift from the Silver baseline, per file in `typed_records`."""
    incoming_df = filter_valid(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS.rules
    )
    baseline_df = read_analysis_records(spark, data_dir)
    drift_df = distributions.measure_drift(
        incoming_df, baseline_df, EXAMINATIONS.measures, SOURCE_FILE
    )
    return drift_df.withColumnRenamed("group_mean", "file_mean")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear and rank correlations for every pair of clinical columns."""
    return multivariate.compute_pairwise_correlations(
        read_analysis_records(spark, data_dir), EXAMINATIONS.columns
    )


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers whose measures are individually in range but implausible in combination."""
    measures_df = read_analysis_records(spark, data_dir).select(
        *SOURCE_ORDER, *EXAMINATIONS.measures
    )
    return multivariate.find_outliers(
        measures_df, EXAMINATIONS.measures, OUTLIER_THRESHOLD
    )


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record's features onto the first three principal components."""
    records_df = read_analysis_records(spark, data_dir)
    projected_df = multivariate.add_principal_components(
        records_df, EXAMINATIONS.features, count=3
    )
    return projected_df.select(*SOURCE_ORDER, "pc1", "pc2", "pc3")


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct record count of `typed_records` per ingestion day, month and overall."""
    typed_df = nan_to_null(
        read_table(spark, data_dir, "typed_records"), EXAMINATIONS.columns
    )
    return sketches.estimate_distinct_by_period(
        typed_df, EXAMINATIONS.columns, INGESTED_AT
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each unvalidated measure per file in `bronze_records`."""
    bronze_df = read_table(spark, data_dir, "bronze_records")
    measures_df = coerce_numbers(
        bronze_df.select(SOURCE_FILE, *EXAMINATIONS.measures), EXAMINATIONS
    )
    return sketches.estimate_quantiles(
        measures_df, EXAMINATIONS.measures, SOURCE_FILE, FILE_QUANTILES
    )


def approx_frequent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as form defaults, that make up over 0.2% of `bronze_records`."""
    typed_df = read_typed_bronze(spark, data_dir)
    return sketches.estimate_frequent_records(
        typed_df, EXAMINATIONS.columns, FREQUENCY_THRESHOLD
    )


def approx_known_record_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of `silver_records` and probe it with valid records in `typed_records`."""
    keys = EXAMINATIONS.columns
    silver_df = coerce_numbers(
        read_table(spark, data_dir, "silver_records"), EXAMINATIONS
    )
    filter_path = f"{scratch_folder(spark, 'screen')}/filter"
    bloom_filter = write_layer(
        membership.build_bloom_filter(silver_df, keys), filter_path, "Silver filter"
    )

    incoming_df = read_table(spark, data_dir, "typed_records").select(
        *keys, *SOURCE_ORDER
    )
    valid_df = filter_valid(incoming_df, EXAMINATIONS.rules)
    deduped_df = coerce_numbers(
        keep_first(valid_df, EXAMINATIONS.fields, SOURCE_ORDER), EXAMINATIONS
    )
    probed_df = membership.probe_bloom_filter(
        deduped_df, bloom_filter.rows, keys, incoming_df.count()
    )
    return probed_df.select(*SOURCE_ORDER, "maybe_known")
