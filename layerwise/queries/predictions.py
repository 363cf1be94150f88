"""Models trained on the valid rows of `silver_records`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from layerwise.lineage import SOURCE_ORDER
from layerwise.models import clusters, evaluation, forest, imputation, logistic
from layerwise.operators.rules import filter_missing_only
from layerwise.presets import EXAMINATIONS
from layerwise.queries.tables import read_analysis_records, read_table
from layerwise.sources.scratch import scratch_folder, stage

log = logging.getLogger(__name__)


def diagnosis_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's adjusted odds ratio for the diagnosis, per standard deviation."""
    return logistic.compute_odds_ratios(
        read_analysis_records(spark, data_dir), EXAMINATIONS
    )


def diagnosis_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's out-of-fold diagnosis probability and log the AUC per fold."""
    scored_df = logistic.cross_validate(
        read_analysis_records(spark, data_dir), EXAMINATIONS
    )
    scored_df = stage(
        scored_df.select(*SOURCE_ORDER, EXAMINATIONS.label, "fold", "probability")
    )
    auc_df = evaluation.area_under_roc(scored_df, EXAMINATIONS.label, "fold")
    for fold, auc in sorted(auc_df.collect()):
        log.info("Area under the ROC curve of fold %s: %s", fold, auc)
    return scored_df


def diagnosis_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a diagnosis model, then score `typed_records` rows missing only the label."""
    typed_df = read_table(spark, data_dir, "typed_records")
    unlabelled_df = filter_missing_only(
        typed_df, EXAMINATIONS.rules, EXAMINATIONS.label
    )
    model_path = f"{scratch_folder(spark, 'model')}/diagnosis"
    if not logistic.train_and_save_model(
        read_analysis_records(spark, data_dir), EXAMINATIONS, model_path
    ):
        return unlabelled_df.selectExpr(
            *SOURCE_ORDER, "DOUBLE(NULL) AS probability"
        ).filter("false")
    return logistic.score_with_saved_model(unlabelled_df, model_path).select(
        *SOURCE_ORDER, "probability"
    )


def diagnosis_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw and derived features by their importance in a tuned random forest."""
    return forest.rank_features(read_analysis_records(spark, data_dir), EXAMINATIONS)


def cholesterol_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute cholesterol for rows in `typed_records` where it is the only missing value."""
    typed_df = read_table(spark, data_dir, "typed_records")
    missing_chol_df = filter_missing_only(typed_df, EXAMINATIONS.rules, "chol")
    training_df = read_analysis_records(spark, data_dir)
    imputed_df = imputation.impute_measure(
        missing_chol_df, training_df, EXAMINATIONS, "chol"
    )
    return imputed_df.select(*SOURCE_ORDER, "estimated_chol")


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to four clusters on the five measures, with squared distance to the centroid."""
    records_df = read_analysis_records(spark, data_dir)
    clustered_df = clusters.cluster_records(
        records_df, EXAMINATIONS.measures, SOURCE_ORDER, k=4
    )
    return clustered_df.select(*SOURCE_ORDER, "cluster_id", "squared_distance")
