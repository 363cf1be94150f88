"""Counts and positive rates of a binary (0/1) label across cohorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, try_divide

from layerwise.contract import Score, TableContract
from layerwise.functions.keys import utc_date
from layerwise.functions.sql import literal, quoted, stack_rows
from layerwise.lineage import INGESTED_AT
from layerwise.operators.dedup import aggregate_by
from layerwise.operators.rules import filter_valid

POOLED = "all"


def build_cohort_cube(
    df: DataFrame, dimensions: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute counts, positive rate and mean score for every dimension combination and subtotal.

    The input is pre-aggregated, so the cube expands groups rather than individual rows.
    """
    aggregated_df = df.groupBy(*dimensions).agg(
        *_label_count_aggregates(label_col), F.sum(score_col).alias("points")
    )
    return (
        aggregated_df.cube(*dimensions)
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("positives").alias("positive_count"),
            F.sum("points").alias("points"),
            struct(*map(_dimension_or_pooled_label, dimensions)).alias("cohort"),
        )
        .selectExpr(
            "cohort.*",
            "record_count",
            "positive_count",
            "positive_count / record_count AS positive_share",
            f"points / record_count AS {quoted(f'average_{score_col}')}",
        )
    )


def compute_confusion_matrices(
    df: DataFrame, score: Score, label_col: str, group_col: str
) -> DataFrame:
    """Compute the confusion matrix of each `score >= threshold` rule, per group and pooled."""
    predicted_positive = f"{quoted(score.name)} >= threshold"
    negatives = "records - positives"
    return (
        df.groupBy(group_col, score.name)
        .agg(*_label_count_aggregates(label_col))
        .withColumn(
            group_col, explode(array(col(group_col).cast("string"), lit(POOLED)))
        )
        .selectExpr("*", f"explode(sequence(1, {len(score.conditions)})) AS threshold")
        .groupBy(group_col, "threshold")
        .agg(
            F.expr(f"sum(IF({predicted_positive}, positives, 0)) AS true_positives"),
            F.expr(f"sum(IF({predicted_positive}, {negatives}, 0)) AS false_positives"),
            F.expr(f"sum(IF({predicted_positive}, 0, positives)) AS false_negatives"),
            F.expr(f"sum(IF({predicted_positive}, 0, {negatives})) AS true_negatives"),
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_negatives) AS sensitivity",
            "try_divide(true_negatives, true_negatives + false_positives) AS specificity",
        )
    )


def compute_chi_square(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's chi-square and Cramer's V against the label. Assumes low cardinality."""
    levels = [(literal(name), f"STRING({quoted(name)})") for name in features]
    feature_window = Window.partitionBy("feature_name")
    # With a binary label, both cells of a level deviate equally from their expected counts.
    term_sql = (
        "try_divide(pow(positives - records * share, 2), records * share * (1 - share))"
    )
    return (
        df.selectExpr(quoted(label_col), stack_rows(levels, "feature_name", "level"))
        .groupBy("feature_name", "level")
        .agg(*_label_count_aggregates(label_col))
        .withColumn(
            "share",
            F.sum("positives").over(feature_window)
            / F.sum("records").over(feature_window),
        )
        .groupBy("feature_name")
        .agg(
            F.expr("INT(count(*)) AS level_count"),
            F.expr(f"IF(count(*) > 1, coalesce(sum({term_sql}), 0), 0) AS chi_square"),
            F.sum("records").alias("records"),
        )
        .selectExpr("* EXCEPT (records)", "sqrt(chi_square / records) AS cramers_v")
    )


def compute_daily_summary_snapshots(
    typed: DataFrame, contract: TableContract
) -> DataFrame:
    """Compute the Gold summary as of each UTC ingestion day; records count from when first seen."""
    dated_df = typed.selectExpr(
        *map(quoted, contract.columns), f"{utc_date(INGESTED_AT)} AS day"
    )
    valid_df = filter_valid(dated_df, contract.rules)
    first_seen_df = aggregate_by(valid_df, contract.fields, F.min("day").alias("day"))
    metrics = {name: quoted(column) for name, column in contract.averages.items()}
    metrics[f"{contract.label}_1_percentage"] = f"100 * {quoted(contract.label)}"
    daily_df = (
        first_seen_df.withColumn("is_new", lit(True))
        .unionByName(dated_df.select("day").distinct(), allowMissingColumns=True)
        .groupBy(col("day").alias("ingestion_day"))
        .agg(
            count("is_new").alias("new_records"),
            *(F.expr(f"sum({expr})").alias(name) for name, expr in metrics.items()),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("ingestion_day")
    running_count = F.sum("new_records").over(cumulative_window)
    return daily_df.select(
        "ingestion_day",
        "new_records",
        running_count.alias("number_of_records"),
        *(
            try_divide(F.sum(name).over(cumulative_window), running_count).alias(name)
            for name in metrics
        ),
    )


def _label_count_aggregates(label_col: str) -> list[Column]:
    return [
        count("*").alias("records"),
        F.expr(f"count_if({quoted(label_col)} = 1) AS positives"),
    ]


def _dimension_or_pooled_label(dimension: str) -> Column:
    name = quoted(dimension)
    return F.expr(
        f"IF(grouping({name}) = 1, {literal(POOLED)}, STRING({name})) AS {name}"
    )
