"""Evaluation metrics for predicted probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from layerwise.functions.sql import quoted
from layerwise.operators.ordering import add_running_totals


def area_under_roc(scored_df: DataFrame, label: str, group_col: str) -> DataFrame:
    """Compute the exact `auc` of `probability` per group and for `all`; null if only one class."""
    class_counts = (
        scored_df.withColumn(
            group_col, expr(f"explode(array(STRING({quoted(group_col)}), 'all'))")
        )
        .groupBy(group_col, "probability")
        .agg(
            F.sum(label).alias("positives"),
            expr(f"sum(1 - {quoted(label)}) AS negatives"),
        )
    )
    u_statistic = "sum(positives * (below + negatives / 2))"
    return (
        add_running_totals(class_counts, "negatives", ["probability"], [group_col])
        .groupBy(group_col)
        .agg(
            expr(
                f"try_divide({u_statistic}, DOUBLE(sum(positives)) * sum(negatives)) AS auc"
            )
        )
    )
