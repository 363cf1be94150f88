"""Exact quantiles, ranks and distances between distributions.

Order statistics are derived from cumulative counts of distinct values, which avoids sorting the
input rows. Values must not be missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from layerwise.functions.sql import literal, quoted
from layerwise.operators.features import melt
from layerwise.operators.joins import GroupTable
from layerwise.operators.ordering import add_running_totals

MEASURE = "measure_name"
QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}


def count_values(df: DataFrame, measures: Sequence[str], *group_cols: str) -> DataFrame:
    """Count the `frequency` of each distinct `value` per measure and group."""
    melted_df = melt(df, measures, MEASURE, *group_cols)
    return melted_df.groupBy(MEASURE, *group_cols, "value").agg(
        count("*").alias("frequency")
    )


def add_cumulative_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add `below` (rows with a smaller value) and `total` (group size) to `count_values` output."""
    return add_running_totals(counts_df, "frequency", ["value"], [MEASURE, *group_cols])


def describe_measures(
    df: DataFrame, measures: Sequence[str], group_col: str
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per measure and group."""
    keys = [MEASURE, group_col]
    counts_df = add_cumulative_counts(count_values(df, measures, group_col), group_col)
    # Clamp the mean to [min, max] so that it is exact for a constant measure.
    mean_sql = "least(greatest(sum(value * frequency) / sum(frequency), min(value)), max(value))"
    means_df = counts_df.groupBy(*keys).agg(
        expr(f"{mean_sql} AS mean_value"), count("*").alias("size")
    )
    sum_squares_sql = "sum(frequency * pow(value - mean_value, 2))"
    return (
        GroupTable(means_df, keys, weight="size")
        .attach_to(counts_df, spread=["value"])
        .withColumnRenamed("total", "record_count")
        .groupBy(*keys, "record_count", "mean_value")
        .agg(
            expr(f"sqrt(try_divide({sum_squares_sql}, record_count - 1)) AS std_dev"),
            F.min("value").alias("min_value"),
            *(
                expr(_interpolated_quantile_sql(quantile)).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def _interpolated_quantile_sql(quantile: float) -> str:
    position = f"({quantile}D * (record_count - 1))"
    low, high = (
        f"max(IF(below <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({position} - floor({position})) * ({high} - {low})"


def add_peer_percentile_ranks(
    df: DataFrame, measures: Sequence[str], peer_cols: Sequence[str]
) -> DataFrame:
    """Add `peer_count` and `<measure>_rank`, the fraction of peers at or below the row's value."""
    ranks_df = add_cumulative_counts(
        count_values(df, measures, *peer_cols), *peer_cols
    ).selectExpr(
        "* EXCEPT (below, total)",
        "total AS peer_count",
        "(below + frequency) / total AS rank",
    )
    rank_lookup = GroupTable(
        ranks_df, [MEASURE, *peer_cols, "value"], weight="frequency"
    )
    spread = df.columns
    for measure in measures:
        df = join_value_counts(df.drop("peer_count"), measure, rank_lookup, spread)
        df = df.withColumnRenamed("rank", f"{measure}_rank")
    return df


def join_value_counts(
    df: DataFrame, measure: str, lookup: GroupTable, spread: Sequence[str]
) -> DataFrame:
    """Join each record, on its `measure` value, to a lookup table built from `count_values`."""
    keyed_df = df.selectExpr(
        "*", f"{literal(measure)} AS {MEASURE}", f"DOUBLE({quoted(measure)}) AS value"
    )
    return lookup.attach_to(keyed_df, spread=spread).drop(MEASURE, "value", "frequency")


def measure_drift(
    df: DataFrame, baseline_df: DataFrame, measures: Sequence[str], group_col: str
) -> DataFrame:
    """Compute the mean, baseline mean and Kolmogorov-Smirnov distance per group and measure.

    Between consecutive values of a group, its CDF is flat and the baseline's is non-decreasing, so
    the largest gap occurs at or just before one of those values. Only those points are evaluated.
    """
    counts_df = add_cumulative_counts(count_values(df, measures, group_col), group_col)
    gap_before = "below / total - share_below"
    gap_at = "(below + frequency) / total - share_up_to"
    return (
        _compute_baseline_cdf(baseline_df, measures, counts_df)
        .attach_to(counts_df, spread=[group_col])
        .groupBy(group_col, MEASURE)
        .agg(
            F.sum("frequency").alias("row_count"),
            expr("sum(value * frequency) / sum(frequency) AS group_mean"),
            F.max("baseline_mean").alias("baseline_mean"),
            expr(f"max(greatest(abs({gap_before}), abs({gap_at}))) AS ks_distance"),
        )
    )


def _compute_baseline_cdf(
    baseline_df: DataFrame, measures: Sequence[str], points_df: DataFrame
) -> GroupTable:
    """Build a lookup of the baseline's mean and its CDF just before and at each `points_df` value."""
    counts_df = add_cumulative_counts(
        melt(baseline_df, measures, MEASURE)
        .withColumn("is_wanted", lit(False))
        .union(points_df.select(MEASURE, "value", lit(True)))
        .groupBy(MEASURE, "value")
        .agg(
            expr("count_if(NOT is_wanted) AS frequency"),
            expr("count_if(is_wanted) AS uses"),
        )
    )
    means_df = counts_df.groupBy(MEASURE).agg(
        expr("try_divide(sum(value * frequency), sum(frequency)) AS baseline_mean")
    )
    cdf_df = (
        counts_df.filter("uses > 0")
        .join(broadcast(means_df), MEASURE)  # Safe to broadcast: one row per measure.
        .selectExpr(
            MEASURE,
            "value",
            "uses",
            "baseline_mean",
            "try_divide(below, total) AS share_below",
            "try_divide(below + frequency, total) AS share_up_to",
        )
    )
    return GroupTable(cdf_df, [MEASURE, "value"], weight="uses")
