"""Estimates from mergeable sketches, which scan every row but shuffle only small summaries."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    struct,
)

from layerwise.functions.keys import fingerprint, utc_date
from layerwise.functions.sql import array_literal, literal, quoted, stack_rows

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch with m slots has a count error of at most 3.5 / m of the total rows.
_FREQUENT_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def estimate_distinct_by_period(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Count rows and estimate distinct keys per UTC day, per month and overall (`all`)."""
    daily_df = df.groupBy(expr(utc_date(quoted(timestamp_col))).alias("day")).agg(
        count("*").alias("rows"),
        expr(f"hll_sketch_agg({fingerprint(keys)}, {_DISTINCT_PRECISION}) AS sketch"),
    )
    periods_sql = "array(STRING(day), substring_index(STRING(day), '-', 2), 'all')"
    return (
        daily_df.selectExpr("rows", "sketch", f"explode({periods_sql}) AS period_name")
        .groupBy("period_name")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    group_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Count values and estimate the named quantiles per group and measure, without interpolation."""
    percentile_args = f"{array_literal(quantiles.values())}, {_QUANTILE_ACCURACY}"
    summaries = [
        struct(
            count(quoted(name)).alias("size"),
            expr(
                f"percentile_approx(DOUBLE({quoted(name)}), {percentile_args}) AS cuts"
            ),
        ).alias(name)
        for name in measures
    ]
    unpivot_sql = stack_rows(
        ((literal(n), quoted(n)) for n in measures), "measure_name", "summary"
    )
    return (
        df.groupBy(group_col)
        .agg(*summaries)
        .selectExpr(quoted(group_col), unpivot_sql)
        .filter("summary.size > 0")
        .selectExpr(
            quoted(group_col),
            "measure_name",
            "summary.size AS value_count",
            *(
                f"summary.cuts[{index}] AS {quoted(name)}"
                for index, name in enumerate(quantiles)
            ),
        )
    )


def estimate_frequent_records(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Find heavy hitters (numeric keys in over `min_share` of the rows) and their `estimated_rows`.

    Keys in less than `min_share / 2` of the rows are never reported. The count error is at most
    `min_share / 5` of the rows.
    """
    sketch_size = math.ceil(_FREQUENT_ERROR_FACTOR / (min_share / 5))
    keys_sql = ", ".join(f"coalesce(STRING({quoted(name)}), '')" for name in keys)
    # Merge sketches in two stages so that no task receives one from every partition. The second
    # stage groups by a constant because Spark cannot combine an empty set of sketches.
    merged_df = (
        df.selectExpr(
            f"concat_ws(',', {keys_sql}) AS item", "spark_partition_id() AS split"
        )
        .groupBy(pmod("split", lit(_MERGE_GROUPS)))
        .agg(
            expr("count(*) AS rows"),
            expr(f"approx_top_k_accumulate(item, {sketch_size}) AS top"),
        )
        .groupBy(lit("everything"))
        .agg(
            expr("sum(rows) AS rows"),
            expr(f"approx_top_k_combine(top, {sketch_size}) AS top"),
        )
    )
    dtypes = dict(df.dtypes)
    key_exprs = [
        f"CAST(nullif(split_part(item, ',', {position}), '') AS {dtypes[name]}) AS {quoted(name)}"
        for position, name in enumerate(keys, start=1)
    ]
    return (
        merged_df.selectExpr(
            "rows", f"inline(approx_top_k_estimate(top, {math.ceil(2 / min_share)}))"
        )
        .filter(f"count > {literal(0.75 * min_share)} * rows")
        .selectExpr(*key_exprs, "count AS estimated_rows")
    )
