"""Ordered running totals, sequential ids and top-N previews, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from layerwise.functions.sql import column_list, quoted
from layerwise.sources.scratch import stage

# Rows are numbered in blocks of at most 2**BLOCK_BITS.
BLOCK_BITS = 16


def add_running_totals(
    rows: DataFrame, weight: str, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive running sum (`below`) and the overall sum (`total`) of `weight` per group.

    A plain window would send a whole group to one task. Instead, the rows are range-partitioned,
    each partition is summed independently, and only the partition totals are combined. `order`
    must be unique, and group columns must not be null.
    """
    # Range boundaries are sampled, so materialise the partitions before using them twice.
    partitioned = rows.repartitionByRange(*groups, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = stage(partitioned)
    partition_keys = [*groups, "_range"]
    if len(partitioned.inputFiles()) == 1:
        # The data fits in a single partition, so no cross-partition offsets are needed.
        return (
            partitioned.coalesce(1)
            .withColumns(_window_sums(weight, partition_keys, order))
            .drop("_range")
        )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("_size"))
        .withColumns(_window_sums("_size", groups, ["_range"]))
        .selectExpr(*map(quoted, partition_keys), "below AS _carried", "total")
    )
    return (
        partitioned.withColumn(
            "below", _window_sums(weight, partition_keys, order)["below"]
        )
        .join(offsets, partition_keys)
        .selectExpr(*map(quoted, rows.columns), "_carried + below AS below", "total")
    )


def add_sequential_ids(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    *,
    after: int = 0,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Prepend a column of consecutive ids, starting at `after` + 1 and increasing with `order`.

    `order` must be unique and non-null, and end in an integer column. That column is split into
    blocks, whose row counts give their offsets. A row's id is its block's offset plus its rank in
    the block. The rows are shuffled once, without skew, and the ids are deterministic. Ids restart
    for each value of `groups`, which must be a prefix of `order`.
    """
    *leading_columns, position_column = order
    block_keys = [*leading_columns, "_block"]
    with_blocks = rows.withColumn("_block", shiftright(position_column, BLOCK_BITS))
    block_sizes = with_blocks.groupBy(*block_keys).agg(F.count("*").alias("_size"))
    offsets = add_running_totals(
        block_sizes, "_size", block_keys[len(groups) :], groups
    )
    offsets = offsets.select(*block_keys, col("below").alias("_offset"))
    rank = row_number().over(Window.partitionBy(*block_keys).orderBy(position_column))
    return (
        with_blocks.withColumn("_rank", rank)
        .join(offsets, block_keys)
        .selectExpr(
            f"{after} + _offset + _rank AS {quoted(name)}", *map(quoted, rows.columns)
        )
    )


def get_top_rows(rows: DataFrame, order: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first `count` rows by `order`, with `preview_rank` as the first column.

    Each task keeps only its local top rows, which avoids a full sort.
    """
    sortable_struct = f"struct(struct({column_list(order)}) AS place, struct(*) AS row)"
    return (
        rows.orderBy(*order)
        .limit(count)
        .selectExpr(f"sort_array(collect_list({sortable_struct})) AS preview")
        .selectExpr("posexplode(preview.row) AS (index, row)")
        .selectExpr("index + 1 AS preview_rank", "row.*")
    )


def _window_sums(
    weight: str, groups: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*groups).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "below": coalesce(F.sum(weight).over(preceding_window), lit(0)),
        "total": F.sum(weight).over(full_window),
    }
