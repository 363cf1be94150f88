"""Deduplication by key. All key comparisons are null-safe.

Every operator here is an aggregation. Partial aggregation runs before the shuffle, so even a
heavily skewed key shuffles only one row per task. A key consists of column names or of contract
fields, which are shuffled in packed form.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from layerwise.functions.sql import column_list, quoted
from layerwise.operators.packing import Key, KeyPacker, get_key_names

COPY_COUNT = "_copies"


def aggregate_by(df: DataFrame, key: Key, *aggregates: Column) -> DataFrame:
    """Run `groupBy(key).agg(...)` on the packed key. Aggregates must not read the key columns."""
    packer = KeyPacker(df, key)
    return packer.unpack(
        packer.pack(df).groupBy(*map(quoted, packer.keys)).agg(*aggregates)
    )


def count_rows_by_key(df: DataFrame, key: Key) -> DataFrame:
    """Return each distinct key with its row count as `COPY_COUNT`."""
    return aggregate_by(df, key, count("*").alias(COPY_COUNT))


def keep_first(
    df: DataFrame, key: Key, order_by: Sequence[str], *, with_copies: bool = False
) -> DataFrame:
    """Keep each key's first row by `order_by`. `with_copies` adds its row count as `COPY_COUNT`."""
    return _deduplicate(df, key, order_by, "min", with_copies)


def keep_last(
    df: DataFrame, key: Key, order_by: Sequence[str], *, with_copies: bool = False
) -> DataFrame:
    """Like `keep_first`, but keep each key's last row. Nulls sort first in `order_by`."""
    return _deduplicate(df, key, order_by, "max", with_copies)


def keep_any(df: DataFrame, key: Key) -> DataFrame:
    """Keep one arbitrary whole row per key."""
    packer = KeyPacker(df, key)
    deduplicated_df = packer.unpack(packer.pack(df).dropDuplicates(packer.keys))
    return deduplicated_df.selectExpr(*map(quoted, df.columns))


def keep_first_unseen(
    df: DataFrame, existing_df: DataFrame, key: Key, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row of each key that is not already in `existing_df`.

    Existing keys are unioned into the same aggregation and sort first, so this takes one shuffle
    and no join.
    """
    union_df = df.selectExpr("*", "true AS _unknown").unionByName(
        existing_df.selectExpr(*map(quoted, get_key_names(key)), "false AS _unknown"),
        allowMissingColumns=True,
    )
    return (
        keep_first(union_df, key, ["_unknown", *order_by])
        .filter("_unknown")
        .drop("_unknown")
    )


def count_duplicates(df: DataFrame, key: Key) -> DataFrame:
    """Return one row counting all rows, distinct keys, duplicate keys and rows dedup would drop."""
    return count_rows_by_key(df, key).selectExpr(
        f"coalesce(sum({COPY_COUNT}), 0) AS row_count",
        "count(*) AS distinct_records",
        f"count_if({COPY_COUNT} > 1) AS repeated_records",
        f"coalesce(sum({COPY_COUNT} - 1), 0) AS duplicate_rows",
    )


def _deduplicate(
    df: DataFrame, key: Key, order_by: Sequence[str], agg_func: str, with_copies: bool
) -> DataFrame:
    keys = get_key_names(key)
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = aggregate_by(
        df,
        key,
        expr(f"{agg_func}(struct({column_list([*order_by, *other_cols])})) AS _kept"),
        count("*").alias(COPY_COUNT),
    )
    columns = [
        quoted(name) if name in keys else f"_kept.{quoted(name)}" for name in df.columns
    ]
    return aggregated_df.selectExpr(*columns, *([COPY_COUNT] if with_copies else []))
