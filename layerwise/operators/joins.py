"""Joins that choose their strategy from measured table sizes and handle skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from layerwise.functions.keys import fingerprint
from layerwise.functions.sql import column_list, literal, quoted
from layerwise.sources.scratch import stage_with_metrics

# Tables up to BROADCAST_BYTES are always broadcast. Larger ones, up to MAX_BROADCAST_BYTES, are
# broadcast only if each byte avoids shuffling at least _MIN_JOINED_ROWS_PER_BYTE rows.
BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_BYTES = 2**30
_MIN_JOINED_ROWS_PER_BYTE = 10

# A key is hot above max(HOT_KEY_ROWS, total rows / MAX_HOT_KEYS) rows, capping the hot key count.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
NUM_SALT_BUCKETS = 2**10

_BYTES_PER_VALUE = 32


def estimate_row_bytes(df: DataFrame) -> str:
    """Return SQL that estimates a row's in-memory size in a broadcast table."""
    lengths = [
        f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)"
        for name, sql_type in df.dtypes
        if sql_type.startswith(("string", "binary", "array", "struct", "map"))
    ]
    return " + ".join([f"{_BYTES_PER_VALUE * len(df.columns)}L", *lengths])


def fits_broadcast(size_in_bytes: int, joined_rows: int = 0) -> bool:
    """Return whether to broadcast a table of this size when joining it to `joined_rows` rows."""
    scaled_threshold = min(
        joined_rows // _MIN_JOINED_ROWS_PER_BYTE, MAX_BROADCAST_BYTES
    )
    return size_in_bytes <= max(BROADCAST_BYTES, scaled_threshold)


def broadcast_if_small(
    df: DataFrame, size_in_bytes: int, joined_rows: int = 0
) -> DataFrame:
    """Add a broadcast hint if `fits_broadcast` allows it, otherwise a sort-merge join hint."""
    return df.hint(
        "broadcast" if fits_broadcast(size_in_bytes, joined_rows) else "merge"
    )


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Estimate the size of a stored table expected to be small, and apply `broadcast_if_small`."""
    size_in_bytes = df.selectExpr(
        f"coalesce(sum({estimate_row_bytes(df)}), 0)"
    ).first()[0]
    return broadcast_if_small(df, size_in_bytes)


class GroupTable:
    """A lookup table with one row per key, staged with size metrics for joining to a large table.

    Its `weight` column holds each key's approximate row count in the large table.
    """

    def __init__(self, groups: DataFrame, keys: Sequence[str], *, weight: str):
        self._keys, self._weight = keys, weight
        self.rows, self._totals = stage_with_metrics(
            groups,
            size=f"coalesce(sum({estimate_row_bytes(groups)}), 0)",
            weight=f"coalesce(sum({weight}), 0)",
            heaviest=f"coalesce(max({weight}), 0)",
        )

    def attach_to(self, rows: DataFrame, *, spread: Sequence[str]) -> DataFrame:
        """Join the lookup table to `rows` with a null-safe inner join. Key types must match.

        A small lookup table is broadcast. Otherwise hot keys are salted using the `spread`
        columns, and only their lookup rows are replicated across the salt buckets.
        """
        hash_sql = f"{fingerprint(self._keys)} AS _hash"
        key_sql = f"struct({column_list(self._keys)}) AS _key"
        left = rows.selectExpr("*", hash_sql, key_sql)
        right = self.rows.selectExpr("*", hash_sql, key_sql).drop(*self._keys)
        use_broadcast = fits_broadcast(self._totals["size"], self._totals["weight"])
        if not use_broadcast and (hot_hashes := self._hot_hashes()):
            max_salt = f"IF(_hash IN ({', '.join(map(literal, hot_hashes))}), {NUM_SALT_BUCKETS - 1}L, 0L)"
            left = _salt_hash(left, f"xxhash64({column_list(spread)}) & {max_salt}")
            right = _salt_hash(right, f"explode(sequence(0L, {max_salt}))")
        right = right.withColumnsRenamed({"_hash": "_group_hash", "_key": "_group_key"})
        # Express key equality as a range predicate so that the equi-join key stays a single long.
        condition = expr(
            "_hash = _group_hash AND _key >= _group_key AND _key <= _group_key"
        )
        joined_df = left.join(
            right.hint("broadcast" if use_broadcast else "merge"), condition
        )
        return joined_df.drop("_hash", "_key", "_group_hash", "_group_key")

    def _hot_hashes(self) -> list[int]:
        threshold = max(HOT_KEY_ROWS, self._totals["weight"] // MAX_HOT_KEYS)
        if self._totals["heaviest"] <= threshold:
            return []
        hashes = self.rows.filter(f"{self._weight} > {threshold}").selectExpr(
            fingerprint(self._keys)
        )
        return [row[0] for row in hashes.collect()]


def _salt_hash(hashed_df: DataFrame, salt_sql: str) -> DataFrame:
    salted_df = hashed_df.selectExpr("*", f"{salt_sql} AS _salt")
    return salted_df.selectExpr("* EXCEPT (_hash, _salt)", "_hash ^ _salt AS _hash")


def can_broadcast_keys(rows: DataFrame) -> bool:
    """Count the rows and return whether one 64-bit hash per row is small enough to broadcast."""
    return fits_broadcast(rows.count() * _BYTES_PER_VALUE)


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key hash is not in `other_df`, using a broadcast join to avoid a shuffle.

    This is only an optimisation and must be followed by an exact aggregation. If `other_df` is too
    large to broadcast, all rows are returned.
    """
    if not can_broadcast_keys(other_df):
        return rows
    return rows.join(
        broadcast(_distinct_key_hashes(other_df, keys)),
        _hash_join_condition(keys),
        "left_semi",
    )


def split_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows with unique keys into candidate matches in `other_df` and definite non-matches.

    Only hashes are compared, so candidates must still be matched exactly. If `other_df` is small,
    its hashes are broadcast and `rows` is not shuffled.
    """
    hashes = _distinct_key_hashes(other_df, keys).hint(
        "broadcast" if can_broadcast_keys(other_df) else "merge"
    )
    condition = _hash_join_condition(keys)
    return rows.join(hashes, condition, "left_semi"), rows.join(
        hashes, condition, "left_anti"
    )


def _distinct_key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{fingerprint(keys)} AS _hash").distinct()


def _hash_join_condition(keys: Sequence[str]) -> Column:
    return expr(f"{fingerprint(keys)} = _hash")
