"""Derived keys for grouping, partitioning and sketching."""

from collections.abc import Sequence

from layerwise.functions.sql import quoted

_SECONDS_PER_DAY = 24 * 60 * 60


def fingerprint(columns: Sequence[str]) -> str:
    """Compute a 64-bit hash of the columns. Equal values of the same types have the same hash.

    `xxhash64` skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    """
    hash_inputs = (f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return f"xxhash64({', '.join(hash_inputs)})"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(INT(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
