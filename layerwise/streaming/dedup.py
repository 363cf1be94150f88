"""Streaming deduplication, either unbounded or within a retention period."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, window
from pyspark.sql.streaming import StreamingQuery

from layerwise.contract import TableContract
from layerwise.functions.sql import column_list, quoted
from layerwise.operators.columns import nan_to_null
from layerwise.operators.dedup import keep_any
from layerwise.operators.packing import Key, KeyPacker, get_key_names
from layerwise.session import default_settings
from layerwise.sources.batches import BatchTable
from layerwise.streaming.runtime import Schedule

# No output waits on the watermark, so state eviction can be deferred to the next non-empty batch.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def deduplicate_stream(stream_df: DataFrame, key: Key) -> DataFrame:
    """Emit one row per key, in the first batch that contains it. State holds only distinct keys.

    There is no watermark, so rows are never dropped as late data.
    """
    return keep_any(
        _deduplicate_arrow_batches(
            nan_to_null(stream_df, get_key_names(key)), get_key_names(key)
        ),
        key,
    )


def _deduplicate_arrow_batches(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate each Arrow batch by key so that a hot key does not overload a single task.

    Every built-in streaming operator that could do this would maintain its own state.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_at", pa.arange(0, len(batch))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream_df.mapInArrow(keep_first_per_key, stream_df.schema)


def stream_recent_dedup(
    typed_df: DataFrame,
    output_table: BatchTable,
    contract: TableContract,
    schedule: Schedule,
    *,
    retention: timedelta = timedelta(days=7),
    time_column: str | None = None,
) -> StreamingQuery:
    """Emit a row unless the same record, emitted or not, was seen at most `retention` earlier.

    Uses processing time by default, so no row is ever late. To replay history, pass an event-time
    `time_column` and deliver the batches in event-time order; the result is then independent of
    batch size. Spark drops rows that lag more than `retention` behind an earlier batch.

    Time is split into periods of length `retention`. Only a record's first row in a period can be
    emitted, depending on its last occurrence in the previous period. Both are aggregates of a
    sliding window over the two periods, so duplicates are combined before the shuffle and state
    expires with the watermark.
    """
    schedule.pin_fields(typed_df.sparkSession, contract)
    period_us = retention // timedelta(microseconds=1)
    now = current_timestamp()
    timestamped_df = nan_to_null(typed_df, contract.columns).withColumns(
        {"_seen_at": col(time_column) if time_column else now, "_batch_at": now}
    )
    extra_columns = [name for name in typed_df.columns if name not in contract.columns]
    in_current_period = (
        f"unix_micros(_seen_at) >= unix_micros(window.start) + {period_us}"
    )
    packer = KeyPacker(timestamped_df, contract.fields)
    windowed_df = (
        packer.pack(timestamped_df)
        .withWatermark("_seen_at", f"{period_us} microseconds")
        .withColumn(
            "window",
            window("_seen_at", *(f"{n * period_us} microseconds" for n in (2, 1))),
        )
        .groupBy("window", *packer.keys)
        .agg(
            expr(
                f"min(IF({in_current_period}, struct({column_list(['_seen_at', *extra_columns])}), NULL)) AS _first"
            ),
            expr(
                f"max(IF({in_current_period}, NULL, unix_micros(_seen_at))) AS _previous"
            ),
            expr(
                f"min(IF({in_current_period}, _batch_at, NULL)) = max(_batch_at) AS _is_new"
            ),
        )
    )
    no_recent_duplicate = (
        f"(unix_micros(_first._seen_at) - _previous > {period_us}) IS NOT FALSE"
    )
    deduplicated_df = packer.unpack(
        windowed_df.filter(f"_is_new AND {no_recent_duplicate}")
    ).selectExpr(
        *(
            f"_first.{quoted(name)}" if name in extra_columns else quoted(name)
            for name in typed_df.columns
        )
    )
    with default_settings(typed_df.sparkSession, _NO_EMPTY_BATCHES):
        return schedule.start(
            deduplicated_df, output_table.write, mode="update", large_state=True
        )
