"""Maintain a table of the latest version of each resent row from a stream of resend messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from layerwise.contract import TableContract
from layerwise.lineage import LINEAGE_COLUMNS, RESEND_ID, ROW_KEY, VERSION_ORDER
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.dedup import COPY_COUNT, keep_last
from layerwise.operators.rules import add_rejection_reasons
from layerwise.sources.batches import BatchTable
from layerwise.streaming.dedup import deduplicate_stream
from layerwise.streaming.runtime import Schedule

VERSION_COUNT = "version_count"
# Every batch whose id is a multiple of this writes a full snapshot of the table.
SNAPSHOT_EVERY = 50


def stream_resends(
    messages_df: DataFrame,
    upsert_table: BatchTable,
    contract: TableContract,
    schedule: Schedule,
) -> StreamingQuery:
    """Upsert the latest version of each resent row, typed and validated, with its version count.

    Streaming state tracks the latest version, so late or duplicate messages cannot overwrite it.
    Parquet files are immutable, so each batch writes the full new row for every changed key, and
    only periodic snapshots rewrite the whole table. Read the table with `read_current_rows`.
    """

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            changes_df = _get_latest_rows(
                changes_df.unionByName(_read_rows_as_of(upsert_table, batch_id - 1))
            )
        upsert_table.write(changes_df, batch_id)

    versions_df = deduplicate_stream(
        messages_df.select(RESEND_ID, *contract.columns, *LINEAGE_COLUMNS), [RESEND_ID]
    )
    latest_df = keep_last(versions_df, ROW_KEY, VERSION_ORDER, with_copies=True)
    validated_df = add_rejection_reasons(
        coerce_numbers(latest_df, contract), contract.rules
    )
    rows = validated_df.selectExpr(
        f"* EXCEPT ({COPY_COUNT})", f"{COPY_COUNT} AS {VERSION_COUNT}"
    )
    return schedule.start(rows, upsert_batch, mode="update", large_state=True)


def read_current_rows(upsert_table: BatchTable) -> DataFrame:
    """Read the latest version of each source row from the table written by `stream_resends`."""
    return _get_latest_rows(
        _read_rows_as_of(upsert_table, upsert_table.batch_ids()[-1])
    )


def _read_rows_as_of(upsert_table: BatchTable, batch_id: int) -> DataFrame:
    return upsert_table.read(range(batch_id - batch_id % SNAPSHOT_EVERY, batch_id + 1))


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    return keep_last(rows, ROW_KEY, [VERSION_COUNT])
