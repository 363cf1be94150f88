"""Helpers for reading streaming sources and starting streaming queries."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from layerwise.contract import TableContract
from layerwise.errors import SchemaError
from layerwise.session import default_settings, local_settings
from layerwise.sources.filesystem import make_folder, glob_paths

MAX_BATCH_BYTES = 16 * 2**30

# Keep state that grows with the data on disk, and checkpoint only its changelog in each batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger of a streaming query.

    With an interval such as `every="5 minutes"`, the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """

    checkpoint_path: str
    every: str | None = None

    def pin_fields(self, spark: SparkSession, contract: TableContract) -> None:
        """Record a hash of the contract's fields in the checkpoint; raise if they have changed.

        State holds packed records, which would be decoded incorrectly with different field ranges.
        """
        marker = (
            f"fields-{hashlib.sha256(repr(contract.fields).encode()).hexdigest()[:16]}"
        )
        existing_markers = glob_paths(spark, f"{self.checkpoint_path}/fields-*")
        if any(not path.endswith(marker) for path in existing_markers):
            raise SchemaError(
                f"The progress at {self.checkpoint_path} is of another contract."
            )
        make_folder(spark, f"{self.checkpoint_path}/{marker}")

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        *,
        mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start or resume a query that calls `write_batch` with each micro-batch and its id."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        settings = local_settings(stream_df.sparkSession) | (
            _ROCKSDB_STATE_SETTINGS if large_state else {}
        )
        with default_settings(stream_df.sparkSession, settings):
            return (
                stream_df.writeStream.foreachBatch(write_batch)
                .outputMode(mode)
                .trigger(**trigger)
                .start(checkpointLocation=self.checkpoint_path)
            )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema.

    If `max_batch_bytes` is None, each batch reads all available files.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return spark.readStream.load(
        folder, "parquet", schema, recursiveFileLookup=True, **rate_limit_options
    )
