"""Batch-partitioned Parquet tables with idempotent writes that are safe to retry."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from layerwise.lineage import BATCH_ID
from layerwise.sources.filesystem import SUCCESS_MARKER, glob_paths


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per batch.

    A batch is committed once Spark writes its success marker. Rewriting a batch overwrites its
    partition, so a restart neither loses nor duplicates rows.
    """

    spark: SparkSession
    path: str

    def folder(self, batch_id: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self.path}/{BATCH_ID}={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        rows.write.mode("overwrite").parquet(self.folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the sorted committed batch IDs; raise `FileNotFoundError` if there are none."""
        markers = glob_paths(self.spark, f"{self.path}/{BATCH_ID}=*/{SUCCESS_MARKER}")
        if not markers:
            raise FileNotFoundError(f"No complete batch is stored at {self.path}")
        return sorted(int(re.search(r"=(\d+)/[^/]+$", marker)[1]) for marker in markers)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default, all committed batches), merging their schemas."""
        batch_dirs = [
            self.folder(batch_id) for batch_id in batch_ids or self.batch_ids()
        ]
        return self.spark.read.parquet(*batch_dirs, mergeSchema=True)

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch, for tables in which every batch is a full snapshot."""
        return self.read(self.batch_ids()[-1:])
