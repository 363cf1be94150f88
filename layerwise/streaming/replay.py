"""Replay stored data into a stream's source folder, for backfills or restart testing.

The data is written once to a staging folder on the same file system, partitioned into groups of
files called waves. Each step of the returned iterator moves one complete wave into the source
folder and yields its path.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, pmod, unix_seconds, xxhash64

from layerwise.session import default_settings
from layerwise.sources.filesystem import make_folder, glob_paths, move
from layerwise.sources.line_tables import write_files
from layerwise.sources.scratch import scratch_folder

NUM_WAVES = 3

# Keep one writer open per wave in each task. Otherwise the task first sorts its rows by wave, using
# tens of times their Parquet size in memory. A task that hits this limit sorts its remaining rows.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def replay_rows(rows: DataFrame, folder: str, waves: int = NUM_WAVES) -> Iterator[str]:
    """Replay rows as Parquet files in hash-partitioned waves, so that many rows arrive late."""
    bucketed_df = rows.withColumn("wave", pmod(xxhash64(*rows.columns), lit(waves)))
    return _replay_parquet(bucketed_df, folder)


def replay_rows_in_order(
    rows: DataFrame, folder: str, time_column: str, step: timedelta
) -> Iterator[str]:
    """Replay rows as Parquet in time order, one wave per `step`. Read each wave as one batch."""
    wave = floor(unix_seconds(time_column) / step.total_seconds())
    return _replay_parquet(rows.withColumn("wave", wave), folder)


def replay_files(
    lines_df: DataFrame, folder: str, waves: int = NUM_WAVES
) -> Iterator[str]:
    """Replay a line table as CSV files in arbitrary order, keeping each file within one wave."""
    staging_path = f"{scratch_folder(lines_df.sparkSession, 'replay')}/waiting"
    bucketed_df = lines_df.withColumn("wave", pmod(xxhash64("file_name"), lit(waves)))
    write_files(bucketed_df, staging_path, "wave")
    return _deliver_waves(staging_path, folder, lines_df.select("line_text"), "text")


def _replay_parquet(rows: DataFrame, folder: str) -> Iterator[str]:
    staging_path = f"{scratch_folder(rows.sparkSession, 'replay')}/waiting"
    with default_settings(rows.sparkSession, _UNSORTED_WRITE):
        rows.write.partitionBy("wave").parquet(staging_path)
    return _deliver_waves(staging_path, folder, rows.drop("wave"), "parquet")


def _deliver_waves(
    staging_path: str, folder: str, template_df: DataFrame, file_format: str
) -> Iterator[str]:
    spark = template_df.sparkSession
    wave_paths = glob_paths(spark, f"{staging_path}/wave=*")
    make_folder(spark, folder)
    if not wave_paths:
        # An empty file still triggers a batch, so the stream writes its empty result.
        template_df.limit(0).write.save(folder, file_format, mode="append")
        yield folder
    for wave, path in sorted((int(path.split("=")[-1]), path) for path in wave_paths):
        move(spark, path, f"{folder}/wave-{wave}")
        yield f"{folder}/wave-{wave}"
