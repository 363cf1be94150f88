"""Streaming jobs that load the Bronze and Silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import now
from pyspark.sql.streaming import StreamingQuery

from layerwise.contract import TableContract
from layerwise.lineage import SILVER_PROCESSED_AT, add_ingestion_metadata
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.rules import filter_rejected, filter_valid
from layerwise.plans.bronze import report_problem_files
from layerwise.plans.silver import conform_bronze
from layerwise.sources.batches import BatchTable
from layerwise.sources.filesystem import require_path
from layerwise.sources.landing import Landing, scan_text, warn_of_hidden_files
from layerwise.sources.scratch import cached, scratch_scope
from layerwise.streaming.dedup import deduplicate_stream
from layerwise.streaming.runtime import Schedule


def stream_bronze(
    spark: SparkSession, landing_path: str, bronze_table: BatchTable, schedule: Schedule
) -> StreamingQuery:
    """Append each new landing file to Bronze exactly once. Files must arrive atomically.

    Files are parsed by header, as in the batch job. Rejected files are reported and do not stop the
    stream. Each batch reads all available files, so a file's parts are never split across batches.
    """

    def append_files(text_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            delivery = Landing(text_df, landing_path).read_by_header()
            bronze_table.write(add_ingestion_metadata(delivery.rows), batch_id)
            report_problem_files(delivery, bronze_table.folder(batch_id))

    require_path(spark, landing_path)
    warn_of_hidden_files(spark, landing_path)
    return schedule.start(scan_text(spark.readStream, landing_path), append_files)


def stream_silver(
    bronze_df: DataFrame,
    silver_table: BatchTable,
    quarantine_table: BatchTable,
    contract: TableContract,
    schedule: Schedule,
) -> StreamingQuery:
    """Deduplicate Bronze records, append the valid ones to Silver and quarantine the rest.

    Fractional values in integer columns are treated as missing, so bad data cannot fail the stream.
    """

    def append_records(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            silver_table.write(filter_valid(batch_df, contract.rules), batch_id)
            quarantine_table.write(
                filter_rejected(batch_df.drop(SILVER_PROCESSED_AT), contract.rules),
                batch_id,
            )

    schedule.pin_fields(bronze_df.sparkSession, contract)
    typed_df = coerce_numbers(conform_bronze(bronze_df, contract), contract)
    new_records_df = deduplicate_stream(typed_df, contract.fields).withColumn(
        SILVER_PROCESSED_AT, now()
    )
    return schedule.start(new_records_df, append_records, large_state=True)
