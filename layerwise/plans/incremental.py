"""Idempotent jobs that update stored layers incrementally."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from layerwise.contract import TableContract
from layerwise.lineage import (
    INGESTED_AT,
    REJECTION_REASON,
    RESEND_ID,
    SILVER_PROCESSED_AT,
    SOURCE_ORDER,
    add_timestamp,
)
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.dedup import keep_first_unseen
from layerwise.operators.joins import prefilter_by_keys
from layerwise.operators.resends import apply_resends, get_latest_versions
from layerwise.operators.rules import (
    add_rejection_reasons,
    filter_rejected,
    filter_valid,
)
from layerwise.plans.gold import derive_gold, publish_gold
from layerwise.plans.silver import conform_bronze
from layerwise.sources.batches import BatchTable
from layerwise.sources.filesystem import is_complete, require_disjoint_paths
from layerwise.sources.layers import StoredLayer, read_layer, write_layer
from layerwise.sources.scratch import cached, stage

log = logging.getLogger(__name__)

# Above this ratio of stored to incoming rows, prefilter the layer instead of shuffling all of it.
PREFILTER_SIZE_RATIO = 10


def merge_into_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    contract: TableContract,
    *,
    at: datetime | None = None,
) -> DataFrame:
    """Append the valid incoming records that are not yet in Silver, and return the full table.

    Existing rows are never rewritten, and new rows are conformed to Silver's schema. Invalid
    records overwrite the quarantine. After a failure, a rerun appends only what is still missing.
    """
    require_disjoint_paths(
        spark, inputs=[bronze_path, silver_path], outputs=[quarantine_path]
    )
    stored = read_layer(spark, silver_path, allow_empty=True)
    bronze = conform_bronze(read_layer(spark, bronze_path, allow_empty=True), contract)
    if dropped_columns := [
        name for name in bronze.columns if name not in stored.columns
    ]:
        log.warning(
            "Silver lacks these columns, so they are not merged: %s",
            ", ".join(dropped_columns),
        )
    # Deduplicate against valid rows only, so copies of an invalid Silver row are still quarantined.
    existing = filter_valid(
        _prefilter_stored_rows(stored, bronze, contract), contract.rules
    )
    incoming = coerce_numbers(bronze, contract)
    with cached(
        keep_first_unseen(incoming, existing, contract.fields, SOURCE_ORDER)
    ) as new_records:
        write_layer(
            filter_rejected(new_records, contract.rules), quarantine_path, "Quarantine"
        )
        inserts = add_timestamp(
            filter_valid(new_records, contract.rules), SILVER_PROCESSED_AT, at
        )
        log.info("Silver: inserting %d new records at %s", inserts.count(), silver_path)
        inserts.to(stored.schema).write.mode("append").parquet(silver_path)
    return spark.read.schema(stored.schema).parquet(silver_path)


def initialise_gold(
    silver: DataFrame, gold: BatchTable, contract: TableContract
) -> StoredLayer:
    """Write the valid Silver rows, with ids from 1, as the first batch of an incremental Gold table.

    An already initialised table is left unchanged, because its ids are in use.
    """
    if is_complete(gold.spark, gold.folder(0)):
        first_batch = gold.read([0])
        return StoredLayer(gold.folder(0), first_batch, first_batch.count())
    with cached(
        derive_gold(filter_valid(silver, contract.rules), contract)
    ) as candidates:
        return publish_gold(candidates, gold.folder(0), contract)[0]


def append_to_gold(
    incoming: DataFrame, gold: BatchTable, contract: TableContract
) -> StoredLayer:
    """Append the valid records that are not yet in Gold as one batch, continuing the id sequence.

    A partially written batch is ignored and overwritten, so a restart assigns the same ids.
    Earlier batches passed the quality checks and have lower ids, so only the new one is validated.
    """
    stored = gold.read()
    last_id = stored.agg(F.max(contract.id_column)).first()[0] or 0
    typed = coerce_numbers(incoming.select(*contract.columns, *SOURCE_ORDER), contract)
    valid = filter_valid(typed, contract.rules)
    existing = _prefilter_stored_rows(stored, incoming, contract)
    new_records = stage(
        keep_first_unseen(valid, existing, contract.fields, SOURCE_ORDER)
    )
    with cached(derive_gold(new_records, contract, after_id=last_id)) as new_batch:
        return publish_gold(new_batch, gold.folder(gold.batch_ids()[-1] + 1), contract)[
            0
        ]


def _prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, contract: TableContract
) -> DataFrame:
    """Filter `stored` to possible matches of `incoming`, if it is large enough to justify a scan."""
    if stored.count() <= PREFILTER_SIZE_RATIO * incoming.count():
        return stored
    typed_inputs = (coerce_numbers(df, contract) for df in (stored, incoming))
    return prefilter_by_keys(*typed_inputs, contract.columns)


def upsert_bronze(
    spark: SparkSession, bronze_path: str, resends_path: str, output_path: str
) -> StoredLayer:
    """Write a new Bronze layer with the latest version of each source row.

    The existing layer is left unchanged, so a failed run is safe to retry.
    """
    require_disjoint_paths(
        spark, inputs=[bronze_path, resends_path], outputs=[output_path]
    )
    bronze = read_layer(spark, bronze_path, allow_empty=True)
    resends = read_layer(spark, resends_path, allow_empty=True)
    return write_layer(apply_resends(bronze, resends), output_path, "Upserted Bronze")


@dataclass(frozen=True)
class ReplayResult:
    """The outcome of each quarantined row, and the stored recovered and remaining rows."""

    outcomes: DataFrame
    recovered: StoredLayer
    remaining: StoredLayer


def replay_quarantine(
    quarantine: DataFrame,
    resends: DataFrame,
    known: DataFrame,
    recovered_path: str,
    remaining_path: str,
    contract: TableContract,
    *,
    at: datetime | None = None,
) -> ReplayResult:
    """Revalidate each quarantined row using its latest resend, ignoring resends older than the row.

    The outcome is `not_resent`, `still_rejected`, `duplicate` (of a `known` or an earlier recovered
    record) or `recovered`. Recovered rows are written as Silver rows. Rows with the first two
    outcomes are written as the remaining quarantine, with their current values and reasons.
    """
    join_keys = list(SOURCE_ORDER)
    latest_resends = (
        get_latest_versions(resends)
        .join(
            quarantine.select(*join_keys, col(INGESTED_AT).alias("_stored_at")),
            join_keys,
        )
        .filter(col(INGESTED_AT) >= col("_stored_at"))
    )
    resent = add_rejection_reasons(
        coerce_numbers(latest_resends, contract), contract.rules
    )
    resent = stage(
        resent.to(StructType([resends.schema[RESEND_ID], *quarantine.schema]))
    )

    valid = resent.filter(col(REJECTION_REASON) == "").drop(RESEND_ID, REJECTION_REASON)
    existing = prefilter_by_keys(
        known.select(*contract.columns), valid, contract.columns
    )
    new_records = keep_first_unseen(valid, existing, contract.fields, SOURCE_ORDER)
    recovered = write_layer(
        add_timestamp(new_records, SILVER_PROCESSED_AT, at),
        recovered_path,
        "Recovered rows",
    )

    still_rejected = resent.filter(col(REJECTION_REASON) != "").drop(RESEND_ID)
    still_quarantined = still_rejected.unionByName(
        quarantine.join(resent, join_keys, "left_anti")
    )
    remaining = write_layer(still_quarantined, remaining_path, "Remaining quarantine")
    return ReplayResult(
        _classify_replay_outcomes(quarantine, resent, recovered.rows),
        recovered,
        remaining,
    )


def _classify_replay_outcomes(
    quarantine: DataFrame, resent: DataFrame, recovered: DataFrame
) -> DataFrame:
    join_keys = list(SOURCE_ORDER)
    outcome = """CASE
        WHEN new_reason IS NULL THEN 'not_resent'
        WHEN new_reason <> '' THEN 'still_rejected'
        WHEN is_recovered THEN 'recovered'
        ELSE 'duplicate'
    END AS outcome"""
    return (
        quarantine.select(*join_keys, col(REJECTION_REASON).alias("old_reason"))
        .join(
            resent.select(
                *join_keys, RESEND_ID, col(REJECTION_REASON).alias("new_reason")
            ),
            join_keys,
            "left",
        )
        .join(
            recovered.select(*join_keys, lit(True).alias("is_recovered")),
            join_keys,
            "left",
        )
        .selectExpr(*join_keys, "old_reason", RESEND_ID, "new_reason", outcome)
    )
