"""Audits of duplicate record lineage and the refresh outcome of each row.

These audits avoid pairwise joins between duplicates. Each row is compared only with the canonical
row or file for its record.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, shiftright, struct

from layerwise.contract import TableContract
from layerwise.functions.sql import quoted
from layerwise.lineage import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    ROW_NUMBER,
    SOURCE_FILE,
    SOURCE_ORDER,
)
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.columns import nan_to_null
from layerwise.operators.components import connected_components
from layerwise.operators.dedup import COPY_COUNT, keep_first
from layerwise.operators.joins import GroupTable
from layerwise.operators.ordering import add_sequential_ids
from layerwise.operators.packing import Key, KeyPacker
from layerwise.operators.rules import filter_valid, passes_all_rules
from layerwise.sources.scratch import cached, stage

_KEPT_ROW_ALIASES = {SOURCE_FILE: "kept_file", ROW_NUMBER: "kept_row_number"}

# Approximate maximum rows per task when aggregating by record and file.
TASK_ROWS = 500_000
# Duplicates are pre-aggregated within file chunks of 2**_STRETCH_BITS consecutive row numbers.
_STRETCH_BITS = 12


def list_duplicate_groups(typed: DataFrame, contract: TableContract) -> DataFrame:
    """List duplicated records with their retained row, duplicate and file counts, and ingest times."""
    per_file = {
        COPY_COUNT: ("sum", "1"),
        "first_row": ("min", ROW_NUMBER),
        "first_ingested": ("min", INGESTED_AT),
        "last_ingested": ("max", INGESTED_AT),
    }
    metrics = {
        "removed_rows": F.sum(COPY_COUNT) - 1,
        "file_count": count("*"),
        "first_ingested": F.min("first_ingested"),
        "last_ingested": F.max("last_ingested"),
    }
    records_df = _aggregate_over_files(
        nan_to_null(typed, contract.columns).select(
            *map(quoted, contract.columns), *LINEAGE_COLUMNS
        ),
        contract.fields,
        per_file,
        F.min(struct(SOURCE_FILE, col("first_row").alias(ROW_NUMBER))).alias("kept"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return records_df.filter("removed_rows > 0").selectExpr(
        *(f"kept.{name} AS {alias}" for name, alias in _KEPT_ROW_ALIASES.items()),
        *map(quoted, contract.columns),
        *metrics,
    )


def trace_rows(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Return each row's refresh outcome, the row retained for its record, and its Gold id.

    Retained rows come directly from deduplication. Only duplicated records are joined back to
    their remaining rows.
    """
    packer = KeyPacker(typed, contract.fields)
    id_col = quoted(contract.id_column)
    validated_df = typed.selectExpr(
        "*", f"{passes_all_rules(typed, contract.rules)} AS is_valid"
    )
    packed_df = packer.pack(validated_df).select(
        *packer.keys, *SOURCE_ORDER, "is_valid"
    )
    deduped_df = keep_first(packed_df, packer.keys, SOURCE_ORDER, with_copies=True)
    kept_row_cols = list(_KEPT_ROW_ALIASES.values())
    with cached(deduped_df.withColumnsRenamed(_KEPT_ROW_ALIASES)) as records_df:
        valid_df = add_sequential_ids(
            records_df.filter("is_valid"), kept_row_cols, contract.id_column
        )
        numbered_df = stage(
            valid_df.unionByName(
                records_df.filter("NOT is_valid"), allowMissingColumns=True
            )
        )

    duplicates_df = (
        GroupTable(
            numbered_df.filter(col(COPY_COUNT) > 1), packer.keys, weight=COPY_COUNT
        )
        .attach_to(packed_df.drop("is_valid"), spread=SOURCE_ORDER)
        .filter(f"kept_row_number <> {ROW_NUMBER} OR kept_file <> {SOURCE_FILE}")
        .selectExpr(*SOURCE_ORDER, "'duplicate' AS outcome", *kept_row_cols, id_col)
    )
    return duplicates_df.union(
        numbered_df.selectExpr(
            *kept_row_cols, "IF(is_valid, 'valid', 'rejected')", *kept_row_cols, id_col
        )
    )


def find_label_conflicts(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Find feature combinations with valid rows for both labels, which dedup does not merge."""
    features = [field for field in contract.fields if field.name != contract.label]
    label_counts = {
        f"{contract.label}_{value}_rows": (
            "sum",
            f"IF({quoted(contract.label)} = {value}, 1, 0)",
        )
        for value in (0, 1)
    }
    lineage_cols = [name for name in SOURCE_ORDER if name in typed.columns]
    combinations_df = _aggregate_over_files(
        filter_valid(typed, contract.rules).select(
            *map(quoted, contract.columns), *lineage_cols
        ),
        features,
        label_counts,
        *(F.sum(name).alias(name) for name in label_counts),
        count(SOURCE_FILE).alias("file_count"),
    )
    return combinations_df.filter(least(*label_counts) > 0)


def _aggregate_over_files(
    rows: DataFrame, key: Key, per_file: dict[str, tuple[str, str]], *final_aggs: Column
) -> DataFrame:
    """Aggregate by key and file, then by key. `per_file` maps aliases to (sum/min/max, expression).

    Most records are unique, so an aggregation holds nearly all of its task's rows in memory. Spark
    sizes partitions by compressed bytes, but records are tiny, so this sizes them by row count.
    Hot keys are salted by file chunk to limit skew and reach the final task as one row per chunk.
    """
    packer = KeyPacker(rows, key)
    packed_df = stage(packer.pack(rows))
    keys = [quoted(name) for name in packer.keys]
    num_partitions = max(
        ceil(packed_df.count() / TASK_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    chunk_id = (
        shiftright(ROW_NUMBER, _STRETCH_BITS) if ROW_NUMBER in rows.columns else lit(0)
    )
    return packer.unpack(
        packed_df.withColumn("_stretch", chunk_id)
        .repartition(num_partitions, *keys, SOURCE_FILE, "_stretch")
        .groupBy(*keys, SOURCE_FILE, "_stretch")
        .agg(
            *(
                F.expr(f"{agg_fn}({expr})").alias(name)
                for name, (agg_fn, expr) in per_file.items()
            )
        )
        .repartition(num_partitions, *keys)
        .groupBy(*keys, SOURCE_FILE)
        .agg(
            *(
                F.expr(f"{agg_fn}({quoted(name)})").alias(name)
                for name, (agg_fn, _) in per_file.items()
            )
        )
        .groupBy(*keys)
        .agg(*final_aggs)
    )


def measure_file_overlap(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Count each file's distinct records that first appeared in each earlier `origin_file`."""
    packer = KeyPacker(typed, contract.fields)
    packed_df = packer.pack(typed).select(*packer.keys, *SOURCE_ORDER)
    records_df = packed_df.groupBy(*packer.keys).agg(
        F.min(SOURCE_FILE).alias("origin_file"),
        (F.min(SOURCE_FILE) < F.max(SOURCE_FILE)).alias("is_shared"),
        count("*").alias(COPY_COUNT),
    )
    with cached(records_df):
        first_seen_counts_df = stage(
            records_df.groupBy(col("origin_file").alias(SOURCE_FILE)).count()
        )
        origin_lookup = GroupTable(
            records_df.filter("is_shared"), packer.keys, weight=COPY_COUNT
        )
    shared_counts_df = stage(
        origin_lookup.attach_to(packed_df, spread=SOURCE_ORDER)
        .filter(col(SOURCE_FILE) != col("origin_file"))
        .select(SOURCE_FILE, "origin_file", *packer.keys)
        .distinct()
        .groupBy(SOURCE_FILE, "origin_file")
        .count()
    )
    totals_df = (
        first_seen_counts_df.union(shared_counts_df.drop("origin_file"))
        .groupBy(SOURCE_FILE)
        .agg(F.sum("count").alias("file_records"), count("*").alias("origins"))
    )
    return (
        GroupTable(totals_df, [SOURCE_FILE], weight="origins")
        .attach_to(shared_counts_df, spread=["origin_file"])
        .selectExpr(
            SOURCE_FILE,
            "origin_file",
            "count AS shared_records",
            "count / file_records AS shared_share",
        )
    )


def group_redeliveries(
    bronze: DataFrame, contract: TableContract, min_share: float = 0.25
) -> DataFrame:
    """Group redelivered and overlapping files into families, each identified by its first file.

    A file has an edge to each origin file that accounts for at least `min_share` of its records.
    Families are the connected components of that graph.
    """
    overlap_df = measure_file_overlap(coerce_numbers(bronze, contract), contract)
    edges_df = overlap_df.filter(col("shared_share") >= min_share)
    components_df = connected_components(
        edges_df.selectExpr(f"{SOURCE_FILE} AS a", "origin_file AS b")
    )
    files_df = stage(
        bronze.groupBy(SOURCE_FILE)
        .count()
        .join(
            components_df.withColumnRenamed("vertex", SOURCE_FILE), SOURCE_FILE, "left"
        )
        .withColumn("component", coalesce("component", SOURCE_FILE))
    )
    families_df = files_df.groupBy("component").agg(
        F.min(SOURCE_FILE).alias("family_file"),
        count("*").alias("family_size"),
        F.sum("count").alias("family_rows"),
    )
    return (
        GroupTable(families_df, ["component"], weight="family_size")
        .attach_to(files_df, spread=[SOURCE_FILE])
        .select(SOURCE_FILE, "family_file", "family_size", "family_rows")
    )
