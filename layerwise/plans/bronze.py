"""Bronze layer: raw data from the landing files, with lineage columns."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from layerwise.errors import EmptyInputError
from layerwise.lineage import SOURCE_FILE, SOURCE_ORDER, add_ingestion_metadata
from layerwise.operators.inference import apply_inferred_types
from layerwise.sources.exports import read_exports
from layerwise.sources.filesystem import require_disjoint_paths
from layerwise.sources.landing import Delivery, open_landing
from layerwise.sources.layers import StoredLayer, write_layer

log = logging.getLogger(__name__)

# Layer readers skip this subdirectory. A file listed without a `refusal` has an unclosed quote.
PROBLEM_REPORT_DIR = "_reports/problem_files"
MAX_LOGGED_FILES = 20


@dataclass(frozen=True)
class BronzeResult:
    """The stored layer, and the name and `refusal` reason of every rejected file."""

    bronze: StoredLayer
    refused_files: DataFrame


def ingest_bronze(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    *,
    infer_types: bool = False,
    multiline: bool = False,
    at: datetime | None = None,
) -> BronzeResult:
    """Overwrite Bronze with the data rows of a landing directory, matching columns by header.

    Values stay raw strings unless `infer_types` is set, which casts all-numeric columns to numeric
    types. With `multiline`, quoted fields may span lines, which costs a shuffle.
    Raises `FileNotFoundError` if the directory is missing, or `EmptyInputError` if no readable file
    has a data row. In both cases, the stored layer is left unchanged.
    """
    require_disjoint_paths(spark, inputs=[landing_path], outputs=[bronze_path])
    with open_landing(spark, landing_path) as landing:
        delivery = read_exports(landing) if multiline else landing.read_by_header()
        rejected_files = delivery.refused_files.union(landing.hidden_files())
        delivery = replace(delivery, refused_files=rejected_files)
        if not delivery.row_count:
            report_problem_files(delivery)
            raise EmptyInputError(
                f"No readable file in {landing_path} has a data line."
            )
        bronze = store_bronze(delivery, bronze_path, infer_types=infer_types, at=at)
    return BronzeResult(bronze, rejected_files)


def store_bronze(
    delivery: Delivery,
    bronze_path: str,
    *,
    infer_types: bool = False,
    at: datetime | None = None,
) -> StoredLayer:
    """Overwrite Bronze with a delivery's rows, and write a report of any problem files."""
    df = delivery.rows
    if infer_types:
        df = apply_inferred_types(df, df.drop(*SOURCE_ORDER).columns)
    bronze = write_layer(
        add_ingestion_metadata(df, at), bronze_path, "Bronze", delivery.row_count
    )
    report_problem_files(delivery, bronze_path)
    return bronze


def report_problem_files(delivery: Delivery, layer_path: str | None = None) -> None:
    """Log the first rejected or suspect files, and list all in the layer's `PROBLEM_REPORT_DIR`."""
    problem_files = delivery.refused_files.unionByName(
        delivery.doubtful_files, allowMissingColumns=True
    )
    files_to_log = problem_files.orderBy(SOURCE_FILE).take(MAX_LOGGED_FILES)
    for file_name, rejection_reason in files_to_log:
        if rejection_reason:
            log.warning("Refused the file %s: %s", file_name, rejection_reason)
        else:
            log.warning(
                "A line of %s ends inside quotes; may its fields span lines?", file_name
            )
    if files_to_log and layer_path:
        file_count = len(files_to_log) if len(files_to_log) < MAX_LOGGED_FILES else None
        report = write_layer(
            problem_files,
            f"{layer_path}/{PROBLEM_REPORT_DIR}",
            "Problem report",
            file_count,
        )
        log.warning(
            "%d files with a problem are listed at %s", report.row_count, report.path
        )
