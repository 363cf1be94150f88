"""Refresh for typed tables that already have a unique key, and so need no deduplication."""

from pyspark.sql import SparkSession

from layerwise.contract import TableContract
from layerwise.operators.columns import require_columns
from layerwise.operators.features import add_features
from layerwise.operators.ordering import add_sequential_ids
from layerwise.operators.rules import filter_rejected, filter_valid
from layerwise.sources.filesystem import require_disjoint_paths
from layerwise.sources.layers import StoredLayer, read_layer, write_layer


def refresh_keyed_table(
    spark: SparkSession,
    source_path: str,
    valid_path: str,
    quarantine_path: str,
    contract: TableContract,
    key: str,
) -> tuple[StoredLayer, StoredLayer]:
    """Split a table into valid and quarantined rows, and write and return both.

    Valid rows get sequential ids, ordered by the unique integer `key`, and the contract's features.
    """
    require_disjoint_paths(
        spark, inputs=[source_path], outputs=[valid_path, quarantine_path]
    )
    source = read_layer(spark, source_path, allow_empty=True)
    df = require_columns(source, [key, *contract.columns])
    with_ids = add_sequential_ids(
        filter_valid(df, contract.rules), [key], contract.id_column
    )
    return (
        write_layer(add_features(with_ids, contract.derived), valid_path, "Valid rows"),
        write_layer(filter_rejected(df, contract.rules), quarantine_path, "Quarantine"),
    )
