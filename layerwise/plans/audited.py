"""Audited refresh: every row is accounted for, and ids are assigned in source file order."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from layerwise.contract import TableContract
from layerwise.functions.sql import literal
from layerwise.lineage import SOURCE_FILE
from layerwise.plans.bronze import BronzeResult, ingest_bronze
from layerwise.plans.gold import GoldResult, build_gold
from layerwise.plans.layout import LAYERS, Layout, refresh_step
from layerwise.plans.silver import SilverResult, build_silver
from layerwise.sources.filesystem import is_complete
from layerwise.sources.layers import read_layer


@dataclass(frozen=True)
class RefreshResult:
    """The result of each step that ran."""

    bronze: BronzeResult | None = None
    silver: SilverResult | None = None
    gold: GoldResult | None = None


def run_audited_refresh(
    spark: SparkSession,
    landing_path: str | None,
    layout: Layout,
    contract: TableContract,
    *,
    start_at: str = "bronze",
    stop_after: str = "gold",
) -> RefreshResult:
    """Build Bronze, Silver and Gold in order, each from the stored upstream layer.

    The first failure raises a `RefreshError` that names its layer and leaves downstream layers
    unchanged. Every step overwrites its outputs, so a run can be restarted with `start_at`. Only
    the Bronze step needs `landing_path`.
    """
    layers = LAYERS[LAYERS.index(start_at) : LAYERS.index(stop_after) + 1]
    if not layers:
        raise ValueError(
            f"A refresh cannot start at {start_at} and stop after {stop_after}."
        )
    if "bronze" in layers and landing_path is None:
        raise ValueError("The Bronze step needs a landing folder.")
    steps = {
        "bronze": lambda: ingest_bronze(spark, landing_path, layout.bronze),
        "silver": lambda: build_silver(
            spark,
            _require_complete_layer(spark, layout.bronze),
            layout.silver,
            layout.quarantine,
            contract,
        ),
        "gold": lambda: build_gold(
            spark,
            _require_complete_layer(spark, layout.silver),
            layout.gold,
            layout.summary,
            contract,
        ),
    }
    results = {}
    for layer in layers:
        with refresh_step(layer):
            results[layer] = steps[layer]()
    return RefreshResult(**results)


def _require_complete_layer(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `FileNotFoundError` if the layer is missing or partially written."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"No completely written layer is stored at {path}")
    return path


def count_stored_layers(spark: SparkSession, layout: Layout) -> DataFrame:
    """Count the rows and source files in each stored layer. The file count is null for Gold."""
    paths = {
        "bronze": layout.bronze,
        "silver": layout.silver,
        "rejected": layout.quarantine,
        "gold": layout.gold,
    }

    def count_layer(layer: str) -> DataFrame:
        df = read_layer(spark, paths[layer], allow_empty=True)
        file_count = (
            f"count(DISTINCT {SOURCE_FILE})"
            if SOURCE_FILE in df.columns
            else "BIGINT(NULL)"
        )
        return df.selectExpr(
            f"{literal(layer)} AS layer",
            "count(*) AS row_count",
            f"{file_count} AS file_count",
        )

    return reduce(DataFrame.union, map(count_layer, paths))
