"""Staging and caching for reused intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession

from layerwise.session import default_settings, is_local
from layerwise.sources.filesystem import TemporaryFolder
from layerwise.sources.layers import write_and_reload

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a small cached result keeps every shuffle partition and writes one file for each.
_MERGE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder shared by all executors until the application or `scratch_scope` exits."""
    temp_folder = TemporaryFolder(spark, _shared_folder(spark), purpose)
    if (scope := _scope.get()) is not None:
        scope.callback(temp_folder.remove)
    return temp_folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def stage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to the shared folder and reading them back."""
    return write_and_reload(rows, f"{scratch_folder(rows.sparkSession, 'stage')}/rows")


def stage_with_metrics(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Stage `rows` and return the staged DataFrame with the values of the named SQL aggregates."""
    staged_df = stage(rows)
    return (
        staged_df,
        staged_df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in aggregates.items())
        ).first(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors until the block exits. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _MERGE_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
