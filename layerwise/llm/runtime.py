"""Run NumPy code on size-bounded batches in Spark tasks, and stage reused intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from functools import wraps
from itertools import batched, pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from layerwise.session import default_settings, apply_default_settings
from layerwise.sources.filesystem import write_file
from layerwise.sources.scratch import scratch_folder, scratch_scope

# Intermediate arrays are tens of times larger than their input, so batches are sliced to about this
# many bytes or list elements. A single value above the limit is never split.
SLICE_SIZE = 2**18
_SIZE_OF_EMPTY_VALUE = 32
_ROWS_PER_BATCH = 2048

# Shuffle files are not needed once a table is staged, so delete them eagerly to free disk space.
_STAGING_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# The JVM and Python each buffer several Arrow batches off-heap, at 64 MB per batch by default.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing `df` to a new `path`, by default in the shared scratch folder."""
    spark = df.sparkSession
    path = path or f"{scratch_folder(spark, 'stage')}/rows"
    with default_settings(spark, _STAGING_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to stage its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{scratch_folder(df.sparkSession, 'result')}/rows"
        with scratch_scope():
            return stage(job(df, *args, **kwargs), path)

    return wrapper


def join_aggregate_with_skew(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join key.

    AQE splits a hot key across tasks only if both sides come directly from a shuffle, so
    `coalesce` is used to discard the aggregate's known output partitioning.
    """
    return df.join(agg_df.coalesce(2**31 - 1), on, how)


def apply_sliced(
    func: Callable[[pa.Array], pa.Array | list], column: Column | str, result_type: str
) -> Column:
    """Apply `func` to a string or array column in bounded slices, producing one result per row."""
    prepare_executors(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _iter_slices([batch]):
                yield pa.array(func(batch[row_slice]), arrow_type)

    return process_slices(column)


def map_sliced(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's slices; it yields each output batch as a list of columns."""
    prepare_executors(df.sparkSession)
    schema = pa.schema(to_arrow_type(DataType.fromDDL(schema_ddl)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_slices(batch.columns)
        )
        return (pa.record_batch(arrays, schema=schema) for arrays in func(slices))

    return df.mapInArrow(process_partition, schema_ddl)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples. Output rows should be small."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return (list(zip(*results)) for results in batched(func(rows), _ROWS_PER_BATCH))

    return map_sliced(df, process_partition, schema_ddl)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def _iter_slices(columns: list[pa.Array]) -> Iterator[slice]:
    row_sizes = sum(map(_estimate_value_sizes, columns))
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // SLICE_SIZE, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(row_sizes)])
    )


def _estimate_value_sizes(values: pa.Array) -> np.ndarray:
    if isinstance(values, pa.StructArray):
        return sum(map(_estimate_value_sizes, values.flatten()))
    sizes = np.full(len(values), _SIZE_OF_EMPTY_VALUE)
    if isinstance(values, pa.ListArray):
        sizes += pc.list_value_length(values).fill_null(0).to_numpy()
    elif values.type in (
        pa.string(),
        pa.binary(),
        pa.large_string(),
        pa.large_binary(),
    ):
        sizes += pc.binary_length(values).fill_null(0).to_numpy()
    return sizes


def prepare_executors(spark: SparkSession) -> None:
    """Configure small Arrow batches and ship this package once so executors need not install it."""
    apply_default_settings(spark, _BATCH_SETTINGS)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package = Path(__file__).resolve().parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        # Keep the archive outside any scratch scope, since executors added later also fetch it.
        path = (
            f"{Context().run(scratch_folder, spark, 'code')}/{package.name}-tasks.zip"
        )
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)
