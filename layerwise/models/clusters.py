"""Deterministic k-means on standardised columns.

Spark's built-in k-means uses a single random initialisation that depends on partitioning. This
module runs several k-means++ initialisations with hash-based sampling and trains them together:
each iteration is one aggregation over all clusters of all runs. Only the aggregated statistics are
collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from layerwise.analytics.moments import compute_moments
from layerwise.functions.sql import column_list, literal, quoted
from layerwise.sources.scratch import cached

# A run has converged when at most this fraction of the rows would be reassigned.
_CONVERGENCE_FRACTION = 0.005
# Runs other than the best stop early once an iteration cuts their cost by less than this fraction.
_MIN_IMPROVEMENT = 0.002
# Placeholder for a centre that has not been sampled yet. All points are equidistant from it.
_FAR_SENTINEL = 1e100
# Rows per task.
_FEWEST_ROWS, _MOST_ROWS = 20_000, 1_000_000
_PARTIAL_AGGREGATE_SCHEMA = pa.schema(
    dict.fromkeys(["run", "id", "size", "moved"], pa.int64())
    | dict.fromkeys(["cost", "ticket"], pa.float64())
    | dict.fromkeys(["sums", "candidate"], pa.list_(pa.float64()))
)

Centres = list[list[float]]


@dataclass
class _KMeansRun:
    """State of one run. `centres` holds the means of the clusters assigned using `previous`."""

    centres: Centres = field(default_factory=list)
    previous: Centres = field(default_factory=list)
    cost: float = inf
    is_improving: bool = True
    is_settled: bool = False

    def advance(self, clusters: list[Row], k: int) -> None:
        """Sample another centre, update the centres to the cluster means, or mark convergence."""
        cost = sum(cluster.cost for cluster in clusters)
        excess_moves = sum(
            row.moved - _CONVERGENCE_FRACTION * row.size for row in clusters
        )
        if not cost:
            self.previous, self.cost, self.is_settled = self.centres, cost, True
        elif len(clusters) < k or not self.centres:
            new_centre = min(
                (row.ticket, row.candidate) for row in clusters if row.cost
            )[1]
            non_empty_centres = [
                self.centres[cluster.id] for cluster in clusters if self.centres
            ]
            self.previous, self.centres = [], [*non_empty_centres, new_centre]
        elif self.previous and excess_moves <= 0:
            self.cost, self.is_settled = cost, True
        else:
            self.cost, self.is_improving = (
                cost,
                cost < (1 - _MIN_IMPROVEMENT) * self.cost,
            )
            self.previous, self.centres = self.centres, [
                cluster.mean for cluster in clusters
            ]


def cluster_records(
    df: DataFrame,
    columns: Sequence[str],
    row_key: Sequence[str],
    k: int,
    num_runs: int = 16,
) -> DataFrame:
    """Add `cluster_id` and the `squared_distance` from the record to the mean of its cluster.

    Uses the lowest-cost result of `num_runs` initialisations. Fewer than `k` clusters are returned
    only if there are fewer than `k` distinct points.
    """
    moments = compute_moments(df, columns)
    if not moments.count:
        return df.selectExpr("*", "0 AS cluster_id", "0D AS squared_distance")
    axes = [f"_axis_{index}" for index in range(len(columns))]
    standardised = zip(moments.standardised(), axes, strict=True)
    points = df.selectExpr("*", *(f"{sql} AS {axis}" for sql, axis in standardised))

    runs = [_KMeansRun() for _ in range(num_runs)]
    train_df = points.selectExpr(
        *axes, f"xxhash64({column_list([*row_key, *columns])}) AS draw"
    )
    with cached(_repartition_evenly(train_df, moments.count)) as train_df:
        while active_runs := _get_active_runs(runs):
            cluster_stats = _compute_cluster_stats(train_df, axes, active_runs, k)
            for run_id, clusters in groupby(cluster_stats, lambda cluster: cluster.run):
                runs[run_id].advance(list(clusters), k)

    return _assign_clusters(points, axes, _select_best_run(runs)).selectExpr(
        *map(quoted, df.columns),
        "_cluster AS cluster_id",
        "_distance AS squared_distance",
    )


def _repartition_evenly(points: DataFrame, row_count: int) -> DataFrame:
    """Give each core the same number of equal-sized partitions to avoid straggler tasks."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        ceil(row_count / _FEWEST_ROWS), cores * ceil(row_count / cores / _MOST_ROWS)
    )
    return points.repartition(num_tasks, "draw")


def _select_best_run(runs: list[_KMeansRun]) -> _KMeansRun:
    """Return the first lowest-cost run, with a tolerance so rounding does not affect the choice."""
    min_cost = min(run.cost for run in runs)
    return next(run for run in runs if run.cost <= min_cost * (1 + 1e-9))


def _get_active_runs(runs: list[_KMeansRun]) -> dict[int, _KMeansRun]:
    return {
        run_id: run
        for run_id, run in enumerate(runs)
        if not run.is_settled and (run.is_improving or run is _select_best_run(runs))
    }


def _compute_cluster_stats(
    points: DataFrame, axes: list[str], runs: dict[int, _KMeansRun], k: int
) -> list[Row]:
    """Compute each non-empty cluster's size, mean, cost and newly assigned (`moved`) point count.

    A run's `candidate` with the lowest `ticket` is a sample weighted by squared distance. This
    normally takes one pass, but only runs with fewer than `k` centres sample a candidate, so the
    pass is repeated in the rare case that a cluster becomes empty.
    """

    def collect_stats(sampling_run_ids: set[int]) -> list[Row]:
        means_sql = ", ".join(
            f"sum(sums[{index}]) / sum(size)" for index in range(len(axes))
        )
        stats_sql = f"""struct(
            sum(size) AS size, sum(moved) AS moved, sum(cost) AS cost, array({means_sql}) AS mean,
            min(ticket) AS ticket, min_by(candidate, ticket) AS candidate)"""
        return sorted(
            _aggregate_clusters_per_batch(points, axes, runs, sampling_run_ids)
            .groupBy("run", "id")
            .agg(expr(stats_sql).alias("figures"))
            .select("run", "id", "figures.*")
            .collect()
        )

    sampling_run_ids = {run_id for run_id, run in runs.items() if len(run.centres) < k}
    clusters = collect_stats(sampling_run_ids)
    cluster_counts = Counter(cluster.run for cluster in clusters)
    incomplete_run_ids = {run_id for run_id in runs if cluster_counts[run_id] < k}
    return (
        clusters
        if incomplete_run_ids == sampling_run_ids
        else collect_stats(incomplete_run_ids)
    )


def _aggregate_clusters_per_batch(
    points: DataFrame,
    axes: list[str],
    runs: dict[int, _KMeansRun],
    sampling_run_ids: set[int],
) -> DataFrame:
    """Pre-aggregate to one row per Arrow batch and cluster, avoiding a row per point and run."""
    run_states = [
        (run_id, run.centres or [[_FAR_SENTINEL] * len(axes)], run.previous)
        for run_id, run in runs.items()
    ]

    # These functions are nested so that executors do not need this library installed.
    def find_nearest(
        values: list[np.ndarray], centres: Centres
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find nearest centres, mirroring the arithmetic of `_assign_clusters` so ties match."""
        ids = np.zeros(len(values[0]), np.int32)
        min_distances = inf
        for index, centre in enumerate(centres):
            distance = 0.0
            for axis_values, coordinate in zip(values, centre, strict=True):
                delta = axis_values - coordinate
                distance += np.square(delta, out=delta)
            np.maximum(ids, (distance < min_distances) * np.int32(index), out=ids)
            min_distances = np.minimum(min_distances, distance, out=distance)
        return ids.astype(np.intp), min_distances

    def sample_centre(
        values: list[np.ndarray], weights: np.ndarray, uniform: np.ndarray
    ) -> dict:
        with np.errstate(divide="ignore"):
            sampling_keys = -np.log(uniform) / weights
        index = sampling_keys.argmin()
        return {
            "ticket": sampling_keys[index],
            "candidate": [column[index] for column in values],
        }

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        values = [batch[axis].to_numpy() for axis in axes]
        for run_id, centres, previous in run_states:
            ids, min_distances = find_nearest(values, centres)
            has_moved = ids != (find_nearest(values, previous)[0] if previous else ids)
            sizes, moved, costs, *sums = (
                np.bincount(ids, weights)
                for weights in (None, has_moved, min_distances, *values)
            )
            run = {"run": run_id}
            if run_id in sampling_run_ids:
                run |= sample_centre(
                    values, min_distances, batch[f"_uniform_{run_id}"].to_numpy()
                )
            for index in np.flatnonzero(sizes):
                counts = {"id": index, "size": sizes[index], "moved": int(moved[index])}
                yield run | counts | {
                    "cost": costs[index],
                    "sums": [s[index] for s in sums],
                }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(aggregate_batch(batch)), _PARTIAL_AGGREGATE_SCHEMA
            )

    def build_uniform_sql(run_id: int) -> str:
        bits = f"shiftrightunsigned(xxhash64(draw, {run_id}, {len(runs[run_id].centres)}), 12)"
        return f"({bits} + 0.5D) / {2**52} AS _uniform_{run_id}"

    input_df = points.selectExpr(
        *axes, *map(build_uniform_sql, sorted(sampling_run_ids))
    )
    return input_df.mapInArrow(
        aggregate_partition, from_arrow_schema(_PARTIAL_AGGREGATE_SCHEMA)
    )


def _assign_clusters(points: DataFrame, axes: list[str], run: _KMeansRun) -> DataFrame:
    """Add `_cluster`, using the run's previous centres, and the squared `_distance` to its mean."""

    def build_distances_sql(centres: Centres) -> str:
        squared_distances = (
            " + ".join(
                f"pow({axis} - {literal(coord)}, 2)"
                for axis, coord in zip(axes, centre)
            )
            for centre in centres
        )
        return f"array({', '.join(squared_distances)})"

    return (
        points.selectExpr("*", f"{build_distances_sql(run.previous)} AS _previous")
        .selectExpr(
            "*", "INT(array_position(_previous, array_min(_previous))) - 1 AS _cluster"
        )
        .selectExpr("*", f"{build_distances_sql(run.centres)}[_cluster] AS _distance")
    )
