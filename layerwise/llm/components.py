"""Distributed connected components for graphs that do not fit in a single process.

Each iteration hooks every node to its smallest neighbour and then does one pointer-jumping step;
see Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", SOSA 2019.
Before each shuffle, tasks also merge components locally within bounded batches of edges.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from layerwise.llm.runtime import map_sliced, stage

# At 4,096 edges per slice, a task holds about a million edges in memory.
SLICES_PER_MERGE = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two long columns. Root nodes have no row of their own in the result.
    """
    while True:
        # Sort so that a retried task merges the same batches.
        sorted_edges = edges.toDF("a", "b").sortWithinPartitions("b", "a")
        merged = map_sliced(
            sorted_edges, _merge_local_components, "node long, root long"
        )
        # Each batch of edges contributes at most one root per node.
        nodes = stage(merged.groupBy("node").agg(collect_set("root").alias("roots")))
        hooked = nodes.selectExpr(
            "node", "array_min(roots) AS parent", "explode(roots) AS root"
        )
        if _is_star_forest(hooked):
            return hooked.drop("parent")
        root_parents = nodes.selectExpr("node AS root", "array_min(roots) AS beyond")
        edges = hooked.join(root_parents, "root", "left").selectExpr(
            "IF(root = parent, node, parent)", "coalesce(beyond, root)"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    assignments = edges.selectExpr("explode(array(node, root)) AS node", "root")
    conflicts = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("is_torn")
    )
    return conflicts.filter("is_torn").isEmpty()


def _merge_local_components(parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batched(parts, SLICES_PER_MERGE):
        edges = np.hstack(
            [[part["a"].to_numpy(), part["b"].to_numpy()] for part in batch]
        )
        nodes, edges = np.unique(edges, return_inverse=True)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_child = roots != np.arange(len(nodes))
        yield [nodes[is_child], nodes[roots[is_child]]]
