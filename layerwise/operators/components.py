"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from layerwise.operators.joins import GroupTable
from layerwise.sources.layers import create_small_dataframe
from layerwise.sources.scratch import stage_with_metrics

# Contraction stops at this many edges; the remaining graph is labelled by union-find on the driver.
FINAL_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` of the string edges (`a`, `b`) with a `component`, named after a member.

    Each step merges every vertex into its lowest-hash neighbour. That removes a constant fraction
    of the vertices on average, so even a long chain takes only O(log n) steps.
    """
    leader_lookups = []
    for step in count():
        edges, metrics = stage_with_metrics(edges, edges="count(*)")
        if metrics["edges"] <= FINAL_EDGES:
            break
        leader_lookups.append(
            GroupTable(_choose_leaders(edges, step), ["vertex"], weight="degree")
        )
        edges = _contract_edges(edges, leader_lookups[-1])

    labels = _label_in_memory(edges)
    for leaders in reversed(leader_lookups):
        labels = _propagate_labels(leaders.rows, labels)
    return labels


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (vertex, neighbour)")
        .groupBy("vertex")
        .agg(
            expr(
                f"min(struct(xxhash64(neighbour, {step}), neighbour)).neighbour AS leader"
            ),
            F.count("*").alias("degree"),
        )
    )


def _contract_edges(edges: DataFrame, leaders: GroupTable) -> DataFrame:
    for endpoint, other in (("a", "b"), ("b", "a")):
        joined_df = leaders.attach_to(
            edges.withColumnRenamed(endpoint, "vertex"), spread=[other]
        )
        edges = joined_df.select(other, col("leader").alias(endpoint))
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propagate_labels(leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each vertex its leader's component. Unlabelled (isolated) leaders use their own id."""
    groups = (
        leaders.groupBy("leader")
        .agg(F.count("*").alias("members"))
        .join(labels.withColumnRenamed("vertex", "leader"), "leader", "left")
        .selectExpr("leader", "members", "coalesce(component, leader) AS component")
    )
    joined_df = GroupTable(groups, ["leader"], weight="members").attach_to(
        leaders, spread=["vertex"]
    )
    return joined_df.select("vertex", "component")


def _label_in_memory(edges: DataFrame) -> DataFrame:
    parents = {}

    def find_root(vertex: str) -> str:
        while (parent := parents.setdefault(vertex, vertex)) != vertex:
            parents[vertex] = parents[parent]
            vertex = parent
        return vertex

    for a, b in edges.select("a", "b").collect():
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    labels = [(vertex, find_root(vertex)) for vertex in parents]
    return create_small_dataframe(
        edges.sparkSession, labels, "vertex string, component string"
    )
