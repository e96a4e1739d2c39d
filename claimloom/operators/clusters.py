"""Connected components by randomized graph contraction.

In each round, every node merges into the node with the lowest random priority that it is known to
be connected to. On average this removes at least a quarter of the nodes, regardless of the graph's
diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task
fully resolves the components within its bounded partition of the edges, so most graphs need one or
two rounds.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_salted, join_spread
from claimloom.operators.staging import stage

LINKS_PER_TASK = 500_000


def build_edges_by_key(
    df: DataFrame, node_col: str, keys: Sequence[str], having: str = "true"
) -> DataFrame:
    """Build edges (a, b) that connect all nodes with equal, non-null `keys`.

    Each node links to the smallest node in its group, so n nodes produce n edges, not n squared.
    Groups that fail the aggregate condition `having` produce no edges.
    """
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.expr(f"{having} AS linked")
    )
    return join_spread(df, hubs.filter("linked"), keys).selectExpr(
        f"{node_col} AS a", "b"
    )


def with_component_aggregates(
    df: DataFrame, node_col: str, edges: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add per-component aggregates, salting very large components. `node_col` must be unique."""
    roots = find_connected_components(edges)
    labeled = stage(
        _relabel(df.withColumn("_cluster", F.col(node_col)), "_cluster", roots)
    )
    component_aggs = labeled.groupBy("_cluster").agg(*map(F.expr, agg_exprs))
    return join_salted(labeled, component_aggs, ["_cluster"]).drop("_cluster")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected node to the root (representative node) of its component.

    `edges` has columns a and b. The result is materialized, with columns node and leader (the root).
    """
    roots_by_round = []
    edges = stage(edges.filter("a <> b").select("a", "b"))
    while (num_partitions := math.ceil(edges.count() / LINKS_PER_TASK)) > 1:
        seed = len(roots_by_round)
        roots = stage(
            _find_local_components(edges, num_partitions, seed)
            .groupBy("node")
            .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
        )
        roots_by_round.append(roots)
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots).filter("a <> b")
        edges = stage(
            contracted.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
        )
    roots = _find_local_components(edges, 1, len(roots_by_round))
    while roots_by_round:
        roots = _relabel(roots_by_round.pop(), "leader", roots)
    return stage(roots)


def _find_local_components(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this package.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition_batches := list(batches)):
            return
        batch = pa.concat_batches(partition_batches)
        priority_order = np.argsort(
            np.concatenate([batch["priority_a"], batch["priority_b"]])
        )
        endpoints = (
            pa.concat_arrays([batch["a"], batch["b"]])
            .take(priority_order)
            .dictionary_encode()
        )
        node_indices = np.empty_like(priority_order)
        node_indices[priority_order] = endpoints.indices
        a, b = np.split(node_indices, 2)
        parent = np.arange(len(endpoints.dictionary))
        while (parent[a] != parent[b]).any():
            lower, higher = np.sort([parent[a], parent[b]], axis=0)
            np.minimum.at(parent, higher, lower)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "leader": endpoints.dictionary.take(parent)}
        )

    id_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.repartition(num_partitions)
        .selectExpr(
            "*",
            *(
                f"xxhash64({seed}, {endpoint}) AS priority_{endpoint}"
                for endpoint in "ab"
            ),
        )
        .mapInArrow(label_partition, f"node {id_type}, leader {id_type}")
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmapped nodes unchanged."""
    joined = join_spread(df, roots.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
