"""Operators on array columns holding sets of items from a fixed vocabulary, such as conditions.

Rows with identical sets are pre-aggregated. The data collected to the driver is bounded by the
vocabulary size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.staging import stage

MAX_ITERATIONS = 200

# Clustering has converged when at most this fraction of rows would change segment.
CONVERGENCE_THRESHOLD = 0.005


def aggregate_cooccurrences(
    df: DataFrame, items_col: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Count rows and sum the `summed` columns for each co-occurring pair item_a <= item_b.

    `items_col` must be a sorted array. An item paired with itself gives that item's totals.
    """
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    itemsets_df = df.groupBy(items_col).agg(F.count("*").alias("rows"), *sum_exprs)
    return (
        itemsets_df.selectExpr("*", f"posexplode({items_col}) AS (place, item_a)")
        .selectExpr(
            "*", f"explode(slice({items_col}, place + 1, size({items_col}))) AS item_b"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("rows").alias("rows"), *sum_exprs)
    )


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model over sets of zero-based item indices.

    Attributes:
        anchors: The centroids used for assignment; each set is assigned to the nearest one.
        centres: The exact mean vector of each segment's rows.
        sizes: The number of rows in each segment.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, df: DataFrame, items_col: str) -> DataFrame:
        """Add each row's segment and its squared_distance to that segment's centre."""
        assigned_df = df.withColumn(
            "segment", _nearest_centroid(self.anchors, items_col)
        )
        distance = _squared_distances(self.centres, items_col)[F.col("segment")]
        return assigned_df.withColumn(
            "squared_distance", F.greatest(distance, F.lit(0.0))
        )


def k_means(
    df: DataFrame, items_col: str, vocabulary_size: int, segments: int
) -> Segmentation:
    """Fit k-means with Lloyd's algorithm, initialised from the most frequent sets.

    All sums are integers, so the result does not depend on input partitioning. No segment is
    empty; fewer segments than requested are returned only if there are too few distinct sets.
    """
    itemsets_df = stage(df.groupBy(items_col).agg(F.count("*").alias("weight")))

    def collect_top_vectors(priority: Column, count: int) -> np.ndarray:
        top_rows = (
            itemsets_df.orderBy(priority.desc(), items_col).limit(count).collect()
        )
        vectors = np.zeros((len(top_rows), vocabulary_size))
        for vector, row in zip(vectors, top_rows):
            vector[row[items_col]] = 1
        return vectors

    centroids = collect_top_vectors(F.col("weight"), segments)
    candidate = None
    if not len(centroids):
        return Segmentation(centroids, centroids, np.zeros(0))
    for _ in range(MAX_ITERATIONS):
        previous_centroids = centroids if candidate is None else candidate.anchors
        sizes, sums, reassigned_count = _compute_cluster_stats(
            itemsets_df, items_col, centroids, previous_centroids
        )
        if (
            candidate is not None
            and reassigned_count <= CONVERGENCE_THRESHOLD * sizes.sum()
        ):
            return candidate
        means = sums / np.maximum(sizes, 1)[:, None]
        candidate = Segmentation(centroids, means, sizes) if sizes.all() else None
        if candidate is None:
            min_distance = F.array_min(_squared_distances(means[sizes > 0], items_col))
            means[sizes == 0] = collect_top_vectors(
                min_distance, int((sizes == 0).sum())
            )
        centroids = means
    raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} refinements")


def _compute_cluster_stats(
    itemsets_df: DataFrame,
    items_col: str,
    centroids: np.ndarray,
    previous_centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return row and item counts per cluster, and the number of rows that changed cluster."""
    row_count_index = centroids.shape[1]
    item_counts = (
        itemsets_df.withColumn("segment", _nearest_centroid(centroids, items_col))
        .withColumn(
            "moved",
            F.col("segment") != _nearest_centroid(previous_centroids, items_col),
        )
        .withColumn("item", F.explode(F.array_append(items_col, row_count_index)))
        .groupBy("segment", "item", "moved")
        .agg(F.sum("weight"))
        .collect()
    )
    totals = np.zeros((len(centroids), row_count_index + 1), dtype=np.int64)
    reassigned_count = 0
    for segment, item, is_reassigned, weight in item_counts:
        totals[segment, item] += weight
        if is_reassigned and item == row_count_index:
            reassigned_count += weight
    return totals[:, row_count_index], totals[:, :row_count_index], reassigned_count


def _squared_distances(centroids: np.ndarray, items_col: str) -> Column:
    """Return the squared distance to each centroid: its squared norm, adjusted per item present."""

    def build_distance_sql(centroid: np.ndarray) -> str:
        deltas = ", ".join(f"{delta}D" for delta in 1 - 2 * centroid)
        return f"aggregate({items_col}, {centroid @ centroid}D, (total, item) -> total + array({deltas})[item])"

    return F.expr(
        f"CAST(array({', '.join(map(build_distance_sql, centroids))}) AS ARRAY<DOUBLE>)"
    )


def _nearest_centroid(centroids: np.ndarray, items_col: str) -> Column:
    indices = F.sequence(F.lit(0), F.lit(max(len(centroids) - 1, 0)))
    indexed_distances = F.arrays_zip(
        _squared_distances(centroids, items_col).alias("distance"),
        indices.alias("number"),
    )
    return F.array_min(indexed_distances)["number"]
