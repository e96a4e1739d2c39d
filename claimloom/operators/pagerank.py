"""Weighted PageRank as a chain of joins, without collecting data to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_spread, union_all
from claimloom.operators.staging import stage

STEPS_PER_STAGE = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return each node's score after exactly `num_iterations`, starting from uniform scores.

    `nodes` has columns node and out_weight, and `edges` has source, target and weight; both are
    read several times. Dangling nodes (no outgoing edges) split their score evenly over all nodes.

    Dangling mass is accumulated in a virtual node with a null ID. It receives a copy of every
    contribution to a dangling node and has an edge to every node, so each iteration is one join.
    """
    uniform_prob = 1 / nodes.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    out_edges = join_spread(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    )
    transitions = union_all(
        [
            out_edges.selectExpr("source", "target", "weight / out_weight AS share"),
            nodes.select(F.col("node").alias("target"), uniform_prob.alias("share")),
        ]
    )
    # The virtual node always has a self-loop, even of weight 0, so it persists across iterations.
    virtual_node_edges = (
        join_spread(transitions, nodes.withColumnRenamed("node", "target"), ["target"])
        .filter("out_weight = 0 OR source IS NULL")
        .groupBy("source")
        .agg(F.expr("sum(IF(out_weight = 0, share, 0)) AS share"))
    )
    transitions = stage(union_all([transitions, virtual_node_edges]))

    # The virtual node's outgoing weights are also the initial scores and teleport probabilities.
    scores = transitions.filter("source IS NULL").selectExpr(
        "target AS source", "share AS score"
    )
    score_expr = f"sum(share * ({damping}D * score + IF(source IS NULL, 1 - {damping}D, 0))) AS score"
    for iteration in range(num_iterations):
        if iteration and iteration % STEPS_PER_STAGE == 0:
            scores = stage(scores)
        contributions = join_spread(transitions, scores, ["source"], null_safe=True)
        scores = contributions.groupBy(F.col("target").alias("source")).agg(
            F.expr(score_expr)
        )
    return scores.filter("source IS NOT NULL").withColumnRenamed("source", "node")
