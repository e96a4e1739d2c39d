import random

import numpy as np
import pytest

from claimloom.operators.clusters import build_edges_by_key, with_component_aggregates
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.pagerank import page_rank
from tests.support import collect_sorted_rows


def test_connected_components_resolve_chains_and_star_over_multiple_passes(
    scattered, monkeypatch
):
    monkeypatch.setattr("claimloom.operators.clusters.LINKS_PER_TASK", 250)
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(1000)] + ["", "nul\0a", "nul\0b"]
    rng.shuffle(nodes)
    chain = nodes[:600]
    short_chain = nodes[600:603]
    star = nodes[603:990]
    isolated = nodes[990:]
    edges = [*zip(chain, chain[1:]), *zip(short_chain, short_chain[1:])]
    edges += [(star[0], node) for node in star] + edges[:20]
    rng.shuffle(edges)
    result_df = with_component_aggregates(
        create_literal_table(scattered, "node string", zip(nodes)),
        "node",
        create_literal_table(scattered, "a string, b string", edges),
        "min(node) AS smallest",
        "count(*) AS size",
    )
    components = [chain, short_chain, star, *([node] for node in isolated)]
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_build_edges_by_key_emits_one_edge_per_node_and_skips_null_keys(spark):
    df = create_literal_table(
        spark, "id string, shared int", [*zip("abc", [1] * 3), *zip("de", [None] * 2)]
    )
    assert collect_sorted_rows(build_edges_by_key(df, "id", ["shared"])) == [
        ("a", "a"),
        ("b", "a"),
        ("c", "a"),
    ]


@pytest.mark.parametrize("dead_ends", [0, 4])
def test_page_rank_matches_power_iteration(scattered, dead_ends):
    num_nodes, iterations, damping = 12, 7, 0.85
    weights = np.random.default_rng(1).integers(-3, 4, (num_nodes, num_nodes)).clip(0)
    weights[:dead_ends] = 0
    out_weights = weights.sum(axis=1)
    transitions = np.where(
        out_weights[:, None] > 0, weights / out_weights.clip(1)[:, None], 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = (1 - damping) / num_nodes + damping * expected @ transitions

    nodes_df = create_literal_table(
        scattered, "node int, out_weight bigint", enumerate(out_weights.tolist())
    )
    edges = [
        (*endpoints, int(weight))
        for endpoints, weight in np.ndenumerate(weights)
        if weight
    ]
    edges_df = create_literal_table(
        scattered, "source int, target int, weight bigint", edges
    )
    scores = collect_sorted_rows(page_rank(nodes_df, edges_df, iterations, damping))
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)
