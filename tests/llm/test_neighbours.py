import numpy as np
import pytest

from claimloom.llm import neighbours
from claimloom.llm.neighbours import (
    CrossPolytopeLSH,
    NeighbourIndex,
    hadamard_transform,
)
from claimloom.operators.lookups import create_literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def table(spark, rows):
    embeddings = create_literal_table(
        spark, "vec_id long, embedding array<float>", rows
    )
    return with_conflicting_columns(embeddings, "buckets", "score", "query_id")


def brute_force(vectors, query_id, k):
    scores = {
        vec_id: sum(
            (float(a) * float(b) for a, b in zip(vectors[query_id], vector)),
            np.float64(),
        )
        for vec_id, vector in enumerate(vectors)
        if vec_id != query_id
    }
    top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id]) for rank, vec_id in enumerate(top_k, 1)
    ]


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert matrix @ matrix.T == pytest.approx(np.eye(16))
    assert np.abs(matrix) == pytest.approx(0.25)


def test_bucket_count_scales_with_corpus_and_probe_sets_are_nested():
    lsh = CrossPolytopeLSH(dimension=20, rows=10**8, tables=3, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, 20))
    single_probe, few_probes, many_probes = (
        lsh.probe(vectors, probes) for probes in (1, 5, 40)
    )
    assert lsh.buckets == 2**17
    assert (single_probe // lsh.buckets == [0, 1, 2]).all()
    assert all(
        set(a) < set(b) < set(c)
        for a, b, c in zip(single_probe, few_probes, many_probes)
    )
    assert (lsh.probe(vectors * 1e200, 1) == single_probe).all()


def test_recall_is_high_and_scores_are_exact_with_varying_norms(scattered):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 24)) * rng.uniform(0.5, 2, (900, 1))).astype("f4")
    embeddings = table(scattered, enumerate(vectors.tolist()))
    actual = collect_sorted_rows(
        NeighbourIndex(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=10)
    )
    expected = [
        match
        for query_id in range(0, 900, 20)
        for match in brute_force(vectors, query_id, 10)
    ]
    assert [match[:2] for match in actual] == [match[:2] for match in expected]
    true_neighbours = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert (
        np.mean(
            [
                (query_id, vec_id, score) in true_neighbours
                for query_id, _, vec_id, score in actual
            ]
        )
        > 0.9
    )


def test_skewed_bucket_is_tiled_and_ties_break_by_lowest_id(scattered, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    vectors = np.tile(np.float32([0.3, -0.7, 0.1]), (150, 1))
    embeddings = table(scattered, enumerate(vectors.tolist()))
    actual = NeighbourIndex(embeddings, tables=2).search(embeddings, k=3, probes=1)
    assert collect_sorted_rows(actual) == [
        match for query_id in range(150) for match in brute_force(vectors, query_id, 3)
    ]


def test_small_index_returns_all_candidates_and_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    valid_rows = [(0, [1.0, 2.0]), (1, [-1.0, -2.0]), (1, [-1.0, -2.0]), (2, [3.0])]
    embeddings = table(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 3)]
    )
    actual = NeighbourIndex(embeddings).search(
        embeddings.filter("vec_id NOT IN (1, 2)"), probes=8
    )
    assert collect_sorted_rows(actual) == [(0, 1, 2, 3.0), (0, 2, 1, -5.0)]


def test_empty_table(spark):
    assert NeighbourIndex(table(spark, [])).search(table(spark, [])).isEmpty()
