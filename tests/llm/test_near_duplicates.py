import random
from itertools import combinations

import numpy as np
import pytest

from claimloom.llm import near_duplicates
from claimloom.llm.batches import to_matrix
from claimloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from claimloom.llm.sketches import (
    SimilarityRule,
    estimate_jaccard_similarity,
    compute_hamming_distances,
)
from claimloom.operators import joins
from tests.llm.support import EDGE_CASE_TEXTS, documents, words
from tests.support import collect_sorted_rows


def brute_force(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(1, len(tokens) - 4))
            if tokens
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted([components[a], components[b]])
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    return sorted(
        (key, len(shingles[key]), components[key], key == components[key])
        for key, _ in rows
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.random()}"
    return edited


@pytest.mark.parametrize(
    "percent, block, broadcast_rows", [(85, 256, 100_000), (80, 7, 0)]
)
def test_components_match_brute_force(
    scattered, monkeypatch, percent, block, broadcast_rows
):
    """Cover transitive matches, similarities near and at the threshold, and many duplicates."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", 3 * block)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows)
    rng = random.Random(percent)
    edit_chain = [words(rng, 100)]
    base_text = words(rng, 120)
    long_text = words(rng, 20_000)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(50)
    ]
    text_a, text_b = words(rng, 104), words(rng, 104)
    boundary_cases = [text_a, text_a[: percent + 4], text_b, text_b[: percent + 3]]
    partial_overlaps = [base_text[:60] + words(rng, 40) for _ in range(20)]
    word_lists = [
        *edit_chain,
        *variants,
        *boundary_cases,
        *partial_overlaps,
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        *["Same  short\tTEXT", "same short text"] * 15,
    ]
    texts += ["É b", "é b", "a a a a a", "a a a a a a a a"]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -3), (-3, texts[0])]
    docs = documents(scattered, rows, "digest", "kept", "group")
    assert collect_sorted_rows(
        find_near_duplicate_components(docs, percent / 100)
    ) == brute_force(rows, percent)


def test_sketches_estimate_jaccard_similarity_and_accept_pairs_at_threshold():
    rule, rng = SimilarityRule(0.85), random.Random(0)
    word_lists = [words(rng, 204) for _ in range(400)]
    (*_, bands, sketches), (*_, truncated_bands, truncated_sketches) = (
        rule.sign([" ".join(tokens[:length]).encode() for tokens in word_lists])
        for length in (204, 174)
    )
    distances = compute_hamming_distances(
        to_matrix(sketches), to_matrix(truncated_sketches)
    )
    estimates = estimate_jaccard_similarity(distances.diagonal())
    assert estimates.mean() == pytest.approx(0.85, abs=0.005) and estimates.std() < 0.03
    assert ((distances <= rule.max_distance) == np.eye(400, dtype=bool)).all()
    assert (to_matrix(bands) == to_matrix(truncated_bands)).any(axis=1).all()


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A b"), (3, None), (4, None), (None, "c")], "kept"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in (None, 1, 3, 4)
    ]


def test_empty_table(spark):
    assert find_near_duplicate_components(documents(spark, [])).isEmpty()
