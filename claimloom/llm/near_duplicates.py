"""Near-duplicate detection with MinHash bands and odd sketches.

1. Documents with identical words are deduplicated to one representative.
2. Representatives that share a band are compared by their odd sketches. The connected components
   of matching pairs form candidate groups, and only the texts in those groups are read again.
3. Within each candidate group, edges are verified against the full shingle sets.

Steps 2 and 3 handle groups of any size the same way and never materialize all pairs. Each member is
compared with one pivot, which resolves a large cluster of near-duplicates in linear time. Members
that are far from the pivot are compared with all others in tiles of bounded size, and each tile
returns only a spanning forest of its edges. Nothing is capped or sampled.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import map_texts, to_matrix, to_utf8_bytes
from claimloom.llm.sketches import (
    SIGNATURE_SCHEMA,
    SKETCH_BITS,
    SimilarityRule,
    compute_hamming_distances,
)
from claimloom.llm.tables import exclude_docs
from claimloom.operators.clusters import find_connected_components
from claimloom.operators.joins import (
    broadcast_if_few_rows,
    join_spread,
    prevent_broadcast,
)
from claimloom.operators.staging import stage

# Target block sizes, in sketches or in texts and bytes. Each tile compares two blocks.
BLOCK_SKETCHES = 1024
BLOCK_TEXTS = 256
BLOCK_BYTES = 2 << 20


def find_near_duplicate_components(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept per row of `docs` (integer doc_id, text).

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if the
    Jaccard similarity of their shingles is at least `threshold` (inclusive). component_id is the
    smallest doc_id in the connected component, and that document is kept. There are no false
    positive edges; the false negative rate is about 1e-5 at the threshold and far lower above it.

    A text with fewer than `shingle_words` words forms a single shingle. Null texts and texts
    without words have no shingles and never match. Rows that share a doc_id each produce an output
    row and are treated as one document with all their texts; a row with a null doc_id matches only
    exact duplicates. Other columns are ignored. `docs` is scanned twice.
    """
    rule = SimilarityRule(threshold, shingle_words)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = stage(map_texts(texts, rule.sign, SIGNATURE_SCHEMA))
    unique_docs = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
    )
    duplicated = unique_docs.filter("copies > 1").selectExpr("digest", "doc_id AS b")
    exact_edges = join_spread(
        signatures, broadcast_if_few_rows(duplicated), ["digest"]
    ).selectExpr("doc_id AS a", "b")
    fuzzy_edges = _find_verified_edges(
        texts, stage(_find_candidate_groups(unique_docs, rule)), rule
    )

    components = find_connected_components(exact_edges.unionByName(fuzzy_edges))
    component_ids = components.groupBy("leader").agg(
        F.min("node").alias("component_id")
    )
    assignments = join_spread(components, component_ids, ["leader"]).selectExpr(
        "node AS doc_id", "component_id"
    )
    return (
        join_spread(
            signatures, broadcast_if_few_rows(stage(assignments)), ["doc_id"], "left"
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the rows of `docs` with the smallest doc_id in each component, preserving all columns."""
    components = find_near_duplicate_components(docs, threshold, shingle_words)
    return exclude_docs(docs, components.filter("NOT kept"))


def _find_candidate_groups(unique_docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Group documents with similar sketches, returning doc_id, n_shingles, sketch, group, pivot."""
    banded = unique_docs.select("doc_id", F.explode("bands").alias("group"))
    buckets = banded.groupBy("group").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    sketches = unique_docs.select("doc_id", "n_shingles", "sketch")
    pivots = unique_docs.selectExpr("doc_id AS pivot", "sketch AS pivot_sketch")
    buckets = join_spread(buckets.filter("n > 1"), prevent_broadcast(pivots), ["pivot"])
    members = join_spread(banded, prevent_broadcast(buckets), ["group"])
    hamming_distance = sum(
        F.bit_count(F.col("sketch")[word].bitwiseXOR(F.col("pivot_sketch")[word]))
        for word in range(SKETCH_BITS // 64)
    )
    compared = stage(
        join_spread(members, prevent_broadcast(sketches), ["doc_id"])
        .withColumn("near", hamming_distance <= rule.max_distance)
        .drop("pivot_sketch")
    )
    edges = _find_edges_within_groups(
        compared, F.lit(1 / BLOCK_SKETCHES), rule
    ).distinct()
    components = broadcast_if_few_rows(
        find_connected_components(edges).toDF("doc_id", "group")
    )

    # Use the member in the largest buckets as the pivot: it is the most central, so it matches
    # the most other members.
    candidates = compared.groupBy("doc_id", "n_shingles", "sketch").agg(
        F.sum("n").alias("company")
    )
    group_members = stage(join_spread(candidates, components, ["doc_id"]))
    pivot_expr = F.expr("max_by(doc_id, struct(company, ~doc_id)) AS pivot")
    group_pivots = stage(group_members.groupBy("group").agg(pivot_expr))
    return join_spread(
        group_members.drop("company"), broadcast_if_few_rows(group_pivots), ["group"]
    )


def _find_verified_edges(
    texts: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return edges (a, b) that transitively connect all similar pairs in each candidate group."""

    @F.arrow_udf("boolean")
    def is_similar(member_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        results = []
        cached_pivot = None
        pivot_shingles = set()
        for text, pivot_text in zip(
            to_utf8_bytes(member_texts), to_utf8_bytes(pivot_texts)
        ):
            if pivot_text != cached_pivot:
                cached_pivot = pivot_text
                pivot_shingles = rule.shingles(pivot_text)
            shingles = pivot_shingles if text == cached_pivot else rule.shingles(text)
            overlap = len(shingles & pivot_shingles)
            results.append(
                overlap > 0
                and rule.holds(overlap, len(shingles) + len(pivot_shingles) - overlap)
            )
        return pa.array(results, pa.bool_())

    members = stage(join_spread(texts, broadcast_if_few_rows(candidates), ["doc_id"]))
    pivots = (
        members.filter("doc_id = pivot")
        .selectExpr("pivot", "text AS pivot_text")
        .distinct()
    )
    paired = join_spread(members, prevent_broadcast(pivots), ["pivot"])
    compared = stage(
        paired.withColumn("near", is_similar("text", "pivot_text")).drop("pivot_text")
    )
    weight = F.greatest(F.lit(1 / BLOCK_TEXTS), F.octet_length("text") / BLOCK_BYTES)
    return _find_edges_within_groups(compared, weight, rule)


def _find_edges_within_groups(
    compared: DataFrame, weight: Column, rule: SimilarityRule
) -> DataFrame:
    """Return edges (a, b) from near members to their pivot, plus tiled matches for far members.

    `weight` is the fraction of a block that a member occupies. Far members are assigned to the
    first blocks of a group. Blocks of near members are not compared with each other, since the
    pivot already connects them.
    """
    non_pivots = compared.filter("doc_id <> pivot")
    block_counts = (
        non_pivots.groupBy("group")
        .agg(
            F.ceil(F.sum(F.when(~F.col("near"), weight).otherwise(0))).alias(
                "far_blocks"
            ),
            F.ceil(F.sum(F.when(F.col("near"), weight).otherwise(0))).alias(
                "near_blocks"
            ),
            F.count("*").alias("members"),
        )
        .filter("far_blocks > 0 AND members > 1")
    )
    block_sql = "if(near, far_blocks, 0) + pmod(xxhash64(doc_id), if(near, near_blocks, far_blocks))"
    other_blocks_sql = "sequence(0, far_blocks + if(near, 0, near_blocks) - 1)"

    def find_tile_edges(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block_id.as_py()) for block_id in key[1:]
        )
        endpoints = tile["doc_id"].to_numpy()[
            _find_spanning_edges(tile, left, right, rule)
        ]
        return pa.table({"a": endpoints.max(axis=1), "b": endpoints.min(axis=1)})

    tile_edges = (
        join_spread(non_pivots, broadcast_if_few_rows(stage(block_counts)), ["group"])
        .selectExpr(
            "*", f"{block_sql} AS block", f"explode({other_blocks_sql}) AS partner"
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("group", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
    )
    return (
        non_pivots.filter("near")
        .selectExpr("doc_id AS a", "pivot AS b")
        .unionByName(tile_edges)
    )


def _find_spanning_edges(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Return a spanning forest of the matches between two blocks, as pairs of row indices.

    Pairs are filtered by sketch distance and shingle count, then verified against the shingle sets
    if the tile has a text column.
    """
    sketches = to_matrix(tile["sketch"])
    sizes = tile["n_shingles"].to_numpy()
    is_candidate = (
        compute_hamming_distances(sketches[left], sketches[right]) <= rule.max_distance
    )
    is_candidate &= rule.holds(sizes[left, None], sizes[right])
    is_candidate &= rule.holds(sizes[right], sizes[left, None])
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)
    verify = (
        _make_exact_verifier(tile["text"], rule)
        if "text" in tile.column_names
        else None
    )
    component_ids, edges = np.arange(len(tile)), []
    for left_idx in np.flatnonzero(is_candidate.any(axis=1)):
        row = left[left_idx]
        matches = right[
            is_candidate[left_idx] & (component_ids[right] != component_ids[row])
        ]
        if verify and len(matches):
            matches = matches[verify(row, matches)]
        if len(matches):
            merged_ids, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            edges += [(row, matched_row) for matched_row in matches[first_indices]]
            component_ids[np.isin(component_ids, merged_ids)] = component_ids[row]
    return np.array(edges, np.int64).reshape(-1, 2)


def _make_exact_verifier(
    column: pa.ChunkedArray, rule: SimilarityRule
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact one-to-many Jaccard check that lazily encodes shingles as integer ids."""
    texts = to_utf8_bytes(column.combine_chunks())
    vocab = {}

    @cache
    def encode_shingles(row: int) -> np.ndarray:
        shingles = rule.shingles(texts[row])
        return np.array(
            [vocab.setdefault(shingle, len(vocab)) for shingle in shingles], np.int64
        )

    def verify(row: int, candidates: np.ndarray) -> np.ndarray:
        shingles = encode_shingles(int(row))
        candidate_shingles = list(map(encode_shingles, candidates.tolist()))
        shingle_mask = np.zeros(len(vocab), bool)
        shingle_mask[shingles] = True
        offsets = np.cumsum([0, *map(len, candidate_shingles)])
        overlap = np.diff(
            np.append(0, shingle_mask[np.concatenate(candidate_shingles)].cumsum())[
                offsets
            ]
        )
        return (overlap > 0) & rule.holds(
            overlap, len(shingles) + np.diff(offsets) - overlap
        )

    return verify
