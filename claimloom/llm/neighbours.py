"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each unit vector is rotated by three rounds of random sign flips and Hadamard transforms, then
bucketed by its nearest signed axis (Andoni et al., "Practical and optimal LSH for angular
distance", 2015). A query probes its top buckets in each table, and all candidates in them are
reranked by exact score.

The number of probes needed for a given recall depends on the data, so it is calibrated: a bounded
sample of queries is searched by brute force, and the probe count is increased until the sample
reaches the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.batches import to_lists, to_matrix
from claimloom.operators.joins import broadcast_if_few_rows, join_spread, union_all
from claimloom.operators.staging import stage

# Target number of vectors per bucket, used to choose the bucket count.
BUCKET_ROWS = 1024
# Oversized buckets are reranked in tiles of about TILE_ROWS vectors by TILE_ROWS queries.
TILE_ROWS = 4096

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 16
_CELLS_PER_BATCH = 1 << 20
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


class CrossPolytopeLSH:
    """Hash tables with 2^bits buckets each; a bucket id encodes one signed axis per rotation."""

    def __init__(self, dimension: int, rows: int, tables: int, seed: int):
        self.width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        bits_per_rotation = self.width.bit_length()
        bits = max(bits_per_rotation, (rows // BUCKET_ROWS).bit_length())
        self.buckets = 1 << bits
        # The last rotation may use only some of its axes.
        self._axes = [
            1 << min(bits_per_rotation, remaining) - 1
            for remaining in range(bits, 0, -bits_per_rotation)
        ]
        shape = tables, len(self._axes), _ROTATION_ROUNDS, self.width, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probe(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return each vector's top `probes` buckets per table, as ids unique across tables."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.width, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        batch_size = max(
            1, _CELLS_PER_BATCH // min(self.buckets, probes * 2 * self.width)
        )
        batches = np.split(
            unit_vectors, range(batch_size, len(vectors), batch_size), axis=1
        )
        tables = range(len(self._signs))
        return np.block(
            [
                [self._best(batch, table, probes) for table in tables]
                for batch in batches
            ]
        )

    def _best(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        n_vectors = unit_vectors.shape[1]
        scores = np.zeros((n_vectors, 1), np.float32)
        buckets = np.full((n_vectors, 1), table)
        for signs, n_axes in zip(self._signs[table], self._axes):
            rotated = unit_vectors
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            projections = np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T
            candidate_scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                n_vectors, -1
            )
            beam_width = min(probes, candidate_scores.shape[1])
            top_indices = np.argpartition(-candidate_scores, beam_width - 1, axis=1)[
                :, :beam_width
            ]
            scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
            prefix_idx, axis = np.divmod(top_indices, 2 * n_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_idx, axis=1) * 2 * n_axes + axis
            )
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    size = len(columns)
    for _ in range(size.bit_length() - 1):
        even, odd = columns[0::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns / math.sqrt(size)


@dataclass(frozen=True)
class Calibration:
    """The probe count per table and the recall it achieved on the sampled queries."""

    probes: int
    recall: float


class NeighbourIndex:
    """An LSH index of the valid rows of a DataFrame (integer vec_id, embedding).

    Rows are hashed into `tables` hash tables. Rows with a null id, and vectors that are null, zero
    or contain null or non-finite components, are excluded as both candidates and queries. Shorter
    vectors are zero-padded. A duplicate vec_id is returned once, with its highest score. Other
    columns are ignored.
    """

    def __init__(self, vectors: DataFrame, tables: int = 8, seed: int = 0):
        valid_vectors = _filter_valid_vectors(vectors)
        n_rows, dimension = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        self._dimension = dimension or 1
        self._hashes = CrossPolytopeLSH(self._dimension, n_rows, tables, seed)
        self._rows = stage(self._with_buckets(self._fitted(vectors), 1))

    def search(
        self, queries: DataFrame, k: int = 20, probes: int | None = None
    ) -> DataFrame:
        """Return query_id, rank (1-based), vec_id and score for each query's approximate top `k`.

        Queries have the same columns as the indexed table and never match their own vec_id. The
        score is the double-precision inner product; ties are broken by the smaller vec_id. If
        `probes` is omitted, it is calibrated. A query with fewer than `k` matches is retried with
        more probes until it has `k` results or all buckets have been searched.
        """
        probes = probes or self.calibrate(queries, k).probes
        pending, results = self._fitted(queries), []
        while True:
            bucketed_queries = stage(self._with_buckets(pending, probes))
            matches = stage(_rank_top_k(self._rerank(bucketed_queries, k), k))
            completed_ids = matches.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id"
            )
            completed_ids = broadcast_if_few_rows(completed_ids)
            pending = bucketed_queries.drop("buckets").join(
                completed_ids, "vec_id", "anti"
            )
            if probes >= self._hashes.buckets or pending.isEmpty():
                return union_all([*results, matches])
            results.append(
                matches.join(completed_ids.toDF("query_id"), "query_id", "semi")
            )
            probes *= 4

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 20,
        target_recall: float = 0.97,
        max_queries: int = 200,
    ) -> Calibration:
        """Find a probe count that reaches `target_recall` on at most `max_queries` queries.

        Recall is measured against a brute-force search.
        """
        sample_df = (
            self._fitted(queries)
            .orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(max_queries)
        )
        sample = sample_df.toArrow().sort_by("vec_id")
        if not len(sample):
            return Calibration(1, 1.0)
        ground_truth = self._brute_force(sample, k)
        if not len(ground_truth):
            return Calibration(1, 1.0)
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        true_buckets, vectors, probes = (
            to_matrix(ground_truth["buckets"]),
            to_matrix(sample["embedding"]),
            1,
        )
        while True:
            hits = sum(
                np.isin(true_buckets[query_indices == query_idx], probed_buckets)
                .any(axis=1)
                .sum()
                for query_idx, probed_buckets in enumerate(
                    self._hashes.probe(vectors, probes)
                )
            )
            if hits >= min(target_recall, 1) * len(ground_truth):
                return Calibration(probes, float(hits / len(ground_truth)))
            probes += 1 + probes // 8

    def _brute_force(self, sample: pa.Table, k: int) -> pa.Table:
        """Return a small query sample's exact neighbours and their buckets in one index scan."""

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for matches, row_indices in _find_top_k_matches(
                    sample, pa.table(batch), k
                ):
                    yield matches.append_column(
                        "buckets", batch["buckets"].take(row_indices)
                    )

        return _rank_top_k(
            self._rows.mapInArrow(
                scan_batches, f"{_MATCH_SCHEMA}, buckets array<long>"
            ),
            k,
        ).toArrow()

    def _rerank(self, bucketed_queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top `k` matches within each tile of the buckets it probes."""
        query_df, index_df = (
            df.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
            for df in (bucketed_queries, self._rows)
        )
        indicator_dfs = query_df.selectExpr("bucket", "1 AS asks"), index_df.selectExpr(
            "bucket", "1 AS holds"
        )
        block_counts = (
            union_all(indicator_dfs)
            .groupBy("bucket")
            .agg(
                F.ceil(F.count("asks") / TILE_ROWS).alias("query_blocks"),
                F.ceil(F.count("holds") / TILE_ROWS).alias("row_blocks"),
            )
        )
        block_counts = broadcast_if_few_rows(
            stage(block_counts.filter("query_blocks > 0 AND row_blocks > 0"))
        )

        def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
            return (
                join_spread(df, block_counts, ["bucket"])
                .selectExpr(
                    *df.columns,
                    f"pmod(xxhash64(vec_id), {block_col}s) AS {block_col}",
                    f"explode(sequence(0L, {other_block_col}s - 1)) AS {other_block_col}",
                )
                .groupBy("bucket", "query_block", "row_block")
            )

        def rerank_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
            batches = [matches for matches, _ in _find_top_k_matches(queries, rows, k)]
            types = {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
            return pa.Table.from_batches(batches, pa.schema(types))

        query_tiles = group_by_tile(query_df, "query_block", "row_block")
        index_tiles = group_by_tile(index_df, "row_block", "query_block")
        return query_tiles.cogroup(index_tiles).applyInArrow(rerank_tile, _MATCH_SCHEMA)

    def _fitted(self, vectors: DataFrame) -> DataFrame:
        """Pad or truncate valid vectors to the index dimension and drop zero vectors.

        Truncation is safe because components beyond that dimension do not affect the score.
        """
        padding = f"array_repeat(0F, {self._dimension} - size(embedding))"
        resized = F.expr(f"slice(concat(embedding, {padding}), 1, {self._dimension})")
        vectors = _filter_valid_vectors(vectors).withColumn("embedding", resized)
        return vectors.filter("exists(embedding, x -> x <> 0)")

    def _with_buckets(self, vectors: DataFrame, probes: int) -> DataFrame:
        lsh = self._hashes

        @F.arrow_udf("array<long>")
        def compute_buckets(embeddings: pa.Array) -> pa.Array:
            return to_lists(lsh.probe(to_matrix(embeddings), probes))

        return vectors.withColumn("buckets", compute_buckets("embedding"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(f"vec_id IS NOT NULL AND {is_finite}")


def _find_top_k_matches(
    queries: pa.Table, rows: pa.Table, k: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of each query's top `k` matches in `rows`, along with their row indices.

    A matrix product selects the candidates. Its rounding error depends on a vector's position in
    the matrix, so candidates are rescored component by component to give each pair the same score
    in every tile.
    """
    if not len(queries) or not len(rows):
        return
    ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    index_matrix, query_matrix = (
        np.array(to_matrix(table["embedding"]).T, np.float64, order="C")
        for table in (rows, queries)
    )
    # Raise the limit by the number of duplicate ids so they cannot displace distinct matches.
    limit = min(len(ids), k + len(ids) - len(np.unique(ids)))
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=0) * np.abs(index_matrix).max()
    batch_size = max(1, _CELLS_PER_BATCH // len(ids))
    for start in range(0, len(query_ids), batch_size):
        batch = slice(start, start + batch_size)
        approx_scores = query_matrix[:, batch].T @ index_matrix
        not_self = query_ids[batch, None] != ids
        cutoff = np.partition(
            np.where(not_self, approx_scores, -np.inf), -limit, axis=1
        )[:, -limit]
        query_idx, row_idx = np.nonzero(
            not_self & (approx_scores >= (cutoff - tolerance[batch])[:, None])
        )
        query_idx += start
        scores = np.zeros(len(row_idx))
        for query_component, index_component in zip(query_matrix, index_matrix):
            scores += query_component.take(query_idx) * index_component.take(row_idx)
        order = np.lexsort([ids[row_idx], -scores, query_idx])
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit
        ]
        columns = query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]
        yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"]), row_idx[
            top_k
        ]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate and rank each query's matches, keeping the top `k`. Extra columns come last."""
    extra_cols = matches.columns[3:]
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(*(F.max(name).alias(name) for name in ["score", *extra_cols]))
        .select(
            "query_id",
            F.row_number().over(window).alias("rank"),
            "vec_id",
            "score",
            *extra_cols,
        )
        .filter(F.col("rank") <= k)
    )
