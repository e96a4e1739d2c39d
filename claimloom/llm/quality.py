"""A document quality classifier based on random-indexing word vectors.

Every token has a fixed, sparse, random index vector. Its word vector is the sum of the index
vectors of its neighbours over the whole corpus (Sahlgren, "An introduction to random indexing",
2005), so tokens with similar contexts get similar vectors. Token vectors are pooled into document
features for a two-layer MLP, whose output probabilities are calibrated by temperature scaling on
held-out rows (Guo et al., "On calibration of modern neural networks", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.batches import (
    map_batches,
    map_texts,
    slice_batches,
    to_lists,
    to_matrix,
    to_utf8_bytes,
)
from claimloom.llm.hashing import IS_WORD_BYTE, TextBuffer, SpanHasher, find_runs
from claimloom.llm.training import Adam, sample_labelled_docs, sigmoid

# Default number of token hash slots, which bounds the embedding table regardless of corpus size.
NUM_HASH_SLOTS = 1 << 15
EMBEDDING_DIM = 32
INDEX_ENTRIES = 2

# Tokens are runs of word bytes (1), symbols (2) or newlines (3); other whitespace (0) delimits them.
_TOKEN_CLASSES = np.where(IS_WORD_BYTE, 1, 2).astype(np.uint8)
_TOKEN_CLASSES[list(b" \t\r")] = 0
_TOKEN_CLASSES[ord("\n")] = 3


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardized inputs, one ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1 for each row."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(
            (features - self.centre) / self.scale @ hidden_weights + hidden_bias, 0
        )
        return (hidden @ output_weights + output_bias) / self.temperature


@dataclass(frozen=True)
class QualityModel:
    """Word vectors by hash slot and a classifier. `network` is None if no rows were labelled."""

    vectors: np.ndarray
    network: MLPClassifier | None


def train_word_vectors(docs: DataFrame, slot_count: int = NUM_HASH_SLOTS) -> np.ndarray:
    """Compute an L2-normalized context vector per hash slot from all adjacent token pairs.

    Tokens that hash to the same slot share a vector. A larger `slot_count` reduces collisions but
    costs each task about a kilobyte per slot.

    Tasks compute partial sums as integers, so the result does not depend on partitioning.
    """
    if slot_count < 1:
        raise ValueError("slot_count must be at least 1")
    columns = [f"d{dimension}" for dimension in range(EMBEDDING_DIM)]
    # Each slot has a left-context and a right-context index vector, stored as signed dimensions.
    shape = 2, INDEX_ENTRIES, slot_count
    index_vectors = np.random.default_rng(0).integers(
        0, 2 * EMBEDDING_DIM, shape, "uint8"
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        counts = np.zeros(slot_count * 2 * EMBEDDING_DIM, np.int64)
        for batch in slice_batches(batches, "text"):
            slots, offsets = _hash_tokens(
                to_utf8_bytes(batch["text"]), hasher, slot_count
            )
            right_indices = np.delete(np.arange(len(slots) + 1), offsets)
            bigrams = slots[right_indices - 1], slots[right_indices]
            for entries, neighbour, token in zip(
                index_vectors, bigrams, reversed(bigrams)
            ):
                np.add.at(
                    counts,
                    (token * 2 * EMBEDDING_DIM + entries[:, neighbour]).ravel(),
                    1,
                )
        positive_counts, negative_counts = counts.reshape(
            slot_count, 2, EMBEDDING_DIM
        ).transpose(1, 2, 0)
        sums = positive_counts - negative_counts
        nonzero_slots = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_slots, *sums[:, nonzero_slots]], ["slot", *columns]
        )

    schema = ", ".join(f"{name} long" for name in ["slot", *columns])
    sums = (
        map_batches(docs.select("text"), aggregate_partition, schema)
        .groupBy("slot")
        .sum(*columns)
        .toArrow()
    )
    vectors = np.zeros((slot_count, EMBEDDING_DIM), np.float32)
    vectors[sums["slot"].to_numpy()] = np.column_stack(sums.columns[1:])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    slot_count: int = NUM_HASH_SLOTS,
) -> QualityModel:
    """Train word vectors on all of `docs` and a classifier on at most `max_rows` labelled rows.

    `labels` has doc_id and label (1 for good quality). Tokens are hashed into `slot_count` slots.
    """
    vectors = train_word_vectors(docs, slot_count)
    hasher = SpanHasher()
    sample = map_texts(
        sample_labelled_docs(docs, labels, max_rows),
        lambda texts: [to_lists(_pool_token_vectors(texts, vectors, hasher))],
        "features array<float>",
    )
    rows = sample.toArrow().sort_by("doc_id")
    if not len(rows):
        return QualityModel(vectors, None)
    return QualityModel(
        vectors, fit_network(to_matrix(rows["features"]), rows["label"].to_numpy())
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and score, the probability of label 1, for every row.

    The score depends only on the full text, so duplicate rows get the same score. Null is treated
    as empty text, whose pooled vector is zero. A model trained without labels scores every row 0.5.
    Other columns are ignored.
    """
    hasher = SpanHasher()

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        if model.network is None:
            return [np.full(len(texts), 0.5)]
        features = _pool_token_vectors(texts, model.vectors, hasher).astype(np.float64)
        # Round off floating-point noise that depends on a row's position in the matrix product.
        return [sigmoid(model.network.logits(features)).round(10)]

    return map_texts(docs.select("doc_id", "text"), score_batch, "score double")


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, steps: int = 1500
) -> MLPClassifier:
    """Train the MLP on 80% of the rows and calibrate its temperature on the rest."""
    rng = np.random.default_rng(0)
    holdout_indices, train_indices = np.split(
        rng.permutation(len(labels)), [len(labels) // 5]
    )
    centre = features[train_indices].mean(axis=0)
    scale = features[train_indices].std(axis=0) + 1e-3
    inputs = (features - centre) / scale
    hidden_weights = rng.normal(
        0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden_units)
    )
    output_weights = rng.normal(0, hidden_units**-0.5, hidden_units)
    hidden_bias = np.zeros(hidden_units)
    output_bias = np.zeros(1)
    network = MLPClassifier(
        centre, scale, (hidden_weights, hidden_bias, output_weights, output_bias)
    )

    optimizer = Adam(network.layers)
    weight_decay = 2 / len(train_indices)
    for step in range(steps):
        batch_indices = rng.choice(train_indices, 128)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        grad_logits = (
            sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / len(batch_indices)
        grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ grad_hidden + weight_decay * hidden_weights,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + weight_decay * output_weights,
            grad_logits.sum(keepdims=True),
        )
        optimizer.step(gradients, 0.01 * (1 - step / steps))
    if not len(holdout_indices):
        return network
    temperature = fit_temperature(
        network.logits(features[holdout_indices]), labels[holdout_indices]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss by grid search.

    Labels are smoothed with one pseudo-count per class; otherwise a perfectly classified sample
    would drive the temperature to zero.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    candidates = np.geomspace(0.2, 20, 201)
    scaled = logits / candidates[:, None]
    return float(
        candidates[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _hash_tokens(
    texts: Sequence[bytes], hasher: SpanHasher, slot_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hash slots and the offsets that delimit each text in it."""
    buffer = TextBuffer(texts)
    classes = _TOKEN_CLASSES.take(buffer.bytes)
    classes[buffer.offsets[1:] - 1] = 0
    starts, ends = find_runs(classes)
    slots = (hasher(buffer.bytes, starts, ends) % np.uint64(slot_count)).view(np.int64)
    return slots, np.searchsorted(starts, buffer.offsets)


def _pool_token_vectors(
    texts: Sequence[bytes], vectors: np.ndarray, hasher: SpanHasher
) -> np.ndarray:
    """Compute each text's token vector mean and standard deviation, token count and repetition stats."""
    slots, offsets = _hash_tokens(texts, hasher, len(vectors))
    means, mean_squares = np.zeros((2, len(texts), EMBEDDING_DIM), np.float32)
    token_stats = np.zeros((len(texts), 5), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if num_tokens := end - start:
            tokens = slots[start:end]
            distinct, counts = np.unique(tokens, return_counts=True)
            freqs = counts.astype(np.float32) / num_tokens
            token_vectors = vectors.take(distinct, axis=0)
            means[row], mean_squares[row] = freqs @ token_vectors, freqs @ (
                token_vectors * token_vectors
            )
            repeat_rate = np.count_nonzero(tokens[1:] == tokens[:-1]) / num_tokens
            token_stats[row] = (
                num_tokens,
                1 / (freqs @ freqs),
                len(distinct) / num_tokens,
                freqs.max(),
                repeat_rate,
            )
    return np.hstack(
        [
            means,
            np.sqrt((mean_squares - means * means).clip(min=0)),
            np.log1p(token_stats),
        ]
    )
