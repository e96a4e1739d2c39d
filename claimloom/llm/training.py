"""Shared classifier training utilities: fold assignment, bounded sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in `fold`, assigned by the CRC-32 of doc_id cast to string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` documents by doc_id hash, returning doc_id, label and text.

    `labels` has columns doc_id and label. Labels other than 0 and 1 are ignored. Duplicate ids are
    reduced to one row with the maximum label and the maximum text.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    return sample_texts(
        docs,
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        max_rows,
    )


def sample_texts(docs: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows of `ids` by doc_id hash and join one text to each."""
    sampled_ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    return texts.groupBy(*ids.columns).agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
