"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from its words and word stems, and the scores are combined with noisy-or:

    P(document) = 1 - (1 - leak) * product over sentences of (1 - P(sentence))

Labels are document-level only. Maximizing their likelihood attributes toxicity to the sentences
that best explain it, which locates the offending sentences. The leak term accounts for labels that
no sentence explains. A sentence with no evidence scores exactly 0; otherwise length alone would
make a clean document toxic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import map_batches, map_texts, slice_batches, to_utf8_bytes
from claimloom.llm.hashing import IS_WORD_BYTE, TextBuffer, SpanHasher, find_runs
from claimloom.llm.training import Adam, sample_labelled_docs, sigmoid
from claimloom.operators.staging import stage

# Word prefixes of these byte lengths are also features, so inflected forms share evidence.
STEM_BYTES = (4, 6)

# Feature selection thresholds: the minimum toxicity odds ratio and the minimum evidence, measured
# as a log-likelihood ratio.
MIN_ODDS_RATIO = 2.0
MIN_EVIDENCE = 5.0
# Each feature's L1 penalty is this value divided by its evidence.
L1_PENALTY = 2.0

# Intercept of the sentence logit, to which the feature weights are added.
BASE_LOGIT = -8.0

_FILTER_BITS = 20
_SENTENCES_SCHEMA = "array<struct<start: int, end: int, score: double>>"


class _SentenceFeatures:
    """Sentence boundaries and hashed word features for a batch of texts."""

    def __init__(self, texts: Sequence[bytes], hasher: SpanHasher):
        buffer = TextBuffer([_lower_preserving_length(text) for text in texts])
        data = buffer.bytes
        is_boundary = data == ord("\n")
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_boundary[1:] |= is_terminator[:-1] & (data[1:] <= ord(" "))
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = find_runs(IS_WORD_BYTE.take(data))
        # Segments with no words do not count as sentences.
        word_counts = np.diff(np.searchsorted(starts, boundaries), prepend=0)
        non_empty = np.flatnonzero(word_counts)
        stem_ends = (np.minimum(ends, starts + length) for length in STEM_BYTES)
        self.features = hasher(data, starts, np.stack([ends, *stem_ends]))
        self.of_word = np.repeat(np.arange(len(non_empty)), word_counts[non_empty])
        self.text = (
            np.searchsorted(buffer.offsets, boundaries[non_empty], side="right") - 1
        )
        self.starts = (
            np.append(0, boundaries + 1)[non_empty] - buffer.offsets[self.text]
        )
        self.ends = boundaries[non_empty] - buffer.offsets[self.text]

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, vocabulary index) pairs. `vocabulary` must be sorted."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[vocabulary >> (64 - _FILTER_BITS)] = True
        features = self.features.ravel()
        candidates = np.flatnonzero(
            prefilter.take((features >> (64 - _FILTER_BITS)).view(np.int64))
        )
        feature_ids = np.searchsorted(vocabulary, features[candidates]).clip(
            max=len(vocabulary) - 1
        )
        is_match = vocabulary[feature_ids] == features[candidates]
        sentence_ids = self.of_word[candidates[is_match] % max(1, len(self.of_word))]
        vocab_size = max(1, len(vocabulary))
        return np.divmod(
            np.unique(sentence_ids * vocab_size + feature_ids[is_match]), vocab_size
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. `leak` is a logit."""

    vocabulary: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Train on at most `max_rows` documents with `labels` (doc_id, label), where 1 means toxic.

    Spark counts features in the sample and keeps those associated with toxic documents; only their
    occurrences are collected to the driver. Identical texts are deduplicated and their labels
    averaged, so that ordinary words in a heavily duplicated toxic text are not learned as toxic.
    With no toxic examples, every document scores near 0.
    """
    # Binary fractions sum exactly, so the model does not depend on partitioning.
    mean_label = F.round(F.avg("label") * 2**20) / 2**20
    sample = stage(
        sample_labelled_docs(docs, labels, max_rows)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), mean_label.alias("label"))
    )
    vocabulary, evidence = _select_toxic_features(sample)
    hasher = SpanHasher()

    def extract_features(texts: list[bytes]) -> tuple:
        sentences = _SentenceFeatures(texts, hasher)
        sentence_ids, feature_ids = sentences.occurrences(vocabulary)
        doc_offsets = np.searchsorted(
            sentences.text[sentence_ids], np.arange(1, len(texts))
        )
        return np.split(sentence_ids, doc_offsets), np.split(feature_ids, doc_offsets)

    schema = "sentences array<long>, features array<long>"
    bags = map_texts(sample, extract_features, schema).toArrow().sort_by("doc_id")
    return ToxicityModel(vocabulary, *_fit_noisy_or(bags, L1_PENALTY / evidence))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Return doc_id, score and offending_sentences (start, end, score) for each document.

    Offsets are in code points, with `end` exclusive. Each row is scored independently on its full
    text, so duplicate rows get the same score. Null or empty text has no sentences and scores the
    model's leak probability. Other columns are ignored.
    """
    hasher = SpanHasher()

    def score_batch(texts: list[bytes]) -> tuple:
        sentences = _SentenceFeatures(texts, hasher)
        sentence_ids, feature_ids = sentences.occurrences(model.vocabulary)
        hazards = _compute_hazards(
            np.bincount(sentence_ids, model.weights[feature_ids], len(sentences.text))
        )
        probabilities = -np.expm1(-hazards)
        offending_spans = [[] for _ in texts]
        for i in np.flatnonzero(probabilities >= sentence_threshold):
            span = sentences.starts[i], sentences.ends[i], probabilities[i]
            offending_spans[sentences.text[i]].append(span)
        doc_hazards = np.bincount(sentences.text, hazards, len(texts)) + np.logaddexp(
            0, model.leak
        )
        return -np.expm1(-doc_hazards), list(
            map(_to_code_point_offsets, texts, offending_spans)
        )

    schema = f"score double, offending_sentences {_SENTENCES_SCHEMA}"
    return map_texts(docs.select("doc_id", "text"), score_batch, schema)


def _select_toxic_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and evidence of features overrepresented in toxic documents."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slice_batches(batches, "text"):
            sentences = _SentenceFeatures(to_utf8_bytes(batch["text"]), hasher)
            rows = np.tile(sentences.text[sentences.of_word], len(sentences.features))
            occurrences = pa.table(
                {"feature": sentences.features.ravel().view(np.int64), "row": rows}
            )
            occurrences = occurrences.group_by(
                ["feature", "row"], use_threads=False
            ).aggregate([])
            occurrences = occurrences.append_column(
                "label", batch["label"].take(occurrences["row"])
            )
            aggregations = [("label", "sum"), ("label", "count")]
            counts = occurrences.group_by("feature", use_threads=False).aggregate(
                aggregations
            )
            yield from counts.select(
                ["feature", "label_sum", "label_count"]
            ).to_batches()

    base_rate = sample.agg(
        F.expr("(coalesce(sum(label), 0) + 1) / (count(*) + 2)")
    ).first()[0]
    min_odds = MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    evidence_expr = (
        f"toxic * ln(toxic / total / {base_rate})"
        f" + (total - toxic) * ln(greatest(total - toxic, 1e-9) / total / {1 - base_rate})"
    )
    selected_features = (
        map_batches(
            sample, count_features, "feature long, label_sum double, label_count long"
        )
        .groupBy("feature")
        .agg(F.sum("label_sum").alias("toxic"), F.sum("label_count").alias("total"))
        .filter(f"toxic > 1 AND toxic >= (total - toxic) * {min_odds}D")
        .withColumn("evidence", F.expr(evidence_expr))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
        .select("feature", "evidence")
        .toArrow()
    )
    hashes = selected_features["feature"].to_numpy().view(np.uint64)
    order = hashes.argsort()
    return hashes[order], selected_features["evidence"].to_numpy()[order]


def _fit_noisy_or(
    bags: pa.Table, penalties: np.ndarray, num_steps: int = 300
) -> tuple[np.ndarray, float]:
    """Fit non-negative, L1-regularized feature weights and the leak logit.

    Features with more evidence get a smaller penalty, so co-occurring features don't explain them
    away. For a document with hazard h, the loss is h if clean and -log(1 - exp(-h)) if toxic.
    """
    weights = np.full(len(penalties), 0.5)
    leak = np.array(-6.0)
    if not len(bags):
        return weights, float(leak)
    labels = bags["label"].to_numpy()
    sentence_lists = bags["sentences"].combine_chunks()
    parent_indices = sentence_lists.value_parent_indices().to_numpy()
    keys, sentence_ids = np.unique(
        parent_indices << 32 | sentence_lists.flatten().to_numpy(), return_inverse=True
    )
    bag_ids = keys >> 32
    feature_ids = bags["features"].combine_chunks().flatten().to_numpy()

    optimizer = Adam([weights, leak])
    for step in range(num_steps):
        weight_sums = np.bincount(sentence_ids, weights[feature_ids], len(bag_ids))
        doc_hazards = np.bincount(
            bag_ids, _compute_hazards(weight_sums), len(labels)
        ) + np.logaddexp(0, leak)
        hazard_grad = 1 + labels / np.expm1(-doc_hazards)
        logit_grad = hazard_grad[bag_ids] * sigmoid(BASE_LOGIT + weight_sums)
        # Delay the penalty and leak updates, or they would suppress weights before they can grow.
        warmup_done = step >= num_steps // 10
        gradients = (
            np.bincount(feature_ids, logit_grad[sentence_ids], len(weights))
            + warmup_done * penalties,
            warmup_done * hazard_grad.sum() * sigmoid(leak),
        )
        optimizer.step(gradients, 0.4 * (1 - step / num_steps))
        weights.clip(min=0, out=weights)
    return weights, float(leak)


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert sentence weight sums to hazards, -log(1 - P), which are additive under noisy-or."""
    return np.logaddexp(0, BASE_LOGIT + weight_sums) - np.logaddexp(0, BASE_LOGIT)


def _lower_preserving_length(text: bytes) -> bytes:
    """Lowercase the text, falling back to ASCII-only lowercasing if its byte length would change."""
    if text.isascii():
        return text.lower()
    decoded = text.decode(errors="surrogateescape")
    lowered = decoded.lower().encode(errors="surrogateescape")
    return lowered if len(lowered) == len(text) else text.lower()


def _to_code_point_offsets(text: bytes, spans: list[tuple]) -> list[tuple]:
    if not spans or text.isascii():
        return spans
    offsets = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
    return [(offsets[start], offsets[end], score) for start, end, score in spans]
