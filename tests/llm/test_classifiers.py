"""Tests for the quality and toxicity classifiers. The insults are made-up words."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm import queries
from claimloom.llm.quality import (
    fit_temperature,
    score_quality,
    train_quality,
    train_word_vectors,
)
from claimloom.llm.tables import read_table
from claimloom.llm.toxicity import score_toxicity, train_toxicity
from claimloom.llm.training import in_fold, sample_labelled_docs, sigmoid
from claimloom.operators.lookups import create_literal_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

CLASSIFIERS = [(train_quality, score_quality), (train_toxicity, score_toxicity)]


def make_labels_df(spark, rows):
    return create_literal_table(spark, "doc_id long, label int", rows)


def test_learns_toxic_sentence_spans_from_document_labels(spark):
    rng = random.Random(0)

    def make_case(is_toxic):
        insult = rng.choice(["GRONKLE", "snarfblat", "Übelzork"])
        sentence = f"You {insult} of a {generate_text(rng, 1)}"
        prefix = f"É𝒳 {generate_text(rng, rng.randint(1, 15))} "
        spans = [(len(prefix), len(prefix) + len(sentence))] * is_toxic
        return f"{prefix}{sentence * is_toxic}\n{generate_text(rng, 5)}", spans

    cases = [make_case(doc_id % 4 == 0) for doc_id in range(400)] + [
        (generate_text(rng, 5000), [])
    ]
    docs = documents(spark, ((doc_id, text) for doc_id, (text, _) in enumerate(cases)))
    labels = make_labels_df(
        spark, ((doc_id, len(cases[doc_id][1])) for doc_id in range(300))
    )
    for row in score_toxicity(
        docs.filter("doc_id >= 300"), train_toxicity(docs, labels)
    ).collect():
        spans = cases[row.doc_id][1]
        assert (row.score >= 0.3) == bool(spans)
        assert [(span.start, span.end) for span in row.offending_sentences] == spans


@pytest.mark.parametrize("exact", [True, False])
def test_detects_rare_insult_despite_duplicated_toxic_documents(spark, exact):
    rng = random.Random(1)

    # The texts are synthetic. Each duplicate group has 80 non-toxic words unique to that group.
    def make_duplicates():
        unique_words = " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(80)
        )
        return [f"You gronkle. {unique_words}. {'' if exact else i}" for i in range(50)]

    def make_rare_insult_text():
        return f"{generate_text(rng, 2)} Snarfblat {generate_text(rng, 1)}"

    toxic_texts = [text for _ in range(30) for text in make_duplicates()] + [
        make_rare_insult_text() for _ in range(12)
    ]
    texts = toxic_texts + [generate_text(rng, 3) for _ in range(3000)]
    labels = make_labels_df(
        spark,
        ((doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))),
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels)

    holdout_texts = [make_rare_insult_text() for _ in range(20)] + [
        generate_text(rng, 3) for _ in range(100)
    ]
    flagged = score_toxicity(documents(spark, enumerate(holdout_texts)), model).filter(
        "score >= 0.3"
    )
    assert sorted(row.doc_id for row in flagged.collect()) == list(range(20))
    assert len(model.vocabulary) < 100 if exact else len(model.vocabulary) > 7000


def test_training_deduplicates_texts_and_averages_labels(spark):
    rng = random.Random(2)
    rows = [
        (f"{'Gronkle ' * is_toxic}{generate_text(rng, 3)}", is_toxic)
        for is_toxic in [1, 0, 0, 0] * 25
    ]
    conflicting_rows = [("Gronkle or not.", label) for label in (1, 0, 0)]

    def train_model(rows):
        texts, labels = zip(*rows)
        docs = documents(spark, enumerate(texts))
        return train_toxicity(docs, make_labels_df(spark, enumerate(labels)))

    baseline = train_model(rows + conflicting_rows)
    with_duplicates = train_model(rows + conflicting_rows * 40 + rows[:2] * 200)
    assert (
        baseline.weights.any()
        and baseline.vocabulary.tolist() == with_duplicates.vocabulary.tolist()
    )
    assert with_duplicates.weights == pytest.approx(baseline.weights)
    assert (
        train_model(rows + conflicting_rows[:1]).weights.sum() > baseline.weights.sum()
    )


@pytest.mark.parametrize(
    "query, column, held_out, least_accuracy",
    [
        (queries.quality_scores, "quality", queries.QUALITY_HOLDOUT_FOLD, 0.95),
        (queries.toxicity_scores, "toxic", queries.TOXICITY_HOLDOUT_FOLD, 0.9),
    ],
)
def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path, query, column, held_out, least_accuracy
):
    labels = read_table(spark, sample_dir, "labels")
    scores = collect_sorted_rows(
        query(spark, sample_dir), "doc_id", "held_out", "predicted", "score"
    )
    true_labels = dict(collect_sorted_rows(labels, "doc_id", column))
    correct = [
        true_labels[doc_id] == predicted
        for doc_id, is_holdout, predicted, _ in scores
        if is_holdout and doc_id in true_labels
    ]
    assert np.mean(correct) >= least_accuracy

    flipped_label = F.when(in_fold(*held_out), 1 - F.col(column)).otherwise(
        F.col(column)
    )
    labels.withColumn(column, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = query(spark, str(tmp_path))
    assert (
        collect_sorted_rows(rescored, "doc_id", "held_out", "predicted", "score")
        == scores
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 0), (1, 1), (1, 0), (5, 1), (6, None), (99, 0)]]
)
@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_scores_are_probabilities_with_edge_case_rows_and_few_labels(
    spark, train, score, labels
):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    docs = documents(
        spark, [*enumerate(texts), (5, texts[5]), (None, "")], "score", "label"
    )
    docs = docs.coalesce(2)
    scores = collect_sorted_rows(
        score(docs, train(docs, make_labels_df(spark, labels))), "doc_id", "score"
    )
    assert len(scores) == len(texts) + 2 and len(set(scores)) == len(texts) + 1
    assert all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[0] == dict(scores)[1]


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_empty_table(spark, train, score):
    docs = documents(spark, [])
    assert score(docs, train(docs, make_labels_df(spark, [(1, 1)]))).isEmpty()


def test_word_vectors_do_not_depend_on_partitioning(spark):
    rng = random.Random(0)
    docs = documents(
        spark, enumerate([None, *(generate_text(rng, 5) for _ in range(30)), ""])
    )
    vectors = train_word_vectors(docs.coalesce(1))
    assert vectors.any() and (vectors == train_word_vectors(docs.repartition(3))).all()


@pytest.mark.parametrize("slot_count, parted", [(1, False), (100_003, True)])
def test_slot_count_controls_word_hash_collisions(spark, slot_count, parted):
    docs = documents(spark, enumerate(["dross dross", "gold gold"] * 20)).coalesce(1)
    labels = make_labels_df(spark, enumerate([0, 1] * 20))
    model = train_quality(docs, labels, slot_count=slot_count)
    assert len(model.vectors) == slot_count
    assert model.vectors.any(axis=1).sum() == 1 + parted
    scores = dict(collect_sorted_rows(score_quality(docs, model), "doc_id", "score"))
    assert (scores[0] < 0.3 < scores[1]) == parted


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs = documents(spark, [(i % 10, "text") for i in range(200)])
    assert (
        sample_labelled_docs(
            docs, make_labels_df(spark, zip(range(10), [0, 1] * 5)), 4
        ).count()
        == 4
    )
