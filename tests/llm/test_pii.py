"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.pii.detection import detect_pii, redact, train_tagger
from claimloom.llm.pii.examples import (
    HARD_NEGATIVE_TEMPLATES,
    PII_TEMPLATES,
    sample_labelled_excerpts,
    fill_template,
)
from claimloom.llm.pii.patterns import pattern_spans
from claimloom.llm.pii.tagger import WINDOW_CORE_CHARS, Tagger
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 8) for _ in range(500))]
    return train_tagger(
        sample_labelled_excerpts(documents(spark, enumerate(texts), "spans"))
    )


def is_valid(kind, candidate):
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(digits)
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a@._+- ()é0", "1.", "255.", "256", "0000", "+49", "@b.c"])
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments) * 2
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_patterns_skip_invalid_matches_and_avoid_catastrophic_backtracking():
    assert pattern_spans("4111 1111 1111 1111, 4111 1111 1111 1112") == [
        ("card", 0, 19)
    ]
    assert pattern_spans("999.1.2.3.4 and 4111111111111111 1234") == []
    assert pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


def path_scores(emissions, transitions):
    paths = np.array(list(product(range(emissions.shape[1]), repeat=len(emissions))))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return (
        paths,
        emissions[np.arange(len(emissions)), paths].sum(axis=1)
        + transition_scores[:, None],
    )


def test_decode_returns_highest_scoring_path():
    rng, model = np.random.default_rng(0), Tagger()
    model.weights[-1] += rng.normal(0, 0.5, model.weights[-1].shape)
    emissions = rng.normal(size=(4, 6, 300)) + np.float32([1.5, 0, 0, 0, 0, 0])[:, None]
    paths, scores = path_scores(emissions, model.weights[-1])
    assert (model.decode(emissions).T == paths[scores.argmax(axis=0)]).all()


def test_gradients_match_finite_differences():
    rng, model = np.random.default_rng(0), Tagger()
    model.weights = [weight.astype(np.float64) for weight in model.weights]
    symbols = rng.integers(129, size=(4, 3))
    tags = rng.integers(6, size=(4, 3))

    def compute_loss():
        _, scores = path_scores(model.emissions(symbols), model.weights[-1])
        gold_scores = scores[np.ravel_multi_index(tags, [6] * 4), np.arange(3)]
        return (np.logaddexp.reduce(scores) - gold_scores).mean()

    for weight, gradient in zip(model.weights, model.gradients(symbols, tags)):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=weight.shape)
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_detects_unseen_pii_across_window_boundaries_and_ignores_hard_negatives(
    spark, tagger
):
    rng, cases = random.Random(1), []
    for kind, templates in [
        *PII_TEMPLATES.items(),
        (None, HARD_NEGATIVE_TEMPLATES),
    ] * 10:
        for template in templates:
            prefix = (
                generate_text(rng, 40)[: WINDOW_CORE_CHARS - rng.randint(0, 20)] + " "
            )
            value = fill_template(template, rng)
            spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
            cases.append((f"{prefix}{value} {generate_text(rng, 3)}", spans))
    docs = documents(spark, ((doc_id, text) for doc_id, (text, _) in enumerate(cases)))
    results = [
        (row, cases[row.doc_id][1]) for row in detect_pii(docs, tagger).collect()
    ]
    tagger_correct = [
        row.spans == spans for row, spans in results if spans and not row.pattern_spans
    ]
    assert len(tagger_correct) > 100 and np.mean(tagger_correct) > 0.85
    assert np.mean([bool(row.spans) for row, spans in results if not spans]) < 0.02


def test_redaction_changes_only_pii(spark, tagger):
    long_text = generate_text(random.Random(2), 4000)
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, long_text], 10), (10, None)]
    pii_rows = [
        (1, "é𝒳 kim@example.com or 10.0.0.1@example.org."),
        (2, f"{long_text} +1 555 0100 999"),
    ]
    redacted = redact(documents(spark, pii_rows + clean_rows, "spans"), tagger)
    assert redacted.columns == ["doc_id", "text", "spans"]
    assert collect_sorted_rows(redacted, "doc_id", "text") == [
        (1, "é𝒳 [EMAIL] or [EMAIL]."),
        (2, f"{long_text} [PHONE]"),
        *sorted(clean_rows, key=lambda row: row[0]),
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert detect_pii(
        docs, train_tagger(sample_labelled_excerpts(docs), steps=1)
    ).isEmpty()
