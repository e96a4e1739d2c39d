import random
import re

import duckdb
import pytest

from claimloom.definitions import load_definition
from claimloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from claimloom.llm.queries import benchmark_contamination
from claimloom.operators import joins
from claimloom.operators.lookups import create_literal_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_same_rows, collect_sorted_rows


def benchmark(spark, rows):
    return create_literal_table(spark, "item_id long, text string", rows)


def brute_force(text, items):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(doc_words)):
            if ngram_size and tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return len(doc_words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_ngram_overlap_matches_brute_force(scattered, monkeypatch, broadcast_rows):
    """Use a tiny vocabulary so that hash ties and near matches are common."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows)
    rng = random.Random(broadcast_rows)

    def make_repetitive_text(count):
        return " ".join(rng.choices(["a", "A,", "É", "é"], [5, 3, 1, 1], k=count))

    long_items = [make_repetitive_text(count) for count in (12, 13, 14, 40)] + [
        " ".join(words(rng, 30))
    ]
    short_items = (
        ["Solo", "two WORDS", "AΣ'b x", "p q r s t u v"] if broadcast_rows else []
    )
    items = [
        *enumerate([*long_items, *short_items, None, "..."], 7),
        (7, long_items[0]),
    ]
    item_words = long_items[-1].split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_repetitive_text(count) for count in (*range(10, 40), 5000)),
    ]
    texts += [" ".join(item_words[start:]).upper() for start in (0, 16, 17, 18)]
    texts += [
        "solo",
        "one two; words solos",
        "aΣ b x",
        "p q r s t u",
        "o p q r s t u v",
    ]
    rows = list(enumerate(texts))
    docs = documents(scattered, rows + rows[10:14], "words", "n_hit", "item_id")
    overlap_by_doc = {
        row.doc_id: row
        for row in compute_benchmark_overlap(
            docs, benchmark(scattered, items)
        ).collect()
    }
    assert len(overlap_by_doc) == len(rows)
    for doc_id, text in rows:
        row = overlap_by_doc[doc_id]
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force(text, items)
        assert row.n_hit == len(hit_positions)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = documents(
        spark, [(1, item + " x" * 247), (2, item + " x" * 248), (3, None)], "n_hit"
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert collect_sorted_rows(clean_docs, "doc_id", "n_hit") == [
        (2, "clash"),
        (3, "clash"),
    ]


def test_empty_tables(spark):
    assert compute_benchmark_overlap(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    overlap = compute_benchmark_overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(overlap) == [(1, 2, 0, [], [])]


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.execute(
            load_definition("benchmark_contamination")
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir).collect(), expected)
