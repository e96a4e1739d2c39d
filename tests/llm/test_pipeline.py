"""End-to-end pipeline tests. The corpus, including its insult and email address, is synthetic."""

import random

import pytest

import corpus_pipeline
from claimloom.llm.bpe import decode
from claimloom.llm.queries import load_production_vocabulary
from claimloom.llm.tables import read_table
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.staging import stage
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(doc_rows, label_rows, benchmark_rows):
        tables = {
            "documents": documents(
                spark, doc_rows, "score", "kept", "token_ids"
            ).selectExpr("*", "bigint(length(text)) AS n_chars"),
            "labels": create_literal_table(spark, "doc_id long, toxic int", label_rows),
            "benchmark": create_literal_table(
                spark, "item_id long, text string", benchmark_rows
            ),
        }
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_affects_only_targeted_documents(spark, corpus):
    rng = random.Random(0)
    texts = {
        doc_id: generate_text(rng, 12) + " You gronkle!" * (doc_id < 30)
        for doc_id in range(120)
    }
    benchmark_text = generate_text(rng, 4)
    texts |= {
        200: texts[50],
        201: f"{texts[51]} Amen.",
        202: f"{generate_text(rng, 5)} {benchmark_text}",
        203: "Write to kim@example.com today.",
        204: None,
        205: "",
        206: generate_text(rng, 3000),
    }
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 110)]
    data_dir = corpus([*texts.items(), (60, texts[60])], labels, [(1, benchmark_text)])

    docs, remaining_ids = read_table(spark, data_dir, "documents"), sorted([*texts, 60])
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, run_stage), dropped_ids in zip(
        filters, [range(30), (200, 201), (202,), ()], strict=True
    ):
        input_docs = docs
        docs = stage(run_stage(spark, docs, data_dir))
        remaining_ids = [
            doc_id for doc_id in remaining_ids if doc_id not in dropped_ids
        ]
        assert docs.dtypes == input_docs.dtypes and collect_sorted_rows(
            docs, "doc_id"
        ) == list(zip(remaining_ids))
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    texts[203] = "Write to [EMAIL] today."
    tokens = stage(tokenize(spark, docs, data_dir))
    assert tokens.filter("NOT lossless").isEmpty()
    decoded = decode(tokens, load_production_vocabulary())
    assert collect_sorted_rows(decoded) == [
        (doc_id, texts[doc_id] or "") for doc_id in remaining_ids
    ]


def test_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [], [])).isEmpty()
