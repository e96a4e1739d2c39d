"""Pipeline that cleans and tokenizes raw documents for model training.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input directory that also contains
the labels and the benchmark. All stages except the last preserve the columns of `docs`. Null and
empty texts pass every filter and produce no tokens, rows that share a doc_id are kept or dropped
together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.bpe import encode_and_decode
from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.near_duplicates import drop_near_duplicates
from claimloom.llm.pii.detection import redact, train_tagger
from claimloom.llm.pii.examples import sample_labelled_excerpts
from claimloom.llm.queries import (
    DECISION_THRESHOLD,
    train_production_toxicity_model,
    load_production_vocabulary,
)
from claimloom.llm.tables import read_table, exclude_docs
from claimloom.llm.toxicity import score_toxicity
from claimloom.operators.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    scores = score_toxicity(docs, train_production_toxicity_model(spark, sf_dir))
    return exclude_docs(docs, scores.filter(F.col("score") >= DECISION_THRESHOLD))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (5-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute n_chars if the column exists."""
    redacted = redact(docs, train_tagger(sample_labelled_excerpts(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and lossless (whether the text round-trips exactly)."""
    return encode_and_decode(docs, load_production_vocabulary()).selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens", "lossless"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
