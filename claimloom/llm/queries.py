"""Queries that run each operator on a full table in an input directory with production parameters.

Each query returns a report with one row per record, using digests in place of large outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.bpe import Vocabulary, encode_and_decode
from claimloom.llm.decontamination import compute_benchmark_overlap, is_contaminated
from claimloom.llm.extraction.style_tree import extract_main_text
from claimloom.llm.near_duplicates import find_near_duplicate_components
from claimloom.llm.neighbours import NeighbourIndex
from claimloom.llm.pii.detection import detect_pii, train_tagger
from claimloom.llm.pii.examples import sample_labelled_excerpts
from claimloom.llm.quality import score_quality, train_quality
from claimloom.llm.quotations import thread_conversations
from claimloom.llm.sharding import SlotMapStore, assign_shards
from claimloom.llm.tables import read_table
from claimloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from claimloom.llm.training import in_fold

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

# The (fold, number of folds) whose labels are held out from each classifier's training.
QUALITY_HOLDOUT_FOLD = 0, 5
TOXICITY_HOLDOUT_FOLD = 2, 4

TOKENIZER_FILE = "byte_bpe_50k.json"


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings by inner product for each row whose ID is divisible by 20."""
    vectors = read_table(spark, input_dir, "embeddings")
    return NeighbourIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document are in benchmark 13-grams, and which items match."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark, window=13).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(one_word_in=20).alias("contaminated"),
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return encode_and_decode(
        docs, load_production_vocabulary(tokenizer_dir), packed=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of near-duplicates sharing at least 85% of their 5-word shingles."""
    return find_near_duplicate_components(
        read_table(spark, input_dir, "documents"), threshold=0.85
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind and all PII spans as kind:start:end."""
    docs = read_table(spark, input_dir, "documents")
    count_columns = (
        F.expr(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    return detect_pii(docs, train_tagger(sample_labelled_excerpts(docs))).select(
        "doc_id",
        *count_columns,
        F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_table(spark, input_dir, "documents")
    model = train_quality(
        docs, _read_training_labels(spark, input_dir, "quality", QUALITY_HOLDOUT_FOLD)
    )
    return score_quality(docs, model).select(*_prediction_columns(QUALITY_HOLDOUT_FOLD))


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts = extract_main_text(read_table(spark, input_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def threaded_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return messages in reply order with quoted text removed."""
    return thread_conversations(read_table(spark, input_dir, "conversations"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the offsets of its offending sentences."""
    docs = read_table(spark, input_dir, "documents")
    scores = score_toxicity(docs, train_production_toxicity_model(spark, input_dir))
    sentence_offsets = F.expr(
        "transform(offending_sentences, one -> concat(one.start, ':', one.end))"
    )
    return scores.select(
        *_prediction_columns(TOXICITY_HOLDOUT_FOLD),
        F.array_join(sentence_offsets, ",").alias("offending_sentences"),
    )


def shard_assignment(
    spark: SparkSession, input_dir: str, shards: int = 40, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard, balanced by byte size, and a position (`slot`) within it."""
    docs = read_table(spark, input_dir, "documents")
    return assign_shards(docs, shards, SlotMapStore(spark, map_dir)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(os.path.join(directory, TOKENIZER_FILE))


def train_production_toxicity_model(
    spark: SparkSession, input_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the input documents and labels, excluding the holdout fold."""
    labels = _read_training_labels(spark, input_dir, "toxic", TOXICITY_HOLDOUT_FOLD)
    return train_toxicity(read_table(spark, input_dir, "documents"), labels)


def _read_training_labels(
    spark: SparkSession,
    input_dir: str,
    label_column: str,
    holdout_fold: tuple[int, int],
) -> DataFrame:
    labels = read_table(spark, input_dir, "labels").filter(~in_fold(*holdout_fold))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _prediction_columns(holdout_fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*holdout_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_spans(spans_column: str) -> Column:
    format_expr = (
        "span -> concat_ws(':', span.kind, string(span.start), string(span.end))"
    )
    return F.array_join(F.expr(f"transform({spans_column}, {format_expr})"), ",")
