"""Helpers for building small corpora for the LLM tests. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.lookups import create_literal_table

_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase, k=_rng.randint(2, 8)))
    for _ in range(600)
]

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "\0", "één woord", "𝒳 İΣ Σ\r\nẞ"]


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def generate_text(rng: random.Random, num_sentences: int) -> str:
    sentences = (" ".join(words(rng, rng.randint(4, 12))) for _ in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with optional extra columns to test name collisions."""
    return with_conflicting_columns(
        create_literal_table(spark, "doc_id long, text string", rows),
        *conflicting_columns,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in names})
