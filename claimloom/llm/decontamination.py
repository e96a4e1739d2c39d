"""Benchmark decontamination by winnowing, using only built-in Spark functions.

The minimum of every w consecutive k-gram hashes is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Two texts
that share k + w - 1 consecutive words select the same fingerprint within that span. Documents are
joined to the benchmark on fingerprint, and each hit is expanded to candidate windows that are
compared word for word. No shared window is missed, and hash collisions cause no false positives.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tables import exclude_docs
from claimloom.operators.joins import broadcast_if_few_rows, join_spread, union_all
from claimloom.operators.staging import stage

# A word is a run of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case.
WORD_PATTERN = r"[a-z\x80-\x{10FFFF}A-Z0-9]+"

# Longer n-grams produce fewer spurious hits; shorter ones produce fewer fingerprints.
MAX_NGRAM_SIZE = 8


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that detects every shared run of `span` words."""

    span: int

    @property
    def gram(self) -> int:
        """N-gram size in words, always a power of two."""
        return min(MAX_NGRAM_SIZE, 1 << self.span.bit_length() - 1)

    @property
    def width(self) -> int:
        """Number of hashes per sliding window."""
        return self.span - self.gram + 1

    def slide(self, df: DataFrame) -> DataFrame:
        """Explode `words` into one row per n-gram, or one row with nulls if there are no n-grams.

        Adds the n-gram's `start`, plus the position (`place`) and `fingerprint` of the minimum hash
        in the window starting there. `fresh` is true if the window is complete and selects a
        different position from the previous window.
        """
        # Any case folding works here, since hits are verified by exact comparison later.
        df = df.withColumn(
            "grams", F.expr("transform(words, word -> xxhash64(lower(word)))")
        )
        for level in range(self.gram.bit_length() - 1):
            step = 1 << level
            count = f"greatest(size(grams) - {step}, 0)"
            slices = (f"slice(grams, {offset}, {count})" for offset in (1, step + 1))
            hash_expr = (
                f"zip_with({', '.join(slices)}, (a, b) -> a ^ shiftleft(b, {step}))"
            )
            df = df.withColumn("grams", F.expr(hash_expr))

        def argmin_expr(start: str) -> str:
            return f"int(array_min(slice(ranks, {start} + 1, {self.width})) & {(1 << 32) - 1})"

        return (
            # Store the position in the low 32 bits of the hash so that ties always go leftmost.
            df.withColumn(
                "ranks", F.expr(f"transform(grams, (h, i) -> h & {-1 << 32} | i)")
            )
            # Explode uses codegen only on a plain column; otherwise each row copies the arrays.
            .select("*", F.posexplode_outer("ranks").alias("start", "rank"))
            .selectExpr(
                "*",
                f"{argmin_expr('start')} AS place",
                f"start + {self.width} <= size(ranks)"
                f" AND if(start = 0, true, {argmin_expr('start')} <> {argmin_expr('start - 1')})"
                " AS fresh",
            )
            .withColumn("fingerprint", F.expr(f"get(grams, place) ^ {self.span}"))
        )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Compute the overlap of each document (doc_id, text) with the benchmark (item_id, text).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Returns
    doc_id, n_words, n_hit (number of words covered by a matching window), spans (maximal runs of
    those words, as zero-based, end-exclusive word offsets) and item_ids (sorted as strings).

    Null and empty texts have no words. Duplicate items count once; items with a null ID can match
    but are not listed. Returns one row per doc_id: hits from rows with the same doc_id are unioned,
    so duplicates do not affect the result. Other columns are ignored.
    """
    items = stage(
        benchmark.select(F.col("item_id").cast("string"), _tokenize_words())
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .filter("length > 0")
        # Short items need finer fingerprints; powers of two keep the number of schemes small.
        .withColumn(
            "span",
            F.expr(f"if(length = {window}, length, 1 << int(log2(length + 0.5)))"),
        )
    )
    spans = sorted(row.span for row in items.select("span").distinct().collect()) or [
        window
    ]
    schemes = [Winnowing(span) for span in spans]
    windows = stage(union_all(_build_item_windows(items, scheme) for scheme in schemes))
    # At most window^2 (lead, length) pairs per fingerprint, regardless of how many items share it.
    fingerprint_index = windows.groupBy("fingerprint").agg(
        F.expr("collect_set((lead, length)) AS shapes")
    )
    fingerprint_index = broadcast_if_few_rows(stage(fingerprint_index))

    tokenized_docs = docs.select("doc_id", _tokenize_words())
    candidates = stage(
        union_all(
            _expand_fingerprint_hits(tokenized_docs, fingerprint_index, scheme, window)
            for scheme in schemes
        )
    )
    passages = broadcast_if_few_rows(
        stage(windows.select("passage", "item_id").distinct())
    )
    hits = join_spread(candidates.filter("passage IS NOT NULL"), passages, ["passage"])
    return (
        union_all([candidates.select("doc_id", "n_words"), hits.drop("passage")])
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set("hit").alias("hits"),
        )
        .withColumn(
            "places", F.expr("transform(hits, hit -> sequence(hit.start, hit.end - 1))")
        )
        .withColumn("places", F.sort_array(F.array_distinct(F.flatten("places"))))
        .select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_hit"),
            _find_consecutive_runs("places").alias("spans"),
            "item_ids",
        )
    )


def is_contaminated(one_word_in: int = 20) -> Column:
    """Flag `compute_benchmark_overlap` rows with a hit ratio of at least 1 / `one_word_in`."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_word_in >= F.col("n_words"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_word_in: int = 20
) -> DataFrame:
    """Remove contaminated documents from `docs`, preserving all columns."""
    overlap = compute_benchmark_overlap(docs, benchmark, window)
    return exclude_docs(docs, overlap.filter(is_contaminated(one_word_in)))


def _build_item_windows(items: DataFrame, scheme: Winnowing) -> DataFrame:
    """Return each item window's passage, fingerprint and fingerprint word offset (`lead`)."""
    return (
        scheme.slide(items.filter(F.col("span") == scheme.span))
        .filter("start + length <= size(words)")
        .select(
            "item_id",
            "length",
            "fingerprint",
            F.expr("place - start AS lead"),
            _normalize_passage(F.expr("slice(words, start + 1, length)")),
        )
    )


def _expand_fingerprint_hits(
    tokenized_docs: DataFrame,
    fingerprint_index: DataFrame,
    scheme: Winnowing,
    window: int,
) -> DataFrame:
    """Expand fingerprint hits into candidate passages.

    Every document produces at least one row with n_words. Only the words near each fingerprint are
    included in the join, rather than the full text.
    """
    is_first = "coalesce(start, 0) = 0"
    fingerprints = (
        scheme.slide(tokenized_docs)
        .filter(f"{is_first} OR fresh")
        .withColumn("origin", F.expr(f"greatest(place - {scheme.width - 1}, 0)"))
        .selectExpr(
            "doc_id",
            "place",
            "origin",
            "fingerprint",
            f"{is_first} AS first",
            "size(words) AS n_words",
            f"slice(words, origin + 1, place - origin + {window}) AS nearby",
        )
    )
    return (
        join_spread(fingerprints, fingerprint_index, ["fingerprint"], "left")
        .filter("shapes IS NOT NULL OR first")
        .select("*", F.inline_outer("shapes"))
        .withColumn("start", F.expr("place - lead"))
        .withColumn(
            "start", F.expr("if(start >= 0 AND start + length <= n_words, start, NULL)")
        )
        .select(
            "doc_id",
            "n_words",
            F.expr("named_struct('start', start, 'end', start + length) AS hit"),
            _normalize_passage(F.expr("slice(nearby, start - origin + 1, length)")),
        )
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _normalize_passage(words: Column) -> Column:
    joined = F.array_join(words, " ")
    return F.translate(joined, string.ascii_uppercase, string.ascii_lowercase).alias(
        "passage"
    )


def _find_consecutive_runs(column: str) -> Column:
    """Collapse a sorted integer array into [start, end) ranges of consecutive values."""
    starts = f"filter({column}, (place, i) -> NOT (get({column}, i - 1) <=> place - 1))"
    ends = f"filter({column}, (place, i) -> NOT (get({column}, i + 1) <=> place + 1))"
    return F.expr(
        f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b + 1))"
    )
