"""PII detection and redaction using regex patterns and a sequence tagger."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    limit_arrow_batch_size,
    map_batches,
    map_texts,
    slice_batches,
)
from claimloom.llm.pii.examples import (
    EXAMPLE_CHARS,
    extract_excerpt,
    generate_synthetic_examples,
)
from claimloom.llm.pii.patterns import (
    PII_KINDS,
    SPANS_SCHEMA,
    Span,
    extract_digits,
    sort_spans,
    pattern_spans,
)
from claimloom.llm.pii.tagger import Tagger
from claimloom.operators.staging import stage

# A tagged span is accepted only with a valid digit count for its kind or, for emails, an "at" marker.
_DIGIT_COUNT_RANGES = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(9, 16),
    "ssn": range(9, 10),
}
_EMAIL_HINT_RE = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?[\w-]+ ?(?:\.|[\[(]dot[\])] ?)\w", re.IGNORECASE
)


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 8000, steps: int = 300
) -> Tagger:
    """Train the tagger on labelled rows with `text` and `spans` (kind, start, end) columns.

    Texts are split into short examples, and at most `max_examples` are collected to the driver.
    Synthetic examples are always added, so training also works on an empty DataFrame. Spans of
    unknown kinds are ignored.
    """

    def split_into_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            examples = []
            for text, spans in zip(*batch.to_pydict().values()):
                non_null_spans = (
                    span for span in spans or () if span and None not in span.values()
                )
                known_spans = [
                    Span(**span) for span in non_null_spans if span["kind"] in PII_KINDS
                ]
                starts = range(0, len(text or ""), EXAMPLE_CHARS)
                examples += [
                    extract_excerpt(text, known_spans, start) for start in starts
                ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(examples, pa.struct(batch.schema))
            )

    # Materialize first: two Python operators in one task would double the workers per executor.
    texts = stage(labelled_df.select("text", F.col("spans").cast(SPANS_SCHEMA)))
    examples = map_batches(texts, split_into_examples, texts.schema)
    sampled_examples = examples.orderBy(F.xxhash64("text"), "text", "spans").take(
        max_examples
    )
    return Tagger().fit([*sampled_examples, *generate_synthetic_examples()], steps)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan the full text of each row and return doc_id, pattern_spans and spans.

    `spans` holds all pattern spans plus the tagger spans that overlap none of them, sorted by kind
    and then start. Null and empty texts have no spans. Duplicate rows are preserved; other columns
    are ignored.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: _detect_spans(_decode_texts(texts), tagger),
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder like [EMAIL], keeping all rows and columns.

    Overlapping spans share one placeholder. Nulls and texts without PII are unchanged.
    """

    @F.arrow_udf("string")
    def redact_text(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.string())]
        for batch in slice_batches([pa.record_batch({"text": column})], "text"):
            texts = batch["text"].to_pylist()
            _, spans = _detect_spans([text or "" for text in texts], tagger)
            chunks.append(pa.array(map(_mask_spans, texts, spans), pa.string()))
        return pa.concat_arrays(chunks)

    return limit_arrow_batch_size(docs).withColumn("text", redact_text("text"))


def _decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _detect_spans(
    texts: Sequence[str], tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    matched = [pattern_spans(text) for text in texts]
    return matched, list(map(_merge_spans, texts, matched, tagger.spans(texts)))


def _merge_spans(text: str, matched: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return matched
    covered = np.zeros(len(text), bool)
    for _, start, end in matched:
        covered[start:end] = True
    candidates = (span for span in tagged if not covered[span.start : span.end].any())
    return sort_spans(
        [*matched, *(span for span in candidates if _is_plausible_span(text, span))]
    )


def _is_plausible_span(text: str, span: Span) -> bool:
    span_text = text[span.start : span.end]
    if span.kind == "email":
        return bool(_EMAIL_HINT_RE.search(span_text))
    adjacent_chars = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    inside_word = any(map(str.isalnum, adjacent_chars))
    return (
        not inside_word
        and len(extract_digits(span_text)) in _DIGIT_COUNT_RANGES[span.kind]
    )


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
