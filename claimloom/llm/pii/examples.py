"""Generate labelled PII training examples from an unannotated corpus.

Corpus excerpts are weakly labelled with the regex patterns, then augmented with synthetic values
in formats that the patterns miss and with hard negatives that only resemble PII.
"""

import random
import string

from pyspark.sql import DataFrame

from claimloom.llm.batches import map_texts
from claimloom.llm.pii.patterns import SPANS_SCHEMA, Span, pattern_spans
from claimloom.llm.training import sample_texts

EXAMPLE_CHARS = 64

# Templates by kind. # is a digit, ~ a number up to 255, ^ a name, ` a hex digit and \ any symbol.
PII_TEMPLATES = {
    "email": (
        "^@^.com",
        "^.^@^.org",
        "^##@^.^.net",
        "^_^@^#.de",
        "^ @ ^.com",
        "^[at]^.com",
        "^ [at] ^ [dot] com",
        "^(at)^(dot)org",
        "^.^ (at) ^.net",
    ),
    "ip": ("~.~.~.~", "~.~.~.~", "~[.]~[.]~[.]~"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
}
HARD_NEGATIVE_TEMPLATES = (
    "20##-##-##",
    "##/##/20##",
    "##.##.19##",
    "##:##:##",
    "20##-##-## ##:##",
    "19##-20##",
    "(19##)",
    "#.#.",
    "v#.##.#",
    "$#,###.##",
    "#,###,###",
    "##%",
    "#.######",
    "####",
    "######",
    "########",
    "pp. ###-###",
    "~, ~, ~",
    "~ ~ ~",
    "978-#-###-#####-#",
    "@^",
    "^.^",
    "^(^)",
    "[^]",
    "^_^",
    "www.^.com",
    "https://^.org/^/####",
    "`" * 12,
    "`" * 32,
    "^\\\\\\",
    "\\ ^ \\",
    "\\^\\",
)

_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "~": lambda rng: str(rng.randrange(256)),
    "^": lambda rng: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    "`": lambda rng: rng.choice(string.digits + "abcdef"),
    "\\": lambda rng: rng.choice(string.punctuation + "\t\n"),
}


def sample_labelled_excerpts(
    docs: DataFrame, max_docs: int = 1000, per_doc: int = 6
) -> DataFrame:
    """Sample `per_doc` training examples (text, spans) from each of up to `max_docs` documents."""

    def generate_examples(texts: list[bytes]) -> list[list]:
        return [
            [
                generate_examples_from_text(text.decode(errors="replace"), per_doc)
                for text in texts
            ]
        ]

    sample = sample_texts(docs, docs.select("doc_id"), max_docs).select("text")
    schema = f"examples array<struct<text: string, spans: {SPANS_SCHEMA}>>"
    return map_texts(sample, generate_examples, schema).selectExpr("inline(examples)")


def generate_synthetic_examples(count: int = 1500) -> list[tuple[str, list[Span]]]:
    """Generate examples from random filler text to cover every template even with a tiny corpus."""
    rng = random.Random(0)
    filler_text = " ".join(
        fill_template("^ ^ ^, ^ ^ ^ ^.", rng).capitalize() for _ in range(200)
    )
    return generate_examples_from_text(filler_text, count)


def generate_examples_from_text(text: str, count: int) -> list[tuple[str, list[Span]]]:
    """Generate (excerpt, spans) examples at random offsets, deterministically for a given text."""
    rng = random.Random(text)
    matched_spans = pattern_spans(text, check_cards=False)
    examples = []
    for i in range(count):
        start = rng.randint(0, max(0, len(text) - EXAMPLE_CHARS))
        if matched_spans and i == 0:
            start = max(
                0, rng.choice(matched_spans).start - rng.randrange(EXAMPLE_CHARS // 3)
            )
        excerpt, spans = extract_excerpt(text, matched_spans, start)
        examples.append(
            (excerpt, spans) if spans else _inject_synthetic_value(excerpt, rng)
        )
    return examples


def extract_excerpt(text: str, spans: list[Span], start: int) -> tuple[str, list[Span]]:
    """Return up to EXAMPLE_CHARS characters from `start`, with spans clipped and shifted to match."""
    end = start + EXAMPLE_CHARS
    return text[start:end], [
        Span(kind, max(span_start, start) - start, min(span_end, end) - start)
        for kind, span_start, span_end in spans
        if span_start < end and start < span_end
    ]


def fill_template(template: str, rng: random.Random) -> str:
    """Replace each placeholder in the template with a random value."""
    return "".join(
        _PLACEHOLDER_GENERATORS[char](rng) if char in _PLACEHOLDER_GENERATORS else char
        for char in template
    )


def _inject_synthetic_value(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    kind = rng.choice([*PII_TEMPLATES, "email", "phone", None, None, None, None, None])
    value = fill_template(
        rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), rng
    )
    if rng.random() < 0.1:
        value = value.title()
    offset = rng.randint(0, min(len(excerpt), max(0, EXAMPLE_CHARS - len(value) - 4)))
    prefix = excerpt[:offset].rstrip() + rng.choice(
        [" ", " ", " ", " ", ": ", "\n", ' "', " <"]
    )
    suffix = (
        rng.choice([" ", " ", " ", ". ", ", ", "\n", '" ', "> "])
        + excerpt[offset:].lstrip()
    )
    spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return extract_excerpt(prefix + value + suffix, spans, 0)
