import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import bpe
from claimloom.llm.queries import (
    TOKENIZER_FILE,
    load_production_vocabulary,
    token_digests,
)
from claimloom.operators.lookups import create_literal_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's they'LL we've  two   spaces \n\n\tend \x1c\x85",
    "a<|endoftext|> b <|endoftext|><|endoftext|><|endoftext",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ===================== 0000000000000 abababababa",
    "a\U00010940's 1\U00011de0 b\U0003d000'd",
    "z" * 30_000,
    generate_text(random.Random(0), 3000),
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="module")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_ids(codec, text):
    return np.frombuffer(codec.encode([text.encode()])[0], "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("aeinst -='\n0é", max_size=80))
def test_encode_matches_reference_tokenizer(codec, tokenizer, text):
    assert encode_to_ids(codec, text) == expected_ids(tokenizer, text)


def test_encodes_concatenated_tokens_with_small_cache(codec, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHED_WORDS", 50)
    rng = random.Random(0)
    for _ in range(300):
        text = tokenizer.decode(
            rng.sample(range(50_257), 30), skip_special_tokens=False
        )
        text = text.replace(" ", "", 20) + "<|endoftext|>"
        assert encode_to_ids(codec, text) == expected_ids(tokenizer, text)


def test_decode_matches_reference_tokenizer_on_invalid_sequences(codec, tokenizer):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=8) for _ in range(200)
    ]
    expected = tokenizer.decode_batch(sequences, skip_special_tokens=False)
    assert codec.decode(pa.array(sequences, pa.list_(pa.int32()))) == expected


def test_dataframe_round_trip_is_lossless(scattered, vocabulary, tokenizer):
    rows = [*enumerate(TEXTS), (5, TEXTS[5])]
    encoded = bpe.encode(documents(scattered, rows, "token_ids"), vocabulary)
    assert collect_sorted_rows(encoded) == sorted(
        (doc_id, expected_ids(tokenizer, text)) for doc_id, text in rows
    )
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == sorted(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(1, None), (2, [None, -1, 0])]
    encoded = create_literal_table(spark, "doc_id long, token_ids array<int>", rows)
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == [(1, ""), (2, "!")]
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_report_contains_token_id_and_text_digests(spark, tokenizer, tmp_path):
    docs = documents(spark, enumerate(TEXTS[:9]))
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    for doc_id, *report in collect_sorted_rows(token_digests(spark, str(tmp_path))):
        ids = expected_ids(tokenizer, TEXTS[doc_id])
        payloads = np.array(ids, "<u4").tobytes(), (TEXTS[doc_id] or "").encode()
        assert report == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]


def test_rejects_unsupported_tokenizer_config(tokenizer_path, tmp_path):
    config = json.loads(tokenizer_path.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(str(tmp_path / "other.json"))
