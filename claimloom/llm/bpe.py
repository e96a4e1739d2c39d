"""Byte-level byte-pair encoding (BPE) using a trie of words.

Removing the last token from a string's encoding gives the encoding of the remaining prefix, so
storing the last token of each prefix is enough to reconstruct all prefix encodings. That token is
the only one that ends at that position and is compatible with the preceding token (Berglund and
van der Merwe, "Formalizing BPE tokenization", 2023). Each task builds a trie of its uncached words
and propagates this state depth-first, so shared prefixes are encoded once.

No text is shuffled: words are deduplicated per task using a size-bounded cache.
"""

import json
import re
from collections.abc import Collection, Iterator, Sequence
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from claimloom.llm.batches import map_batches, map_texts, slice_batches

MAX_CACHED_WORDS = 400_000

# Byte-level pre-tokenization pattern, compiled for Unicode and for an ASCII fast path.
_WORD_PATTERN_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
_WORD_RE = regex.compile(_WORD_PATTERN_TEMPLATE.format(L=r"\p{L}", N=r"\p{N}"))
_ASCII_WORD_RE = re.compile(
    _WORD_PATTERN_TEMPLATE.format(L="A-Za-z", N="0-9"), re.ASCII
)

# Code points of letters and digits added after Unicode 16. Tokenizer files are interpreted with
# that version, where these are unassigned and therefore treated as symbols.
_RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_UNICODE_RE = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_UNICODE_RANGES
    )
    + "]"
)
# Fast pre-check that rules out these code points for most texts.
_MAYBE_RECENT_UNICODE_RE = re.compile(r"[\U00000558-\U0010FFFF]")


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[str, int],
    ):
        self.special = special_tokens
        id_to_bytes = {token: token_bytes for token_bytes, token in ids.items()}
        id_to_bytes |= {
            token: content.encode() for content, token in special_tokens.items()
        }
        self.spellings = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)
        ]
        vocab_size = len(self.spellings)
        # Merge rank per token pair, and the rank and left/right inputs of each token's merge.
        self._pair_rank: dict[int, int] = {}
        self._rank = [-1] * vocab_size
        self._left = [-1] * vocab_size
        self._right = [-1] * vocab_size
        reachable = {bytes([byte]): ids[bytes([byte])] for byte in range(256)}
        for rank, (head, tail) in enumerate(merges):
            left, right, token = ids[head], ids[tail], ids[head + tail]
            has_undefined_part = any(
                len(part) > 1 and self._rank[ids[part]] < 0 for part in (head, tail)
            )
            if has_undefined_part or self._rank[token] >= 0:
                raise ValueError(
                    "each token must be made by one merge, before it is merged on"
                )
            if (
                head in reachable
                and tail in reachable
                and self._stay_apart(left, right)
            ):
                reachable[head + tail] = token
            self._pair_rank[left * vocab_size + right] = rank
            self._rank[token], self._left[token], self._right[token] = rank, left, right
        # Map tokens that can appear in an encoding to their IDs, and their other prefixes to -1.
        self._starts = {
            word[:end]: -1 for word in reachable for end in range(1, len(word))
        } | reachable

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer.json file, ignoring its truncation, padding and post-processing."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file represents non-printable bytes as characters starting at U+0100.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        name_to_bytes = {
            name: name.translate(byte_decoder).encode("latin-1")
            for name in model["vocab"]
            if name not in special_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token_bytes: model["vocab"][name]
                for name, token_bytes in name_to_bytes.items()
            },
            [(name_to_bytes[head], name_to_bytes[tail]) for head, tail in pairs],
            special_tokens,
        )

    def encode_words(
        self, words: Collection[bytes]
    ) -> Iterator[tuple[bytes, list[int]]]:
        """Yield (word, token IDs) for each distinct word."""
        token_prefixes = self._starts
        is_compatible = self._stay_apart
        id_to_bytes = self.spellings
        # Indexed by prefix length: the last token, and the earliest start of a token ending there.
        last_tokens, min_starts = [-1], [0]
        stack = [(0, node) for node in _build_trie(words).values()]
        while stack:
            depth, (prefix, children) = stack.pop()
            del last_tokens[depth + 1 :], min_starts[depth + 1 :]
            min_start = min_starts[depth]
            for end in range(depth + 1, len(prefix) + 1):
                while prefix[min_start:end] not in token_prefixes:
                    min_start += 1
                for start in range(min_start, end):
                    token = token_prefixes.get(prefix[start:end], -1)
                    if token >= 0 and (
                        start == 0 or is_compatible(last_tokens[start], token)
                    ):
                        break
                last_tokens.append(token)
                min_starts.append(min_start)
            end = len(prefix)
            stack += [(end, child) for child in children.values()]
            if prefix in words:
                tokens = []
                while end:
                    tokens.append(last_tokens[end])
                    end -= len(id_to_bytes[last_tokens[end]])
                yield prefix, tokens[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Undoes their merges in reverse rank order and checks that the pair at the boundary never
        has a higher-priority merge. Ties go to the leftmost merge.
        """
        ranks, pair_rank = self._rank, self._pair_rank
        rank_limit = vocab_size = len(ranks)
        while pair_rank.get(left * vocab_size + right, vocab_size) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], self._right[left]
            elif ranks[right] >= 0:
                rank_limit = ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False


class Codec:
    """Encodes and decodes batches of texts, caching the encoding of each word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.binary())
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._packed: dict[str, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text to token IDs packed as little-endian 32-bit integers."""
        if not 0 < len(self._packed) <= MAX_CACHED_WORDS:
            special_tokens = self._vocabulary.special.items()
            self._packed = {
                content: pack("<I", token) for content, token in special_tokens
            }
        cache = self._packed
        word_lists = [self._split(text.decode(errors="replace")) for text in texts]
        uncached_words = {
            word.encode() for word in set().union(*word_lists).difference(cache)
        }
        for word, tokens in self._vocabulary.encode_words(uncached_words):
            cache[word.decode()] = pack(f"<{len(tokens)}I", *tokens)
        return [b"".join(map(cache.__getitem__, words)) for words in word_lists]

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each ID list to text. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        pieces = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = (
            np.append(0, token_ids.value_lengths().fill_null(0))
            .cumsum()
            .astype(np.int32)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _split(self, text: str) -> list[str]:
        parts = self._special.split(text)
        words = split_words(parts[0])
        for special_token, segment in zip(parts[1::2], parts[2::2]):
            words += [special_token, *split_words(segment)]
        return words


def split_words(text: str) -> list[str]:
    """Pre-tokenize text into words. BPE merges never cross word boundaries."""
    if text.isascii():
        return _ASCII_WORD_RE.findall(text)
    if _MAYBE_RECENT_UNICODE_RE.search(text) and _RECENT_UNICODE_RE.search(text):
        matches = _WORD_RE.finditer(_RECENT_UNICODE_RE.sub("?", text))
        return [text[match.start() : match.end()] for match in matches]
    return _WORD_RE.findall(text, concurrent=False)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of each row and return doc_id and token_ids.

    Null or empty text produces no tokens, and special token strings map to their IDs. Duplicate
    rows are preserved; other columns are ignored.
    """
    codec = Codec(vocabulary)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [_unpack_token_ids(codec.encode(texts))],
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token_ids and return doc_id and text.

    Null lists, null IDs and unknown IDs decode to empty strings.
    """
    codec = Codec(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            texts = pa.array(codec.decode(batch["token_ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    df = encoded.select("doc_id", "token_ids")
    return map_batches(df, decode_batches, f"doc_id {df.dtypes[0][1]}, text string")


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning doc_id, token_ids, decoded and lossless.

    If `packed` is set, token_ids is binary (little-endian 32-bit integers) for a training loader.
    """
    codec = Codec(vocabulary)

    def round_trip(texts: list[bytes]) -> tuple:
        packed_ids = codec.encode(texts)
        token_ids = _unpack_token_ids(packed_ids)
        decoded = codec.decode(token_ids)
        lossless = [
            restored.encode() == original for original, restored in zip(texts, decoded)
        ]
        return packed_ids if packed else token_ids, decoded, lossless

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string, lossless boolean"
    return map_texts(docs.select("doc_id", "text"), round_trip, schema)


def _build_trie(words: Collection[bytes]) -> dict:
    """Build a path-compressed trie. Each node is (full prefix, children keyed by next byte)."""
    root: dict = {}
    for word in words:
        children, depth = root, 0
        while depth < len(word):
            next_byte = word[depth]
            if next_byte not in children:
                children[next_byte] = word, {}
                break
            prefix, subtree = children[next_byte]
            if not word.startswith(prefix):
                common_len = depth + 1
                while common_len < len(word) and word[common_len] == prefix[common_len]:
                    common_len += 1
                prefix, subtree = children[next_byte] = word[:common_len], {
                    prefix[common_len]: (prefix, subtree)
                }
            children, depth = subtree, len(prefix)
    return root


def _unpack_token_ids(packed: Sequence[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    ids = np.frombuffer(b"".join(packed), "<i4")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
