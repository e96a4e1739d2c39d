"""Shingles, MinHash bands and odd sketches, computed per task for near-duplicate detection.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", 2014) flips one bit per MinHash sample. Samples shared by two documents cancel out in the
XOR of their sketches, so its population count reflects only the samples that differ.
"""

import hashlib
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from claimloom.llm.batches import to_lists
from claimloom.llm.hashing import MULTIPLIER, mix64

NUM_MINHASH_SAMPLES = 256
SKETCH_BITS = 512

# Maximum probability that a pair exactly at the threshold shares no LSH band.
BAND_MISS_RATE = 1e-5
# Standard deviations an estimate must fall below the threshold to fail the sketch test.
SKETCH_SIGMAS = 5.5

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)

_SHINGLES_PER_BATCH = 512


class SimilarityRule:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least `threshold`."""

    def __init__(self, threshold: float = 0.8, shingle_words: int = 5):
        if not 0.05 <= threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be from 0.05 to 1, and shingle_words positive"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.shingle_words = shingle_words
        self.band_rows = max(
            rows
            for rows in range(1, NUM_MINHASH_SAMPLES + 1)
            if (1 - threshold**rows) ** (NUM_MINHASH_SAMPLES // rows) <= BAND_MISS_RATE
        )
        self.max_distance = _max_sketch_distance(threshold)
        rng = np.random.default_rng(0)
        self._multipliers = (
            rng.integers(0, 1 << 32, (NUM_MINHASH_SAMPLES, 1), np.uint32) | 1
        )

    def sign(self, texts: Sequence[bytes]) -> tuple:
        """Compute the SIGNATURE_SCHEMA columns. Equal digests indicate identical word sequences."""
        shingle_counts, digests = [], []
        minhashes = np.full((len(texts), NUM_MINHASH_SAMPLES), (1 << 32) - 1, np.uint32)
        for text, minhash in zip(texts, minhashes):
            words = text.lower().split()
            hashes = self._shingle_hashes(words)
            shingle_counts.append(len(hashes))
            digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
            # Use odd values, which any odd multiplier permutes modulo 2**32.
            odd_hashes = (hashes >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    self._multipliers * odd_hashes[start : start + _SHINGLES_PER_BATCH]
                )
                np.minimum(minhash, permuted.min(axis=1), out=minhash)
        samples = mix64(
            np.arange(NUM_MINHASH_SAMPLES, dtype=np.uint64) << 32 | minhashes
        )
        banded = samples[
            :, : NUM_MINHASH_SAMPLES - NUM_MINHASH_SAMPLES % self.band_rows
        ]
        bands = (
            banded.reshape(len(texts), -1, self.band_rows).sum(axis=2).view(np.int64)
        )
        return (
            shingle_counts,
            digests,
            to_lists(bands),
            to_lists(_build_odd_sketches(samples)),
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. Fewer than `shingle_words` words form a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts numbers or columns."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        count = max(1, len(words) - self.shingle_words + 1)
        shingles = hashes[:count].copy()
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles *= MULTIPLIER
            shingles += hashes[offset : offset + count]
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the `left` and `right` sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_bits, right_bits in zip(
        left.view(np.uint64).T, right.view(np.uint64).T.copy()
    ):
        distances += np.bitwise_count(left_bits[:, None] ^ right_bits)
    return distances


def estimate_jaccard_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between sketches."""
    parity_bias = np.maximum(1 - 2.0 * distance / SKETCH_BITS, 1e-9)
    return np.maximum(
        1 + SKETCH_BITS / (4 * NUM_MINHASH_SAMPLES) * np.log(parity_bias), 0
    )


def _build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    bits = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    rows = np.arange(len(samples))
    for bit_positions in (samples % SKETCH_BITS).view(np.int64).T:
        bits[rows, bit_positions] ^= 1
    return np.packbits(bits, axis=1).view(np.int64)


def _max_sketch_distance(threshold: float) -> int:
    """Return the largest distance whose estimate is within SKETCH_SIGMAS of the threshold."""
    minhash_variance = threshold * (1 - threshold) / NUM_MINHASH_SAMPLES
    load = 8 * NUM_MINHASH_SAMPLES * (1 - threshold) / SKETCH_BITS
    sketch_variance = (
        (math.expm1(load) - load) * SKETCH_BITS / (4 * NUM_MINHASH_SAMPLES) ** 2
    )
    lower_bound = threshold - SKETCH_SIGMAS * math.sqrt(
        minhash_variance + sketch_variance
    )
    return int(
        np.flatnonzero(
            estimate_jaccard_similarity(np.arange(SKETCH_BITS + 1)) >= lower_bound
        ).max()
    )
