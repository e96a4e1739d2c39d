"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Sequence

import numpy as np

# Lookup table of the byte values that can be part of a word, including all non-ASCII bytes.
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# An odd multiplier (2^64 divided by the golden ratio) and its inverse modulo 2^64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of equal, non-zero values."""
    padded = np.pad(classes, 1)
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


class TextBuffer:
    """Texts concatenated into one byte array, each terminated by a newline."""

    def __init__(self, texts: Sequence[bytes]):
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])


class SpanHasher:
    """Computes polynomial hashes of any number of byte spans from a single prefix sum."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __reduce__(self):
        """Exclude the power tables from pickling; they are rebuilt on demand."""
        return SpanHasher, ()

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent hash of each span. `ends` may have multiple rows."""
        if len(self._powers) < len(data):
            self._powers = np.full(len(data), MULTIPLIER).cumprod()
            self._inverses = np.full(len(data), _MULTIPLIER_INVERSE).cumprod()
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])
