"""Rolling-hash fingerprints and minimisers of word n-grams for a batch of texts."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from loanloom.llm.batches import lengths_to_offsets

# Any odd number works as the base of a polynomial hash modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class WordHashes:
    """Concatenated word hashes of a batch of texts. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        hashes_by_text = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.offsets = lengths_to_offsets(list(map(len, hashes_by_text)))
        self.words = np.concatenate(hashes_by_text)
        powers = np.cumprod(np.full(len(self.words), HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(self.words), pow(HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.insert(np.cumsum(self.words * powers), 0, 0)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word span."""
        span_sums = self._sums[ends] - self._sums[starts]
        return (span_sums * self._inverse_powers[starts]).view(np.int64)

    def minimisers(
        self, starts: np.ndarray, window_size: int, ngram_size: int
    ) -> np.ndarray:
        """Return the start index of each window's minimum-hash n-gram, the leftmost on ties."""
        positions = np.arange(max(len(self.words) - ngram_size + 1, 0))
        hashes = self.fingerprints(positions, positions + ngram_size).view(np.uint64)
        minima = hashes & ~LOW_32_BITS_MASK | positions.view(np.uint64)
        covered = 1
        ngrams_per_window = window_size - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return (minima[starts] & LOW_32_BITS_MASK).view(np.int64)
