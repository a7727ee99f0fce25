"""Shingle sets and their parity sketches.

A parity sketch is an array of cells. Each shingle is hashed to one cell and XORed into it, so shingles shared by two
sets cancel out. The Hamming distance between two sketches (the number of differing cells) is therefore at most the
size of the sets' symmetric difference. 64-bit cells serve as join keys; 1-bit cells prefilter candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tagtide.llm.arrays import find_run_starts, splitmix64
from tagtide.llm.words import split_on_whitespace

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_FIRST_BAND_BITS = 9
_BITS_PER_SHINGLE = 12


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than the shingle size yields a single shingle.
        """
        words = split_on_whitespace(pc.ascii_lower(texts))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.distinct), np.uint64, len(words.distinct)
        )[words.numbers]
        shingles = self._roll(hashes)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= self.words:
                text_shingles = np.sort(shingles[start : stop - self.words + 1])
                yield text_shingles[find_run_starts(text_shingles)]
            else:
                yield self._roll(hashes[start:stop])[:1]

    def max_difference(self, total_size):
        """Return the maximum symmetric difference size of two matching sets whose sizes sum to ``total_size``."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold. Both sets must be non-empty."""
        n_shared = np.count_nonzero(right[np.searchsorted(right[:-1], left)] == left)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def join_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield ``(band, keys, min_overlap)`` for each size band in which the set could match another.

        Bands double in size, and a pair is joined in the band of its smaller set. If two sets differ in at most ``d``
        shingles then, by the pigeonhole principle, at most ``d`` of either set's non-empty cells differ in the other.
        """
        size = len(shingles)
        for band in (
            range(_size_band(-(-size * self.percent // 100)), _size_band(size) + 1)
            if size
            else ()
        ):
            max_size = (1 << (_FIRST_BAND_BITS + band)) - 1
            cells = _xor_nonempty_cells(shingles, 3 * self._reach(max_size) // 2 + 1)
            min_overlap = len(cells) - self._reach(min(size, max_size))
            if min_overlap < 1:
                # Add a sentinel key. Sets can match with no equal cell only in the rare case that both fill this few.
                cells = np.append(cells, np.uint64(0))
                min_overlap = 1
            yield band, splitmix64(cells + (band + 1)), min_overlap

    def _reach(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _roll(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the rolling hash of the shingle at each position, truncating shingles at the end of the input."""
        rolling_hashes = hashes.copy()
        for shift in range(1, self.words):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes[:-shift] += hashes[shift:]
        return splitmix64(rolling_hashes)


def build_bit_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build sketches with 1-bit cells, packed into one uint64 row per set and sized to keep collisions rare."""
    n_bits = 64 * (
        _BITS_PER_SHINGLE * sum(map(len, shingle_sets)) // len(shingle_sets) // 64 + 1
    )
    parities = (
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) & 1
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(parity.astype(bool)) for parity in parities]).view(
        np.uint64
    )


def hamming_distances(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the bitwise Hamming distance between each sketch and ``other``."""
    return np.bitwise_count(sketches ^ other).sum(axis=1, dtype=np.int64)


def _xor_nonempty_cells(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    return np.bitwise_xor.reduceat(
        shingles, find_run_starts((shingles >> 32) * n_cells >> 32)
    )


def _size_band(size: int) -> int:
    return max(size.bit_length() - _FIRST_BAND_BITS, 0)
