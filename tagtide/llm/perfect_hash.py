"""A minimal perfect hash function over 128-bit keys, using under four bits per key (Limasset et al., 2017).

Each level is a bit array with a bit set wherever exactly one of the remaining keys hashes; colliding keys move to the
next level. A key's slot is the rank of its bit, that is, the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from tagtide.llm.arrays import lengths_to_offsets, splitmix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps the ``n`` keys it was built from to slots 0 to ``n - 1``. Each key is a row of two uint64 values."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self.level_words, self.bits = level_words, bits
        self._ones_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct keys. The result is independent of key order."""
        levels = []
        while len(keys):
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_positions(keys, len(levels), n_bits)
            is_singleton = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").tobytes())
            keys = keys[~is_singleton[positions]]
        return cls(
            np.array([len(level) // 8 for level in levels], "<i8"),
            np.frombuffer(b"".join(levels), "<u8"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words.tolist())
        ):
            positions = _hash_positions(keys[pending], level, 64 * n_words)
            word = offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = (self.bits[word] & mask) != 0
            slots[pending[found]] = (
                self._ones_before[word] + np.bitwise_count(self.bits[word] & (mask - 1))
            )[found]
            pending = pending[~found]
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys[:, 0] + level) ^ keys[:, 1]) % n_bits).astype(
        np.int64
    )
