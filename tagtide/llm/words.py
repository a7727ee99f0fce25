"""Dictionary-encode the words of a text batch, so Python processes each distinct word once and NumPy does the rest."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tagtide.llm.arrays import to_utf8_bytes, lengths_to_offsets

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 4096


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of ``distinct[n]`` for each ``n`` in ``numbers[offsets[i]:offsets[i + 1]]``."""

    distinct: list[bytes]
    numbers: np.ndarray
    offsets: np.ndarray


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(to_utf8_bytes(words.dictionary), words.indices.to_numpy()[is_nonempty], offsets)


def split_at_word_starts(texts: pa.Array, mark_starts: Callable[[np.ndarray, np.ndarray], None]) -> TokenizedTexts:
    """Split texts into words, preserving every byte.

    ``mark_starts`` receives the bytes and a boolean mask of text starts, and adds the word starts to it in place.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    mark_starts(data, is_boundary[:-1])
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers).dictionary_encode()
    return TokenizedTexts(to_utf8_bytes(words.dictionary), words.indices.to_numpy(), np.searchsorted(word_offsets, text_offsets))


class WordEncodingCache:
    """Encodes each word as a list of numbers and caches the results within a fixed memory budget.

    Encodings are length-prefixed and stored in one flat array, keyed by a 128-bit hash of the word.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence]], dtype: str):
        self._translate, self._answers = encode, np.zeros(0, dtype)
        self._highs = self._lows = self._places = np.zeros(0, np.int64)

    def __call__(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all texts and the offsets of each text."""
        self._make_room()
        cache_offsets = self._locate(words.distinct)
        lengths = self._answers[cache_offsets].astype(np.int64)[words.numbers]
        output_offsets = lengths_to_offsets(lengths)
        gather_indices = np.repeat(cache_offsets[words.numbers] + 1 - output_offsets[:-1], lengths)
        gather_indices += np.arange(output_offsets[-1])
        return self._answers[gather_indices], output_offsets[words.offsets]

    def _locate(self, words: list[bytes]) -> np.ndarray:
        """Return each word's offset in the cache, encoding and inserting any cache misses."""
        hashes = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.int64).reshape(-1, 2)
        order = np.argsort(hashes[:, 0])
        highs, lows = hashes[order].T
        slots = np.searchsorted(self._highs, highs)
        is_hit = slots < len(self._highs)
        is_hit[is_hit] = (self._highs[slots[is_hit]] == highs[is_hit]) & (self._lows[slots[is_hit]] == lows[is_hit])
        cache_offsets, is_miss = np.empty(len(words), np.int64), ~is_hit
        cache_offsets[order[is_hit]] = self._places[slots[is_hit]]
        cache_offsets[order[is_miss]] = self._append(words[index].decode() for index in order[is_miss].tolist())
        self._highs = np.insert(self._highs, slots[is_miss], highs[is_miss])
        self._lows = np.insert(self._lows, slots[is_miss], lows[is_miss])
        self._places = np.insert(self._places, slots[is_miss], cache_offsets[order[is_miss]])
        return cache_offsets

    def _append(self, words: Iterable[str]) -> list[int]:
        cache_offsets, values = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            for encoding in self._translate(list(batch)):
                cache_offsets.append(len(self._answers) + len(values))
                values += len(encoding), *encoding
        self._answers = np.append(self._answers, np.array(values, self._answers.dtype))
        return cache_offsets

    def _make_room(self) -> None:
        # Frequent words tend to be cached first, so evict the newer half.
        while self._answers.nbytes + 3 * self._places.nbytes > _CACHE_BYTES:
            median_offset = np.sort(self._places)[len(self._places) // 2]
            keep_mask = self._places < median_offset
            self._highs, self._lows, self._places = self._highs[keep_mask], self._lows[keep_mask], self._places[keep_mask]
            self._answers = self._answers[:median_offset]
