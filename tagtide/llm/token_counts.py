"""Count tokens under a unigram vocabulary (Kudo, 2018) without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. The Viterbi recursion then tracks only the
best score and its token count. The rules match the unigram tokenizers in ``tokenizers`` and ``sentencepiece``:

- Spaces become ``▁``, and one is prepended to each non-empty text. No other normalization is applied.
- Ties between paths are broken in favor of the longer final piece.
- An out-of-vocabulary character scores 10 less than the lowest-scoring piece. With byte fallback it counts as one
  token per UTF-8 byte; otherwise, a run of such characters counts as one token.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagtide.llm.arrays import offsets_to_parent_indices
from tagtide.llm.texts import sanitize_text
from tagtide.llm.words import WordEncodingCache, split_at_word_starts
from tagtide.llm.workers import cache_per_worker, with_computed_columns

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_SCORE_UNIT = 2.0**-10


@dataclass(frozen=True)
class Vocabulary:
    """The log-probability of each piece, and whether unknown characters fall back to UTF-8 bytes."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load pieces and their scores from a SentencePiece model file, excluding special tokens."""
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        exclusions = model.is_control, model.is_unknown, model.is_unused, model.is_byte
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in exclusions)
        }
        return cls(scores, any(map(model.is_byte, ids)))

    def with_zipf_scores(self) -> Vocabulary:
        """Convert rank-only scores, such as those of a BPE model, to log-probabilities using Zipf's law.

        Scores are rounded to multiples of a power of two, so sums are exact and ties do not depend on summation order.
        """
        ranked = sorted(self.scores, key=self.scores.get, reverse=True)
        harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
        costs = {
            piece: round(math.log(rank * harmonic) / _SCORE_UNIT)
            for rank, piece in enumerate(ranked, 1)
        }
        return Vocabulary(
            {piece: -cost * _SCORE_UNIT for piece, cost in costs.items()},
            self.byte_fallback,
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for the best segmentation of each full text, without a shuffle.

    Both are 0 for null or empty text. Rows are not deduplicated.
    """
    if not any(vocabulary.scores):
        raise ValueError("the vocabulary has no pieces")
    get_counter = cache_per_worker(
        docs.sparkSession,
        _UnigramTokenCounter,
        dict(vocabulary.scores),
        vocabulary.byte_fallback,
    )
    return with_computed_columns(
        docs,
        lambda texts: get_counter()(texts),
        "n_tokens BIGINT, log_probability DOUBLE",
        sanitize_text(),
    )


def summarize_token_counts(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count (``documents``), total ``tokens`` and maximum token count (``longest``) per group."""
    aggs = (
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    return token_counts.groupBy(*group_cols).agg(*aggs)


class _UnigramTokenCounter:
    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        # If no token can span a word and its trailing spaces, each distinct word is segmented only once.
        self._by_word = SPACE_MARK in scores and not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        self._solved = WordEncodingCache(
            lambda words: map(self._best_path, words), "f8"
        )

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.utf8_replace_slice(normalized, 0, 0, " "),
        )
        word_stats, offsets = self._solved(
            split_at_word_starts(prefixed, self._mark_starts)
        )
        counts, scores = (
            np.bincount(offsets_to_parent_indices(offsets // 2), stat, len(texts))
            for stat in word_stats.reshape(-1, 2).T
        )
        return [counts.astype(np.int64), scores]

    def _mark_starts(self, data: np.ndarray, is_start: np.ndarray) -> None:
        if self._by_word:
            is_start[1:] |= (data[1:] == ord(" ")) & (data[:-1] != ord(" "))

    def _best_path(self, word: str) -> tuple[int, float]:
        """Return the token count and score of the Viterbi path."""
        word = word.replace(" ", SPACE_MARK)
        scores, counts, prev_unknown = [0.0], [0], False
        # The automaton yields matches ordered by end position, longest first.
        matches = self._automaton.iter(word)
        match = next(matches, None)
        for position, character in enumerate(word):
            best_score, n_tokens = -math.inf, 0
            while match and match[0] == position:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    n_tokens = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                character not in self._scores
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                best_score = scores[-1] + self._unknown_score
                n_tokens = counts[-1] + (
                    len(character.encode()) if self._byte_fallback else not prev_unknown
                )
            prev_unknown = is_unknown
            scores.append(best_score)
            counts.append(n_tokens)
        return counts[-1], scores[-1]
