"""Encode texts as token ids using a JSON tokenizer definition from the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagtide.llm.words import WordEncodingCache, split_at_word_starts

TOKEN_ID_DTYPE = "<u4"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class TokenEncoder:
    """An encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges tokens across certain boundaries: before a space or newline that precedes a
    visible character, after such a newline, and between an ASCII letter and an ASCII non-letter. Texts are split at
    these boundaries, and each distinct word is tokenized once. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))
        self._ends_word = np.outer(_IS_LETTER, ~_IS_LETTER & (np.arange(256) < 0x80))
        self._visible = ~_MAY_BE_SPACE
        # Never split an added token. The text before one is tokenized as if the input ended there.
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            self._visible[added_token.content.encode()[0]] = False
            for byte_pair in pairwise(added_token.content.encode()):
                self._ends_word[byte_pair] = False
        self._ids = WordEncodingCache(self._tokenize, TOKEN_ID_DTYPE)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        ids, offsets = self._ids(split_at_word_starts(texts, self._mark_starts))
        return np.split(ids, offsets[1:])[:-1]

    def _mark_starts(self, data: np.ndarray, is_start: np.ndarray) -> None:
        if self._by_word:
            separators = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            separators = separators[
                self._visible[data[separators + 1]] & ~is_start[separators + 1]
            ]
            is_start[separators] = is_start[
                separators + (data[separators] == ord("\n"))
            ] = True
            is_start[1:] |= self._ends_word.ravel()[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]

    def _tokenize(self, words: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(_needs_context(token) for token in config["added_tokens"])
    )


def _needs_context(token: dict) -> bool:
    return (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
    )
