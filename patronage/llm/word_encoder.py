"""Batch encoding with the tokenizers library, deduplicating words before tokenization where that is safe."""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patronage.llm.arrays import make_list_array, lengths_to_offsets

_WORDS_PER_CALL = 500
_PROBE_TEXTS = (
    " Two  words,\tthen\r\nit's 12 more. ",
    f"{string.ascii_lowercase} \x0b\x0c é\n\n",
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_TRAILING_PUNCTUATION = ".,;:!?"


class WordEncoder:
    """Encode texts word by word if the tokenizer discards whitespace, and as whole texts otherwise.

    Normalization and pre-tokenization cost several times more than the model itself. *Simple* words (Latin letters
    plus an optional trailing punctuation mark) therefore take a fast path: they are normalized with a per-character
    translation table derived from the tokenizer and passed directly to the model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model_alone = Tokenizer(self.tokenizer.model)
        self._spelling = str.maketrans(self._learn_spelling())
        letters, punctuation = (
            "".join(c for c in s if ord(c) in self._spelling)
            for s in (_LATIN_LETTERS, _TRAILING_PUNCTUATION)
        )
        # Words never contain a space; it is included only to keep the character classes non-empty.
        self._simple = f"^[ {letters}]+[ {punctuation}]?$"
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_words = not any(
            re.search(rf"\s|^[\w{_TRAILING_PUNCTUATION}]+$", token)
            for token in added_tokens
        ) and all(
            self._ids(probe)
            == [id_ for word in probe.split() for id_ in self._ids(word)]
            for probe in _PROBE_TEXTS
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, word: str) -> list[str]:
        """Normalize and pre-tokenize a word, returning the pieces that the model would receive."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(word) if normalizer else word
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )

    def _learn_spelling(self) -> dict[str, str]:
        """Build the translation table for letters normalized independently of position and punctuation split off."""
        char_map = {}
        for letter in _LATIN_LETTERS:
            normalized = "".join(self._pieces(letter))
            if self._pieces(f"{letter}a{letter}") == [f"{normalized}a{normalized}"]:
                char_map[letter] = normalized
        return char_map | {
            mark: f" {mark}"
            for mark in _TRAILING_PUNCTUATION
            if self._pieces(f"a{mark}") == ["a", mark]
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without special tokens."""
        if not self._by_words:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        return _encode_via_distinct_words(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(words, self._simple).to_numpy(
            zero_copy_only=False
        )
        joined = pc.binary_join(
            make_list_array([0, is_simple.sum()], words.filter(is_simple)), "\n"
        )[0].as_py()
        normalized = pc.split_pattern(
            pa.array([joined.translate(self._spelling)]), "\n"
        ).values[: is_simple.sum()]
        simple_ids = _encode_via_distinct_words(
            normalized, partial(_encode_each, self._model_alone)
        )
        ids = pa.concat_arrays(
            [_encode_each(self.tokenizer, words.filter(~is_simple)), simple_ids]
        )
        return ids.take(np.argsort(np.argsort(is_simple, kind="stable")))


def _encode_via_distinct_words(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids_per_word = encode_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    return make_list_array(
        ids_per_word.offsets.to_numpy()[words.offsets.to_numpy()], ids_per_word.values
    )


def _encode_each(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids = [np.empty(0, np.int32)]
    token_counts = np.zeros(len(words), np.int64)
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = word_list[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        token_counts[start : start + len(batch)] = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
    return make_list_array(lengths_to_offsets(token_counts), np.concatenate(ids))
