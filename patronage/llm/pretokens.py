r"""Find the pre-token boundaries that a byte-level tokenizer applies before BPE merges.

The boundaries are those between consecutive matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on a few neighboring characters, so all of them are computed with vectorized operations.
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from patronage.llm.texts import SPACE, TextBatch

UNKNOWN, LETTER, NUMBER, SYMBOL, BLANK = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def new_char_class_cache() -> np.ndarray:
    """Create a code point to character class lookup table, populated lazily by :func:`find_pretoken_boundaries`."""
    return np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)


def _classify_char(char: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe_char, char_class in (("a", LETTER), ("1", NUMBER), ("!", SYMBOL)):
        if len(pre_tokenizer.pre_tokenize_str(probe_char + char)) == 1:
            return char_class
    return BLANK


def find_pretoken_boundaries(texts: TextBatch, class_cache: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are pre-token boundaries, including the end of the last text."""
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    for code_point in np.unique(code_points[class_cache.take(code_points) == UNKNOWN]):
        class_cache[code_point] = _classify_char(chr(code_point))
    char_classes = class_cache.take(code_points)
    char_offsets = np.flatnonzero(np.append(texts.data >> 6 != 2, True))
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, texts.offsets)] = True

    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split the last whitespace character before a word from its run. If it is a space, attach it to the word.
    is_last_whitespace = (
        (char_classes[:-1] == BLANK)
        & (char_classes[1:] != BLANK)
        & ~is_text_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == SPACE))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    byte_boundaries = np.zeros(len(texts.data) + 1, bool)
    byte_boundaries[char_offsets[np.flatnonzero(is_boundary)]] = True
    return byte_boundaries
