"""Segment scripts that are written without spaces by treating each character as a word."""

from __future__ import annotations

import numpy as np

from patronage.llm.texts import SPACE, TextBatch

# Half-open code point ranges: Thai, Lao, Tibetan and Myanmar; Khmer; kana and Han with its extensions.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x32400),
)
# Ideographic and full-width punctuation used with these scripts.
PUNCTUATION_RANGES = (
    (0x3000, 0x3005),
    (0x3008, 0x3021),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF5B, 0xFF66),
)


def segment_unspaced_scripts(texts: TextBatch) -> TextBatch:
    """Insert spaces around each character of an unspaced script and replace the scripts' punctuation with spaces."""
    if not len(lead_offsets := np.flatnonzero(texts.data >= 0xE0)):
        return texts
    byte1, byte2, byte3, byte4 = (
        texts.data.take(lead_offsets + i, mode="clip").astype(np.int32)
        for i in range(4)
    )
    widths, code_points = (
        3 + (byte1 >= 0xF0),
        (byte1 & 15) << 12 | (byte2 & 63) << 6 | byte3 & 63,
    )
    code_points = np.where(widths == 4, code_points << 6 | byte4 & 63, code_points)
    is_word, is_punctuation = (
        np.searchsorted(np.ravel(ranges), code_points, "right") % 2 == 1
        for ranges in (UNSPACED_SCRIPT_RANGES, PUNCTUATION_RANGES)
    )
    data = texts.data.copy()
    insert_offsets = np.union1d(lead_offsets[is_word], (lead_offsets + widths)[is_word])
    data[lead_offsets[is_punctuation, None] + np.arange(3)] = SPACE
    ends = texts.offsets[1:] + np.searchsorted(
        insert_offsets, texts.offsets[1:], "right"
    )
    return TextBatch(np.insert(data, insert_offsets, SPACE), np.append(0, ends))
