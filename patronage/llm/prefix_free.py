"""Prefix-free parsing of texts into a dictionary of chunks (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A window of a few words slides over each text, and is a *trigger* wherever its hash is divisible by the target chunk
length. A chunk spans from the start of one trigger to the end of the next, so adjacent chunks overlap by one window.
Chunk boundaries are content-defined: a repeated passage is always split the same way and is stored only once.

A chunk *owns* the words before its closing trigger. Every word of a text is owned by exactly one chunk, and any phrase
of up to ``window + 1`` words is fully contained in the chunk that owns its first word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import lengths_to_offsets, batch_ranges, ranges
from patronage.llm.texts import SLICE_BYTES, SPACE, TextBatch, WordSpans, to_valid_utf8

UNKNOWN_LANGUAGE = "und"
# Characters that end a text segment, and the byte that replaces them in a chunk. Phrases never span segments.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
SEGMENT_END_BYTE = ord("\n")
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(SEGMENT_DELIMITERS),
)


def build_chunk_dictionary(docs: DataFrame, window: int, chunk_words: int) -> DataFrame:
    """Return each distinct ``chunk`` per ``lang``, with its owned word count (``n_owned``) and its ``frequency``.

    Within a chunk, each word is lower-cased and followed by a space, or by a newline if it ends a segment.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            for start, stop in batch_ranges(texts.offsets, SLICE_BYTES):
                rows, chunks, n_owned = parse_chunks(
                    texts.between(start, stop), window, chunk_words
                )
                columns = [
                    batch["lang"].take(start + rows),
                    chunks.to_arrow().cast(pa.binary()),
                    n_owned,
                ]
                yield pa.record_batch(columns, ["lang", "chunk", "n_owned"])

    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(lang.alias("lang"), to_valid_utf8().alias("text"))
    parsed = texts.mapInArrow(
        parse_batches, "lang string, chunk binary, n_owned bigint"
    )
    return parsed.groupBy("lang", "chunk", "n_owned").agg(
        F.count("*").alias("frequency")
    )


def parse_chunks(
    texts: TextBatch, window: int, chunk_words: int
) -> tuple[np.ndarray, TextBatch, np.ndarray]:
    """Split texts into chunks, and return each chunk's text index, bytes and owned word count, in order."""
    words = _normalize_words(texts)
    remaining = words.remaining()
    is_chunk_start = (words.ngram_hashes(window) % np.uint64(chunk_words) == 0) & (
        remaining >= window
    )
    is_chunk_start[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    first_words = np.flatnonzero(is_chunk_start)
    n_owned = np.diff(first_words, append=len(is_chunk_start))
    last_words = first_words + np.minimum(n_owned + window, remaining[first_words]) - 1
    chunks = extract_byte_ranges(
        words.data, words.starts[first_words], words.ends[last_words] + 1
    )
    return np.searchsorted(words.offsets, first_words, "right") - 1, chunks, n_owned


def split_chunk_words(chunks: TextBatch) -> WordSpans:
    ends = np.flatnonzero((chunks.data == SPACE) | (chunks.data == SEGMENT_END_BYTE))
    starts = np.append(0, ends + 1)[:-1]
    return WordSpans(chunks.data, starts, ends, np.searchsorted(starts, chunks.offsets))


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> TextBatch:
    return TextBatch(
        data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def _normalize_words(texts: TextBatch) -> WordSpans:
    """Normalize words to the chunk format, so that whitespace, case and delimiter variants share a dictionary entry."""
    normalized = texts.translate(_NORMALIZATION_TABLE)
    is_word_byte = (normalized != SPACE) & (normalized != SEGMENT_END_BYTE)
    starts, ends = texts.runs(is_word_byte)
    offsets = np.searchsorted(starts, texts.offsets)
    byte_offsets = lengths_to_offsets(ends - starts + 1)
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[offsets] = is_segment_start[
        np.searchsorted(starts, np.flatnonzero(normalized == SEGMENT_END_BYTE))
    ] = True
    data = np.zeros(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = np.where(is_segment_start[1:], SEGMENT_END_BYTE, SPACE)
    data[data == 0] = normalized[is_word_byte]
    return WordSpans(data, byte_offsets[:-1], byte_offsets[1:] - 1, offsets)
