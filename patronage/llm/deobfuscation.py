"""Restore obfuscated words with a noisy-channel model.

The channel replaces letters with homoglyphs (``1d10t``), inserts separators (``i d i o t``, ``i.d.i.o.t``) and repeats
letters (``idiooot``). Each suspicious span is expanded into a lattice of candidate decodings with their costs, and the
restored text is the Viterbi path under a character language model trained on the corpus. The original span is always
one of the paths. All other text, including plain numbers, has no alternative decodings.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronage.llm.arrays import lengths_to_offsets
from patronage.llm.texts import TextBatch, map_texts, compute_text_histogram

# Common leetspeak: maps each digit or special character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATOR_CHARS = " .-_*"
# Channel costs in bits. Leaving a digit or special character in a word has the highest cost.
SWAP_COST = 2.0
SPACER_COST = 0.5
REPEAT_COST = 1.0
SIGN_COST = 9.0

# The language model uses 4-grams of 5-bit symbols: a word boundary, a-z, or one of five classes of other characters.
ORDER, BITS, BOUNDARY, _NO_SYMBOL = 4, 5, 0, 255
_CONTEXT_MASK = (1 << BITS * (ORDER - 1)) - 1
_LETTER, _SIGN, _SPACER = 1, 2, 3

type Lattice = list[list[tuple[str, float]]]


def _byte_to_symbol(byte: int) -> int:
    if byte >= 0xC0:
        return _NO_SYMBOL
    return 27 + byte % 5 if byte >= 0x80 else string.ascii_lowercase.find(chr(byte)) + 1


def _classify_byte(byte: int) -> int:
    if byte >= 0x80 or chr(byte).isalpha():
        return _LETTER
    return (
        _SIGN
        if chr(byte) in HOMOGLYPHS or chr(byte).isdigit()
        else _SPACER * (chr(byte) in SEPARATOR_CHARS)
    )


_SYMBOLS = bytes(map(_byte_to_symbol, range(256)))
_ROLES = bytes(map(_classify_byte, range(256)))


def _to_lowercase(texts: TextBatch) -> TextBatch:
    return TextBatch.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))


def _ngram_ids(texts: TextBatch) -> np.ndarray:
    """Return the IDs of all symbol n-grams, inserting a boundary between texts and collapsing repeated boundaries."""
    lowered = _to_lowercase(texts)
    symbols = np.insert(lowered.translate(_SYMBOLS), lowered.offsets[1:], BOUNDARY)
    symbols = symbols[symbols != _NO_SYMBOL]
    symbols = np.pad(
        symbols[(symbols | np.roll(symbols, 1)) != BOUNDARY], (ORDER - 1, 0)
    )
    ids = np.zeros(len(symbols) - ORDER + 1, np.int32)
    for offset in range(ORDER):
        ids <<= BITS
        ids |= symbols[offset : offset + len(ids)]
    return ids


def find_suspicious_spans(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans that look obfuscated.

    These are words that mix letters with digits or homoglyphs, words with a letter repeated three times in a row, and
    sequences of three or more separated single characters.
    """
    char_classes = texts.translate(_ROLES)
    data = texts.data
    starts, ends = texts.runs((char_classes == _LETTER) | (char_classes == _SIGN))
    suspicious_offsets = [
        np.flatnonzero((char_classes[1:] * char_classes[:-1]) == _LETTER * _SIGN)
    ]
    for width in (1, 2):
        repeats = np.flatnonzero(
            (data[width:-width] == data[: -2 * width])
            & (data[width:-width] == data[2 * width :])
        )
        suspicious_offsets.append(
            repeats[char_classes[repeats] == _LETTER]
            if width == 1
            else repeats[data[repeats] >> 6 == 2]
        )
    is_suspicious = np.zeros(len(starts), bool)
    is_suspicious[
        np.searchsorted(starts, np.concatenate(suspicious_offsets), "right") - 1
    ] = True

    is_single_char = ends - starts == np.where(data[starts] >= 0xC0, 2, 1)
    spaced = np.flatnonzero(
        is_single_char[:-1] & is_single_char[1:] & (starts[1:] == ends[:-1] + 1)
    )
    same_text = texts.rows_at(starts[spaced]) == texts.rows_at(starts[spaced + 1])
    spaced = spaced[(char_classes[ends[spaced]] == _SPACER) & same_text]
    spaced = spaced[np.isin(spaced - 1, spaced) | np.isin(spaced + 1, spaced)]
    is_suspicious[spaced] = is_suspicious[spaced + 1] = True
    word_indices = np.flatnonzero(is_suspicious)
    return (
        starts[np.setdiff1d(word_indices, spaced + 1)],
        ends[np.setdiff1d(word_indices, spaced)],
    )


def build_lattice(span: str) -> Lattice:
    """List the candidate decodings and costs for each run of one character. Double letters are not collapsed."""
    lattice = []
    for character, run in groupby(span):
        count = len(list(run))
        if character in SEPARATOR_CHARS:
            lattice.append([(character, 0.0), ("", SPACER_COST)])
            continue
        letter_costs = (
            {character: 0.0}
            if character.isalpha()
            else dict.fromkeys(HOMOGLYPHS.get(character, ""), SWAP_COST)
        )
        literal_cost = 0.0 if character.isalpha() else SIGN_COST * min(count, 2)
        candidates = {character * count: literal_cost}
        for letter, cost in letter_costs.items():
            collapsed = {letter: cost + REPEAT_COST, letter * 2: cost + REPEAT_COST}
            candidates |= collapsed if count > 2 else {letter * count: cost}
        lattice.append(list(candidates.items()))
    return lattice


@dataclass(frozen=True)
class CharNgramModel:
    """Character language model holding the cost in bits of each symbol given the previous three."""

    costs: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> CharNgramModel:
        """Count the n-grams of all texts and smooth them with Witten-Bell interpolation."""
        alphabet_size = 1 << BITS
        counts = compute_text_histogram(docs, _ngram_ids, alphabet_size**ORDER)
        probabilities = np.full(alphabet_size, 1 / alphabet_size)
        for order in range(1, ORDER + 1):
            order_counts = counts.reshape(-1, *[alphabet_size] * order).sum(axis=0)
            n_successors = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            probabilities = (order_counts + n_successors * probabilities) / (
                order_counts.sum(axis=-1, keepdims=True) + n_successors
            )
        return cls(-np.log2(probabilities).astype(np.float32).ravel())

    def advance(self, context: int, text: str) -> tuple[int, float]:
        """Consume ``text`` and return the new context and the cost incurred."""
        cost = 0.0
        for symbol in text.encode().translate(_SYMBOLS):
            if symbol != _NO_SYMBOL and (
                symbol != BOUNDARY or context % (1 << BITS) != BOUNDARY
            ):
                cost += self.costs.item(context << BITS | symbol)
                context = (context << BITS | symbol) & _CONTEXT_MASK
        return context, cost

    def best_path(self, lattice: Lattice) -> str:
        """Decode the lattice with Viterbi search, keeping only the lowest-cost path for each context."""
        paths: dict[int, tuple[float, tuple]] = {BOUNDARY: (0.0, ())}
        for candidates in lattice:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self.advance(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (candidate, backpointer)
            paths = next_paths
        _, backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self.advance(context, " ")[1],
            )
        ]
        reversed_path = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_path.append(candidate)
        return "".join(reversed(reversed_path))

    def restore(self, texts: TextBatch) -> TextBatch:
        """Lowercase the texts and replace each suspicious span with its best decoding."""
        lowered = _to_lowercase(texts)
        data, (starts, ends) = lowered.data.tobytes(), find_suspicious_spans(lowered)
        spans = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        decodings = {span: self._reading(span.decode()).encode() for span in set(spans)}
        restored = [decodings[span] for span in spans]
        gaps = (
            data[start:end]
            for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
        )
        joined = b"".join(
            piece for pair in zip(gaps, [*restored, b""]) for piece in pair
        )
        offset_shifts = lengths_to_offsets(
            np.array(list(map(len, restored)), np.int64) - (ends - starts)
        )
        offsets = (
            lowered.offsets + offset_shifts[np.searchsorted(starts, lowered.offsets)]
        )
        return TextBatch(np.frombuffer(joined, np.uint8), offsets)

    def _reading(self, span: str) -> str:
        """Return the best decoding of a span, treating trailing exclamation marks as punctuation."""
        word = span.rstrip("!")
        is_plain_word = word.isalpha() and all(
            len(list(run)) < 3 for _, run in groupby(word)
        )
        return (
            span
            if is_plain_word
            else self.best_path(build_lattice(word)) + span[len(word) :]
        )


def deobfuscate_texts(docs: DataFrame, model: CharNgramModel) -> DataFrame:
    """Add ``restored``: the full ``text``, lowercased and deobfuscated. A null text becomes an empty string."""
    restored = map_texts(
        lambda texts: model.restore(texts).to_arrow().cast("string"), "string"
    )
    return docs.withColumn("restored", restored)
