"""Byte-level BPE encoding and decoding. The encoder uses forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be split between them.
Combined with the pre-tokenizer's boundaries, this produces short, frequently repeated fragments that can be encoded
independently. Each distinct fragment in a batch is encoded once, and the results are concatenated. No shuffle is
required, and the token IDs match those of the tokenizers library with ``add_special_tokens=False``.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    ranges,
    make_struct_array,
)
from patronage.llm.frames import expand_struct
from patronage.llm.pretokens import find_pretoken_boundaries, new_char_class_cache
from patronage.llm.texts import SLICE_BYTES, TextBatch, map_texts

# Fragments up to this length use vectorized merging; longer ones are merged individually using a heap.
_SHORT_PRETOKEN_BYTES = 32
# Larger slices benefit more from fragment deduplication but use more memory.
_SLICE_BYTES = 2 * SLICE_BYTES
# Vocabulary files map these bytes to the same code point, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec that stores the bytes of each token ID and, in rank order, each merge's ID pair and merged ID."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pa.Array
    unions: np.ndarray
    joinable: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a byte-level BPE model from a tokenizers JSON file. The file is only needed on the driver."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            token: id_
            for token, id_ in config["model"]["vocab"].items()
            if token.encode() not in special_ids
        }
        token_to_id = {
            bytes(map(char_to_byte.__getitem__, token)): id_
            for token, id_ in vocabulary.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                first << 8 | second
                for token in token_to_id
                for first, second in zip(token, token[1:])
            ]
        ] = True
        id_to_token = {
            id_: token for token, id_ in (*token_to_id.items(), *special_ids.items())
        }
        return cls(
            tokens=pa.array(
                [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 1)]
                + [b""],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [token_to_id[bytes([byte])] for byte in range(256)], np.int32
            ),
            pairs=pa.array(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
                pa.int64(),
            ),
            unions=np.array(
                [vocabulary[left + right] for left, right in merges], np.int32
            ),
            joinable=joinable,
            special_ids=special_ids,
        )

    @cached_property
    def _classes(self) -> np.ndarray:
        return new_char_class_cache()

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.to_pylist())}

    def fragments(self, texts: TextBatch) -> TextBatch:
        """Split texts into fragments at boundaries that no merge can cross. Each special token is a single fragment."""
        special_spans = np.array(list(self._special_spans(texts)), np.int64).reshape(
            -1, 2
        )
        is_boundary = find_pretoken_boundaries(
            TextBatch(texts.data, np.union1d(texts.offsets, special_spans)),
            self._classes,
        )
        is_boundary[1:-1] |= ~self.joinable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[
            ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return TextBatch(texts.data, np.flatnonzero(is_boundary))

    def _special_spans(self, texts: TextBatch) -> Iterator[tuple[int, int]]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        if self.special_ids and pattern.search(texts.data.data):
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                yield from (
                    match.span()
                    for match in pattern.finditer(texts.data.data, start, end)
                )

    def encode(self, texts: TextBatch) -> pa.ListArray:
        fragments = self.fragments(texts)
        dict_encoded = fragments.to_arrow().dictionary_encode()
        ids = self._encode_each(TextBatch.of(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return make_list_array(
            ids.offsets.to_numpy()[np.searchsorted(fragments.offsets, texts.offsets)],
            ids.values,
        )

    def _encode_each(self, fragments: TextBatch) -> pa.ListArray:
        """Return the token IDs of each fragment, computed by merging its byte IDs in place."""
        ids = self.byte_ids[fragments.data]
        starts = fragments.offsets[:-1]
        lengths = np.diff(fragments.offsets)
        for token, id_ in self.special_ids.items():
            if (row := fragments.to_arrow().index(token).as_py()) >= 0:
                ids[starts[row]], lengths[row] = id_, 1
        long_rows = np.flatnonzero(lengths > _SHORT_PRETOKEN_BYTES)
        self._merge_short(ids, starts, lengths)
        for row in long_rows:
            merged = self._merge_long(
                ids[starts[row] : starts[row] + lengths[row]].tolist()
            )
            ids[starts[row] : starts[row] + len(merged)], lengths[row] = merged, len(
                merged
            )
        return make_list_array(
            lengths_to_offsets(lengths), ids[ranges(starts, lengths)]
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges to short fragments in place, using a matrix with one row per fragment.

        Each step applies the lowest-rank merge in every row, reducing the matrix width by one. Shorter fragments are
        appended once the width matches their length.
        """
        rows = np.empty(0, np.int64)
        matrix = np.empty((0, _SHORT_PRETOKEN_BYTES), np.int64)
        for width in range(_SHORT_PRETOKEN_BYTES, 1, -1):
            columns = np.arange(width)
            new_rows = np.flatnonzero(lengths == width)
            rows = np.append(rows, new_rows)
            matrix = np.vstack([matrix, ids[starts[new_rows, None] + columns]])
            ranks = pc.index_in(
                (matrix[:, :-1] << 32 | matrix[:, 1:]).ravel(), self.pairs
            )
            ranks = (
                ranks.fill_null(len(self.pairs))
                .to_numpy()
                .reshape(len(rows), width - 1)
            )
            positions = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), positions]
            done = best_ranks == len(self.pairs)
            ids[starts[rows[done], None] + columns], lengths[rows[done]] = (
                matrix[done],
                width,
            )
            rows = rows[~done]
            matrix = matrix[~done]
            positions = positions[~done]
            matrix[np.arange(len(rows)), positions] = self.unions[best_ranks[~done]]
            matrix = matrix[columns != positions[:, None] + 1].reshape(
                len(rows), width - 1
            )
        ids[starts[rows]], lengths[rows] = matrix[:, 0], 1

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply BPE merges using a heap and a doubly linked list. The sentinel -1 marks both ends and removed nodes."""
        ids = [-1, *ids, -1]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids) - 1)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.unions[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return [id_ for id_ in ids if id_ >= 0]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        empty_id = len(self.tokens) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        tokens = TextBatch.of(
            self.tokens.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        texts = TextBatch(
            tokens.data,
            tokens.offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [texts[row].decode(errors="replace") for row in range(len(texts))],
            pa.string(),
        )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if model["type"] != "BPE" or not uses_byte_level_regex or any(unsupported):
        raise ValueError(
            "Only a plain byte-level BPE, without normalizer, prefixes or suffixes, is supported"
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``token_ids`` column containing the BPE encoding of the full ``text``.

    Null or empty text produces an empty list, and special token strings map to their special token IDs. Rows are
    encoded independently, regardless of their IDs or duplicates. Empty input produces empty output.
    """
    return docs.withColumn(
        "token_ids", map_texts(codec.encode, "array<int>", _SLICE_BYTES)
    )


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column containing the text of ``token_ids``, including special tokens.

    A null list is treated as empty. Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply the equivalent of :func:`encode_texts` followed by :func:`decode_tokens` in a single Python UDF."""

    def round_trip(texts: TextBatch) -> pa.Array:
        ids = codec.encode(texts)
        return make_struct_array(token_ids=ids, decoded=codec.decode(ids))

    return expand_struct(
        docs,
        map_texts(round_trip, "token_ids array<int>, decoded string", _SLICE_BYTES),
    )
