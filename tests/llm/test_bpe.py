"""Tests for forced-boundary BPE, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import bpe, queries
from patronage.llm.texts import TextBatch
from patronage.runtime import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER_PATH = queries.resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE)
CODEC = bpe.BytePairCodec.from_file(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0 'sStdm1²!é中😀́",
    "'ll",
    "'re",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|",
    "aaaa",
]


def encode_with_library(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=12,
    )
)
def test_encoding_matches_library_and_round_trips(texts):
    token_ids = CODEC.encode(TextBatch.of(pa.array(texts, pa.string())))
    assert token_ids.to_pylist() == [encode_with_library(text) for text in texts]
    assert CODEC.decode(token_ids).to_pylist() == texts


def test_splits_words_at_byte_pairs_absent_from_vocabulary():
    text = "字符串编码"
    assert len(LIBRARY.pre_tokenizer.pre_tokenize_str(text)) == 1
    fragments = CODEC.fragments(TextBatch.of(pa.array([text])))
    assert len(fragments) > 1
    for boundary in fragments.offsets[1:-1]:
        assert not any(
            text.encode()[boundary - 1 : boundary + 1] in token
            for token in CODEC.tokens.to_pylist()
        )


def test_edge_case_rows_are_encoded_independently_and_in_full(spark):
    rng = random.Random(1)
    long_word = "".join(rng.choices("aeinrst", k=30_000))
    texts = [
        None,
        "",
        " ",
        "x",
        "x",
        "a" * 50_001,
        long_word,
        "=" * 999,
        "<|endof",
        "text|>",
        generate_prose(rng, 100_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None if i % 2 else 1, text) for i, text in enumerate(texts)]
        ),
        "token_ids",
    )
    rows = bpe.decode_tokens(bpe.encode_texts(docs_df, CODEC), CODEC).collect()
    assert len(rows) == len(texts)
    assert all(
        row.token_ids == encode_with_library(row.text)
        and row.decoded == (row.text or "")
        for row in rows
    )
    assert bpe.encode_and_decode(docs_df, CODEC).collect() == rows
    assert bpe.encode_and_decode(docs_df.limit(0), CODEC).collect() == []


def test_decode_handles_invalid_token_ids(spark):
    partial_char_ids = encode_with_library("😀")[:1]
    tokens_df = create_small_df(
        spark,
        [(None,), ([64, None, -1, 10**6, 65],), (partial_char_ids,)],
        "token_ids array<int>",
    )
    decoded = [row.decoded for row in bpe.decode_tokens(tokens_df, CODEC).collect()]
    assert decoded == ["", "ab", LIBRARY.decode(partial_char_ids)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(queries.resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_digests_match_library(spark, small):
    expected = []
    for doc in pq.read_table(f"{small}/documents.parquet").to_pylist():
        token_ids = encode_with_library(doc["text"])
        digest_inputs = ",".join(map(str, token_ids)), LIBRARY.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert sorted(map(tuple, queries.bpe_round_trip(spark, small).collect())) == sorted(
        expected
    )
