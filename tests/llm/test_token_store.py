"""Test the token store against the tokenizers library, and its files against the documented shard format."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import perfect_hash, queries
from patronage.llm.arrays import mix64
from patronage.llm.shard_format import open_shard, write_shard
from patronage.llm.token_store import TokenLookup, read_token_store, write_token_store
from patronage.llm.word_encoder import WordEncoder
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER_PATH = queries.resolve_tokenizer_path(queries.WORD_VOCABULARY_FILE)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = WordEncoder(TOKENIZER_PATH.read_text(encoding="utf-8"))
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x00\x1c\x85\xa0'sSΣİ1!.,ÉßŉªµéſǄ中😀́",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    fingerprints = mix64(np.arange(n_keys) * 1024 - 5)
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.bucket_indices(fingerprints, n_keys)
    ]
    assert sorted(perfect_hash.slot_indices(fingerprints, pilots, n_keys)) == list(
        range(n_keys)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
        ).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_edge_case_rows_are_stored_sorted_and_retrievable_by_key(
    spark, tmp_path, many_partitions
):
    rng = random.Random(2)
    rows = [
        (rng.randrange(-(2**62), 2**62), generate_prose(rng, rng.randrange(60)))
        for _ in range(300)
    ]
    rows += [
        (0, None),
        (1, ""),
        (2, generate_prose(rng, 50_000)),
        (None, "no key"),
        (None, None),
        *[(5, "again " * 50)] * 20,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (5, "other")]), "start name"
    )
    store_path = tmp_path / "token store"
    manifest = (
        write_token_store(
            docs_df, str(store_path), TOKENIZER_PATH, 2, shard_text_bytes=3000
        )
        .orderBy("start")
        .collect()
    )
    stored_rows = read_token_store(spark, str(store_path)).orderBy("start").collect()

    entries = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert Counter(entries) == Counter(
        (key, (*library_ids(text), 2)) for key, text in [*rows, (5, "other")]
    )
    assert [key for key, _ in entries] == [
        *sorted(key for key, _ in entries if key is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    raw_ids = np.concatenate(
        [
            np.fromfile(store_path / "shards" / f"{shard.name}.bin", "<u2")
            for shard in manifest
        ]
    )
    assert len(manifest) > 13 and raw_ids.tolist() == [
        token_id for _, ids in entries for token_id in ids
    ]
    with TokenLookup(spark, str(store_path)) as lookup:
        for key in [
            3,
            2**63 - 1,
            *(key + offset for key, _ in rows if key is not None for offset in (0, 1)),
        ]:
            assert [tuple(ids) for ids in lookup[key]] == [
                ids for stored_key, ids in entries if stored_key == key
            ]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_path), TOKENIZER_PATH, 2)


def test_supports_32_bit_ids_and_whitespace_preserving_tokenizer(spark, tmp_path):
    path = queries.resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE)
    text = "two  spaces\n and a line"
    write_token_store(
        create_documents_df(spark, [(1, text)]), str(tmp_path), path, 70_000
    )
    [row] = read_token_store(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [
        *Tokenizer.from_file(str(path)).encode(text).ids,
        70_000,
    ]


def test_corrupt_index_raises(tmp_path):
    path = f"file:{tmp_path}/shard"
    write_shard(path, pa.array(range(50)), pa.array([[key] for key in range(50)]), 2)
    index_path = tmp_path / "shard.idx"
    index_path.write_bytes(index_path.read_bytes()[:-100] + bytes(100))
    with open_shard(path) as shard, pytest.raises(ValueError, match="damaged"):
        shard.scan()


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert write_token_store(
        create_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, 2
    ).isEmpty()
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    assert TokenLookup(spark, str(tmp_path))[1] == []


def test_query_checksums_match_tokenizers_library(spark, small):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{small}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*library_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_store_checksums(spark, small).collect()))
        == expected
    )
