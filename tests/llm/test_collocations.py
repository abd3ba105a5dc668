"""Tests for prefix-free parsing against the source texts, and for collocation mining against brute-force n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm import queries
from patronage.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    score_weakest_splits,
)
from patronage.llm.prefix_free import build_chunk_dictionary, parse_chunks
from patronage.llm.texts import TextBatch
from patronage.runtime import create_small_df
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import generate_prose, with_conflicting_columns

SCHEMA = "lang string, text string"


def split_into_segments(text: str | None) -> list[list[bytes]]:
    segments = re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower())
    return [
        words for segment in segments if (words := re.findall(rb"[^ \t]+", segment))
    ]


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    collocations = []
    for lang, text in rows:
        for words in split_into_segments(text):
            for ngram_size in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(ngram_size)))
                )
    for lang, counts in counts_by_lang.items():
        n_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        candidates = {
            b" %b " % b" ".join(ngram): ngram
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= config.min_count
        }
        for phrase, words in candidates.items():
            superphrase_counts = (
                counts[longer]
                for other, longer in candidates.items()
                if phrase in other and phrase != other
            )
            if not any(
                100 * count >= config.covered_pct * counts[words]
                for count in superphrase_counts
            ):
                split_counts = [
                    (counts[words[:split]], counts[words[split:]])
                    for split in range(1, len(words))
                ]
                score, split = min(
                    (1000 * counts[words] * n_words // (a * b), split)
                    for split, (a, b) in enumerate(split_counts)
                )
                scored.append(
                    (-score, -counts[words], phrase[1:-1], *split_counts[split])
                )
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: config.top], start=1
        ):
            collocations.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -count,
                    left_count,
                    right_count,
                    n_words,
                    -score,
                )
            )
    return sorted(collocations)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aB\x00É \t.\r", max_size=80), max_size=6),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_each_word_is_assigned_to_one_chunk_and_chunks_overlap_by_window(
    texts, window, chunk_words
):
    row_indices, chunks, n_owned = parse_chunks(
        TextBatch.of(pa.array(texts, pa.string())), window, chunk_words
    )
    for row_idx, text in enumerate(texts):
        remaining = re.findall(
            rb"[^ \n]+[ \n]",
            b"".join(b" ".join(words) + b"\n" for words in split_into_segments(text)),
        )
        for chunk_idx in (row_indices == row_idx).nonzero()[0]:
            assert chunks[chunk_idx] == b"".join(
                remaining[: n_owned[chunk_idx] + window]
            ) and 0 < n_owned[chunk_idx] <= len(remaining)
            remaining = remaining[n_owned[chunk_idx] :]
        assert remaining == []


def test_dictionary_deduplicates_repeated_passage_at_any_offset(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 2000)
    rows = [
        (
            "en",
            f"{generate_prose(rng, prefix_length)} {passage} {generate_prose(rng, 5)}",
        )
        for prefix_length in range(30)
    ]
    dictionary_df = build_chunk_dictionary(create_small_df(spark, rows, SCHEMA), 4, 8)
    n_stored, n_words = dictionary_df.agg(
        F.sum("n_owned"), F.sum(F.col("n_owned") * F.col("frequency"))
    ).first()
    assert n_words == sum(len(text.split()) for _, text in rows) and n_stored < 2 * 2000


@pytest.mark.parametrize(
    "rule",
    [
        CollocationConfig(min_count=8, top=None, chunk_words=3),
        CollocationConfig(
            max_words=3, min_count=12, covered_pct=40, top=25, max_sieve_bits=64
        ),
        CollocationConfig(min_count=1500),
    ],
)
def test_collocations_match_brute_force_with_edge_case_rows(
    spark, many_partitions, rule
):
    rng = random.Random(2)
    phrases = [
        "New York",
        "of the",
        "É",
        "é",
        "a b",
        "～",
        "\U0001f600",
        "once upon a time there was",
        "x",
        "y",
    ]
    separators = [" "] * 9 + ["  ", "\t", ". ", ",", "\r\n", "\x0b", " ?! "]

    def generate_text(n_phrases: int) -> str:
        return "".join(
            rng.choice([*phrases, generate_prose(rng, 2)]) + rng.choice(separators)
            for _ in range(n_phrases)
        )

    rows = [
        (
            rng.choice(["en", "en", "fr", "und", "", None]),
            generate_text(rng.randrange(40)),
        )
        for _ in range(150)
    ]
    rows += [
        ("en", None),
        ("de", ""),
        ("de", "alone"),
        ("fr", "La " * 40_000),
        *[("en", "all rights reserved")] * 1600,
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(3),
        "doc_id phrase count chunk rank",
    )
    assert (
        sorted(mine_collocations(docs_df, rule).collect())
        == reference_collocations(rows, rule)
        != []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n_words = 9 * 10**17 + 1
    phrase_count = 3 * 10**16 + 1
    left_count = 4 * 10**16 + 3
    right_count = 3 * 10**16 + 7
    rows = [
        ("en", "a b", phrase_count),
        ("en", "a", left_count),
        ("en", "b", right_count),
        ("fr", "a a", 101),
        ("fr", "a", 103),
    ]
    counts_df = create_small_df(spark, rows, "lang string, phrase string, count bigint")
    totals_df = create_small_df(
        spark, [("en", n_words), ("fr", n_words)], "lang string, n_words bigint"
    )
    scored_df = score_weakest_splits(
        counts_df.filter("phrase LIKE '% %'"), counts_df, totals_df
    ).select("lang", "score")
    assert dict(scored_df.collect()) == {
        "en": 1000 * phrase_count * n_words // (left_count * right_count),
        "fr": 1000 * 101 * n_words // 103**2,
    }


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_corpus_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(create_small_df(spark, rows, SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, medium):
    expected = run_sql(queries.PHRASE_COLLOCATIONS_SQL, medium)
    assert expected.num_rows > 0
    assert_same_table(queries.phrase_collocations(spark, medium), expected)
