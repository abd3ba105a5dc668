"""Tests for latent semantic retrieval against a dense SVD and a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.llm import queries
from patronage.llm.decontamination import (
    DecontaminationConfig,
    build_benchmark_indexes,
    drop_contaminated,
    find_leaks,
)
from patronage.llm.sequences import common_subsequence_length
from patronage.llm.svd import SparseRows, right_singular_vectors
from patronage.runtime import create_small_df
from tests.llm.corpora import (
    STOP_WORDS,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def test_randomised_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(11)
    dense = (
        rng.normal(size=(900, 700))
        * (rng.random((900, 700)) < 0.05)
        * np.r_[100 * 0.8 ** np.arange(10), [1] * 690]
    )
    entries = SparseRows(*dense.nonzero(), dense[dense != 0], len(dense)).to_arrow()
    singular_vectors = right_singular_vectors(
        spark.createDataFrame(pa.table({"entries": entries})).repartition(3), 700, 8
    )
    assert np.abs(
        np.linalg.svd(dense).Vh[:8] @ singular_vectors
    ).diagonal() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize(
    ("rule", "recall"),
    [
        (DecontaminationConfig(index_bytes=20_000), 0.99),
        (DecontaminationConfig(rank=48), 0.9),
    ],
)
def test_paraphrase_retrieval_has_high_recall_and_no_false_positives(
    spark, rule, recall
):
    rng = random.Random(12)
    items = [generate_prose(rng, rng.randrange(14, 60)) for _ in range(150)]
    texts = [
        f"{generate_prose(rng, rng.randrange(99))} {apply_random_edits(rng, item, len(item.split()) // 4)} {generate_prose(rng, 9)}"
        for item in items
    ]
    texts += [generate_prose(rng, 150) for _ in range(100)]
    expected = {
        (doc_id, item_id)
        for doc_id, doc_words in enumerate(map(str.split, texts))
        for item_id, item_words in enumerate(map(str.split, items))
        if common_subsequence_length(item_words, doc_words) >= 0.7 * len(item_words)
    }
    rows = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_small_df(spark, enumerate(items), ITEM_SCHEMA),
        rule,
    ).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert len(actual & expected) >= recall * len(expected) >= 130
    assert actual <= expected


@pytest.mark.parametrize(("overlap", "n_answer_words"), [(0.6, 0), (0.45, 5)])
def test_retrieves_paraphrases_at_minimum_overlap(spark, overlap, n_answer_words):
    rng = random.Random(16)
    items = [generate_prose(rng, rng.randrange(14, 60)) for _ in range(150)]
    texts = []
    for words in map(str.split, items):
        # Build synthetic paraphrases by replacing rare words before stop words.
        positions = rng.sample(
            range(len(words) - n_answer_words), len(words) - n_answer_words
        )
        for pos in sorted(positions, key=lambda pos: words[pos] in STOP_WORDS)[
            : len(words) - math.ceil(overlap * len(words))
        ]:
            words[pos] = f"other{rng.randrange(500)}"
        texts.append(
            f"{generate_prose(rng, rng.randrange(30, 99))} {' '.join(words)} {generate_prose(rng, 40)}"
        )
    rows = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_small_df(spark, enumerate(items), ITEM_SCHEMA),
    ).collect()
    assert sum(
        leak.item_id == row.doc_id for row in rows for leak in row.leaks
    ) >= 0.9 * len(items)


def test_requires_answer_for_loose_paraphrases_and_handles_edge_case_rows(spark):
    rng = random.Random(13)
    question = " ".join(f"q{i}" for i in range(30))
    long_item = generate_prose(rng, 400)
    null_id_item = generate_prose(rng, 20)
    loose_paraphrase = " ".join(
        word if i % 2 else "other" for i, word in enumerate(question.split())
    )
    items = [(1, question, "forty two")] * 2 + [
        (2, long_item, None),
        (None, null_id_item, ""),
    ]
    benchmark_df = create_small_df(
        spark,
        [*items, (3, None, None), (4, "the", "")],
        f"{ITEM_SCHEMA}, answer string",
    )
    expected_leaks = {
        f"{loose_paraphrase}? Forty-two.": [1],
        f"{loose_paraphrase}? No idea.": [],
        f"{generate_prose(rng, 80_000)} {question.upper()}": [1],
        " ".join(long_item.split()[100:230]) + f" {null_id_item}": [None, 2],
        " ".join(long_item.split()[10:32]): [2],
        " ".join(reversed(question.split())): [],
        "the": [],
        "": [],
        None: [],
    }
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(doc_id, text) for text in expected_leaks for doc_id in (None, 7)]
        ),
        "leaks",
    )
    rows = find_leaks(docs_df, benchmark_df).collect()
    assert len(rows) == 2 * len(expected_leaks)
    assert all(
        [leak.item_id for leak in row.leaks] == expected_leaks[row.text] for row in rows
    )
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).collect() == docs_df.collect()
    )
    assert find_leaks(docs_df.limit(0), benchmark_df).collect() == []


def test_detects_every_excerpt_of_long_item_across_chunk_boundaries(spark):
    rng = random.Random(17)
    items = [generate_prose(rng, length) for length in (100, 200)]
    cases = [
        (
            f"{generate_prose(rng, 40)} {' '.join(words[start : start + 20])} {generate_prose(rng, 40)}",
            item_id,
        )
        for item_id, words in enumerate(map(str.split, items))
        for start in range(len(words) - 19)
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    rows = find_leaks(
        docs_df, create_small_df(spark, enumerate(items), ITEM_SCHEMA)
    ).collect()
    assert sum(
        [leak.item_id for leak in row.leaks] == [cases[row.doc_id][1]] for row in rows
    ) == len(cases)


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    def read_normalised_texts(table_name: str, id_col: str) -> dict[int, str]:
        rows = pq.read_table(f"{medium}/{table_name}.parquet").to_pylist()
        return {
            row[id_col]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    items = read_normalised_texts("benchmark", "item_id").values()
    texts = read_normalised_texts("documents", "doc_id")
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, medium).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.contaminated} == expected != set()
    )


def test_short_items_and_unsegmented_scripts_match_substring_search(spark):
    rng = random.Random(18)
    items = [
        " ".join(f"w{item_id}x{pos}" for pos in range(2 + item_id % 4))
        for item_id in range(20)
    ]
    items += ["哪一条河流是世界上最长的", "แม่น้ำโขง", "长江口"]
    texts = [
        f"{generate_prose(rng, rng.randrange(40))} {item.upper()}"
        for item in items[:20]
    ] + items[:20:3]
    texts += [
        *items[3].rsplit(" ", 1),
        "老师问：哪一条河流是世界上最长的？𠀀大家都笑了。",
        "ไปแม่น้ำโขงกัน",
        "在长江口上",
        "长在江口",
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item in text.lower()
    }
    docs_df = create_documents_df(spark, enumerate(texts), 1)
    for benchmark_items in (items, items[:20]):
        rows = find_leaks(
            docs_df, create_small_df(spark, enumerate(benchmark_items), ITEM_SCHEMA)
        ).collect()
        actual = {
            (row.doc_id, leak.item_id): leak.overlap
            for row in rows
            for leak in row.leaks
        }
        assert actual == {
            pair: 1.0 for pair in expected if pair[1] < len(benchmark_items)
        }


def test_overlap_is_computed_over_full_item_regardless_of_index_block_count(spark):
    rng = random.Random(19)
    items = [generate_prose(rng, 400).split() for _ in range(8)]
    excerpts = [
        item[40 * i : 40 * i + length]
        for i, (item, length) in enumerate(zip(items, [400, 64, 200, 30] * 2))
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            " ".join(["x"] * 300 + excerpt + ["y"] * 300) for excerpt in excerpts
        ),
    )
    benchmark_df = create_small_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    single_block_rows, multi_block_rows = (
        sorted(
            find_leaks(
                docs_df, benchmark_df, DecontaminationConfig(index_bytes=n_bytes)
            ).collect()
        )
        for n_bytes in (10**6, 8000)
    )
    for row, multi_block_row, item, excerpt in zip(
        single_block_rows, multi_block_rows, items, excerpts, strict=True
    ):
        [leak] = row.leaks
        assert (leak.item_id, leak.overlap) == (
            row.doc_id,
            common_subsequence_length(item, excerpt) / 400,
        )
        assert [tuple(leak)] == [
            pytest.approx(tuple(other), abs=1e-4) for other in multi_block_row.leaks
        ]


def test_basis_is_fitted_on_all_documents_of_large_corpus(spark):
    words = [f"q{i}" for i in range(30)]
    docs_df = create_documents_df(
        spark, enumerate([*words, *(f"filler{i} " * 10_000 for i in range(100))])
    )
    [index] = build_benchmark_indexes(
        docs_df,
        create_small_df(spark, [(1, " ".join(words))], ITEM_SCHEMA),
        DecontaminationConfig(),
    )
    # The item spans only one dimension. Full rank requires the documents that each contain just one of its words.
    assert index.basis @ index.basis.T == pytest.approx(np.eye(len(words)), abs=1e-4)
