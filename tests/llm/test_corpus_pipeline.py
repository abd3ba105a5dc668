"""End-to-end pipeline tests on a corpus with one injected case per stage. The texts and the credential are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm import decontamination, queries
from patronage.runtime import create_small_df
from tests.llm.corpora import (
    generate_abusive_text,
    generate_prose,
    with_conflicting_columns,
)


def write_tables(
    spark,
    data_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> list[str]:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in docs]
    docs_df = create_small_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs_df = with_conflicting_columns(
        docs_df, "score toxic leaks secrets component_id"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_small_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return docs_df.columns


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(17)
    clean_docs = [(doc_id, generate_prose(rng, 100)) for doc_id in range(150)]
    clean_docs += [
        (None, generate_prose(rng, 30)),
        (0, generate_prose(rng, 30_000)),
        (150, None),
        (151, ""),
    ]
    toxic_docs = [(1000 + i, generate_abusive_text(rng, 100)) for i in range(60)]
    benchmark_item = generate_prose(rng, 30)
    duplicates = [
        clean_docs[1],
        (2000, clean_docs[2][1].replace("a", "A")),
        (2001, clean_docs[3][1] + " and more"),
    ]
    contaminated_doc = (3000, f"{generate_prose(rng, 50)} {benchmark_item}")
    secret_doc = (4000, 'the token = "0123456789abcdef0123" is made up')
    labels = [
        (doc_id, int(doc_id >= 1000))
        for doc_id, _ in clean_docs[:120] + toxic_docs[:50]
    ]
    input_columns = write_tables(
        spark,
        tmp_path,
        [*clean_docs, *toxic_docs, *duplicates, contaminated_doc, secret_doc],
        labels,
        [(1, benchmark_item)],
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = result_df.collect()
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE))
    )
    assert result_df.columns == [*input_columns, "token_ids", "n_tokens"]
    assert Counter(row[:2] for row in rows) == Counter(
        [*clean_docs, (4000, 'the token = "[SECRET]" is made up')]
    )
    for row in rows:
        assert row.token_ids == tokenizer.encode(
            row.text or ""
        ).ids and row.n_chars == len(row.text or "")


def test_decontamination_fits_latent_basis_on_all_documents(
    spark, tmp_path, monkeypatch
):
    words = [f"q{i}" for i in range(30)]
    captured_bases = []
    fit_basis = decontamination._latent_basis
    monkeypatch.setattr(
        decontamination,
        "_latent_basis",
        lambda *args: captured_bases.append(fit_basis(*args)) or captured_bases[-1],
    )
    texts = [" ".join(words), *words, *(f"filler{i} " * 10_000 for i in range(100))]
    write_tables(spark, tmp_path, list(enumerate(texts)), [], [(1, texts[0])])
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(
        spark, docs_df, str(tmp_path)
    )
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(1, len(texts)))
    assert captured_bases[0].shape == (len(words), len(words))


def test_encode_overwrites_existing_output_columns(spark):
    docs_df = with_conflicting_columns(
        create_small_df(spark, [(1, "one")], "doc_id bigint, text string"),
        "token_ids n_tokens",
    )
    encoded_df = corpus_pipeline.encode(spark, docs_df, "")
    assert (
        encoded_df.columns == docs_df.columns
        and encoded_df.first().n_tokens == len(encoded_df.first().token_ids) == 1
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
