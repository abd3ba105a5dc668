"""Test secret scanning against reference regular expressions and held-out examples. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest

from patronage.llm import queries
from patronage.llm.automata import infer_automaton
from patronage.llm.secret_scan import (
    find_secrets,
    learn_formats,
    extract_credentials,
    redact_secrets,
)
from patronage.runtime import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

RNG = random.Random(9)
SECRET_GENERATORS = {
    "prefixed": lambda: "tok_"
    + random_string(string.ascii_letters + string.digits, 36),
    "capitals": lambda: random_string("0123456789ABCDEF", 32),
    "grouped": lambda: f"bot-{random_string(string.digits, 11)}-{random_string(string.ascii_uppercase, 20)}",
}


def random_string(alphabet: str, length: int) -> str:
    return "".join(RNG.choices(alphabet, k=length))


def find_pattern_spans(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (kind, generate())
        for kind, generate in SECRET_GENERATORS.items()
        for _ in range(150)
    ]
    credentials_df = create_small_df(
        spark,
        [*examples, (None, "x" * 20), ("capitals", None)],
        "kind string, value string",
    )
    background_rows = [
        (n, " ".join(generate_prose(RNG, 3).replace(" ", "") for _ in range(50)))
        for n in range(40)
    ]
    return learn_formats(credentials_df, create_documents_df(spark, background_rows))


def test_state_merging_keeps_literal_prefix_and_generalizes_random_body():
    automaton = infer_automaton(
        SECRET_GENERATORS["prefixed"]().encode() for _ in range(200)
    )
    assert 5 <= len(automaton.targets) <= 8
    held_out = SECRET_GENERATORS["prefixed"]()
    data = np.frombuffer((held_out + "kot_" + held_out[4:]).encode(), np.uint8)
    valid_score, scrambled_score = automaton.log_likelihood(
        data, np.array([0, 40]), np.array([40, 40])
    )
    assert (
        valid_score == pytest.approx(-36 * np.log2(62), rel=0.03)
        and scrambled_score < valid_score - 15
    )


def test_detects_held_out_bare_credentials_and_ignores_long_words(spark, model):
    secrets = [
        (kind, generate())
        for kind, generate in SECRET_GENERATORS.items()
        for _ in range(30)
    ]
    non_secrets = "internationalization /usr/share/doc/some-package/read_me_first 1234-5678-9012-345"
    texts = [
        f"{generate_prose(RNG, 8).replace(' ', '')} é {value}, {non_secrets}"
        for _, value in secrets
    ]
    for row in find_secrets(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        detected = [
            (span.format, row.text[span.start : span.end])
            for span in row.secrets
            if span.kind == "format"
        ]
        assert detected == [secrets[row.doc_id]]


def test_edge_case_rows_match_reference_patterns_and_are_redacted(spark, model):
    hex_secret = "0123456789abcdef"
    access_key = "AKIA" + "Z9" * 7
    near_misses = f"token=short {hex_secret[1:]} {access_key[:-1]} token=secret= abcdefghijklmnop ſecret=abcdefghijklmnop"
    expected = {
        None: None,
        "": "",
        f'😀 API_KEY\': "{access_key}" é {hex_secret}': '😀 API_KEY\': "#" é #',
        near_misses: near_misses,
        f"Passwd = xy.{hex_secret}.z!": "Passwd = #!",
        "word " * 300_000 + "f" * 100_000: "word " * 300_000 + "#",
    }
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(doc_id, text) for text in expected for doc_id in (1, None)]
        ),
        "secrets",
    )
    for row in find_secrets(docs_df, model).collect():
        assert [span[:3] for span in row.secrets] == find_pattern_spans(row.text)
    redacted_df = redact_secrets(docs_df, model, "#")
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        expected[row.text] for row in docs_df.collect()
    ]


def test_formats_learned_from_corpus_detect_its_bare_secrets(spark):
    training_texts = [
        f"{generate_prose(RNG, 20)} token={SECRET_GENERATORS['prefixed']()} {SECRET_GENERATORS['capitals']().lower()}"
        for _ in range(100)
    ]
    bare_secrets = [SECRET_GENERATORS["prefixed"](), SECRET_GENERATORS["capitals"]()]
    long_words = [generate_prose(RNG, 4).replace(" ", "") for _ in range(300)]
    docs_df = create_documents_df(
        spark, enumerate([" ".join(bare_secrets), *training_texts, *long_words])
    )
    rows = find_secrets(
        docs_df, learn_formats(extract_credentials(docs_df), docs_df)
    ).collect()
    assert [
        row.text[span.start : span.end]
        for row in rows
        for span in row.secrets
        if span.format
    ] == bare_secrets


@pytest.mark.parametrize("named_length", [36, 700])
def test_long_credentials_are_learned_and_detected_regardless_of_length(
    spark, named_length
):
    # Synthetic session tokens.
    alphabet = string.ascii_letters + string.digits
    assignments = [
        f"token=sess_{random_string(alphabet, named_length)}" for _ in range(60)
    ]
    bare_tokens = " ".join(
        f"sess_{random_string(alphabet, length)}" for length in (400, 700, 1500)
    )
    long_words = [generate_prose(RNG, 4).replace(" ", "") for _ in range(300)]
    docs_df = create_documents_df(
        spark, enumerate([bare_tokens, *assignments, *long_words])
    )
    redacted_df = redact_secrets(
        docs_df, learn_formats(extract_credentials(docs_df), docs_df), "#"
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        "# # #",
        *["token=#"] * 60,
        *long_words,
    ]


def test_empty_input_yields_no_formats_or_secrets(spark):
    docs_df = create_documents_df(spark, [])
    empty_model = learn_formats(extract_credentials(docs_df), docs_df)
    assert (
        empty_model.formats == () and find_secrets(docs_df, empty_model).collect() == []
    )


def test_query_matches_reference_patterns(spark, medium):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{medium}/documents.parquet").to_pylist()
    }
    rows = queries.secret_spans(spark, medium).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id], whole=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("format")
        ] == serialized_spans


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    # Synthetic credentials. In the second text, a hexadecimal run ends inside the key name.
    expected_spans = {
        f'é😀 Token = "{"0a" * 8}" AKIA{"Z9" * 7}': "assign:3:28,hex:12:28,access:30:48",
        f"{'f' * 15}api_key:{'x' * 12}": "hex:0:16,assign:15:35",
        f"password={'x' * 11}": "",
        None: "",
    }
    create_documents_df(spark, enumerate(expected_spans)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, spans in zip(
        sorted(queries.secret_spans(spark, str(tmp_path)).collect()),
        expected_spans.values(),
        strict=True,
    ):
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("format")
            )
            == spans
        )


def test_automaton_learns_structure_after_long_prefix():
    # A synthetic key file: a long fixed header, then digits, then uppercase letters.
    header = random_string(string.ascii_lowercase[6:], 600)
    examples = [
        f"{header}-{random_string(string.digits, 2)}_{random_string('GHJKLM', 30)}".encode()
        for _ in range(200)
    ]
    valid, swapped = (
        f"{header}-{suffix}".encode()
        for suffix in ("47_" + "GHJKLM" * 5, "GH_" + "470192" * 5)
    )
    data = np.frombuffer(valid + swapped, np.uint8)
    length = len(valid)
    log_likelihoods = infer_automaton(examples).log_likelihood(
        data, np.array([0, length]), np.array([length, length])
    )
    assert log_likelihoods[0] > log_likelihoods[1] + 50


def test_bare_tokens_with_dots_and_padding_are_fully_redacted(spark):
    # Synthetic signed tokens.
    def generate_token() -> str:
        return f"v2.{random_string(string.ascii_letters, 10)}.{random_string(string.ascii_letters + string.digits, 22)}=="

    clean_texts = [
        f"see www.{generate_prose(RNG, 3).replace(' ', '.')}/a?b={generate_prose(RNG, 2).replace(' ', '=')}."
        for _ in range(200)
    ]
    texts = [
        *(f"token={generate_token()}" for _ in range(100)),
        *(f"use {generate_token()}. Thanks" for _ in range(30)),
        *clean_texts,
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    redacted_df = redact_secrets(
        docs_df, learn_formats(extract_credentials(docs_df), docs_df), "#"
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *["token=#"] * 100,
        *["use #. Thanks"] * 30,
        *clean_texts,
    ]
