"""Test URL rules on hand-computed examples, and the classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from itertools import takewhile

import pytest

from patronage.llm import queries
from patronage.llm.urls import apply_rules, fit_url_model, classify_urls
from patronage.runtime import create_small_df
from tests.llm.corpora import with_conflicting_columns, words

LABELLED_URL_SCHEMA = "url string, verdict string"


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    long_segment = "é" * 100_000
    expected = {
        "https://Example.COM/en/1?x=/y#z": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"://net/es/{long_segment}": ("net", f"/es/{long_segment}", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        create_small_df(spark, [(url,) for url in expected] * 2, "url string"),
        "host verdict rule",
    )
    empty_model = fit_url_model(create_small_df(spark, [], LABELLED_URL_SCHEMA))
    classified_df = classify_urls(pages_df, queries.URL_RULES, empty_model)
    assert [
        (row.host, row.path, row.rule, row.verdict) for row in classified_df.collect()
    ] == [*expected.values()] * 2
    assert classify_urls(pages_df.limit(0), [], empty_model).collect() == []


def test_model_classifies_held_out_urls_without_python_udf_or_shuffle(spark):
    rng, rows = random.Random(16), []
    for i in range(1000):
        host = "".join(words(rng, 2))
        path = "/".join(words(rng, 3))
        blocked_urls = [
            f"http://{host}casino.test/{path}",
            f"http://{host}.test/{path}/pills",
        ]
        urls = [
            *blocked_urls,
            f"http://{host}.test/{path}",
            f"http://{host}.test/casino/{path}",
        ]
        rows.append((urls[i % 4], "block" if i % 4 < 2 else "allow"))
    model = fit_url_model(
        create_small_df(
            spark, [*rows[:800], (None, "block"), ("x", None)], LABELLED_URL_SCHEMA
        ),
        max_examples=600,
    )
    classified_df = classify_urls(
        create_small_df(spark, rows[800:], "url string, truth string").coalesce(1),
        [],
        model,
    )
    assert sum(row.verdict == row.truth for row in classified_df.collect()) >= 196
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("verdict", ["allow", "block"])
def test_model_trained_on_single_class_predicts_that_class(spark, verdict):
    labelled_df = create_small_df(
        spark, [("http://a.test/", verdict)], LABELLED_URL_SCHEMA
    )
    assert (
        classify_urls(labelled_df, [], fit_url_model(labelled_df)).first().verdict
        == verdict
    )


def test_query_classifies_every_page_and_model_agrees_with_rules(spark, medium):
    rows = queries.url_verdicts(spark, medium).collect()
    assert len(rows) == spark.read.parquet(f"{medium}/pages.parquet").count()
    matched_rows = [row for row in rows if row.rule]
    assert (
        sum(
            (row.block_score >= 0.5) == (row.verdict == "block") for row in matched_rows
        )
        >= 0.98 * len(matched_rows)
        > 0
    )


def test_query_trains_on_provided_labels_and_rules_take_precedence(spark, medium):
    pages_df = spark.read.parquet(f"{medium}/pages.parquet").select("page_id", "url")
    ground_truth = {
        page_id: (url, "block" if "/fr/" in url else "allow")
        for page_id, url in pages_df.collect()
    }
    labelled_df = create_small_df(
        spark,
        [example for page_id, example in ground_truth.items() if page_id % 2],
        LABELLED_URL_SCHEMA,
    )
    verdicts = {
        row.page_id: row.verdict
        for row in queries.url_verdicts(spark, medium, labelled_df).collect()
    }
    rule_verdicts = {
        row.page_id: row.verdict
        for row in apply_rules(pages_df, queries.URL_RULES).collect()
        if row.rule
    }
    held_out_ids = [
        page_id
        for page_id in ground_truth
        if page_id % 2 == 0 and page_id not in rule_verdicts
    ]
    assert rule_verdicts.items() <= verdicts.items() and {
        ground_truth[page_id][1] for page_id in held_out_ids
    } == {"allow", "block"}
    assert sum(
        verdicts[page_id] == ground_truth[page_id][1] for page_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)


def reference_split_url(url: str | None) -> tuple[str, str]:
    host_and_path = "".join(
        takewhile(lambda char: char not in "?#", (url or "").partition("://")[2])
    )
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def test_query_matches_python_reference_on_full_table(spark, medium):
    def extract_ngrams(host: str, path: str) -> set[tuple[str, str]]:
        anchored_parts = ("host", f"^{host}$"), ("path", f"^{path}$")
        return {
            (part, text[start : start + n])
            for part, text in anchored_parts
            for n in (3, 4, 5)
            for start in range(len(text) - n + 1)
        }

    pages_df = spark.read.parquet(f"{medium}/pages.parquet").select("page_id", "url")
    model = fit_url_model(apply_rules(pages_df, queries.URL_RULES))
    parsed_urls = {
        page_id: reference_split_url(url) for page_id, url in pages_df.collect()
    }
    ngrams = {
        ngram
        for parsed_url in parsed_urls.values()
        for ngram in extract_ngrams(*parsed_url)
    }
    bucket_expr = f"pmod(hash(xxhash64(part, gram)), {len(model.weights)})"
    buckets = dict(
        create_small_df(spark, ngrams, "part string, gram string")
        .selectExpr("(part, gram)", bucket_expr)
        .collect()
    )
    for row in queries.url_verdicts(spark, medium).collect():
        host, path = parsed_urls.pop(row.page_id)
        margin = model.intercept + sum(
            model.weights[bucket]
            for bucket in {buckets[ngram] for ngram in extract_ngrams(host, path)}
        )
        matching_rules = (
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        )
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        decision = (
            (rule.host + rule.path, rule.verdict)
            if rule
            else (None, "block" if margin >= 0 else "allow")
        )
        assert row[1:] == (
            host,
            path,
            *decision,
            pytest.approx(1 / (1 + math.exp(-margin))),
        )
