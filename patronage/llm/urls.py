"""Classify URLs as allowed or blocked using rules, falling back to a logistic regression on character n-grams.

Parsing, rule matching, hashing and scoring are built-in Spark expressions, with no shuffle and no Python on the
executors. MLlib is only used for training, on a bounded sample.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.runtime import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
N_BUCKETS = 1 << 14
MAX_EXAMPLES = 20_000


class UrlRule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log-odds of blocking: an intercept plus a weight per n-gram hash bucket present in the URL."""

    intercept: float
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # Matches the bucket that HashingTF assigns to a long value.
        buckets = F.transform(
            _ngram_hashes(host, path),
            lambda ngram: F.pmod(F.hash(ngram), len(self.weights)),
        )
        margin = F.aggregate(
            F.array_distinct(buckets),
            F.lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + F.exp(-margin))


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path`` columns. Both are empty if ``url`` is null or has no ``://``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. The path ends at ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` (its host and path) and that rule's ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Block rules take precedence over allow rules of equal length.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return split_urls(pages).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the host and path in separate namespaces, with start and end markers."""

    def hash_ngrams(namespace: str, text: Column, size: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(namespace), ngram))

    return F.concat(
        *(
            hash_ngrams(*part, size)
            for part in (("host", host), ("path", path))
            for size in NGRAM_SIZES
        )
    )


def fit_url_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, l2_penalty: float = 0.01
) -> UrlModel:
    """Fit the model on a hash-based sample of at most ``max_examples`` distinct ``(url, verdict)`` rows.

    Rows with a verdict other than allow or block are ignored. If only one class is present, the model always predicts
    it; if neither is, the model allows every URL.
    """
    valid_df = split_urls(labelled.select("url", "verdict")).filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    distinct_df = valid_df.select(
        "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label")
    ).distinct()
    sample_df = distinct_df.orderBy(F.xxhash64("host", "path", "label")).limit(
        max_examples
    )
    examples = materialize(sample_df).select(
        "label", _ngram_hashes(F.col("host"), F.col("path")).alias("ngrams")
    )
    n_blocked, n_allowed = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (n_blocked and n_allowed):
        return UrlModel(math.log((n_blocked + 0.5) / (n_allowed + 1)), [0.0])
    hashing_tf = HashingTF(
        numFeatures=N_BUCKETS, binary=True, inputCol="ngrams", outputCol="features"
    )
    lr_model = LogisticRegression(
        regParam=l2_penalty, standardization=False, maxIter=40
    ).fit(hashing_tf.transform(examples))
    return UrlModel(
        lr_model.intercept, lr_model.coefficients.toArray().round(6).tolist()
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add the :func:`apply_rules` columns and ``block_score``. If no rule matches, a score of 0.5 or more blocks the URL.

    A null or malformed URL has an empty host and path, matches no rule and is scored by the model like any other. Each
    row, including duplicates, is classified independently on its untruncated URL. Empty input produces empty output.
    """
    scored = apply_rules(pages, rules).withColumn(
        "block_score", model.block_probability(F.col("host"), F.col("path"))
    )
    model_verdict = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
