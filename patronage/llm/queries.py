"""Predefined queries over the text operators. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    bpe,
    collocations,
    decontamination,
    jaccard,
    mixing,
    range_join,
    secret_scan,
    token_store,
    toxicity,
    urls,
)
from patronage.runtime import new_scratch_path
from patronage.sources.tables import ParquetFolder

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)

# DuckDB SQL for the per-source targets of ``source_mix``. The allocation per unit of weight (``level``) is the maximum,
# over all k, of the level reached by exhausting the k sources with the lowest size-to-weight ratio.
SOURCE_TARGETS_SQL = r"""
WITH sources AS (
    SELECT source,
           sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM documents
    GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER scarcer - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER scarcer - weight)) AS level
    FROM sources
    WINDOW scarcer AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT source, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sources
"""

# DuckDB SQL equivalent of ``phrase_collocations``.
PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
), tails AS (
    SELECT lang, unnest([words[first:first + 4] FOR first IN range(1, len(words) + 1)]) AS words FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([array_to_string(words[:size], ' ') FOR size IN range(1, len(words) + 1)]) AS phrase
        FROM tails
    )
    GROUP BY lang, phrase
    HAVING f >= 100
), covers AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(f) AS longer
    FROM counts, range(1, 5) firsts(first), range(2, 6) lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM counts LEFT JOIN covers USING (lang, phrase), range(1, 5) places(k)
    WHERE k < len(words) AND coalesce(longer, 0) < f
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN counts heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )
    return bpe.encode_and_decode(
        ParquetFolder(spark, data_dir).read("documents"), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    docs = ParquetFolder(spark, data_dir).read("documents")
    return jaccard.jaccard_join(
        docs, jaccard.SimilarityConfig(4, 0.85), count_links=False
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.9 and flag the rows to keep."""
    return range_join.find_near_duplicate_vectors(
        ParquetFolder(spark, data_dir).read("embeddings"), 0.9
    )


def token_store_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a scratch token store and read back each one's offset, token count and checksum."""
    docs = ParquetFolder(spark, data_dir).read("documents")
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        docs,
        store_path,
        resolve_tokenizer_path(WORD_VOCABULARY_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored_df = token_store.read_token_store(spark, store_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts per kind and a digest of the regex matches.

    A span covers the whole match, so the span of an assignment starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        rank = F.array_position(F.lit(list(secret_scan.SECRET_KINDS)), span["kind"])
        entry = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"].alias("start"), rank.alias("rank"), entry.alias("entry")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["entry"], ","
        )

    docs = ParquetFolder(spark, data_dir).read("documents")
    model = secret_scan.learn_formats(secret_scan.extract_credentials(docs), docs)
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(secret_scan.INFERRED_KIND))
        .cast("bigint")
        .alias("n_inferred"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap with any one item."""
    tables = ParquetFolder(spark, data_dir)
    return decontamination.find_leaks(
        tables.read("documents"), tables.read("benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.array_join("leaks.item_id", ",").alias("items"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label from a model trained without the held-out labels."""
    tables = ParquetFolder(spark, data_dir)
    docs = tables.read("documents")
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, tables.read("labels").filter(~is_held_out()))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labeled_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to a model trained on ``(url, verdict)`` rows.

    Without ``labeled_df``, the model is trained on the pages that match a rule, so it can only learn the rules.
    """
    pages = ParquetFolder(spark, data_dir).read("pages")
    model = urls.fit_url_model(
        urls.apply_rules(pages, URL_RULES) if labeled_df is None else labeled_df
    )
    return urls.classify_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with cyclic source weights 1, 2, 3."""
    config = mixing.MixConfig(mixing.cyclic_weights(1, 2, 3))
    return mixing.plan_mix(
        ParquetFolder(spark, data_dir).read("documents"), config
    ).drop("text_hash")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the total word
    count for the language.
    """
    top_phrases = collocations.mine_collocations(
        ParquetFolder(spark, data_dir).read("documents")
    )
    return top_phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )
