"""Collocation mining: find phrases that occur far more often than the frequencies of their parts would predict.

The corpus is parsed into a chunk dictionary (:mod:`patronage.llm.prefix_free`), which deduplicates copies and
boilerplate, and phrases are counted over that dictionary (:mod:`patronage.llm.phrase_counts`). Scoring needs only
those counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.phrase_counts import count_frequent_phrases
from patronage.llm.prefix_free import build_chunk_dictionary
from patronage.llm.sieves import MAX_BLOOM_FILTER_BITS
from patronage.operators.ordering import with_group_row_number
from patronage.runtime import materialize, scratch_scope


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for reporting phrases, plus two settings that affect only performance.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped if a longer
    candidate containing it has at least ``covered_pct`` percent of its count. The ``top`` phrases are kept per
    language, or all of them if ``top`` is None.

    ``chunk_words`` is the approximate chunk length, and ``max_sieve_bits`` is the maximum size of a Bloom filter.
    """

    max_words: int = 5
    min_count: int = 100
    covered_pct: int = 100
    top: int | None = 2000
    chunk_words: int = 48
    max_sieve_bits: int = MAX_BLOOM_FILTER_BITS

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.chunk_words) < 1:
            raise ValueError(
                "Phrases need two words at least, and counts and chunks must be positive"
            )
        if self.max_sieve_bits < 64 or self.max_sieve_bits.bit_count() != 1:
            raise ValueError("The size of a sieve must be a power of two, from 64 on")


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per ``lang`` from rows of ``(lang, text)``, with ``rank``, ``phrase`` and ``score``.

    Texts are split into segments at ``.,;:!?`` and line breaks, then tokenized on spaces and tabs, with A-Z
    lowercased. ``count`` is the number of occurrences within segments, including overlapping ones, and ``n_words`` is
    the language's total word count. Splitting a phrase into parts with ``left_count`` and ``right_count`` scores
    ``1000 * count * n_words / (left_count * right_count)``, rounded down in exact arithmetic. The lowest-scoring split
    is used, or the first of them on a tie. Phrases are ranked by score, then count, then byte order.

    A null language becomes ``und``. Null and empty texts contribute nothing, long texts are not truncated, and
    duplicate rows are each counted. IDs and other columns are ignored, and empty input gives an empty result.
    """
    with scratch_scope(docs.sparkSession) as keep:
        dictionary_df = materialize(
            build_chunk_dictionary(docs, config.max_words - 1, config.chunk_words)
        )
        totals_df = keep(
            dictionary_df.groupBy("lang").agg(
                F.sum(F.col("n_owned") * F.col("frequency")).alias("n_words")
            )
        )
        counts_df = keep(
            count_frequent_phrases(
                dictionary_df, config.max_words, config.min_count, config.max_sieve_bits
            )
        )
    scored_df = materialize(
        score_weakest_splits(
            _drop_subsumed_phrases(counts_df, config.covered_pct), counts_df, totals_df
        )
    )
    ranked_df = with_group_row_number(
        scored_df, "lang", [F.desc("score"), F.desc("count"), "phrase"], "rank"
    )
    top_df = (
        ranked_df
        if config.top is None
        else ranked_df.filter(F.col("rank") <= config.top)
    )
    return top_df.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )


def _drop_subsumed_phrases(counts_df: DataFrame, covered_pct: int) -> DataFrame:
    """Return the candidates that are not subsumed by a longer one.

    Extending a phrase never increases its count, so checking one-word extensions is sufficient.
    """
    candidates_df = counts_df.filter(F.col("phrase").contains(" "))
    words = F.split("phrase", " ")
    subphrases = F.array(
        *(
            F.array_join(F.slice(words, start, F.size(words) - 1), " ")
            for start in (1, 2)
        )
    )
    extensions_df = candidates_df.filter(F.size(words) > 2).select(
        "lang", F.explode(subphrases).alias("phrase"), "count"
    )
    max_counts_df = extensions_df.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    is_subsumed = F.coalesce(
        100 * F.col("longer") >= covered_pct * F.col("count"), F.lit(False)
    )
    return (
        candidates_df.join(max_counts_df, ["lang", "phrase"], "left")
        .filter(~is_subsumed)
        .drop("longer")
    )


def score_weakest_splits(
    candidates_df: DataFrame, counts_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Return each candidate with the counts and score of its lowest-scoring split.

    ``counts_df`` and ``totals_df`` should be materialized, so that Spark can split skewed join partitions when one word
    appears in very many phrases.
    """
    words = F.split("phrase", " ")
    split_pos = F.col("cut")
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    for side, part in {
        "left": F.slice(words, 1, split_pos),
        "right": F.slice(words, split_pos + 1, F.size(words)),
    }.items():
        part_counts_df = counts_df.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count")
        )
        splits_df = splits_df.withColumn(side, F.array_join(part, " ")).join(
            part_counts_df, ["lang", side]
        )
    score = F.expr(
        "1000 * cast(count AS decimal(19)) * n_words div (cast(left_count AS decimal(19)) * right_count)"
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count", "n_words")
    ).alias("lowest")
    scored_df = (
        splits_df.join(totals_df, "lang")
        .groupBy("lang", "phrase", "count")
        .agg(weakest_split)
    )
    return scored_df.select("lang", "phrase", "count", "lowest.*").drop("cut")
