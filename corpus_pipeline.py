"""Filter toxic, near-duplicate and benchmark-contaminated documents, redact secrets, and tokenize the text.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other input tables. All
stages except the last preserve the input columns. Null or empty texts pass every filter and produce no tokens. Rows
with null or duplicate IDs are evaluated on their own text, duplicate rows are reduced to one, and empty input produces
empty output. Texts are never truncated. Extra columns pass through, but ``token_ids`` and ``n_tokens`` are overwritten.

    python corpus_pipeline.py /data/tables /data/tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.bpe import BytePairCodec, encode_texts
from patronage.llm.decontamination import drop_contaminated
from patronage.llm.frames import unique_column_name
from patronage.llm.jaccard import SimilarityConfig, drop_near_duplicates
from patronage.llm.queries import (
    BYTE_VOCABULARY_FILE,
    is_held_out,
    resolve_tokenizer_path,
)
from patronage.llm.secret_scan import learn_formats, extract_credentials, redact_secrets
from patronage.llm.toxicity import drop_toxic, fit_toxicity
from patronage.runtime import scratch_scope, start_session
from patronage.sources.tables import ParquetFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``, excluding the held-out labels."""
    train_labels = ParquetFolder(spark, sf_dir).read("labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for rows whose text changed."""
    original_col = unique_column_name(docs)
    redacted = redact_secrets(
        docs.withColumn(original_col, F.col("text")),
        learn_formats(extract_credentials(docs), docs),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.col("text") != F.col(original_col)
        redacted = redacted.withColumn(
            "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
        )
    return redacted.drop(original_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with byte-level BPE, adding ``token_ids`` and the token count ``n_tokens``."""
    encoded = encode_texts(
        docs, BytePairCodec.from_file(resolve_tokenizer_path(BYTE_VOCABULARY_FILE))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
