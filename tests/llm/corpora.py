"""Small test corpora for the text operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.runtime import create_small_df

SYLLABLES = (
    "ba de fi go hu ka le mi no pu ra se ti vo wu za an el ir os ut ñe çi".split()
)
STOP_WORDS = "the of and to in is that with".split()
INSULTS = ["idiot", "moron", "stupid", "loser"]


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words: about 30% stop words, and the rest rare synthetic words."""
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def generate_abusive_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        rng.sample(words(rng, n_words - 3) + rng.sample(INSULTS, 3), n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[], words(rng, 1), [tokens[index], *words(rng, 1)]]
        )
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal column names."""
    return df.withColumns(
        {name: F.lit("clutter") for name in [*column_names.split(), "_work0", "_WORK1"]}
    )
