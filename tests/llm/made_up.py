"""Synthetic text generators and DataFrame helpers for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.runtime import create_local_df

SYLLABLES = {
    "north": "ka ro mi tu sen lo vi an".split(),
    "south": "ché bú zé ña pól dü ßi og".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00\x1c\x85\xa0  ",
    "😀 日本語のテキスト",
    "y" * 70_000,
]


def words(seed: int, num_words: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    return " ".join(words(seed, num_words, language))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split()
    for edit in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.choice([0, 1, 1])] = [f"edit{seed}x{edit}"] * rng.choice(
            [0, 1, 1]
        )
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with intermediate and output columns, each set to its own name."""
    names = (*names, "_0", "doc", "check", "row", "salt", "node", "a.b")
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
