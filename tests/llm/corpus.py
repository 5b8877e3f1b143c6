"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """score toxicity language fingerprint component_id segment slot term count shard start
    length offset secrets draw size node root content payload rendered vector a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "!!! ... 42",
    "one",
    "Two WORDS",
    "NUL\x00inside \x1f and\u00a0odd\u2003spaces \u0085 here",
    "ÉCOLE école İstanbul straße 東京 😀 e\u0301",
]


def generate_vocabulary(
    rng: Random, size: int, consonants: str = "bdfgklmnprst"
) -> list[str]:
    def generate_word() -> str:
        syllables = range(rng.randint(1, 4))
        return "".join(rng.choice(consonants) + rng.choice("aeiou") for _ in syllables)

    return [generate_word() for _ in range(size)]


def generate_text(rng: Random, vocabulary: list[str], num_words: int) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate the texts and edge cases, then append an exact and a null-ID copy of row 0."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]
