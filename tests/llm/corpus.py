"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": "sk ei jo rd vi ng bj ur ho lm".split(),
    "south": "la me zi to ca ña pé su do ri".split(),
    "east": "ко ва ни ше ду ры мо зя ле ту".split(),
}


def generate_text(seed: object, n_words: int, lang: str = "south") -> str:
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def replace_random_words(text: str, seed: object, edits: int = 1) -> str:
    """Return `text` after `edits` random word replacements."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Rows may omit trailing columns."""
    return table(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    duplicate_row = (9005, generate_text("twice", 90), "south", "web")
    return [
        (9001, None, "south", "web"),
        (9002, "", None, None),
        (9003, " \t\n", "south", "books"),
        (9004, generate_text("long", 150_000), "south", None),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 80), None, "web"),
        (None, generate_text("no id", 70), "south", "books"),
        (None, generate_text("no id either", 70), "south", "books"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's temporary ones, each set to its own name."""
    common_names = (
        "key",
        "value",
        "count",
        "size",
        "rank",
        "bucket",
        "document",
        "odd.name",
    )
    return df.select(
        "*", *(lit(name).alias(name) for name in (*common_names, *extra_names))
    )


def assert_passed_through(
    result: DataFrame, input_df: DataFrame, added_columns: Iterable[str] = ()
) -> None:
    """Assert that `result` has the input and added columns, with conflicting columns unchanged."""
    assert result.columns == [*input_df.columns, *added_columns]
    for row in (
        result.select(*(f"`{name}`" for name in input_df.columns[4:]))
        .distinct()
        .collect()
    ):
        assert list(row) == input_df.columns[4:]
