"""Small corpora. All of their texts are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ko"],
    "bb": ["sch", "ert", "ung", "ß", "ü", "st"],
    "cc": ["да", "ни", "ро", "ж", "ве", "ль"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key content hash details kept keep_id size position positions target fingerprint leader score label "
    "lang_pred probabilities draw version block order start length ids value spans notices _salt _slice "
    "serial run end outside form root depth digest words place key node vector copies tile cell"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", texts)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicates, and one id with two texts."""
    rng = random.Random(1)
    shared_text = generate_text(rng, 40)
    other_text = generate_text(rng, 30, "bb")
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r", "aa", None),
        (4, shared_text, "aa", "web"),
        (4, shared_text, "aa", "web"),
        (4, other_text, "bb", "Books"),
        (None, shared_text, None, None),
        (None, None, None, None),
        (-5, generate_text(rng, 25, "cc"), "cc", "é"),
        (6, shared_text.replace(" ", "\n  "), "aa", "Books"),
        (7, "12 + 34 = 46", "bb", "web"),
        (8, "x" * 70_000, "aa", "web"),
        (9, f"a b \x00 😀 {other_text}", "bb", None),
        (2**40, f"{generate_text(rng, 30_000)} {shared_text}", "aa", "web"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, [])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.builders.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
