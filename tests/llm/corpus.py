"""Helpers for small test corpora. All texts, names and addresses in these tests are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "bucket",
    "group",
    "start",
    "row",
    "kept",
    "score",
    "spans",
    "a.b",
)

_SYLLABLES = ["ka", "lo", "mi", "ter", "un", "sé", "ßa", "ri", "do", "ven", "ño", "pa"]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random edits, each replacing zero to two words with one new word."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [generate_text(rng, 1)]
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence[str | None], num_sources: int = 3
) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", f"s{doc_id % num_sources}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and long texts, duplicate rows and IDs, and extra columns.

    Non-null IDs run from 1 to 7. Documents 5 and 6 have the same text, and 4 has 60,000 words.
    """
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 80)
    rows = [
        (None, generate_text(rng, 60), "en", "s0", 1),
        (1, None, None, None, None),
        (2, "", "en", "s0", 0),
        (3, " \t\n\r\x0b\x0c", "en", "s1", 6),
        (4, "\n".join(generate_text(rng, 100) for _ in range(600)), "en", "s1", 1),
        (5, duplicate_text, "en", None, 1),
        (5, duplicate_text, "en", None, 1),
        (6, duplicate_text, "en", "s0", 1),
        (7, "a first text", "en", "s0", 1),
        (7, "the second text of this id", "en", "s0", 1),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
