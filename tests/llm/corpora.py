"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "Size",
    "block",
    "row_key",
    "range",
    "score",
    "n_words",
    "kept",
    "weight",
    "epoch",
    "a.b",
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words, some longer than eight bytes and some accented."""
    rng = random.Random(str(seed))
    syllables = ["ba", "ren", "ti", "olo", "mé", "stra", "u", "ken", "dor", "is"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = split(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty, blank and very long texts, a duplicate row, and conflicting column names."""
    rows = [
        (1, make_random_text("first", 80), "en", "web", 1),
        (1, make_random_text("first", 80), "en", "web", 1),
        (2, None, None, None, None),
        (3, "", "en", "web", 0),
        (4, " \t\r\n\v\f ", "en", "books", 7),
        (5, make_random_text("long", 60_000), "en", "books", None),
        (6, "w" * 50_000, None, "web", 50_000),
        (7, make_random_text("first", 80), "fr", None, 1),
        (None, make_random_text("first", 80), "en", "web", 1),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
    return docs.selectExpr(
        "*",
        "TIMESTAMP '2024-05-01 12:00:00' AS fetched_at",
        "map('k', array(1.5)) AS extras",
    )


def assert_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that the conflicting columns keep their original values, except for ``overwritten_columns``."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten_columns
    ]
    assert df.select(
        *(f"`{name}`" for name in preserved_columns)
    ).distinct().collect() == [tuple(preserved_columns)]
