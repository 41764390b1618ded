"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelspark.operators.frames import create_local_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "start length part rank sequence_id offset kept score node member row line lines text_hash label a.b"

_SYLLABLES = "ka lo mi ne su ta re vo pi da ben cor gul hé ñu wyn".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words. Texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Null, empty, blank and very long texts, a duplicate row, two IDs with the same text, and a null ID.
EDGE_CASE_ROWS = [
    (-7, None),
    (9001, ""),
    (9002, " \t\n\n"),
    (2**40, generate_text(9003, 120_000)),
    (9004, generate_text(9004, 30)),
    (9004, generate_text(9004, 30)),
    (9005, generate_text(9004, 30)),
    (None, generate_text(9006, 30)),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding extra columns with conflicting names, null for odd IDs."""
    extra_col = when(col("doc_id") % 2 == 0, "extra")
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select(
        "*", *(extra_col.alias(name) for name in CONFLICTING_COLUMN_NAMES.split())
    )


def normalize_rows(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as every operator does."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
