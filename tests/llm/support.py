"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.frames import create_local_dataframe

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_key cell score features fingerprint digest probability kept count start spans a.b".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "One  TWO"),
    (6, "Straße É é 漢字 🙂 \x00 \x1c end\n"),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (8, generate_text(8, 50)),
    (8, generate_text(9, 50)),
    (None, generate_text(10, 40)),
    (None, generate_text(8, 50)),
    (None, None),
    (-(2**63), generate_text(11, 60_000)),
    (2**63 - 1, "x" * 200_000),
    (9, "la " * 500),
]


def corpus(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, with extra columns to expose name collisions."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
