"""Small document tables that the tests build: odd rows, and texts of invented words."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, node string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeginorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def odd_documents(spark):
    """Null and empty texts, repeated rows, nulls in every column, a very long text and columns whose names clash."""
    long_text = " ".join(words(1, 30_000))
    rows = [
        (1, "One small text, with a few words.\nAnd a line.\nAnd a line.", "en", "a", 9, "x", "y"),
        (2, None, "en", "a", None, None, None),
        (3, "", None, None, 0, "x", "y"),
        (4, " \n\t ", "de", "b", 4, "x", "y"),
        (5, long_text, "en", "a", len(long_text), "x", "y"),
        (6, long_text, "fr", "b", len(long_text), "x", "y"),
        (7, "日本語 ünï 😀 ", "en", None, 12, "x", "y"),
        (7, "日本語 ünï 😀 ", "en", None, 12, "x", "y"),
        (None, "no id here", "en", "a", 10, "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
