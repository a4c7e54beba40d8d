"""Settings of jobs over text corpora: where tokenizers lie, and small tables of parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def small_table(spark: SparkSession, names: list[str], rows: list[tuple]) -> DataFrame:
    """A table of given rows (one at least), written as literals of the query itself."""
    return spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row, strict=True)]) for row in rows])))
