"""Labelled documents: which ones a model may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from (by a checksum of the id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` labelled texts outside the held-out fold, as (doc_id, text, label, turn).

    They are the first in the order of a hash of their id, ``turn``: the same for
    every run, and spread over sources. Rows without a label or id are left out. Of
    repeated ids in ``labels`` the lowest label counts, of those in ``documents`` the first text by code points.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.groupBy("doc_id").agg(F.min(label).cast("double").alias("label")).withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(size)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``size`` rows at most
    return texts.groupBy("doc_id", "label", "turn").agg(F.min("text").alias("text")).select("doc_id", "text", "label", "turn")
