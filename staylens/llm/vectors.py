"""Embeddings as whole numbers, so that their products and distances are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: Column, scale: int, largest: int) -> Column:
    """Whether a vector is there, and all its components are numbers of at most ``largest`` once scaled."""
    bad = F.exists(embedding, lambda x: x.isNull() | ~(F.abs(x.cast("double") * scale) <= largest))
    return embedding.isNotNull() & ~bad


def whole(embedding: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("int"))
