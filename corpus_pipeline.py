"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and decides for good: texts of low
quality go, one of each group of near copies stays, secrets are blacked out, sources
are mixed to their weights, and what is left is packed into sequences of token ids.

All but the last return the columns that they got, whatever these are called, with the
documents' own values; only secrets change ``text`` and ``n_chars``. A null text counts as
empty. Nulls in ``lang`` or ``source`` are a language or source of their own. Rows without
``doc_id`` are never near copies of others; repeated rows stay once. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import mixing, packing, quality, secret_scan, settings, similarity_join
from staylens.session import intermediates, materialize
from staylens.sources.tables import read_table


def _among(docs: DataFrame, used: list[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``choose`` keeps of documents, by the columns that it uses; others can't clash with those it adds."""
    held = {c: f"held_{i}" for i, c in enumerate(docs.columns) if c not in used}
    return choose(docs.withColumnsRenamed(held)).select(*[F.col(held.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels in ``sf_dir``."""
    weights = quality.learned_weights(docs, read_table(spark, sf_dir, "labels"))
    return _among(docs, ["doc_id", "text"], lambda texts: quality.quality_scores(texts, weights).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.one_of_each(docs)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by target weights; a document comes once for each epoch that reads it."""
    return _among(docs, ["doc_id", "text", "domain", "lang", "source"], mixing.mix_to_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and place the token ids of all texts in sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, settings.tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality_classifier", keep_good),
    ("near_copies", drop_near_copies),
    ("secret_scan", black_out_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored before the next reads it.

    Only the last result stays stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    with intermediates(spark) as results:
        for name, stage in STAGES:
            with intermediates(spark) as made:
                docs = materialize(stage(spark, docs, sf_dir), name)
                results.append(made.pop())
        results.pop()
    return docs
