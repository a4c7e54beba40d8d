"""Quality of whole texts: logistic regression over hashed word n-grams.

The weights are learned in one pass per epoch by follow-the-regularised-leader
updates, which keep a rate of their own for each weight and leave useless ones at
zero. A text's score is the sparse dot product of its n-gram shares with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.labelled import held_out, training_sample
from staylens.llm.ragged import BYTE_VALUES, U64, Block, SliceHasher, blocks, mix
from staylens.sources.tables import read_table

BITS = 18
SCALE = 16.0  # a text's n-gram shares sum to this
SAMPLE = 6000  # labelled texts to learn from, at most
EPOCHS = 2

# Bytes by the look of what they write: capitals, digits, other letters; signs stand for themselves.
LOOKS = np.arange(256, dtype=np.uint8)
LOOKS[128:] = ord("a")
LOOKS[ord("a") : ord("z") + 1] = ord("a")
LOOKS[ord("A") : ord("Z") + 1] = ord("A")
LOOKS[ord("0") : ord("9") + 1] = ord("0")


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a block and the text each is in.

    For one and two words: the words themselves, and their looks (``Aa.``), which
    also hold for words never seen. A word that follows itself is one n-gram more.
    """
    starts, ends = block.words()
    rows = block.row_of(starts)
    word = SliceHasher(BYTE_VALUES[block.data])(starts, ends)
    look = LOOKS[block.data]
    fresh = np.append(True, look[1:] != look[:-1])[: len(look)]
    fresh[starts] = True
    place = np.append(0, np.cumsum(fresh))
    shape = SliceHasher(BYTE_VALUES[look[fresh]])(place[starts], place[ends]) + U64(1)
    near = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = [mix(h[near] * U64(3) + h[near + 1]) for h in (word, shape)]
    again = near[word[near] == word[near + 1]]
    found = np.concatenate([word, shape, *pairs, np.full(len(again), 0x5851F42D4C957F2D, dtype=U64)])
    return (found >> U64(64 - BITS)).astype(np.int64), np.concatenate([rows, rows, rows[near], rows[near], rows[again]])


class Learner:
    """Follow-the-regularised-leader updates for logistic loss; weight ``2**BITS`` is the bias."""

    def __init__(self, rate: float = 0.3, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2))

    def learn(self, at: np.ndarray, shares: np.ndarray, label: float) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ shares, -30, 30))) - label) * shares
        more = np.sqrt(self.n[at] + slope * slope) - np.sqrt(self.n[at])
        self.z[at] += slope - more / self.rate * w
        self.n[at] += slope * slope


def train(sample: DataFrame, epochs: int = EPOCHS) -> np.ndarray:
    """Learn weights from (text, label, turn) in the order of ``turn``.

    One task reads the sample as a stream, so it needs memory for one batch and the
    weights. Without rows all weights are zero, and so every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for block in blocks(batch.column(0), 1 << 17):
                found, rows = ngrams(block)
                order = np.argsort(rows, kind="stable")
                found, edges = found[order], np.searchsorted(rows[order], np.arange(block.size + 1))
                for row in range(block.size):
                    at, counts = np.unique(found[edges[row] : edges[row + 1]], return_counts=True)
                    shares = counts * (SCALE / max(1, counts.sum()))
                    learner.learn(np.append(at, 1 << BITS), np.append(shares, 1.0), labels[block.first_row + row])
        yield pa.RecordBatch.from_arrays([pa.array([learner.weights().astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    turns = sample.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    rows = turns.repartition(1).sortWithinPartitions("epoch", "turn", "label", "text").select("text", "label").mapInArrow(run, "weights binary").collect()
    return np.frombuffer(rows[0][0], dtype=np.float32) if rows else np.zeros((1 << BITS) + 1, dtype=np.float32)


def quality_scores(documents: DataFrame, weights: np.ndarray, threshold: float = 0.3, returned: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on) to documents.

    A null or empty text gets the score of the bias alone. Columns already called
    score or predicted are replaced; ``returned`` names the columns to keep (default: all).
    """
    returned = [c for c in returned or documents.columns if c not in ("score", "predicted")]
    held = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = held.value
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for block in blocks(batch.column(0), 1 << 17):
                found, rows = ngrams(block)
                total = np.bincount(rows, weights=w[found], minlength=block.size)
                sums[block.first_row : block.first_row + block.size] = total * SCALE / np.maximum(1, np.bincount(rows, minlength=block.size))
            score = 1 / (1 + np.exp(-np.clip(sums + w[-1], -30, 30)))
            columns = [batch.column(0) if c == "text" else batch.column(1 + others.index(c)) for c in returned]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=[*returned, "score", "predicted"])

    others = [c for c in returned if c != "text"]
    return documents.select("text", *others).mapInArrow(run, documents.select(*returned).schema.add("score", "double").add("predicted", "integer"))


def learned_weights(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from the labelled documents outside the held-out fold."""
    return train(training_sample(documents, labels, "quality", SAMPLE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 and above counts as good."""
    documents = read_table(spark, data_dir, "documents")
    weights = learned_weights(documents, read_table(spark, data_dir, "labels"))
    scored = quality_scores(documents, weights, returned=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
