"""Rule statistics of whole texts, and an isolation forest that finds the odd ones out.

Two plain rules reject a text outright. The forest then splits the other rule
statistics at random: a text that a few splits set apart has a short path and is an
anomaly. How short is too short is read off labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.labelled import held_out
from staylens.llm.ragged import BYTE_VALUES, LEAD, SPACE, U64, Block, SliceHasher, blocks, mix, repeated
from staylens.session import materialize
from staylens.sources.tables import read_table

WINDOW = 8
TREES, TREE_ROWS = 100, 256  # the forest sees at most TREES * TREE_ROWS rows
BINS = 1000

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[*b"#*$%&|<>"]] = True
CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[ord("A") : ord("Z") + 1] = True
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[*b"!?.,;:-"]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_punctuation", "n_distinct_words"]


def statistics(block: Block) -> list[np.ndarray]:
    """The COUNTS of every text of a block."""
    data, bounds = block.data, block.bounds
    starts, ends = block.words()
    rows = block.row_of(starts)
    hasher = SliceHasher(BYTE_VALUES[data])
    words = hasher(starts, ends)
    inside = ~SPACE[data]

    breaks = np.flatnonzero(data == 0x0A)
    line_starts, line_ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    filled = np.append(0, np.cumsum(inside))
    has_word = filled[line_ends] > filled[line_starts]
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_rows = block.row_of(line_starts)
    _, copy = repeated(_within(hasher(line_starts, line_ends), line_rows))

    first = np.flatnonzero(rows[WINDOW - 1 :] == rows[: max(0, len(rows) - WINDOW + 1)])
    twice, _ = repeated(_within(SliceHasher(words)(first, first + WINDOW), rows[first]))
    cover = np.bincount(first[twice], minlength=len(rows) + 1) - np.bincount(first[twice] + WINDOW, minlength=len(rows) + 1)
    in_repeat = np.cumsum(cover)[: len(rows)] > 0
    _, seen = repeated(_within(words, rows))

    def by_row(at: np.ndarray) -> np.ndarray:
        return np.bincount(at, minlength=block.size)

    return [
        by_row(rows),
        block.count(inside & LEAD[data]),
        block.count(SYMBOLS[data]),
        by_row(line_rows[copy]),
        by_row(rows[in_repeat]),
        block.count(CAPITALS[data]),
        block.count(PUNCTUATION[data]),
        by_row(rows[~seen]),
    ]


def _within(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that only agree inside one text."""
    return hashes ^ mix(rows.astype(U64) + U64(1))


def rule_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the COUNTS of every text.

    Words are runs of characters other than blank, tab and line breaks; ``word_chars``
    counts their code points. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in runs of eight that occur twice or more.
    A null or empty text has zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), 1 << 18):
                columns = [pa.array(c.astype(np.int64)) for c in statistics(block)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.size), *columns], names=["doc_id", *COUNTS])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, " + ", ".join(f"{c} long" for c in COUNTS))


def shares(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at, from rows of COUNTS: figures that don't grow with a text.

    Repeats and repeated lines are left to the plain rules, which say how much is too much.
    """
    words, chars, symbols, capitals, punctuation, distinct = (counts[:, COUNTS.index(c)].astype(float) for c in ("n_words", "word_chars", "n_symbols", "n_capitals", "n_punctuation", "n_distinct_words"))
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([chars / some, symbols / letters, capitals / letters, punctuation / letters, np.log1p(distinct) / np.log1p(some)], axis=1)


def expected_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean path length that a random tree over so many rows would still add."""
    n = np.maximum(np.asarray(rows, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, (n == 2) * 1.0)


class Forest:
    """Isolation trees over the shares of a bounded sample, kept as flat arrays."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.nodes: list[tuple[int, float, int, float]] = []  # feature, split, left child (right is next), path length at a leaf
        self.depth = int(np.ceil(np.log2(max(2, tree_rows))))
        self.roots = []
        self.usual = max(1e-9, float(expected_path(min(tree_rows, len(sample)))))
        for _ in range(trees if len(sample) else 0):
            chosen = sample[rng.choice(len(sample), min(tree_rows, len(sample)), replace=False)]
            self.roots.append(len(self.nodes))
            self.nodes.append((0, 0.0, -1, 0.0))
            self._grow(self.roots[-1], chosen, 0, rng)
        self.arrays = [np.array(a) for a in zip(*self.nodes, strict=True)] if self.nodes else []

    def _grow(self, node: int, rows: np.ndarray, depth: int, rng: np.random.Generator) -> None:
        low, high = rows.min(axis=0), rows.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth == self.depth or not len(varied):
            self.nodes[node] = (0, 0.0, -1, depth + float(expected_path(len(rows))))
            return
        feature = int(rng.choice(varied))
        split = rng.uniform(low[feature], high[feature])
        left = len(self.nodes)
        self.nodes += [(0, 0.0, -1, 0.0)] * 2
        self.nodes[node] = (feature, split, left, 0.0)
        goes_left = rows[:, feature] <= split
        self._grow(left, rows[goes_left], depth + 1, rng)
        self._grow(left + 1, rows[~goes_left], depth + 1, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1: near 1 if a few splits isolate it, about 0.5 if it is usual."""
        if not self.roots or not len(rows):
            return np.zeros(len(rows))
        feature, split, left, path = self.arrays
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                below = left[at]
                at = np.where(below < 0, at, below + (rows[each, feature[at]] > split[at]))
            total += path[at]
        return 2 ** (-total / len(self.roots) / self.usual)


def base_failed() -> Column:
    """The plain rules: under 20 words, or over 30 % of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def anomalies(counts: DataFrame) -> DataFrame:
    """Add ``anomaly`` to rule statistics, by a forest over a bounded sample of those that pass the plain rules."""
    passing = counts.where(~base_failed()).orderBy(F.xxhash64("doc_id"), *COUNTS).limit(TREES * TREE_ROWS).select(*COUNTS)
    # Stored first: collected at once, every task would send its own candidates to the driver.
    sample = materialize(passing, "forest-sample").orderBy(*COUNTS).collect()
    forest = Forest(shares(np.array(sample, dtype=np.int64).reshape(-1, len(COUNTS))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(1 + i).to_numpy() for i in range(len(COUNTS))], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(shares(rows)))], names=["doc_id", *COUNTS, "anomaly"])

    return counts.select("doc_id", *COUNTS).mapInArrow(run, counts.select("doc_id", *COUNTS).schema.add("anomaly", "double"))


def threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The anomaly that best parts good from bad labelled documents that pass the plain rules.

    It has the least sum of the share of good ones above it and the share of bad ones up to
    it. The held-out fold has no say. Without bad documents none of the good ones lie above;
    without good ones it is 1.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    level = F.ceil(F.col("anomaly") * BINS).cast("int").alias("level")
    good, bad = F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")
    counts = scored.where(~base_failed()).join(known, "doc_id").groupBy(level).agg(good, bad).collect()  # at most BINS + 1 rows
    all_good, all_bad = sum(r.good for r in counts), sum(r.bad for r in counts)
    if not all_good:
        return 1.0
    best, limit, lost, caught = math.inf, BINS, 0, 0
    for row in sorted(counts, reverse=True):
        cost = lost / all_good + (all_bad - caught) / max(1, all_bad)
        if cost < best:
            best, limit = cost, row.level
        lost, caught = lost + row.good, caught + row.bad
    return limit / BINS


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics of every document, ``base_failed``, its ``anomaly`` and whether it is ``kept``.

    Null and empty texts fail the plain rules. Without labelled documents the forest
    rejects none.
    """
    scored = materialize(anomalies(materialize(rule_statistics(documents), "rule-statistics")), "rule-anomalies")
    limit = threshold(scored, labels)
    return scored.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents, with the verdict of each."""
    found = judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
