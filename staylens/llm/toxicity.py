"""Toxicity of whole texts: boosted trees over a few dense features, with calibrated scores.

The features say how much of a text is in a lexicon of toxic words, whether such
words stand near words for the reader, and how it uses capitals, marks and
disguised spellings. The lexicon, the trees and the calibration are learned from
separate parts of one bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.labelled import held_out, training_sample
from staylens.llm.ragged import BYTE_VALUES, U64, Block, SliceHasher, blocks, mix, repeated
from staylens.session import materialize
from staylens.sources.tables import read_table

SAMPLE = 12_000  # labelled texts to learn from, at most
ENTRIES = 5_000  # lexicon entries, at most
STEM = 5  # bytes of a word's beginning that can be an entry of its own
NEAR = 5  # words around one for the reader

# Words for the reader in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
# Signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LETTER = np.zeros(256, dtype=bool)
LETTER[ord("a") : ord("z") + 1] = True
LETTER[128:] = True
PLAIN = np.zeros(256, dtype=np.uint8)
for sign, letter in DISGUISES.items():
    PLAIN[ord(sign)] = ord(letter)
MARKS = np.zeros(256, dtype=bool)
MARKS[[*b"!?"]] = True

FEATURES = ["share", "weight", "strongest", "hits", "near_reader", "capitals", "marks", "disguised", "length"]


def spelled(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their stems, as they would be spelled plainly, their rows, and which were disguised.

    Plainly means in lower case, without marks, and with letters for the signs that stand for them.
    """
    data = LOWER[block.data]
    accents = np.append(False, data[:-1] == 0xC3)[: len(data)] & (data >= 0x80) & (data <= 0x9E)
    data = data + accents * np.uint8(32)
    beside = np.zeros(len(data), dtype=bool)
    beside[:-1] = LETTER[data[1:]]
    swapped = (PLAIN[data] > 0) & beside
    data = np.where(swapped, PLAIN[data], data)
    kept = LETTER[data]
    starts, ends = block.words()
    place = np.append(0, np.cumsum(kept))
    first, last = place[starts], place[ends]
    hasher = SliceHasher(BYTE_VALUES[data[kept]])
    changed = np.append(0, np.cumsum(swapped))
    return hasher(first, last), hasher(first, np.minimum(last, first + STEM)) + U64(1), block.row_of(starts), changed[ends] > changed[starts]


def word_hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([spelled(b)[0] for b in blocks(pa.array(words))])


def text_features(block: Block, keys: np.ndarray, weights: np.ndarray, reader: np.ndarray) -> np.ndarray:
    """FEATURES of every text; ``keys`` (sorted) and ``weights`` are the lexicon."""
    words, stems, rows, disguised = spelled(block)
    n = np.bincount(rows, minlength=block.size)
    some = np.maximum(n, 1)
    weight = np.zeros(len(words))
    if len(keys):
        for hashes in (words, stems):
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            weight = np.maximum(weight, np.where(keys[at] == hashes, weights[at], 0))
    hit = np.flatnonzero(weight)
    strongest = np.zeros(block.size)
    np.maximum.at(strongest, rows[hit], weight[hit])
    to_reader = np.append(0, np.cumsum(np.isin(words, reader)))
    edges = np.append(0, np.cumsum(n))
    around = to_reader[np.minimum(hit + NEAR + 1, edges[rows[hit] + 1])] - to_reader[np.maximum(hit - NEAR, edges[rows[hit]])]
    letters = np.maximum(np.diff(block.bounds), 1)
    hits = np.bincount(rows[hit], minlength=block.size)
    return np.stack(
        [
            hits / some,
            np.bincount(rows, weights=weight, minlength=block.size) / some,
            strongest,
            np.minimum(hits, 20),
            np.bincount(rows[hit], weights=around > 0, minlength=block.size) / some,
            block.count((block.data >= ord("A")) & (block.data <= ord("Z"))) / letters,
            block.count(MARKS[block.data]) / letters,
            np.bincount(rows, weights=disguised, minlength=block.size) / some,
            np.log1p(n),
        ],
        axis=1,
    )


def learn_lexicon(sample: DataFrame, entries: int = ENTRIES) -> tuple[np.ndarray, np.ndarray]:
    """Words and stems that mark toxic texts in (text, label), with their log odds; at most ``entries``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for block in blocks(batch.column(0)):
                words, stems, rows, _ = spelled(block)
                keys, rows = np.concatenate([words, stems]), np.concatenate([rows, rows])
                once = ~repeated(keys ^ mix(rows.astype(U64) + U64(1)))[1]
                found, at = np.unique(keys[once], return_inverse=True)
                toxic = np.bincount(at, weights=labels[block.first_row + rows[once]], minlength=len(found))
                counts = [pa.array(found.view(np.int64)), pa.array(toxic.astype(np.int64)), pa.array(np.bincount(at, minlength=len(found)))]
                yield pa.RecordBatch.from_arrays(counts, names=["key", "toxic", "texts"])

    size = sample.agg(F.sum("label").cast("long"), F.count("*")).first()
    toxic, texts = size[0] or 0, size[1]
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("texts") - F.col("toxic") + 0.5) / (texts - toxic + 1))
    found = sample.select("text", "label").mapInArrow(run, "key long, toxic long, texts long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    # Three toxic texts, and at least ten times the usual share of them.
    rows = found.where("toxic >= 3").withColumn("odds", odds).where("odds > 2.3").orderBy(F.desc("odds"), "key").limit(entries).select("key", "odds").collect()
    keys = np.array([r[0] for r in rows], dtype=np.int64).view(U64)
    order = np.argsort(keys)
    return keys[order], np.array([r[1] for r in rows], dtype=float)[order]


def with_features(documents: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], returned: list[str]) -> DataFrame:
    """The ``returned`` columns and the FEATURES of ``text``; a null or empty text has zeros."""
    held = documents.sparkSession.sparkContext.broadcast(lexicon)
    names = [*returned, *FEATURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights = held.value
        reader = word_hashes(SECOND_PERSON)
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 18):
                others = [c.slice(block.first_row, block.size) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*others, *map(pa.array, text_features(block, keys, weights, reader).T.copy())], names=names)

    schema = documents.select(*returned).schema
    for name in FEATURES:
        schema = schema.add(name, "double")
    return documents.select("text", *returned).mapInArrow(run, schema)


def learn(documents: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from labelled documents how to score: a function from documents to (doc_id, score).

    With no toxic or no clean text in the part that the trees learn from, every score is 0;
    with none to calibrate by, scores are those of the trees.
    """
    sample = materialize(training_sample(documents, labels, "toxic", SAMPLE).withColumn("part", F.pmod("turn", F.lit(10))), "toxicity-sample")
    lexicon = learn_lexicon(sample.where("part < 4"))
    rows = materialize(with_features(sample.where("part >= 4"), lexicon, ["label", "part"]), "toxicity-features")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = assembler.transform(rows.where("part < 7"))
    if training.select("label").distinct().count() < 2:
        return lambda texts: texts.select("doc_id", F.lit(0.0).alias("score"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=5, cacheNodeIds=False).fit(training)

    def raw(features: DataFrame) -> DataFrame:
        return trees.transform(features).withColumn("raw", vector_to_array("probability")[1])

    unseen = raw(assembler.transform(rows.where("part >= 7")))
    calibration = None if unseen.isEmpty() else IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(unseen)

    def score(texts: DataFrame) -> DataFrame:
        judged = raw(assembler.transform(with_features(texts, lexicon, ["doc_id"])))
        return (calibration.transform(judged) if calibration else judged.withColumn("score", F.col("raw"))).select("doc_id", "score")

    return score


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.5 and above counts as toxic."""
    documents = read_table(spark, data_dir, "documents")
    scored = learn(documents, read_table(spark, data_dir, "labels"))(documents)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
