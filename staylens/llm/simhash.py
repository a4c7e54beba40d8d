"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints of which at most four bits differ share at least four of their eight bytes,
each at its place. So an inverted index over bytes at their places finds all of them. Its
lists are kept short by indexing three bytes at once: twenty triples of places are enough
for any four shared bytes to hold one of them. Within a list, the bytes that two
fingerprints share are counted, and pairs that reach four are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staylens.llm.ragged import U64, blocks, mix
from staylens.llm.similarity_join import roots
from staylens.operators.components import connected
from staylens.session import materialize
from staylens.sources.tables import read_table

SHINGLE = 4  # words
SEED = 42
NEAR = 4  # bits that may differ
BYTES = 8
SHARED = BYTES - NEAR  # bytes that near fingerprints share at least
LIST = 4096  # fingerprints that are compared in one piece
SHORT = 8  # fingerprints of a list whose pairs are all handed on
HASHES = 1 << 16  # that are counted together


def fingerprint(text: bytes) -> int:
    """SimHash of a text in UTF-8: a bit is set if over half of its shingles' hashes have it."""
    words = text.lower().split()  # of bytes: A-Z alone change, and blanks, tabs and line breaks separate
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(SHINGLE, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASHES):
        part = slice(at, at + HASHES)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id``, the fingerprint ``print`` and ``node``, a number for it in no particular order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in blocks(batch.column(1)):
                found += [fingerprint(block.data[a:b].tobytes()) for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True)]
            prints = np.array(found, dtype=U64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), pa.array(mix(prints).view(np.int64))], names=["doc_id", "print", "node"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, print long, node long")


def place_triples() -> list[tuple[int, ...]]:
    """Triples of places of which any four places hold one.

    Places lie in three groups in a ring. Taken are triples within a group, and those of two
    places in a group and one in the next.
    """
    def fits(triple: tuple[int, ...]) -> bool:
        groups = sorted(place % 3 for place in triple)
        return len(set(groups)) == 1 or groups in ([0, 0, 1], [1, 1, 2], [0, 2, 2])

    return [triple for triple in combinations(range(BYTES), 3) if fits(triple)]


def _list_of(number: int, places: tuple[int, ...]) -> Column:
    """The list of the index that a fingerprint joins by its bytes at these places."""
    held = F.lit(number).cast("long")
    for place in places:
        held = F.shiftleft(held, 8).bitwiseOR(F.shiftrightunsigned("print", 8 * place).bitwiseAND(F.lit(255)))
    return held


def index_lists(prints: DataFrame) -> DataFrame:
    """The index over fingerprints (print, node), as (task, print, node), in tasks of LIST rows at most, more or less.

    Lists of one fingerprint are left out. A longer list than LIST is cut into blocks, and
    every two blocks meet in a task.
    """
    keys = F.array(*[_list_of(number, places) for number, places in enumerate(place_triples())])
    entries = prints.select("print", "node", F.explode(keys).alias("list"))
    sizes = entries.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    entries = entries.join(sizes, "list")
    cut = F.ceil(F.col("size") * 2 / LIST).cast("int")
    blocks_of = entries.where(F.col("size") > LIST).withColumn("cut", cut).withColumn("block", F.pmod(F.xxhash64("node"), F.col("cut")).cast("int"))
    paired = blocks_of.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cut") - 1))).where("other <> block")
    paired = paired.select(F.xxhash64("list", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "print", "node")
    return entries.where(F.col("size") <= LIST).select(F.col("list").alias("task"), "print", "node").unionByName(paired)


def near(prints: np.ndarray) -> np.ndarray:
    """Which of these fingerprints are near each other, as a matrix."""
    places = prints.view(np.uint8).reshape(-1, BYTES)
    linked = np.zeros((len(prints), len(prints)), dtype=bool)
    for at in range(0, len(prints), 256):
        shared = np.zeros((len(prints[at : at + 256]), len(prints)), dtype=np.uint8)
        for place in range(BYTES):
            column = np.ascontiguousarray(places[:, place])
            shared += column[at : at + 256, None] == column
        row, other = np.nonzero(shared >= SHARED)
        close = np.bitwise_count(prints[at + row] ^ prints[other]) <= NEAR
        linked[at + row[close], other[close]] = True
    return linked


def links(tasks: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of whole tasks; rows of a task lie side by side."""
    starts = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1]))
    sizes = np.diff(np.append(starts, len(tasks)))
    found = [(nodes[:0], nodes[:0])]
    places = prints.view(np.uint8).reshape(-1, BYTES)
    short = np.repeat(sizes <= SHORT, sizes)
    for step in range(1, SHORT):
        first = np.flatnonzero(short[:-step] & (tasks[step:] == tasks[:-step]))
        first = first[(places[first] == places[first + step]).sum(axis=1) >= SHARED]
        first = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= NEAR]
        found.append((nodes[first], nodes[first + step]))
    for start, size in zip(starts[sizes > SHORT], sizes[sizes > SHORT], strict=True):
        part = slice(start, start + size)
        found.append((nodes[part], nodes[part][roots(near(prints[part]))]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    return a[a != b], b[a != b]


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints near each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate(held)]
            if not len(held[0]):
                continue
            whole = int(np.searchsorted(held[0], held[0][-1]))  # the last task may go on in the next batch
            if whole:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, links(held[0][:whole], held[1][:whole].view(U64), held[2][:whole]))), names=["a", "b"])
            held = [column[whole:] for column in held]
        if len(held[0]):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, links(held[0], held[1].view(U64), held[2]))), names=["a", "b"])

    return index_lists(prints).repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def near_prints(documents: DataFrame) -> DataFrame:
    """Fingerprint and connected part of every document: (doc_id, fingerprint, component_id).

    Documents are linked if at most four bits of their fingerprints differ. ``component_id``
    is the lowest id that links lead to, the document's own included; null if none of them
    has an id. Case of A-Z doesn't matter. Texts of fewer than four words are one shingle;
    null texts and those without words have fingerprint zero and are linked like any other.
    Repeated rows each give a row.
    """
    rows = materialize(fingerprints(documents), "simhashes")
    prints = materialize(rows.groupBy("print", "node").agg(F.min("doc_id").alias("doc_id")), "distinct_simhashes")
    parts = connected(linked_prints(prints.select("print", "node")))
    named = prints.join(parts, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = materialize(named.select("node", "root").join(lowest, "root").select("node", "component_id"), "simhash_components")
    return rows.join(components, "node").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and which of them are near copies."""
    return near_prints(read_table(spark, data_dir, "documents"))
