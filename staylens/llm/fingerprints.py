"""Fingerprints of texts that change little when a text changes little.

A text is cut where a rolling hash of its last seven bytes hits a value that comes
up once in a block size; each chunk gives one character. Two fingerprints are
compared by the edits between their signatures at the block sizes they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm.ragged import BYTE_VALUES, U64, SliceHasher, mix
from staylens.session import materialize
from staylens.sources.tables import read_table

WINDOW = 7
SIGNATURE = 64
LEAST_BLOCK = 4
LONG = 0.25  # share of a text that one chunk may hold before smaller blocks are tried
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def fingerprint(text: str) -> str:
    """``block size:signature:signature at twice the block size``, and on to larger ones.

    The largest but one is the smallest power of two, 4 at least, that gives 64 chunks or
    fewer on average, so texts of one length always share it. Repeated words and lines have
    few places to cut: while a signature has fewer than 32 characters, or one chunk holds
    much of the text, half the block size is added, down to 1, which cuts everywhere.
    The 64th character stands for the rest of the text. An empty text gives ``4::``.
    """
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    values = BYTE_VALUES[data]
    rolling = np.zeros(len(data), dtype=U64)
    for k in range(min(WINDOW, len(data))):
        rolling[k:] += values[: len(data) - k] << U64(k * 5)
    rolling = mix(rolling)
    block = LEAST_BLOCK
    while block * SIGNATURE < len(data):
        block *= 2
    hasher = SliceHasher(values)

    def signature(size: int) -> tuple[str, bool]:
        """The signature, and whether it says enough of the text."""
        ends = np.flatnonzero((rolling & U64(size - 1)) == 0)[: SIGNATURE - 1] + 1
        if len(data) and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))
        if not len(ends):
            return "", True
        starts = np.append(0, ends[:-1])
        chunks = (ends - starts)[: SIGNATURE - 1]
        letters = LETTERS[(hasher(starts, ends) >> U64(58)).astype(np.int64)].tobytes().decode()
        return letters, 2 * len(ends) >= SIGNATURE and chunks.max() <= LONG * len(data)

    found, enough = signature(block)
    signatures = [found, signature(2 * block)[0]]
    while not enough and block > 1:
        block //= 2
        found, enough = signature(block)
        signatures.insert(0, found)
    return ":".join([str(block), *signatures])


def common(a: str, b: str) -> int:
    """Length of the longest common subsequence, with one bit for each character of ``a``."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | (1 << i)
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & places.get(c, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def similar(a: str, b: str) -> float:
    """Share of two signatures that stays when one is edited into the other by inserts and deletes.

    Signatures of eight or more characters without three in a row in common count as
    unlike: so much of them agrees by chance.
    """
    if a == b:
        return 1.0
    if min(len(a), len(b)) >= 8 and {a[i : i + 3] for i in range(len(a) - 2)}.isdisjoint(b[i : i + 3] for i in range(len(b) - 2)):
        return 0.0
    return 2 * common(a, b) / (len(a) + len(b)) if a and b else 0.0


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 to 1: the best at any block size they share, or 0 without one.

    Above the smallest shared size, signatures under eight characters don't count: they
    agree by chance.
    """
    if a == b:
        return 1.0
    signatures_a, signatures_b = by_size(a), by_size(b)
    shared = sorted(signatures_a.keys() & signatures_b.keys())
    pairs = [(signatures_a[size], signatures_b[size]) for size in shared]
    return max((similar(x, y) for i, (x, y) in enumerate(pairs) if i == 0 or min(len(x), len(y)) >= 8), default=0.0)


def by_size(fingerprint: str) -> dict[int, str]:
    """The signatures of a fingerprint by their block size."""
    block, *signatures = fingerprint.split(":")
    return {int(block) << i: signature for i, signature in enumerate(signatures)}


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of another, as much as there is."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def compared(text: str, own: str, following: str, next_own: str) -> tuple[int, str, str, str, float, float]:
    """Length, digest of the edited text, both fingerprints, and the likeness to the edited text's and the next one's."""
    changed = edited(text, following)
    print_changed = fingerprint(changed)
    return len(text), hashlib.sha256(changed.encode()).hexdigest(), own, print_changed, likeness(own, print_changed), likeness(own, next_own)


FIELDS = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True) if rows else [[]] * len(TYPES), TYPES, strict=True)]


def edit_likeness(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and compare it with an edited form of itself and with the next text.

    Next is the text of the next higher ``doc_id``; after the last comes the first. The
    edited form has the last quarter replaced by the next text's beginning. A null text
    is empty. Null ids come first, and rows of equal ids follow each other by text. A
    table of one row is its own next; an empty one gives no rows.

    Texts are sorted by range once; each task goes through its range with one text in
    hand. Only the first and last text of each range meet again afterwards.
    """
    spark = documents.sparkSession
    key = documents.schema["doc_id"].dataType.simpleString()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = None, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, rows, edge = [], [], []
                for doc_id, text in zip(part.column(0), part.column(1).fill_null("").to_pylist(), strict=True):
                    own = fingerprint(text)
                    if held is None:
                        edge.append((doc_id, text, "first"))
                    else:
                        ids.append(held[0])
                        rows.append(compared(held[1], held[2], text, own))
                    held = doc_id, text, own
                yield table(ids, rows, [], shard)
                if edge:
                    yield table([], [], edge, shard)
        if held is not None:
            yield table([], [], [(held[0], held[1], "last")], shard)

    def table(ids: list, rows: list[tuple], edges: list[tuple], shard: int) -> pa.RecordBatch:
        n = len(rows) + len(edges)
        keys = pa.array([i.as_py() for i in ids] + [e[0].as_py() for e in edges], arrow_key)
        fields = _columns(rows) if rows else [pa.nulls(n, t) for t in TYPES]
        roles = pa.array([None] * len(rows) + [e[2] for e in edges], pa.string())
        texts = pa.array([None] * len(rows) + [e[1] for e in edges], pa.string())
        return pa.RecordBatch.from_arrays([keys, *fields, pa.array([shard] * n, pa.int32()), roles, texts], names=["doc_id", *FIELDS, "shard", "role", "text"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), *_columns([compared(a, fingerprint(a), b, fingerprint(b)) for a, b in pairs])], names=["doc_id", *FIELDS])

    arrow_key = to_arrow_type(documents.schema["doc_id"].dataType)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    swept = materialize(ordered.mapInArrow(sweep, f"doc_id {key}, {SCHEMA}, shard int, role string, text string"), "fingerprints")
    done = swept.where("role is null").select("doc_id", *FIELDS)
    shards = sorted(r["shard"] for r in swept.where("role = 'first'").select("shard").collect())  # one for each task
    if not shards:
        return done
    follows = spark.createDataFrame(list(zip(shards, shards[1:] + shards[:1], strict=True)), "shard int, next int")
    last = swept.where("role = 'last'").select("doc_id", "text", "shard").join(follows, "shard")
    first = swept.where("role = 'first'").select(F.col("text").alias("following"), F.col("shard").alias("next"))
    return done.unionByName(last.join(first, "next").select("doc_id", "text", "following").mapInArrow(finish, f"doc_id {key}, {SCHEMA}"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like they stay after an edit."""
    return edit_likeness(read_table(spark, data_dir, "documents"))
