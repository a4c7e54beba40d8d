"""Packing documents into training sequences of a fixed number of tokens.

The plan is made over the histogram of piece lengths, not over pieces: best fit
goes from the longest length down and fills whole groups of equal sequences at
once. It has at most ``capacity`` counts to look at, whatever the corpus holds.
Pieces then take the planned slots by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm import settings
from staylens.llm.pretokens import pre_tokens, special_strings
from staylens.llm.ragged import Block, blocks
from staylens.session import materialize
from staylens.sources.tables import read_table


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


class Encoder:
    """Token ids of whole blocks. The library encodes each distinct pre-token; a table of fixed size remembers them.

    A task makes its own, so that the table's memory is free for other work once the task ends.
    """

    def __init__(self, tokenizer_file: str, slots: int = 1 << 20, store: int = 1 << 22):
        self.tokenizer = _tokenizer(tokenizer_file)
        self.special = [s.encode() for s in special_strings(tokenizer_file)]
        self.keys = np.zeros(slots, dtype=np.uint64)
        self.starts = np.zeros(slots, dtype=np.int64)
        self.lengths = np.zeros(slots, dtype=np.int32)
        self.mask = np.uint64(slots - 1)
        self.store = np.zeros(store, dtype=np.uint32)
        self.used = 0

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(lengths.sum())), lengths

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, each text's followed by id 0, and the number of ids of each text."""
        whole = block.data.tobytes()
        if any(s in whole for s in self.special):
            ids, lengths = self._library([block.text(row) for row in range(block.size)])
            return np.insert(ids, np.cumsum(lengths), 0), lengths + 1
        points, starts, ends, hashes, rows = pre_tokens(block)
        if self.used + len(block.data) > len(self.store):
            self.store = np.zeros(max(len(self.store), 2 * len(block.data)), dtype=np.uint32)
            self.keys[:] = 0
            self.used = 0
        slots = hashes & self.mask
        source, lengths = self.starts[slots], self.lengths[slots].astype(np.int64)
        missed = np.flatnonzero(self.keys[slots] != hashes)
        if len(missed):
            distinct, one, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            text = points.tobytes().decode("utf-32-le")
            one = missed[one]
            ids, n = self._library([text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
            self.store[self.used : self.used + len(ids)] = ids
            at = self.used + np.cumsum(n) - n
            self.used += len(ids)
            source[missed], lengths[missed] = at[back], n[back]
            slots = distinct & self.mask
            self.keys[slots], self.starts[slots], self.lengths[slots] = distinct, at, n
        total = int(lengths.sum())
        place = np.arange(total)
        out = np.zeros(total + block.size, dtype=np.uint32)
        out[place + np.repeat(rows, lengths)] = self.store[place + np.repeat(source - (np.cumsum(lengths) - lengths), lengths)]
        return out, np.bincount(rows, weights=lengths, minlength=block.size).astype(np.int64) + 1


def cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts of the given lengths into pieces: the text each is of, its number, start and length.

    All pieces of a text are full but the first, which takes the rest.
    """
    pieces = -(-lengths // capacity)
    row = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (lengths - (pieces - 1) * capacity)[row]
    return row, number, np.where(number == 0, 0, first + (number - 1) * capacity), np.where(number == 0, first, capacity)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Token ids of every text, closed by id 0, in pieces of at most ``capacity``.

    ``ids`` holds unsigned 32-bit little-endian numbers. ``shard`` and ``number``
    place a piece among those of its length: the task that made it and its count
    there. A null text is empty and gives one piece, id 0 alone. Repeated rows give
    pieces each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = Encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            keys = batch.column(0)
            for block in blocks(batch.column(1), 1 << 18):
                ids, lengths = encoder.encode(block)
                row, piece, start, length = cut(lengths, capacity)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                number = np.empty(len(length), dtype=np.int64)
                counts = np.diff(np.append(heads, len(ordered)))
                number[order] = np.arange(len(ordered)) - np.repeat(heads, counts) + seen[ordered]
                seen[ordered[heads]] += counts
                edges = np.append(0, np.cumsum(length)) * 4
                held = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)])
                columns = [keys.take(pa.array(row + block.first_row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), held.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.full(len(row), shard, dtype=np.int32)), pa.array(number)],
                    names=["doc_id", "piece", "start", "length", "ids", "shard", "number"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, piece int, start long, length long, ids binary, shard int, number long")


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences for so many pieces of each length.

    Returns runs (length, first rank, end rank, pieces side by side, first
    sequence, offset): pieces of that length and of ranks from first to end fill
    consecutive sequences from that offset on, so many in each. The result is that
    of placing single pieces, longest first, each where it leaves the least room.
    """
    runs = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: groups (first sequence, how many)
    free: list[int] = []
    opened = 0

    def leave(tokens: int, sequence: int, count: int) -> None:
        if tokens and count:
            if not room[tokens]:
                insort(free, tokens)
            room[tokens].append((sequence, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                new = -(-left // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            tokens = free[at]
            sequence, count = room[tokens].pop()
            if not room[tokens]:
                free.pop(at)
            side = min(tokens // length, left)
            filled = min(count, left // side)
            runs.append((length, rank, rank + filled * side, side, sequence, capacity - tokens))
            leave(tokens - side * length, sequence, filled)
            leave(tokens, sequence + filled, count - filled)
            rank += filled * side
            left -= filled * side
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece of :func:`token_pieces` a sequence and an offset in it.

    Sequences have no gaps and hold at most ``capacity`` tokens. Other columns of
    the pieces stay. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    counts = materialize(pieces.groupBy("length", "shard").count(), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(best_fit(histogram, capacity), "length long, from_rank long, to_rank long, side long, sequence long, place long")
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(counts.select("length", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base")), "piece-ranks")
    ranked = pieces.join(bases, ["length", "shard"]).withColumn("rank", F.col("base") + F.col("number"))
    step = F.col("rank") - F.col("from_rank")
    return (
        ranked.join(plan, (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(step / F.col("side")))
        .withColumn("offset", F.col("place") + step % F.col("side") * ranked["length"])
        .select(*[pieces[c] for c in pieces.columns if c not in ("shard", "number")], "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of all documents goes in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), settings.tokenizer_path("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "shard", "number")
    return pack(digests)
