"""Token counts of whole texts under a byte-level BPE vocabulary.

Pre-tokens of many texts are held as one ragged array of symbols. Each round
merges, in every pre-token at once, its pair of lowest rank, until no pre-token
has a known pair left; what survives is counted. Pre-tokens met before are read
from a table of fixed size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import settings
from staylens.llm.pretokens import pre_tokens, special_strings
from staylens.llm.ragged import Block, blocks
from staylens.sources.tables import read_table

NO_RANK = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from 256 up."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Merges:
    """The merge list of a tokenizer file as sorted arrays: pair, rank, and the symbol it makes."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab = model["vocab"]
        self.of_byte = np.array([vocab[s] for s in byte_symbols()], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.int64(2**62)), np.append(order, NO_RANK)
        self.made = np.append(np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)[order], 0)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (NO_RANK: not in the list) and the symbol it makes."""
        keys = (left << 32) | right
        at = np.searchsorted(self.keys, keys)
        known = self.keys[at] == keys
        return np.where(known, self.ranks[at], NO_RANK), self.made[at]


def merge_all(merges: Merges, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many symbols survive in each sequence of a ragged array (``lengths`` >= 1)."""
    survivors = np.array(lengths, dtype=np.int64)
    alive = np.arange(len(lengths))  # sequences that may still have a pair
    heads = np.cumsum(lengths) - lengths
    last = np.zeros(len(symbols), dtype=bool)
    last[heads + lengths - 1] = True
    ranks = np.full(len(symbols), NO_RANK)
    made = np.zeros(len(symbols), dtype=np.int64)
    inner = np.flatnonzero(~last)
    ranks[inner], made[inner] = merges.find(symbols[inner], symbols[inner + 1])
    while len(alive):
        best = np.minimum.reduceat(ranks, heads)
        going = best < NO_RANK
        if not going.all():
            lengths = np.diff(np.append(heads, len(symbols)))
            survivors[alive[~going]] = lengths[~going]
            keep = np.repeat(going, lengths)
            symbols, ranks, made, last = symbols[keep], ranks[keep], made[keep], last[keep]
            alive, best, lengths = alive[going], best[going], lengths[going]
            heads = np.cumsum(lengths) - lengths
            if not len(alive):
                break
        lengths = np.diff(np.append(heads, len(symbols)))
        chosen = ranks == np.repeat(best, lengths)
        # In a run of equal symbols every second pair overlaps the one before it.
        at = np.flatnonzero(chosen)
        new_run = np.ones(len(at), dtype=bool)
        new_run[1:] = (at[1:] != at[:-1] + 1) | last[at[:-1]]
        first = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - first) % 2 == 0]

        symbols[at] = made[at]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        at, heads = place[at], place[heads]
        symbols, ranks, made, last = symbols[keep], ranks[keep], made[keep], last[keep]
        touched = np.union1d(at, np.maximum(at - 1, 0))
        ranks[touched] = NO_RANK
        touched = touched[~last[touched]]
        ranks[touched], made[touched] = merges.find(symbols[touched], symbols[touched + 1])
    return survivors


class Counter:
    """Counts tokens of blocks, remembering pre-tokens in a table of ``slots`` entries."""

    def __init__(self, tokenizer_file: str, slots: int = 1 << 20):
        self.merges = Merges(tokenizer_file)
        self.special = special_strings(tokenizer_file)
        self.keys = np.zeros(slots, dtype=np.uint64)
        self.counts = np.zeros(slots, dtype=np.int32)
        self.mask = np.uint64(slots - 1)

    def _merge_slices(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        piece = points[at].astype("<u4").tobytes().decode("utf-32-le").encode("utf-8")
        data = np.frombuffer(piece, dtype=np.uint8)
        leads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        edges = leads[np.append(0, np.cumsum(lengths))]
        return merge_all(self.merges, self.merges.of_byte[data], np.diff(edges))

    def count(self, block: Block) -> np.ndarray:
        """Tokens of each text of the block, which holds no special strings."""
        points, starts, ends, hashes, rows = pre_tokens(block)
        slots = hashes & self.mask
        counts = self.counts[slots].astype(np.int64)
        missed = np.flatnonzero(self.keys[slots] != hashes)
        if len(missed):
            distinct, one, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            fresh = self._merge_slices(points, starts[missed[one]], ends[missed[one]])
            counts[missed] = fresh[back]
            at = distinct & self.mask
            self.keys[at], self.counts[at] = distinct, fresh
        return np.bincount(rows, weights=counts, minlength=block.size).astype(np.int64)

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        out = np.zeros(len(texts), dtype=np.int64)
        for block in blocks(texts, 1 << 17):
            whole = block.data.tobytes()
            if any(s.encode() in whole for s in self.special):
                for row in range(block.size):
                    parts, taken = split_special(block.text(row), self.special)
                    out[block.first_row + row] = taken + sum(self.count(b).sum() for b in blocks(pa.array(parts)))
            else:
                out[block.first_row : block.first_row + block.size] = self.count(block)
        return out


def split_special(text: str, special: dict[str, int]) -> tuple[list[str], int]:
    """The parts of a text between special strings, and how many of these it holds."""
    parts, taken = [text], 0
    for s in special:
        cut = [p.split(s) for p in parts]
        taken += sum(len(c) - 1 for c in cut)
        parts = [p for c in cut for p in c]
    return parts, taken


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> Counter:
    return Counter(tokenizer_file)


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON form that every
    executor can read. No tokens are added around a text; special strings inside
    it are one token each. A null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows each give a row; an empty table gives none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            key, text, n_bytes = batch.columns
            tokens = counter.count_texts(text)
            yield pa.RecordBatch.from_arrays([key, n_bytes, pa.array(tokens), pa.array(tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    key = documents.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return documents.select("doc_id", "text", n_bytes).mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary, with a mark above 1024 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), settings.tokenizer_path("byte_bpe_50k.json"))
