"""Token counts, pre-token splitting and packing against the tokenizer library itself."""

from __future__ import annotations

import gc
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from staylens.llm.packing import best_fit, cut, pack, token_pieces
from staylens.llm.token_counts import token_counts
from tests.llm.rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def hard_texts() -> list[str]:
    rng = random.Random(4)
    letters = "ab's tdlrevm \n\t 12é'' !!\u3000\xa0 'll==aaa"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    return [*made, "", "'", "it's", "a" * 3000, "=" * 700, "x<|endoftext|>y  <|endoftext|>", "😀é" * 20]


def test_counts_equal_the_library(spark, tokenizer_file, encode):
    texts = hard_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(table, tokenizer_file).collect()}
    assert got == {i: (len(t.encode()), len(encode(t))) for i, t in enumerate(texts)}


def test_odd_rows(spark, tokenizer_file, encode):
    table = odd_documents(spark)
    want = sorted((r.doc_id or 0, len((r.text or "").encode()), len(encode(r.text)), len(encode(r.text)) > 1024) for r in table.collect())
    assert sorted((r[0] or 0, *r[1:]) for r in token_counts(table, tokenizer_file).collect()) == want
    assert token_counts(no_documents(spark), tokenizer_file).count() == 0
    assert pack(token_pieces(no_documents(spark), tokenizer_file)).count() == 0


def test_packing_gives_back_every_id(spark, tokenizer_file, encode):
    capacity = 64
    texts = [t for t in hard_texts() if t][-900:]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = pack(token_pieces(table, tokenizer_file, capacity), capacity).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), dtype="<u4").tolist()
        assert ids == [*encode(texts[doc_id]), 0]
        assert (pieces.length.iloc[1:] == capacity).all()
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]
    filled = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (filled.length.cumsum() - rows.length == rows.offset).all()
    assert filled.length.sum().max() <= capacity
    assert rows.sequence_id.nunique() <= 1.03 * rows.length.sum() / capacity + 1


def test_workers_keep_no_tables_after_their_task(spark, tokenizer_file):
    table = spark.createDataFrame([(1, "some words")], "doc_id long, text string").coalesce(1)
    assert token_pieces(table, tokenizer_file).count() == 1

    def held(batches):
        gc.collect()
        tables = sum(type(o).__name__ == "Encoder" for o in gc.get_objects())
        yield from (pa.RecordBatch.from_pydict({"tables": [tables]}) for _ in batches)

    assert spark.range(0, 64, 1, 64).mapInArrow(held, "tables long").where("tables > 0").count() == 0


def test_best_fit_equals_placing_single_pieces():
    rng = random.Random(1)
    for _ in range(50):
        capacity = rng.choice([10, 37, 64])
        histogram = {rng.randint(1, capacity): rng.randint(1, 30) for _ in range(8)}
        rooms: list[int] = []
        for length in sorted(histogram, reverse=True):
            for _ in range(histogram[length]):
                fitting = [r for r in rooms if r >= length]
                if fitting:
                    rooms.remove(min(fitting))
                    rooms.append(min(fitting) - length)
                else:
                    rooms.append(capacity - length)
        runs = best_fit(histogram, capacity)
        sequences = {seq + k for _, a, b, side, seq, _ in runs for k in range(-(-(b - a) // side))}
        assert len(sequences) == len(rooms)
        assert {n: sum(b - a for length, a, b, *_ in runs if length == n) for n in histogram} == histogram


def test_only_the_first_piece_is_short():
    row, piece, start, length = cut(np.array([1, 10, 11, 25]), 10)
    assert row.tolist() == [0, 1, 2, 2, 3, 3, 3]
    assert piece.tolist() == [0, 0, 0, 1, 0, 1, 2]
    assert start.tolist() == [0, 0, 0, 1, 0, 5, 15]
    assert length.tolist() == [1, 10, 1, 10, 5, 10, 10]
