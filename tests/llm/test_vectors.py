"""Clusters, hard negatives and SimHash components against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staylens.llm import clusters, hard_negatives, simhash
from tests.llm.rows import no_documents, odd_documents, words

ROWS = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n: int, size: int, seed: int = 1) -> list[tuple]:
    """Vectors around a few centres, many of them equal, with odd ones among them."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre, spread = rng.choice(centres), rng.choice([0, 0.02, 0.5])
        rows.append((i, [x + rng.uniform(-spread, spread) for x in centre], rng.randrange(3)))
    odd = [None, [], [None, *[0.5] * (size - 1)], [math.nan, *[0.5] * (size - 1)], [math.inf] * size, [1e30] * size]
    return rows + [(n + i, vector, 1) for i, vector in enumerate(odd)] + [(n + 20, [0.25] * size, None)]


def in_floats(spark, rows):
    """The table, and its vectors as the single-precision numbers that it holds."""
    table = spark.createDataFrame(rows, ROWS).repartition(5).cache()
    return table, {r.vec_id: r for r in table.collect()}


def plain_clusters(vectors: list[tuple[int, list[int]]], k: int, rounds: int, seed: int) -> dict[int, tuple]:
    def near(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centres))

    turn = sorted(vectors, key=lambda v: hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest())
    centres = [x for _, x in turn[:k]]
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, x in vectors:
            members[near(x)[1]].append(x)
        centres = [[sum(column) // len(m) for column in zip(*m, strict=True)] if m else c for m, c in zip(members, centres, strict=True)]
    found = {i: near(x) for i, x in vectors}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (k, d, sum(e for e, m in found.values() if m == k), sum(e for e, _ in found.values()), digests[k]) for i, (d, k) in found.items()}


@pytest.mark.parametrize("n, scale", [(300, 1024), (5, 100_000)])
def test_clusters_equal_plain_arithmetic(spark, n, scale):
    table, held = in_floats(spark, made_up_vectors(n, 64))
    fitting = [(i, [math.floor(x * scale) for x in r.embedding]) for i, r in held.items() if i < n or i == n + 20]
    got = {r[0]: tuple(r[1:]) for r in clusters.clustered(table, scale=scale).collect()}
    assert got == plain_clusters(fitting, 8, 10, 3)


def test_clusters_of_repeated_rows_and_none(spark):
    rows = [(1, [0.5] * 64, 1)] * 3 + [(None, [0.25] * 64, 1), (2, [1.0] * 63, 1)]
    found = clusters.clustered(spark.createDataFrame(rows, ROWS), clusters=2)
    # At first all are nearest to the first of two equal centroids; once it moves, the copies leave it.
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 0, 0), *[(1, 1, 0)] * 3]
    empty = clusters.clustered(spark.createDataFrame(rows[-1:], ROWS))
    assert empty.columns == found.columns and empty.count() == 0


def plain_negatives(rows, anchors, scale: int = 256) -> set[tuple]:
    vectors = {i: (label, [math.floor(x * scale) for x in vector]) for i, vector, label in rows}
    out = set()
    for a in anchors:
        label, x = vectors[a]
        ranked = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, (other, y) in vectors.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [(-s, i) for s, i, other in ranked if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            out |= {(a, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fitting[:5], start=1)}
    return out


def test_hard_negatives_equal_plain_ranking(spark, monkeypatch):
    for name, value in {"TREE": 90, "ANCHORS": 7, "GROUPS": 3, "LEAVES": 4}.items():  # so that trees are deep and many
        monkeypatch.setattr(hard_negatives, name, value)
    n = 600
    table, held = in_floats(spark, made_up_vectors(n, 12))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    fitting = [(i, r.embedding, r.label) for i, r in held.items() if i < n]
    fitting.append((n + 1, [0.0] * 12, 1))  # an empty vector goes on with zeros
    want = plain_negatives(fitting, range(0, n, 20))
    assert len(want) > 300
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_hard_negatives_of_few_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0], 1), (3, [0.9, 0.0], 2), (None, [1.0, 1.0], 2)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 65536, 58880)]
    assert hard_negatives.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") == 1).count() == 0


def plain_print(text: str | None) -> int:
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    found = [w for w in found if w]
    shingles = [found[k : k + 4] for k in range(len(found) - 3)] or ([found] if found else [])
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    lowest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def near_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "one Two", "ONE\ttwo", "É é a b c", " ".join(words(7, 3000))]
    for k in range(25):
        base = words(k, rng.choice([6, 60, 300]))
        for _ in range(rng.choice([1, 2, 20])):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
    return texts


@pytest.mark.parametrize("size", [4096, 12])
def test_simhash_components_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(simhash, "LIST", size)  # so that lists are cut into blocks
    texts = near_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    prints = {i: plain_print(text) for i, text in enumerate(texts)}
    lowest = plain_components(prints)
    got = {tuple(r) for r in simhash.near_prints(table).collect()}
    assert got == {(i, f"{prints[i]:016x}", lowest[i]) for i in prints}
    assert len(set(lowest.values())) < len(set(prints.values()))


def test_any_four_places_hold_an_indexed_triple():
    triples = [set(t) for t in simhash.place_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_simhash_of_odd_rows(spark):
    found = simhash.near_prints(odd_documents(spark)).collect()
    assert len(found) == odd_documents(spark).count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {2}
    assert simhash.near_prints(no_documents(spark)).count() == 0
