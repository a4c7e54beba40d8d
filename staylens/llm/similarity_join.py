"""Near copies among all documents: a similarity join on runs of five words.

Every text becomes a set of word runs and a short sketch of it. Sets then follow
chosen paths: each goes where its sketch's value at a sampled place sends it, so that
sets that share much meet. Crowded meeting places split again at another place. Sets that
meet and have like sketches form a group; inside groups sets are compared exactly,
in blocks. Texts with equal sets are one node throughout.

Parts that links connect are found by asking for links only where they can still join two
parts. Where nearly all members are alike, that takes a few passes over them, not all pairs.
Only link counts need those.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.ragged import BYTE_VALUES, U64, Block, SliceHasher, blocks, mix, repeated
from staylens.operators.components import connected
from staylens.session import materialize
from staylens.sources.tables import read_table

RUN = 5  # words
SIMILARITY = 0.8
RECALL = 0.9999  # of pairs just similar enough, by the paths
PLACES = 64  # values of a sketch
SMALL = 1000  # sets of which all pairs are compared in one piece
LARGE = 16_000  # sets among which parts are looked for in one piece
RUNS = 8_000_000  # word runs of the sets in one piece, about: 64 MB
AT_ONCE = 64  # sets whose links are asked for together
BRANCHES = 3  # paths on from a crowded place
DEPTH = 3
SLACK = 0.2  # how far below the similarity a sketch may lie: four standard deviations of its estimate

_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 2**63, PLACES, dtype=U64) * U64(2) + U64(1)


def word_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word runs of each text and their rows, in order of rows.

    A text of fewer words is one run of all its words; one without words has none.
    """
    starts, ends = block.words()
    rows = block.row_of(starts)
    words = SliceHasher(BYTE_VALUES[block.data])(starts, ends)
    counts = np.bincount(rows, minlength=block.size)
    first = np.cumsum(counts) - counts
    whole = np.flatnonzero(rows[RUN - 1 :] == rows[: max(0, len(rows) - RUN + 1)])
    short = np.flatnonzero((counts > 0) & (counts < RUN))
    begin = np.concatenate([whole, first[short]])
    hashes = SliceHasher(words)(begin, np.concatenate([whole + RUN, first[short] + counts[short]]))
    rows = rows[begin]
    new = ~repeated(hashes ^ mix(rows.astype(U64) + U64(1)))[1]
    hashes, rows = hashes[new], rows[new]
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def node_ids(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One number for each set, whatever the order of its members."""
    sums = np.append(U64(0), np.cumsum(mix(hashes)))
    return mix(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (equal for texts with equal sets), the set's size ``n_runs`` and its ``sketch``, for every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), 1 << 17):
                hashes, rows = word_runs(block)
                edges = np.searchsorted(rows, np.arange(block.size + 1))
                filled = np.flatnonzero(edges[1:] > edges[:-1])
                least = np.full((block.size, PLACES), 2**32 - 1, dtype="<u4")
                for place, factor in enumerate(FACTORS):
                    if len(filled):
                        least[filled, place] = np.minimum.reduceat((hashes * factor) >> U64(32), edges[filled])
                sketch = pa.Array.from_buffers(pa.binary(), block.size, [None, pa.py_buffer(np.arange(block.size + 1, dtype=np.int32) * 4 * PLACES), pa.py_buffer(least)])
                columns = [batch.column(0).slice(block.first_row, block.size), pa.array(node_ids(hashes, edges)), pa.array(np.diff(edges)), sketch]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "node", "n_runs", "sketch"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, node long, n_runs long, sketch binary")


def runs_needed(similarity: float, recall: float) -> int:
    """Paths from the root until pairs of this similarity meet with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def meetings(nodes: DataFrame) -> DataFrame:
    """Where sets (node, sketch) meet: (place, node, size), without places that only one reaches.

    Places of more than SMALL sets split again, DEPTH times at most. One that keeps over
    half of the sets of the place before it doesn't: those are near copies of each other,
    which no split parts.
    """

    def value(at: Column) -> Column:
        return F.substring(F.col("sketch"), at * 4 + 1, F.lit(4))

    runs = F.explode(F.sequence(F.lit(0), F.lit(runs_needed(SIMILARITY, RECALL) - 1)))
    level = nodes.select("node", "sketch", runs.alias("at")).select(F.xxhash64("at", value(F.col("at"))).alias("place"), "node", F.lit(None).cast("long").alias("before"))
    settled = []
    for depth in range(DEPTH + 1):
        sizes = level.groupBy("place").agg(F.count("*").alias("size")).where("size > 1")
        level = materialize(level.join(sizes, "place"), "meetings")
        splits = (F.col("size") > SMALL) & (F.col("before").isNull() | (2 * F.col("size") < F.col("before")))
        crowded = level.where(splits)
        if depth == DEPTH or crowded.isEmpty():
            settled.append(level)
            break
        settled.append(level.where(~splits))
        branches = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch")
        onward = crowded.join(nodes, "node").select("node", "sketch", "place", F.col("size").alias("before"), branches).withColumn("at", F.pmod(F.xxhash64("place", "branch"), F.lit(PLACES)).cast("int"))
        level = onward.select(F.xxhash64("place", "at", value(F.col("at"))).alias("place"), "node", "before")
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found


def in_blocks(members: DataFrame, group: str, load: Column) -> DataFrame:
    """Send the members of every group to tasks that together see each pair once.

    ``load`` says how many tasks' worth of members a group has. One of more than one is cut
    into blocks of half a task each; ``low`` and ``high`` name the two blocks of a task,
    ``block`` the member's own.
    """
    parts = F.when(load <= 1, 1).otherwise(F.ceil(load * 2)).cast("int")
    own = members.withColumn("parts", parts).withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    sent = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sent = sent.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("parts", "other")
    return sent.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "node")


def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows of one task each, from batches sorted by their first three columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(keys[start])
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected part, from a symmetric matrix of links."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            reached = np.zeros(len(linked), dtype=bool)
            reached[start] = True
            edge = reached
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached |= edge
            root[reached] = start
    return root


def parts(size: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's connected part.

    ``linked(some, others)`` says which of the others have a link to any of some. It is
    asked only about members that no part has reached yet.
    """
    root, left = np.arange(size), np.arange(size)
    while len(left):
        start, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):
            found = linked(edge[:AT_ONCE], left)
            root[left[found]] = start
            edge, left = np.concatenate([edge[AT_ONCE:], left[found]]), left[~found]
    return root


def _to_first(nodes: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    moved = root != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])


def like_sketches(group: pa.Table) -> pa.RecordBatch:
    """Link the members of a task whose sketches are like enough, each to the first of its part."""
    nodes = group["node"].to_numpy()
    values = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype="<u4").reshape(len(nodes), PLACES).T.copy()

    def linked(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        same = np.zeros((len(some), len(others)), dtype=np.uint8)
        for column in values:
            same += column[some, None] == column[others]
        return (same >= (SIMILARITY - SLACK) * PLACES).any(axis=0)

    return _to_first(nodes, parts(len(nodes), linked))


def same_class(group: pa.Table) -> pa.RecordBatch:
    """Link the members of a task whose sets are similar, each to the first of its part."""
    nodes = group["node"].to_numpy()
    sets = [np.frombuffer(s, dtype=U64) for s in group["runs"].to_pylist()]
    lengths = np.array([len(s) for s in sets])

    def linked(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Each run of ``some`` has a mask of the sets that hold it; bits are counted for every other set."""
        runs, at = np.unique(np.concatenate([sets[i] for i in some]), return_inverse=True)
        masks = np.zeros(len(runs) + 1, dtype=U64)
        np.bitwise_or.at(masks, at, np.repeat(U64(1) << np.arange(len(some), dtype=U64), lengths[some]))
        found = np.zeros(len(others), dtype=bool)
        edges = np.append(0, np.cumsum(lengths[others]))
        first = 0
        while first < len(others):  # about a million runs at a time
            last = max(first + 1, int(np.searchsorted(edges, edges[first] + 1_000_000, side="right")) - 1)
            held = np.concatenate([sets[i] for i in others[first:last]])
            place = np.minimum(np.searchsorted(runs, held), len(runs) - 1)
            mask = np.where(runs[place] == held, masks[place], U64(0))
            if len(some) > 1:
                bits = np.unpackbits(mask.view(np.uint8).reshape(-1, 8), axis=1, count=len(some), bitorder="little")
            else:
                bits = mask.astype(np.uint8)[:, None]
            shared = np.add.reduceat(bits, edges[first:last] - edges[first], axis=0, dtype=np.int32)
            both = lengths[others[first:last], None] + lengths[some]
            found[first:last] = (shared >= SIMILARITY * (both - shared) - 1e-6).any(axis=1)
            first = last
        return found

    return _to_first(nodes, parts(len(nodes), linked))


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each pair of sets shares."""
    lengths = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    common = count > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    return shared


def similar_sets(group: pa.Table) -> pa.RecordBatch:
    """For each member of a task: how many documents its links there lead to, and the first of its part."""
    nodes, copies, block = group["node"].to_numpy(), group["copies"].to_numpy(), group["block"].to_numpy()
    sets = [np.frombuffer(s, dtype=U64) for s in group["runs"].to_pylist()]
    shared = shared_runs(sets)
    lengths = np.array([len(s) for s in sets])
    linked = shared >= SIMILARITY * (lengths[:, None] + lengths[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if group["low"][0] != group["high"][0]:  # pairs inside a block have a task of their own
        linked &= block[:, None] != block[None, :]
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked @ copies), pa.array(nodes[roots(linked)])], names=["a", "links", "b"])


def _each_task(function: Callable[[pa.Table], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_task(batches):
            yield function(group)

    return run


def sets_of(documents: DataFrame) -> DataFrame:
    """``node`` and the word ``runs`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 17):
                hashes, rows = word_runs(block)
                edges = np.searchsorted(rows, np.arange(block.size + 1))
                held = [hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(node_ids(hashes, edges)), pa.array(held, pa.binary())], names=["node", "runs"])

    return documents.select("text").mapInArrow(run, "node long, runs binary")


def near_copies(documents: DataFrame, with_links: bool = True) -> DataFrame:
    """Class and number of links of every document: (doc_id, class_id, n_links).

    Without ``with_links`` links aren't counted, which is quicker for large classes.

    Two documents are linked if their sets of five-word runs have a Jaccard similarity of
    0.8 or more. A class is a connected part; its id is its lowest ``doc_id``, null if none
    has one. ``n_links`` counts linked documents, copies of the text included. Words are separated by blanks,
    tabs and line breaks. Null and empty texts are copies of each other. Repeated rows count
    as documents.
    """
    rows = materialize(sketches(documents), "sketches")
    nodes = materialize(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_runs").alias("n_runs"), F.first("sketch").alias("sketch")), "nodes")
    met = meetings(nodes.select("node", "sketch")).join(nodes.select("node", "sketch"), "node")
    tasks = in_blocks(met, "place", F.col("size") / LARGE).select("place", "low", "high", "node", "sketch")
    groups = connected(tasks.mapInArrow(_each_task(like_sketches), "a long, b long"))

    found = groups.join(nodes.select("node", "doc_id", "copies", "n_runs"), "node")
    sizes = found.groupBy("root").agg(F.count("*").alias("size"), F.sum("n_runs").alias("all_runs"))
    members = materialize(found.join(sizes, "root"), "members")
    texts = documents.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id")
    texts = texts.unionByName(documents.where("doc_id is null").select("doc_id", "text"))  # no join finds these by their id
    sets = sets_of(texts).groupBy("node").agg(F.first("runs").alias("runs"))
    load = F.greatest(F.col("size") / (SMALL if with_links else LARGE), F.col("all_runs") / RUNS)
    tasks = in_blocks(members.select("root", "size", "all_runs", "node", "copies").join(sets, "node"), "root", load).select("root", "low", "high", "node", "copies", "block", "runs")
    if with_links:
        compared = materialize(tasks.mapInArrow(_each_task(similar_sets), "a long, links long, b long"), "links")
    else:
        compared = tasks.mapInArrow(_each_task(same_class), "a long, b long")

    classes = connected(compared.select("a", "b"))
    named = classes.join(nodes.select("node", "doc_id"), "node")
    names = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    if not with_links:
        linked = materialize(classes.join(names, "root").select("node", "class_id"), "classes")
        every = nodes.select("node", "doc_id").join(linked, "node", "left").select("node", F.coalesce("class_id", "doc_id").alias("class_id"))
        return rows.select("doc_id", "node").join(every, "node").select("doc_id", "class_id")
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = materialize(classes.join(names, "root").join(links, "node").select("node", "class_id", "links"), "classes")
    every = nodes.select("node", "copies", "doc_id").join(linked, "node", "left")
    every = every.select("node", F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "node").join(every, "node").select("doc_id", "class_id", "n_links")


def one_of_each(documents: DataFrame) -> DataFrame:
    """Keep one document of each class of near copies, the one with the lowest ``doc_id``.

    Repeated rows stay once. Rows without an id all stay.
    """
    ids = near_copies(documents, with_links=False).where("doc_id is not null").groupBy("doc_id")
    ids = materialize(ids.agg(F.every(F.col("doc_id") != F.col("class_id")).alias("gone"), F.count("*").alias("rows")).where("gone or rows > 1"), "copies")
    once = documents.join(ids.select("doc_id"), "doc_id", "left_anti")
    repeats = documents.join(ids.where("not gone").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeats).select(*documents.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_copies(read_table(spark, data_dir, "documents"))
