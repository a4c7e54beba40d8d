"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Candidates lie in cover trees. Each gets one more component that makes all of them equally
long, so a high inner product with an anchor means a short distance, and the radius that a
node covers bounds the products of all candidates below it. An anchor asks for products in
windows. A search goes down to the most promising nodes first, skips those whose bounds lie
outside every window or below what was found, and verifies every candidate it reaches exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.similarity_join import by_task
from staylens.llm.vectors import usable, whole
from staylens.session import materialize

LARGEST = 2**24  # of a scaled component: products of such vectors fit 64 bits
TREE = 4096  # candidates of a tree, about
ANCHORS = 4096  # anchors that search together, about
GROUPS = 64  # tasks that the trees are dealt to, for each block of anchors
LEAVES = 32  # candidates that aren't parted further
NOTHING = -(2**62)  # a score below all others
TREE_ROW = "shard int, place int, parent int, radius double, vec_id long, label long, values array<int>"


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; as floats, which are faster, where these are exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def equally_long(values: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all as long as the longest."""
    squares = (values.astype(float) ** 2).sum(axis=1)
    return np.column_stack([values, np.sqrt(squares.max() - squares)])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def net(points: np.ndarray, radius: float) -> np.ndarray:
    """A centre within the radius for every point, centres lying further apart; the first point is one."""
    owner, left = np.full(len(points), -1), np.arange(len(points))
    while len(left):
        tried = left[:LEAVES]
        close = distances(points[tried], points[tried]) <= radius
        chosen: list[int] = []
        for i in range(len(tried)):
            if not close[i, chosen].any():
                chosen.append(i)
        centres = tried[chosen]
        away = distances(points[centres], points[left])
        nearest = away.argmin(axis=0)
        covered = away[nearest, np.arange(len(left))] <= radius
        owner[left[covered]] = centres[nearest[covered]]
        owner[centres] = centres
        left = left[owner[left] < 0]
    return owner


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent of every point (-1 for the first, the root), and how far the points below it reach.

    From level to level the radius halves: a node keeps the points within it, the others go
    to new nodes below, each with the points that it covers.
    """
    parent, radius = np.full(len(points), -1), np.zeros(len(points))
    levels = [(0, np.arange(1, len(points)))]
    while levels:
        node, below = levels.pop()
        if not len(below):
            continue
        reach = distances(points[[node]], points[below])[0].max()
        radius[node] = max(radius[node], reach)
        if len(below) <= LEAVES or reach <= 1e-6 * np.linalg.norm(points[node]):
            parent[below] = node
            continue
        owner = net(points[np.append(node, below)], reach / 2)[1:]
        order = np.argsort(owner, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            first = owner[part[0]]
            if first == 0:
                levels.append((node, below[part]))
            else:
                centre = below[first - 1]
                parent[centre] = node
                levels.append((centre, below[part[part != first - 1]]))
    return parent, radius


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _plant(shard: pa.Table) -> pa.Table:
    """Candidates of one shard with their places in its tree."""
    shard = shard.sort_by("vec_id")
    parent, radius = cover_tree(equally_long(_matrix(shard["values"])))
    columns = [shard["shard"], pa.array(np.arange(len(shard), dtype=np.int32)), pa.array(parent.astype(np.int32)), pa.array(radius), shard["vec_id"], shard["label"], shard["values"]]
    return pa.table(columns, names=["shard", "place", "parent", "radius", "vec_id", "label", "values"])


class Search:
    """The best candidates so far for a block of anchors, in each of their windows of scores."""

    def __init__(self, anchors: pa.Table, same_label: bool, most: int, least: int | None):
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.values, self.same_label = _matrix(anchors["values"]), same_label
        self.high = _matrix(anchors["high"])
        self.low = np.full_like(self.high, NOTHING + 1) if least is None else -(-self.high * least // 100)
        self.low[self.high == NOTHING] = 0  # an empty window
        self.length = np.sqrt((self.values.astype(float) ** 2).sum(axis=1))
        self.scores = np.full((*self.low.shape, most), NOTHING)
        self.found = np.zeros(self.scores.shape, dtype=np.int64)

    def least(self, anchors: np.ndarray) -> np.ndarray:
        """The score that a candidate needs in each window."""
        return np.maximum(self.low[anchors], self.scores[anchors, :, -1])

    def take(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Offer candidates, a column each, with their scores for some anchors."""
        fits = (scores >= self.least(anchors).min(axis=1)[:, None]) & (scores <= self.high[anchors].max(axis=1)[:, None])
        fits &= (self.labels[anchors][:, None] == labels) == self.same_label
        row, column = np.nonzero(fits)
        other = ids[column] != self.ids[anchors[row]]
        row, column = row[other], column[other]
        offered, at = scores[row, column], anchors[row]
        for window in range(self.low.shape[1]):
            inside = (offered >= np.maximum(self.low[at, window], self.scores[at, window, -1])) & (offered <= self.high[at, window])
            if inside.any():
                self._merge(window, at[inside], offered[inside], ids[column[inside]])

    def _merge(self, window: int, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        most = self.scores.shape[2]
        touched = np.unique(at)
        at = np.concatenate([np.repeat(touched, most), at])
        scores = np.concatenate([self.scores[touched, window].ravel(), scores])
        ids = np.concatenate([self.found[touched, window].ravel(), ids])
        order = np.lexsort((ids, -scores, at))
        at = at[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        best = rank < most
        self.scores[at[best], window, rank[best]] = scores[order][best]
        self.found[at[best], window, rank[best]] = ids[order][best]

    def descend(self, tree: pa.Table) -> None:
        """Search one tree, the nodes that promise the highest scores first."""
        values, ids, labels = _matrix(tree["values"]), tree["vec_id"].to_numpy(), tree["label"].to_numpy()
        radius, parent = tree["radius"].to_numpy(), tree["parent"].to_numpy()
        by_parent = np.argsort(parent, kind="stable")
        edges = np.searchsorted(parent[by_parent], np.arange(-1, len(parent) + 1))
        longest = (values.astype(float) ** 2).sum(axis=1).max()
        number = count()
        every = np.arange(len(self.ids))
        waiting = [(0.0, next(number), -1, every, np.full(len(every), np.inf), np.full(len(every), -np.inf))]
        while waiting:
            _, _, node, anchors, upper, lower = heapq.heappop(waiting)
            wanted = ((upper[:, None] >= self.least(anchors)) & (lower[:, None] <= self.high[anchors])).any(axis=1)
            anchors = anchors[wanted]
            if not len(anchors):
                continue
            children = by_parent[edges[node + 1] : edges[node + 2]]
            scores = exact_products(self.values[anchors], values[children])
            self.take(anchors, scores, ids[children], labels[children])
            for column in np.flatnonzero(radius[children] > 0):
                score, length, reach = scores[:, column], self.length[anchors], radius[children[column]]
                both = length**2 + longest
                away = np.sqrt(np.maximum(both - 2 * score, 0))
                spare = 1e-9 * both + 1
                upper = np.minimum(score + length * reach, (both - np.maximum(away - reach, 0) ** 2) / 2) + spare
                lower = np.maximum(score - length * reach, (both - (away + reach) ** 2) / 2) - spare
                heapq.heappush(waiting, (-upper.max(), next(number), int(children[column]), anchors, upper, lower))

    def results(self) -> pa.RecordBatch:
        at, window, rank = np.nonzero(self.scores > NOTHING)
        columns = [self.ids[at], window.astype(np.int32), self.found[at, window, rank], self.scores[at, window, rank]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor_id", "window", "found_id", "score"])


def best_in_windows(anchors: DataFrame, blocks: int, trees: DataFrame, groups: int, same_label: bool, most: int, least: int | None = None) -> DataFrame:
    """The ``most`` best candidates in each window of every anchor: (anchor_id, window, rank, found_id, score).

    ``anchors`` has vec_id, label, values and the upper ends ``high`` of its windows; they
    reach down to ``least`` percent of that, or without limit. Each task holds a block of
    anchors and reads the trees of one group in turn.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for part in by_task(batches):
            if part["shard"][0].as_py() < 0:
                if search:
                    yield search.results()
                search = Search(part, same_label, most, least)
            elif search:
                search.descend(part)
        if search:
            yield search.results()

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = anchors.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(-1).alias("shard"), F.lit(0).alias("place"), "vec_id", "label", "values", "high")
    dealt = trees.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), (F.col("shard") % groups).alias("group"), "*")
    tasks = asked.unionByName(dealt, allowMissingColumns=True).repartition(blocks * groups, "block", "group").sortWithinPartitions("block", "group", "shard", "place")
    found = tasks.mapInArrow(run, "anchor_id long, window int, found_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256, least: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in reach of the positive's score.

    ``vectors`` has vec_id, embedding and label; ``anchor`` says which rows are anchors. A
    component counts as the whole number below ``scale`` times its value, a score is an inner product, and of
    equal scores the smaller id comes first. Positives are an anchor's best other rows of
    its label. A negative scores at least ``least`` percent of the positive, and no more
    than it. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without negatives gives no row.

    Rows without id, label or vector, or with a component that is null, no number or beyond
    2**24 after scaling, take no part. Of rows that share an id the lowest by label and
    vector counts. Short vectors go on with zeros.
    """
    fitting = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"), scale, LARGEST))
    row = F.struct(F.col("label").cast("long").alias("label"), whole(F.col("embedding"), scale).alias("values"), anchor.alias("anchor"))
    kept = fitting.select(F.col("vec_id").cast("long").alias("vec_id"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    kept = materialize(kept, "candidates")
    rows, n_anchors, width = kept.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("values"))).first()
    filled = F.concat("values", F.array_repeat(F.lit(0), F.lit(max(width or 0, 1)) - F.size("values")))
    shards, blocks = -(-max(rows, 1) // TREE), -(-max(n_anchors, 1) // ANCHORS)
    groups = min(shards, GROUPS)
    shard = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int")
    kept = kept.withColumn("values", filled)
    trees = materialize(kept.select(shard.alias("shard"), "vec_id", "label", "values").groupBy("shard").applyInArrow(_plant, TREE_ROW), "cover_trees")

    anchors = kept.where("anchor").select("vec_id", "label", "values")
    everything = anchors.select("*", F.array(F.lit(-NOTHING)).alias("high"))
    best = materialize(best_in_windows(everything, blocks, trees, groups, True, positives), "positives")
    # One window for each positive; where there are fewer, the last ones are empty.
    of_anchor = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("best"))
    high = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("best", i)["score"], F.lit(NOTHING)))
    windows = anchors.join(of_anchor, "vec_id").select("vec_id", "label", "values", high.alias("high"))
    found = best_in_windows(windows, blocks, trees, groups, False, negatives, least)
    named = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
