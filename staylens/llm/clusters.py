"""Clusters of embeddings around centroids (k-means), exact to the last bit.

Components are whole numbers, and a vector is held as bit planes: plane p is one 64-bit
word with bit p of all 64 components. The product of two vectors is then a weighted sum of
the bits that their planes share, and a sum of vectors is a weighted count of bits. So
neither assignments nor centroids depend on the order in which machines add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.settings import small_table
from staylens.llm.vectors import usable, whole
from staylens.session import materialize
from staylens.sources.tables import read_table

SIZE = 64  # components of a vector, bits of a word
LARGEST = 2**27  # of a scaled component: squared distances then fit 64 bits


def plane_weights(planes: int) -> list[int]:
    """What a bit of each plane counts, in two's complement."""
    return [*(2**p for p in range(planes - 1)), -(2 ** (planes - 1))]


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The planes of vectors, a row each: one word for each plane."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of vectors and others, whose last axis is the plane."""
    weights = plane_weights(vectors.shape[-1])
    found = np.int64(0)
    for i, weight in enumerate(weights):
        for j, other in enumerate(weights):
            found = found + np.bitwise_count(vectors[..., i] & others[..., j]) * np.int64(weight * other)
    return found


def component_sums(vectors: np.ndarray) -> np.ndarray:
    """The sum of all vectors."""
    bits = np.unpackbits(np.ascontiguousarray(vectors).view(np.uint8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64).reshape(-1, SIZE)
    return np.array(plane_weights(len(counts))) @ counts


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller of two as near, and the squared distance to it."""
    crossed = products(vectors[:, None], centroids[None])
    distances = products(vectors, vectors)[:, None] - 2 * crossed + products(centroids, centroids)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _words(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u8").reshape(-1, planes)


def packed(vectors: DataFrame, planes: int) -> DataFrame:
    """(vec_id, planes) from (vec_id, values)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = bit_planes(batch.column(1).flatten().to_numpy().reshape(-1, SIZE), planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in words], pa.binary())], names=["vec_id", "planes"])

    key = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "values").mapInArrow(run, f"vec_id {key}, planes binary")


def moved(vectors: DataFrame, centroids: np.ndarray, planes: int) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    at = bit_planes(centroids, planes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((len(at), SIZE), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        for batch in batches:
            words = _words(batch.column(0), planes)
            cluster, _ = nearest(words, at)
            sizes += np.bincount(cluster, minlength=len(at))
            for k in np.unique(cluster):
                sums[k] += component_sums(words[cluster == k])
        k, component = np.divmod(np.arange(sums.size), SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(component), pa.array(sizes[k]), pa.array(sums.ravel())], names=["cluster", "component", "size", "total"])

    parts = vectors.select("planes").mapInArrow(run, "cluster long, component long, size long, total long")
    means = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(F.sum("size").alias("size"), F.sum("total").alias("total")).where("size > 0").collect():
        means[row["cluster"], row["component"]] = row["total"] // row["size"]
    return means


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Nearest of ``clusters`` centroids for every vector of ``vectors`` (vec_id, embedding).

    A component counts as the whole number below ``scale`` times its value. Vectors take
    part if they have 64 components, all of them numbers and none beyond 2**27 after
    scaling. The first centroids are the vectors whose ids come first by a seeded hash;
    then ``rounds`` times all vectors go to the nearest centroid and every centroid to the
    mean of its vectors. Returns vec_id, cluster, the squared ``distance``, its sum over
    the cluster (``cluster_inertia``) and over all (``inertia``), null if that exceeds 64 bits, and
    a digest of the cluster's final centroid. Repeated rows count as vectors, and come back,
    each for itself; a null id starts no cluster before others. Fewer vectors than clusters
    start fewer.
    """
    fitting = (F.size("embedding") == SIZE) & usable(F.col("embedding"), scale, LARGEST)
    kept = materialize(vectors.where(fitting).select("vec_id", whole(F.col("embedding"), scale).alias("values")), "whole_vectors")
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(turn.asc_nulls_last(), "vec_id", "values").limit(clusters).collect()
    centroids = np.array([row["values"] for row in first], dtype=np.int64).reshape(-1, SIZE)
    if not first:
        columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return kept.select("vec_id", F.from_json(F.lit("{}"), columns).alias("none")).select("vec_id", "none.*")

    largest = kept.agg(F.max(F.greatest(F.array_max("values"), -F.array_min("values")))).first()[0]
    planes = int(largest).bit_length() + 1
    words = materialize(packed(kept, planes), "bit_planes")
    for _ in range(rounds):
        centroids = moved(words, centroids, planes)

    at = bit_planes(centroids, planes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_words(batch.column(1), planes), at)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    key = kept.schema["vec_id"].dataType.simpleString()
    assigned = materialize(words.mapInArrow(run, f"vec_id {key}, cluster int, distance long"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = None if None in sums.values() or sum(sums.values()) >= 2**63 else sum(sums.values())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = small_table(kept.sparkSession, ["cluster", "cluster_inertia", "inertia", "centroid_sha256"], [(k, sums[k], total, digests[k]) for k in sorted(sums)])
    about = about.select("cluster", F.col("cluster_inertia").cast("long"), F.col("inertia").cast("long"), "centroid_sha256")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return clustered(read_table(spark, data_dir, "embeddings"))
