"""Clusters of vectors around centroids, by whole numbers, so that every run agrees.

The nearest centroid is found by the threshold algorithm: each dimension lists the
centroids by value, and a vector walks outwards from its own value in all lists at once.
A centroid that no list has reached yet is at least as far away as the frontiers of all
lists together, so the walk ends once those lie beyond the best centroid met.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
STEPS = 256       # whole numbers to a unit of a component
LARGEST = 2**27   # beyond it, squared distances would not fit a long
FAR = np.iinfo(np.int64).max


def is_whole(vector: Column, dimensions: int) -> Column:
    """Whether a vector has all its components, each a finite number."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of integers, ``STEPS`` to a unit, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * STEPS), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dimensions)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its
    squared distance."""
    k, dimensions = centroids.shape
    lists = np.argsort(centroids, axis=0, kind="stable")  # centroid numbers by value, one list a dimension
    values = np.take_along_axis(centroids, lists, axis=0)
    found, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    dims = np.arange(dimensions)
    for start in range(0, len(vectors), 2048):
        rows = np.arange(start, min(start + 2048, len(vectors)))
        high = np.stack([np.searchsorted(values[:, d], vectors[rows, d]) for d in dims], axis=1)
        low = high - 1
        met = np.full((len(rows), k), FAR)  # exact distances of the centroids met so far
        while len(rows):
            own = vectors[rows]
            below = np.where(low >= 0, own - values[np.maximum(low, 0), dims], FAR)
            above = np.where(high < k, values[np.minimum(high, k - 1), dims] - own, FAR)
            down = below <= above
            reached = np.zeros((len(rows), k), bool)
            reached[np.arange(len(rows))[:, None], lists[np.where(down, low, high), dims]] = True
            row, centroid = np.nonzero(reached & (met == FAR))
            apart = own[row] - centroids[centroid]
            met[row, centroid] = np.einsum("ij,ij->i", apart, apart)
            frontier = np.minimum(below, above)
            best = met.min(axis=1)
            done = (np.einsum("ij,ij->i", frontier, frontier) > best) | (met < FAR).all(axis=1)
            found[rows[done]], distance[rows[done]] = met[done].argmin(axis=1), best[done]
            rows, met, low, high, down = (x[~done] for x in (rows, met, low, high, down))
            low, high = low - down, high + ~down
    return found, distance


def _totals(kept: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """How many vectors each centroid is nearest to, and their sum. Every task adds up its
    own vectors, so that one row per centroid and task is shuffled."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = whole_numbers(batch.column(1), centroids.shape[1])
            cluster, _ = nearest(vectors, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0)
        yield pa.record_batch([pa.array(np.flatnonzero(count)), pa.array(count[count > 0]),
                               pa.array(list(total[count > 0]), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    sums = [F.sum(F.col("total")[d]).alias(str(d)) for d in range(centroids.shape[1])]
    rows = (kept.mapInArrow(add, "cluster long, n long, total array<long>")
            .groupBy("cluster").agg(F.sum("n"), *sums).collect())  # at most one per centroid
    return {r[0]: (r[1], np.array(r[2:], np.int64)) for r in rows}


def centroid_clusters(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                      seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """For each of ``vectors`` (vec_id, embedding): vec_id, the ``cluster`` of its nearest
    centroid and the squared ``distance``, in steps of 1/256; and the centroids, one a row.

    Vectors with another number of components, or with a null, NaN or infinite one, are
    left out. Components beyond 524,288 count as that. The first centroids are the ``k``
    vectors (or all, if fewer) whose vec_ids have the smallest hashes. Each round moves
    them to the mean of their vectors, rounded down; one without vectors stays. Rows that
    repeat a vec_id count one by one, those without one start no centroid before others.
    """
    kept = vectors.where(is_whole(F.col("embedding"), dimensions)).select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "embedding").limit(k).select("embedding").toArrow()
    centroids = whole_numbers(first.column(0).combine_chunks(), dimensions)
    for _ in range(rounds if len(centroids) else 0):
        for cluster, (count, total) in _totals(kept, centroids).items():
            centroids[cluster] = total // count

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(whole_numbers(batch.column(1), dimensions), centroids)
            yield pa.record_batch([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    return kept.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        assign, "vec_id long, cluster int, distance long"), centroids


def vector_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, how tight its cluster and the whole are (sums of
    squared distances), and the SHA-256 of the cluster's centroid."""
    found, centroids = centroid_clusters(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    found = stored(found, "vector-clusters")
    names = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = found.agg(F.sum("distance")).scalar()
    about = inertia.join(named, "cluster").withColumn("inertia", whole)  # a row per centroid
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
