"""Clusters of vectors around centroids, with the nearest centroid found by the threshold algorithm.

For each dimension the centroids are listed by their value there.  From a vector's own value the
search walks each list outward, both ways, and measures every centroid that it meets for the first
time.  Centroids that no list has shown yet are at least as far away as the lists' frontiers
together, so the search ends when that sum exceeds the best distance.  All arithmetic is exact, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.tables import load, stored

MOST = 1 << 26  # components beyond it could make squared distances overflow
FAR = np.int64(1 << 62)
ROWS = 1024


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point (the lower one in a tie) and its squared distance."""
    count, size = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T  # for each dimension, centroids by value
    values = np.take_along_axis(centroids.T, order, 1)
    at = np.stack([np.searchsorted(values[d], points[:, d]) for d in range(size)], axis=1)
    below, above = at - 1, at
    seen = np.zeros((len(points), count), dtype=bool)
    best, cluster = np.full(len(points), FAR), np.zeros(len(points), dtype=np.int64)
    open_rows, dims = np.arange(len(points)), np.arange(size)
    while len(open_rows):
        own, low, high = points[open_rows], below[open_rows], above[open_rows]
        down = np.where(low >= 0, own - values[dims, np.maximum(low, 0)], FAR)
        up = np.where(high < count, values[dims, np.minimum(high, count - 1)] - own, FAR)
        frontier = np.minimum(down, up)
        # a list that has shown all its centroids leaves none unseen
        going = (frontier < FAR).all(axis=1)
        going[going] = (frontier[going] ** 2).sum(axis=1) <= best[open_rows[going]]
        open_rows, low, high, lower = open_rows[going], low[going], high[going], (down <= up)[going]
        met = order[dims, np.where(lower, low, np.minimum(high, count - 1))]
        fresh = np.zeros((len(open_rows), count), dtype=bool)
        fresh[np.arange(len(open_rows))[:, None], met] = True
        fresh &= ~seen[open_rows]
        seen[open_rows] |= fresh
        row, centroid = np.nonzero(fresh)
        far = np.full(fresh.shape, FAR)
        far[row, centroid] = ((points[open_rows[row]] - centroids[centroid]) ** 2).sum(axis=1)
        closest = far.argmin(axis=1) if len(far) else np.zeros(0, dtype=np.int64)
        far = far[np.arange(len(far)), closest]
        better = (far < best[open_rows]) | ((far == best[open_rows]) & (closest < cluster[open_rows]))
        best[open_rows[better]], cluster[open_rows[better]] = far[better], closest[better]
        below[open_rows], above[open_rows] = low - lower, high + ~lower
    return cluster, best


def _points(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a batch's vectors, with the row at which each begins."""
    for begin in range(0, batch.num_rows, ROWS):
        part = batch.column("point").slice(begin, ROWS)
        yield begin, part.flatten().to_numpy().reshape(len(part), -1)


def assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every point."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, block in _points(batch):
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(begin, ROWS), *map(pa.array, nearest(block, centroids))],
                                                 names=["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster long, distance long")


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its points, rounded down; one without points stays.

    A task returns one row of sums for each cluster, and the driver gets as many rows in all as
    there are clusters.
    """
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for _, block in _points(batch):
                cluster, _ = nearest(block, centroids)
                np.add.at(sums, cluster, block)
                counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    total = points.mapInArrow(add, "cluster long, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)]).alias("sums"))
    centroids = centroids.copy()
    for row in total.collect():
        centroids[row["cluster"]] = np.array(row["sums"], dtype=np.int64) // row["n"]
    return centroids


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, point) of the vectors with ``size`` components, none null or not finite: floor(scale * x)."""
    known = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding")).where(
        (F.size("embedding") == size) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    scaled = known.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("point"))
    too_large = F.exists("point", lambda x: F.abs(x) > MOST)
    return scaled.withColumn("point", F.when(~too_large, F.col("point")).otherwise(
        F.raise_error(F.lit(f"a vector has a component beyond {MOST} / {scale}"))))


def clustered(vectors: DataFrame, count: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
              first: Column | None = None) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the final centroids.

    Vectors (vec_id, embedding) of another size, or with a null or non-finite component, are left out;
    very large components are an error.  Centroids start as the ``count`` vectors lowest in the order
    ``first`` (by default a hash of the id), or as all if there are fewer.  Each round moves every
    centroid to the mean of its vectors.  Repeated rows count each.
    """
    points = stored(whole_numbers(vectors, size, scale), "cluster-points")
    start = points.orderBy(first if first is not None else F.xxhash64("vec_id"), "vec_id", "point").limit(count).collect()
    centroids = np.array([row["point"] for row in start], dtype=np.int64).reshape(len(start), size)
    for _ in range(rounds if len(start) else 0):
        centroids = moved(points, centroids)
    return assigned(points, centroids), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding among 40, with the clusters' inertia and centroid digests."""
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = clustered(load(spark, folder, "embeddings"), first=start)
    found = stored(found, "clusters")
    digests = spark.createDataFrame([(i, ",".join(map(str, row))) for i, row in enumerate(centroids.tolist())], "cluster long, centroid string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    facts = sums.join(digests, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), F.sha2("centroid", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
