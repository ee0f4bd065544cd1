"""Clusters of embeddings around integer centroids, found by a bisector tournament.

Components become whole numbers, so every step is exact and reruns agree. For two
centroids the points nearer to the one lie on one side of a plane; its integer
normal and threshold are computed once for each pair. A vector then plays k - 1
sign tests: the winner so far meets the next centroid, and a tie goes to the
smaller number. Only the distance to the last winner is computed. Each round
reads the vectors once and returns one sum for each centroid and dimension, so
what reaches the driver depends on the number of centroids alone.

Defined cases: vectors that are null, of another length, or hold null or
non-finite components are left out, as are those with a component of a million
or more, whose distances would not fit 64 bits; repeated rows count as vectors of
their own; with fewer vectors than centroids, there are as many centroids as
vectors; an empty table gives an empty result; only the id and the vector are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.llm.common import read_table
from cargoscope.session import stored

CENTROIDS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1
# Scaled components below this size keep every product and sum within 64 bits.
LARGEST = 1 << 26


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For centroids i and j, x is nearer to j just when ``normals[i, j] @ x > thresholds[i, j]``."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point, the smaller one of equals, and the squared distance."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", points, normals[winner, rival])
        winner[side > thresholds[winner, rival]] = rival
    return winner, ((points - centroids[winner]) ** 2).sum(axis=1)


def whole_numbers(column: pa.Array, dimensions: int) -> np.ndarray:
    """Scaled and rounded down vectors, one in each row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, dimensions)


def _assign(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(whole_numbers(batch.column(1), centroids.shape[1]), centroids)
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    return assign


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and component sums of each cluster; one batch stays far within 64 bits."""
        for batch in batches:
            points = whole_numbers(batch.column(1), centroids.shape[1])
            cluster, _ = nearest(points, centroids)
            for number in np.unique(cluster):
                own = points[cluster == number]
                totals = own.sum(axis=0)
                size = len(totals)
                columns = [np.full(size, number), np.arange(size), np.full(size, len(own)), totals]
                yield pa.record_batch([pa.array(c) for c in columns], ["cluster", "place", "members", "total"])

    return sums


def usable_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part."""
    size = F.coalesce(F.size("embedding"), F.lit(0))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * SCALE >= LARGEST - 1))
    return vectors.select("vec_id", "embedding").where((size == dimensions) & ~bad)


def final_centroids(
    points: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED
) -> np.ndarray:
    """Centroids after all rounds; they start as the vectors with the smallest hashes of seed and id."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "embedding").limit(count).select("embedding").collect()
    start = pa.array([r["embedding"] for r in first], pa.list_(pa.float64()))
    centroids = whole_numbers(start, dimensions)
    for _ in range(rounds if len(first) else 0):
        parts = points.mapInArrow(_sums(centroids), "cluster long, place long, members long, total long")
        sums = parts.groupBy("cluster", "place").agg(
            F.sum("members").alias("members"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        )
        for row in sums.collect():
            centroids[row["cluster"], row["place"]] = int(row["total"]) // row["members"]
    return centroids


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector."""
    fields = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    return points.mapInArrow(_assign(centroids), T.StructType([points.schema["vec_id"], *fields]))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and inertia of every usable embedding, with a digest of its centroid."""
    points = usable_vectors(read_table(spark, folder, "embeddings"))
    centroids = final_centroids(points)
    assigned = stored(assign_clusters(points, centroids), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid, so the small side never grows with the vectors.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
