"""The bisector tournament against a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cargoscope.llm import bisector_clusters as bc

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _plain(rows, count, rounds):
    """Exact clusters of (id, vector) rows by comparing every distance, in Python's whole numbers."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())[:count]
    centroids = [list(p) for _, p in first]

    def assign():
        out = []
        for i, p in points:
            distances = [sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids]
            out.append((i, distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            own = [p for (_, p), (_, cluster, _) in zip(points, found, strict=True) if cluster == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assign(), centroids


def test_clusters_match_a_plain_search(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(300, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None] * 3), (904, [float("nan")] * 6), (905, [1e300] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows, *odd]], SCHEMA).repartition(5)
    points = bc.usable_vectors(table, 6)
    centroids = bc.final_centroids(points, 9, 3, 6)
    expected, plain = _plain(rows, 9, 3)
    assert centroids.tolist() == plain
    assert sorted(map(tuple, bc.assign_clusters(points, centroids).collect())) == sorted(expected)


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[2, 0], [0, 0], [0, 0], [1, 5]])
    winner, distance = bc.nearest(np.array([[1, 0], [0, 0], [1, 4]]), centroids)
    assert winner.tolist() == [0, 1, 3] and distance.tolist() == [1, 0, 1]


def test_few_and_no_vectors(spark):
    few = bc.usable_vectors(spark.createDataFrame([(1, [0.5, 1.0], "x"), (2, [9.0, 1.0], "x")], SCHEMA), 2)
    found = bc.assign_clusters(few, bc.final_centroids(few, 16, 3, 2)).collect()
    assert {r.distance for r in found} == {0} and {r.cluster for r in found} == {0, 1}
    none = bc.usable_vectors(spark.createDataFrame([], SCHEMA))
    assert bc.assign_clusters(none, bc.final_centroids(none)).count() == 0


def test_report_on_stored_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in bc.read_table(spark, sf001, "embeddings").collect()]
    rows = [(i, v) for i, v in rows if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()]
    expected, centroids = _plain(rows, 16, 3)
    found = bc.clustered_embeddings(spark, sf001).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(expected)
    for r in found:
        assert r.inertia == sum(d for *_, d in expected)
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
