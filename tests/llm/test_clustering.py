"""Clustering with remembered centroids against plain rounds over all distances."""

import hashlib

import numpy as np
import pytest

from transferlens.llm.clustering import cluster_vectors, reassign, squared_distances

VECTORS = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(ids, vectors, clusters, rounds, seed):
    points = np.floor(np.array(vectors) * 1024).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[order[:clusters]]
    for turn in range(rounds + 1):
        distance = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if turn == rounds:
            return centroids, nearest, distance.min(axis=1)
        centroids = np.array([points[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c for j, c in enumerate(centroids)])


@pytest.mark.parametrize("spread", [0.0, 0.02, 1.0])
def test_clusters_equal_plain_rounds(spark, spread):
    rng = np.random.default_rng(5)
    vectors = (rng.integers(-2, 3, (300, 4)) + rng.normal(0, spread, (300, 4))).tolist()
    ids = [i // 2 for i in range(300)]  # every id twice
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan"), 0.0, 0.0, 0.0]), (903, [1.0]), (904, []), (905, [1e300, 0.0, 0.0, 0.0])]
    rows = [(i, v, "other") for i, v in [*zip(ids, vectors, strict=True), *odd]]
    got = cluster_vectors(spark.createDataFrame(rows, VECTORS), clusters=5, rounds=6, dimensions=4).collect()
    centroids, nearest, distance = plain_clusters(ids, vectors, 5, 6, 3)
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [
        (i, j, d, distance[nearest == j].sum(), distance.sum(), prints[j]) for i, j, d in zip(ids, nearest.tolist(), distance.tolist(), strict=True)
    ]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_fewer_vectors_than_clusters_and_none(spark):
    one = cluster_vectors(spark.createDataFrame([(None, [0.5, 0.5], "x")], VECTORS), dimensions=2).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in one] == [(None, 0, 0)]
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_only_centroids_that_could_win_are_evaluated_again():
    """A centroid far away keeps its old distance; one that came back to its old place loosens nothing."""
    points = np.array([[0], [10]])
    centroids = np.array([[0], [10], [1000]])
    known = np.abs(points - centroids.T).astype(float)
    evaluated = np.zeros((2, 3), np.int16)
    drift = np.zeros((3, 3))
    drift[0, 0] = drift[1, 2] = 400.0
    nearest, distance = reassign(points, np.array([0, 1]), known, evaluated, centroids, drift, 2)
    assert nearest.tolist() == [0, 1] and distance.tolist() == [0, 0]
    assert evaluated.tolist() == [[2, 0, 0], [2, 2, 0]]
    assert squared_distances(points, centroids[1]).tolist() == [100, 0]
