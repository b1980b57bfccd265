"""Centroid clustering of vectors with distance bounds that remember past centroids.

Every vector keeps, for each centroid, the distance at its last evaluation and
the round of that evaluation.  The centroids of all rounds are kept too, so a
stored distance is loosened by how far the centroid has moved *in total* since
then (a centroid that wanders back loosens nothing), not by the sum of its
steps.  Only centroids whose loosened distance could still beat the assigned
one are evaluated again, exactly and in whole numbers.

Each round is one pass over the vectors, written with their bounds, from which
the next round starts; lost tasks redo only their part of one round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.staging import discard, stage

SCALE = 1024  # a component's unit is 1 / SCALE
LARGEST = 1 << 27  # components beyond this have squared distances that 64 bits can't hold


def whole_number_points(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """(vec_id, point): the usable vectors in units of 1 / :data:`SCALE`."""
    usable = f"size(embedding) = {dimensions} AND forall(embedding, x -> coalesce(NOT isnan(x) AND abs(x) * {SCALE}D < {LARGEST}D, false))"
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return vectors.filter(usable).select("vec_id", F.expr(f"transform(embedding, x -> int(floor(x * {SCALE}D)))").alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose seeded id hashes are smallest, in the order of their hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.point for row in points.orderBy(draw, "point").limit(clusters).collect()], np.int64)


def squared_distances(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    difference = points - centroid
    return np.einsum("ij,ij->i", difference, difference)


def reassign(
    points: np.ndarray, cluster: np.ndarray, known: np.ndarray, evaluated: np.ndarray, centroids: np.ndarray, drift: np.ndarray, now: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest centroid of every point; returns it and the squared distance to it.

    ``known`` (points x centroids) are distances as of the rounds in
    ``evaluated``, ``drift[t, j]`` is how far centroid j now is from where it
    was in round t.  Both tables are brought up to date for what is evaluated.
    """
    rows = np.arange(len(points))
    squares = np.full(known.shape, np.iinfo(np.int64).max)

    def evaluate(pick: np.ndarray, j: int) -> None:
        squares[pick, j] = squared_distances(points[pick], centroids[j])
        known[pick, j] = np.sqrt(squares[pick, j])
        evaluated[pick, j] = now

    for j in range(len(centroids)):
        evaluate(np.flatnonzero(cluster == j), j)
    nearest = known[rows, cluster]
    least = known - drift[evaluated, np.arange(len(centroids))]
    open_pairs = least <= nearest[:, None] + 1e-6 * (1 + nearest[:, None])  # room for rounding
    open_pairs[rows, cluster] = False
    for j in range(len(centroids)):
        evaluate(np.flatnonzero(open_pairs[:, j]), j)
    cluster = squares.argmin(axis=1)  # the first of equally near ones
    return cluster, squares[rows, cluster]


def cluster_sums(points: np.ndarray, cluster: np.ndarray, distance: np.ndarray, clusters: int) -> np.ndarray:
    """Per cluster the number of its points, the sum of distances and the sums of the components, one after the other."""
    sums = np.zeros((clusters, 2 + points.shape[1]), np.int64)
    order = np.argsort(cluster, kind="stable")
    found, first = np.unique(cluster[order], return_index=True)
    whole = np.column_stack([np.ones(len(points), np.int64), distance, points])[order]
    sums[found] = np.add.reduceat(whole, first, axis=0)
    return sums.ravel()


def assign_all(rows: DataFrame, history: list[np.ndarray]) -> tuple[DataFrame, np.ndarray]:
    """One pass: every point to its nearest centroid of the last round in ``history``.

    Returns the staged points with their bounds, and the clusters' sums.  In
    the table, the first row of each batch carries the batch's sums.
    """
    centroids, now = history[-1], len(history) - 1
    drift = np.array([np.sqrt([squared_distances(old[j : j + 1], centroids[j])[0] for j in range(len(centroids))]) for old in history])
    started = "cluster" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (count := len(batch)):
                continue
            points = batch.column("point").flatten().to_numpy().reshape(count, -1).astype(np.int64)
            if started:
                cluster = batch.column("cluster").to_numpy()
                known = batch.column("known").flatten().to_numpy().reshape(count, -1).copy()
                evaluated = batch.column("evaluated").flatten().to_numpy().reshape(count, -1).copy()
            else:
                cluster, known = np.zeros(count, np.int64), np.zeros((count, len(centroids)))
                evaluated = np.zeros(known.shape, np.int16)
            cluster, distance = reassign(points, cluster, known, evaluated, centroids, drift, now)
            ends = np.arange(count + 1, dtype=np.int32) * len(centroids)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id"),
                    "point": batch.column("point"),
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                    "known": pa.ListArray.from_arrays(ends, known.ravel()),
                    "evaluated": pa.ListArray.from_arrays(ends, evaluated.ravel()),
                    "sums": pa.array([cluster_sums(points, cluster, distance, len(centroids)), *[None] * (count - 1)], pa.list_(pa.int64())),
                }
            )

    schema = "vec_id long, point array<int>, cluster int, distance long, known array<double>, evaluated array<short>, sums array<long>"
    assigned = stage(rows.mapInArrow(run, schema), "assigned")
    totals = assigned.filter("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value"))
    sums = np.zeros(len(centroids) * (2 + centroids.shape[1]), np.int64)
    for place, total in totals.collect():  # clusters x (dimensions + 2) numbers
        sums[place] = total
    return assigned, sums.reshape(len(centroids), -1)


def cluster_vectors(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64) -> DataFrame:
    """Cluster vectors (vec_id, embedding) around ``clusters`` centroids by squared Euclidean distance.

    Components are taken in whole units of 1 / 1024, rounded down, so results
    are exact and the same on any cluster.  The first centroids are the vectors
    with the smallest seeded hashes of their ids.  In each of ``rounds`` rounds
    every vector joins its nearest centroid (ties: the smaller number), which
    then moves to the mean of its vectors, rounded down; one without vectors
    stays.  At the end the vectors are assigned once more.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256 (of
    the centroid's components joined by commas).  Vectors that are null or have
    another length, or a null, non-finite or very large component (131,072 or
    more) are left out.  Repeated rows count each; a null vec_id is like an
    empty one.  With fewer vectors than ``clusters`` there are fewer centroids;
    an empty table gives an empty result; other columns are ignored.
    """
    points = stage(whole_number_points(embeddings, dimensions), "points")
    history = [first_centroids(points, clusters, seed)]
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(history[0]):
        return embeddings.sparkSession.createDataFrame([], result)
    current, sums = assign_all(points, history)
    discard(points)
    for _ in range(rounds):
        counts = np.maximum(sums[:, :1], 1)
        history.append(np.where(sums[:, :1] > 0, sums[:, 2:] // counts, history[-1]))
        previous = current
        current, sums = assign_all(previous, history)
        discard(previous)
    inertia = sums[:, 1].tolist()
    centres = [
        (j, inertia[j], sum(inertia), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for j, centroid in enumerate(history[-1].tolist())
    ]
    about = embeddings.sparkSession.createDataFrame(centres, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return current.join(F.broadcast(about), "cluster").select(*(x.split()[0] for x in result.split(", ")))
