"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Vectors are scaled to length 1 and turned onto their principal axes, so most
of a product is in its first dimensions.  Each label's vectors are dealt into
blocks, and a task compares two blocks: it adds up the products dimension
group by dimension group and drops vectors as soon as what is left, at most
the product of the remaining norms, cannot bring any pair to the threshold.
A tile returns link counts and a spanning forest, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.components import connected_components
from transferlens.llm.staging import stage

BLOCK = 1024
GROUPS = (8, 16, 32)  # dimensions after which hopeless vectors are dropped


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of length 1; shorter vectors count as ending in zeros."""
    length = np.asarray(column.value_lengths())
    values = np.asarray(column.flatten()).astype(np.float64)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), length), np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)] = values
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), 1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of the ``embedding`` column, strongest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = as_matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(width * width), "value": total.ravel()})

    sums = vectors.select("embedding").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(width * width)
    for cell, value in sums.collect():  # width squared rows
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose product is at least ``threshold``."""
    width = left.shape[1]
    rest = [np.sqrt(np.maximum(0, np.cumsum(side[:, ::-1] ** 2, axis=1)[:, ::-1])) for side in (left, right)]
    rows, cols = np.arange(len(left)), np.arange(len(right))
    total = np.zeros((len(left), len(right)))
    begin = 0
    for end in [*(g for g in GROUPS if g < width), width]:
        total += left[rows, begin:end] @ right[cols, begin:end].T
        if end < width:
            alive = total + rest[0][rows, end][:, None] * rest[1][cols, end][None, :] >= threshold - 1e-9
            keep_rows, keep_cols = alive.any(axis=1), alive.any(axis=0)
            rows, cols, total = rows[keep_rows], cols[keep_cols], total[np.ix_(keep_rows, keep_cols)]
        begin = end
    a, b = np.nonzero(total >= threshold)
    return rows[a], cols[b]


def compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Per vector with a link in the tile: how many vectors it links to, and the smallest id it reaches."""
    ids, sizes = tile.column("node").to_numpy(), tile.column("copies").to_numpy()
    vectors = np.frombuffer(b"".join(tile.column("vector").to_pylist()), np.float64).reshape(len(ids), -1)
    sides = tile.column("side").to_numpy()
    first, second = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    same = tile.column("row")[0].as_py() == tile.column("col")[0].as_py()
    second = first if same else second
    if not len(first) or not len(second):
        return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "least": pa.array([], pa.int64())})
    a, b = linked_pairs(vectors[first], vectors[second], threshold)
    a, b = first[a], second[b]
    a, b = a[a != b], b[a != b]
    links = np.bincount(a, sizes[b], len(ids))
    if not same:
        links += np.bincount(b, sizes[a], len(ids))
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        if (before == least).all():
            break
    found = links > 0
    return pa.table({"node": ids[found], "links": links[found].astype(np.int64), "least": least[found]})


def similar_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable, itself included) and
    kept (vec_id = component_id).  A vector that is null, empty, all zeros or
    holds a null or non-finite component links with nothing, and so does one
    with a null label.  Shorter vectors count as ending in zeros.  A row with
    a null vec_id links with nothing and has a null component_id.  Repeated
    rows count as vectors of their own.  An empty table gives an empty result;
    other columns are ignored.

    Equal vectors are compared once.  The comparisons, though not the rows
    that leave a task, grow with the square of a label's different vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    sound = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = stage(
        rows.filter("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    width = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    axes = principal_axes(classes, width)
    blocks = classes.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = classes.withColumn("key", F.struct("label")).join(blocks.select(F.struct("label").alias("key"), "blocks"), "key")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = as_matrix(batch.column("embedding"), width) @ axes
            names = ("label", "blocks", "node", "copies")
            yield pa.record_batch({n: batch.column(n) for n in names} | {"vector": pa.array([v.tobytes() for v in turned], pa.binary())})

    kind = classes.schema["label"].dataType.simpleString()
    turned = placed.select("label", "blocks", "node", "copies", "embedding").mapInArrow(
        turn, f"label {kind}, blocks int, node long, copies long, vector binary"
    )
    turned = turned.withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tiles = turned.select(
        "label",
        F.least("block", "other").alias("row"),
        F.greatest("block", "other").alias("col"),
        F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"),
        "node", "copies", "vector",
    )
    compared = stage(tiles.groupBy("label", "row", "col").applyInArrow(lambda t: compare_tile(t, threshold), "node long, links long, least long"), "links")
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(links, "node", "left").join(groups, "node", "left").select(
        F.struct("label", "embedding").alias("key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    keyed = rows.withColumn("key", F.when(F.col("sound"), F.struct("label", "embedding")))
    return keyed.join(known, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )
