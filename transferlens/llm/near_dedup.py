"""Near-duplicate documents by SetSketch registers over word shingles.

A document is its set of word shingles.  Register i of its sketch is the
minimum over the set of an exponentially distributed hash, kept on a
logarithmic scale and truncated to a byte; sketches of parts merge by taking
maxima, and similar sets share many registers.  Registers alone are too coarse
to look for candidates: sets of like size share one in twenty by chance, so in
millions of documents chance would join most of them.  Bands are therefore made
from the untruncated minima, which only sets with a common shingle share.

1. Documents with the same set become one class.
2. Minima are banded; classes that share a band form a family.
3. Inside a family, in tiles of two blocks, the similarity of each pair is
   estimated by maximum likelihood from the registers jointly, and pairs that
   could reach the threshold are confirmed on the full sets.
4. Each tile returns a spanning forest of its links, never all pairs, and the
   links' connected components are the duplicate groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.components import connected_components
from transferlens.llm.staging import stage
from transferlens.llm.text_arrays import distinct_sets, find_words, hash_shingles, hash_words, mix, text_slices

BASE = 1.2  # registers grow by one as the minimum shrinks by this factor
RATE = 20.0
ROWS_PER_BAND = 6
MISSED = 1e-5  # chance that a pair right at the threshold shares no band
BLOCK = 256
PAIRS_AT_ONCE = 4096  # compared in one array operation; only the memory depends on it


def band_count(similarity: float) -> int:
    """Bands needed so that a pair of that similarity shares one, but for a chance of :data:`MISSED`."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(similarity, 0.99) ** ROWS_PER_BAND)))


def minima(values: np.ndarray, starts: np.ndarray, registers: int) -> np.ndarray:
    """The least of each of ``registers`` hashes (documents x registers) over sets of 64-bit hashes; the greatest value for empty sets."""
    full = np.diff(starts) > 0
    out = np.full((len(full), registers), np.iinfo(np.uint64).max)
    if not full.any():
        return out
    at = starts[:-1][full]
    seeds = mix(np.arange(1, 2 * registers + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    for i in range(registers):
        out[full, i] = np.minimum.reduceat((values ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1)), at)
    return out


def sketch(values: np.ndarray, starts: np.ndarray, registers: int) -> np.ndarray:
    """SetSketch registers (documents x registers, bytes) of sorted or unsorted sets of 64-bit hashes."""
    uniform = np.minimum((minima(values, starts, registers).astype(np.float64) + 0.5) / 2.0**64, 1 - 2.0**-53)
    scaled = np.clip(np.floor(1 - np.log(-np.log1p(-uniform) / RATE) / math.log(BASE)), 0, 255).astype(np.uint8)
    return np.where(np.diff(starts)[:, None] > 0, scaled, np.uint8(0))


def band_keys(least: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per document and band of minima."""
    weights = mix(np.arange(7, 7 + ROWS_PER_BAND, dtype=np.uint64)) | np.uint64(1)
    grouped = least.reshape(len(least), bands, ROWS_PER_BAND)
    return mix((mix(grouped * weights)).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of each text, in runs: (first row, values, starts)."""
    for texts in text_slices(column, lower=True):
        found = find_words(texts)
        yield texts.first, *distinct_sets(*hash_shingles(hash_words(texts, found), found.starts, words))


def describe_sets(documents: DataFrame, words: int, bands: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (two hashes of the whole set) and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, starts in shingle_sets(batch.column(1), words):
                sizes = np.diff(starts)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(k)), dtype=np.uint64)]) for k in (0, 1)]
                keys = band_keys(minima(values, starts, bands * ROWS_PER_BAND), bands)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(first, len(sizes)),
                        "n_shingles": sizes,
                        "key_a": (sums[0][starts[1:]] - sums[0][starts[:-1]]).view(np.int64),
                        "key_b": (sums[1][starts[1:]] - sums[1][starts[:-1]]).view(np.int64),
                        "bands": pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * bands, keys.ravel()),
                    }
                )

    schema = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def likely_similarity(ours: np.ndarray, theirs: np.ndarray, our_size: np.ndarray, their_size: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of every pair from both sketches and the set sizes.

    For sets with shares u and v of their union outside the other set, a
    register is larger in the first with chance p(u) = -log_b(1 - u (b-1)/b)
    (less the second's part), likewise for the second, and equal otherwise.
    The joint likelihood of the three counts is searched over a grid.
    """
    strip = max(1, PAIRS_AT_ONCE // max(1, len(theirs)))
    parts = [likely_in_strip(ours[i : i + strip], theirs, our_size[i : i + strip], their_size) for i in range(0, len(ours), strip)]
    return np.concatenate(parts) if parts else np.zeros((0, len(theirs)))


def likely_in_strip(ours: np.ndarray, theirs: np.ndarray, our_size: np.ndarray, their_size: np.ndarray) -> np.ndarray:
    """:func:`likely_similarity` in a few array operations, as most families have only a few members."""
    above = (ours[:, None] > theirs).sum(axis=2)
    below = (ours[:, None] < theirs).sum(axis=2)
    similarity = np.linspace(0, 1, 41)
    share = (our_size[:, None] / (our_size[:, None] + their_size))[..., None]
    curve = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE)
    p = np.clip(curve(np.clip(share - (1 - share) * similarity, 0, 1)), 1e-9, 1)
    q = np.clip(curve(np.clip((1 - share) - share * similarity, 0, 1)), 1e-9, 1)
    equal = ours.shape[1] - above - below
    likelihood = above[..., None] * np.log(p) + below[..., None] * np.log(q) + equal[..., None] * np.log(np.clip(1 - p - q, 1e-9, 1))
    return similarity[likelihood.argmax(axis=2)]


def shared_counts(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of every pair, from the values that occur on both sides."""
    a, b = np.concatenate(sets), np.concatenate(others)
    common = np.intersect1d(a, b)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    col = np.repeat(np.arange(len(others)), [len(x) for x in others])
    total = np.zeros((len(sets), len(others)), np.float32)
    place_a, place_b = np.searchsorted(common, a), np.searchsorted(common, b)
    in_a = (place_a < len(common)) & (common[np.minimum(place_a, len(common) - 1)] == a) if len(common) else np.zeros(len(a), bool)
    in_b = (place_b < len(common)) & (common[np.minimum(place_b, len(common) - 1)] == b) if len(common) else np.zeros(len(b), bool)
    row, place_a, col, place_b = row[in_a], place_a[in_a], col[in_b], place_b[in_b]
    for start in range(0, len(common), 4096):
        left = np.zeros((len(sets), 4096), np.float32)
        right = np.zeros((len(others), 4096), np.float32)
        pick = (place_a >= start) & (place_a < start + 4096)
        left[row[pick], place_a[pick] - start] = 1
        pick = (place_b >= start) & (place_b < start + 4096)
        right[col[pick], place_b[pick] - start] = 1
        total += left @ right.T
    return total.astype(np.int64)


def spanning_forest(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges (node, smallest node reached) of the graph with adjacency matrix ``linked``."""
    label = ids.copy()
    while True:
        least = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        following = np.minimum(label, least)
        if (following == label).all():
            return [(int(a), int(b)) for a, b in zip(ids, label, strict=True) if a != b]
        label = following


def links_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """The spanning forest of one tile's confirmed links."""
    ids = tile.column("node").to_numpy()
    _, once = np.unique(ids, return_index=True)
    tile, ids = tile.take(once), ids[once]
    sides = tile.column("side").to_numpy()
    registers = np.frombuffer(b"".join(tile.column("registers").to_pylist()), np.uint8).reshape(len(ids), -1)
    sets = [np.frombuffer(x, np.uint64) for x in tile.column("members").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    first = np.flatnonzero(sides == 0)
    second = np.flatnonzero(sides == 1) if (sides == 1).any() else first
    linked = np.zeros((len(ids), len(ids)), bool)
    if len(first) and len(second):
        estimate = likely_similarity(registers[first], registers[second], sizes[first], sizes[second])
        target = percent / 100
        near = estimate >= target - 6 * math.sqrt(target * (1 - target) / registers.shape[1]) - 0.025
        rows, cols = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if len(rows):
            first, second = first[rows], second[cols]
            shared = shared_counts([sets[i] for i in first], [sets[i] for i in second])
            union = sizes[first][:, None] + sizes[second][None, :] - shared
            confirmed = 100 * shared >= percent * union
            linked[np.ix_(first, second)] = confirmed
            linked |= linked.T
    edges = spanning_forest(ids, linked)
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links) and kept (doc_id = component_id), one row per input row.  Words
    compare with A to Z lower-cased; with fewer than ``words`` words the whole
    sequence is one shingle.  Null, empty and blank texts have no shingles and
    are linked with nothing.  A row with a null doc_id is linked with nothing
    and has a null component_id and kept true.  Rows that repeat a doc_id are
    judged by their own text.  An empty table gives an empty result; other
    columns are ignored.

    Rows that leave a task grow with the documents, also in large groups; the
    comparisons inside a family of *different* near copies grow with the
    square of its size, spread over tiles of at most two blocks.
    """
    bands = band_count(percent / 100)
    described = stage(describe_sets(documents, words, bands), "sets")
    key = ["key_a", "key_b", "n_shingles"]
    classes = stage(
        described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*key)
        .agg(F.min(F.struct("doc_id", "bands")).alias("least"))
        .select(*key, F.col("least.doc_id").alias("node"), F.col("least.bands").alias("bands")),
        "classes",
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most")).filter("b < most")
    shared = shared.select(F.struct("band").alias("key"), "b")
    members = banded.select(F.struct("band").alias("key"), F.col("node").alias("a")).join(shared, "key").select("a", "b")
    families = stage(connected_components(members), "families")

    blocks = families.groupBy(F.col("component").alias("family")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        families.withColumn("key", F.struct("component"))
        .join(blocks.withColumn("key", F.struct(F.col("family").alias("component"))), "key")
        .select("node", "family", "blocks", F.expr("int(pmod(xxhash64(node), blocks))").alias("block"))
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).join(placed, "node")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, starts in shingle_sets(batch.column("text"), words):
                registers = sketch(values, starts, bands * ROWS_PER_BAND)
                count = len(starts) - 1
                rows = batch.slice(first, count)
                yield pa.record_batch(
                    {name: rows.column(name) for name in ("node", "family", "blocks", "block")}
                    | {
                        "registers": pa.array([x.tobytes() for x in registers], pa.binary()),
                        "members": pa.array([values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                    }
                )

    prepared = texts.mapInArrow(prepare, "node long, family long, blocks int, block int, registers binary, members binary")
    tiles = prepared.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "family",
        F.least("block", "other").alias("row"),
        F.greatest("block", "other").alias("col"),
        F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"),
        "node", "registers", "members",
    )
    links = tiles.groupBy("family", "row", "col").applyInArrow(lambda tile: links_in_tile(tile, percent), "a long, b long")
    groups = connected_components(links)
    component = classes.join(groups, "node", "left").select(
        F.struct(*key).alias("key"), F.coalesce("component", "node").alias("component")
    )
    return (
        described.select("doc_id", "n_shingles", F.struct(*key).alias("key"))
        .join(component, "key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component"),
        )
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"),
        )
    )
