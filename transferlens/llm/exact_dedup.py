"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is its UTF-8 bytes read as the digits of a number in a
fixed base, modulo two primes.  Chunks are hashed side by side and combined
left to right: ``hash(left + right) = hash(left) * base ** len(right) +
hash(right)``.  So a huge document is never multiplied out in one piece, and
parts hashed apart give the same fingerprint.

Equal fingerprints only nominate copies.  Every nominee is then compared with
its group's first document chunk by chunk; texts that turn out to differ are
grouped again under another base.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.staging import stage
from transferlens.llm.text_arrays import text_slices

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
CHUNK = 4096  # bytes hashed in one step: 255 * prime * CHUNK stays below 2 ** 63
COMPARED = 1 << 16  # characters compared in one row


def powers(base: int, prime: int) -> np.ndarray:
    """base ** 0 to base ** CHUNK, modulo prime."""
    out = [1]
    for _ in range(CHUNK):
        out.append(out[-1] * base % prime)
    return np.array(out, np.int64)


def combine(left: int, right: int, shift: int, prime: int) -> int:
    """Fingerprint of two joined parts; ``shift`` is base ** (bytes of the right part)."""
    return (left * shift + right) % prime


def fingerprints(data: np.ndarray, starts: np.ndarray, base: int, prime: int) -> np.ndarray:
    """The fingerprint of each document of a flat byte array."""
    table = powers(base, prime)
    length = np.diff(starts)
    chunks = np.maximum(1, -(-length // CHUNK))
    first = np.concatenate([[0], np.cumsum(chunks)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], chunks)
    begin = np.repeat(starts[:-1], chunks) + place * CHUNK
    size = np.minimum(np.repeat(starts[1:], chunks) - begin, CHUNK)
    end_of = np.repeat(begin + size, size) - 1
    terms = data * table[end_of - np.arange(len(data))]
    sums = np.concatenate([[0], np.cumsum(terms % prime)])
    hashes = ((sums[begin + size] - sums[begin]) % prime).tolist()
    shifts = table[size].tolist()
    return np.array(
        [reduce(lambda h, i: combine(h, hashes[i], shifts[i], prime), range(a, b), 0) for a, b in zip(first[:-1], first[1:], strict=True)],
        np.int64,
    )


def with_fingerprint(rows: DataFrame, bases: tuple[int, int], primes: tuple[int, int]) -> DataFrame:
    """Return doc_id, text_sha256, n_bytes and the fingerprint (print_a, print_b) of each row's ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                count = len(texts.starts) - 1
                rows = batch.slice(texts.first, count)
                yield pa.record_batch(
                    {name: rows.column(name) for name in ("doc_id", "text_sha256")}
                    | {"n_bytes": np.diff(texts.starts)}
                    | {f"print_{s}": fingerprints(texts.data, texts.starts, b, p) for s, b, p in zip("ab", bases, primes, strict=True)}
                )

    return rows.select("doc_id", "text_sha256", "text").mapInArrow(
        run, "doc_id long, text_sha256 string, n_bytes long, print_a long, print_b long"
    )


def normalised(documents: DataFrame) -> DataFrame:
    """doc_id, text with runs of white space as one space (null as empty), and the text's SHA-256."""
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))


def exact_duplicates(documents: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Find documents with the same text, runs of white space counting as one space.

    Returns one row per input row: doc_id, keep_id (smallest doc_id with that
    text), group_size, kept (doc_id = keep_id) and text_sha256 (of the
    normalised text).  Null counts as empty, and empty texts are copies of one
    another.  Rows that repeat a doc_id and text count towards group_size and
    share ``kept``.  Rows with a null doc_id are compared with nothing: they
    are kept, with a null keep_id and a group_size of 1.  An empty table gives an empty
    result; other columns are ignored.

    Smaller ``primes`` make fingerprints collide and change only the speed.
    """
    texts = normalised(documents)
    key = ["n_bytes", "print_a", "print_b"]
    described = stage(with_fingerprint(texts, BASES, primes), "fingerprints")
    open_rows = described.filter("doc_id IS NOT NULL")
    settled = []
    for attempt in count(1):
        groups = open_rows.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
        groups = groups.select(F.struct(*key).alias("key"), "keep_id", F.expr("n > 1").alias("shared"))
        placed = open_rows.withColumn("key", F.struct(*key)).join(groups, "key").drop("key")
        placed = stage(placed, "groups")
        nominees = placed.filter("shared")
        differing = stage(differing_texts(texts, nominees), "differing")
        if differing.isEmpty():
            settled.append(placed.select("doc_id", "keep_id", "text_sha256"))
            break
        same = placed.join(differing, ["doc_id", "text_sha256"], "left_anti")
        settled.append(same.select("doc_id", "keep_id", "text_sha256"))
        again = texts.join(differing, ["doc_id", "text_sha256"], "left_semi")
        bases = tuple(b + 2 * attempt for b in BASES)
        open_rows = stage(with_fingerprint(again, bases, PRIMES), "fingerprints")
    rows = reduce(DataFrame.unionByName, settled)
    sizes = rows.groupBy("keep_id", "text_sha256").agg(F.count("*").alias("group_size"))
    sizes = sizes.select(F.struct("keep_id", "text_sha256").alias("key"), "group_size")
    whole = rows.withColumn("key", F.struct("keep_id", "text_sha256")).join(sizes, "key")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    unnamed = described.filter("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return whole.withColumn("kept", F.expr("doc_id = keep_id")).select(*columns).unionByName(unnamed)


def differing_texts(texts: DataFrame, nominees: DataFrame) -> DataFrame:
    """The nominees (doc_id, text_sha256) whose text differs from that of their ``keep_id``, compared chunk by chunk."""
    key = ["n_bytes", "print_a", "print_b"]
    cut = F.expr(f"transform(sequence(0, int(length(text) / {COMPARED})), i -> substring(text, i * {COMPARED} + 1, {COMPARED}))")
    members = texts.join(nominees.select("doc_id", "text_sha256", "keep_id", *key).distinct(), ["doc_id", "text_sha256"])
    chunks = stage(members.select("doc_id", "text_sha256", "keep_id", *key, F.posexplode(cut).alias("place", "chunk")), "chunks")
    first = chunks.filter("doc_id = keep_id").groupBy(*key, "place").agg(F.min("chunk").alias("expected"))
    first = first.select(F.struct(*key, "place").alias("at"), "expected")
    return (
        chunks.withColumn("at", F.struct(*key, "place"))
        .join(first, "at")
        .filter("chunk <> expected")
        .select("doc_id", "text_sha256")
        .distinct()
    )
