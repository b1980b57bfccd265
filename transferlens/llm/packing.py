"""Packing documents into fixed-length training sequences along a space-filling curve.

Every text becomes a hashed byte-trigram vector, projected to a few
dimensions.  Documents are range-sorted by their position on a Hilbert curve
through that space, so neighbours in the order are alike, and each task cuts
its stretch of the curve into full sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.subwords import encode_slice, read_tokenizer
from transferlens.llm.text_arrays import Texts, text_slices

BUCKETS = 256
DIMENSIONS = 3
BITS = 10  # cells per dimension: 2 ** BITS


def project(texts: Texts) -> np.ndarray:
    """Grid cells (documents x DIMENSIONS) of the projected trigram vectors."""
    data, count = texts.data, len(texts.starts) - 1
    size = np.diff(texts.starts)
    hashed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(24) if len(data) > 2 else np.zeros(0, np.uint32)
    owner = np.repeat(np.arange(count, dtype=np.int32), size)[: len(hashed)]
    vectors = np.bincount(owner * BUCKETS + hashed, minlength=count * BUCKETS).reshape(count, BUCKETS).astype(np.float64)
    vectors = np.sqrt(vectors / np.maximum(size, 1)[:, None])
    axes = np.random.default_rng(17).standard_normal((BUCKETS, DIMENSIONS))
    axes -= axes.mean(axis=0)
    spread = np.tanh(vectors @ axes) * 0.5 + 0.5
    return np.clip(spread * 2**BITS, 0, 2**BITS - 1).astype(np.int64)


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each grid cell on the Hilbert curve: neighbours on the curve are neighbours in the grid.

    Works from the coarsest bit down: the octant a point lies in decides how
    the axes of the finer bits are mirrored or swapped.
    """
    x = [column.copy() for column in cells.T]
    for bit in reversed(range(1, bits)):
        high, low = np.int64(1 << bit), np.int64((1 << bit) - 1)
        for axis in range(len(x)):
            mirrored = (x[axis] & high) != 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            if axis:
                x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = (key << 1) | (((axis ^ turn) >> bit) & 1)
    return key


def cut_pieces(sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Lay documents of ``sizes`` tokens end to end and cut every ``length`` tokens.

    Returns (document, start in it, piece length, sequence, offset).  What is
    left at the end becomes sequences of powers of two, which need no padding.
    """
    total = int(sizes.sum())
    edges = list(range(0, total - total % length, length))
    at = total - total % length
    for bit in reversed(range(length.bit_length())):
        if (total - at) >> bit & 1:
            edges.append(at)
            at += 1 << bit
    edges = np.array(edges, np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.unique(np.concatenate([edges, begins[:-1]]))
    document = np.searchsorted(begins, cuts, "right") - 1
    sequence = np.searchsorted(edges, cuts, "right") - 1
    return document, cuts - begins[document], np.diff(np.append(cuts, total)), sequence, cuts - edges[sequence]


def pack_documents(documents: DataFrame, length: int = 1024, tokenizer_dir: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` subword ids.

    A document is its text's ids and then ``end_id``; null counts as empty.
    Documents may be cut anywhere and every id lies in exactly one piece.
    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens (with the end id), sequence_id and offset (place in the
    sequence, without gaps).  Repeated rows are packed once each and a null
    doc_id stays null; an empty table gives an empty result; other columns are
    ignored.
    """
    definition = read_tokenizer(tokenizer_dir)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows = batch.slice(texts.first, len(texts.starts) - 1)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "text": rows.column("text"), "curve": hilbert_key(project(texts))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encode_slice(definition)
        sequence = TaskContext.get().partitionId() << 40
        names, ids, sizes, starts = [], [], [], []  # documents, or the rest of one, not yet in a full sequence

        def emit(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, ids, sizes, starts
            if not sizes:
                return
            flat, size = np.concatenate(ids), np.concatenate(sizes)
            whole, begin = np.concatenate(starts)[:, 0], np.concatenate(starts)[:, 1]
            name = pa.concat_arrays(names)
            document, start, piece, place, offset = cut_pieces(size, length)
            full = len(flat) - (0 if last else len(flat) % length)
            at = np.cumsum(piece) - piece
            done = at < full
            raw = flat.astype("<u4").tobytes()
            checks = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at[done].tolist(), piece[done].tolist(), strict=True)]
            out = document[done]
            yield pa.record_batch(
                {
                    "doc_id": name.take(pa.array(out)),
                    "start": begin[out] + start[done],
                    "length": piece[done],
                    "ids_crc32": np.array(checks, np.int64),
                    "doc_tokens": whole[out],
                    "sequence_id": sequence + place[done],
                    "offset": offset[done],
                }
            )
            sequence += full // length
            names, ids, sizes, starts = [], [], [], []
            if full < len(flat):
                ends = np.cumsum(size)
                left = np.flatnonzero(ends > full)
                taken = np.maximum(0, full - (ends - size)[left])
                names, ids, sizes = [name.take(pa.array(left))], [flat[full:]], [size[left] - taken]
                starts = [np.stack([whole[left], begin[left] + taken], axis=1)]

        for batch in batches:
            for texts in text_slices(batch.column("text")):
                count = len(texts.starts) - 1
                encoded, at = encoder.encode(texts)
                encoded = np.insert(encoded, at[1:], end_id)
                size = np.diff(at) + 1
                names.append(batch.column("doc_id").slice(texts.first, count))
                ids.append(encoded)
                sizes.append(size)
                starts.append(np.stack([size, np.zeros_like(size)], axis=1))
                yield from emit(False)
        yield from emit(True)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.mapInArrow(place, "doc_id long, text string, curve long").repartitionByRange("curve", F.xxhash64("doc_id"))
    ordered = ordered.sortWithinPartitions("curve", F.xxhash64("doc_id"), "text")
    return ordered.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
