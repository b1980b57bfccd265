"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three characters are hashed.  Their
document frequencies come from every training document; the weights are
fitted on a bounded sample by follow-the-regularised-leader with elastic-net
penalties, which leaves most of them at zero, and a temperature fitted on the
rest of the sample calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.samples import bounded_sample, fold
from transferlens.llm.text_arrays import Texts, text_slices

FEATURES = 1 << 12
SAMPLE = 6000  # documents the weights and the temperature are fitted on, unless the caller says otherwise
PASSES = 3
STEP, SMOOTH = 0.5, 1.0
LASSO, RIDGE = 0.02, 0.01


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    temperature: float


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character, letters in lower case and other ASCII as spaces, and where each document's begin."""
    raw = texts.data
    lead = np.flatnonzero((raw & 0xC0) != 0x80)
    width = np.diff(np.append(lead, len(raw)))
    value = raw[lead].astype(np.uint32)
    low = value | 32
    value = np.where(value >= 128, value, np.where((low >= 97) & (low <= 122), low, 32))
    for k in (1, 2, 3):
        more = np.flatnonzero(width > k)
        value[more] = value[more] * 64 + (raw[lead[more] + k] & 63)
    accented = np.uint32(0xC3 * 64)  # its first 31 characters are the capitals of those 32 later
    return value + np.where((value >= accented) & (value <= accented + 30), np.uint32(32), np.uint32(0)), np.searchsorted(lead, texts.starts)


def count_grams(texts: Texts) -> np.ndarray:
    """Counts (documents x FEATURES) of hashed runs of one to three characters of the same document."""
    data, starts = characters(texts)
    count = len(starts) - 1
    size = np.diff(starts)
    base = np.repeat(np.arange(count, dtype=np.int64) * FEATURES, size)
    total = np.zeros(count * FEATURES, np.int64)
    grams = data + np.uint32(1)
    for width in (1, 2, 3):
        if width > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + data[width - 1 :]
        if not len(grams):
            break
        place = base[: len(grams)] + ((grams * np.uint32(0x9E3779B1)) >> np.uint32(20))
        inside = np.ones(len(grams), bool)  # but for runs that go on in the next document
        for back in range(1, width):
            over = starts[1:-1] - back
            inside[over[(over >= 0) & (over < len(grams))]] = False
        total += np.bincount(place[inside], minlength=len(total))
    return total.reshape(count, FEATURES)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(vectors: np.ndarray, truth: np.ndarray, languages: int) -> np.ndarray:
    """Follow-the-regularised-leader over small batches, per-coordinate steps, L1 and L2 penalties."""
    z = np.zeros((vectors.shape[1], languages))
    squares = np.zeros_like(z)
    weights = np.zeros_like(z)
    order = np.random.default_rng(3)
    target = np.eye(languages)[truth]
    for _ in range(PASSES):
        rows = order.permutation(len(vectors))
        for start in range(0, len(rows), 16):
            pick = rows[start : start + 16]
            gradient = vectors[pick].T @ (softmax(vectors[pick] @ weights * 8) - target[pick])
            grown = squares + gradient**2
            z += gradient - (np.sqrt(grown) - np.sqrt(squares)) / STEP * weights
            squares = grown
            shrunk = np.sign(z) * np.maximum(np.abs(z) - LASSO, 0)
            weights = -shrunk / ((SMOOTH + np.sqrt(squares)) / STEP + RIDGE)
    return weights * 8


def fit_temperature(scores: np.ndarray, truth: np.ndarray, stands_for: np.ndarray) -> float:
    """The temperature under which the true languages are likeliest, each row counting as the rows it stands for."""
    if not len(truth):
        return 1.0
    grid = np.geomspace(0.05, 10, 60)
    return float(min(grid, key=lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)) @ stands_for))


def train(documents: DataFrame, sample_size: int) -> Model:
    """Fit the model on rows (doc_id, text, lang) whose language is known."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for texts in text_slices(batch.column("text"), 1 << 20):
                counts = count_grams(texts)
                seen += (counts > 0).sum(axis=0)
                rows += len(counts)
        yield pa.record_batch({"feature": np.arange(FEATURES + 1), "documents": np.append(seen, rows)})

    found = documents.select("text").mapInArrow(frequencies, "feature long, documents long").groupBy("feature").agg(F.sum("documents"))
    totals = dict(found.collect())  # FEATURES + 1 rows
    seen = np.array([totals.get(i, 0) for i in range(FEATURES + 1)])
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1

    def count_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), 1 << 20):
                vectors = weigh(count_grams(texts), idf).astype(np.float16)
                rows = batch.slice(texts.first, len(vectors))
                yield pa.record_batch({"lang": rows.column("lang"), "stands_for": rows.column("stands_for"), "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        table = table.sort_by([("vector", "ascending"), ("lang", "ascending")])
        languages = sorted(set(table.column("lang").to_pylist()))
        truth = np.searchsorted(languages, table.column("lang").to_pylist())
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
        order = np.random.default_rng(1).permutation(len(truth))
        held, fitted = np.split(order, [len(order) // 5])
        scarce = ~np.isin(truth[held], truth[fitted])  # languages that would otherwise not be learned
        held, fitted = held[~scarce], np.concatenate([fitted, held[scarce]])
        weights = fit(vectors[fitted], truth[fitted], len(languages))
        temperature = fit_temperature(vectors[held] @ weights, truth[held], table.column("stands_for").to_numpy()[held])
        yield pa.record_batch({"languages": [languages], "weights": [weights.ravel()], "temperature": [temperature]})

    sample = bounded_sample(documents, "doc_id", sample_size, "lang").select("text", "lang", "stands_for")
    sample = sample.mapInArrow(count_sample, "lang string, stands_for double, vector binary")
    fitted = sample.repartition(1).mapInArrow(fit_sample, "languages array<string>, weights array<double>, temperature double").collect()
    if not fitted:
        return Model([], idf, np.zeros((FEATURES, 0)), 1.0)
    (row,) = fitted
    return Model(row.languages, idf, np.array(row.weights).reshape(FEATURES, -1), row.temperature)


def identify_languages(documents: DataFrame, folds: int = 4, held_out: int = 2, sample_size: int = SAMPLE) -> DataFrame:
    """Predict the language of every text.

    Learns from text and ``lang`` of the rows whose fold is not ``held_out``
    and whose language is not null: the n-grams' frequencies from all of them, the
    weights from about ``sample_size``.  Returns one row per input row: doc_id,
    held_out, lang_pred (a learned language; ``und`` for a null text, one
    without a letter, or if there was nothing to learn from) and score (the
    calibrated probability of lang_pred; 0 for ``und``).  Ties go to the first language by
    name.  Repeated rows count each, a null doc_id is in fold 0, an empty
    table gives an empty result and other columns are ignored.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), (fold("doc_id", folds) == held_out).alias("held_out")
    )
    model = train(rows.filter("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL"), sample_size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), 1 << 20):
                chances = softmax(weigh(count_grams(texts), model.idf) @ model.weights / model.temperature)
                best = chances.argmax(axis=1)
                part = batch.slice(texts.first, len(best))
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "held_out": part.column("held_out"),
                        "written": part.column("written"),
                        "lang_pred": [model.languages[i] for i in best],
                        "score": chances[np.arange(len(best)), best],
                    }
                )

    texts = rows.select("doc_id", "held_out", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written"), "text")
    if not model.languages:
        return texts.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    guessed = texts.mapInArrow(predict, "doc_id long, held_out boolean, written boolean, lang_pred string, score double")
    return guessed.select(
        "doc_id", "held_out", F.when(F.col("written"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("written"), F.col("score")).otherwise(0.0).alias("score")
    )
