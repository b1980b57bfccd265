"""Toxicity by a linear-chain conditional random field over words.

Only whole documents are labelled, so words are labelled first: a word in a
toxic document is toxic if it, or how it begins, turns up in many different
contexts of toxic documents and hardly in clean ones.  The field learns from
those tags which words and beginnings are toxic and how toxic words follow one
another.  Texts are tagged in segments of :data:`SEGMENT` words.  Forward-backward
gives each word's chance of being toxic and each segment's chance of holding a
toxic word; a document's score follows from its most toxic segment by a
logistic curve, so a clean document's length does not count against it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from transferlens.llm.samples import bounded_sample, fold
from transferlens.llm.text_arrays import Texts, Words, find_words, text_slices, word_array

SAMPLE = 12000  # labelled documents the model is fitted on
SEGMENT = 64
BEGINNINGS = (4, 5, 6, 7)  # lengths; the whole word is a feature of its own
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|-_"
LEAST_CONTEXTS, LEAST_SHARE = 3, 0.005
PURITY = 0.8
PART = 1 << 18  # words counted in one step; only the memory depends on it


class Model(NamedTuple):
    features: list[str]
    weights: np.ndarray  # of features for the toxic state, and last the bias
    moves: np.ndarray  # clean to toxic, toxic to clean, toxic to toxic
    slope: float
    offset: float


def features_of(words: pa.Array) -> list[pa.Array]:
    """The feature names of distinct words: the word without punctuation, and its beginnings."""
    bare = pc.utf8_trim(words.cast(pa.large_string()), PUNCTUATION)
    text = lambda value: pa.scalar(value, pa.large_string())
    named = lambda mark, part: pc.binary_join_element_wise(text(mark), part, text(""))
    return [named("=", bare), *(named("^", pc.if_else(pc.greater_equal(pc.utf8_length(bare), n), pc.utf8_slice_codeunits(bare, 0, n), text(""))) for n in BEGINNINGS)]


def segments(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of words into segments: first word, length and document of each."""
    count = np.diff(starts)
    parts = -(-count // SEGMENT)
    document = np.repeat(np.arange(len(count)), parts)
    place = np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = starts[:-1][document] + place * SEGMENT
    return first, np.minimum(SEGMENT, starts[1:][document] - first), document


def padded(values: np.ndarray, first: np.ndarray, length: np.ndarray, fill: float) -> np.ndarray:
    """Per-word values as a table of segments, with ``fill`` after their ends."""
    at = first[:, None] + np.arange(SEGMENT)
    inside = np.arange(SEGMENT) < length[:, None]
    return np.where(inside, values[np.where(inside, at, 0)] if len(values) else fill, fill)


def forward_backward(emission: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per segment log Z (0 is the score of "all clean"), per word the chance of toxic, and expected moves."""
    rows, steps = emission.shape
    to_toxic, to_clean, stay = np.exp(moves)
    odds = np.exp(np.clip(emission, -60, 60))
    clean, toxic = np.empty((steps, rows)), np.empty((steps, rows))
    log_z = np.zeros(rows)
    c, t = np.ones(rows), np.zeros(rows)
    scale = np.empty((steps, rows))
    for i in range(steps):
        c, t = c + t * to_clean, (c * to_toxic + t * stay) * odds[:, i]
        scale[i] = c + t
        c, t = c / scale[i], t / scale[i]
        clean[i], toxic[i] = c, t
        log_z += np.log(scale[i])
    chance = np.empty((rows, steps))
    expected = np.zeros(3)
    after_clean, after_toxic = np.ones(rows), np.ones(rows)
    for i in reversed(range(steps)):
        chance[:, i] = toxic[i] * after_toxic
        before_clean, before_toxic = (clean[i - 1], toxic[i - 1]) if i else (np.ones(rows), np.zeros(rows))
        into_toxic, into_clean = odds[:, i] * after_toxic / scale[i], after_clean / scale[i]
        expected += [(before_clean * to_toxic * into_toxic).sum(), (before_toxic * to_clean * into_clean).sum(), (before_toxic * stay * into_toxic).sum()]
        after_clean, after_toxic = into_clean + to_toxic * into_toxic, to_clean * into_clean + stay * into_toxic
    return log_z, chance, expected


def emissions(words: pa.Array, model: Model) -> np.ndarray:
    """Weight of the toxic state for each distinct word."""
    known = pa.array(model.features, pa.large_string())
    total = np.full(len(words), model.weights[-1])
    for names in features_of(words):
        at = pc.fill_null(pc.index_in(names, known), len(model.features)).to_numpy()
        total += np.append(model.weights[:-1], 0)[at]
    return total


def strongest(log_z: np.ndarray, document: np.ndarray, count: int) -> np.ndarray:
    """Per document, the log-odds that its most toxic segment holds a toxic word."""
    most = np.full(count, 1e-9)
    np.maximum.at(most, document, log_z)
    return np.log(np.expm1(np.clip(most, 1e-9, 30)))


def count_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """How often each code below ``size`` occurs, counted in parts, as numpy widens what it counts."""
    return sum((np.bincount(codes[i : i + PART], minlength=size) for i in range(0, len(codes), PART)), np.zeros(size, np.int64))


def encode_distinct(texts: Iterable[Texts]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's place among the distinct words, where each document's words begin, and the distinct words."""
    pieces, starts = [], [np.zeros(1, np.int64)]
    for part in texts:
        words = find_words(part)
        pieces.append(word_array(part, words).dictionary_encode())
        starts.append(starts[-1][-1] + words.starts[1:])
    whole = pa.chunked_array(pieces).unify_dictionaries()
    return np.concatenate([c.indices.to_numpy() for c in whole.chunks]), np.concatenate(starts), whole.chunk(whole.num_chunks - 1).dictionary


def tag_words(codes: np.ndarray, names: list[np.ndarray], count: int, toxic: np.ndarray) -> np.ndarray:
    """Which words to call toxic, from their features' contexts in toxic and clean documents."""
    at = np.flatnonzero(toxic)
    before = np.where(at > 0, codes[at - 1], 0)
    contexts, plain = np.zeros(count), np.zeros(count)
    clean_words = count_codes(codes, len(names[0])) - np.bincount(codes[at], minlength=len(names[0]))
    for name in names:
        found = np.unique(name[codes[at]] * len(name) + before) // len(name)
        contexts += np.bincount(found, minlength=count)
        plain += np.bincount(name, clean_words, count)
    enough = max(LEAST_CONTEXTS, LEAST_SHARE * contexts[names[0]].sum() / 600)
    telling = (contexts >= enough) & (contexts >= PURITY * (contexts + plain))
    marked = np.zeros(len(names[0]), bool)
    for name in names:
        marked |= telling[name]
    return marked[codes] & toxic


def fit(texts: Iterable[Texts], toxic: np.ndarray, stands_for: np.ndarray) -> Model:
    """Fit the field and the score's curve on labelled documents; in the curve each counts as the documents it stands for."""
    codes, starts, distinct = encode_distinct(texts)
    if not len(codes) or toxic.all() or not toxic.any():
        return Model([], np.array([-9.0]), np.zeros(3), 0.0, float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))))
    encoded = pa.chunked_array(features_of(distinct)).combine_chunks().dictionary_encode()
    names = list(encoded.indices.to_numpy().astype(np.int64).reshape(1 + len(BEGINNINGS), len(distinct)))
    count = len(encoded.dictionary)
    of_toxic = np.repeat(toxic, np.diff(starts))
    tags = tag_words(codes, names, count, of_toxic)

    # Learn on every segment with a tag and as many others; features seen in no tagged word can't speak for toxic.
    useful = np.zeros(count, bool)
    for name in names:
        useful[name[codes[tags]]] = True
    useful[encoded.dictionary.index(pa.scalar("^", pa.large_string())).as_py()] = False
    slot = np.where(useful, np.cumsum(useful) - 1, useful.sum())
    size = int(useful.sum())
    first, length, document = segments(starts)
    tagged = np.add.reduceat(tags, first) > 0
    rng = np.random.default_rng(2)
    others = np.flatnonzero(~tagged)
    chosen = np.concatenate([np.flatnonzero(tagged), rng.permutation(others)[: max(500, int(tagged.sum()))]])
    truth = padded(tags, first[chosen], length[chosen], 0.0)
    inside = np.arange(SEGMENT) < length[chosen][:, None]
    word = padded(codes, first[chosen], length[chosen], len(distinct))
    active = [np.append(slot[name], size)[word] for name in names]
    weights, moves = np.zeros(size + 2), np.zeros(3)
    weights[-1] = -3.0
    pairs = [((1 - truth[:, :-1]) * truth[:, 1:]).sum() + truth[:, 0].sum(), (truth[:, :-1] * (1 - truth[:, 1:])).sum(), (truth[:, :-1] * truth[:, 1:]).sum()]
    squares, move_squares = np.full(size + 2, 1e-3), np.full(3, 1e-3)
    for _ in range(60):
        emission = np.where(inside, sum(weights[a] for a in active) + weights[-1], -60)
        _, chance, expected = forward_backward(emission, moves)
        error = np.where(inside, truth - chance, 0)
        slope = sum(np.bincount(a.ravel(), error.ravel(), size + 2) for a in active)
        slope[-1] = error.sum()
        slope = slope - 0.1 * weights
        slope[size] = 0
        squares += slope**2
        weights += 0.7 * slope / np.sqrt(squares)
        step = np.array(pairs) - expected - 0.1 * moves
        move_squares += step**2
        moves = moves + 0.3 * step / np.sqrt(move_squares)
    features = encoded.dictionary.filter(pa.array(useful)).to_pylist()
    model = Model(features, np.append(weights[:size], weights[-1]), moves, 1.0, 0.0)

    weight = np.append(emissions(distinct, model), -60.0)
    parts = [slice(i, i + 5000) for i in range(0, len(first), 5000)]  # laid out part by part, as whole they take most of the task's memory
    log_z = np.concatenate([forward_backward(weight[padded(codes, first[p], length[p], len(distinct))], moves)[0] for p in parts])
    evidence = strongest(log_z, document, len(toxic))
    slope, offset = 1.0, 0.0
    counted = stands_for / stands_for.mean()
    for _ in range(50):  # Newton steps for the logistic curve, with a weak pull towards the field's own odds
        p = 1 / (1 + np.exp(-np.clip(slope * evidence + offset, -30, 30)))
        gradient = np.array([(counted * (toxic - p) * evidence).sum() - (slope - 1), (counted * (toxic - p)).sum() - offset * 0.1])
        w = counted * p * (1 - p)
        curve = np.array([[(w * evidence**2).sum() + 1, (w * evidence).sum()], [(w * evidence).sum(), w.sum() + 0.1]])
        change = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        slope, offset = slope + change[0], offset + change[1]
    return model._replace(slope=float(max(slope, 0.05)), offset=float(offset))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on a bounded sample of the labelled documents (columns doc_id and toxic)."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    sample = documents.join(F.broadcast(bounded_sample(known, "doc_id", SAMPLE, "toxic")), "doc_id")  # at most about 2 * SAMPLE ids
    sample = sample.select("text", "toxic", "stands_for")

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        table = pa.Table.from_batches(chain([first], batches)).sort_by([("text", "ascending"), ("toxic", "ascending")]).combine_chunks()
        if not len(table):
            return
        model = fit(text_slices(table.column("text").chunk(0), lower=True), table.column("toxic").to_numpy(), table.column("stands_for").to_numpy())
        yield pa.record_batch({"features": [model.features], "numbers": [[*model.moves, model.slope, model.offset, *model.weights]]})

    fitted = sample.repartition(1).mapInArrow(fit_sample, "features array<string>, numbers array<double>").collect()  # one row
    if not fitted:
        return Model([], np.array([-9.0]), np.zeros(3), 0.0, 0.0)
    numbers = np.array(fitted[0].numbers)
    return Model(fitted[0].features, numbers[5:], numbers[:3], numbers[3], numbers[4])


def toxic_spans(texts: Texts, words: Words, chance: np.ndarray, limit: float) -> list[list[dict]]:
    """Character offsets of the words whose chance of being toxic is at least ``limit``."""
    out: list[list[dict]] = [[] for _ in range(len(texts.starts) - 1)]
    for word in np.flatnonzero(chance >= limit).tolist():
        document = int(np.searchsorted(words.starts, word, "right")) - 1
        before = texts.data[texts.starts[document] : words.end[word]]
        visible = (before & 0xC0) != 0x80
        begin = int(words.begin[word] - texts.starts[document])
        out[document].append({"start": int(visible[:begin].sum()), "end": int(visible.sum())})
    return out


TOXICITY = "score double, predicted int, spans array<struct<start: int, end: int>>"


def with_toxicity(documents: DataFrame, labels: DataFrame, column: str, limit: float = 0.3) -> DataFrame:
    """Add ``column``, a struct of score, predicted and spans (see :func:`score_toxicity`), to rows with a ``text``.

    The rows' own columns pass through, so that they can be filtered without a
    join.  Learns from all ``labels`` (doc_id, toxic 0 or 1).
    """
    named = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = train(named, labels.select(F.col("doc_id").cast("long"), "toxic"))
    at = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(at), lower=True):
                words = find_words(texts)
                first, length, document = segments(words.starts)
                evidence, chance = np.full(len(texts.starts) - 1, np.log(1e-9)), np.zeros(len(words.begin))
                if len(first):
                    found = word_array(texts, words).dictionary_encode()
                    weight = emissions(found.dictionary, model)[found.indices.to_numpy()]
                    log_z, inside, _ = forward_backward(padded(weight, first, length, -60), model.moves)
                    evidence = strongest(log_z, document, len(evidence))
                    chance = inside[np.arange(SEGMENT) < length[:, None]]
                scores = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
                spans = pa.array(toxic_spans(texts, words, chance, 0.5), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
                found = pa.StructArray.from_arrays([pa.array(scores), pa.array((scores >= limit).astype(np.int32)), spans], ["score", "predicted", "spans"])
                part = batch.slice(texts.first, len(scores))
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, column])

    return documents.mapInArrow(score, StructType([*documents.schema.fields, StructField(column, StructType.fromDDL(TOXICITY))]))


def score_toxicity(documents: DataFrame, labels: DataFrame, limit: float = 0.3, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Score every text for toxicity and point out the toxic words.

    Learns only from labels (doc_id, toxic 0 or 1) of documents whose fold is
    not ``held_out``.  Returns one row per input row: doc_id, held_out, score
    (0 to 1), predicted (1 if score >= ``limit``) and spans, the character
    offsets of words that are toxic with a chance of at least one half.  Null and
    empty texts get the score of a text without toxic words.  Without labels
    of both kinds every text gets the same score.  Repeated rows are scored
    each, repeated labels count as toxic if one does, an empty table gives an
    empty result and other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = with_toxicity(rows, labels.filter(fold("doc_id", folds) != held_out), "toxicity", limit)
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "toxicity.*")
