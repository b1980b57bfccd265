"""Document quality by a linear-chain conditional random field over lines.

The field labels every line good or bad from how the line looks, how the lines
before and after it look, and how labels follow one another.  Only whole
documents are labelled, and a poor document may hold good lines, so lines are
tagged first: a logistic regression learns which looks are typical of lines in
poor documents, and the lines of poor documents that look like that are bad.
The field is fitted to those tags.

Forward-backward gives each line's chance of being bad.  Their mean, weighted
by the lines' lengths, becomes the document's score through a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.samples import bounded_sample, fold
from transferlens.llm.text_arrays import Texts, find_words, hash_words, text_slices

SAMPLE = 12000  # labelled documents the field is fitted on
CHAIN = 32  # lines whose labels are chained; longer documents are several chains
STEPS = 80
# Each property of a line falls into one of the ranges between these limits.
SHARES = (0.01, 0.03, 0.08, 0.15, 0.3, 0.6)
SIZES = (1, 2, 4, 8, 16, 64)  # words in a line; letters in a word
PROPERTIES = {
    "words": SIZES,
    "letters in a word": (2, 3, 4, 6, 8, 12),
    "capitals among letters": SHARES,
    "digits": SHARES,
    "symbols": SHARES,
    "sentence marks": SHARES,
    "words that repeat the one before": SHARES,
    "words without letters or digits": SHARES,
    "same line as before": (0.5,),
    "ends a sentence": (0.5,),
}
RANGES = 1 + max(len(limits) for limits in PROPERTIES.values())
CODES = RANGES * len(PROPERTIES)  # and one more where there is no line


class Lines(NamedTuple):
    """The lines of some documents: a code per property, length in bytes, and each document's first line."""

    codes: np.ndarray  # lines x properties
    length: np.ndarray
    starts: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray  # (this, previous, next line) x (CODES + 1), for the label bad
    bias: float
    moves: np.ndarray  # good to bad, bad to good, bad to bad
    slope: float
    offset: float


def classes_of_bytes() -> np.ndarray:
    """Per byte value its kind: 1 letter, 2 capital, 3 digit, 4 sentence mark, 5 symbol, 0 others.  Bytes above 127 are letters."""
    kind = np.zeros(256, np.uint8)
    kind[33:127] = 5
    kind[[ord(c) for c in ".,;:?'\"()-"]] = 4
    kind[48:58], kind[65:91], kind[97:123] = 3, 2, 1
    kind[128:] = 1
    return kind


KINDS = classes_of_bytes()


def describe_lines(texts: Texts) -> Lines:
    """Find the lines that hold a word and describe them; a slice's work per byte is done on whole arrays."""
    words = find_words(texts)
    count = len(words.begin)
    if not count:
        return Lines(np.zeros((0, len(PROPERTIES)), np.int64), np.zeros(0, np.int64), np.zeros(len(texts.starts), np.int64))
    # A line begins at a document's first word and at the first word after a line feed.
    feeds = np.flatnonzero(texts.data == 10)
    fresh = np.ones(count, bool)
    fresh[1:] = np.searchsorted(feeds, words.begin[1:]) > np.searchsorted(feeds, words.begin[:-1])
    fresh[words.starts[:-1][words.starts[:-1] < count]] = True
    first = np.flatnonzero(fresh)
    starts = np.searchsorted(first, words.starts)
    number = np.diff(np.append(first, count))
    begin, end = words.begin[first], words.end[np.append(first[1:], count) - 1]

    kind = KINDS[texts.data]
    # How often each kind occurs in a line and in a word, by running totals.
    def within(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[b] - total[a]

    small, capital, digit, mark, symbol = (within(kind == k, begin, end) for k in (1, 2, 3, 4, 5))
    # The second byte of accented capitals (0xC3 0x80 to 0x9E) tells them from small letters.
    accented = np.zeros(len(kind), bool)
    accented[1:] = (texts.data[:-1] == 0xC3) & (texts.data[1:] < 0x9F)
    capital = capital + 2 * within(accented, begin, end)
    letters = np.maximum(small + within(kind == 2, begin, end), 1)
    visible = np.maximum(small + within(kind == 2, begin, end) + digit + mark + symbol, 1)
    hashes = hash_words(texts, words)
    repeats = np.zeros(count, bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & ~fresh[1:]
    bare = within((kind > 0) & (kind < 4), words.begin, words.end) == 0
    line_hash = np.add.reduceat(hashes * (np.arange(count, dtype=np.uint64) - np.repeat(first, number).astype(np.uint64) + np.uint64(1)), first)
    same = np.zeros(len(first), bool)
    same[1:] = line_hash[1:] == line_hash[:-1]
    same[starts[:-1][starts[:-1] < len(first)]] = False
    closing = np.isin(texts.data[end - 1], np.frombuffer(b".!?:;\"'", np.uint8))

    per_word = lambda flags: np.add.reduceat(flags.astype(np.int64), first) / number
    values = [
        number, letters / number, capital / letters, digit / visible, symbol / visible, mark / visible,
        per_word(repeats), per_word(bare), same, closing,
    ]
    codes = [i * RANGES + np.searchsorted(limits, value, "right") for i, (limits, value) in enumerate(zip(PROPERTIES.values(), values, strict=True))]
    return Lines(np.column_stack(codes), end - begin, starts)


def neighbours(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Codes of each line, the one before and the one after it (3 x lines x properties); CODES where there is none."""
    before, after = np.full_like(codes, CODES), np.full_like(codes, CODES)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    filled = np.diff(starts) > 0
    before[starts[:-1][filled]] = CODES
    after[starts[1:][filled] - 1] = CODES
    return np.stack([codes, before, after])


def chains(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into chains of lines: index of each line (chains x CHAIN), which of them exist, and each chain's document."""
    count = np.diff(starts)
    parts = -(-count // CHAIN)
    document = np.repeat(np.arange(len(count)), parts)
    place = np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)
    at = (starts[:-1][document] + place * CHAIN)[:, None] + np.arange(CHAIN)
    inside = at < starts[1:][document][:, None]
    return np.where(inside, at, 0), inside, document


def marginals(emission: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains (rows x CHAIN) with scores of the label bad.

    Returns log Z of each chain (0 is the score of "all good"), each line's
    chance of being bad, and the expected numbers of moves good to bad, bad to
    good and bad to bad.
    """
    rows, steps = emission.shape
    to_bad, to_good, stay = np.exp(moves)
    odds = np.where(inside, np.exp(np.clip(emission, -40, 40)), 0)
    # After a chain's end nothing can be bad, and falling back to good there costs nothing.
    back = np.where(inside, to_good, 1.0)
    good, bad, scale = np.empty((steps, rows)), np.empty((steps, rows)), np.empty((steps, rows))
    g, b = np.ones(rows), np.zeros(rows)
    for i in range(steps):
        g, b = g + b * back[:, i], (g * to_bad + b * stay) * odds[:, i]
        scale[i] = g + b
        g, b = g / scale[i], b / scale[i]
        good[i], bad[i] = g, b
    chance, expected = np.empty((rows, steps)), np.zeros(3)
    later_good, later_bad = np.ones(rows), np.ones(rows)
    for i in reversed(range(steps)):
        chance[:, i] = bad[i] * later_bad
        g, b = (good[i - 1], bad[i - 1]) if i else (np.ones(rows), np.zeros(rows))
        into_bad, into_good = odds[:, i] * later_bad / scale[i], later_good / scale[i]
        expected += [(g * to_bad * into_bad).sum(), (b * to_good * into_good)[inside[:, i]].sum(), (b * stay * into_bad).sum()]
        later_good, later_bad = into_good + to_bad * into_bad, back[:, i] * into_good + stay * into_bad
    return np.log(scale).sum(axis=0), chance, expected


def emissions(model: Model, around: np.ndarray) -> np.ndarray:
    """The score of the label bad for each line."""
    return sum(w[c].sum(axis=1) for w, c in zip(model.weights, around, strict=True)) + model.bias


def bad_share(model: Model, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being bad, and per document their mean weighted by length (0 without lines)."""
    chance = np.zeros(len(lines.length))
    emission = emissions(model, neighbours(lines.codes, lines.starts))
    at, inside, document = chains(lines.starts)
    for i in range(0, len(at), 1 << 14):
        part = slice(i, i + (1 << 14))
        found = marginals(np.where(inside[part], emission[at[part]], 0), inside[part], model.moves)[1]
        chance[at[part][inside[part]]] = found[inside[part]]
    owner = np.repeat(np.arange(len(lines.starts) - 1), np.diff(lines.starts))
    total = np.bincount(owner, lines.length, len(lines.starts) - 1)
    return chance, np.bincount(owner, lines.length * chance, len(total)) / np.maximum(total, 1)


def evidence(share: np.ndarray) -> np.ndarray:
    """Log-odds of a share, kept finite."""
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def tag_lines(lines: Lines, poor: np.ndarray) -> np.ndarray:
    """Which lines of poor documents to call bad: those that look like lines of poor documents, and at least the most typical one."""
    target = np.repeat(poor, np.diff(lines.starts)).astype(float)
    weights, squares = np.zeros(CODES), np.full(CODES, 1e-3)
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-np.clip(weights[lines.codes].sum(axis=1), -30, 30)))
        slope = np.bincount(lines.codes.ravel(), np.repeat(target - chance, lines.codes.shape[1]), CODES) - 0.5 * weights
        squares += slope**2
        weights += 0.4 * slope / np.sqrt(squares)
    look = weights[lines.codes].sum(axis=1)
    owner = np.repeat(np.arange(len(poor)), np.diff(lines.starts))
    most = np.full(len(poor), -np.inf)
    np.maximum.at(most, owner, look)
    return (target > 0) & ((look >= 0) | (look == most[owner]))


def count_moves(bad: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """How often labels go from good to bad, bad to good and bad to bad in chains (rows x CHAIN), which start from good."""
    before = np.zeros_like(bad)
    before[:, 1:] = bad[:, :-1]
    return np.array([(~before & bad).sum(), (before & ~bad & inside).sum(), (before & bad).sum()], float)


def likelihood_slope(
    model: Model, around: np.ndarray, layout: tuple[np.ndarray, np.ndarray, np.ndarray], tags: np.ndarray
) -> tuple[float, np.ndarray, float, np.ndarray]:
    """Log likelihood of the lines' tags, and its gradient by weights, bias and moves."""
    at, inside, _ = layout
    emission = emissions(model, around)
    log_z, chance, expected = marginals(np.where(inside, emission[at], 0), inside, model.moves)
    seen = count_moves(tags[at] & inside, inside)
    error = np.zeros(len(tags))
    error[at[inside]] = (tags[at] - chance)[inside]
    wide = np.repeat(error, around.shape[2])
    weights = np.stack([np.bincount(c.ravel(), wide, CODES + 1) for c in around])
    return emission[tags].sum() + seen @ model.moves - log_z.sum(), weights, error.sum(), seen - expected


def fit(lines: Lines, poor: np.ndarray, stands_for: np.ndarray) -> Model:
    """Fit the field and the score's curve; in the curve each document counts as those it stands for."""
    model = Model(np.zeros((3, CODES + 1)), -2.0, np.zeros(3), 1.0, 0.0)
    if poor.all() or not poor.any():
        return model._replace(slope=0.0, offset=float(np.log((poor.sum() + 0.5) / ((~poor).sum() + 0.5))))
    if len(lines.length):
        around, layout = neighbours(lines.codes, lines.starts), chains(lines.starts)
        tags = tag_lines(lines, poor)
        squares = [np.full_like(model.weights, 1e-3), 1e-3, np.full(3, 1e-3)]
        for _ in range(STEPS):
            _, weights, bias, moves = likelihood_slope(model, around, layout, tags)
            steps = [weights - 0.5 * model.weights, bias, moves - 0.5 * model.moves]
            squares = [s + g**2 for s, g in zip(squares, steps, strict=True)]
            weights, bias, moves = (0.4 * g / np.sqrt(s) for s, g in zip(squares, steps, strict=True))
            model = model._replace(weights=model.weights + weights, bias=model.bias + bias, moves=np.clip(model.moves + moves, -6, 6))
    x = evidence(bad_share(model, lines)[1])
    counted = stands_for / stands_for.mean()
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton steps for the logistic curve, weakly pulled towards the field's own odds
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        error, w = counted * (poor - p), counted * p * (1 - p)
        by = np.array([(error * x).sum() - (slope - 1), error.sum() - 0.1 * offset])
        curve = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        change = np.clip(np.linalg.solve(curve, by), -1, 1)
        slope, offset = slope + change[0], offset + change[1]
    return model._replace(slope=float(max(slope, 0.05)), offset=float(offset))


def train(documents: DataFrame, labels: DataFrame, sample_size: int) -> Model:
    """Fit the model on a bounded sample of the labelled documents (columns doc_id and quality)."""
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    sample = documents.join(F.broadcast(bounded_sample(known, "doc_id", sample_size, "poor")), "doc_id")  # about 2 * sample_size ids at most

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                lines = describe_lines(texts)
                rows = batch.slice(texts.first, len(texts.starts) - 1)
                flat = lines.codes.astype(np.uint8)
                parts = list(zip(lines.starts[:-1], lines.starts[1:], strict=True))
                yield pa.record_batch(
                    {name: rows.column(name) for name in ("doc_id", "poor", "stands_for")}
                    | {
                        "codes": pa.array([flat[a:b].tobytes() for a, b in parts], pa.binary()),
                        "lengths": pa.array([lines.length[a:b] for a, b in parts], pa.list_(pa.int64())),
                    }
                )

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(len(x) for x in rows):
            return
        table = pa.Table.from_batches(rows).sort_by([("doc_id", "ascending"), ("codes", "ascending")]).combine_chunks()
        length = table.column("lengths").combine_chunks()
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(-1, len(PROPERTIES)).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(length.value_lengths().to_numpy())]).astype(np.int64)
        model = fit(Lines(codes, length.flatten().to_numpy(), starts), table.column("poor").to_numpy(), table.column("stands_for").to_numpy())
        yield pa.record_batch({"numbers": [[model.bias, *model.moves, model.slope, model.offset, *model.weights.ravel()]]})

    described = sample.select("doc_id", "text", "poor", "stands_for").mapInArrow(
        describe, "doc_id long, poor boolean, stands_for double, codes binary, lengths array<long>"
    )
    fitted = described.repartition(1).mapInArrow(fit_sample, "numbers array<double>").collect()  # one row
    if not fitted:
        return Model(np.zeros((3, CODES + 1)), -2.0, np.zeros(3), 0.0, 0.0)
    numbers = np.array(fitted[0].numbers)
    return Model(numbers[6:].reshape(3, -1), numbers[0], numbers[1:4], numbers[4], numbers[5])


def score_quality(documents: DataFrame, labels: DataFrame, limit: float = 0.3, folds: int = 5, held_out: int = 0, sample_size: int = SAMPLE) -> DataFrame:
    """Score every text for quality and point out its bad lines.

    Learns only from labels (doc_id, quality 0 or 1) of documents whose fold
    is not ``held_out``, at most about twice ``sample_size`` of them.  Returns
    one row per input row: doc_id, held_out, score (0 to 1, higher is better),
    predicted (1 if score >= ``limit``) and bad_lines, the numbers of lines
    (from 0, lines without a word not counted) that are bad with a chance of at
    least one half.  Null, empty and blank texts have no bad lines and get the
    score of such a text.  Without labels of both kinds every text gets the same
    score.  Repeated rows are scored each, of repeated labels the lowest
    counts, an empty table gives an empty result and other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    learned = labels.select(F.col("doc_id").cast("long"), "quality").filter(fold("doc_id", folds) != held_out)
    model = train(rows, learned, sample_size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                lines = describe_lines(texts)
                chance, share = bad_share(model, lines)
                scores = 1 / (1 + np.exp(np.clip(model.slope * evidence(share) + model.offset, -30, 30)))
                part = batch.slice(texts.first, len(scores))
                bad = np.flatnonzero(chance >= 0.5)
                ends = np.searchsorted(bad, lines.starts)
                number = bad - np.repeat(lines.starts[:-1], np.diff(ends))
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "held_out": part.column("held_out"),
                        "score": scores,
                        "predicted": (scores >= limit).astype(np.int32),
                        "bad_lines": pa.ListArray.from_arrays(ends.astype(np.int32), number.astype(np.int32)),
                    }
                )

    scored = rows.select("doc_id", "text", (fold("doc_id", folds) == held_out).alias("held_out"))
    return scored.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, bad_lines array<int>")
