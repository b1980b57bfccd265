"""The quality field against enumeration, its gradient against differences, and its judgement of unseen documents."""

import itertools
import random

import numpy as np
import pyarrow as pa

from transferlens.llm.quality import (
    CHAIN, CODES, PROPERTIES, RANGES, Model, chains, describe_lines, likelihood_slope, marginals, neighbours, score_quality,
)
from transferlens.llm.samples import fold
from transferlens.llm.text_arrays import text_slices


def lines_of(*texts):
    (part,) = text_slices(pa.array(texts, pa.string()))
    return describe_lines(part)


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    moves, length = rng.normal(size=3), 5
    emission, inside = np.zeros((2, CHAIN)), np.zeros((2, CHAIN), bool)
    emission[:, :length] = rng.normal(size=(2, length))
    inside[0, :length] = inside[1, :3] = True
    log_z, chance, expected = marginals(emission, inside, moves)
    seen = np.zeros(3)
    for row, steps in enumerate((length, 3)):
        total, bad = 0.0, np.zeros(steps)
        found = np.zeros(3)
        for labels in itertools.product((0, 1), repeat=steps):
            step = np.array([0, *labels])
            counts = np.array([((step[:-1] == a) & (step[1:] == b)).sum() for a, b in ((0, 1), (1, 0), (1, 1))])
            weight = np.exp(emission[row, :steps] @ np.array(labels) + counts @ moves)
            total, bad, found = total + weight, bad + weight * np.array(labels), found + weight * counts
        assert np.isclose(log_z[row], np.log(total)) and np.allclose(chance[row, :steps], bad / total)
        assert not chance[row, steps:].any()
        seen += found / total
    assert np.allclose(expected, seen)


def test_gradient_equals_differences():
    rng = np.random.default_rng(2)
    starts = np.array([0, 3, 3, 40])
    codes = rng.integers(0, RANGES, (40, len(PROPERTIES))) + np.arange(len(PROPERTIES)) * RANGES
    around, layout, tags = neighbours(codes, starts), chains(starts), rng.random(40) < 0.4
    model = Model(rng.normal(size=(3, CODES + 1)) * 0.3, -0.2, rng.normal(size=3), 1.0, 0.0)
    value, weights, bias, moves = likelihood_slope(model, around, layout, tags)
    small = 1e-5
    assert np.isclose((likelihood_slope(model._replace(bias=model.bias + small), around, layout, tags)[0] - value) / small, bias, atol=1e-3)
    for k in range(3):
        moved = model._replace(moves=model.moves + small * np.eye(3)[k])
        assert np.isclose((likelihood_slope(moved, around, layout, tags)[0] - value) / small, moves[k], atol=1e-3)
        code = codes[5, k]
        changed = model.weights.copy()
        changed[k, code] += small
        assert np.isclose((likelihood_slope(model._replace(weights=changed), around, layout, tags)[0] - value) / small, weights[k, code], atol=1e-3)


def test_lines_are_described_alike_in_any_company():
    text = "One two two.\n\n  \nALL CAPS!! ÉÀ\nsame line\nsame line"
    alone, among = lines_of(text), lines_of("first\nthing", text, "", None, "\n", "last")
    assert alone.starts.tolist() == [0, 4] and among.starts.tolist() == [0, 2, 6, 6, 6, 6, 7]
    assert (among.codes[2:6] == alone.codes).all() and (among.length[2:6] == alone.length).all()
    assert alone.length.tolist() == [12, 15, 9, 9]


def test_unseen_documents_are_judged_right(spark):
    # Made up for the test: plain sentences, and lines of shouted or repeated words.
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeiourstnl") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(rng.randint(4, 12))).capitalize() + "."
    bad = lambda: " ".join([word()] * 9) if rng.random() < 0.5 else " ".join(word().upper() + "!!" for _ in range(8))
    rows, labels = [], []
    for i in range(400):
        poor = i % 3 == 0
        lines = [good() for _ in range(rng.randint(1, 6))] + ([bad() for _ in range(rng.randint(2, 5))] if poor else [])
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), i, "poor" if poor else "fine"))
        labels.append((i, int(not poor), "x"))
    odd = [(1000, None, 0, ""), (1001, "", 0, ""), (1002, " \n\t\n", 0, ""), (None, "A null id.", 0, ""), (1003, "long line. " * 30000, 0, ""), (3, rows[3][1], 0, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score int, quality string")
    marks = spark.createDataFrame([*labels, (None, 1, ""), (5, None, "")], "doc_id long, quality int, text string")
    got = score_quality(docs, marks).withColumn("fold", fold("doc_id", 5)).collect()
    assert len(got) == 406 and all(0 <= r.score <= 1 and r.held_out == (r.fold == 0) and r.predicted == int(r.score >= 0.3) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(unseen) > 50
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in unseen) >= 0.97 * len(unseen)
    empty = {r.score for r in got if r.doc_id in (1000, 1001, 1002)}
    assert len(empty) == 1 and not any(r.bad_lines for r in got if r.doc_id in (1000, 1001, 1002))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert len({r.score for r in score_quality(docs, marks.limit(0)).collect()}) == 1
    assert len({r.score for r in score_quality(docs, marks).collect()}) == 1
    assert score_quality(docs.limit(0), marks).collect() == []
