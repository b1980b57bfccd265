"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from transferlens.llm.components import connected_components
from transferlens.llm.near_dedup import ROWS_PER_BAND, band_count, band_keys, minima, near_duplicate_groups


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_documents():
    """Invented texts: a family of edited copies, exact copies, short, blank and null ones."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([2, 20, 90])))) for i in range(60)]
    base = rng.choices(words, k=150)
    for i in range(60, 420):
        copy = list(base)
        for _ in range(rng.randrange(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(500, None), (501, ""), (502, " \n "), (503, "One"), (504, "one"), (505, rows[3][1].upper() + "\t"), (506, "é É"), (507, "x " * 30000)]
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, size, percent):
    rows = made_up_documents()
    table = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, component string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(table, size, percent).collect()}
    assert got == expected_groups(rows, size, percent)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (3, "a b c d e f")]
    got = sorted(near_duplicate_groups(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(3, 3, True), (7, 3, False), (7, 3, False)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 100), (201, 200), (None, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 200: 200, 201: 200}


def test_edges_are_worked_out_once(spark):
    """They can be the result of comparing all near copies."""
    made = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([(i, i + 1) for i in range(10)], 2).map(lambda row: made.add(1) or row)
    assert connected_components(spark.createDataFrame(rows, "a long, b long")).count() == 11
    assert made.value == 10


def test_sets_without_a_common_shingle_share_no_band():
    """Otherwise chance alone joins most of a large corpus into one family, whose pairs are all compared."""
    count, size, bands = 30000, 40, band_count(0.8)
    values = np.random.default_rng(3).integers(0, 2**64, count * size, np.uint64)  # made-up hashes, no two alike
    keys = band_keys(minima(values, np.arange(count + 1) * size, bands * ROWS_PER_BAND), bands)
    assert len(np.unique(keys)) == count * bands
