"""Spelling variants against a comparison of all pairs of words."""

import random

from pyspark.sql import functions as F

from transferlens.llm.spelling import count_words, follow_forms, letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected_variants(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abzéÉ") for _ in range(rng.randint(1, 6))) for _ in range(500)}
    for base in ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (23, 47, 48, 49, 50, 120)):
        words.add(base)
        for place in (0, 1, len(base) // 2, len(base) - 1):
            words |= {base[:place] + base[place + 1 :], base[:place] + "z" + base[place:], base[:place] + "y" + base[place + 1 :]}
    counts = {w: rng.choice([1, 2, 5, 6, 25, 31, 200]) for w in sorted(words)}
    rows = [(w, n, "other") for w, n in counts.items()] + [(None, 3, ""), ("abab", None, "")]
    got = spelling_variants(spark.createDataFrame([r for r in rows if r[0] != "abab" or r[1]], "word string, n long, form string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == expected_variants(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(13)]
    assert {tuple(r) for r in follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()} == {(w, "w13") for w, _ in chain}


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = ["Straße ÉCOLE école1naïve", None, "", "x" * 5000 + " ab÷cd ñandú日本", "straße"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, run int")
    runs = letter_runs(docs)
    # U+00F7 (÷) lies inside the range of letters.
    assert sorted(r.run for r in runs.collect()) == sorted(["straße", "École", "école", "naïve", "x" * 5000, "ab÷cd", "ñandú", "straße"])
    assert sorted(r.run for r in letter_runs(docs, 6).collect()) == sorted(["straße", "x" * 5000, "straße"])
    counted = count_words(runs.select(F.col("run").alias("word")), 6, 2)
    assert [tuple(r) for r in counted.collect()] == [("straße", 2)]


def test_empty_vocabulary(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
