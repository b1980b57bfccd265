"""Grouping words with their likely correct spelling.

Two words are near if one edit (a letter inserted, deleted or replaced) turns
one into the other.  Every letter is mapped to one of a few symbols, which
leaves far fewer different words and far fewer one-edit neighbours of each.
Near words have equal or neighbouring reduced words, so the neighbourhoods of
the reduced words are joined with the reduced vocabulary, and the original
words of each match are compared.

A pair is looked for from one side: by a deletion from the longer word, or by
the replacement of a symbol by a later one.  Both sides together cover the
full neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens.llm.staging import discard, stage

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "01234567"
LONGEST = 48  # longer words are matched by their ends, as their neighbourhoods would grow with the square of their length
END = 24


def letter_runs(documents: DataFrame, shortest: int = 1) -> DataFrame:
    """(doc_id, run): the maximal runs of at least ``shortest`` Latin letters in each text, A to Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.col("text").cast("string"), capitals, capitals.lower())
    found = F.regexp_extract_all(text, F.lit(rf"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return documents.select(F.col("doc_id").cast("long"), F.explode(found).alias("run"))


def count_words(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n): how often each ``word`` of at least ``shortest`` letters occurs, if at least ``least`` times."""
    return words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def reduce_word(word: Column | str) -> Column:
    """Each letter as one of a few symbols; a multiplicative hash spreads neighbours in the alphabet."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[(i * 2654435761 >> 7) % len(SYMBOLS)] for i in range(len(LETTERS))))


def neighbourhood(reduced: str) -> Column:
    """The reduced word, every deletion from it and every replacement of a symbol by a later one."""
    cut = f"concat(left({reduced}, i), substring({reduced}, i + 2))"
    later = f"filter(split('{SYMBOLS}', ''), s -> s > substring({reduced}, i + 1, 1))"
    replaced = f"transform({later}, s -> concat(left({reduced}, i), s, substring({reduced}, i + 2)))"
    places = f"sequence(0, length({reduced}) - 1)"
    return F.array_distinct(
        F.concat(F.array(reduced), F.expr(f"transform({places}, i -> {cut})"), F.expr(f"flatten(transform({places}, i -> {replaced}))"))
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of a vocabulary (word, n) that differ by one edit, in both orders.  Without repeats."""
    reduced = vocabulary.filter(F.length("word") <= LONGEST + 1).withColumn("reduced", reduce_word("word"))
    looking = reduced.select("word", "n", F.explode(neighbourhood("reduced")).alias("key"))
    found = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("reduced").alias("key"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = looking.withColumn("key", F.xxhash64("key")).join(found, "key").filter(one_edit)

    # One edit leaves the first or the last letters of a long word as they are.
    ends = F.array(F.xxhash64(F.lit(0), F.left("word", F.lit(END))), F.xxhash64(F.lit(1), F.right("word", F.lit(END))))
    long_words = vocabulary.filter(F.length("word") > LONGEST).select("word", "n", F.explode(ends).alias("key"))
    others = long_words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    long_pairs = long_words.join(others, "key").filter(one_edit).filter(F.greatest(F.length("word"), F.length("near")) > LONGEST + 1)

    both = pairs.unionByName(long_pairs).select("word", "n", "near", "near_n")
    turned = both.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return both.unionByName(turned).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last word on the way from form to form, for every row (word, form) of ``forms``.

    Forms must get more frequent by a factor from step to step, so the ways
    are short and end; each round doubles the steps that a row has taken.
    """
    current = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        following = stage(current.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        discard(current)
        current = following
        if current.filter("further IS NOT NULL").isEmpty():
            return current.select("word", "root")


def spelling_variants(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """Give each word of a vocabulary (word, n: its occurrences) the spelling it is probably a variant of.

    Returns one row per word: word, n, n_near (number of words one edit away),
    form (of those the most frequent one, ties to the first in code-point
    order, if it is at least ``ratio`` times as frequent as the word), form_n
    and root (the word reached by following forms; the word itself without a
    form).  Words must be different; null words and counts are left out; an
    empty vocabulary gives an empty result; other columns are ignored.
    """
    words = stage(vocabulary.filter("word IS NOT NULL AND n IS NOT NULL").select("word", F.col("n").cast("long")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = near.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))
    likely = F.col("near_n") >= ratio * F.col("n")
    described = stage(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likely, F.col("near")).alias("form"),
            F.when(likely, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = follow_forms(described.filter("form IS NOT NULL"))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
