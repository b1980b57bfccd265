"""Randomised comparisons of column builders with plain-Python versions (fixed seeds)."""

from __future__ import annotations

import random

from transferlens import schema as S
from transferlens.functions import columns as C


def _python_unique_errors(codes):
    if codes is None:
        return None
    distinct = sorted({c for c in codes if c is not None})
    return ", ".join(f"{c} - {S.ERROR_CODE_DESCRIPTIONS.get(c, 'Unknown error code')}" for c in distinct)


def _python_band(d):
    if d is None:
        return None
    if d <= 259200:
        return "WITHIN_3_DAYS"
    if d <= 691200:
        return "WITHIN_8_DAYS"
    return "BEYOND_8_DAYS"


def test_unique_errors_on_random_lists(spark):
    rng = random.Random(7)
    pool = list(S.ERROR_CODE_DESCRIPTIONS) + [1, 5, 8, 100, 404, None]
    lists = [None if rng.random() < 0.05 else [rng.choice(pool) for _ in range(rng.randint(0, 6))] for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<bigint>")
    got = {r.i: r.t for r in df.select("i", C.unique_errors("v").alias("t")).collect()}
    assert all(got[i] == _python_unique_errors(v) for i, v in enumerate(lists))


def test_sla_band_on_random_durations(spark):
    rng = random.Random(11)
    edges = [0, 259199, 259200, 259201, 691199, 691200, 691201]
    values = [None if rng.random() < 0.05 else rng.choice(edges + [rng.randint(0, 2_000_000)]) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v bigint")
    got = {r.i: r.b for r in df.select("i", C.sla_band("v").alias("b")).collect()}
    assert all(got[i] == _python_band(v) for i, v in enumerate(values))
