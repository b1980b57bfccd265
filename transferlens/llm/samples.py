"""Bounded training samples and the folds that keep held-out rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 500  # rows of a scarce kind that a sample keeps


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, size: int, kind: str) -> DataFrame:
    """About ``size`` of the rows, chosen by a hash of ``key``, and more of scarce kinds; all of them if there are fewer.

    Of each ``kind`` (a column without nulls) at least about :data:`LEAST`
    rows stay, or ``size`` divided by the number of kinds if that is less; a
    kind with fewer rows stays whole.  So there are never more than about twice
    ``size`` rows.  ``stands_for`` is how many rows of the table each one stands for.
    """
    kinds = rows.groupBy(kind).agg(F.count("*").alias("n"))
    total = kinds.agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))  # one row
    rate = F.expr(f"least(1D, greatest({size} / total, least({LEAST}, {size} / kinds) / n))")
    rates = kinds.crossJoin(F.broadcast(total)).select(kind, rate.alias("rate"))  # one row a kind
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.col("rate") * (1 << 30)
    return rows.join(F.broadcast(rates), kind).filter(drawn).withColumn("stands_for", 1 / F.col("rate")).drop("rate")
