"""Unbroken runs of equal values in each key's rows, in time order.

Outages and supplier moves show as runs.  A busy practice may hold a large
share of all transfers, so runs are found day by day first; only each day's
summary, not its rows, is compared with the days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # rows of one key that are numbered in one window

RUN_KEY, RUN_NUMBER, RUN_VALUE = "run_key", "run_number", "run_value"


def find_runs(rows: DataFrame, key: str, time: str, tie: str, value: str, measures: dict[str, F.Column]) -> DataFrame:
    """One row per run: its key, number (from 1 in time order), value, first and last time, rows and summed measures.

    ``rows`` are ordered by ``time``, then ``tie``; key, time and value are never null.
    """
    day = Window.partitionBy(RUN_KEY, "_day")
    ordered = day.orderBy("_time", "_tie")
    named = rows.select(
        F.col(key).alias(RUN_KEY), F.col(time).cast("date").alias("_day"), F.col(time).alias("_time"), F.col(tie).alias("_tie"),
        F.col(value).alias(RUN_VALUE), *[m.alias(name) for name, m in measures.items()],
    )
    changed = F.coalesce((F.lag(RUN_VALUE).over(ordered) != F.col(RUN_VALUE)).cast("long"), F.lit(1))
    daily = (
        named.withColumn("_changed", changed)
        .withColumn("_part", F.sum("_changed").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(RUN_KEY, "_day", "_part")
        .agg(
            F.first(RUN_VALUE).alias(RUN_VALUE), F.min("_time").alias("first_time"), F.max("_time").alias("last_time"),
            F.count(F.lit(1)).alias("rows"), *[F.sum(name).alias(name) for name in measures],
        )
    )
    # A day's first run goes on with the run that ended the day before it, if their values are equal.
    days = Window.partitionBy(RUN_KEY).orderBy("_day")
    joined = F.coalesce((F.lag("_last").over(days) == F.col("_first")).cast("long"), F.lit(0))
    offsets = (
        daily.groupBy(RUN_KEY, "_day")
        .agg(F.min_by(RUN_VALUE, "_part").alias("_first"), F.max_by(RUN_VALUE, "_part").alias("_last"), F.max("_part").alias("_parts"))
        .withColumn("_joined", joined)
        .withColumn("_offset", F.sum(F.col("_parts") - F.col("_joined")).over(days.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_parts"))
        .select(RUN_KEY, "_day", "_offset")
    )
    return (
        daily.join(offsets, [RUN_KEY, "_day"])
        .groupBy(RUN_KEY, (F.col("_offset") + F.col("_part")).alias(RUN_NUMBER))
        .agg(
            F.first(RUN_VALUE).alias(RUN_VALUE), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
            F.sum("rows").alias("rows"), *[F.sum(name).alias(name) for name in measures],
        )
    )


def renumber_runs(runs: DataFrame, name: str) -> DataFrame:
    """Number the runs that were kept 1, 2, ... within their key, in blocks whose sizes are added up first."""
    blocks = runs.withColumn("_block", F.floor(F.col(RUN_NUMBER) / BLOCK))
    before = Window.partitionBy(RUN_KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        blocks.groupBy(RUN_KEY, "_block")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select(RUN_KEY, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(RUN_KEY, "_block").orderBy(RUN_NUMBER))
    return (
        blocks.withColumn("_within", within)
        .join(sizes, [RUN_KEY, "_block"])
        .withColumn(name, (F.col("_before") + F.col("_within")).cast("int"))
        .drop("_block", "_within", "_before")
    )
