"""Cleaning stored daily transfer files, so that reports count every transfer once and with its latest outcome."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C
from transferlens.plans.windows import ReportingWindow
from transferlens.sinks.csv import part_files, remove_own, rename_overwrite
from transferlens.sources import daily_files as D
from transferlens.sources import transfers as TR

BROADCAST_ROWS = 4_000_000  # lost rows whose places are sent to every task at most; more are joined by a shuffle


def superseded_rows(rows: DataFrame) -> DataFrame:
    """Rows of daily files whose conversation has a later one: their day, position and status.

    The latest row has the greatest last sender message timestamp, null being
    the lowest; of equals it is that of the latest day, then of the last
    position.  Rows without a conversation id are never superseded.
    """
    place = (D.SOURCE_DAY, D.ROW_IN_FILE)
    held = rows.filter(F.col(S.CONVERSATION_ID).isNotNull()).select(S.CONVERSATION_ID, S.LAST_SENDER_MESSAGE_TIMESTAMP, *place, S.STATUS)
    latest = (
        held.groupBy(S.CONVERSATION_ID)
        .agg(F.max(F.struct(S.LAST_SENDER_MESSAGE_TIMESTAMP, *place)).alias("latest"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(S.CONVERSATION_ID, *[F.col(f"latest.{p}").alias(f"latest_{p}") for p in place])
    )
    is_latest = [F.col(p) == F.col(f"latest_{p}") for p in place]
    return held.join(latest, S.CONVERSATION_ID).filter(~(is_latest[0] & is_latest[1])).select(*place, S.STATUS)


def correct_daily_files(spark: SparkSession, root: str, cutoff_days: int, window: ReportingWindow) -> DataFrame:
    """Keep only the latest row of each conversation in the window's daily files; returns what changed per day.

    Only files that lose rows are rewritten, with their columns, types and
    order of rows.  New files are written aside first and then each replaces its
    old one in a single step.  A stopped run therefore leaves every file whole,
    and as the latest rows are never removed, running it again finishes the
    work.  On corrected files it changes nothing.
    """
    paths = D.check_complete(spark, root, cutoff_days, window)
    schemas = TR.check_files(spark, paths)
    rows = D.read_daily_files(spark, paths, schemas)
    lost = superseded_rows(rows).checkpoint()

    def counts(table: DataFrame, when: str) -> DataFrame:
        failed = F.count_if(C.has_status(S.TECHNICAL_FAILURE))
        return table.groupBy(F.col(D.SOURCE_DAY).alias("day")).agg(F.count(F.lit(1)).alias(f"rows_{when}"), failed.alias(f"technical_failures_{when}"))

    days = window.day_spine(spark).select("day").join(counts(rows, "before"), "day", "left").join(counts(lost, "lost"), "day", "left").na.fill(0)
    report = days.select(
        "day",
        "rows_before",
        (F.col("rows_before") - F.col("rows_lost")).alias("rows_after"),
        "technical_failures_before",
        (F.col("technical_failures_before") - F.col("technical_failures_lost")).alias("technical_failures_after"),
    ).checkpoint()  # counted before any file changes

    changed = {r.day: r.rows_before - r.rows_after for r in report.filter("rows_after < rows_before").collect()}
    places = lost.select(D.SOURCE_DAY, D.ROW_IN_FILE)
    if sum(changed.values()) <= BROADCAST_ROWS:  # the files' rows need not be shuffled to find them
        places = F.broadcast(places)
    targets = {day: path for day, path in zip(window.days(), paths, strict=True) if day in changed}
    by_schema: dict[str, dict] = {}
    for day, path in targets.items():
        by_schema.setdefault(schemas[path].json(), {})[day] = path
    staging = f"{root.rstrip('/')}/_corrected-{uuid.uuid4().hex}"
    try:
        written = {}
        for number, group in enumerate(by_schema.values()):
            written |= write_without(spark, group, places, f"{staging}/{number}")
        for day, path in targets.items():
            rename_overwrite(spark, written[day], path)
    finally:
        remove_own(spark, staging)
    return report


def write_without(spark: SparkSession, files: dict, lost: DataFrame, folder: str) -> dict:
    """Write daily files of one schema, given by day, without the rows at ``lost`` days and positions; returns each day's new file."""
    stored = spark.read.parquet(*files.values())
    kept = (
        TR.with_table_order(stored)
        .withColumns({D.SOURCE_DAY: D.day_of_path(F.col(S.ORDER_FILE)), D.ROW_IN_FILE: F.col(S.ORDER_ROW)})
        .join(lost, [D.SOURCE_DAY, D.ROW_IN_FILE], "left_anti")
    )
    ordered = D.deal_by_day(kept, D.SOURCE_DAY, len(files)).sortWithinPartitions(D.SOURCE_DAY, D.ROW_IN_FILE)
    ordered.select(*stored.columns, D.SOURCE_DAY).write.partitionBy(D.SOURCE_DAY).parquet(folder)
    written = {}
    for day in files:
        own = f"{folder}/{D.SOURCE_DAY}={day.isoformat()}"
        if not (parts := part_files(spark, own)):  # no row is left
            stored.limit(0).coalesce(1).write.mode("overwrite").parquet(own)
            parts = part_files(spark, own)
        (part,) = parts
        written[day] = part.getPath().toString()
    return written
