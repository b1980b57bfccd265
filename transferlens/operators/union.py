"""Stacking daily transfer tables into one table in date order, keeping every duplicate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.sources import daily_files as D
from transferlens.sources.transfers import check_files

ROW_IN_DAY = "row_in_day"


def union_daily_tables(spark: SparkSession, day_files: Sequence[tuple[dt.date, str]]) -> DataFrame:
    """``UNION ALL`` of one stored table per day, with each row's day and position in its table.

    The day tables are read by one multi-path scan (files are split across
    tasks, nothing is shuffled) and each row keeps its 0-based position in
    its own file.  Sorting by ``(source_day, row_in_day)`` gives date order.
    """
    ordered = sorted(day_files)
    paths = [p for _, p in ordered]
    stacked = D.read_daily_files(spark, paths, check_files(spark, paths))
    return stacked.select(*S.TRANSFER_COLUMNS, D.SOURCE_DAY, F.col(D.ROW_IN_FILE).alias(ROW_IN_DAY))
