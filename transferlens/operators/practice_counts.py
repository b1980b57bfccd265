"""Distinct practices in any range of days, from one small sketch per day.

The sketches are HyperLogLog summaries that Spark can merge: the practices of
a range are counted by merging its days, without reading the transfers again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S

PRECISION = 14  # 2 ** PRECISION counters a day: a standard error of 0.8 %


def daily_practice_sketches(transfers: DataFrame) -> DataFrame:
    """(day, practices): per day of request, a sketch of the practice codes on either side."""
    codes = F.explode(F.array(S.REQUESTING_PRACTICE_ODS_CODE, S.SENDING_PRACTICE_ODS_CODE))
    seen = transfers.select(F.to_date(S.DATE_REQUESTED).alias("day"), codes.alias("code")).filter("day IS NOT NULL AND code IS NOT NULL")
    return seen.groupBy("day").agg(F.hll_sketch_agg("code", PRECISION).alias("practices"))


def distinct_practices(sketches: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``practices``, the number of distinct practices, to windows (window_start, window_end: midnights).

    Each different window is merged once, from the stored days inside it; a
    window without any gets 0.  The window's end is not part of it.
    """
    bounds = ["window_start", "window_end"]
    stored = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last"))  # one row
    first, last = F.greatest(F.to_date("window_start"), "first"), F.least(F.date_sub(F.to_date("window_end"), 1), "last")
    asked = windows.select(*bounds).distinct().crossJoin(F.broadcast(stored)).withColumns({"from": first, "to": last}).filter("from <= to")
    days = asked.select(*bounds, F.explode(F.sequence("from", "to")).alias("day"))
    merged = days.join(sketches, "day").groupBy(*bounds).agg(F.hll_sketch_estimate(F.hll_union_agg("practices")).alias("practices"))
    return windows.join(merged, bounds, "left").withColumn("practices", F.coalesce("practices", F.lit(0)).cast("long"))
