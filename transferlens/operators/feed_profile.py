"""A profile of every column of the transfer feed, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C

UNDATED = "9999-12-31"  # stands for the month of rows without a date, after all others


def is_empty(name: str) -> Column:
    """Whether a value is there but says nothing: text of spaces only, or a list without elements."""
    if name in S.ERROR_CODE_LISTS:
        return F.coalesce(F.size(name) == 0, F.lit(False))
    if S.TRANSFER_SCHEMA[name].dataType.simpleString() == "string":
        return F.coalesce(F.trim(name) == "", F.lit(False))
    return F.lit(False)


def transfer_feed_profile(transfers: DataFrame) -> DataFrame:
    """Per month and column: rows, nulls, empty values, distinct values and those in no earlier month.

    Months are those of the request date as written; rows without one form the
    month null, which comes after all others.  Text compares exactly, so a
    trailing space makes another value.  Months without rows have no profile.

    Equal values of a month are counted inside each task first, so a value that
    most rows share shuffles few rows.  Then each value meets its own months,
    of which there are few, and learns which was the first.
    """
    month = F.coalesce(C.month_start(S.DATE_REQUESTED), F.lit(UNDATED).cast("date"))
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), is_empty(c).alias("empty")) for c in S.TRANSFER_COLUMNS]
    monthly = (
        transfers.select(month.alias("month"), F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell.column_name", "cell.value", "cell.empty", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seen = monthly.groupBy("column_name", "value", "empty").agg(
        F.min("month").alias("first_month"), F.collect_list(F.struct("month", "n")).alias("months")
    )
    known = F.col("value").isNotNull()
    return (
        seen.select("column_name", "value", "empty", "first_month", F.inline("months"))
        .groupBy("month", "column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
            F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("empties"),
            F.count_if(known).alias("distinct_values"),
            F.count_if(known & (F.col("month") == F.col("first_month"))).alias("new_values"),
        )
        .withColumn("month", F.nullif("month", F.lit(UNDATED).cast("date")))
    )


# ----------------------------------------------------- reference SQL (DuckDB)

def _column_sql(name: str) -> str:
    kind = S.TRANSFER_SCHEMA[name].dataType.simpleString()
    empty = f"len({name}) = 0" if name in S.ERROR_CODE_LISTS else f"trim({name}, ' ') = ''" if kind == "string" else "false"
    return f"""
SELECT month, '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls,
       count(*) FILTER ({empty}) AS empties, count(DISTINCT {name}) AS distinct_values,
       (SELECT count(*) FROM (SELECT min(coalesce(month, DATE '9999-12-31')) AS first
                              FROM dated WHERE {name} IS NOT NULL GROUP BY {name})
        WHERE first = coalesce(d.month, DATE '9999-12-31')) AS new_values
FROM dated d GROUP BY month"""


TRANSFER_FEED_PROFILE_SQL = (
    "WITH dated AS (SELECT *, CAST(date_trunc('month', date_requested) AS DATE) AS month FROM transfers)"
    + " UNION ALL ".join(_column_sql(name) for name in S.TRANSFER_COLUMNS)
)
