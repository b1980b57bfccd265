"""The system supplier that a practice used at the time of a transfer.

Transfers without a supplier take the one under which their practice was last
seen.  A practice's sightings are searched day by day: within the day of the
request, and otherwise from the last sighting of an earlier day.  So the work
for a busy practice is spread over its days, and no two transfers are paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferlens import schema as S

SIDES = ((S.REQUESTING_PRACTICE_ODS_CODE, S.REQUESTING_SUPPLIER), (S.SENDING_PRACTICE_ODS_CODE, S.SENDING_SUPPLIER))


def stated_supplier(column: str) -> Column:
    """The supplier without spaces around it; null if that leaves nothing."""
    return F.nullif(F.trim(column), F.lit(""))


def both_sides(transfers: DataFrame) -> DataFrame:
    """(code, at, supplier) of both practices of every transfer with a date; without null codes."""
    sides = [F.struct(F.col(code).alias("code"), stated_supplier(supplier).alias("supplier")) for code, supplier in SIDES]
    rows = transfers.filter(F.col(S.DATE_REQUESTED).isNotNull()).select(F.col(S.DATE_REQUESTED).alias("at"), F.explode(F.array(*sides)).alias("side"))
    return rows.select("side.code", "at", "side.supplier").filter("code IS NOT NULL")


def last_known_suppliers(transfers: DataFrame) -> DataFrame:
    """(code, at, known): for each practice and time at which it was seen, the supplier last seen until then.

    Of several suppliers at one time the least counts.
    """
    # The least of several texts is found by sorting.  Dealt out first, rows are sorted in small parts and not by the task that reads a whole file.
    seen = both_sides(transfers).repartition("code", "at").groupBy("code", "at").agg(F.min("supplier").alias("supplier")).withColumn("day", F.to_date("at"))
    until_then = Window.partitionBy("code", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = seen.withColumn("known", F.last("supplier", ignorenulls=True).over(until_then))
    # One row per practice and day.
    days = seen.groupBy("code", "day").agg(F.max_by("supplier", F.when(F.col("supplier").isNotNull(), F.col("at"))).alias("closing"))
    before = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("code", "day", F.last("closing", ignorenulls=True).over(before).alias("earlier"))
    return within.join(days, ["code", "day"]).select("code", "at", F.coalesce("known", "earlier").alias("known"))


def supplier_at_request_time(transfers: DataFrame) -> DataFrame:
    """Every transfer's id, date and the suppliers of both practices at that time.

    A supplier that the transfer states itself stays.  Null if the practice or
    the date is null, or the practice was not seen under a supplier until then.
    Only transfers that lack a supplier are joined with what is known.
    """
    own = transfers.select(
        S.CONVERSATION_ID, S.DATE_REQUESTED, *[c for c, _ in SIDES], *[stated_supplier(s).alias(s) for _, s in SIDES]
    )
    lacking = " OR ".join(f"{supplier} IS NULL" for _, supplier in SIDES)
    columns = [S.CONVERSATION_ID, S.DATE_REQUESTED, *[s for _, s in SIDES]]
    known = last_known_suppliers(transfers).filter("known IS NOT NULL")
    filled = own.filter(lacking)
    for code, supplier in SIDES:
        answers = known.select(F.col("code").alias(code), F.col("at").alias(S.DATE_REQUESTED), "known")
        filled = filled.join(answers, [code, S.DATE_REQUESTED], "left").withColumn(supplier, F.coalesce(supplier, "known")).drop("known")
    return own.filter(f"NOT ({lacking})").select(*columns).unionByName(filled.select(*columns))
