"""Which share of transfers is integrated within each number of days.

Recent transfers may still be integrated, so counting them as failures would
make the latest weeks look bad.  The product-limit estimate uses each open
transfer for the days it has been watched and no longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.operators.conversations import latest_transfer_state

DAY_SECONDS = 86400
INTEGRATED_LATE = "Integrated late"


def time_to_integration_curve(transfers: DataFrame) -> DataFrame:
    """Per supplier pathway and day on which transfers were integrated: how many, of how many, and the share so far.

    Every conversation counts once, in its latest state.  ``transfers`` must
    carry the table-order columns.  Transfers without a date, and integrated
    ones without a duration, are left out.
    """
    now = transfers.agg(F.max(S.DATE_REQUESTED).alias("now"))  # one row
    pathway = [S.REQUESTING_SUPPLIER, S.SENDING_SUPPLIER]
    integrated = F.coalesce(F.col(S.STATUS) == S.INTEGRATED_ON_TIME, F.lit(False)) | F.coalesce(F.col(S.FAILURE_REASON) == INTEGRATED_LATE, F.lit(False))
    columns = [*pathway, S.DATE_REQUESTED, S.STATUS, S.FAILURE_REASON, S.SLA_DURATION]
    rows = latest_transfer_state(transfers, columns).filter(F.col(S.DATE_REQUESTED).isNotNull()).crossJoin(F.broadcast(now))
    watched = F.expr(f"CAST(extract(DAY FROM now - {S.DATE_REQUESTED}) AS BIGINT)")
    day = F.when(F.col("done"), F.when(F.col(S.SLA_DURATION) >= 0, F.ceil(F.col(S.SLA_DURATION) / DAY_SECONDS))).otherwise(watched)
    days = (
        rows.withColumn("done", integrated)
        .select(*pathway, "done", day.alias("day"))
        .filter("day IS NOT NULL")
        .groupBy(*pathway, "day")
        .agg(F.count_if("done").alias("integrated"), F.count(F.lit(1)).alias("leaving"))
    )
    # From here on there is one row per pathway and day.
    in_order = Window.partitionBy(*pathway).orderBy("day")
    days = days.withColumn("at_risk", F.sum("leaving").over(in_order.rowsBetween(0, Window.unboundedFollowing))).filter("integrated > 0")
    still_open = F.product(1 - F.col("integrated") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return days.select(*pathway, F.col("day").cast("long"), "integrated", "at_risk", (1 - still_open).alias("share_integrated"))
