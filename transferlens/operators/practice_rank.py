"""How central practices are to the flow of patient records.

A walker follows transfers from sending to requesting practices and now and
then jumps to any practice.  Each practice's share of the walker's steps is its
rank.  Transfers are counted once per pair of practices first; the walk's
steps then work on those pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.session import checkpoint_root

STEPS = 6  # between two checks for convergence


def practice_transfer_rank(transfers: DataFrame, follow: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """(ods_code, rank) of every practice on either side of a transfer; ranks add up to 1.

    With the chance ``follow`` the walker takes one of the transfers that leave
    the practice, each equally likely; otherwise, and where none leaves, any
    practice.  Steps go on until no rank can change by more than the share
    ``tolerance`` of itself.
    """
    checkpoint_root(transfers.sparkSession)
    sides = (S.SENDING_PRACTICE_ODS_CODE, S.REQUESTING_PRACTICE_ODS_CODE)
    flows = transfers.groupBy(*[F.col(c).alias(n) for c, n in zip(sides, ("source", "ods_code"), strict=True)]).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    links = flows.filter("source IS NOT NULL AND ods_code IS NOT NULL")
    leaving = links.groupBy("source").agg(F.sum("n").alias("total"))
    links = links.join(leaving, "source").select("source", "ods_code", (F.col("n") / F.col("total")).alias("chance")).checkpoint()
    codes = flows.select(F.explode(F.array("source", "ods_code")).alias("ods_code")).filter("ods_code IS NOT NULL").distinct()
    ranks = codes.join(leaving.select(F.col("source").alias("ods_code"), "total"), "ods_code", "left")
    ranks = ranks.select("ods_code", F.col("total").isNull().alias("sink")).checkpoint()
    count = ranks.count()
    ranks = ranks.withColumn("rank", F.lit(1.0 / max(count, 1)))
    while count:
        for _ in range(STEPS):
            before = ranks
            came = links.join(before.select(F.col("ods_code").alias("source"), "rank"), "source")
            came = came.groupBy("ods_code").agg(F.sum(F.col("rank") * F.col("chance")).alias("came"))
            stuck = before.agg(F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0)).alias("stuck"))  # one row
            jumped = (1 - follow) / count + F.col("stuck") * (follow / count)
            ranks = before.withColumnRenamed("rank", "previous").join(came, "ods_code", "left").crossJoin(F.broadcast(stuck))
            ranks = ranks.select("ods_code", "sink", (jumped + follow * F.coalesce("came", F.lit(0.0))).alias("rank"), "previous")
            changed, ranks = ranks, ranks.drop("previous")
        changed = changed.checkpoint()
        ranks = changed.drop("previous")
        # All later steps together change a rank by at most follow / (1 - follow) times the sum of the last changes.
        moved, least = changed.agg(F.sum(F.abs(F.col("rank") - F.col("previous"))), F.min("rank")).first()
        if moved * follow / (1 - follow) <= tolerance * least:
            break
    total = ranks.agg(F.sum("rank").alias("total"))  # one row; 1 but for rounding
    return ranks.crossJoin(F.broadcast(total)).select("ods_code", (F.col("rank") / F.col("total")).alias("rank"))
