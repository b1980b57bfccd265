"""Alerts about practices that have stopped sending records, kept up to date as transfers arrive.

What is remembered of a practice are its active spans: stretches of time in
which it was never silent for longer than the limit.  A silence is a gap
between two spans, or after the last one.  A late row can fill a gap, so
nothing is dropped as late, and an alert that it refutes is withdrawn or
corrected.

Each micro-batch writes the spans and the changed alerts under its own number,
starting from the batch before.  A batch that is run again after a restart
writes the same again, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transferlens import schema as S
from transferlens.streaming.ingest import ANY_AGE

CODE = S.SENDING_PRACTICE_ODS_CODE
SPANS = f"{CODE} string, first timestamp_ntz, last timestamp_ntz"
RAISED, CORRECTED, WITHDRAWN = "raised", "corrected", "withdrawn"


def signs_of_life(transfers: DataFrame) -> DataFrame:
    """Spans of one day at most, from transfers that their sending practice answered; and a row without a code up to the latest request."""
    answered = transfers.filter(F.col(CODE).isNotNull() & F.col(S.DATE_REQUESTED).isNotNull() & F.col(S.LAST_SENDER_MESSAGE_TIMESTAMP).isNotNull())
    first_last = [F.min(S.DATE_REQUESTED).alias("first"), F.max(S.DATE_REQUESTED).alias("last")]
    seen = answered.groupBy(CODE, F.to_date(S.DATE_REQUESTED)).agg(*first_last).select(CODE, "first", "last")
    clock = transfers.agg(*first_last).filter("last IS NOT NULL").select(F.lit(None).cast("string").alias(CODE), "first", "last")
    return seen.unionByName(clock)


def join_spans(spans: DataFrame, days: int) -> DataFrame:
    """Join a practice's spans that are at most ``days`` times 24 hours apart; the row without a code keeps the latest request."""
    limit = F.make_dt_interval(F.lit(days))
    before = Window.partitionBy(CODE).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    until_now = before.rowsBetween(Window.unboundedPreceding, 0)
    named = spans.filter(F.col(CODE).isNotNull())
    fresh = named.withColumn("fresh", F.coalesce((F.col("first") > F.max("last").over(before) + limit).cast("int"), F.lit(0)))
    joined = fresh.withColumn("span", F.sum("fresh").over(until_now)).groupBy(CODE, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    clock = spans.filter(F.col(CODE).isNull()).groupBy(CODE).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.select(CODE, "first", "last").unionByName(clock)


def silences(spans: DataFrame, days: int) -> DataFrame:
    """(sending_practice_ods_code, silent_since, heard_again): the gaps between joined spans, and after the last if it is long enough."""
    clock = spans.filter(F.col(CODE).isNull()).agg(F.max("last").alias("clock"))  # one row
    following = F.lead("first").over(Window.partitionBy(CODE).orderBy("first"))
    ended = spans.filter(F.col(CODE).isNotNull()).select(CODE, F.col("last").alias("silent_since"), following.alias("heard_again"))
    ongoing = F.col("clock") > F.col("silent_since") + F.make_dt_interval(F.lit(days))
    return ended.crossJoin(F.broadcast(clock)).filter(F.col("heard_again").isNotNull() | ongoing).drop("clock")


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a batch changed: silences with ``change`` raised, corrected (it ended, or ended earlier) or withdrawn."""
    old = before.select(CODE, "silent_since", F.col("heard_again").alias("old_end"), F.lit(True).alias("old"))
    new = after.withColumn("new", F.lit(True))
    change = F.when(F.col("old").isNull(), RAISED).when(F.col("new").isNull(), WITHDRAWN).when(~F.col("old_end").eqNullSafe(F.col("heard_again")), CORRECTED)
    return new.join(old, [CODE, "silent_since"], "full").select(CODE, "silent_since", "heard_again", change.alias("change")).filter("change IS NOT NULL")


def start_silence_alerts(
    spark: SparkSession, source_path: str, work_path: str, days: int = 14, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start (or resume) watching Parquet files of transfers that arrive at ``source_path``.

    Under ``work_path``, ``spans/batch=N`` holds what is remembered after batch N
    and ``alerts/batch=N`` the alerts that it raised, corrected or withdrew.
    ``days`` must be at least 1 and stay the same for one ``work_path``.
    """
    if days < 1:
        raise ValueError(f"a silence must last at least one day, not {days}")
    stream = spark.readStream.schema(S.TRANSFER_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", ANY_AGE).parquet(source_path)

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        known = session.read.schema(SPANS).parquet(f"{work_path}/spans/batch={number - 1}") if number else session.createDataFrame([], SPANS)
        target = f"{work_path}/spans/batch={number}"
        join_spans(known.unionByName(signs_of_life(batch)), days).repartition(1).write.mode("overwrite").parquet(target)
        now = session.read.schema(SPANS).parquet(target)
        alert_changes(silences(known, days), silences(now, days)).repartition(1).write.mode("overwrite").parquet(f"{work_path}/alerts/batch={number}")

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{work_path}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_silences(spark: SparkSession, work_path: str) -> DataFrame:
    """The silences that hold now, from all alerts so far: of each silence the latest change counts."""
    latest = spark.read.parquet(f"{work_path}/alerts").groupBy(CODE, "silent_since").agg(F.max_by(F.struct("heard_again", "change"), "batch").alias("now"))
    return latest.filter(F.col("now.change") != WITHDRAWN).select(CODE, "silent_since", "now.heard_again")
