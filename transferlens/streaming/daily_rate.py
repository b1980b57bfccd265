"""The daily technical failure rate, maintained continuously as transfers arrive.

Transfers are read as a stream of Parquet files.  The per-day counts are a
streaming aggregation whose state holds one row per request day, so it is
bounded by the calendar, not by the data.  There is no watermark: a row
requested months ago still updates its day, and nothing is dropped as late.

Every micro-batch publishes the complete per-day table (a few hundred rows)
to the target path, replacing the previous one; the checkpoint makes a
restart resume from the last committed batch without losing or repeating
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transferlens import schema as S
from transferlens.functions import columns as C
from transferlens.sinks.csv import remove_own
from transferlens.sources.transfers import check_files
from transferlens.streaming.ingest import ANY_AGE

RATE_COLUMNS = ("day", "total_transfers", "total_technical_failures", "technical_failures_percentage")


def daily_counts(stream: DataFrame) -> DataFrame:
    """Streaming per-day totals and technical failures."""
    return stream.groupBy(C.calendar_day(S.DATE_REQUESTED).alias("day")).agg(
        F.count(F.lit(1)).alias("total_transfers"),
        F.count_if(C.has_status(S.TECHNICAL_FAILURE)).alias("total_technical_failures"),
    )


def start_daily_rate(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start (or resume) the continuous daily rate over Parquet files arriving at ``source_path``."""
    stream = (
        spark.readStream.schema(S.TRANSFER_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(source_path)
    )
    counts = daily_counts(stream)
    written: list[str] = []
    checked: set[str] = set()

    def check_arrived() -> None:
        # The stream reads under a fixed schema, which would fill a missing column with nulls.
        arrived = {r.path for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source_path).select("path").collect()}
        check_files(spark, sorted(arrived - checked))
        checked.update(arrived)

    check_arrived()

    def publish(batch: DataFrame, batch_id: int) -> None:
        check_arrived()
        # The complete table has one row per request day: a few hundred rows.
        rates = batch.withColumn(
            "technical_failures_percentage", C.percentage("total_technical_failures", "total_transfers")
        ).select(*RATE_COLUMNS)
        folder = f"{target_path}/batch={batch_id}"
        # Only these go to one task; the counts stay with the tasks that hold their state.
        rates.repartition(1).write.mode("overwrite").parquet(folder)
        _write_pointer(spark, target_path, batch_id)
        # Folders this query wrote earlier in this run are superseded once the
        # pointer has moved on; keep the previous one for readers in flight.
        written.append(folder)
        while len(written) > 2:
            remove_own(spark, written.pop(0))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _write_pointer(spark: SparkSession, target_path: str, batch_id: int) -> None:
    from transferlens.sinks.csv import rename_overwrite, write_text_file

    staged = f"{target_path}/_latest.{batch_id}.tmp"
    write_text_file(spark, staged, str(batch_id))
    rename_overwrite(spark, staged, f"{target_path}/_latest")


def read_daily_rate(spark: SparkSession, target_path: str) -> DataFrame:
    """The most recently published per-day table."""
    from transferlens.sinks.csv import read_text_file

    latest = read_text_file(spark, f"{target_path}/_latest").strip()
    return spark.read.parquet(f"{target_path}/batch={latest}").select(*RATE_COLUMNS)
