"""Continuous ingest of newly arriving daily transfer files into one table.

A Structured Streaming file source watches the transfer store for new
``*-transfers.parquet`` objects (listing only: no file content is read by
the source).  Each micro-batch checks the new files' footers in parallel,
loads the files that fit the schema with one multi-path scan and records the
others as rejected.

Exactly-once, across stops, restarts and lost executors:

- the checkpoint records which files each batch took, so a restart resumes
  after the last committed batch;
- the target table is partitioned by ``source_day`` and each batch rewrites
  only its own days (dynamic partition overwrite), so a batch that is
  replayed after a failure rewrites the same rows instead of adding them
  again;
- rejected files are written the same way, partitioned by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transferlens.sources import daily_files as D
from transferlens.sources import transfers as TR


# The fixed schema of the binary file source; only ``path`` is selected, so
# no file content is read.
_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


# A file is loaded however old its modification time is.
ANY_AGE = "36500d"


def new_files_stream(spark: SparkSession, store_root: str, cutoff_days: int, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of newly stored daily file paths for one cutoff."""
    watched = f"{store_root.rstrip('/')}/v11/cutoff-{cutoff_days}"
    return (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*-transfers.parquet")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(watched)
        .select("path")
    )


def load_batch(spark: SparkSession, paths: list[str], cutoff_days: int, target_path: str, rejected_path: str, batch_id: int) -> None:
    """Load one batch of new files idempotently and record the rejected ones."""
    if not paths:
        return
    # Only the exact key is a day's file; a copy beside it would replace the day.
    daily = [p for p in paths if D.is_daily_path(p, cutoff_days)]
    problems = {p: "not the key of a daily file" for p in paths if p not in daily} | TR.file_schema_problems(spark, daily)
    good = sorted(p for p, problem in problems.items() if problem is None)
    bad = sorted((p, problem) for p, problem in problems.items() if problem is not None)
    if good:
        rows = D.read_daily_files(spark, good).select(*D.INGEST_COLUMNS)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(D.SOURCE_DAY)
            .parquet(target_path)
        )
    if bad:
        rejected = spark.createDataFrame(bad, "path string, problem string").withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        (
            rejected.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(rejected_path)
        )


def start_ingest(
    spark: SparkSession,
    store_root: str,
    cutoff_days: int,
    target_path: str,
    rejected_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) the continuous ingest.

    With ``available_now`` the query loads every file present and stops;
    otherwise it polls every ``processing_time``.
    """
    files = new_files_stream(spark, store_root, cutoff_days, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is a list of file paths, bounded by max_files_per_trigger.
        paths = [r.path for r in batch.collect()]
        load_batch(spark, paths, cutoff_days, target_path, rejected_path, batch_id)

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, target_path: str) -> DataFrame:
    """The ingested table, with its columns in ingest order."""
    return spark.read.parquet(target_path).select(*D.INGEST_COLUMNS)
