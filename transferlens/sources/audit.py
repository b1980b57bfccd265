"""Finding daily files of a transfer store that a report run could not use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.sources import transfers as TR
from transferlens.sources.daily_files import daily_object_key_column, list_store

UNREADABLE, MISSING_COLUMN, WRONG_TYPE = "unreadable", "missing column", "wrong type"


def _problem(stored) -> str | None:
    if isinstance(stored, str):
        return UNREADABLE
    problems = TR.schema_problems(stored)
    if any(p.startswith("missing column") for p in problems):
        return MISSING_COLUMN
    return WRONG_TYPE if problems else None


def audit_store(spark: SparkSession, root: str) -> DataFrame:
    """One row per daily file under ``root``: its key, cutoff, day, number of rows and problem (null: usable).

    Files are reached through the session's file systems.  Schemas come from
    the footers; rows are counted by one scan that reads no column.  A file
    that can't be read has no number of rows and stops nothing.
    """
    base = root.rstrip("/")
    name = F.regexp_extract("object_key", r"([0-9]{4}-[0-9]{2}-[0-9]{2})-transfers\.parquet$", 1)
    cutoff = F.regexp_extract("object_key", "/cutoff-([0-9]+)/", 1)
    files = list_store(spark, base).select("object_key", cutoff.try_cast("int").alias("cutoff_days"), name.try_cast("date").alias("day"))
    files = files.filter(F.col("object_key") == daily_object_key_column(F.col("cutoff_days"), F.col("day")))
    keys = [r.object_key for r in files.select("object_key").collect()]
    found = {path: _problem(stored) for path, stored in TR.stored_schemas(spark, [f"{base}/{k}" for k in keys]).items()}
    problems = spark.createDataFrame([(p[len(base) + 1 :], problem) for p, problem in found.items()], "object_key string, problem string")
    audited = files.join(problems, "object_key")
    readable = [path for path, problem in found.items() if problem != UNREADABLE]
    if not readable:
        return audited.select("object_key", "cutoff_days", "day", F.lit(None).cast("bigint").alias("rows"), "problem")
    key = F.regexp_extract("_metadata.file_path", f"({S.TRANSFER_DATA_VERSION}/cutoff-[^/]+/[^/]+/[^/]+/[^/]+/[^/]+)$", 1)
    counts = spark.read.parquet(*readable).select(key.alias("object_key")).groupBy("object_key").agg(F.count(F.lit(1)).alias("n"))
    rows = F.when(~F.col("problem").eqNullSafe(UNREADABLE), F.coalesce("n", F.lit(0)))
    return audited.join(counts, "object_key", "left").select("object_key", "cutoff_days", "day", rows.alias("rows"), "problem")
