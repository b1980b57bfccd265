"""Publishing reports again whose input changed after they were run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.plans import requests as Q
from transferlens.plans.job import run_scheduled_report_requests
from transferlens.session import checkpoint_root
from transferlens.sources.daily_files import daily_object_key_column

WAIT, RERUN, CURRENT = "wait", "rerun", "current"


def outdated_reports(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """What to do about each published report, by its latest request and the store's ``listing``.

    A report waits while a day of its window has no file; otherwise it is
    rerun if any of its files changed after the request, and is current if not.
    """
    checkpoint_root(requests.sparkSession)
    resolved = Q.resolve_report_requests(requests).checkpoint()  # reading the raw settings is costly and used three times
    resolved = resolved.filter("valid AND CAST(window_end AS DATE) > CAST(window_start AS DATE)")
    turn = F.struct("requested_at", "request_id")
    latest = (
        resolved.join(Q.publish_paths(resolved), "request_id")
        .groupBy("report_path")
        .agg(F.max_by(F.struct("request_id", "output_root"), turn).alias("run"))
        .select("run.request_id", F.expr("substring(report_path, length(regexp_replace(run.output_root, '/+$', '')) + 2)").alias("report_path"))
    )
    days = Q.window_day_spine(resolved).select(
        "request_id", "requested_at", daily_object_key_column(F.col("cutoff_days"), F.col("day")).alias("object_key")
    )
    stored = listing.groupBy("object_key").agg(F.max("last_modified").alias("last_modified"), F.lit(True).alias("stored"))
    files = (
        days.join(stored, "object_key", "left")
        .groupBy("request_id")
        .agg(
            F.count_if(F.col("stored").isNull()).alias("missing_files"),
            F.count_if(F.col("last_modified") > F.col("requested_at")).alias("changed_files"),
        )
    )
    action = F.when(F.col("missing_files") > 0, WAIT).when(F.col("changed_files") > 0, RERUN).otherwise(CURRENT)
    return latest.join(files, "request_id").withColumn("action", action)


def rerun_outdated_reports(spark: SparkSession, requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Publish every outdated report again, with the window of its own request.

    Returns :func:`outdated_reports` with the ``status`` and ``error`` of the
    runs made.  A run that fails leaves the report published before.
    """
    checkpoint_root(spark)
    decided = outdated_reports(requests, listing).checkpoint()
    outcomes = run_scheduled_report_requests(spark, requests.join(decided.filter(F.col("action") == RERUN), "request_id", "left_semi"))
    return decided.join(outcomes.select("request_id", "status", "error"), "request_id", "left")
