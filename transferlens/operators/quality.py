"""Splitting transfers into usable rows and a quarantine of rows that cannot be reported on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transferlens.operators.selection import label_quarantine

USABLE = "usable"
QUARANTINE = "quarantine"


def write_quarantine_split(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write usable and quarantined rows as two tables, ``{path}/usable`` and ``{path}/quarantine``.

    Both tables always exist, also without rows.  ``path`` must not exist yet.
    Returns both tables as read back.
    """
    labelled = label_quarantine(df)
    for name, rows in ((USABLE, labelled.where("problem IS NULL")), (QUARANTINE, labelled.where("problem IS NOT NULL"))):
        rows.write.mode("errorifexists").parquet(f"{path}/{name}")
    read = spark.read.schema(labelled.schema)
    return read.parquet(f"{path}/{USABLE}"), read.parquet(f"{path}/{QUARANTINE}")
