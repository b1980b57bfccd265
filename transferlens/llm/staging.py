"""Intermediate tables in the cluster's shared scratch folder.

A staged table cuts lineage: what reads it no longer depends on the executors
that computed it.  Tables are deleted as soon as the caller is done with them,
and those still there when the Python program ends, also after the session has
stopped.
"""

from __future__ import annotations

import atexit
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.session import scratch_path

BROADCAST_KEYS = 4_000_000  # 64-bit keys sent to every task at most; more are joined by a shuffle


class Staged(NamedTuple):
    table: DataFrame
    folder: JavaObject
    settings: JavaObject  # of the file system; they outlive the session


_STAGED: list[Staged] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it as read from there."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _STAGED.append(Staged(table, folder, spark.sparkContext._jsc.hadoopConfiguration()))
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stage` returned; nothing may read them afterwards."""
    for entry in [x for x in _STAGED if any(x.table is t for t in tables)]:
        _STAGED.remove(entry)
        entry.folder.getFileSystem(entry.settings).delete(entry.folder, True)


def stage_result(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage the table that ``make`` returns, then delete those that were staged on the way to it."""
    earlier = len(_STAGED)
    result = stage(make(), name)
    discard(*(x.table for x in _STAGED[earlier:] if x.table is not result))
    return result


@atexit.register
def discard_all() -> None:
    discard(*(x.table for x in _STAGED))


def select_keys(rows: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """``rows`` whose 64-bit ``column`` is ("left_semi") or isn't ("left_anti") in ``keys``, a staged table of that column.

    Up to :data:`BROADCAST_KEYS` keys go to the rows, so that the rows stay where they are.
    """
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if few else keys, column, how)
