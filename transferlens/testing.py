"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

TABLES = ("transfers", "report_requests", "transfer_partitions")


def duckdb_connection(data_dir: str, tables: Iterable[str] = TABLES):
    """An in-process DuckDB connection with each table registered as a view."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _normal(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_normal(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(_normal(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_normal(v) for v in row) for row in rel.fetchall())


def compare(df: DataFrame, con, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal as multisets)."""
    problems = []
    columns, expected = duckdb_rows(con, sql)
    if list(df.columns) != columns:
        problems.append(f"columns differ: spark {df.columns} vs sql {columns}")
    actual = spark_rows(df)
    if actual != expected:
        missing = expected - actual
        extra = actual - expected
        problems.append(
            f"rows differ: {sum(missing.values())} only in SQL, {sum(extra.values())} only in Spark; "
            f"e.g. sql {list(missing)[:2]} spark {list(extra)[:2]}"
        )
    return problems
