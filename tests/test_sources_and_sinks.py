"""Reading with schema checks, daily-file completeness, the CSV dialect and report paths."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from transferlens import schema as S
from transferlens.operators.quality import write_quarantine_split
from transferlens.sources.transfers import TransferSchemaError, read_transfers


def _write(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def _table(n=2, drop=None, retype=None):
    cols = {}
    for f in S.TRANSFER_SCHEMA.fields:
        t = f.dataType.simpleString()
        if t == "string":
            cols[f.name] = pa.array([f"{f.name}-{i}" for i in range(n)], pa.string())
        elif t == "timestamp_ntz":
            cols[f.name] = pa.array([dt.datetime(2023, 7, 1, i) for i in range(n)], pa.timestamp("us"))
        elif t == "bigint":
            cols[f.name] = pa.array(list(range(n)), pa.uint64())
        else:
            cols[f.name] = pa.array([[1, None, 1]] * n, pa.list_(pa.int64()))
    if drop:
        del cols[drop]
    if retype:
        cols[retype] = pa.array([1.5] * n)
    return pa.table(cols)


def test_read_checks_and_casts(spark, tmp_path):
    _write(str(tmp_path / "ok.parquet"), _table())
    df = read_transfers(spark, str(tmp_path / "ok.parquet"))
    assert df.schema == S.TRANSFER_SCHEMA
    assert df.collect()[1][S.FINAL_ERROR_CODES] == [1, None, 1]


@pytest.mark.parametrize("kwargs", [{"drop": S.STATUS}, {"retype": S.SLA_DURATION}, {"retype": S.CONVERSATION_ID}])
def test_read_fails_on_missing_or_mistyped_column(spark, tmp_path, kwargs):
    _write(str(tmp_path / "bad.parquet"), _table(**kwargs))
    with pytest.raises(TransferSchemaError):
        read_transfers(spark, str(tmp_path / "bad.parquet"))


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    rows = spark.createDataFrame([], S.TRANSFER_SCHEMA)
    rows.write.parquet(str(tmp_path / "table"))
    rows.drop(S.STATUS).write.mode("append").parquet(str(tmp_path / "table"))
    with pytest.raises(TransferSchemaError, match="missing column status"):
        read_transfers(spark, str(tmp_path / "table"))


def test_quarantine_tables_exist_without_rows(spark, tmp_path):
    usable, quarantined = write_quarantine_split(spark, spark.createDataFrame([], S.TRANSFER_SCHEMA), str(tmp_path / "split"))
    assert (usable.count(), quarantined.count()) == (0, 0)
