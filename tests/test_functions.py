"""Column builders: error lists, hour labels, SLA bands, flags, text rendering and parsing."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C


def one_column(spark, values, type_, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "codes, expected",
    [
        ([26, 19, 26, 99], "19 - Unauthorised req, 26 - Filed as attachment, 99 - Unexpected"),
        ([None, 19, None], "19 - Unauthorised req"),
        ([None, None], ""),
        ([], ""),
        ([8], "8 - Unknown error code"),
        ([404, 7, 2], "2 - Unknown error code, 7 - GP2GP disabled, 404 - Unknown error code"),
        (None, None),
    ],
)
def test_unique_errors(spark, codes, expected):
    assert one_column(spark, [codes], "array<bigint>", C.unique_errors) == [expected]


def test_describe_error_code_every_known_code_and_unknowns(spark):
    codes = sorted(S.ERROR_CODE_DESCRIPTIONS) + [1, 5, 8, 404]
    got = one_column(spark, codes, "bigint", C.describe_error_code)
    assert got == [S.ERROR_CODE_DESCRIPTIONS.get(c, "Unknown error code") for c in codes]


def test_hour_bucket_is_zone_free(spark):
    values = [
        dt.datetime(2021, 3, 28, 1, 30),
        dt.datetime(2023, 7, 1, 0, 0),
        dt.datetime(2023, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        got = one_column(spark, values, "timestamp_ntz", C.hour_bucket)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2021-03-28 01:00", "2023-07-01 00:00", "2023-12-31 23:00", None]


def test_sla_band_boundaries(spark):
    values = [0, 259200, 259201, 691200, 691201, None]
    got = one_column(spark, values, "bigint", C.sla_band)
    assert got == ["WITHIN_3_DAYS", "WITHIN_3_DAYS", "WITHIN_8_DAYS", "WITHIN_8_DAYS", "BEYOND_8_DAYS", None]


def test_flags_are_never_null(spark, make_transfers):
    df = make_transfers(
        {S.SLA_DURATION: 259200},
        {S.SLA_DURATION: 259201},
        {S.SLA_DURATION: None},
        {S.STATUS: S.PROCESS_FAILURE, S.FAILURE_REASON: "Integrated late", S.SLA_DURATION: 10},
        {S.STATUS: S.PROCESS_FAILURE, S.FAILURE_REASON: "Transferred, not integrated"},
        {S.STATUS: S.PROCESS_FAILURE, S.FAILURE_REASON: "Transferred, not integrated, with error"},
        {S.STATUS: None, S.FAILURE_REASON: None},
    )
    rows = df.select(
        C.flag_within_3_days().alias("a"),
        C.flag_within_8_days().alias("b"),
        C.flag_not_within_8_days().alias("c"),
        C.flag_integrated_late().alias("d"),
        C.flag_not_within_14_days().alias("e"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, 0, 0, 0),
        (0, 1, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (0, 0, 1, 1, 0),
        (0, 0, 1, 0, 1),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
