"""Shared fixtures: one local Spark session and builders of small transfer tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from transferlens import schema as S
from transferlens.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        app_name="transferlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="transferlens-test-checkpoints-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 (and the odd copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


# Default values of a made-up on-time transfer; tests override what they need.
DEFAULTS = {
    S.CONVERSATION_ID: None,
    S.DATE_REQUESTED: dt.datetime(2021, 1, 1, 12, 0),
    S.LAST_SENDER_MESSAGE_TIMESTAMP: None,
    S.REQUESTING_PRACTICE_ASID: "100000000001",
    S.REQUESTING_PRACTICE_NAME: "Practice A",
    S.REQUESTING_SUPPLIER: "SupplierA",
    S.REQUESTING_PRACTICE_ODS_CODE: "A00001",
    S.REQUESTING_PRACTICE_SICBL_ODS_CODE: "10A",
    S.REQUESTING_PRACTICE_SICBL_NAME: "Area A",
    S.SENDING_PRACTICE_ASID: "200000000002",
    S.SENDING_PRACTICE_NAME: "Practice B",
    S.SENDING_SUPPLIER: "SupplierB",
    S.SENDING_PRACTICE_ODS_CODE: "B00002",
    S.SENDING_PRACTICE_SICBL_ODS_CODE: "20B",
    S.SENDING_PRACTICE_SICBL_NAME: "Area B",
    S.SLA_DURATION: 3600,
    S.STATUS: S.INTEGRATED_ON_TIME,
    S.FAILURE_REASON: None,
    S.FINAL_ERROR_CODES: [],
    S.SENDER_ERROR_CODES: [],
    S.INTERMEDIATE_ERROR_CODES: [],
}


def transfer_rows(*overrides: dict) -> list[tuple]:
    """Rows of the working schema: defaults (an on-time transfer) with per-row overrides."""
    rows = []
    for i, o in enumerate(overrides):
        values = {**DEFAULTS, S.CONVERSATION_ID: f"CONV-{i:04d}", **o}
        rows.append(tuple(values[c] for c in S.TRANSFER_COLUMNS))
    return rows


@pytest.fixture
def make_transfers(spark):
    def build(*overrides: dict):
        return spark.createDataFrame(transfer_rows(*overrides), S.TRANSFER_SCHEMA)

    return build


@pytest.fixture
def scratch(spark):
    from transferlens.session import scratch_path

    return lambda name="t": scratch_path(spark, name)
