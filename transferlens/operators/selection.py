"""Row selection, flags and display projections over a transfer table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C


def filter_failures(df: DataFrame, status: str = S.STATUS) -> DataFrame:
    """Keep technical and unclassified failures (exact status text); nulls dropped."""
    return df.where(C.is_failure(status))


def filter_received(df: DataFrame, status: str = S.STATUS) -> DataFrame:
    """Keep the transfers the requesting practice received: on time or a process failure."""
    return df.where(C.is_received(status))


def flag_failure_status(df: DataFrame, status: str = S.STATUS) -> DataFrame:
    """Add ``is_technical_failure`` and ``is_unclassified_failure``; a null status gives null flags."""
    return df.withColumns(
        {
            "is_technical_failure": C.has_status(S.TECHNICAL_FAILURE, status),
            "is_unclassified_failure": C.has_status(S.UNCLASSIFIED_FAILURE, status),
        }
    )


def with_sla_band(df: DataFrame, duration: str = S.SLA_DURATION) -> DataFrame:
    """Add ``sla_band`` from the integration time in seconds."""
    return df.withColumn("sla_band", C.sla_band(duration))


# The five integration-time flags, by output name, in report order.
INTEGRATED_WITHIN_3_DAYS = "Integrated within 3 days"
INTEGRATED_WITHIN_8_DAYS = "Integrated within 8 days"
NOT_INTEGRATED_WITHIN_8_DAYS = "Not integrated within 8 days (integrated late + not integrated)"
INTEGRATED_LATE = "Integrated late"
NOT_INTEGRATED_WITHIN_14_DAYS = "Not integrated within 14 days"
SLA_FLAG_NAMES = (
    INTEGRATED_WITHIN_3_DAYS,
    INTEGRATED_WITHIN_8_DAYS,
    NOT_INTEGRATED_WITHIN_8_DAYS,
    INTEGRATED_LATE,
    NOT_INTEGRATED_WITHIN_14_DAYS,
)


def sla_flag_columns() -> dict[str, F.Column]:
    """The five 0/1 integration-time flags as columns, keyed by report name."""
    return {
        INTEGRATED_WITHIN_3_DAYS: C.flag_within_3_days(),
        INTEGRATED_WITHIN_8_DAYS: C.flag_within_8_days(),
        NOT_INTEGRATED_WITHIN_8_DAYS: C.flag_not_within_8_days(),
        INTEGRATED_LATE: C.flag_integrated_late(),
        NOT_INTEGRATED_WITHIN_14_DAYS: C.flag_not_within_14_days(),
    }


def project_display_columns(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``mapping`` is a list of (source, display name)."""
    return df.select(*[F.col(src).alias(name) for src, name in mapping])


# Display names of the transfer-level technical failures report.
TECHNICAL_FAILURE_DISPLAY = (
    (S.SENDING_PRACTICE_ASID, "sending practice ASID"),
    (S.SENDING_SUPPLIER, "sending supplier"),
    (S.SENDING_PRACTICE_ODS_CODE, "sending practice ODS code"),
    (S.SENDING_PRACTICE_SICBL_ODS_CODE, "sending practice Sub ICB Location ODS code"),
    (S.REQUESTING_PRACTICE_ASID, "requesting practice ASID"),
    (S.REQUESTING_SUPPLIER, "requesting supplier"),
    (S.REQUESTING_PRACTICE_ODS_CODE, "requesting practice ODS code"),
    (S.REQUESTING_PRACTICE_SICBL_ODS_CODE, "requesting practice Sub ICB Location ODS code"),
    (S.CONVERSATION_ID, "conversation ID"),
    (S.DATE_REQUESTED, "date requested"),
    (S.STATUS, "status"),
    (S.FAILURE_REASON, "failure reason"),
    ("unique final errors", "unique final errors"),
    ("unique sender errors", "unique sender errors"),
    ("unique intermediate errors", "unique intermediate errors"),
)


def with_unique_errors(df: DataFrame) -> DataFrame:
    """Add the three rendered error lists under their display names."""
    return df.withColumns(
        {
            "unique final errors": C.unique_errors(S.FINAL_ERROR_CODES),
            "unique sender errors": C.unique_errors(S.SENDER_ERROR_CODES),
            "unique intermediate errors": C.unique_errors(S.INTERMEDIATE_ERROR_CODES),
        }
    )


def quarantine_problem() -> F.Column:
    """Why a row cannot be reported on, first rule that applies; null when usable."""
    return (
        F.when(F.col(S.CONVERSATION_ID).isNull(), F.lit("null conversation_id"))
        .when(F.col(S.DATE_REQUESTED).isNull(), F.lit("null date_requested"))
        .when(F.col(S.STATUS).isNull(), F.lit("null status"))
        .when(~F.col(S.STATUS).isin(*S.STATUSES), F.lit("unknown status"))
    )


def label_quarantine(df: DataFrame) -> DataFrame:
    """Add ``problem`` to every row: null for usable rows."""
    return df.withColumn("problem", quarantine_problem())


# ----------------------------------------------------- reference SQL (DuckDB)

FILTER_FAILURES_SQL = """
SELECT * FROM transfers WHERE status IN ('Technical failure', 'Unclassified failure')
"""

FILTER_RECEIVED_SQL = """
SELECT * FROM transfers WHERE status IN ('Integrated on time', 'Process failure')
"""

FLAG_FAILURE_STATUS_SQL = """
SELECT conversation_id, date_requested, status,
       status = 'Technical failure' AS is_technical_failure,
       status = 'Unclassified failure' AS is_unclassified_failure
FROM transfers
"""

SLA_BAND_SQL = f"""
SELECT conversation_id, sla_duration, {C.sla_band_sql()} AS sla_band FROM transfers
"""


def _received_flag_sql(condition: str) -> str:
    return f"""
SELECT conversation_id, status, failure_reason, sla_duration,
       CAST(CASE WHEN {condition} THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM transfers WHERE status IN ('Integrated on time', 'Process failure')
"""


FLAG_WITHIN_3_DAYS_SQL = _received_flag_sql(
    f"status = 'Integrated on time' AND sla_duration <= {S.THREE_DAYS_IN_SECONDS}"
)
FLAG_WITHIN_8_DAYS_SQL = _received_flag_sql(
    f"status = 'Integrated on time' AND sla_duration > {S.THREE_DAYS_IN_SECONDS} "
    f"AND sla_duration <= {S.EIGHT_DAYS_IN_SECONDS}"
)
FLAG_NOT_WITHIN_8_DAYS_SQL = _received_flag_sql(
    "failure_reason IN ('Integrated late', 'Transferred, not integrated')"
)
FLAG_INTEGRATED_LATE_SQL = _received_flag_sql("failure_reason = 'Integrated late'")
FLAG_NOT_WITHIN_14_DAYS_SQL = _received_flag_sql("failure_reason = 'Transferred, not integrated'")

HOUR_BUCKET_SQL = f"""
SELECT conversation_id, date_requested, {C.hour_bucket_sql('date_requested')} AS hour FROM transfers
"""

UNIQUE_ERRORS_SQL = f"""
SELECT conversation_id,
       {C.unique_errors_sql('final_error_codes')} AS unique_final_errors,
       {C.unique_errors_sql('sender_error_codes')} AS unique_sender_errors,
       {C.unique_errors_sql('intermediate_error_codes')} AS unique_intermediate_errors
FROM transfers
"""

QUARANTINE_INVALID_TRANSFERS_SQL = """
SELECT conversation_id, date_requested, status,
       CASE WHEN conversation_id IS NULL THEN 'null conversation_id'
            WHEN date_requested IS NULL THEN 'null date_requested'
            WHEN status IS NULL THEN 'null status'
            WHEN status NOT IN ('Integrated on time', 'Technical failure', 'Process failure',
                                'Unclassified failure') THEN 'unknown status'
       END AS problem
FROM transfers
"""
