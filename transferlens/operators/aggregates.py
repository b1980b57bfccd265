"""Grouped aggregates of the four reports and the run metric.

All of them are decomposable (counts, sums, min-by), so Spark aggregates
each partition before the shuffle: a practice holding a large share of the
rows costs one partial row per task, not one hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C
from transferlens.operators import selection as sel

NUMBER_OF_TRANSFERS = "number of transfers"

# Group keys of the outcome counts: the supplier pathway, the outcome and the
# three rendered error lists.
PATHWAY_OUTCOME_KEYS = (
    "requesting supplier",
    "sending supplier",
    "status",
    "failure reason",
    "unique final errors",
    "unique sender errors",
    "unique intermediate errors",
)


def count_by_pathway_outcome(df: DataFrame) -> DataFrame:
    """Count conversation ids per supplier pathway, outcome and rendered error lists.

    Null keys form their own groups; a null conversation id is not counted.
    Rows are grouped by the canonical (sorted, distinct, non-null) error
    lists, which render one-to-one to the published text, and only the
    grouped rows are rendered: the string work is per group, not per
    transfer.
    """
    keyed = df.select(
        F.col(S.REQUESTING_SUPPLIER).alias("requesting supplier"),
        F.col(S.SENDING_SUPPLIER).alias("sending supplier"),
        F.col(S.STATUS).alias("status"),
        F.col(S.FAILURE_REASON).alias("failure reason"),
        C.canonical_codes(S.FINAL_ERROR_CODES).alias("_final"),
        C.canonical_codes(S.SENDER_ERROR_CODES).alias("_sender"),
        C.canonical_codes(S.INTERMEDIATE_ERROR_CODES).alias("_intermediate"),
        S.CONVERSATION_ID,
    )
    counted = keyed.groupBy(*PATHWAY_OUTCOME_KEYS[:4], "_final", "_sender", "_intermediate").agg(
        F.count(S.CONVERSATION_ID).alias(NUMBER_OF_TRANSFERS)
    )
    return counted.select(
        *PATHWAY_OUTCOME_KEYS[:4],
        C.render_codes("_final").alias("unique final errors"),
        C.render_codes("_sender").alias("unique sender errors"),
        C.render_codes("_intermediate").alias("unique intermediate errors"),
        NUMBER_OF_TRANSFERS,
    )


HOUR = "Date/Time"


def count_by_hour(df: DataFrame) -> DataFrame:
    """Per requested hour: transfers, technical failures and unclassified failures.

    Hours without rows get no row; a null status adds to neither failure count.
    """
    return (
        df.select(
            C.hour_bucket(S.DATE_REQUESTED).alias(HOUR),
            S.CONVERSATION_ID,
            C.has_status(S.TECHNICAL_FAILURE).alias("is_technical_failure"),
            C.has_status(S.UNCLASSIFIED_FAILURE).alias("is_unclassified_failure"),
        )
        .groupBy(HOUR)
        .agg(
            F.count(S.CONVERSATION_ID).alias("Total number of transfers"),
            F.count_if(F.col("is_technical_failure")).alias("Total technical failures"),
            F.count_if(F.col("is_unclassified_failure")).alias("Total unclassified failures"),
        )
    )


TRANSFERS_RECEIVED = "GP2GP Transfers received"
FIRST_ATTRIBUTES = (
    S.REQUESTING_PRACTICE_SICBL_NAME,
    S.REQUESTING_PRACTICE_SICBL_ODS_CODE,
    S.REQUESTING_PRACTICE_NAME,
)


def practice_sla_totals(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per requesting practice: the five integration-time flag sums, the transfer
    count and the area and practice names of its first row in ``order``.

    Two levels.  The first groups by practice, the three names and all but
    the last order column, keeping the least last order column (a number
    for table order) with the sums: a hash aggregate over the data, combined
    map-side, whose output holds one row per name variant and file, not
    per transfer.  The second picks, per practice, the names of the least
    order key with ``min_by`` over that small result, so the three names come
    from one row (nulls kept) and no full-data sort is needed.
    """
    flagged = df.withColumns(sel.sla_flag_columns())
    *outer, last = list(order)
    level1 = flagged.groupBy(S.REQUESTING_PRACTICE_ODS_CODE, *FIRST_ATTRIBUTES, *outer).agg(
        F.min(last).alias("_first_position"),
        *[F.sum(F.col(name)).cast("bigint").alias(name) for name in sel.SLA_FLAG_NAMES],
        F.count(S.CONVERSATION_ID).alias(TRANSFERS_RECEIVED),
    )
    first = F.min_by(
        F.struct(*[F.col(c) for c in FIRST_ATTRIBUTES]),
        F.struct(*[F.col(c) for c in outer], F.col("_first_position")),
    ).alias("_first")
    aggregated = level1.groupBy(S.REQUESTING_PRACTICE_ODS_CODE).agg(
        first,
        *[F.sum(F.col(name)).cast("bigint").alias(name) for name in sel.SLA_FLAG_NAMES],
        F.sum(TRANSFERS_RECEIVED).cast("bigint").alias(TRANSFERS_RECEIVED),
    )
    return aggregated.select(
        S.REQUESTING_PRACTICE_ODS_CODE,
        *[F.col(f"_first.{c}").alias(c) for c in FIRST_ATTRIBUTES],
        *sel.SLA_FLAG_NAMES,
        TRANSFERS_RECEIVED,
    )


def practice_first_attributes(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per requesting practice, the area name, area code and practice name of its first row."""
    totals = practice_sla_totals(df, order)
    return totals.select(S.REQUESTING_PRACTICE_ODS_CODE, *FIRST_ATTRIBUTES)


def practice_sla_percentages(df: DataFrame) -> DataFrame:
    """Add ``{flag} - %``: each flag sum over transfers received, times 100, unrounded."""
    return df.withColumns(
        {f"{name} - %": C.percentage(name, TRANSFERS_RECEIVED) for name in sel.SLA_FLAG_NAMES}
    )


def technical_failure_rate(df: DataFrame) -> DataFrame:
    """One row over the whole, unfiltered input: rows, technical failures, percentage.

    Every row counts, including repeats and rows with null ids.  The text
    column rounds the exact percentage to two places, half to even.
    """
    from transferlens.functions import text

    totals = df.agg(
        F.count(F.lit(1)).alias("total_transfers"),
        F.count_if(C.has_status(S.TECHNICAL_FAILURE)).alias("total_technical_failures"),
    )
    pct = C.percentage("total_technical_failures", "total_transfers")
    return text.with_round2_text(
        totals.withColumn("technical_failures_percentage", pct),
        "technical_failures_percentage",
        "technical_failures_percentage_text",
    )


# ----------------------------------------------------- reference SQL (DuckDB)

def _pathway_outcome_counts_sql() -> str:
    return f"""
SELECT requesting_supplier AS "requesting supplier", sending_supplier AS "sending supplier", status,
       failure_reason AS "failure reason",
       {C.unique_errors_sql('final_error_codes')} AS "unique final errors",
       {C.unique_errors_sql('sender_error_codes')} AS "unique sender errors",
       {C.unique_errors_sql('intermediate_error_codes')} AS "unique intermediate errors",
       conversation_id
FROM transfers
"""


COUNT_BY_PATHWAY_OUTCOME_SQL = f"""
SELECT "requesting supplier", "sending supplier", status, "failure reason", "unique final errors",
       "unique sender errors", "unique intermediate errors",
       CAST(count(conversation_id) AS BIGINT) AS "number of transfers"
FROM ({_pathway_outcome_counts_sql()}) t
GROUP BY ALL
"""

COUNT_BY_HOUR_SQL = f"""
SELECT {C.hour_bucket_sql('date_requested')} AS "Date/Time",
       CAST(count(conversation_id) AS BIGINT) AS "Total number of transfers",
       CAST(count(*) FILTER (WHERE status = 'Technical failure') AS BIGINT) AS "Total technical failures",
       CAST(count(*) FILTER (WHERE status = 'Unclassified failure') AS BIGINT) AS "Total unclassified failures"
FROM transfers GROUP BY 1
"""

TECHNICAL_FAILURE_RATE_SQL = f"""
WITH t AS (
    SELECT CAST(count(*) AS BIGINT) AS total_transfers,
           CAST(count(*) FILTER (WHERE status = 'Technical failure') AS BIGINT) AS total_technical_failures
    FROM transfers
), p AS (
    SELECT *, {C.percentage_sql('total_technical_failures', 'total_transfers')} AS technical_failures_percentage
    FROM t
)
SELECT *, CASE WHEN technical_failures_percentage IS NOT NULL THEN
           regexp_replace(regexp_replace(printf('%.2f', technical_failures_percentage), '0$', ''), '[.]$', '.0')
       END AS technical_failures_percentage_text
FROM p
"""
