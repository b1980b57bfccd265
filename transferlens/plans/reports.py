"""The four transfer reports, each a ``DataFrame -> DataFrame`` plan.

Each report takes a transfer table (21 working columns) and returns its
published columns, in their published order, sorted.  Reports that depend on
input order (the technical failures list and the practices' first names)
take the order columns as a parameter; ``read_transfers(..., with_order=True)``
supplies table order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C
from transferlens.operators import aggregates as A
from transferlens.operators import ordering as O
from transferlens.operators import selection as sel
from transferlens.operators import shares as W

DEFAULT_ORDER = (S.DATE_REQUESTED, S.CONVERSATION_ID)
TABLE_ORDER = S.ORDER_COLUMNS

TRANSFER_OUTCOMES_COLUMNS = (
    *A.PATHWAY_OUTCOME_KEYS,
    A.NUMBER_OF_TRANSFERS,
    W.PCT_OF_TRANSFERS,
    W.PCT_OF_TECHNICAL_FAILURES,
    W.PCT_OF_SUPPLIER_PATHWAY,
)


def transfer_outcomes_per_supplier_pathway(transfers: DataFrame) -> DataFrame:
    """Outcome counts per supplier pathway with their three shares, most frequent first."""
    counted = A.count_by_pathway_outcome(transfers)
    return O.sort_outcomes(W.all_shares(counted).select(*TRANSFER_OUTCOMES_COLUMNS))


def transfer_level_technical_failures(transfers: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One row per technical or unclassified failure, in input ``order``."""
    failed = sel.with_unique_errors(sel.filter_failures(transfers))
    ordered = failed.orderBy(*[F.col(c).asc() for c in order])
    return sel.project_display_columns(ordered, sel.TECHNICAL_FAILURE_DISPLAY)


INTEGRATION_TIMES_DISPLAY = (
    (S.REQUESTING_PRACTICE_SICBL_NAME, "Sub ICB Location name"),
    (S.REQUESTING_PRACTICE_SICBL_ODS_CODE, "Sub ICB Location ODS"),
    (S.REQUESTING_PRACTICE_NAME, "Requesting practice name"),
    (S.REQUESTING_PRACTICE_ODS_CODE, "Requesting practice ODS"),
    (A.TRANSFERS_RECEIVED, A.TRANSFERS_RECEIVED),
    *[pair for name in sel.SLA_FLAG_NAMES for pair in ((name, name), (f"{name} - %", f"{name} - %"))],
)


def sub_icb_location_level_integration_times(
    transfers: DataFrame, order: Sequence[str] = DEFAULT_ORDER
) -> DataFrame:
    """Integration-time results per requesting practice, grouped under its area.

    Only received transfers count.  The names come from each practice's
    first received row in ``order``.
    """
    received = sel.filter_received(transfers)
    totals = A.practice_sla_percentages(A.practice_sla_totals(received, order))
    return O.sort_practices(sel.project_display_columns(totals, INTEGRATION_TIMES_DISPLAY))


def transfer_details_by_hour(transfers: DataFrame) -> DataFrame:
    """Transfers, technical failures and unclassified failures per requested hour."""
    return O.sort_hours(A.count_by_hour(transfers))


def reports(order: Sequence[str] = DEFAULT_ORDER) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Report name to report plan, with order-dependent reports bound to ``order``."""
    return {
        S.TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY: transfer_outcomes_per_supplier_pathway,
        S.TRANSFER_LEVEL_TECHNICAL_FAILURES: lambda df: transfer_level_technical_failures(df, order),
        S.SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES: lambda df: sub_icb_location_level_integration_times(df, order),
        S.TRANSFER_DETAILS_BY_HOUR: transfer_details_by_hour,
    }


def generate_report(name: str, transfers: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Plan only the named report."""
    try:
        plan = reports(order)[name]
    except KeyError:
        raise ValueError(f"unknown report name {name!r}") from None
    return plan(transfers)


# ----------------------------------------------------- reference SQL (DuckDB)

TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY_SQL = f"""
WITH counted AS ({A.COUNT_BY_PATHWAY_OUTCOME_SQL})
SELECT *,
       CAST("number of transfers" AS DOUBLE) / CAST(sum("number of transfers") OVER () AS DOUBLE) * 100.0
           AS "% of transfers",
       CASE WHEN status = 'Technical failure' THEN
           CAST("number of transfers" AS DOUBLE)
           / CAST(sum(CASE WHEN status = 'Technical failure' THEN "number of transfers" END) OVER () AS DOUBLE) * 100.0
       END AS "% of technical failures",
       CAST("number of transfers" AS DOUBLE)
           / CAST(sum("number of transfers") OVER (PARTITION BY "requesting supplier", "sending supplier") AS DOUBLE)
           * 100.0 AS "% of supplier pathway"
FROM counted
"""

TRANSFER_LEVEL_TECHNICAL_FAILURES_SQL = f"""
SELECT sending_practice_asid AS "sending practice ASID", sending_supplier AS "sending supplier",
       sending_practice_ods_code AS "sending practice ODS code",
       sending_practice_sicbl_ods_code AS "sending practice Sub ICB Location ODS code",
       requesting_practice_asid AS "requesting practice ASID", requesting_supplier AS "requesting supplier",
       requesting_practice_ods_code AS "requesting practice ODS code",
       requesting_practice_sicbl_ods_code AS "requesting practice Sub ICB Location ODS code",
       conversation_id AS "conversation ID", date_requested AS "date requested", status,
       failure_reason AS "failure reason",
       {C.unique_errors_sql('final_error_codes')} AS "unique final errors",
       {C.unique_errors_sql('sender_error_codes')} AS "unique sender errors",
       {C.unique_errors_sql('intermediate_error_codes')} AS "unique intermediate errors"
FROM transfers WHERE status IN ('Technical failure', 'Unclassified failure')
"""

TRANSFER_DETAILS_BY_HOUR_SQL = A.COUNT_BY_HOUR_SQL
