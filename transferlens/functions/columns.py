"""Column builders for the transfer reports.

Every builder returns a native Spark ``Column``: the work stays inside the JVM
and inside whole-stage code generation, with no Python call per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transferlens import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def error_code_map() -> Column:
    """Literal map from error code (bigint) to its description, folded to a constant."""
    pairs = ", ".join(
        f"CAST({code} AS BIGINT), '{description}'" for code, description in sorted(S.ERROR_CODE_DESCRIPTIONS.items())
    )
    return F.expr(f"map({pairs})")


def describe_error_code(code: Column | str) -> Column:
    """Description of one error code; ``Unknown error code`` when not in the dictionary."""
    return F.coalesce(F.try_element_at(error_code_map(), _col(code)), F.lit(S.UNKNOWN_ERROR_CODE))


def canonical_codes(codes: Column | str) -> Column:
    """An error list reduced to its distinct non-null codes in numeric order (null stays null).

    Two lists render to the same text exactly when their canonical forms are
    equal, so grouping can use this cheap form and render only the groups.
    """
    # array_except against [null] drops nulls and repeats in one native step.
    return F.sort_array(F.array_except(_col(codes), F.array(F.lit(None).cast("bigint"))))


def render_codes(canonical: Column | str) -> Column:
    """Render a canonical error list as ``"{code} - {description}"`` items joined by ``", "``."""
    mapping = error_code_map()
    rendered = F.transform(
        _col(canonical),
        lambda c: F.concat(
            c.cast("string"),
            F.lit(" - "),
            F.coalesce(F.try_element_at(mapping, c), F.lit(S.UNKNOWN_ERROR_CODE)),
        ),
    )
    return F.array_join(rendered, ", ")


def unique_errors(codes: Column | str) -> Column:
    """Render an error list as ``"{code} - {description}"`` items joined by ``", "``.

    Nulls are dropped, codes de-duplicated and sorted numerically.  An empty
    list or a list of nulls gives ``""``; a null list gives null.
    """
    return render_codes(canonical_codes(codes))


def hour_bucket(ts: Column | str) -> Column:
    """The hour a zone-less timestamp falls in, as the text ``YYYY-MM-DD HH:00``.

    Built from the timestamp's written text, so the session time zone never
    shifts it.
    """
    return F.concat(F.substring(_col(ts).cast("string"), 1, 13), F.lit(":00"))


def calendar_day(ts: Column | str) -> Column:
    """The written calendar date of a zone-less timestamp."""
    return _col(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the written month of a zone-less timestamp."""
    return F.trunc(_col(ts).cast("date"), "month")


def has_status(status: str, column: Column | str = S.STATUS) -> Column:
    """Exact comparison with one status value; null stays null."""
    return _col(column) == F.lit(status)


def is_received(column: Column | str = S.STATUS) -> Column:
    """Transfers the requesting practice received: on time or a process failure."""
    return _col(column).isin(S.INTEGRATED_ON_TIME, S.PROCESS_FAILURE)


def is_failure(column: Column | str = S.STATUS) -> Column:
    """Technical and unclassified failures."""
    return _col(column).isin(S.TECHNICAL_FAILURE, S.UNCLASSIFIED_FAILURE)


def sla_band(duration: Column | str = S.SLA_DURATION) -> Column:
    """Service-level band of an integration time in seconds; null stays null."""
    d = _col(duration)
    return (
        F.when(d <= S.THREE_DAYS_IN_SECONDS, F.lit(S.WITHIN_3_DAYS))
        .when(d <= S.EIGHT_DAYS_IN_SECONDS, F.lit(S.WITHIN_8_DAYS))
        .when(d > S.EIGHT_DAYS_IN_SECONDS, F.lit(S.BEYOND_8_DAYS))
    )


def _flag(condition: Column) -> Column:
    # A null condition gives 0: the flag is never null.
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def flag_within_3_days(status: Column | str = S.STATUS, duration: Column | str = S.SLA_DURATION) -> Column:
    """1 for an on-time integration in band ``WITHIN_3_DAYS``, else 0."""
    return _flag(has_status(S.INTEGRATED_ON_TIME, status) & (sla_band(duration) == S.WITHIN_3_DAYS))


def flag_within_8_days(status: Column | str = S.STATUS, duration: Column | str = S.SLA_DURATION) -> Column:
    """1 for an on-time integration in band ``WITHIN_8_DAYS`` (not cumulative), else 0."""
    return _flag(has_status(S.INTEGRATED_ON_TIME, status) & (sla_band(duration) == S.WITHIN_8_DAYS))


def flag_not_within_8_days(reason: Column | str = S.FAILURE_REASON) -> Column:
    """1 when integrated late or transferred but never integrated, else 0."""
    return _flag(_col(reason).isin(S.INTEGRATED_LATE, S.TRANSFERRED_NOT_INTEGRATED))


def flag_integrated_late(reason: Column | str = S.FAILURE_REASON) -> Column:
    """1 when the reason is exactly ``Integrated late``, else 0."""
    return _flag(_col(reason) == F.lit(S.INTEGRATED_LATE))


def flag_not_within_14_days(reason: Column | str = S.FAILURE_REASON) -> Column:
    """1 when the reason is exactly ``Transferred, not integrated``, else 0."""
    return _flag(_col(reason) == F.lit(S.TRANSFERRED_NOT_INTEGRATED))


def percentage(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` as a double, dividing first; null when total is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)


# ----------------------------------------------------- reference SQL (DuckDB)

def describe_error_code_sql(code: str) -> str:
    """DuckDB expression: description of error code ``code`` (reference SQL for tests)."""
    cases = " ".join(
        f"WHEN {c} THEN '{d}'" for c, d in sorted(S.ERROR_CODE_DESCRIPTIONS.items())
    )
    return f"(CASE {code} {cases} ELSE '{S.UNKNOWN_ERROR_CODE}' END)"


def unique_errors_sql(codes: str) -> str:
    """DuckDB expression rendering an error list as :func:`unique_errors` does."""
    return (
        "array_to_string(list_transform(list_sort(list_distinct(list_filter("
        f"{codes}, lambda x: x IS NOT NULL))), lambda c: CAST(c AS VARCHAR) || ' - ' || "
        f"{describe_error_code_sql('c')}), ', ')"
    )


def hour_bucket_sql(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d %H:00')"


def sla_band_sql(d: str = "sla_duration") -> str:
    return (
        f"CASE WHEN {d} <= {S.THREE_DAYS_IN_SECONDS} THEN '{S.WITHIN_3_DAYS}' "
        f"WHEN {d} <= {S.EIGHT_DAYS_IN_SECONDS} THEN '{S.WITHIN_8_DAYS}' "
        f"WHEN {d} > {S.EIGHT_DAYS_IN_SECONDS} THEN '{S.BEYOND_8_DAYS}' END"
    )


def percentage_sql(part: str, total: str) -> str:
    return f"(CAST({part} AS DOUBLE) / CAST(NULLIF({total}, 0) AS DOUBLE) * 100.0)"
