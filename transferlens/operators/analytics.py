"""Monitoring views over transfer tables: failure rates, error codes, practices, flows.

Each is one grouped aggregate with partial (map-side) aggregation, so a
practice or supplier that holds a large share of rows is combined inside
each task before any shuffle.  Distinct counts use Spark's two-phase
distinct aggregation; approximate ones use sketches that merge partially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C


def _tech() -> F.Column:
    return C.has_status(S.TECHNICAL_FAILURE)


def daily_technical_failure_rate(df: DataFrame) -> DataFrame:
    """Per written request day: all rows, technical failures, their percentage.

    Rows with a null date form one row with a null day.
    """
    return (
        df.groupBy(C.calendar_day(S.DATE_REQUESTED).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total_transfers"),
            F.count_if(_tech()).alias("total_technical_failures"),
        )
        .withColumn("technical_failures_percentage", C.percentage("total_technical_failures", "total_transfers"))
    )


def technical_failure_alerts(daily: DataFrame, threshold: float = 10.0, minimum_volume: int = 1) -> DataFrame:
    """Days whose technical failure percentage is strictly above ``threshold``."""
    return daily.where(
        F.col("day").isNotNull()
        & (F.col("total_transfers") >= minimum_volume)
        & (F.col("technical_failures_percentage") > F.lit(float(threshold)))
    )


def monthly_pathway_failure_rates(df: DataFrame) -> DataFrame:
    """Per month and supplier pathway: transfers, technical and unclassified failures, percentage."""
    has_id = F.col(S.CONVERSATION_ID).isNotNull()
    return (
        df.groupBy(
            C.month_start(S.DATE_REQUESTED).alias("month"), S.REQUESTING_SUPPLIER, S.SENDING_SUPPLIER
        )
        .agg(
            F.count(S.CONVERSATION_ID).alias("transfers"),
            F.count_if(has_id & _tech()).alias("technical_failures"),
            F.count_if(has_id & C.has_status(S.UNCLASSIFIED_FAILURE)).alias("unclassified_failures"),
        )
        .withColumn("technical_failure_pct", C.percentage("technical_failures", "transfers"))
    )


_ENTRY_TYPE = "array<struct<list:string,code:bigint,n:int>>"
_LIST_KINDS = (("final", S.FINAL_ERROR_CODES), ("sender", S.SENDER_ERROR_CODES), ("intermediate", S.INTERMEDIATE_ERROR_CODES))


def error_code_frequency(df: DataFrame) -> DataFrame:
    """Per error list kind and code: transfers whose list holds it, and total occurrences.

    One scan: each row emits one (kind, code, count-in-list) entry per
    distinct code of each list, then a grouped sum.
    """
    def entry_of(kind: str, codes: F.Column):
        return lambda code: F.struct(
            F.lit(kind).alias("list"),
            code.alias("code"),
            F.size(F.filter(codes, lambda x: x == code)).alias("n"),
        )

    entries = []
    for kind, column in _LIST_KINDS:
        codes = F.array_compact(F.col(column))
        entries.append(F.transform(F.array_distinct(codes), entry_of(kind, codes)))
    exploded = df.select(F.explode(F.concat(*[F.coalesce(e, F.array().cast(_ENTRY_TYPE)) for e in entries])).alias("e"))
    return (
        exploded.groupBy(F.col("e.list").alias("list"), F.col("e.code").alias("code"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("e.n").cast("bigint").alias("occurrences"))
        .select("list", "code", C.describe_error_code("code").alias("description"), "transfers", "occurrences")
    )


def describe_error_codes(df: DataFrame) -> DataFrame:
    """Every distinct non-null code in any error list, with its description."""
    all_codes = F.concat(*[F.coalesce(F.col(c), F.array().cast("array<bigint>")) for c in S.ERROR_CODE_LISTS])
    return (
        df.select(F.explode(C.canonical_codes(all_codes)).alias("code"))
        .distinct()
        .select("code", C.describe_error_code("code").alias("description"))
    )


def pathway_error_code_breakdown(df: DataFrame) -> DataFrame:
    """Technical failures per supplier pathway and distinct final error code.

    A row with no non-null final code counts under a null code.
    """
    codes = C.canonical_codes(S.FINAL_ERROR_CODES)
    return (
        df.where(_tech())
        .select(S.REQUESTING_SUPPLIER, S.SENDING_SUPPLIER, F.explode_outer(codes).alias("code"))
        .groupBy(S.REQUESTING_SUPPLIER, S.SENDING_SUPPLIER, "code")
        .agg(F.count(F.lit(1)).alias("transfers"))
    )


def practice_renames(df: DataFrame) -> DataFrame:
    """Requesting practices seen under more than one exact name, with first and last names.

    ``df`` must carry the table-order columns.  The data is first reduced by
    a hash aggregate to one row per (practice, name, file) with the first
    and last row positions; names, their first and last appearance and the
    row count per practice come from that small result.
    """
    named = df.where(
        F.col(S.REQUESTING_PRACTICE_ODS_CODE).isNotNull() & F.col(S.REQUESTING_PRACTICE_NAME).isNotNull()
    )
    per_name = named.groupBy(S.REQUESTING_PRACTICE_ODS_CODE, S.REQUESTING_PRACTICE_NAME, S.ORDER_FILE).agg(
        F.min(S.ORDER_ROW).alias("_first"), F.max(S.ORDER_ROW).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_name.groupBy(S.REQUESTING_PRACTICE_ODS_CODE)
        .agg(
            F.count_distinct(S.REQUESTING_PRACTICE_NAME).alias("distinct_names"),
            F.min_by(S.REQUESTING_PRACTICE_NAME, F.struct(F.col(S.ORDER_FILE), F.col("_first"))).alias("first_name"),
            F.max_by(S.REQUESTING_PRACTICE_NAME, F.struct(F.col(S.ORDER_FILE), F.col("_last"))).alias("last_name"),
            F.sum("_rows").cast("bigint").alias("rows"),
        )
        .where(F.col("distinct_names") > 1)
    )


def practice_supplier_history(df: DataFrame) -> DataFrame:
    """Per requesting practice and supplier: first and last request seen, and rows."""
    return (
        df.where(F.col(S.REQUESTING_PRACTICE_ODS_CODE).isNotNull())
        .groupBy(S.REQUESTING_PRACTICE_ODS_CODE, S.REQUESTING_SUPPLIER)
        .agg(
            F.min(S.DATE_REQUESTED).alias("first_requested"),
            F.max(S.DATE_REQUESTED).alias("last_requested"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def top_failing_practices(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` requesting practices with most technical failures (ties by code).

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once, so only
    ``k`` rows per task move; the rank is numbered over those ``k`` rows.
    """
    per_practice = (
        df.where(F.col(S.REQUESTING_PRACTICE_ODS_CODE).isNotNull() & F.col(S.CONVERSATION_ID).isNotNull())
        .groupBy(S.REQUESTING_PRACTICE_ODS_CODE)
        .agg(F.count(F.lit(1)).alias("transfers"), F.count_if(_tech()).alias("technical_failures"))
        .withColumn("pct", C.percentage("technical_failures", "transfers"))
    )
    order = [F.col("technical_failures").desc(), F.col(S.REQUESTING_PRACTICE_ODS_CODE).asc()]
    top = per_practice.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        S.REQUESTING_PRACTICE_ODS_CODE,
        "transfers",
        "technical_failures",
        "pct",
    )


def area_transfer_flows(df: DataFrame) -> DataFrame:
    """Per (sending area, requesting area): transfers and failure counts by kind."""
    has_id = F.col(S.CONVERSATION_ID).isNotNull()
    return df.groupBy(S.SENDING_PRACTICE_SICBL_ODS_CODE, S.REQUESTING_PRACTICE_SICBL_ODS_CODE).agg(
        F.count(S.CONVERSATION_ID).alias("transfers"),
        F.count_if(has_id & _tech()).alias("technical_failures"),
        F.count_if(has_id & C.has_status(S.PROCESS_FAILURE)).alias("process_failures"),
        F.count_if(has_id & C.has_status(S.UNCLASSIFIED_FAILURE)).alias("unclassified_failures"),
    )


def sla_duration_percentiles_by_practice(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of on-time integration seconds per practice.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot practice is summarised in each task; its rank error is at most
    ``1 / accuracy`` of the group's rows.
    """
    on_time = df.where(C.has_status(S.INTEGRATED_ON_TIME) & F.col(S.SLA_DURATION).isNotNull())
    return (
        on_time.groupBy(S.REQUESTING_PRACTICE_ODS_CODE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(S.SLA_DURATION, [0.5, 0.9], accuracy).alias("_p"),
        )
        .select(
            S.REQUESTING_PRACTICE_ODS_CODE,
            "rows",
            F.col("_p")[0].cast("bigint").alias("p50"),
            F.col("_p")[1].cast("bigint").alias("p90"),
        )
    )


def approx_distinct_practices_per_supplier(df: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct requesting practices per month and requesting supplier (HyperLogLog++)."""
    return (
        df.where(F.col(S.REQUESTING_PRACTICE_ODS_CODE).isNotNull())
        .groupBy(C.month_start(S.DATE_REQUESTED).alias("month"), S.REQUESTING_SUPPLIER)
        .agg(F.approx_count_distinct(S.REQUESTING_PRACTICE_ODS_CODE, relative_sd).alias("practices"))
    )


# ----------------------------------------------------- reference SQL (DuckDB)

DAILY_TECHNICAL_FAILURE_RATE_SQL = f"""
SELECT CAST(date_requested AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS total_transfers,
       CAST(count(*) FILTER (WHERE status = 'Technical failure') AS BIGINT) AS total_technical_failures,
       {C.percentage_sql("count(*) FILTER (WHERE status = 'Technical failure')", 'count(*)')}
           AS technical_failures_percentage
FROM transfers GROUP BY 1
"""

TECHNICAL_FAILURE_ALERTS_SQL = f"""
SELECT * FROM ({DAILY_TECHNICAL_FAILURE_RATE_SQL}) d
WHERE day IS NOT NULL AND total_transfers >= 1 AND technical_failures_percentage > 10.0
"""

MONTHLY_PATHWAY_FAILURE_RATES_SQL = f"""
SELECT CAST(date_trunc('month', date_requested) AS DATE) AS month, requesting_supplier, sending_supplier,
       CAST(count(conversation_id) AS BIGINT) AS transfers,
       CAST(count(*) FILTER (WHERE conversation_id IS NOT NULL AND status = 'Technical failure') AS BIGINT)
           AS technical_failures,
       CAST(count(*) FILTER (WHERE conversation_id IS NOT NULL AND status = 'Unclassified failure') AS BIGINT)
           AS unclassified_failures,
       {C.percentage_sql("count(*) FILTER (WHERE conversation_id IS NOT NULL AND status = 'Technical failure')",
                         'count(conversation_id)')} AS technical_failure_pct
FROM transfers GROUP BY 1, 2, 3
"""

ERROR_CODE_FREQUENCY_SQL = f"""
WITH lists AS (
    SELECT 'final' AS list, final_error_codes AS codes FROM transfers
    UNION ALL SELECT 'sender', sender_error_codes FROM transfers
    UNION ALL SELECT 'intermediate', intermediate_error_codes FROM transfers
), per_row AS (
    SELECT list, code, len(list_filter(codes, lambda x: x = code)) AS n
    FROM (SELECT list, codes, unnest(list_distinct(list_filter(codes, lambda x: x IS NOT NULL))) AS code FROM lists)
)
SELECT list, code, {C.describe_error_code_sql('code')} AS description,
       CAST(count(*) AS BIGINT) AS transfers, CAST(sum(n) AS BIGINT) AS occurrences
FROM per_row GROUP BY list, code
"""

DESCRIBE_ERROR_CODE_SQL = f"""
SELECT code, {C.describe_error_code_sql('code')} AS description FROM (
    SELECT DISTINCT unnest(list_filter(list_concat(coalesce(final_error_codes, []), coalesce(sender_error_codes, []),
                                                   coalesce(intermediate_error_codes, [])),
                                       lambda x: x IS NOT NULL)) AS code
    FROM transfers
)
"""

PATHWAY_ERROR_CODE_BREAKDOWN_SQL = """
WITH tech AS (
    SELECT requesting_supplier, sending_supplier,
           list_distinct(list_filter(final_error_codes, lambda x: x IS NOT NULL)) AS codes
    FROM transfers WHERE status = 'Technical failure'
), exploded AS (
    SELECT requesting_supplier, sending_supplier, unnest(codes) AS code FROM tech WHERE len(codes) > 0
    UNION ALL
    SELECT requesting_supplier, sending_supplier, CAST(NULL AS BIGINT) FROM tech WHERE codes IS NULL OR len(codes) = 0
)
SELECT requesting_supplier, sending_supplier, code, CAST(count(*) AS BIGINT) AS transfers
FROM exploded GROUP BY 1, 2, 3
"""

PRACTICE_SUPPLIER_HISTORY_SQL = """
SELECT requesting_practice_ods_code, requesting_supplier,
       min(date_requested) AS first_requested, max(date_requested) AS last_requested,
       CAST(count(*) AS BIGINT) AS rows
FROM transfers WHERE requesting_practice_ods_code IS NOT NULL GROUP BY 1, 2
"""

TOP_FAILING_PRACTICES_SQL = f"""
WITH p AS (
    SELECT requesting_practice_ods_code, CAST(count(*) AS BIGINT) AS transfers,
           CAST(count(*) FILTER (WHERE status = 'Technical failure') AS BIGINT) AS technical_failures
    FROM transfers
    WHERE requesting_practice_ods_code IS NOT NULL AND conversation_id IS NOT NULL
    GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, requesting_practice_ods_code, transfers, technical_failures, pct FROM (
    SELECT row_number() OVER (ORDER BY technical_failures DESC, requesting_practice_ods_code ASC) AS rank,
           requesting_practice_ods_code, transfers, technical_failures,
           {C.percentage_sql('technical_failures', 'transfers')} AS pct
    FROM p
) WHERE rank <= 20
"""

AREA_TRANSFER_FLOWS_SQL = """
SELECT sending_practice_sicbl_ods_code, requesting_practice_sicbl_ods_code,
       CAST(count(conversation_id) AS BIGINT) AS transfers,
       CAST(count(*) FILTER (WHERE conversation_id IS NOT NULL AND status = 'Technical failure') AS BIGINT)
           AS technical_failures,
       CAST(count(*) FILTER (WHERE conversation_id IS NOT NULL AND status = 'Process failure') AS BIGINT)
           AS process_failures,
       CAST(count(*) FILTER (WHERE conversation_id IS NOT NULL AND status = 'Unclassified failure') AS BIGINT)
           AS unclassified_failures
FROM transfers GROUP BY 1, 2
"""
