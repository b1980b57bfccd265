"""What the transfers tell over time: practices, supplier moves, outages and restated outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.operators.conversations import latest_key, latest_transfer_state
from transferlens.operators.runs_of_rows import RUN_KEY, RUN_NUMBER, RUN_VALUE, find_runs, renumber_runs

DIRECTORY_SIDES = {
    "requesting": (S.REQUESTING_PRACTICE_ODS_CODE, S.REQUESTING_PRACTICE_NAME, S.REQUESTING_PRACTICE_ASID, S.REQUESTING_SUPPLIER,
                   S.REQUESTING_PRACTICE_SICBL_ODS_CODE, S.REQUESTING_PRACTICE_SICBL_NAME),
    "sending": (S.SENDING_PRACTICE_ODS_CODE, S.SENDING_PRACTICE_NAME, S.SENDING_PRACTICE_ASID, S.SENDING_SUPPLIER,
                S.SENDING_PRACTICE_SICBL_ODS_CODE, S.SENDING_PRACTICE_SICBL_NAME),
}
DIRECTORY_DETAILS = ("practice_name", "asid", "supplier", "area_code", "area_name")


def practice_directory(transfers: DataFrame) -> DataFrame:
    """One current entry per practice code, from all its transfers on either side.

    Each detail is settled on its own: the most frequent value in the latest
    month in which the practice has any, the least of equally frequent ones.
    Blank values don't count; null means that there never was one.  Sightings
    are counted per distinct entry and month first, so a busy practice
    shuffles few rows.
    """
    month = F.trunc(S.DATE_REQUESTED, "month")
    sides = [
        F.struct(F.col(code).alias("ods_code"), *[F.nullif(F.trim(c), F.lit("")).alias(d) for c, d in zip(columns, DIRECTORY_DETAILS, strict=True)])
        for code, *columns in DIRECTORY_SIDES.values()
    ]
    sightings = (
        transfers.filter(F.col(S.DATE_REQUESTED).isNotNull())
        .select(F.explode(F.array(*sides)).alias("side"), month.alias("month"), F.col(S.DATE_REQUESTED).alias("seen"))
        .select("side.*", "month", "seen")
        .filter("ods_code IS NOT NULL")
        .groupBy("ods_code", *DIRECTORY_DETAILS, "month")
        .agg(F.count(F.lit(1)).alias("n"), F.max("seen").alias("last_seen"))
    )
    details = F.explode(F.array(*[F.struct(F.lit(d).alias("detail"), F.col(d).alias("value")) for d in DIRECTORY_DETAILS]))
    values = (
        sightings.select("ods_code", "month", "n", "last_seen", details.alias("d"))
        .groupBy("ods_code", "month", "d.detail", "d.value")
        .agg(F.sum("n").alias("n"), F.max("last_seen").alias("last_seen"))
    )

    def settled(detail: str) -> Column:
        rank = F.struct(-F.unix_date("month"), -F.col("n"), F.col("value").alias("value"))
        return F.min(F.when((F.col("detail") == detail) & F.col("value").isNotNull(), rank))["value"].alias(detail)

    return values.groupBy("ods_code").agg(
        *[settled(d) for d in DIRECTORY_DETAILS],
        F.sum(F.when(F.col("detail") == DIRECTORY_DETAILS[0], F.col("n"))).alias("sightings"),
        F.max("last_seen").alias("last_seen"),
    )


def supplier_switch_impact(transfers: DataFrame) -> DataFrame:
    """Each practice's moves to another supplier, with its technical failure rate before and after.

    A stay is an unbroken run of transfers under one supplier; every stay but
    a practice's first is a move.  Transfers without a practice, a supplier
    or a date are left out.
    """
    rows = transfers.withColumn("supplier", F.trim(S.REQUESTING_SUPPLIER)).filter(
        (F.col("supplier") != "") & F.col(S.REQUESTING_PRACTICE_ODS_CODE).isNotNull() & F.col(S.DATE_REQUESTED).isNotNull()
    )
    failed = F.coalesce((F.col(S.STATUS) == S.TECHNICAL_FAILURE).cast("long"), F.lit(0))
    stays = find_runs(rows, S.REQUESTING_PRACTICE_ODS_CODE, S.DATE_REQUESTED, "supplier", "supplier", {"failures": failed})
    stays = stays.withColumn("failure_pct", F.col("failures") / F.col("rows") * 100)
    # Each stay is sent to its own number and to the next one's, so no practice's stays meet in one task.
    stay = F.struct(RUN_VALUE, "first_time", "rows", "failure_pct")
    pairs = (
        stays.select(RUN_KEY, stay.alias("stay"), F.explode(F.array(F.col(RUN_NUMBER) - 1, F.col(RUN_NUMBER))).alias("switch"), RUN_NUMBER)
        .groupBy(RUN_KEY, "switch")
        .agg(
            F.max(F.when(F.col(RUN_NUMBER) == F.col("switch"), F.col("stay"))).alias("old"),
            F.max(F.when(F.col(RUN_NUMBER) > F.col("switch"), F.col("stay"))).alias("new"),
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
    )
    return pairs.select(
        F.col(RUN_KEY).alias(S.REQUESTING_PRACTICE_ODS_CODE),
        F.col("switch").cast("int").alias("switch_number"),
        F.col(f"old.{RUN_VALUE}").alias("from_supplier"),
        F.col(f"new.{RUN_VALUE}").alias("to_supplier"),
        F.col("new.first_time").alias("switched_at"),
        F.col("old.rows").alias("transfers_before"),
        F.col("new.rows").alias("transfers_after"),
        F.col("old.failure_pct").alias("failure_pct_before"),
        F.col("new.failure_pct").alias("failure_pct_after"),
    )


def practice_failure_streaks(transfers: DataFrame, minimum: int = 3) -> DataFrame:
    """Unbroken streaks of at least ``minimum`` technical failures at a requesting practice.

    Every conversation counts once, by its latest state; ``transfers`` must
    carry the table-order columns.
    """
    columns = [S.CONVERSATION_ID, S.REQUESTING_PRACTICE_ODS_CODE, S.DATE_REQUESTED, S.STATUS]
    rows = latest_transfer_state(transfers, columns).filter(
        F.col(S.REQUESTING_PRACTICE_ODS_CODE).isNotNull() & F.col(S.DATE_REQUESTED).isNotNull()
    )
    rows = rows.withColumn("failed", F.coalesce(F.col(S.STATUS) == S.TECHNICAL_FAILURE, F.lit(False)))
    runs = find_runs(rows, S.REQUESTING_PRACTICE_ODS_CODE, S.DATE_REQUESTED, S.CONVERSATION_ID, "failed", {})
    streaks = renumber_runs(runs.filter(F.col(RUN_VALUE) & (F.col("rows") >= minimum)), "streak")
    return streaks.select(
        F.col(RUN_KEY).alias(S.REQUESTING_PRACTICE_ODS_CODE),
        "streak",
        F.col("first_time").alias("first_requested"),
        F.col("last_time").alias("last_requested"),
        F.col("rows").alias("transfers"),
    )


def outcome_restatements(transfers: DataFrame) -> DataFrame:
    """Per month, how many conversations moved from which first outcome to which latest one.

    The month is that of the first delivery.  ``transfers`` must carry the
    table-order columns.
    """
    first = F.min_by(F.struct(F.trunc(S.DATE_REQUESTED, "month").alias("month"), F.col(S.STATUS).alias("status")), F.struct(*S.ORDER_COLUMNS))
    latest = F.max_by(F.struct(F.col(S.STATUS).alias("status")), latest_key())
    outcomes = (
        transfers.filter(F.col(S.CONVERSATION_ID).isNotNull())
        .groupBy(S.CONVERSATION_ID)
        .agg(first.alias("first"), latest.alias("latest"))
        .select("first.month", F.col("first.status").alias("first_status"), F.col("latest.status").alias("latest_status"))
    )
    return outcomes.groupBy("month", "first_status", "latest_status").agg(F.count(F.lit(1)).alias("conversations"))


# ----------------------------------------------------- reference SQL (DuckDB)

_SIDE = """SELECT {0}_practice_ods_code AS ods_code, {0}_practice_name AS practice_name, {0}_practice_asid AS asid,
    {0}_supplier AS supplier, {0}_practice_sicbl_ods_code AS area_code, {0}_practice_sicbl_name AS area_name, date_requested
    FROM transfers WHERE {0}_practice_ods_code IS NOT NULL AND date_requested IS NOT NULL"""

PRACTICE_DIRECTORY_SQL = f"""
WITH s AS ({_SIDE.format('requesting')} UNION ALL {_SIDE.format('sending')}),
v AS (UNPIVOT (SELECT ods_code, date_trunc('month', date_requested) AS month, practice_name, asid, supplier, area_code, area_name FROM s)
      ON practice_name, asid, supplier, area_code, area_name INTO NAME detail VALUE value),
c AS (SELECT ods_code, detail, month, trim(value, ' ') AS value, count(*) AS n FROM v WHERE trim(value, ' ') <> '' GROUP BY ALL),
b AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY ods_code, detail ORDER BY month DESC, n DESC, value) = 1)
SELECT ods_code, (SELECT value FROM b WHERE b.ods_code = t.ods_code AND detail = 'practice_name') AS practice_name,
    (SELECT value FROM b WHERE b.ods_code = t.ods_code AND detail = 'asid') AS asid,
    (SELECT value FROM b WHERE b.ods_code = t.ods_code AND detail = 'supplier') AS supplier,
    (SELECT value FROM b WHERE b.ods_code = t.ods_code AND detail = 'area_code') AS area_code,
    (SELECT value FROM b WHERE b.ods_code = t.ods_code AND detail = 'area_name') AS area_name, sightings, last_seen
FROM (SELECT ods_code, count(*) AS sightings, max(date_requested) AS last_seen FROM s GROUP BY ods_code) t
"""

SUPPLIER_SWITCH_IMPACT_SQL = """
WITH r AS (
    SELECT requesting_practice_ods_code AS code, trim(requesting_supplier, ' ') AS supplier, date_requested AS seen,
        CASE WHEN status = 'Technical failure' THEN 1 ELSE 0 END AS failed, row_number() OVER () AS place
    FROM transfers
    WHERE trim(requesting_supplier, ' ') <> '' AND requesting_practice_ods_code IS NOT NULL AND date_requested IS NOT NULL
), n AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY seen, supplier, place)
        - row_number() OVER (PARTITION BY code, supplier ORDER BY seen, place) AS island FROM r
), s AS (
    SELECT code, supplier, min(seen) AS since, count(*) AS n, sum(failed) / count(*) * 100 AS pct,
        row_number() OVER (PARTITION BY code ORDER BY min(seen), max(seen), supplier) AS stay
    FROM n GROUP BY code, supplier, island
)
SELECT b.code AS requesting_practice_ods_code, CAST(a.stay AS INTEGER) AS switch_number, a.supplier AS from_supplier,
    b.supplier AS to_supplier, b.since AS switched_at, a.n AS transfers_before, b.n AS transfers_after,
    a.pct AS failure_pct_before, b.pct AS failure_pct_after
FROM s a JOIN s b ON a.code = b.code AND b.stay = a.stay + 1
"""

_LATEST = """SELECT * FROM (SELECT *, row_number() OVER () AS place FROM transfers) WHERE conversation_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY last_sender_message_timestamp DESC NULLS LAST, place DESC) = 1"""

PRACTICE_FAILURE_STREAKS_SQL = f"""
WITH r AS (
    SELECT requesting_practice_ods_code AS code, date_requested AS seen, conversation_id AS id, coalesce(status = 'Technical failure', false) AS failed
    FROM ({_LATEST}) WHERE requesting_practice_ods_code IS NOT NULL AND date_requested IS NOT NULL
), n AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY seen, id) - row_number() OVER (PARTITION BY code, failed ORDER BY seen, id) AS island FROM r
), s AS (SELECT code, min((seen, id)) AS since, min(seen) AS first_at, max(seen) AS last_at, count(*) AS n FROM n WHERE failed GROUP BY code, island HAVING count(*) >= 3)
SELECT code AS requesting_practice_ods_code, CAST(row_number() OVER (PARTITION BY code ORDER BY since) AS INTEGER) AS streak,
    first_at AS first_requested, last_at AS last_requested, n AS transfers FROM s
"""

OUTCOME_RESTATEMENTS_SQL = f"""
WITH f AS (
    SELECT conversation_id, date_requested, status FROM (SELECT *, row_number() OVER () AS place FROM transfers)
    WHERE conversation_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY place) = 1
)
SELECT CAST(date_trunc('month', f.date_requested) AS DATE) AS month, f.status AS first_status, l.status AS latest_status, count(*) AS conversations
FROM f JOIN ({_LATEST}) l USING (conversation_id) GROUP BY ALL
"""
