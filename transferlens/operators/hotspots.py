"""Where technical failures concentrate: practices, suppliers, areas and times, alone or in pairs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C

ATTRIBUTES = (
    S.REQUESTING_PRACTICE_ODS_CODE,
    S.SENDING_PRACTICE_ODS_CODE,
    S.REQUESTING_SUPPLIER,
    S.SENDING_SUPPLIER,
    S.REQUESTING_PRACTICE_SICBL_ODS_CODE,
    S.SENDING_PRACTICE_SICBL_ODS_CODE,
    "weekday",
    "hour",
)
GROUP = ("attribute_1", "value_1", "attribute_2", "value_2")


def failure_hotspots(transfers: DataFrame, least_volume: int = 50, least_score: float = 4.0) -> DataFrame:
    """Groups of transfers that fail far more often than the whole.

    A group shares one value of one attribute, or one value each of two; null
    is a value.  Its score is how many standard deviations its technical
    failures lie above what the overall share predicts.  A pair is returned
    only if it scores higher than either of its values alone, so it tells more
    than they do.  Weekdays run from 1 (Monday) to 7.  No rows come back if no
    transfer failed or all did.

    Tasks add up their own rows of a group before the shuffle, so a value that
    a third of all transfers share is no burden.  The counted groups are
    checkpointed: pairs are compared with single values without counting again.
    """
    failed = F.coalesce(C.has_status(S.TECHNICAL_FAILURE), F.lit(False))
    total, failures = transfers.agg(F.count(F.lit(1)), F.count_if(failed)).first()
    share = failures / total if total else 0.0

    moment = F.col(S.DATE_REQUESTED)
    timed = transfers.withColumns({"weekday": (F.weekday(moment) + 1).cast("string"), "hour": F.substring(moment.cast("string"), 12, 2)})
    none = F.lit(None).cast("string")
    groups = [(F.lit(a), F.col(a), none, none) for a in ATTRIBUTES]
    groups += [(F.lit(a), F.col(a), F.lit(b), F.col(b)) for a, b in combinations(ATTRIBUTES, 2)]
    named = [F.struct(*[part.alias(name) for part, name in zip(group, GROUP, strict=True)]) for group in groups]
    expected = F.col("transfers") * F.lit(share)
    scored = (
        timed.select(F.explode(F.array(*named)).alias("group"), failed.alias("failed"))
        .groupBy(*[F.col(f"group.{name}").alias(name) for name in GROUP])
        .agg(F.count(F.lit(1)).alias("transfers"), F.count_if("failed").alias("technical_failures"))
        .filter(F.col("transfers") >= least_volume)
        .withColumn("score", F.try_divide(F.col("technical_failures") - expected, F.sqrt(expected * F.lit(1 - share))))
        .checkpoint()
    )

    found = scored.filter(F.col("score") >= least_score)
    pairs = found.filter("attribute_2 IS NOT NULL")
    for side in ("1", "2"):
        # A value has at least as many transfers as any pair it is in, so it was kept too.
        alone = scored.filter("attribute_2 IS NULL").select(F.col("attribute_1").alias("a"), F.col("value_1").alias("v"), F.col("score").alias("alone"))
        same = (F.col(f"attribute_{side}") == F.col("a")) & F.col(f"value_{side}").eqNullSafe(F.col("v"))
        pairs = pairs.join(alone, same & (F.col("score") > F.col("alone")), "left_semi")
    return found.filter("attribute_2 IS NULL").unionByName(pairs)


# ----------------------------------------------------- reference SQL (DuckDB)

def _hotspots_sql(least_volume: int = 50, least_score: float = 4.0) -> str:
    value = {a: a for a in ATTRIBUTES} | {
        "weekday": "CAST(isodow(date_requested) AS VARCHAR)",
        "hour": "strftime(date_requested, '%H')",
    }
    single = [f"SELECT '{a}' AS a1, {value[a]} AS v1, NULL AS a2, NULL AS v2, status FROM transfers" for a in ATTRIBUTES]
    pairs = [f"SELECT '{a}', {value[a]}, '{b}', {value[b]}, status FROM transfers" for a, b in combinations(ATTRIBUTES, 2)]
    return f"""
WITH share AS (SELECT count(*) FILTER (status = 'Technical failure') / count(*) AS p FROM transfers),
counted AS (
    SELECT a1, v1, a2, v2, count(*) AS n, count(*) FILTER (status = 'Technical failure') AS f
    FROM ({" UNION ALL ".join(single + pairs)}) GROUP BY ALL),
scored AS (
    SELECT counted.*, (f - n * p) / sqrt(n * p * (1 - p)) AS score FROM counted, share
    WHERE p > 0 AND p < 1 AND n >= {least_volume})
SELECT a1 AS attribute_1, v1 AS value_1, a2 AS attribute_2, v2 AS value_2,
       n AS transfers, f AS technical_failures, score
FROM scored g
WHERE score >= {least_score} AND NOT EXISTS (
    SELECT 1 FROM scored o
    WHERE g.a2 IS NOT NULL AND o.a2 IS NULL AND o.score >= g.score
      AND ((o.a1 = g.a1 AND o.v1 IS NOT DISTINCT FROM g.v1) OR (o.a1 = g.a2 AND o.v1 IS NOT DISTINCT FROM g.v2)))
"""


FAILURE_HOTSPOTS_SQL = _hotspots_sql()
