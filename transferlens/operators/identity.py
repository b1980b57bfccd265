"""Practice identities: connected components of practice codes and messaging ids.

A practice code and an ASID seen on the same side of a transfer are linked.
Codes and ASIDs that are linked, directly or through others, belong to one
practice identity, named after its least code.

The components come from min-label propagation over the de-duplicated link
table, which is bounded by the number of distinct (code, ASID) pairs, not by
the number of transfers: however many rows a hot practice has, it adds one
edge per ASID.  Each round is a few joins and grouped minimums over that
table; labels are checkpointed to the shared checkpoint folder every round
so the lineage stays one round long, and the loop stops when no label
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.session import checkpoint_root


def practice_links(df: DataFrame) -> DataFrame:
    """Distinct (code, asid) links from both sides of every transfer."""
    requesting = df.select(
        F.col(S.REQUESTING_PRACTICE_ODS_CODE).alias("code"), F.col(S.REQUESTING_PRACTICE_ASID).alias("asid")
    )
    sending = df.select(
        F.col(S.SENDING_PRACTICE_ODS_CODE).alias("code"), F.col(S.SENDING_PRACTICE_ASID).alias("asid")
    )
    return requesting.unionByName(sending).where(F.col("code").isNotNull() & F.col("asid").isNotNull()).distinct()


def connected_components(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every code and every ASID with the least code of its component.

    Returns ``(code_labels, asid_labels)`` with columns ``(code, component)``
    and ``(asid, component)``.  Each round spreads the least label one hop
    (code to ASID to code) and then shortcuts every label to its own label's
    label, which shortens long chains quickly.  Labels only ever decrease, so
    the loop ends when a round changes nothing.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    edges = links.select("code", "asid").checkpoint()
    labels = edges.select("code").distinct().withColumn("component", F.col("code")).checkpoint()
    while True:
        asid_labels = edges.join(labels, "code").groupBy("asid").agg(F.min("component").alias("component"))
        proposed = edges.join(asid_labels, "asid").groupBy("code").agg(F.min("component").alias("proposed"))
        spread = labels.join(proposed, "code", "left").select(
            "code",
            "component",
            F.least(F.col("component"), F.coalesce(F.col("proposed"), F.col("component"))).alias("next"),
        )
        representative = spread.select(F.col("code").alias("rep"), F.col("next").alias("rep_next"))
        updated = (
            spread.join(representative, spread["next"] == representative["rep"], "left")
            .select(
                "code",
                F.least(F.col("next"), F.coalesce(F.col("rep_next"), F.col("next"))).alias("component_new"),
                "component",
            )
            .select(
                "code",
                F.col("component_new").alias("component"),
                (F.col("component_new") < F.col("component")).alias("_changed"),
            )
            .checkpoint()
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    asid_labels = edges.join(labels, "code").groupBy("asid").agg(F.min("component").alias("component"))
    return labels, asid_labels


def practice_identity_components(df: DataFrame) -> DataFrame:
    """One row per linked practice code: its component and the component's code and ASID counts."""
    code_labels, asid_labels = connected_components(practice_links(df))
    code_counts = code_labels.groupBy("component").agg(F.count(F.lit(1)).alias("codes"))
    asid_counts = asid_labels.groupBy("component").agg(F.count(F.lit(1)).alias("asids"))
    return (
        code_labels.join(code_counts, "component")
        .join(asid_counts, "component")
        .select(F.col("code").alias("ods_code"), "component", "codes", "asids")
    )
