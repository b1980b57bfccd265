"""Practices with different codes but nearly the same name.

Names are compared by the share of three-letter pieces they have in common.
Two names can only reach a share if they meet among the rarest few pieces of
each, so names are joined on those pieces alone and every match is then
measured in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_pieces(names: DataFrame) -> DataFrame:
    """(plain, pieces) of the distinct plain names (lower case, single spaces) of ``names``."""
    whole = "array(plain)"
    cut = "array_distinct(transform(sequence(1, length(plain) - 2), i -> substring(plain, i, 3)))"
    return names.select("plain").distinct().withColumn("pieces", F.expr(f"if(length(plain) < 3, {whole}, {cut})"))


def similar_names(names: DataFrame, least: float) -> DataFrame:
    """(plain_a, plain_b, similarity): all pairs of different plain names with a similarity of at least ``least``, in one order."""
    pieces = name_pieces(names)
    each = pieces.select("plain", F.size("pieces").alias("n"), "pieces", F.explode("pieces").alias("piece"))
    frequency = each.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    # The rarest pieces of a name: so many that the others alone are too few for the share.
    ranked = (
        each.join(frequency, "piece")
        .groupBy("plain", "n", "pieces")
        .agg(F.expr("transform(array_sort(collect_list(struct(names, piece))), p -> p.piece)").alias("rare"))
        .withColumn("rare", F.expr(f"slice(rare, 1, n - int(ceil(n * {least}D - 1e-9)) + 1)"))
        .select("plain", "n", "pieces", F.explode("rare").alias("piece"))
    )
    other = ranked.select(*[F.col(c).alias(f"other_{c}") for c in ("plain", "n", "pieces")], "piece")
    near_in_size = f"plain < other_plain AND least(n, other_n) >= greatest(n, other_n) * {least}D - 1e-9"
    shared = F.size(F.array_intersect("pieces", "other_pieces"))
    return (
        ranked.join(other, "piece")
        .filter(near_in_size)
        .withColumn("shared", shared)
        .select(F.col("plain").alias("plain_a"), F.col("other_plain").alias("plain_b"), F.expr("shared / (n + other_n - shared)").alias("similarity"))
        .filter(F.col("similarity") >= least)
        .distinct()
    )


def similar_practice_names(directory: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of practices (ods_code, practice_name) whose names have at least the share ``least`` of their pieces in common.

    Case and repeated spaces don't matter, accents do.  Practices without a
    name are left out.  ``least`` must be above 0.
    """
    plain = F.regexp_replace(F.lower("practice_name"), " +", " ")
    named = directory.filter("practice_name IS NOT NULL").select(F.col("ods_code").alias("code"), F.col("practice_name").alias("name"), plain.alias("plain"))
    a, b = (named.select(*[F.col(c).alias(f"{c}_{side}") for c in named.columns]) for side in "ab")
    near = similar_names(named, least)
    different = near.join(a, "plain_a").join(b, "plain_b").select("code_a", "code_b", "name_a", "name_b", "similarity")
    swap = F.col("code_a") > F.col("code_b")
    ordered = different.select(
        F.least("code_a", "code_b").alias("code_a"), F.greatest("code_a", "code_b").alias("code_b"),
        F.when(swap, F.col("name_b")).otherwise(F.col("name_a")).alias("name_a"),
        F.when(swap, F.col("name_a")).otherwise(F.col("name_b")).alias("name_b"), "similarity",
    )
    equal = a.join(b, F.col("plain_a") == F.col("plain_b")).filter("code_a < code_b")
    return ordered.unionByName(equal.select("code_a", "code_b", "name_a", "name_b", F.lit(1.0).alias("similarity")))
