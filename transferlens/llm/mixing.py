"""Mixing sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by the weights of siblings.  What a branch
cannot supply goes to its siblings first; only when a whole subtree is
exhausted does the rest go to the siblings of its parent.  Each leaf then
takes its tokens from seeded epochs: full passes over all its documents and a
prefix of one more pass in seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlens.llm.staging import stage

SLOTS = 1 << 16  # positions of a pass; only the slot in which the prefix ends is ordered row by row


def share_out(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` over its children: by ``weight``, none above its ``capacity``.

    Children that reach their capacity are filled, and what they leave is
    split over the others by weight.
    """
    # Of children with weight, those that run short first come first.
    need = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.partitionBy(*parent).orderBy("need", "child")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    # Tokens per unit of weight once all children before a row are full.  It rises until the first child that
    # is not filled and falls after it, so its maximum is the level that holds.
    level = F.max(F.expr("(budget - filled) / nullif(open_weight, 0)")).over(Window.partitionBy(*parent))
    return (
        children.withColumn("need", need)
        .withColumn("filled", F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(after))
        .withColumn("level", F.coalesce(level, F.lit(0.0)))
        .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("level") * F.col("weight"))))
        .drop("need", "filled", "open_weight", "level")
    )


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float | None) -> DataFrame:
    """Give each leaf (``levels``, tokens, capacity) its ``budget`` of tokens, and its share by weight and by budget.

    Without a budget for the whole tree it is the smallest one at which every
    leaf with weight gets all its tokens at least once.
    """
    # From the leaves up: what each node can use, and what it needs to use everything below it once.
    tree = []
    nodes = leaves.withColumn("once", F.col("tokens").cast("double"))
    for depth in reversed(range(len(levels))):
        names = list(levels[: depth + 1])
        siblings = Window.partitionBy(*names[:-1] or [F.lit(0)])
        given = weights.get(levels[depth], {})
        weight = F.lit(1.0)
        if given:
            table = F.create_map(*[F.lit(x) for name, w in given.items() for x in (name, float(w))])
            listed = table[F.col(levels[depth])]
            # Weight for each token of the listed siblings; the others get as much for theirs.
            rate = F.sum(F.when(listed > 0, listed)).over(siblings) / F.nullif(F.sum(F.when(listed > 0, F.col("tokens"))).over(siblings), F.lit(0))
            weight = F.coalesce(listed, F.col("tokens") * F.coalesce(rate, F.lit(1.0)))
        nodes = nodes.withColumn("weight", weight).withColumns({x: F.when(F.col("weight") > 0, F.col(x)).otherwise(0.0) for x in ("tokens", "capacity", "once")})
        tree.append((names, nodes))
        # The sibling that needs most for its weight sets what all of them get.
        level = F.coalesce(F.max(F.expr("once / nullif(weight, 0)")).over(siblings), F.lit(0.0))
        nodes = nodes.withColumn("once", F.least("capacity", level * F.col("weight"))).groupBy(*names[:-1]).agg(*(F.sum(x).alias(x) for x in ("tokens", "capacity", "once")))
    above = nodes.select((F.col("once") if budget is None else F.lit(float(budget))).alias("budget"), F.lit(1.0).alias("target_share"))  # one row
    for names, nodes in reversed(tree):
        nodes = nodes.withColumn("child", F.col(names[-1])).withColumnRenamed("once", "least")
        nodes = nodes.join(above, names[:-1]) if names[:-1] else nodes.crossJoin(F.broadcast(above))
        siblings = F.sum("weight").over(Window.partitionBy(*names[:-1] or [F.lit(0)]))
        nodes = nodes.withColumn("target_share", F.when(siblings > 0, F.col("target_share") * F.col("weight") / siblings).otherwise(0.0))
        shared = share_out(nodes, names[:-1] or [F.lit(0)])
        above = shared.select(*names, "budget", "target_share")
    if budget is None:  # rounding in the sums must not cost a small leaf a document
        shared = shared.withColumn("budget", F.when(F.col("budget") > 0, F.greatest("budget", "least")).otherwise(0.0))
    whole = F.sum("budget").over(Window.partitionBy(F.lit(0)))  # over the leaves, a row each
    return shared.select(*levels, "tokens", "budget", "target_share", F.when(whole > 0, F.col("budget") / whole).otherwise(0.0).alias("reached_share"))


def mix_to_weights(
    documents: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    share: float | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Choose how often each document is used so that the mix meets the target weights.

    ``levels`` are columns from the root's children to the leaves (a null or
    missing name counts as ""); ``weights[level][name]`` is a name's weight
    among its siblings, and 1 for all names of a level without weights.  A name
    that is not listed gets the weight that its listed siblings have for as
    many tokens; only a weight of 0 leaves a name out.  No leaf is used more than ``max_epochs`` times over.  The
    budget is ``share`` of the table's tokens (words); without a share it is
    the smallest at which every document of a leaf with weight is used, so
    that the weights are met by repeating scarce leaves.

    Returns one row per input row: doc_id, the levels, n_tokens, copies (0: not
    in the mix) and, of its leaf, target_share (of the mix, by the weights alone)
    and reached_share (what ``max_epochs`` leaves of it, to within a document).  Within a leaf the last pass takes documents in
    seeded order while their tokens fit, so a leaf misses its budget by less
    than one document.  Null and empty texts have no tokens and are used as
    often as the leaf's full passes.  Repeated rows count each; an empty table
    gives an empty result; other columns are ignored.
    """
    levels = list(levels)
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    names = [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in levels]
    rows = stage(documents.select("doc_id", *names, words.cast("long").alias("n_tokens")), "tokens")
    leaves = rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))
    leaves = stage(leaves.withColumn("capacity", F.col("tokens") * float(max_epochs)), "leaves")
    budget = None if share is None else share * leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, levels, weights, budget).select(
        F.struct(*levels).alias("leaf"),
        F.expr("if(tokens > 0, int(floor(budget / tokens + 1e-9)), 0)").alias("passes"),
        F.expr("if(tokens > 0, greatest(0D, budget - floor(budget / tokens + 1e-9) * tokens), 0D)").alias("rest"),
        "target_share",
        "reached_share",
    )
    # The order of the last pass: a slot from the seeded hash, then the hash itself.
    drawn = rows.withColumn("leaf", F.struct(*levels)).join(budgets, "leaf")
    drawn = drawn.withColumn("draw", F.xxhash64(F.lit(seed), "passes", "doc_id")).withColumn("slot", F.expr(f"pmod(draw, {SLOTS})"))
    slots = drawn.groupBy("leaf", "slot").agg(F.sum("n_tokens").alias("tokens"))
    reached = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.withColumn("before", F.coalesce(reached, F.lit(0))).select(F.struct("leaf", "slot").alias("place"), "before", F.col("tokens").alias("slot_tokens"))
    placed = drawn.withColumn("place", F.struct("leaf", "slot")).join(slots, "place")
    ends_here = F.expr("before < rest AND before + slot_tokens > rest")
    settled = placed.filter(~ends_here).withColumn("extra", F.expr("int(rest > 0 AND before + slot_tokens <= rest)"))
    edge = placed.filter(ends_here)
    running = F.sum("n_tokens").over(Window.partitionBy("place").orderBy("draw", "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0))
    edge = edge.withColumn("extra", F.when(F.col("before") + running <= F.col("rest"), 1).otherwise(0))
    return settled.unionByName(edge).select("doc_id", *levels, "n_tokens", F.expr("int(passes + extra)").alias("copies"), "target_share", "reached_share")
