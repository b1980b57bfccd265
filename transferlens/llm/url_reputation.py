"""URL filtering by rules and by empirical-Bayes host reputation.

Rules judge the urls they fit.  Every other url is judged by its host: the
share of the host's pages that a rule blocks, where pages that no rule objects
to count as clean.  That share is
shrunk towards its registered domain, the domain towards its suffix and the
suffix towards the whole table, each by a beta-binomial prior whose strength
is estimated from how much the groups of that level differ.  A page without a
rule is blocked when its host's blocked share is above the limit even at the
lower posterior bound.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Countries register names below these labels too, as in co.uk.
SHARED_SUFFIX = r"(^|\.)(ac|co|com|edu|gob|gov|gouv|go|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"
LEVELS = ("suffix", "domain", "host")


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        fitting.append(F.when(fits & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def prior_strength(groups: DataFrame, parent_rate: str) -> DataFrame:
    """One row, ``strength``: how many pages the parent's rate is worth as a prior for these groups.

    Moment estimate of the beta-binomial: the less the groups' rates scatter
    beyond chance, the stronger the prior.
    """
    spread = F.sum(F.expr(f"n * pow(blocked / n - {parent_rate}, 2)"))
    chance = F.sum(F.expr(f"{parent_rate} * (1 - {parent_rate})"))
    full = F.sum(F.expr(f"n * {parent_rate} * (1 - {parent_rate})"))
    alike = F.least(F.greatest((spread - chance) / F.nullif(full - chance, F.lit(0.0)), F.lit(0.01)), F.lit(0.5))
    return groups.agg(F.coalesce((1 - alike) / alike, F.lit(1.0)).alias("strength"))


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior (a, b) of each host's blocked share, from columns host, domain, suffix and verdict (null: no rule, counts as clean)."""
    hosts = pages.groupBy(*LEVELS).agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    total = hosts.agg(F.expr("(sum(blocked) + 0.5) / (sum(n) + 1)").alias("rate"), F.expr("sum(n) + 1D").alias("known"))
    parents = None
    for depth, level in enumerate(LEVELS):
        names = list(LEVELS[: depth + 1])
        groups = hosts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        if parents is None:
            groups = groups.crossJoin(F.broadcast(total))  # one row
        else:
            groups = groups.join(parents, names[:-1])
        strength = prior_strength(groups, "rate")  # one row
        # A parent's rate is worth no more pages than the parent itself rests on.
        groups = groups.crossJoin(F.broadcast(strength)).withColumn("worth", F.least("strength", "known")).selectExpr(
            *names, "blocked + worth * rate AS a", "n - blocked + worth * (1 - rate) AS b"
        )
        parents = groups.selectExpr(*names, "a / (a + b) AS rate", "a + b AS known")
    return groups.select("host", "a", "b")


def with_domain_levels(hosts: DataFrame) -> DataFrame:
    """Add ``suffix``, under which names are registered, and ``domain``, the registered name, of each ``host``."""
    shared = F.col("host").rlike(SHARED_SUFFIX)
    last = lambda labels: F.substring_index("host", ".", -labels)
    return hosts.withColumns({"domain": F.when(shared, last(3)).otherwise(last(2)), "suffix": F.when(shared, last(2)).otherwise(last(1))})


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, limit: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Judge every page by its url.

    Returns one row per input row: page_id, host, path, rule (the longest that
    fits, or null), verdict (allow or block: the rule's, else by reputation),
    blocked_share (posterior mean of the host's blocked share) and lower_bound
    (``deviations`` standard deviations below it).  A null url, or one without
    ``://``, has an empty host and path and is judged as the host "" is.
    Repeated rows count as pages of their own; an empty table gives an empty
    result; other columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("verdict", F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string"))
    reputation = host_reputation(with_domain_levels(ruled)).select(
        F.struct("host").alias("key"),
        F.expr("a / (a + b)").alias("blocked_share"),
        F.expr(f"a / (a + b) - {deviations} * sqrt(a * b / (pow(a + b, 2) * (a + b + 1)))").alias("lower_bound"),
    )
    judged = ruled.withColumn("key", F.struct("host")).join(reputation, "key")
    by_host = F.when(F.col("lower_bound") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "blocked_share", "lower_bound")
