"""Allowing and blocking pages by rules and by the reputation of their host.

A host's share of good pages is estimated from labelled pages by empirical
Bayes: few labels say little, so each host is drawn towards its registered
domain, that towards its suffix, and that towards all pages.  How strongly is
estimated from how much the members of each level differ.  Hosts without labels
are judged by their registered domain or, without labels there, their suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renta.operators.joins import lookup

#: Second-level names under which countries register domains.
REGISTRIES = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


_SUFFIX = rf"(?:{'|'.join(REGISTRIES)})\.[a-z]{{2}}|[^.]*"


def suffix(host: Column) -> Column:
    """The part of a host name under which domains are registered."""
    return F.regexp_extract(host, rf"(?:^|(?<=\.))(?:{_SUFFIX})$", 0)


def domain(host: Column) -> Column:
    """The suffix and the label before it."""
    return F.regexp_extract(host, rf"(?:^|(?<=\.))(?:[^.]+\.)?(?:{_SUFFIX})$", 0)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule (host, path, verdict) that fits, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(level: DataFrame, above: DataFrame, key: str, parent: str) -> DataFrame:
    """Add the posterior (alpha, beta) of every member of a level, with the mean of the level above as the prior's."""
    joined = lookup(level, above.select(F.col("name").alias(parent), F.col("mean").alias("prior")), [parent])
    spread = F.sum((F.col("good") - F.col("n") * F.col("prior")) ** 2 / (F.col("prior") * (1 - F.col("prior"))))
    row = joined.agg(spread.alias("spread"), F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs")).first()
    alike = (row.spread - row.n) / row.pairs if row.pairs else 0.5  # correlation of pages within a member
    weight = 1 / min(0.95, max(0.01, alike)) - 1
    alpha, beta = F.col("good") + weight * F.col("prior"), F.col("n") - F.col("good") + weight * (1 - F.col("prior"))
    return joined.select(F.col(key).alias("name"), alpha.alias("alpha"), beta.alias("beta"), (alpha / (alpha + beta)).alias("mean"))


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """``good_share`` and its bounds ``low`` and ``high`` per ``level`` (host, domain or suffix) and ``name`` with labels.

    ``outcomes`` has a row per labelled page: host and good (boolean).  Rows
    with a null in either are left out.  The bounds lie ``deviations`` standard
    deviations of the posterior around its mean.
    """
    hosts = outcomes.where("host is not null and good is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good"))
    hosts = hosts.select("*", domain(F.col("host")).alias("domain"), suffix(F.col("host")).alias("suffix")).checkpoint()
    add = F.sum("n").alias("n"), F.sum("good").alias("good")
    everything = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("mean")).select(
        F.lit("").alias("name"), F.coalesce("mean", F.lit(0.5)).alias("mean"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*add).withColumn("all", F.lit("")), everything, "suffix", "all")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*add), suffixes, "domain", "suffix")
    made = _shrunk(hosts.select("host", "domain", "n", "good"), domains, "host", "domain")
    levels = made.withColumn("level", F.lit("host"))
    for level, members in (("domain", domains), ("suffix", suffixes)):
        levels = levels.unionByName(members.where("name != ''").withColumn("level", F.lit(level)))
    total = F.col("alpha") + F.col("beta")
    width = deviations * F.sqrt(F.col("alpha") * F.col("beta") / (total + 1)) / total
    return levels.select("level", "name", F.col("mean").alias("good_share"), F.greatest(F.lit(0.0), F.col("mean") - width).alias("low"),
                         F.least(F.lit(1.0), F.col("mean") + width).alias("high")).checkpoint()


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str, str]], least_good: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict and good_share to ``row`` (all columns of a page).

    The longest fitting rule decides.  Otherwise a page is blocked when even
    the upper bound of the good share lies below ``least_good``, by the closest
    of host, domain and suffix that has labels; pages without any are allowed.
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in pages.columns])
    placed = pages.select(everything.alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = placed.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("match"),
                          domain(F.col("host")).alias("domain"), suffix(F.col("host")).alias("suffix"))
    levels = ("host", "domain", "suffix")
    for level in levels:
        share = F.struct("good_share", "high").alias(f"{level}_share")
        known = lookup(known, reputation.where(F.col("level") == level).select(F.col("name").alias(level), share), [level])
    closest = F.coalesce(*[F.col(f"{level}_share") for level in levels])
    learned = F.when(closest["high"] < least_good, "block").otherwise("allow")
    return known.select("row", "host", "path", F.col("match.rule").alias("rule"),
                        F.coalesce("match.verdict", learned).alias("verdict"), closest["good_share"].alias("good_share"))
