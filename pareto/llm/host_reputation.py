"""Filters pages by the reputation of their hosts.

Hosts have few judged pages, so a host's share of good pages is shrunk towards
that of its registered domain, the domain's towards that of its suffix, and the
suffix's towards that of all pages.  How strongly is estimated at each level from
how much its members differ: a beta-binomial prior fitted to the counts.  A page is
blocked if even the upper bound of its host's share is low.

Editorial rules come first; the longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pareto.llm.tables import stored
from pareto.sources.tables import read_table

#: A host is blocked if its share of good pages is below LEAST_GOOD with a certainty of about 95%.
LEAST_GOOD, DEVIATIONS = 0.5, 1.645
#: Prior strength, in pages, is kept within these bounds.
WEAKEST, STRONGEST = 1.0, 1000.0
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for a host and its subdomains, where a page's path begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in small letters, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    fitting = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(units: DataFrame) -> float:
    """Pages that a prior counts for, from the spread of shares between units
    beyond what chance makes (the one-way analysis of variance)."""
    share = F.col("good") / F.col("n")
    k, n, squares, good = units.agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.sum("good")).first()
    if not n or k < 2 or n <= k:
        return STRONGEST
    mean, size = good / n, (n - squares / n) / (k - 1)
    between, within = units.agg(F.sum(F.col("n") * (share - mean) ** 2) / (k - 1), F.sum(F.col("n") * share * (1 - share)) / (n - k)).first()
    excess, total = between - within, between + (size - 1) * within
    return STRONGEST if excess <= 0 else min(max((total - excess) / excess, WEAKEST), STRONGEST)


#: Suffixes of two labels under which domains are registered.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "edu.au", "co.nz", "co.jp", "ne.jp", "or.jp", "ac.jp",
            "co.kr", "co.in", "co.za", "com.br", "com.cn", "com.mx", "com.ar", "com.tr", "com.tw", "com.hk", "com.sg", "co.il", "co.id")


def host_reputation(outcomes: DataFrame, suffixes_of_two: Sequence[str] = SUFFIXES) -> DataFrame:
    """Reputation of every host in ``outcomes`` (``host``, ``n`` judged pages and
    ``good`` ones; hosts without judged pages are welcome).

    Returns ``(host, judged, reputation, upper_bound)``.  Without any judged page
    the reputation is 0.5.  A domain is its suffix and one label more; a suffix is
    the last label, or the last two if they are among ``suffixes_of_two``.
    """
    labels = F.split("host", r"\.")
    last_two = F.concat_ws(".", F.slice(labels, -2, 2))
    double = last_two.isin(*suffixes_of_two)
    last_three = F.concat_ws(".", F.slice(labels, -3, 3))
    hosts = stored(outcomes.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                   .withColumn("domain", F.when(double & (F.size(labels) > 2), last_three).when(F.size(labels) > 1, last_two).otherwise(F.col("host")))
                   .withColumn("suffix", F.when(double, last_two).otherwise(F.element_at(labels, -1))), "hosts")
    domains = stored(hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "domains")
    suffixes = stored(domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "suffixes")
    n, good = suffixes.agg(F.sum("n"), F.sum("good")).first()
    prior = F.lit((good + 1.0) / (n + 2.0) if n else 0.5)

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("good") + prior * strength) / (F.col("n") + strength)

    of_suffix, of_domain, of_host = (_strength(level.where("n > 0")) for level in (suffixes, domains, hosts))
    suffix_share = suffixes.select("suffix", shrunk(prior, of_suffix).alias("suffix_share"))
    domain_share = domains.join(suffix_share, "suffix").select("domain", shrunk(F.col("suffix_share"), of_domain).alias("domain_share"))
    share, certainty = F.col("reputation"), F.col("n") + of_host + 1
    return hosts.join(domain_share, "domain").withColumn("reputation", shrunk(F.col("domain_share"), of_host)).select(
        "host", F.col("n").alias("judged"), "reputation", F.least(share + DEVIATIONS * F.sqrt(share * (1 - share) / certainty), F.lit(1.0)).alias("upper_bound"))


def filter_pages(pages: DataFrame, rules: Sequence[Rule], url: str = "url", good: Column | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Adds struct column ``judged`` to the pages: ``host``, ``path``, ``rule``,
    ``verdict`` (allow or block), ``reputation`` and ``upper_bound``.

    ``good`` tells which pages are known to be good (true) or bad (false); by
    default, those that a rule allows or blocks.  Null urls and urls without a host
    share the empty host.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c != "judged"]
    host, path = url_parts(F.col(url))
    known = pages.select(F.struct(*keep).alias("row"), host.alias("host"), path.alias("path"), (F.lit(None).cast("boolean") if good is None else good).alias("good"))
    ruled = known.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    if good is None:
        ruled = ruled.withColumn("good", F.col("fit.verdict") == "allow")
    outcomes = ruled.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    reputation = host_reputation(outcomes)
    verdict = F.coalesce("fit.verdict", F.when(F.col("upper_bound") < LEAST_GOOD, "block").otherwise("allow"))
    return ruled.join(reputation, "host").select("row.*", F.struct(
        "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "reputation", "upper_bound").alias("judged"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page, by rule or by its host's reputation."""
    return filter_pages(read_table(spark, base_dir, "pages"), RULES, keep=["page_id"]).select("page_id", "judged.*")
