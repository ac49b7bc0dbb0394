"""Filtering pages by the reputation of their hosts.

The share of bad pages of a host is estimated from labelled pages. Hosts with
few labels lean on their registered domain, domains on their public suffix and
suffixes on all pages: at each level the other groups beside one give the mean of
its beta prior. The prior is the weaker the more groups of that level really differ
and the fewer labels those others have. A page is blocked when even the lower bound
of its host's share is too high. Rules for hosts and paths come first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.tables import read, stored

#: A host is blocked if its share of bad pages is above this, by so many standard deviations.
BAD_SHARE, DEVIATIONS = 0.5, 1.64
#: Second-level labels under which names are registered in two-letter domains.
REGISTRIES = ("ac", "co", "com", "edu", "gov", "net", "org")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain and its suffix; addresses and single names are their own domain."""
    name = F.regexp_replace(F.regexp_replace(host, "^[^@]*@", ""), ":[0-9]*$", "")
    suffix = rf"((?:{'|'.join(REGISTRIES)})\.[a-z]{{2}}|[^.\[\]:]*[^.0-9\[\]:][^.\[\]:]*)\.?$"
    domain = F.regexp_extract(name, r"([^.]+\." + suffix + ")", 1)
    return F.when(domain == "", name).otherwise(domain), F.regexp_extract(name, r"\." + suffix, 1)


def with_prior(groups: DataFrame) -> DataFrame:
    """``groups`` with the ``mean`` and ``strength`` of the beta prior of their share.

    A group has its labels ``n``, ``bad`` ones of them, and the same of the group
    ``above`` it, with that one's own prior. The group's own labels are left out of what is above.
    How alike groups are is the moment estimate of the correlation inside them,
    with one made-up observation of 0.5, which counts when there are few labels.
    """
    others = F.col("above.n") - F.col("n") + F.col("above.strength")
    p = (F.col("above.bad") - F.col("bad") + F.col("above.strength") * F.col("above.mean")) / others
    groups = groups.withColumns({"mean": F.greatest(F.lit(1e-6), F.least(p, F.lit(1 - 1e-6))), "others": others})
    n, bad, p = F.col("n"), F.col("bad"), F.col("mean")
    apart, pairs = groups.where("n > 0").agg(F.sum((bad - n * p) ** 2 - n * p * (1 - p)), F.sum(n * (n - 1) * p * (1 - p))).first()
    within = min(max(((apart or 0.0) + 0.5) / ((pairs or 0.0) + 1), 1e-3), 0.999)
    # A beta distribution of strength `alike` around a mean that is itself only known with strength `others`.
    alike = 1 / within - 1
    return groups.withColumn("strength", F.col("others") * alike / (F.col("others") + alike + 1)).drop("others")


def lower_bound(share: Column, strength: Column) -> Column:
    """The lower end of the Wilson interval of a beta posterior.

    Unlike the mean less some deviations, it stays careful where few labels push the share to an end.
    """
    extra = F.lit(DEVIATIONS ** 2) / strength
    return (share + extra / 2 - F.sqrt(extra * (share * (1 - share) + extra / 4))) / (1 + extra)


def host_reputation(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``host`` its labelled pages ``n``, the share of bad ones as
    estimated, ``bad_share``, and the lower bound ``bad_bound``.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and the
    flag ``bad``. A page with several labels counts by their mean; pages
    without a label count as hosts only.
    """
    outcome = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.avg(F.col("bad").cast("double")).alias("bad"))
    host = host_and_path(F.col("url"))[0]
    labelled = pages.select("page_id", host.alias("host")).join(outcome, "page_id", "left")
    hosts = labelled.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    level = F.struct("n", "bad", "mean", "strength").alias("above")
    n, bad = hosts.agg(*sums).first()
    top = F.struct(*(F.lit(float(x)).alias(name) for name, x in (("n", n or 0), ("bad", bad or 0), ("mean", 0.5), ("strength", 1))))
    suffixes = with_prior(hosts.groupBy("suffix").agg(*sums).withColumn("above", top)).select("suffix", level)
    domains = with_prior(hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix")).select("suffix", "domain", level)
    found = with_prior(hosts.join(domains, ["suffix", "domain"]))
    known = F.col("n") + F.col("strength")
    share = (F.col("bad") + F.col("strength") * F.col("mean")) / known
    return found.select("host", "n", share.alias("bad_share"), lower_bound(share, known).alias("bad_bound"))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct (``rule``, ``verdict``), or null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for each page's url: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``bad_share``, ``bad_bound``.

    The longest rule that fits decides, else the host's reputation. Null urls
    and urls without ``://`` have an empty host and path and share one
    reputation. Without any labels, reputation blocks nothing.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    reputation = host_reputation(pages, labels)
    verdict = F.when(F.col("bad_bound") > BAD_SHARE, "block").otherwise("allow")
    return (judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
            .join(reputation, "host", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", verdict).alias("verdict"), "bad_share", "bad_bound"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all pages; a label of low quality or toxic text makes a page bad."""
    labels = read(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return filter_urls(read(spark, tables_dir, "pages"), labels)
