"""URL parts, fixed allow and block rules, and host reputations learned from labelled pages.

A host with few labelled pages says little about itself, so its share of bad pages is pulled towards that of
its registered domain, the domain's towards its suffix, and the suffix's towards all pages.  Each level is a
beta prior for the one below (empirical Bayes): how hard it pulls follows from how much groups of that level
really differ.  A host is blocked only when the lower bound of its posterior is clearly above the average.
"""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightsky.llm.columns import broadcast_if_small
from nightsky.plans.workspace import checkpointed

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Under a country's code these labels belong to the suffix: anyone can register a name below ``co.uk``.
_COUNTRY_SUFFIX = r"(?:^|\.)(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
#: Standard deviations below the posterior mean at which a host is judged, and how far above average that must be.
BOUND_DEVIATIONS, TIMES_AVERAGE = 1.64, 1.25
MIN_PULL, MAX_PULL = 2.0, 1000.0


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(host: Column, suffixes: Collection[str] = ()) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host; the longest of ``suffixes`` that fits goes first."""
    bare = F.regexp_replace(host, ":[0-9]*$", "")
    last = lambda labels: F.substring_index(bare, ".", -labels)
    two_labels = bare.rlike(_COUNTRY_SUFFIX)
    domain, suffix = F.when(two_labels, last(3)).otherwise(last(2)), F.when(two_labels, last(2)).otherwise(last(1))
    by_labels: dict[int, list[str]] = {}
    for name in suffixes:
        by_labels.setdefault(name.count(".") + 1, []).append(name.lower())
    for labels, names in sorted(by_labels.items()):
        fits = last(labels).isin(names)
        domain, suffix = F.when(fits, last(labels + 1)).otherwise(domain), F.when(fits, last(labels)).otherwise(suffix)
    return domain, suffix


def _shrink(groups: DataFrame) -> DataFrame:
    """Replace each group's share of bad pages by its posterior mean; ``parent`` holds the prior's mean.

    The pull (the prior's weight in pages) comes from the spread of the groups around their parents beyond
    what chance alone explains.
    """
    noise = F.col("parent") * (1 - F.col("parent"))
    spread = groups.where("pages > 0").agg(
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("parent"), 2)).alias("seen"), F.sum(noise).alias("chance"), F.sum(F.col("pages") * noise).alias("noise"), F.sum("pages").alias("pages")
    ).first()
    real = ((spread["seen"] or 0) - (spread["chance"] or 0)) / (spread["pages"] or 1)
    pull = MAX_PULL if real <= 0 else min(MAX_PULL, max(MIN_PULL, spread["noise"] / spread["pages"] / real - 1))
    mean = (F.col("bad") + pull * F.col("parent")) / (F.col("pages") + pull)
    return groups.withColumn("mean", mean).withColumn("weight", F.col("pages") + pull)


def host_reputations(pages: DataFrame, outcomes: DataFrame, page_id: str = "page_id", url: str = "url", suffixes: Collection[str] = ()) -> DataFrame:
    """Per ``host``: labelled ``pages``, ``bad`` ones, the posterior ``mean`` share, its lower ``bound``, ``verdict``.

    ``outcomes`` has ``page_id`` and ``bad`` (0 or 1); a page with several outcomes counts as bad when any is.
    Null outcomes are left out, and a host without labelled pages gets its domain's mean.  ``suffixes`` are
    further ones under which anyone can register a name, such as ``github.io``.
    """
    known = outcomes.where("bad is not null").groupBy(F.col(page_id).alias("_id")).agg(F.max("bad").alias("bad"))
    rows = pages.select(F.col(page_id).alias("_id"), host(F.col(url)).alias("host")).join(known, "_id", "left")
    hosts = rows.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    domain, suffix = _levels(F.col("host"), suffixes)
    hosts = checkpointed(hosts.withColumn("domain", domain).withColumn("suffix", suffix))
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    total = hosts.agg(*sums).first()
    average = (total["bad"] or 0) / (total["pages"] or 1)
    above = hosts.groupBy("suffix").agg(*sums).withColumn("parent", F.lit(average))
    above = _shrink(above).select("suffix", F.col("mean").alias("parent"))
    above = _shrink(hosts.groupBy("suffix", "domain").agg(*sums).join(above, "suffix")).select("suffix", "domain", F.col("mean").alias("parent"))
    judged = _shrink(hosts.join(above, ["suffix", "domain"]))
    bound = F.col("mean") - BOUND_DEVIATIONS * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    # Where most pages are bad, halfway to 1 is far enough above the average.
    limit = min(TIMES_AVERAGE * average, (1 + average) / 2)
    verdict = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return judged.withColumn("bound", bound).withColumn("verdict", verdict).select("host", "pages", "bad", "mean", "bound", "verdict")


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[UrlRule], page_id: str = "page_id", url: str = "url", suffixes: Collection[str] = ()
) -> DataFrame:
    """Per row: its id, ``host``, ``path``, the longest fitting ``rule`` (or null) and the ``verdict``.

    A rule decides where one fits, the host's reputation elsewhere.  Null URLs and those without ``://`` have
    an empty host and path and are judged together as one host.  Repeated rows get the same verdict.
    """
    reputations = checkpointed(host_reputations(pages, outcomes, page_id, url, suffixes).select("host", F.col("verdict").alias("_verdict")))
    rows = pages.select(page_id, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    rows = rows.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)).join(broadcast_if_small(reputations), "host", "left")
    return rows.select(page_id, "host", "path", F.col("_rule.name").alias("rule"), F.coalesce("_rule.verdict", "_verdict").alias("verdict"))
