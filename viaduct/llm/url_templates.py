"""URL filtering by rules and, where no rule fits, by a path-template tree learned from labelled urls.

Per host, paths form a tree of segments. Level by level, a branch keeps its own name only if it differs
from its siblings: branches whose share of blocked urls is statistically that of their parent merge into
one wildcard branch, and so do those with too few labelled urls to tell (ids, titles, dates). The more
siblings are compared, the more it takes to stand out by more than chance. The remaining
templates are judged by purity: the share of blocked urls among their labelled ones, smoothed towards
the same template on all hosts and then towards the whole table, so templates without labels get a
verdict too.

Defined results: a NULL url, or one without ``://``, has an empty host and path and is judged like a host
without labels; repeated urls count as often as they occur; without any label everything is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.llm.files import stored

ALLOW, BLOCK = "allow", "block"
#: How many standard errors a branch must be away from its parent to stay apart, if it has no siblings.
APART = 2.0
#: Weight, in labelled urls, of the wider template that a purity is smoothed towards.
PRIOR_URLS = 5.0


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a url; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, ``host/path``) that fits, as a struct rule, verdict; NULL if none does.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _evidence(labelled: Column, bad: Column, rate: Column) -> Column:
    """How unlikely (-ln of the chance, at least) ``bad`` of ``labelled`` urls are blocked where ``rate`` of all are.

    Unlike a count of standard errors this also holds for a handful of urls and for rates near 0 or 1.
    """

    def part(n: Column, share: Column) -> Column:
        return F.coalesce(n * (F.ln(n) - F.ln(labelled * share)), F.lit(0.0))  # ln(0) is NULL

    return part(bad, rate) + part(labelled - bad, 1 - rate)


def _needed(siblings: Column) -> Column:
    """The evidence that sets a branch apart when so many are compared."""
    return F.lit(APART**2 / 2) + F.ln(siblings)


def _apart(branches: DataFrame, parent: list[str]) -> DataFrame:
    """The branches (``parent`` columns and segment) that are not like their parent."""
    parents = branches.groupBy(*parent).agg(F.count_if(F.col("labelled") > 0).alias("siblings"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    rate = (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)
    differs = _evidence(F.col("labelled"), F.col("bad"), rate) > _needed(F.col("siblings"))
    return branches.join(parents, parent).where(differs).select(*parent, "segment")


def _distinct_branches(urls: DataFrame) -> DataFrame:
    """The branches (host, template, segment) that keep their name at the next level.

    A branch without labels keeps it if that branch stands out over all hosts together.
    """
    sums = [F.sum(c).alias(c) for c in ("labelled", "bad")]
    urls = urls.select("host", "template", "segment", F.col("blocked").isNotNull().cast("int").alias("labelled"), F.coalesce("blocked", F.lit(0)).alias("bad"))
    branches = urls.groupBy("host", "template", "segment").agg(*sums)
    everywhere = _apart(branches.groupBy("template", "segment").agg(*sums), ["template"])
    inherited = branches.where("labelled = 0").join(everywhere, ["template", "segment"]).select("host", "template", "segment")
    return _apart(branches, ["host", "template"]).unionByName(inherited).withColumn("named", F.lit(True))


def _can_split(urls: DataFrame) -> bool:
    """Whether a branch of ``urls`` could stand out at this level or any further down.

    No branch has more evidence than one with all blocked or all allowed urls of its template, on all hosts.
    """
    labels = urls.groupBy("template").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    n, bad = F.col("n"), F.col("bad")
    rate = (bad + 1) / (n + 2)
    most = F.greatest(_evidence(bad, bad, rate), _evidence(n - bad, F.lit(0), rate))
    return not labels.where(most > _needed(F.lit(2))).isEmpty()


def url_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (with columns host, path and blocked: 1, 0 or NULL for unlabelled) with each one's ``template``."""
    # ``segments`` are those that the template doesn't cover yet.
    split = F.coalesce(F.filter(F.split("path", "/"), lambda s: s != ""), F.array().cast("array<string>"))
    urls = stored(urls.withColumn("segments", split).withColumn("template", F.lit("")), "url-level")
    ended = []
    while _can_split(longer := urls.where(F.size("segments") > 0)):
        ended.append(urls.where(F.size("segments") == 0))
        longer = longer.withColumn("segment", F.get("segments", F.lit(0)))
        longer = longer.join(_distinct_branches(longer), ["host", "template", "segment"], "left")
        step = F.when(F.col("named"), F.concat(F.lit("/"), F.col("segment"))).otherwise("/*")
        longer = longer.withColumn("template", F.concat("template", step)).withColumn("segments", F.slice("segments", 2, F.size("segments")))
        urls = stored(longer.select(*urls.columns), "url-level")
    rest = urls.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("segments"))))
    return reduce(DataFrame.unionByName, ended, rest).drop("segments")


def template_purity(urls: DataFrame) -> DataFrame:
    """One row per host and template: its smoothed share of blocked urls in ``purity``."""
    by_host = urls.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    everywhere = by_host.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    total = everywhere.agg(F.sum("all_n").alias("n"), F.sum("all_bad").alias("bad")).first()
    base = total["bad"] / total["n"] if total["n"] else 0.0
    wider = (F.col("all_bad") + PRIOR_URLS * base) / (F.col("all_n") + PRIOR_URLS)
    return by_host.join(everywhere, "template").select("host", "template", ((F.col("bad") + PRIOR_URLS * wider) / (F.col("n") + PRIOR_URLS)).alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url", reject_at: float = 0.5) -> DataFrame:
    """One row per page: key, host, path, the rule that decides (NULL if none), template, purity and verdict.

    Urls that a rule decides are the labelled examples for the others; a template is rejected once its
    purity reaches ``reject_at``.
    """
    host, path = host_and_path(url)
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.select(key, "host", "path", "_found.rule", F.col("_found.verdict").alias("_ruled"), (F.col("_found.verdict") == BLOCK).cast("int").alias("blocked"))
    urls = stored(url_templates(ruled), "url-templates")
    judged = urls.join(template_purity(urls), ["host", "template"], "left")
    learned = F.when(F.col("purity") >= reject_at, BLOCK).otherwise(ALLOW)
    return judged.select(key, "host", "path", "rule", F.coalesce("_ruled", learned).alias("verdict"), "template", "purity")
