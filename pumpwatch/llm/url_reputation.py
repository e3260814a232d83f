"""URL filter by written rules first, and by the reputation of a host where no rule fits.

A host's share of good pages is estimated by empirical Bayes: its labelled pages
update a beta prior that comes from its registered domain, whose own pages update
the prior of its suffix, and the suffix that of all pages. Hosts with few labels
so lean on their relatives. A host is blocked if its posterior share surely lies
below a limit; a part of the labels, left out at first, decides which limit is best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise

#: (rule, verdict): host and its subdomains, from the path on.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Limits to choose from, as parts of the overall share of good pages, and the certainty of lying below (standard deviations).
LIMITS, CERTAINTY = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0), 1.64
#: A limit must catch this much more of the bad pages than it loses of the good ones.
LEAST_GAIN = 0.01
#: One in so many labelled pages is left out to choose the limit.
HELD_OUT = 5
#: Second-level labels under which countries register domains, as in co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ne", "net", "or", "org")
#: Bounds for the weight of a prior, in pages.
PRIOR_PAGES = (2.0, 200.0)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls."""
    chosen, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # a later, longer rule overrides
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        chosen, verdict = F.when(fits, rule).otherwise(chosen), F.when(fits, says).otherwise(verdict)
    return chosen, verdict


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and the suffix it stands under: the last label, or two as in co.uk."""
    country = F.length(F.substring_index(host, ".", -1)) == 2
    shared = country & F.substring_index(F.substring_index(host, ".", -2), ".", 1).isin(*SHARED_LABELS) & host.contains(".")
    name = lambda labels: F.substring_index(host, ".", -labels)
    return F.when(shared, name(3)).otherwise(name(2)), F.when(shared, name(2)).otherwise(name(1))


def _prior_pages(units: DataFrame, prior: Column) -> DataFrame:
    """Weight of a level's prior, in pages, from how much more its units differ than chance allows (moments)."""
    expected = F.sum("pages") - F.sum(F.col("pages") ** 2) / F.sum("pages")
    spread = F.sum(F.col("pages") * (F.col("good") / F.col("pages") - prior) ** 2)
    chance = F.sum(prior * (1 - prior))
    between = F.greatest((spread - chance) / F.greatest(expected, F.lit(1.0)), F.lit(1e-6))
    pages = F.avg(prior * (1 - prior)) / between - 1
    return units.agg(F.coalesce(F.least(F.greatest(pages, F.lit(PRIOR_PAGES[0])), F.lit(PRIOR_PAGES[1])),
                                F.lit(PRIOR_PAGES[0])).alias("prior_pages"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, pages, mean, deviation) of the posterior share of good pages.

    ``outcomes`` has one row (host, good 0/1) per labelled page; rows without a
    label count for nothing.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = (outcomes.where("good is not null").groupBy("host")
             .agg(F.count("*").cast("double").alias("pages"), F.sum("good").cast("double").alias("good"))
             .withColumn("domain", domain).withColumn("suffix", suffix))
    sums = [F.sum("pages").alias("pages"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    # One row each: the share of all pages, and each level's prior weight.
    whole = suffixes.agg(((F.sum("good") + 1) / (F.sum("pages") + 2)).alias("prior"))

    def shrink(units: DataFrame, priors: DataFrame, key: str | None) -> DataFrame:
        known = units.join(priors, key) if key else units.join(F.broadcast(priors))
        weight = _prior_pages(known, F.col("prior"))
        return known.join(F.broadcast(weight)).withColumn(
            "mean", (F.col("good") + F.col("prior") * F.col("prior_pages")) / (F.col("pages") + F.col("prior_pages")))

    suffixes = shrink(suffixes, whole, None)
    domains = shrink(domains, suffixes.select("suffix", F.col("mean").alias("prior")), "suffix")
    hosts = shrink(hosts, domains.select("domain", F.col("mean").alias("prior")), "domain")
    total = F.col("pages") + F.col("prior_pages")
    return hosts.select("host", "pages", "mean", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (total + 1)).alias("deviation"))


def best_limit(marks: DataFrame, certainty: float = CERTAINTY) -> float | None:
    """The limit that does best on pages left out when hosts are judged; None if none does any good.

    ``marks`` has (id, host, good). A limit's gain is its share of the bad pages
    caught, less its share of the good pages lost.
    """
    left_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    bounds = host_reputation(marks.where(~left_out)).select("host", (F.col("mean") + certainty * F.col("deviation")).alias("bound"))
    share = marks.agg(F.avg("good")).first()[0]
    if share is None:
        return None
    judged = marks.where(left_out).join(bounds, "host", "left")
    caught = [F.avg(F.when(F.col("good") == good, F.coalesce((F.col("bound") < part * share).cast("int"), F.lit(0)))) for part in LIMITS for good in (0, 1)]
    rates = [rate or 0.0 for rate in judged.agg(*caught).first()]
    gain, part = max((bad - good, -part) for bad, good, part in zip(rates[::2], rates[1::2], LIMITS))
    return -part * share if gain >= LEAST_GAIN else None


def judge_urls(pages: DataFrame, labels: DataFrame, id_col: str = "page_id", url_col: str = "url", label_id_col: str = "doc_id",
               label_col: str = "quality", rules=RULES, certainty: float = CERTAINTY) -> DataFrame:
    """Return (id, host, path, rule, verdict) per page.

    ``labels`` marks pages by id as good (1) or bad (0). Without a fitting rule
    a page is blocked if the upper bound of its host's posterior is below the
    limit of :func:`best_limit`; hosts without labels, and null or odd urls, are
    allowed. Repeated rows are judged each; other columns are not read; no
    pages: an empty result.
    """
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    known = labels.select(F.col(label_id_col).alias("id"), F.col(label_col).alias("good")).where("good in (0, 1)")
    marks = materialise(pages.sparkSession, parsed.where("host <> ''").join(known, "id").select("id", "host", "good"), "page-marks")
    limit = best_limit(marks, certainty)
    surely_bad = (host_reputation(marks).where(F.col("mean") + certainty * F.col("deviation") < F.lit(limit))
                  .select("host", F.lit("block").alias("reputation")))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    return parsed.join(surely_bad, "host", "left").select(
        "id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "reputation", F.lit("allow")).alias("verdict"))


def page_verdicts(spark, folder: str) -> DataFrame:
    """Judge every page url of ``folder``."""
    pages, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("pages", "labels"))
    return judge_urls(pages, labels).withColumnRenamed("id", "page_id")
