"""URL filter: explicit rules first, and an empirical-Bayes reputation of the
host for every page that no rule decides.

Labelled outcomes (page kept or not) are counted per host.  A host with few
labels says little, so its rate is shrunk towards that of its registered
domain, the domain's towards its public suffix, and the suffix's towards the
overall rate.  How strongly each level shrinks is estimated from the labels
themselves: the more the rates of siblings differ beyond chance, the weaker the
prior.  A host is blocked only if even the upper bound of its posterior rate of
good pages is low, so unknown hosts pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Public suffixes of more than one label under which anybody can register.
LONG_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
    "com.cn", "com.mx", "com.tr", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased; empty for a null or relative URL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits: the host or a domain
    above it is the rule's, and the path starts with the rule's.  Null if none."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _levels(host: Column, long_suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; port and login don't count."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    labels = F.split(name, r"\.")

    def last(n: int) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    long = last(2).isin(*long_suffixes)
    return F.when(long, last(3)).otherwise(last(2)), F.when(long, last(2)).otherwise(last(1))


def _prior_strength(rows: DataFrame) -> Column:
    """Number of labels that the parent's rate (``prior``) is worth at this level.

    By the method of moments for beta-binomial counts: the squared distances of
    ``good`` from what the parent's rate predicts, beyond binomial chance, give
    the correlation rho within siblings; the strength is 1 / rho - 1.
    """
    n, good, prior = F.col("n"), F.col("good"), F.col("prior")
    chance = n * prior * (1 - prior)
    beyond = F.sum(F.pow(good - n * prior, F.lit(2)) - chance)
    rho = beyond / F.nullif(F.sum(chance * (n - 1)), F.lit(0.0))
    bounded = F.least(F.greatest(F.coalesce(rho, F.lit(0.5)), F.lit(0.01)), F.lit(0.99))
    return rows.agg((1 / bounded - 1).alias("strength")).scalar()


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Posterior of the rate of good pages per host: ``host, n, good, mean, sd``.

    ``outcomes`` has a row per page with ``host`` and ``good`` (true, false, or
    null if unlabelled).  Every host gets a row, labelled or not.
    """
    domain, suffix = _levels(F.col("host"), long_suffixes)
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("good").alias("n"), F.count(F.when(F.col("good"), 1)).alias("good"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good")
    )
    hosts = stored(hosts, "host-outcomes")
    sums = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains, suffixes = hosts.groupBy("domain", "suffix").agg(*sums), hosts.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("rate")).scalar()

    def shrunk(rows: DataFrame, name: str) -> DataFrame:
        strength = _prior_strength(rows)
        return rows.select(name, ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias("prior"))

    suffixes = shrunk(suffixes.withColumn("prior", overall), "suffix")
    domains = shrunk(domains.join(stored(suffixes, "suffix-rates"), "suffix"), "domain")
    rows = hosts.join(stored(domains, "domain-rates"), "domain")
    total = F.col("n") + _prior_strength(rows)
    mean = (F.col("good") + (total - F.col("n")) * F.col("prior")) / total
    return rows.select("host", "n", "good", mean.alias("mean"), F.sqrt(mean * (1 - mean) / (total + 1)).alias("sd"))


def judge_urls(
    pages: DataFrame,
    allow: Sequence[str],
    block: Sequence[str],
    least_rate: float = 0.5,
    deviations: float = 1.645,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Allow or block every page: ``page_id, host, path, rule, verdict, good_rate,
    upper_bound``.

    The longest fitting rule decides.  The pages that rules decide are the
    labelled outcomes from which the hosts of all others are judged: blocked if
    the posterior mean plus ``deviations`` standard deviations is below
    ``least_rate``.  Null and relative URLs have an empty host, which is judged
    like any other.  Repeated pages count one by one; other columns are ignored.
    """
    url = F.col("url")
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    good = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allow))
    hosts = host_reputation(ruled.select("host", good.alias("good")), long_suffixes).select(
        F.col("host").alias("r_host"),
        F.col("mean").alias("good_rate"),
        F.least(F.col("mean") + deviations * F.col("sd"), F.lit(1.0)).alias("upper_bound"),
    )
    passes = F.coalesce(good, F.col("upper_bound") >= least_rate)
    return ruled.join(hosts, F.col("host") == F.col("r_host"), "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(passes, "allow").otherwise("block").alias("verdict"),
        "good_rate",
        "upper_bound",
    )
