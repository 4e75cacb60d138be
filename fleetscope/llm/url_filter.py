"""URL filtering by rules and by the reputation of hosts.

Where a rule fits a page, the longest one decides. Elsewhere the host's
reputation does: the share of its labelled pages that were good, shrunk with
beta-binomial priors. A host's prior comes from its registered domain, the
domain's from its public suffix, and the suffix's from all pages; how strongly
each level pulls is estimated from how much its members differ. A page is
blocked if even the upper bound of its host's posterior is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import written

#: Block hosts whose share of good pages is under this, at so many standard deviations above the mean.
LEAST_GOOD, DEVIATIONS = 0.5, 1.645
#: Bounds of the correlation between pages of one group, which sets a prior's weight.
_CORRELATION = (0.001, 0.9)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without it."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _with_domain(hosts: DataFrame, long_suffixes: list[str]) -> DataFrame:
    """Adds the public suffix and the registered domain of ``host``; an address is its own domain."""
    name = F.regexp_replace("host", r"^.*@|:\d*$", "")
    labels = F.when(F.col("_two").isin(long_suffixes), 2).otherwise(1)
    return hosts.withColumn("_name", name).withColumn("_two", F.substring_index("_name", ".", -2)).withColumn(
        "_labels", labels).withColumns({
            "suffix": F.when(F.col("_name").rlike(r"^[\d.]*$|:"), "").when(F.col("_labels") == 2, F.col("_two"))
            .otherwise(F.substring_index("_name", ".", -1)),
            "domain": F.when(F.col("_name").rlike(r"^[\d.]*$|:"), F.col("_name"))
            .when(F.col("_labels") == 2, F.substring_index("_name", ".", -3)).otherwise(F.col("_two"))}).drop(
        "_name", "_two", "_labels")


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` to ``_rules``: those for it or a domain above it, as ``length, path, rule, verdict``."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("_above"), F.struct(
        (F.length("host") + F.length("path")).alias("length"), "path", F.concat("host", "path").alias("rule"),
        "verdict").alias("_rule"))
    return hosts.select("host", F.explode(above).alias("_above")).join(rules, "_above").groupBy("host").agg(
        F.collect_list("_rule").alias("_rules"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """``good, pages`` and a prior's mean ``prior`` to the posterior's ``mean`` and ``weight``.

    The correlation of outcomes inside a group follows from their variance by the
    method of moments, over all groups at once.
    """
    good, pages, prior = F.col("good"), F.col("pages"), F.col("prior")
    variance = prior * (1 - prior)
    excess, scale = groups.agg(F.sum(F.pow(good - pages * prior, 2) - pages * variance),
                               F.sum(pages * (pages - 1) * variance)).first()
    correlation = min(max(excess / scale if scale else _CORRELATION[1], _CORRELATION[0]), _CORRELATION[1])
    strength = F.lit(1 / correlation - 1)
    return groups.withColumns({"mean": (good + strength * prior) / (pages + strength), "weight": pages + strength})


def reputations(outcomes: DataFrame, long_suffixes: list[str]) -> DataFrame:
    """``host, good, pages`` (labelled pages, 0 for none) to ``host, mean, upper``."""
    hosts = written(_with_domain(outcomes, long_suffixes), "hosts")
    total = hosts.agg(F.sum("good"), F.sum("pages")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    sums = [F.sum("good").alias("good"), F.sum("pages").alias("pages")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*sums).join(
        suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"))
    posterior = _shrunk(hosts.join(domains.select("suffix", "domain", F.col("mean").alias("prior")), ["suffix", "domain"]))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return posterior.select("host", "mean", F.least(F.col("mean") + DEVIATIONS * deviation, F.lit(1.0)).alias("upper"))


def judge(pages: DataFrame, rules: DataFrame, outcomes: DataFrame | None = None,
          long_suffixes: list[str] = (), least_good: float = LEAST_GOOD) -> DataFrame:
    """``page_id, url`` to ``page_id, host, path, rule, verdict, reputation, upper``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all
    below it, if the page's path starts with the rule's. ``outcomes`` has ``host,
    good, pages``; without it, the pages that rules decide are the labelled ones.
    ``long_suffixes`` lists public suffixes of two labels, such as ``co.uk``. A
    null url has an empty host, judged by what all pages show.
    """
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = F.array_max(F.filter("_rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = written(
        found.join(written(fitting_rules(found.select("host").distinct(), rules), "host-rules"), "host", "left")
        .withColumn("_rule", fitting).select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                                             F.col("_rule.verdict").alias("_ruled")), "ruled")
    if outcomes is None:
        outcomes = ruled.groupBy("host").agg(F.count(F.when(F.col("_ruled") == "allow", 1)).alias("good"),
                                             F.count("_ruled").alias("pages"))
    else:
        outcomes = ruled.select("host").distinct().join(outcomes, "host", "left").fillna(0, ["good", "pages"])
    # As a table its size is known: if small it is broadcast, and else a host with very many pages is split.
    judged = written(reputations(outcomes, list(long_suffixes)), "reputations")
    return ruled.join(judged, "host").select(
        "page_id", "host", "path", "rule",
        F.coalesce("_ruled", F.when(F.col("upper") < least_good, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("reputation"), "upper")
