"""Advisory notices: the CVE -> notices index and the joins that attach it.

The index is built from the flat cross-reference (one row per notice and CVE)
by one aggregation; each CVE's notices are kept in feed order with repeats.
Findings look it up with an equi-join on their CVE, broadcast after a size
check.  Assessments list several CVEs per rule, so their notices are computed
once per distinct CVE list (far fewer than rows) and joined back on the list.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.keys import host_key, is_open
from fleetscope.operators.joins import broadcast_like, checked_broadcast, fits_broadcast, lookup_join
from fleetscope.sources.notices import read_notice_xref

NOTICE_FIELDS = ("iavm_number", "iavm_severity", "iavm_title")
EMPTY_NOTICES = "array<struct<iavm_number:string,iavm_severity:string,iavm_title:string>>"


def _notice_struct(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}number").alias("iavm_number"),
                    F.col(f"{prefix}severity").alias("iavm_severity"),
                    F.col(f"{prefix}title").alias("iavm_title"))


def notice_index(feed: DataFrame) -> DataFrame:
    """``(cve_id, notices)``: every CVE of the feed with its notices in feed order."""
    xref = read_notice_xref(feed)
    grouped = xref.groupBy("cve_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "pos", _notice_struct().alias("n")))).alias("_o"))
    return grouped.select("cve_id", F.transform("_o", lambda x: x["n"]).alias("notices"))


def notice_severity_counts(feed: DataFrame) -> DataFrame:
    """``(cve_id, severity, n)``: how many notices of each severity a CVE has."""
    xref = read_notice_xref(feed)
    return xref.groupBy("cve_id", "severity").agg(F.count(F.lit(1)).alias("n"))


def vulnerability_lookup_key() -> Column:
    """``vulnerability_id``, or ``cve.id`` only when the ID is missing (not when it misses)."""
    vid = F.nullif(F.col("vulnerability_id"), F.lit(""))
    return F.coalesce(vid, F.nullif(F.col("cve.id"), F.lit("")))


def decorate_vulnerability_notices(vulnerabilities: DataFrame, index: DataFrame,
                                   key_col: str = "lookup_key") -> DataFrame:
    """Add ``iavm_notices`` (null on a miss) and the ``lookup_key`` used; rows are kept as they are.

    The key is ``vulnerability_id``, or ``cve.id`` only when the ID is missing.
    The index is unique per CVE, so the row count never changes; a hot CVE
    costs nothing extra because the index is broadcast (after a size check).
    """
    vid = F.col("vulnerability_id")
    key = F.when(vid.isNull() | (vid == ""), F.col("cve.id")).otherwise(vid)
    idx = index.select(F.col("cve_id").alias("_k"), F.col("notices").alias("_n"))
    keyed = vulnerabilities.withColumn(key_col, key)
    joined = lookup_join(keyed, F.nullif(F.col(key_col), F.lit("")), idx, "_k", small=fits_broadcast(index))
    return joined.withColumn("iavm_notices", F.col("_n")).drop("_k", "_n")


def values_of_lists(lists: DataFrame, index: DataFrame, out_col: str) -> DataFrame:
    """``_list`` (distinct arrays of CVEs) and the index values of its entries, in order; lists without hits are left out."""
    entries = lists.select("_list", F.posexplode("_list").alias("_pos", "_entry"))
    idx = broadcast_like(index, index.select(F.col("cve_id").alias("_entry"), F.col("notices").alias("_vals")))
    hits = entries.join(idx, "_entry")
    return hits.groupBy("_list").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_vals"))),
                              lambda x: x["_vals"])).alias(out_col))


def list_lookup(df: DataFrame, list_col: Column, index: DataFrame, out_col: str) -> DataFrame:
    """Concatenate the index values of every entry of an array column, in order.

    Work is done once per distinct array: explode, join the index, regroup in
    list order, then join back to the rows on the array itself.  Rows whose
    list is null, empty or without hits get null.
    """
    with_list = df.withColumn("_list", list_col)
    lists = with_list.select("_list").where(F.size("_list") > 0).distinct()
    per_list = values_of_lists(lists, index, out_col)
    # Rows with no list (most assessments) bypass the join instead of sharing one key.
    key = F.when(F.size("_list") > 0, F.col("_list"))
    per_list = per_list.withColumnRenamed("_list", "_list_key")
    # Measuring the lists would read the fact table again; adaptive execution sees their size.
    joined = lookup_join(with_list.drop(out_col), key, per_list, "_list_key", small=False)
    return joined.drop("_list", "_list_key")


def decorate_assessment_notices(assessments: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``iavm_notices``: the notices of every ``finding.rule.cve_ids`` entry, repeats kept."""
    return list_lookup(assessments, F.col("finding.rule.cve_ids"), index, "iavm_notices")


def named_cves(dataset: str) -> Column:
    """The CVEs, in order, whose notices a record of this dataset gets; null if there are none."""
    if dataset == "vulnerabilities":
        return F.when(vulnerability_lookup_key().isNotNull(), F.array(vulnerability_lookup_key()))
    if dataset == "assessments":
        return F.when(F.size("finding.rule.cve_ids") > 0, F.col("finding.rule.cve_ids"))
    return F.lit(None).cast("array<string>")


def notices_of_named(datasets: Mapping[str, DataFrame], index: DataFrame) -> DataFrame:
    """``(_list, iavm_notices)`` for everything that :func:`named_cves` gives, as far as it has notices."""
    single = index.select(F.array("cve_id").alias("_list"), F.col("notices").alias("iavm_notices"))
    if "assessments" not in datasets:
        return single
    lists = datasets["assessments"].select(named_cves("assessments").alias("_list")).where(F.size("_list") > 1).distinct()
    return single.unionByName(values_of_lists(lists, index, "iavm_notices"))


def lookup_notices(cves: DataFrame, index: DataFrame, cve_col: str = "cve_id") -> DataFrame:
    """Notices for a table of CVEs; a CVE without notices gets an empty list."""
    idx = checked_broadcast(index)
    joined = cves.select(F.col(cve_col).alias("cve_id")).join(idx, "cve_id", "left")
    return joined.select("cve_id", F.coalesce("notices", F.array().cast(EMPTY_NOTICES)).alias("notices"))


def host_notice_summary(vulnerabilities: DataFrame, assessments: DataFrame, feed: DataFrame,
                        key_length: int = 32, open_only: bool = True) -> DataFrame:
    """Notice occurrences per host key and notice severity.

    Rather than materialising each row's notice list, every row is joined to
    per-CVE severity counts (a small broadcast table), so only partial sums per
    ``(host_key, severity)`` are shuffled.
    """
    counts = checked_broadcast(notice_severity_counts(feed).select(
        F.col("cve_id").alias("_cve"), F.col("severity").alias("_sev"), "n"))
    vulns = vulnerabilities.where(is_open("status")) if open_only else vulnerabilities
    v = vulns.select(host_key("aid", key_length).alias("host_key"),
                     vulnerability_lookup_key().alias("_cve"))
    a = assessments.select(host_key("aid", key_length).alias("host_key"),
                           F.explode("finding.rule.cve_ids").alias("_cve"))
    hits = v.unionByName(a).join(counts, "_cve")
    return (hits.groupBy("host_key", F.coalesce("_sev", F.lit("UNKNOWN")).alias("severity"))
            .agg(F.sum("n").cast("bigint").alias("hits")))
