"""Running per-host record counts and notice hits over fact streams.

Each finding or assessment row becomes a short list of ``(kind, n)`` pairs:
its dataset with 1, plus one pair per notice severity with the number of
notices its CVE(s) carry.  The pairs come from a stream-static join against a
per-CVE table of severity counts (a bounded reference table, broadcast after
a size check).  A streaming ``groupBy(host_key, kind).sum(n)`` keeps the
running totals in the state store, whose state is one row per host key and
kind; in update mode each micro-batch emits the keys it changed.  The updates
carry their batch ID, and the current state is the latest update per key: a
batch that is run again after a stop adds the same totals once more, which
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import storage
from fleetscope.functions.keys import host_key, is_open
from fleetscope.operators.joins import checked_broadcast
from fleetscope.operators.notices import notice_severity_counts, vulnerability_lookup_key

NOTICE_KIND = "notice:"
KIND_ARRAY = "array<struct<kind:string,n:bigint>>"


def severity_kinds(feed: DataFrame) -> DataFrame:
    """``(_cve, kinds)``: per CVE, one ``(notice:<severity>, n)`` pair per severity."""
    counts = notice_severity_counts(feed)
    kinds = counts.select(
        "cve_id", F.struct(F.concat(F.lit(NOTICE_KIND), F.coalesce("severity", F.lit("UNKNOWN"))).alias("kind"),
                           F.col("n").cast("bigint").alias("n")).alias("k"))
    return kinds.groupBy(F.col("cve_id").alias("_cve")).agg(F.collect_list("k").alias("_kinds"))


def _one(kind: str) -> Column:
    return F.array(F.struct(F.lit(kind).alias("kind"), F.lit(1).cast("bigint").alias("n")))


def counter_pairs(vulnerabilities: DataFrame, assessments: DataFrame, feed: DataFrame,
                  key_length: int = 32) -> DataFrame:
    """``(host_key, kind, n)`` pairs of the open findings and all assessments (batch or stream)."""
    kinds = checked_broadcast(severity_kinds(feed))
    empty = F.array().cast(KIND_ARRAY)
    v = vulnerabilities.where(is_open("status")).select(
        host_key("aid", key_length).alias("host_key"), vulnerability_lookup_key().alias("_cve"))
    v = v.join(kinds, "_cve", "left").select(
        "host_key", F.concat(_one("vulnerabilities"), F.coalesce("_kinds", empty)).alias("_pairs"))
    a = assessments.select(host_key("aid", key_length).alias("host_key"),
                           F.posexplode_outer("finding.rule.cve_ids").alias("_pos", "_cve"))
    a = a.join(kinds, "_cve", "left").select(
        "host_key", F.concat(
            F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, _one("assessments")).otherwise(empty),
            F.coalesce("_kinds", empty)).alias("_pairs"))
    pairs = v.unionByName(a).select("host_key", F.explode("_pairs").alias("p"))
    return pairs.select("host_key", "p.kind", "p.n")


def host_counters(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("host_key", "kind").agg(F.sum("n").cast("bigint").alias("records"))


def start_host_counters(vulnerabilities: DataFrame, assessments: DataFrame, feed: DataFrame,
                        out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running counters; each micro-batch publishes its changed totals."""
    totals = host_counters(counter_pairs(vulnerabilities, assessments, feed))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)

    writer = (totals.writeStream.outputMode("update").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the latest published update of every ``(host_key, kind)``."""
    if not storage.exists(out_dir):
        return spark.createDataFrame([], "host_key STRING, kind STRING, records BIGINT")
    updates = spark.read.schema("host_key STRING, kind STRING, records BIGINT, _batch BIGINT").parquet(out_dir)
    latest = updates.groupBy("host_key", "kind").agg(F.max_by("records", "_batch").alias("records"))
    return latest.where(F.col("records") > 0)
