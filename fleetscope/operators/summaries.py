"""Counts, buckets and manifests over the inventory datasets.

Every summary is a ``groupBy`` with partial aggregation, so each map task
ships at most one row per group; fixed grids are completed by joining the
counts onto a literal grid of a known, tiny size.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.buckets import (OTHER_SEV, OTHER_STATUS, RULE_SEVERITY_BUCKETS, STATUS_BUCKETS,
                                          mac_bucket, severity_bucket, status_bucket)
from fleetscope.functions.keys import host_key
from fleetscope.functions.timestamps import epoch_seconds, iso_text


DATASET_ORDER = ("applications", "vulnerabilities", "assessments")


def _counted(df: DataFrame, *keys: Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))


def application_mac_buckets(applications: DataFrame) -> DataFrame:
    return _counted(applications, mac_bucket().alias("bucket"))


def vulnerability_severity_buckets(vulnerabilities: DataFrame) -> DataFrame:
    """Findings per CVE severity bucket (callers pass the open findings)."""
    return _counted(vulnerabilities, severity_bucket().alias("bucket"))


def assessment_severity_buckets(assessments: DataFrame) -> DataFrame:
    return _counted(assessments,
                    severity_bucket("finding.rule.severity", RULE_SEVERITY_BUCKETS).alias("bucket"))


def assessment_status_severity_matrix(assessments: DataFrame) -> DataFrame:
    """All 30 (status, severity) cells with their counts, zero cells included."""
    spark = assessments.sparkSession
    grid = spark.createDataFrame(
        [(s, v) for s in (*STATUS_BUCKETS, OTHER_STATUS) for v in (*RULE_SEVERITY_BUCKETS, OTHER_SEV)],
        "status STRING, severity STRING")
    counts = _counted(assessments, status_bucket().alias("status"),
                      severity_bucket("finding.rule.severity", RULE_SEVERITY_BUCKETS, OTHER_SEV)
                      .alias("severity"))
    # The grid has 30 rows; the counts at most 30 rows as well.
    return (grid.join(F.broadcast(counts), ["status", "severity"], "left")
            .select("status", "severity", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def dataset_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """One row per opened dataset with its row count (0 when empty).

    The datasets are tagged and unioned so one job counts them all.
    """
    spark = _spark_of(datasets)
    names = list(datasets)
    if not names:
        return spark.createDataFrame([], "dataset STRING, records BIGINT")
    tagged = None
    for name in names:
        part = datasets[name].select(F.lit(name).alias("dataset"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = _counted(tagged, F.col("dataset"))
    frame = spark.createDataFrame([(n,) for n in names], "dataset STRING")
    return (frame.join(F.broadcast(counts), "dataset", "left")
            .select("dataset", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def _spark_of(datasets: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(datasets.values())).sparkSession if datasets else SparkSession.getActiveSession()


# --- Per-host layout and manifests ---------------------------------------------------

def keyed_rows(datasets: Mapping[str, DataFrame], key_length: int = 32,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """``(host_key, dataset, cid, _seq, ...)`` of every row of every dataset."""
    out = None
    for name, df in datasets.items():
        part = df.select(host_key("aid", key_length).alias("host_key"), F.lit(name).alias("dataset"),
                         F.col("cid"), F.col("_seq"), *extra)
        out = part if out is None else out.unionByName(part)
    return out


def host_dataset_counts(datasets: Mapping[str, DataFrame], key_length: int = 32) -> DataFrame:
    """``(host_key, dataset, records)`` for every key and dataset with rows."""
    return _counted(keyed_rows(datasets, key_length), F.col("host_key"), F.col("dataset"))


def dataset_rank(dataset: Column) -> Column:
    """Position of a dataset in the export order (applications first)."""
    expr = F.lit(len(DATASET_ORDER))
    for i, name in reversed(list(enumerate(DATASET_ORDER))):
        expr = F.when(dataset == name, F.lit(i)).otherwise(expr)
    return expr


def host_file_layout(datasets: Mapping[str, DataFrame], run_time: str, extension: str = "jsonl",
                     key_length: int = 32) -> DataFrame:
    """``(host_key, dataset, cid12, file_name)`` of a per-host export.

    ``cid12`` is 12 characters of the cid of the key's first record, by dataset in
    export order and then ``_seq``, or 'unknown'.
    """
    place = F.struct(dataset_rank(F.col("dataset")).alias("rank"), F.col("_seq"))
    files = keyed_rows(datasets, key_length).groupBy("host_key", "dataset").agg(
        F.min(place).alias("_first"), F.min_by("cid", place).alias("_cid"))
    hosts = files.groupBy("host_key").agg(F.collect_list("dataset").alias("_datasets"), F.min_by("_cid", "_first").alias("_cid"))
    cid12 = F.coalesce(F.substring(F.nullif("_cid", F.lit("")), 1, 12), F.lit("unknown"))
    layout = hosts.select("host_key", F.explode("_datasets").alias("dataset"), cid12.alias("cid12"))
    name = F.concat_ws("--", "dataset", "cid12", "host_key", F.lit(str(epoch_seconds(run_time))))
    return layout.withColumn("file_name", F.concat(name, F.lit("." + extension)))


def host_manifests(counts: DataFrame, run_time: str) -> DataFrame:
    """Per host key, a map of dataset -> rows (datasets with rows only) and the run time."""
    per_host = counts.groupBy("host_key").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("dataset", "records")))).alias("counts"))
    return per_host.withColumn("generated_at", F.lit(iso_text(run_time)))


def fleet_manifest(counts: DataFrame, hits: DataFrame) -> DataFrame:
    """One row: host keys, their sorted list, notice totals by severity and hosts affected.

    ``counts`` is ``(host_key, dataset, records)``, ``hits`` is
    ``(host_key, severity, hits)``.  Distinct keys, per-severity sums and the
    affected keys are tagged, unioned and reduced by one filtered aggregate.
    The sorted key list is the manifest's own field and grows with the number
    of hosts, not with rows.
    """
    empty = F.lit(None).cast("string")
    keys = counts.select(F.lit(0).alias("_t"), "host_key", empty.alias("severity"),
                         F.lit(None).cast("bigint").alias("n")).distinct()
    sev = hits.groupBy("severity").agg(F.sum("hits").cast("bigint").alias("n")).select(
        F.lit(1).alias("_t"), empty.alias("host_key"), "severity", "n")
    affected = hits.where("hits > 0").select(
        F.lit(2).alias("_t"), "host_key", empty.alias("severity"),
        F.lit(None).cast("bigint").alias("n")).distinct()
    tagged = keys.unionByName(sev).unionByName(affected)
    one = tagged.agg(
        F.count(F.when(F.col("_t") == 0, F.lit(1))).alias("total_aids"),
        F.sort_array(F.collect_list(F.when(F.col("_t") == 0, F.col("host_key")))).alias("aid_directories"),
        F.map_from_entries(F.sort_array(F.collect_list(
            F.when(F.col("_t") == 1, F.struct("severity", "n"))))).alias("iavm_summary"),
        F.count(F.when(F.col("_t") == 2, F.lit(1))).alias("iavm_aids_affected"))
    any_hit = F.size("iavm_summary") > 0
    return one.select(
        F.col("total_aids").cast("bigint"), "aid_directories",
        F.when(any_hit, F.col("iavm_summary")).alias("iavm_summary"),
        F.when(any_hit, F.col("iavm_aids_affected").cast("bigint")).alias("iavm_aids_affected"))


# --- Freshness -----------------------------------------------------------------------

DEFAULT_MAX_AGE = 10_800.0


def snapshot_freshness(runs: DataFrame, as_of: str, max_age: float = DEFAULT_MAX_AGE,
                       time_col: str = "loaded_at", id_col: str = "run_id") -> DataFrame:
    """``(run_id, age_seconds, stale)``: age to 0.1 s against ``as_of``; unknown age is 0.

    Staleness compares the unrounded age, so exactly ``max_age`` is fresh.
    """
    as_of_us = F.unix_micros(F.to_timestamp(F.lit(as_of)))
    age = (as_of_us - F.unix_micros(F.col(time_col))) / F.lit(1_000_000.0)
    age = F.coalesce(age, F.lit(0.0))
    return runs.select(F.col(id_col).alias("run_id"),
                       F.round(age, 1).alias("age_seconds"),
                       (age > F.lit(float(max_age))).alias("stale"))
