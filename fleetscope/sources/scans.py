"""Typed scans of the landed inventory datasets.

Each scan reads one table and applies an optional caller filter (a ``Column``
or a SQL predicate string).  Only the vulnerability scan has a default
filter - open and reopened findings - and a caller's filter replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.buckets import OTHER, SEVERITY_BUCKETS, severity_bucket
from fleetscope.functions.keys import is_open
from fleetscope.sources.tables import read_table



def _apply(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def scan_hosts(spark: SparkSession, base_dir: str, where: Column | str | None = None) -> DataFrame:
    """All landed assets, agentless and re-enrolled rows included."""
    return _apply(read_table(spark, base_dir, "hosts"), where)


def scan_applications(spark: SparkSession, base_dir: str, where: Column | str | None = None) -> DataFrame:
    """Installed-software rows as landed; ``aid`` is often missing until decorated."""
    return _apply(read_table(spark, base_dir, "applications"), where)


def scan_vulnerabilities(spark: SparkSession, base_dir: str,
                         where: Column | str | None = None) -> DataFrame:
    """Findings; without a filter only open or reopened ones, with one the filter alone decides."""
    df = read_table(spark, base_dir, "vulnerabilities")
    return df.where(is_open("status")) if where is None else _apply(df, where)


def scan_assessments(spark: SparkSession, base_dir: str, where: Column | str | None = None) -> DataFrame:
    """All configuration-assessment findings; rows without a creation time are kept."""
    return _apply(read_table(spark, base_dir, "assessments"), where)


def scan_host_groups(spark: SparkSession, base_dir: str, name: str | None = None,
                     group_type: str | None = None) -> DataFrame:
    """The host-group dimension, optionally narrowed by exact name and type."""
    df = read_table(spark, base_dir, "host_groups")
    if name is not None:
        df = df.where(F.col("name") == name)
    if group_type is not None:
        df = df.where(F.col("group_type") == group_type)
    return df


def severity_slices(vulnerabilities: DataFrame) -> dict[str, DataFrame]:
    """Split findings into one slice per severity bucket, as extracts are landed."""
    bucket = severity_bucket()
    return {b: vulnerabilities.where(bucket == b).withColumn("bucket", F.lit(b))
            for b in (*SEVERITY_BUCKETS, OTHER)}


def union_extracts(slices: list[DataFrame]) -> DataFrame:
    """UNION ALL of separately landed slices: no order, no de-duplication."""
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out
