"""A query-friendly per-host layout: Parquet partitioned by a hash bucket of the host key.

The folder-per-host export suits consumers that want files per host; a fleet
of hundreds of thousands of hosts makes it millions of small files.  For
querying, rows go instead to ``host_bucket=<n>`` partitions (a fixed number),
sorted by host key inside each file.  A lookup of one host computes its
bucket from a literal, which Catalyst folds into a static partition filter,
so only that bucket's files are read.  The write uses a rebalance hint:
AQE splits an oversized bucket (such as the one holding ``_no_aid``) across
several tasks and files instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.keys import host_key

DEFAULT_BUCKETS = 256


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_host_buckets(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS, key_length: int = 32) -> None:
    """Write ``df`` with ``host_key`` and ``host_bucket`` columns, partitioned by bucket."""
    keyed = df.withColumn("host_key", host_key("aid", key_length))
    keyed = keyed.withColumn("host_bucket", bucket_of(F.col("host_key"), buckets))
    (keyed.hint("rebalance", "host_bucket").sortWithinPartitions("host_key", "_seq")
     .write.mode("errorifexists").partitionBy("host_bucket").parquet(path))


def read_host_rows(spark: SparkSession, path: str, aid: str, buckets: int = DEFAULT_BUCKETS,
                   key_length: int = 32) -> DataFrame:
    """Rows of one host from a bucketed layout; only its bucket's files are read."""
    key = F.coalesce(F.substring(F.nullif(F.lit(aid), F.lit("")), 1, key_length), F.lit("_no_aid"))
    df = spark.read.parquet(path)
    return df.where((F.col("host_bucket") == bucket_of(key, buckets)) & (F.col("aid") == aid))
