"""Distinct hosts over any span of days, from one small mergeable summary per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import present

#: A sketch has 2^14 registers: a standard error of 0.8 %, and exact for small numbers.
SKETCH_BITS = 14


def daily_hosts(records: DataFrame) -> DataFrame:
    """``day, hosts``: a sketch of the agents with a row that landed on each UTC day.

    Summaries of later deliveries can be appended: several of one day are merged when read.
    """
    return records.where(present("aid") & F.col("landed_at").isNotNull()).groupBy(F.to_date("landed_at").alias("day")).agg(
        F.hll_sketch_agg("aid", SKETCH_BITS).alias("hosts"))


def active_hosts(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each day with a summary, the distinct hosts of the last ``spans`` days that end with it, as ``hosts_<span>``."""
    def count(span: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ago") < span, F.col("hosts")))).cast("double").alias(f"hosts_{span}")

    counted = summaries.withColumn("_ago", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))).withColumn(
        "day", F.date_add("day", F.col("_ago")))
    # A day without a host of its own only gets others' summaries.
    return counted.groupBy("day").agg(F.min("_ago").alias("_least"), *map(count, spans)).where("_least = 0").drop("_least")
