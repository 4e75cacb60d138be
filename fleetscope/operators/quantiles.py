"""Exact quantiles of large groups, without a group's values in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ranked_values(rows: DataFrame, keys: list[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """Per group the values at ``ranks`` (from 1, columns over ``n``, the group's size), with ``n``.

    Values are first counted by their whole part. That tells in which whole part
    each rank lies, so only values of these parts are put in order.
    """
    rows = rows.withColumn("_part", F.floor(value))
    parts = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    before = F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")
    parts = parts.withColumn("_before", before).withColumn("n", F.sum("_rows").over(group))
    wanted = F.array(*[F.struct(F.lit(name).alias("_name"), rank.cast("long").alias("_rank")) for name, rank in ranks.items()])
    places = parts.withColumn("_w", F.explode(wanted)).select("*", "_w.*").where(
        (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_rows")))
    parts_of = [*keys, "_part"]
    same = reduce(and_, [F.col(f"p.{k}").eqNullSafe(F.col(f"v.{k}")) for k in parts_of])  # a key may be null
    values = rows.groupBy(*keys, "_part", value).agg(F.count(F.lit(1)).alias("_times"))
    part = Window.partitionBy(*keys, "_part").orderBy(value)
    values = values.alias("v").join(places.select(*parts_of).alias("p"), same, "left_semi").withColumn("_last", F.sum("_times").over(part))
    at = F.col("_rank") - F.col("_before")
    found = places.alias("p").join(values.alias("v"), same).where((at <= F.col("_last")) & (at > F.col("_last") - F.col("_times")))
    return found.groupBy(*[F.col(f"p.{k}").alias(k) for k in keys]).agg(
        F.first("n").alias("n"), *[F.max(F.when(F.col("_name") == name, F.col(f"v.{value}"))).alias(name) for name in ranks])
