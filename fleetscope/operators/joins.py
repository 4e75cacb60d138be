"""Lookup joins against dimension tables with a checked broadcast.

A dimension is broadcast only after its row count has been measured and found
under a bound; beyond the bound the join is left to a shuffle join, where AQE
can still split skewed partitions (a hot CVE or host).  Fact rows whose key is
missing cannot match, so they bypass the join instead of piling into the one
shuffle partition that null keys hash to.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a dimension shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_ROWS_CONF = "spark.fleetscope.broadcast.maxRows"


def broadcast_bound(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(conf) if conf else DEFAULT_BROADCAST_ROWS


# Answers per DataFrame object: one object is one plan over one listing of files,
# so checking it again within a job would only repeat the same count.
_CHECKED: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (reads at most bound + 1 rows)."""
    bound = broadcast_bound(dim) if max_rows is None else max_rows
    known = _CHECKED.setdefault(dim, {})
    if bound not in known:
        known[bound] = dim.limit(bound + 1).count() <= bound
    return known[bound]


def checked_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` unchanged.

    The count reads only the dimension (a small job); the fact side is untouched.
    """
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def broadcast_like(source: DataFrame, derived: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``derived`` (a projection of ``source``, no larger) broadcast when ``source`` fits."""
    return F.broadcast(derived) if fits_broadcast(source, max_rows) else derived


def lookup_join(fact: DataFrame, fact_key: Column, dim: DataFrame, dim_key: str,
                max_rows: int | None = None, small: bool | None = None) -> DataFrame:
    """Left join ``fact`` to ``dim`` on ``fact_key == dim[dim_key]``, keeping every fact row.

    ``dim`` must be unique on ``dim_key``, so the row count never changes.  A
    small dimension is broadcast.  Otherwise rows with a null key skip the
    shuffle and are unioned back with null dimension columns, so a large share
    of keyless rows cannot skew one reducer.
    """
    keyed = fact.withColumn("_lookup_key", fact_key)
    if small is None:
        small = fits_broadcast(dim, max_rows)
    if small:
        joined = keyed.join(F.broadcast(dim), keyed["_lookup_key"] == dim[dim_key], "left")
        return joined.drop("_lookup_key")
    with_key = keyed.where(F.col("_lookup_key").isNotNull())
    without_key = keyed.where(F.col("_lookup_key").isNull())
    joined = with_key.join(dim, with_key["_lookup_key"] == dim[dim_key], "left")
    filler = without_key.select(
        *[F.col(c) for c in keyed.columns],
        *[F.lit(None).cast(t).alias(c) for c, t in dim.dtypes])
    return joined.unionByName(filler).drop("_lookup_key")
