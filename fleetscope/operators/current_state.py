"""A current-state table of findings, kept up to date by idempotent merges.

The table is a folder of immutable versions (``v00000001-<id>/`` ...) plus a
``_current`` pointer naming the live one.  A merge reads the live version,
unions the new deliveries, keeps the row with the largest ``_seq`` per ``id``
(``max_by`` with partial aggregation, so the shuffle carries one row per id and
map task), writes the next version and only then moves the pointer.  A failed
merge leaves the previous version live; re-running a merge with the same
input produces the same rows, and merging batches in ``_seq`` order in any
split yields the same table as one merge of everything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import storage
from fleetscope.functions.text import present

POINTER = "_current"


def latest_rows(df: DataFrame, key: str = "id", order_col: str = "_seq") -> DataFrame:
    """One row per non-missing ``key``: the one with the largest ``order_col``."""
    keyed = df.where(present(key))
    last = keyed.groupBy(key).agg(F.max_by(F.struct(*[c for c in df.columns]), order_col).alias("_r"))
    return last.select("_r.*")


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    pointer = storage.join(table_dir, POINTER)
    if not storage.exists(pointer):
        return None
    return storage.read_text(pointer).strip() or None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = current_version(spark, table_dir)
    if version is None:
        return None
    return spark.read.parquet(storage.join(table_dir, version))


def merge_latest(spark: SparkSession, table_dir: str, updates: DataFrame, key: str = "id",
                 order_col: str = "_seq", columns: list[str] | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``table_dir``; returns the new live version."""
    cols = columns or updates.columns
    incoming = updates.select(*cols)
    existing = read_current(spark, table_dir)
    merged_input = incoming if existing is None else existing.select(*cols).unionByName(incoming)
    merged = latest_rows(merged_input, key, order_col)
    version = current_version(spark, table_dir)
    number = int(version[1:9]) + 1 if version else 1
    # A fresh folder per attempt: a failed merge leaves its folder unreferenced and nothing is overwritten.
    target = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(storage.join(table_dir, target))
    storage.write_text(storage.join(table_dir, POINTER), target + "\n")
    return spark.read.parquet(storage.join(table_dir, target))
