"""Locate and read landed tables inside a data folder.

A table lands as Parquet (``{name}.parquet``, a file or a folder of parts, or a
``{name}`` folder) or as JSON Lines (``{name}.jsonl``, plain or gzip, a file or
a folder of parts).  JSON is always read with the table's declared schema and
in fail-fast mode: inference would turn hex host IDs such as ``0123`` into
numbers, and a malformed line must stop the load rather than vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope import storage
from fleetscope.session import spread
from fleetscope.sources import schemas

JSON_SUFFIXES = (".jsonl", ".jsonl.gz", ".json")


def table_path(base_dir: str, name: str) -> str:
    """The first of ``{name}.parquet``, ``{name}``, ``{name}.jsonl``, ``{name}.jsonl.gz``, ``{name}.json``."""
    for candidate in (f"{name}.parquet", name, *(name + s for s in JSON_SUFFIXES)):
        path = storage.join(base_dir, candidate)
        if storage.exists(path):
            return path
    return storage.join(base_dir, f"{name}.parquet")


def is_json(path: str) -> bool:
    """A JSON Lines table: by its own suffix, or a folder whose data files are JSON.

    The first data file decides.  Folders (partitions such as ``day=...``) are
    listed one at a time until there is one, so the check stays cheap however
    many files the table holds.
    """
    if path.endswith(JSON_SUFFIXES):
        return True
    folders = [] if storage.is_file(path) else [path]
    while folders:
        folder = folders.pop()
        for entry in storage.list_dir(folder):
            if entry.startswith(("_", ".")):
                continue
            if entry.endswith((*JSON_SUFFIXES, ".json.gz")):
                return True
            if entry.endswith(".parquet"):
                return False
            if not storage.is_file(storage.join(folder, entry)):
                folders.append(storage.join(folder, entry))
    return False


# Tables that grow with the fleet; reference tables stay small at any scale.
GROWING_TABLES = ("hosts", "applications", "vulnerabilities", "assessments", "api_pages")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan.

    A growing table whose files give fewer splits than there are cores (a few
    large single-row-group files) is dealt round-robin over the cores, so the
    per-row work (regexes, rendering) runs on all of them.  Filters and column
    pruning still reach the scan below that exchange, and an input with enough
    splits, as any large one has, is read without it.
    """
    path = table_path(base_dir, name)
    if is_json(path):
        df = spark.read.schema(schemas.TABLES[name]).option("mode", "FAILFAST").json(path)
    else:
        df = spark.read.parquet(path)
    return spread(df) if name in GROWING_TABLES else df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream (new files arriving in its folder are picked up)."""
    path = table_path(base_dir, name)
    json_source = is_json(path)
    if storage.is_file(path):
        # A single landed file: a glob keeps the file source's base folder valid.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("mode", "FAILFAST").json(path) if json_source else reader.parquet(path)
