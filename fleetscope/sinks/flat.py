"""Flat exports: one JSON Lines or XML output per dataset, then a manifest.

Records are rendered JVM-side and written by Spark's own file writers, whose
commit protocol publishes each task's file once, so a retried or speculative
task never adds rows.  Row counts come from an ``Observation`` attached to the
write itself (no second pass over the data).  The manifest is written after
all data, so its presence marks a complete export.

An XML document is a folder whose files, concatenated in name order, form the
document: a head file with the declaration and the namespaced root, the
record parts Spark wrote in parallel, and a tail file closing the root.

With ``compression="gzip"`` all data files are gzip files: ``.gz`` is added to their names,
Spark reads them as they are, and those of a document still concatenate to it.
"""

from __future__ import annotations

import json
from typing import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetscope import storage
from fleetscope.functions.timestamps import iso_text
from fleetscope.sinks import render

MANIFEST_JSON = "manifest.json"
MANIFEST_XML = "manifest.xml"
HEAD_FILE = "00000-head.xml"
TAIL_FILE = "zzzzz-tail.xml"


def packed_suffix(compression: str | None) -> str:
    """What ``compression``, ``gzip`` or None, adds to the names of data files."""
    if compression not in (None, "gzip"):
        raise ValueError(f"unknown compression: {compression}")
    return ".gz" if compression else ""


def _observed_write(df: DataFrame, name: str, write) -> int:
    obs = Observation(f"rows_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def write_jsonl_dataset(df: DataFrame, path: str, compression: str | None = None) -> int:
    """One compact JSON object per line (a folder of parts); returns the rows written."""
    def go(frame: DataFrame) -> None:
        (frame.write.mode("errorifexists").option("timestampFormat", render.TIMESTAMP_FORMAT)
         .option("ignoreNullFields", "true").option("compression", compression or "none").json(path))
    return _observed_write(df, "jsonl", go)


def write_xml_dataset(df: DataFrame, path: str, dataset: str,
                      base: str = render.DEFAULT_NAMESPACE_BASE, record_tag: str = "record",
                      compression: str | None = None) -> int:
    """One namespaced XML document (head, parts, tail) of ``record_tag`` elements."""
    def go(frame: DataFrame) -> None:
        frame.select(render.xml_record(frame, record_tag).alias("value")).write.mode("errorifexists") \
            .option("lineSep", "\n").option("compression", compression or "none").text(path)
    n, suffix = _observed_write(df, "xml", go), packed_suffix(compression)
    storage.write_text(storage.join(path, HEAD_FILE + suffix), render.xml_header(dataset, base))
    storage.write_text(storage.join(path, TAIL_FILE + suffix), render.xml_footer(dataset))
    return n


def manifest_body(counts: Mapping[str, int], run_time: str, metadata: Mapping | None = None,
                  errors: list[dict] | None = None) -> dict:
    body = {"generated_at": iso_text(run_time), "counts": dict(counts)}
    for k, v in (metadata or {}).items():
        if callable(v):
            # Evaluated now, after the data: for example counts observed during the writes.
            v = v()
            if v is None or v == {}:
                continue
        body.setdefault(k, v)
    if errors:
        body["errors"] = errors
        body["partial"] = sorted({e["dataset"] for e in errors})
    return body


def _write_each(datasets: Mapping[str, DataFrame], write_one, errors: list[dict] | None) -> dict[str, int]:
    """Write every dataset; one that fails is reported and does not stop the others.

    A failed dataset has no committed output (Spark's commit protocol), so its
    count is 0 and it is listed in ``errors``.  Without an ``errors`` list the
    first failure is raised.
    """
    counts = {}
    for name, df in datasets.items():
        try:
            counts[name] = write_one(name, df)
        except Exception as exc:
            if errors is None:
                raise
            counts[name] = 0
            errors.append({"dataset": name, "error": f"{type(exc).__name__}: {exc}"})
    return counts


ARCHIVES = "_archives"


def write_jsonl(datasets: Mapping[str, DataFrame], out_dir: str, run_time: str,
                metadata: Mapping | None = None, errors: list[dict] | None = None,
                archive: bool = False, compression: str | None = None) -> dict[str, int]:
    """``{dataset}.jsonl`` per dataset, then ``manifest.json`` with the counts (and errors, if any).

    With ``archive``, every data file just written is replaced by a one-member
    zip archive before the manifest is written (the manifest stays plain); the
    ``(path, archive)`` pairs are kept in ``{out_dir}/_archives``.
    """
    # Files that will be archived are never on disk as plain text.
    packing = "gzip" if archive else compression
    packed_suffix(packing)
    counts = _write_each(datasets, lambda name, df: write_jsonl_dataset(df, storage.join(out_dir, f"{name}.jsonl"), packing),
                         errors)
    if archive:
        _archive_written(datasets, out_dir, "jsonl")
    storage.write_text(storage.join(out_dir, MANIFEST_JSON),
                       json.dumps(manifest_body(counts, run_time, metadata, errors), ensure_ascii=False) + "\n")
    return counts


def _archive_written(datasets: Mapping[str, DataFrame], out_dir: str, ext: str) -> None:
    """Replace the data files this call wrote under ``{dataset}.{ext}`` by one-member archives."""
    from fleetscope.sinks.archive import zip_each
    written = [f for name in datasets if storage.exists(storage.join(out_dir, f"{name}.{ext}"))
               for f in storage.list_files(storage.join(out_dir, f"{name}.{ext}"))
               if not storage_name(f).startswith(("_", "."))]
    spark = next(iter(datasets.values())).sparkSession
    zip_each(spark, written, storage.join(out_dir, ARCHIVES), packed=True)


def write_xml(datasets: Mapping[str, DataFrame], out_dir: str, run_time: str,
              base: str = render.DEFAULT_NAMESPACE_BASE, metadata: Mapping | None = None,
              errors: list[dict] | None = None, archive: bool = False,
              compression: str | None = None) -> dict[str, int]:
    """``{dataset}.xml`` documents, then ``manifest.xml`` (errors are left out of the XML manifest).

    With ``archive``, each file of the documents is replaced by a one-member zip archive.
    """
    packing = "gzip" if archive else compression
    packed_suffix(packing)
    counts = _write_each(datasets, lambda name, df: write_xml_dataset(df, storage.join(out_dir, f"{name}.xml"),
                                                                       name, base, compression=packing), errors)
    if archive:
        _archive_written(datasets, out_dir, "xml")
    storage.write_text(storage.join(out_dir, MANIFEST_XML),
                       render.xml_manifest(manifest_body(counts, run_time, metadata), base))
    return counts


def document_files(path: str) -> list[str]:
    """The files of a multi-part document, in the order that concatenates to it."""
    return [f for f in storage.list_files(path) if not storage_name(f).startswith(("_", "."))]


def storage_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_xml_records(spark, path: str, schema, record_tag: str = "record") -> DataFrame:
    """Records of an XML document folder, parsed back into ``schema`` (the written records' schema).

    Every record is one line of a part file; the head and tail lines hold no
    records.  Lines are parsed in parallel with ``from_xml``.
    """
    lines = spark.read.text(path).where(F.col("value").startswith(f"<{record_tag}"))
    parsed = lines.select(F.from_xml("value", render.xml_schema(schema),
                                     {"rowTag": record_tag, "ignoreSurroundingSpaces": "false",
                                      **render.XML_OPTIONS}).alias("r"))
    return parsed.select(*[render.from_xml_shape(F.col("r")[render.xml_tag(f.name)], f.dataType).alias(f.name)
                           for f in schema.fields])


def counts_frame(spark, counts: Mapping[str, int], label: str = "dataset") -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{label} STRING, records BIGINT")
