"""One JSON document for the whole inventory, written in parallel.

The document is a folder whose files, concatenated in name order, are the
document: a head (run time, counts and the opening of the first array), each
section's record parts as Spark wrote them, small separator files, and a
tail.  Inside a part, records after the first carry a leading comma; the row
that starts a part is found from ``monotonically_increasing_id`` (its
in-partition index is 0), so no sort and no second pass is needed.  Between
two non-empty parts a one-byte ``,`` file is placed.  Only file names, sizes
and these tiny files pass through the driver.
"""

from __future__ import annotations

import json
import uuid
from typing import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetscope import storage
from fleetscope.functions.timestamps import iso_text
from fleetscope.sinks import render
from fleetscope.sinks.flat import packed_suffix

ARRAY_SECTIONS = ("applications", "vulnerabilities", "assessments")
_LOCAL_MASK = (1 << 33) - 1


def _json_key(c: Column) -> Column:
    """A string column as a JSON string literal (quoted and escaped)."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def _section_text(df: DataFrame, section: str) -> Column:
    if section == "host_map":
        value = F.to_json(F.struct("cid", "aid"), render.JSON_OPTIONS)
        return F.concat(_json_key(F.col("_host_map_id")), F.lit(": "), value)
    return render.json_line(df)


def _write_section(df: DataFrame, section: str, scratch: str, compression: str | None) -> int:
    obs = Observation(f"doc_{section}")
    first_in_part = (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))) == 0
    text = F.concat(F.when(first_in_part, F.lit("")).otherwise(F.lit(",")), _section_text(df, section))
    (df.select(text.alias("value")).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").option("lineSep", "\n").option("compression", compression or "none").text(scratch))
    return int(obs.get["rows"])


def _has_text(part: str) -> bool:
    if not part.endswith(".gz"):
        return storage.size(part) > 0
    with storage.open_unpacked(part) as file:
        return bool(file.read(1))


def _publish_parts(scratch: str, doc_dir: str, prefix: str, suffix: str) -> None:
    parts = [p for p in storage.list_files(scratch) if p.rsplit("/", 1)[-1].startswith("part-")]
    non_empty = [p for p in parts if _has_text(p)]
    for k, part in enumerate(non_empty):
        storage.move(part, storage.join(doc_dir, f"{prefix}-{k:06d}-a.json{suffix}"))
        if k < len(non_empty) - 1:
            storage.write_text(storage.join(doc_dir, f"{prefix}-{k:06d}-b.json{suffix}"), ",")


def write_inventory_json(datasets: Mapping[str, DataFrame], host_map: DataFrame | None,
                         doc_dir: str, run_time: str, errors: list[dict] | None = None,
                         compression: str | None = None) -> dict[str, int]:
    """Write the document folder; returns entries per section.

    With ``compression="gzip"`` all its files are gzip files, which concatenate to one of the document.

    ``errors`` (``[{"dataset", "error"}]``) appear in the document only when given.
    """
    suffix = packed_suffix(compression)
    storage.require_empty(doc_dir)
    scratch_root = storage.join(doc_dir, f"_scratch-{uuid.uuid4().hex[:8]}")
    sections = [s for s in ARRAY_SECTIONS if s in datasets]
    frames = {s: datasets[s] for s in sections}
    if host_map is not None:
        sections.append("host_map")
        frames["host_map"] = host_map
    counts: dict[str, int] = {}
    failed, parts = [], {}
    try:
        for i, section in enumerate(sections, start=1):
            scratch = storage.join(scratch_root, f"{section}-{i}")
            try:
                counts[section] = _write_section(frames[section], section, scratch, compression)
                parts[scratch] = f"{i:02d}0-{section}"
            except Exception as exc:
                # A failed section is written empty and reported, as long as some data section succeeded.
                if errors is None:
                    raise
                counts[section] = 0
                failed.append(section)
                errors.append({"dataset": section, "error": f"{type(exc).__name__}: {exc}"})
            if failed and all(s in failed for s in ARRAY_SECTIONS if s in sections):
                raise RuntimeError(f"every data section failed: {failed}")
        for scratch, prefix in parts.items():
            _publish_parts(scratch, doc_dir, prefix, suffix)
    finally:
        if storage.exists(scratch_root):
            storage.delete_dir(scratch_root)

    head = {"generated_at": iso_text(run_time), "counts": counts}
    head_text = json.dumps(head, ensure_ascii=False)[:-1]
    for i, section in enumerate(sections, start=1):
        opener = "[" if section != "host_map" else "{"
        closer = "]" if section != "host_map" else "}"
        lead = head_text + ", " if i == 1 else ""
        storage.write_text(storage.join(doc_dir, f"{i:02d}0-{section}-000000-0.json{suffix}"),
                           f"{lead}{json.dumps(section)}: {opener}\n")
        tail = "\n" + closer
        if i < len(sections):
            tail += ", "
        storage.write_text(storage.join(doc_dir, f"{i:02d}9-{section}-end.json{suffix}"), tail)
    end = ""
    if not sections:
        end = head_text
    if errors:
        end += (", " if sections else ", ") + '"errors": ' + json.dumps(errors, ensure_ascii=False)
    storage.write_text(storage.join(doc_dir, f"999-end.json{suffix}"), end + "}\n")
    return counts


def document_files(doc_dir: str) -> list[str]:
    """Files of the document in the order that concatenates to it."""
    return [p for p in storage.list_files(doc_dir) if not p.rsplit("/", 1)[-1].startswith(("_", "."))]


def read_document_text(doc_dir: str) -> str:
    """The whole document as text (for tests and small exports only)."""
    return "".join(storage.read_text(p) for p in document_files(doc_dir))
