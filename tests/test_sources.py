"""Loading exports back, host-map extracts and typed scans on small built inputs."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from fleetscope.sources import scans
from fleetscope.sources.tables import read_table

MANIFEST = {"generated_at": "2026-01-01T00:00:00Z", "counts": {}}


def write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


def test_scan_defaults(spark, sf0001):
    vulns = read_table(spark, sf0001, "vulnerabilities")
    default = scans.scan_vulnerabilities(spark, sf0001)
    assert {(r["status"] or "").lower() for r in default.select("status").distinct().collect()} <= {"open", "reopen"}
    closed = scans.scan_vulnerabilities(spark, sf0001, "status = 'closed'")
    assert closed.count() == vulns.where("status = 'closed'").count()
    assert scans.scan_assessments(spark, sf0001).count() == read_table(spark, sf0001, "assessments").count()
    groups = scans.scan_host_groups(spark, sf0001, name="Cloud Lab", group_type="static")
    assert all(r["name"] == "Cloud Lab" and r["group_type"] == "static" for r in groups.collect())


def test_union_of_slices_keeps_every_row(spark, sf0001):
    from helpers import rows
    vulns = read_table(spark, sf0001, "vulnerabilities")
    slices = scans.severity_slices(vulns)
    assert sorted(slices) == ["CRITICAL", "HIGH", "LOW", "MEDIUM", "OTHER"]
    union = scans.union_extracts(list(slices.values()))
    assert rows(union.drop("bucket")) == rows(vulns)


def test_json_lines_landing_reads_like_parquet(spark, sf0001, tmp_path):
    from fleetscope.plans import lookups
    from helpers import rows
    landed = str(tmp_path / "landed")
    for name in ("hosts", "vulnerabilities", "assessments", "notice_feed"):
        src = read_table(spark, sf0001, name)
        target = os.path.join(landed, f"{name}.jsonl")
        if name == "vulnerabilities":
            src.write.option("compression", "gzip").json(target)
        else:
            src.write.json(target)
    for name in ("hosts", "vulnerabilities"):
        assert rows(read_table(spark, landed, name)) == rows(read_table(spark, sf0001, name))
    assert rows(lookups.host_notice_summary(spark, landed)) == rows(lookups.host_notice_summary(spark, sf0001))


def test_json_landing_keeps_hex_ids_as_text(spark, tmp_path):
    landed = tmp_path / "hex"
    landed.mkdir()
    # Made up for the test: host IDs that look like numbers.
    (landed / "hosts.jsonl").write_text('{"id": "0123", "aid": "1e5", "_seq": 1}\n')
    row = read_table(spark, str(landed), "hosts").first()
    assert (row["id"], row["aid"]) == ("0123", "1e5")
