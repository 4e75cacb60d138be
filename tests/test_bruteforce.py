"""Queries whose result SQL cannot state, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime
import json
import os

import pytest

from fleetscope.plans import selections
from fleetscope.sources.notices import read_notice_feed_xml, read_notice_metadata_xml, read_notice_xref
from fleetscope.sources.tables import read_table

def drop_nulls(v):
    if isinstance(v, dict):
        return {k: drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [drop_nulls(x) for x in v]
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return v


def py_matches(row: dict, q: str) -> bool:
    text = json.dumps(drop_nulls(row), ensure_ascii=False, separators=(",", ":"))
    return q.lower() in text.lower()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_and_pages(spark, request, folder):
    data = request.getfixturevalue(folder)
    apps = [r.asDict(recursive=True) for r in read_table(spark, data, "applications").collect()]
    got = sorted((r["_seq"], r["id"]) for r in selections.search_records(spark, data).collect())
    assert got == sorted((a["_seq"], a["id"]) for a in apps if py_matches(a, "notes"))

    matched = sorted((a["_seq"], a["id"]) for a in apps
                     if a["category"] is not None and "browser" in a["category"].lower() and py_matches(a, "firefox"))
    page = selections.query_applications_page(spark, data).collect()
    assert sorted((r["_seq"], r["id"]) for r in page) == matched[3:13]
    assert all(r["total"] == len(matched) and r["count"] == len(matched[3:13]) for r in page)

    vulns = [r.asDict(recursive=True) for r in read_table(spark, data, "vulnerabilities").collect()]
    matched = sorted((v["_seq"], v["id"]) for v in vulns
                     if v["suppression_info"] is not None and v["suppression_info"]["is_suppressed"] is False
                     and py_matches(v, "critical"))
    page = selections.query_vulnerabilities_page(spark, data).collect()
    assert sorted((r["_seq"], r["id"]) for r in page) == matched[:50]
    assert all(r["total"] == len(matched) for r in page)


def test_xml_feed(spark, tmp_path):
    """Notices with and without a title; their CVEs are trimmed, blanks dropped, repeats kept."""
    # Made up for the test: notice number, other attributes, CVE entries as they stand in the file.
    notices = [("N-31", 'severity="LOW"', ["\n CVE-1 ", "CVE-7", "CVE-1"]), ("N-32", 'title="Printers" severity="HIGH"', ["", "CVE-9"])]
    body = "".join(f'<f:notice number="{n}" {more}><f:cvelist>{"".join(f"<f:cve>{c}</f:cve>" for c in cves)}</f:cvelist></f:notice>'
                   for n, more, cves in notices)
    path = os.path.join(str(tmp_path), "notices.xml")
    with open(path, "w", encoding="utf-8") as out:
        out.write(f'<f:cvexref xmlns:f="urn:made-up"><f:metaData><f:dateGenerated>2025-05-05T05:05:05Z\n</f:dateGenerated></f:metaData>{body}</f:cvexref>')
    found = sorted((r["number"], r["pos"], r["cve_id"], r["title"]) for r in read_notice_xref(read_notice_feed_xml(spark, path)).collect())
    assert [(n, c, t) for n, _, c, t in found] == [("N-31", "CVE-1", ""), ("N-31", "CVE-7", ""), ("N-31", "CVE-1", ""), ("N-32", "CVE-9", "Printers")]
    assert [r["date_generated"] for r in read_notice_metadata_xml(spark, path).collect()] == ["2025-05-05T05:05:05Z"]
