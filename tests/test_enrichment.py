"""Notices, host map, agent decoration, projections and group resolution on small built rows."""

from __future__ import annotations

import pytest

from fleetscope.operators import enrich as E
from fleetscope.operators import notices as N
from fleetscope.sources.notices import read_notice_xref

FEED_DDL = ("seq BIGINT, feed_file STRING, date_generated STRING, notice_id STRING, number STRING, "
            "severity STRING, title STRING, cves ARRAY<STRING>")


ROUTER, LOADER = "2031-B-0107", "2031-A-0110"


@pytest.fixture()
def feed(spark):
    """Three notices made up for these tests; the last revises the first."""
    return spark.createDataFrame([
        (3, "winter.xml", None, "w-9", ROUTER, "CAT II", "Router firmware", ["CVE-2031-7001"]),
        (4, "winter.xml", None, "w-10", LOADER, "CAT I", None, ["CVE-2031-7002", "CVE-2031-7001", "CVE-2031-7003\t"]),
        (5, "spring.xml", "2031-04-02", "s-1", ROUTER, "CAT II", "Router firmware, revised", [" ", "CVE-2031-7002"]),
    ], FEED_DDL)


def notices_of(row):
    return [n["iavm_number"] for n in row["iavm_notices"]] if row["iavm_notices"] is not None else None


def test_notice_index(feed):
    index = {r["cve_id"]: [(n["iavm_number"], n["iavm_title"]) for n in r["notices"]] for r in N.notice_index(feed).collect()}
    assert index == {"CVE-2031-7001": [(ROUTER, "Router firmware"), (LOADER, "")],
                     "CVE-2031-7002": [(LOADER, ""), (ROUTER, "Router firmware, revised")], "CVE-2031-7003": [(LOADER, "")]}


def test_empty_feed_gives_empty_index(spark):
    assert N.notice_index(spark.createDataFrame([], FEED_DDL)).count() == 0


def test_xref_keeps_positions(feed):
    rows = sorted((r["seq"], r["cve_id"]) for r in read_notice_xref(feed).orderBy("seq", "pos").collect())
    assert rows == [(3, "CVE-2031-7001"), (4, "CVE-2031-7001"), (4, "CVE-2031-7002"), (4, "CVE-2031-7003"), (5, "CVE-2031-7002")]
    listed = [r["cve_id"] for r in read_notice_xref(feed).where("seq = 4").orderBy("pos").collect()]
    assert listed == ["CVE-2031-7002", "CVE-2031-7001", "CVE-2031-7003"]


VULN_DDL = "_seq BIGINT, id STRING, aid STRING, vulnerability_id STRING, status STRING, cve STRUCT<id: STRING>"


def test_vulnerability_notices(spark, feed):
    findings = spark.createDataFrame([
        (1, "both", "h", "CVE-2031-7001", "open", ("CVE-2031-7003",)),
        (2, "nested", "h", None, "open", ("CVE-2031-7003",)),
        (3, "unlisted", "h", "CVE-2031-7999", "open", ("CVE-2031-7003",)),
        (4, "lower case", "h", "cve-2031-7001", "open", None),
        (5, "none", "h", "", "open", None),
    ], VULN_DDL)
    out = {r["id"]: notices_of(r) for r in N.decorate_vulnerability_notices(findings, N.notice_index(feed)).collect()}
    assert out == {"both": [ROUTER, LOADER], "nested": [LOADER], "unlisted": None, "lower case": None, "none": None}


ASSESS_DDL = "_seq BIGINT, id STRING, aid STRING, finding STRUCT<rule: STRUCT<cve_ids: ARRAY<STRING>>>"


def test_assessment_notices(spark, feed):
    def rule(*cves):
        return ((list(cves),),)

    assessments = spark.createDataFrame([
        (1, "in list order", "h", rule("CVE-2031-7003", "CVE-2031-7002")),
        (2, "one CVE twice", "h", rule("CVE-2031-7003", "CVE-2031-7999", "CVE-2031-7003")),
        (3, "unlisted", "h", rule("CVE-2031-7999")),
        (4, "empty", "h", rule()),
        (5, "no list", "h", ((None,),)),
        (6, "no finding", "h", None),
    ], ASSESS_DDL)
    out = {r["id"]: notices_of(r) for r in N.decorate_assessment_notices(assessments, N.notice_index(feed)).collect()}
    assert out == {"in list order": [LOADER, LOADER, ROUTER], "one CVE twice": [LOADER, LOADER],
                   "unlisted": None, "empty": None, "no list": None, "no finding": None}


def test_lookup_notices_gives_empty_list(spark, feed):
    cves = spark.createDataFrame([("CVE-2031-7002",), ("CVE-2031-7999",)], "cve_id STRING")
    out = {r["cve_id"]: len(r["notices"]) for r in N.lookup_notices(cves, N.notice_index(feed)).collect()}
    assert out == {"CVE-2031-7002": 2, "CVE-2031-7999": 0}


def test_host_notice_summary_counts_occurrences(spark, feed):
    findings = spark.createDataFrame([
        (1, "a", "h1", "CVE-2031-7001", "OPEN", None),
        (2, "b", "h1", "CVE-2031-7003", "reopen", None),
        (3, "c", "h1", "CVE-2031-7003", "closed", None),
        (4, "d", None, "CVE-2031-7002", "open", None),
        (5, "e", "h2", "CVE-2031-7999", "open", None),
    ], VULN_DDL)
    none = spark.createDataFrame([], ASSESS_DDL)
    out = {(r["host_key"], r["severity"]): r["hits"] for r in N.host_notice_summary(findings, none, feed).collect()}
    assert out == {("h1", "CAT I"): 2, ("h1", "CAT II"): 1, ("_no_aid", "CAT I"): 1, ("_no_aid", "CAT II"): 1}


HOSTS_DDL = "id STRING, aid STRING, cid STRING, _seq BIGINT"
APPS_DDL = "_seq BIGINT, id STRING, aid STRING, cid STRING, host STRUCT<id: STRING>"


def test_host_map_and_decoration(spark):
    hosts = spark.createDataFrame([
        ("host-1", "aid-1", "c1", 1), ("host-1", "aid-1b", "c1", 5), ("host-1", None, "c1", 9),
        ("host-2", "", "c2", 2), ("", "aid-x", "c3", 3), ("host-3", "aid-3", "c3", 4),
    ], HOSTS_DDL)
    hm = {r["_host_map_id"]: (r["cid"], r["aid"]) for r in E.build_host_map(hosts).collect()}
    assert hm == {"host-1": ("c1", "aid-1b"), "host-3": ("c3", "aid-3")}
    apps = spark.createDataFrame([
        (1, "a1", None, "cX", ("host-1",)), (2, "a2", "old", None, ("host-3",)),
        (3, "a3", "keep", None, ("nope",)), (4, "a4", None, None, None), (5, "a5", "x", None, ("",)),
    ], APPS_DDL)
    out = {r["id"]: (r["aid"], r["cid"], r["_aid_matched"]) for r in E.decorate_aid(apps, E.build_host_map(hosts)).collect()}
    assert out == {"a1": ("aid-1b", "cX", True), "a2": ("aid-3", None, True), "a3": ("keep", None, False),
                   "a4": (None, None, False), "a5": ("x", None, False)}


def test_decoration_without_broadcast_keeps_keyless_rows(spark):
    spark.conf.set("spark.fleetscope.broadcast.maxRows", "0")
    try:
        hosts = spark.createDataFrame([("h", "a", "c", 1)], HOSTS_DDL)
        apps = spark.createDataFrame([(1, "x", None, None, ("h",)), (2, "y", "z", None, None)], APPS_DDL)
        out = sorted((r["id"], r["aid"]) for r in E.decorate_aid(apps, E.build_host_map(hosts)).collect())
        assert out == [("x", "a"), ("y", "z")]
    finally:
        spark.conf.unset("spark.fleetscope.broadcast.maxRows")


def test_strip_compliance_mappings(spark):
    ddl = ("_seq BIGINT, id STRING, finding STRUCT<status: STRING, rule: STRUCT<id: STRING, "
           "compliance_mappings: ARRAY<STRUCT<framework: STRING>>>>")
    df = spark.createDataFrame([(1, "a", ("pass", ("r1", [("cis",)]))), (2, "b", ("fail", None)), (3, "c", None)], ddl)
    out = E.strip_compliance_mappings(df)
    assert "compliance_mappings" not in out.schema.simpleString()
    got = {r["id"]: (r["_rule_changed"], r["finding"]) for r in out.collect()}
    assert got["a"][0] and got["a"][1]["rule"]["id"] == "r1"
    assert got["b"] == (False, ("fail", None)) or (not got["b"][0] and got["b"][1]["rule"] is None)
    assert got["c"] == (False, None)


def test_select_fields(spark):
    df = spark.createDataFrame([("1", "n", "v")], "id STRING, name STRING, version STRING")
    assert E.select_fields(df, "applications", include={"id"}, exclude={"name"}).columns == ["id"]
    assert E.select_fields(df, "applications", include=[]).columns == []
    assert E.select_fields(df, "applications", exclude=["name", "zzz"]).columns == ["id", "version"]
    assert E.select_fields(df, "hosts", include=["id"], only_dataset="applications").columns == df.columns


def test_resolve_group_names(spark):
    groups = spark.createDataFrame([("g1", "Cloud Lab", 2), ("g0", "Cloud Lab", 1), ("g2", "Finance", 3)],
                                   "id STRING, name STRING, _seq BIGINT")
    out = {r["name"]: (r["id"], r["resolved"]) for r in
           E.resolve_group_names(groups, ["Cloud Lab", " Cloud Lab ", "Nonexistent", " "]).collect()}
    assert out == {"Cloud Lab": ("g0", True), "Nonexistent": (None, False)}
    with pytest.raises(E.UnresolvedGroupsError):
        E.require_resolved(E.resolve_group_names(groups, ["Cloud Lab", "Nonexistent"]))
    assert E.require_resolved(E.resolve_group_names(groups, ["Finance"])) == ["g2"]


def test_select_facets(spark):
    ddl = ("id STRING, cve STRUCT<id: STRING>, host_info STRUCT<hostname: STRING>, "
           "apps ARRAY<STRUCT<product_name_version: STRING, remediation: STRUCT<ids: ARRAY<STRING>>, "
           "evaluation_logic: STRUCT<id: STRING>>>")
    df = spark.createDataFrame([("v1", ("CVE-1",), ("h",), [("p 1", (["r1"],), ("e1",))]), ("v2", None, None, None)], ddl)
    out = E.select_facets(df, "vulnerabilities", ["cve", "remediation"])
    assert out.columns == ["id", "cve", "apps"]
    app_fields = out.schema["apps"].dataType.elementType.fieldNames()
    assert app_fields == ["product_name_version", "remediation"]
    got = {r["id"]: r for r in out.collect()}
    assert got["v1"]["apps"][0]["remediation"]["ids"] == ["r1"] and got["v2"]["apps"] is None
    with pytest.raises(ValueError):
        E.select_facets(df, "vulnerabilities", ["system_insights"])
    with pytest.raises(ValueError):
        E.select_facets(df, "nope", [])
