"""Filters, search, paging and ranking, on rows that each test makes up for its own rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import filters as Q


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.mark.parametrize("condition,expected", [
    (dict(aid="h-2"), ["b", "c"]), (dict(aid="h-2", cid="t-9"), ["c"]), (dict(category="GAME"), ["a", "b"]),
    (dict(is_suspicious=True), ["b"]), (dict(is_suspicious=False), ["c"]), (dict(name=""), ["a", "b", "c"]), (dict(q="t-9"), ["c"]),
])
def test_application_filters(spark, condition, expected):
    rows = [("a", "h-1", "t-1", "Pong", "Games", None), ("b", "h-2", "t-1", "Snake", "board game", True), ("c", "h-2", "t-9", "Ledger", None, False)]
    apps = spark.createDataFrame(rows, "id STRING, aid STRING, cid STRING, name STRING, category STRING, is_suspicious BOOLEAN")
    assert ids(Q.filter_applications(apps, **condition)) == expected


def test_pages_cut_the_order(spark):
    rows = spark.range(23).select(F.col("id").alias("_seq"))
    page = Q.paginate(rows, ["_seq"], limit=8, offset=20)
    assert ([r["_seq"] for r in page.rows.collect()], page.total, page.count) == ([20, 21, 22], 23, 3)
    assert Q.paginate(rows, ["_seq"], limit=8, offset=23).rows.count() == 0
    for wrong in (dict(limit=0), dict(limit=10_001), dict(offset=-1)):
        with pytest.raises(ValueError):
            Q.paginate(rows, ["_seq"], **wrong)


def test_vulnerability_filters(spark):
    rows = [("x", "h-1", "CVE-5", None, 3), ("y", "h-1", "CVE-6", (None,), 2), ("z", "h-3", "CVE-5", (True,), 1), ("w", "h-1", "CVE-5", (False,), 0)]
    found = spark.createDataFrame(rows, "id STRING, aid STRING, vulnerability_id STRING, suppression_info STRUCT<is_suppressed: BOOLEAN>, _seq BIGINT")
    assert ids(Q.filter_vulnerabilities(found, vulnerability_id="CVE-5")) == ["w", "x", "z"]
    assert ids(Q.filter_vulnerabilities(found, is_suppressed=False)) == ["w"]  # null is neither
    assert [r["id"] for r in Q.records_by_aid(found, "h-1", limit=2).rows.collect()] == ["w", "y"]
    assert Q.records_by_aid(found, "h-7").total == 0


def test_assessment_filters_ignore_case(spark):
    rows = [("p", ("Fail", ("Disk is encrypted", "macOS", "low", "Laptops"))), ("q", ("pass", ("Disk quota", "Linux", None, "Servers"))), ("r", None)]
    found = spark.createDataFrame(rows, "id STRING, finding STRUCT<status: STRING, rule: STRUCT<name: STRING, platform_name: STRING, "
                                        "severity: STRING, group_name: STRING>>")
    assert ids(Q.filter_assessments(found, status="FAIL")) == ["p"]
    assert ids(Q.filter_assessments(found, rule_name="disk")) == ["p", "q"]
    assert ids(Q.filter_assessments(found, rule_platform="linux", group_name="server")) == ["q"]
    assert ids(Q.filter_assessments(found, rule_severity="LOW")) == ["p"]


def test_host_map_lookup_by_agent_and_tenant(spark):
    entries = spark.createDataFrame([("m1", "t", "h"), ("m2", "t", "h"), ("m3", "u", "h")], "_host_map_id STRING, cid STRING, aid STRING")
    assert Q.filter_host_map(entries, aid="h", cid="t").count() == 2
    assert Q.filter_host_map(entries, aid="t").count() == 0


def test_search_is_unicode_case_insensitive(spark):
    df = spark.createDataFrame([("1", "Éclair"), ("2", "plain")], "id STRING, name STRING")
    assert ids(Q.search_records(df, "éCLAIR")) == ["1"]


def test_ranked_positions_match_a_sort(spark):
    df = spark.createDataFrame([(i % 7, f"id{i % 5}", f"2026-01-0{1 + i % 9}T00:00:00Z" if i % 4 else None)
                                for i in range(60)], "_seq BIGINT, id STRING, updated_timestamp STRING")
    ranked = Q.ranked(df.repartition(6), "updated_timestamp", as_instant=True).collect()
    assert [r["pos"] for r in ranked] == sorted(r["pos"] for r in ranked) == list(range(1, 61))
    keys = [(r["updated_timestamp"] is None, r["updated_timestamp"] and -int(r["updated_timestamp"][8:10]),
             r["id"], r["_seq"]) for r in sorted(ranked, key=lambda r: r["pos"])]
    assert keys == sorted(keys)
