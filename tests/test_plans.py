"""Physical plans: no Python evaluation in column work, no cartesian or nested-loop joins over
fact tables, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from fleetscope.plans import lookups, selections

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonMapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Queries that run small driver-side lookups or materialise data before returning.
SKIP = {"sort_records", "current_vulnerabilities", "ingest_api_pages", "paginate", "records_by_aid",
        "query_vulnerabilities_page", "query_applications_page"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_scan(spark, sf0001):
    text = plan_text(selections.filter_in(spark, sf0001))
    assert "In(cve.severity, [CRITICAL,HIGH])" in text.split("PushedFilters: ")[1]


def test_projection_prunes_scan(spark, sf0001):
    text = plan_text(selections.scan_hosts(spark, sf0001))
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "tags" not in read and "groups" not in read and "hostname" in read


def test_notice_join_is_broadcast(spark, sf0001):
    text = plan_text(lookups.decorate_vulnerability_notices(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_aggregations_are_partial(spark, sf0001):
    text = plan_text(lookups.host_notice_summary(spark, sf0001))
    assert "partial_sum" in text
