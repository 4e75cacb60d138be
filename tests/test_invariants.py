"""Invariants: enrichment keeps row counts, summaries add up, results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import summaries as A
from fleetscope.plans import lookups, reports, selections
from fleetscope.plans.inventory import EnrichOptions, Inventory, enrich
from fleetscope.sources import scans
from helpers import rows


def test_enrichment_keeps_row_counts(spark, sf001):
    inv = Inventory.load(spark, sf001)
    for mode in ("raw", "normalized"):
        out = enrich(inv, EnrichOptions(cpe_mode=mode))
        assert out["applications"].count() == inv.applications.count()
        assert out["vulnerabilities"].count() == inv.vulnerabilities.count()
        assert out["assessments"].count() == inv.assessments.count()


def test_host_manifests_sum_to_dataset_totals(spark, sf001):
    rows_ = reports.export_rows(spark, sf001)
    manifests = reports.host_manifests(spark, sf001)
    totals = manifests.select(F.explode("counts")).groupBy("key").agg(F.sum("value").alias("n"))
    got = {r["key"]: r["n"] for r in totals.collect()}
    assert got == {k: v.count() for k, v in rows_.items()}
    fleet = reports.fleet_manifest(spark, sf001).first()
    assert fleet["total_aids"] == manifests.count()


def test_severity_buckets_sum_to_open_findings(spark, sf001):
    open_ = scans.scan_vulnerabilities(spark, sf001)
    assert A.vulnerability_severity_buckets(open_).agg(F.sum("records")).first()[0] == open_.count()


@pytest.mark.parametrize("fn", [lookups.host_notice_summary, lookups.build_host_map, lookups.decorate_assessment_notices,
                                reports.host_file_layout, reports.fleet_manifest, selections.sort_records,
                                reports.current_vulnerabilities],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, fn):
    before = rows(fn(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.fleetscope.broadcast.maxRows", "0")
    try:
        after = rows(fn(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.fleetscope.broadcast.maxRows")
    assert before == after
