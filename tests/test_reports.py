"""Buckets, manifests, freshness, page ingestion and record rules on built and landed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import summaries as A
from fleetscope.operators import validate as V
from fleetscope.plans import posture, reports
from fleetscope.sources.tables import read_table


def test_buckets_sum_to_totals(spark, sf001):
    apps = read_table(spark, sf001, "applications")
    assert A.application_mac_buckets(apps).agg(F.sum("records")).first()[0] == apps.count()
    assess = read_table(spark, sf001, "assessments")
    matrix = A.assessment_status_severity_matrix(assess)
    assert matrix.count() == 30 and matrix.agg(F.sum("records")).first()[0] == assess.count()
    assert A.assessment_severity_buckets(assess).agg(F.sum("records")).first()[0] == assess.count()


def test_mac_buckets(spark):
    df = spark.createDataFrame([(("ab-cd-ef",),), ((" AB-01 ",),), (("ab:cd",),), (("",),), ((None,),), (None,)],
                               "host STRUCT<current_mac_address: STRING>")
    got = {r["bucket"]: r["records"] for r in A.application_mac_buckets(df).collect()}
    assert got == {"AB-": 2, "OTHER": 1, "NO_MAC": 3}


def test_fleet_manifest_case(spark):
    counts = spark.createDataFrame([("aaa", "vulnerabilities", 3), ("bbb", "assessments", 1), ("_no_aid", "applications", 2)],
                                   "host_key STRING, dataset STRING, records BIGINT")
    hits = spark.createDataFrame([("aaa", "CAT I", 1), ("bbb", "CAT I", 1), ("bbb", "CAT II", 1)],
                                 "host_key STRING, severity STRING, hits BIGINT")
    m = A.fleet_manifest(counts, hits).first()
    assert m["total_aids"] == 3 and m["aid_directories"] == ["_no_aid", "aaa", "bbb"]
    assert m["iavm_summary"] == {"CAT I": 2, "CAT II": 1} and m["iavm_aids_affected"] == 2
    none = A.fleet_manifest(counts, hits.limit(0)).first()
    assert none["iavm_summary"] is None and none["iavm_aids_affected"] is None


def test_host_file_names(spark):
    apps = spark.createDataFrame([("aid-1", "tenant-123456789", 2), ("aid-1", "zzz", 1)], "aid STRING, cid STRING, _seq BIGINT")
    vulns = spark.createDataFrame([("aid-1", "first-cid-xxxxxxx", 0), ("", None, 5)], "aid STRING, cid STRING, _seq BIGINT")
    layout = {(r["host_key"], r["dataset"]): r["file_name"] for r in
              A.host_file_layout({"applications": apps, "vulnerabilities": vulns}, "2026-06-09T00:00:00+00:00").collect()}
    assert layout[("aid-1", "applications")] == "applications--zzz--aid-1--1780963200.jsonl"
    assert layout[("_no_aid", "vulnerabilities")] == "vulnerabilities--unknown--_no_aid--1780963200.jsonl"


def test_freshness(spark):
    runs = spark.createDataFrame([("a", "2026-01-01 00:00:00"), ("b", "2026-01-01 02:00:00"), ("u", None)],
                                 "run_id STRING, loaded_at STRING").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    got = {r["run_id"]: (r["age_seconds"], r["stale"]) for r in
           A.snapshot_freshness(runs, "2026-01-01T03:00:00Z", max_age=10_800).collect()}
    assert got == {"a": (10800.0, False), "b": (3600.0, False), "u": (0.0, False)}
    got = {r["run_id"]: r["stale"] for r in A.snapshot_freshness(runs, "2026-01-01T03:00:00.1Z").collect()}
    assert got["a"] is True


PAGES_DDL = ("page_seq BIGINT, dataset STRING, status_code INT, body STRUCT<resources: ARRAY<STRING>, "
             "errors: ARRAY<STRING>, meta: STRUCT<pagination: STRUCT<after: STRING, total: BIGINT>>>")


def test_record_rules(spark):
    ddl = "_seq BIGINT, id STRING, cid STRING, aid STRING, vulnerability_id STRING, status STRING, updated_timestamp STRING"
    df = spark.createDataFrame([
        (1, "v1", "c", "a", "CVE-1", "open", "2025-01-01T00:00:00Z"),
        (2, "v2", "c", "", "CVE-1", "Open", "2025-01-01T00:00:00.123+02:00"),
        (3, "", "c", "a", None, "closed", "2025-01-01 00:00"),
        (3, "", "c", "a", None, "closed", "2025-01-01 00:00"),
    ], ddl)
    got = sorted((r["_seq"], r["field"], r["rule"]) for r in V.validate_records(df, "vulnerabilities").collect())
    assert got == [(2, "aid", "required"), (2, "status", "enum"),
                   (3, "id", "required"), (3, "id", "required"),
                   (3, "updated_timestamp", "date-time"), (3, "updated_timestamp", "date-time"),
                   (3, "vulnerability_id", "required"), (3, "vulnerability_id", "required")]
    clean, bad = V.quarantine(df, "vulnerabilities")
    assert clean.count() == 1 and bad.count() == 3


def test_validation_writes_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "v")
    violations = reports.write_validation(spark, sf0001, out)
    assert violations.count() == reports.validate_records(spark, sf0001).count()
    for name in ("applications", "vulnerabilities", "assessments"):
        missing = violations.where(f"dataset = '{name}' AND rule = 'required'").select("_seq").distinct()
        quarantined = spark.read.parquet(f"{out}/quarantine/{name}")
        assert quarantined.select("_seq").distinct().exceptAll(missing).count() == 0
        assert missing.exceptAll(quarantined.select("_seq").distinct()).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_flagship_totals_are_consistent(spark, request, folder):
    from fleetscope.plans import lookups
    df = lookups.host_notice_summary(spark, request.getfixturevalue(folder))
    assert df.where("hits <= 0").count() == 0
    assert df.select("host_key", "severity").distinct().count() == df.count()


def test_hosts_of_notices_do_not_repeat_findings_per_notice(spark):
    # 40 notices list the same CVEs; an agent with findings of several of them is one host.
    found = [(f"c{i % 3}", None if i % 7 == 0 else f"a{i % 50}") for i in range(600)]
    listed = [(f"n{n}", f"c{c}") for n in range(40) for c in range(n % 4)]
    result = posture.hosts_of_notices(spark.createDataFrame(found, "_cve STRING, aid STRING"),
                                      spark.createDataFrame(listed, "number STRING, _cve STRING"))
    expected = {n: len({aid for cve, aid in found if aid and (n, cve) in listed}) for n, _ in listed}
    assert {r["number"]: r["hosts"] for r in result.collect()} == expected
