"""Writers: written output read back equals the input; manifests, layout and archives."""

from __future__ import annotations

import gzip
import json
import os
import xml.etree.ElementTree as ET
import zipfile

import pytest
from pyspark.sql import functions as F

from fleetscope import storage
from fleetscope.operators import notices
from fleetscope.sinks import document, fanout, flat, render
from fleetscope.sources.tables import read_table
from helpers import rows

RUN = "2026-06-09T00:00:00+00:00"


@pytest.fixture(scope="module")
def facts(spark, sf0001):
    return {n: read_table(spark, sf0001, n) for n in ("applications", "vulnerabilities", "assessments")}


def test_jsonl_round_trip(spark, facts, tmp_path):
    out = str(tmp_path / "export")
    counts = flat.write_jsonl(facts, out, RUN)
    manifest = json.loads(open(os.path.join(out, "manifest.json")).read())
    assert manifest["counts"] == counts and manifest["generated_at"] == "2026-06-09T00:00:00Z"
    for name, df in facts.items():
        back = spark.read.schema(df.schema).option("timestampFormat", render.TIMESTAMP_FORMAT).json(
            os.path.join(out, f"{name}.jsonl"))
        assert counts[name] == df.count()
        assert rows(back) == rows(df)


def test_xml_documents(spark, facts, tmp_path):
    out = str(tmp_path / "xml")
    counts = flat.write_xml({"assessments": facts["assessments"]}, out, RUN, base="urn:test:schema")
    text = "".join(storage.read_text(p) for p in document.document_files(os.path.join(out, "assessments.xml")))
    root = ET.fromstring(text.encode("utf-8"))
    assert root.tag == "{urn:test:schema:assessments:1.0.0}assessments"
    records = list(root)
    assert len(records) == counts["assessments"] == facts["assessments"].count()
    # Lists become <item> children; nulls are omitted.
    with_list = [r for r in records if r.find("{*}finding/{*}rule/{*}cve_ids") is not None]
    assert all(child.tag.endswith("item") for r in with_list for child in r.find("{*}finding/{*}rule/{*}cve_ids"))
    assert ET.fromstring(open(os.path.join(out, "manifest.xml"), "rb").read()).find("{*}counts/{*}assessments").text \
        == str(counts["assessments"])
    back = flat.read_xml_records(spark, os.path.join(out, "assessments.xml"), facts["assessments"].schema)
    assert rows(back) == rows(facts["assessments"])


def test_xml_cleans_tags_and_text(spark):
    df = spark.createDataFrame([("a\x01b\x85c\nd", True, ["x", "y"])], "`1st field` STRING, flag BOOLEAN, tags ARRAY<STRING>")
    text = df.select(render.xml_record(df).alias("x")).first()["x"]
    assert "\n" not in text
    el = ET.fromstring(text)
    assert el.find("_1st_field").text == "ab\x85c\nd"
    assert el.find("flag").text == "true"
    assert [i.text for i in el.find("tags")] == ["x", "y"]


def test_single_document(spark, facts, tmp_path):
    hm = spark.createDataFrame([("h1", "c1", "a1"), ("h\"2", None, "a2")], "_host_map_id STRING, cid STRING, aid STRING")
    out = str(tmp_path / "doc")
    small = {k: v.repartition(3) for k, v in facts.items()}
    counts = document.write_inventory_json(small, hm, out, RUN)
    doc = json.loads(document.read_document_text(out))
    assert list(doc) == ["generated_at", "counts", "applications", "vulnerabilities", "assessments", "host_map"]
    assert doc["counts"] == counts
    assert len(doc["applications"]) == facts["applications"].count()
    assert doc["host_map"] == {"h1": {"cid": "c1", "aid": "a1"}, "h\"2": {"aid": "a2"}}
    assert "errors" not in doc
    out2 = str(tmp_path / "doc2")
    document.write_inventory_json({"applications": facts["applications"].limit(0)}, None, out2, RUN,
                                  errors=[{"dataset": "vulnerabilities", "error": "boom"}])
    doc2 = json.loads(document.read_document_text(out2))
    assert doc2["applications"] == [] and doc2["errors"][0]["error"] == "boom"


def test_archived_jsonl_keeps_manifest_plain(spark, facts, tmp_path):
    out = str(tmp_path / "flat")
    counts = flat.write_jsonl({"assessments": facts["assessments"]}, out, RUN, archive=True)
    zipped = spark.read.parquet(os.path.join(out, flat.ARCHIVES)).collect()
    assert zipped and all(r["archive"].endswith(".zip") and not os.path.exists(r["path"]) for r in zipped)
    assert json.loads(open(os.path.join(out, "manifest.json")).read())["counts"] == counts
    lines = 0
    for r in zipped:
        with zipfile.ZipFile(r["archive"]) as zf:
            assert len(zf.namelist()) == 1
            lines += len(zf.read(zf.namelist()[0]).decode("utf-8").splitlines())
    assert lines == facts["assessments"].count()


def test_fanout_rejects_unknown_format_before_writing(spark, facts, tmp_path):
    out = str(tmp_path / "fan")
    with pytest.raises(ValueError):
        fanout.write_fanout(facts, out, ["jsonl", "csv"], RUN)
    assert not os.path.exists(out)
    res = {(r["format"], r["dataset"]): r["records"] for r in
           fanout.write_fanout({"assessments": facts["assessments"]}, out, ["json", "xml"], RUN).collect()}
    assert res[("jsonl", "assessments")] == res[("xml", "assessments")] == facts["assessments"].count()


def test_custom_destination(spark, facts, tmp_path):
    out = str(tmp_path / "custom")
    got = {r["dataset"]: r["records"] for r in
           fanout.write_custom(facts, fanout.JsonLinesFolder(out), batch_size=7).collect()}
    assert got == {k: v.count() for k, v in facts.items()}
    lines = sum(len(open(os.path.join(d, f)).read().splitlines())
                for d, _, fs in os.walk(os.path.join(out, "assessments")) for f in fs)
    assert lines == facts["assessments"].count()


def test_failed_dataset_does_not_stop_the_others(spark, facts, tmp_path):
    out = str(tmp_path / "partial")
    broken = facts["assessments"].select(F.raise_error(F.lit("made-up failure")).alias("x"))
    errors = []
    counts = flat.write_jsonl({"applications": facts["applications"], "assessments": broken}, out, RUN,
                              errors=errors)
    manifest = json.loads(open(os.path.join(out, "manifest.json")).read())
    assert counts["applications"] == facts["applications"].count() and counts["assessments"] == 0
    assert manifest["partial"] == ["assessments"] and manifest["errors"][0]["dataset"] == "assessments"
    clean = str(tmp_path / "clean")
    flat.write_jsonl({"applications": facts["applications"]}, clean, RUN, errors=[])
    assert "errors" not in json.loads(open(os.path.join(clean, "manifest.json")).read())


def test_host_bucket_lookup_reads_one_bucket(spark, facts, tmp_path):
    from fleetscope.sinks.host_buckets import read_host_rows, write_host_buckets
    path = str(tmp_path / "buckets")
    vulns = facts["vulnerabilities"]
    write_host_buckets(vulns, path, buckets=16)
    aid = vulns.where("aid <> ''").select("aid").first()["aid"]
    got = read_host_rows(spark, path, aid, buckets=16)
    assert rows(got.select(*vulns.columns)) == rows(vulns.where(F.col("aid") == aid))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(host_bucket" in plan and "= " in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert len({r["host_bucket"] for r in spark.read.parquet(path).select("host_bucket").distinct().collect()}) > 1


def test_export_manifest_carries_provenance(spark, sf0001, tmp_path):
    from fleetscope.plans.inventory import Inventory, enrich, export_inventory, run_metadata
    inv = Inventory.load(spark, sf0001)
    meta = run_metadata(inv, "export_inventory")
    out = str(tmp_path / "prov")
    export_inventory(enrich(inv), out, "jsonl", metadata=meta, errors=[])
    manifest = json.loads(open(os.path.join(out, "manifest.json")).read())
    assert manifest["app_name"] == "fleetscope" and manifest["command"] == "export_inventory"
    assert manifest["iavm_date_generated"] == max(r["date_generated"] for r in inv.notice_feed.collect()
                                                 if r["date_generated"] and r["date_generated"].strip()).strip()
    assert set(manifest["counts"]) == {"applications", "vulnerabilities", "assessments", "host_map"}


def test_fanout_formats_hold_the_same_records(spark, facts, tmp_path):
    out = str(tmp_path / "fan2")
    fanout.write_fanout({"assessments": facts["assessments"]}, out, ["xml", "jsonl"], RUN)
    schema = facts["assessments"].schema
    from_xml = flat.read_xml_records(spark, os.path.join(out, "xml", "assessments.xml"), schema)
    assert rows(from_xml) == rows(facts["assessments"])


def test_export_manifest_reports_enrichment_counts(spark, sf0001, tmp_path):
    from fleetscope.plans.inventory import Inventory, enrich, export_inventory, observed_counts
    inv = Inventory.load(spark, sf0001)
    observations, errors = {}, []
    datasets = enrich(inv, errors=errors, observations=observations)
    out = str(tmp_path / "observed")
    export_inventory(datasets, out, "jsonl", metadata={"enrichment": lambda: observed_counts(observations, errors)},
                     errors=errors)
    manifest = json.loads(open(os.path.join(out, "manifest.json")).read())
    hm = inv.hosts.where("id <> '' AND aid <> ''").select("id").distinct()
    decorated = inv.applications.join(hm, inv.applications["host.id"] == hm["id"], "left_semi").count()
    assert manifest["enrichment"] == {"aid_decorated": decorated,
                                      "rules_stripped": inv.assessments.where("finding.rule IS NOT NULL").count()}


def test_xml_namespace_only_for_known_datasets():
    assert 'xmlns="urn:fleetscope:schema:assessments:1.0.0"' in render.xml_header("assessments")
    assert render.xml_header("custom_set").endswith("<custom_set>\n")


def test_archived_xml(spark, facts, tmp_path):
    out = str(tmp_path / "xmlzip")
    flat.write_xml({"assessments": facts["assessments"]}, out, RUN, archive=True)
    archives = spark.read.parquet(os.path.join(out, flat.ARCHIVES)).collect()
    names = sorted(r["path"].rsplit("/", 1)[-1] for r in archives)
    assert names[0] == "00000-head.xml" and names[-1] == "zzzzz-tail.xml"
    assert os.path.exists(os.path.join(out, "manifest.xml"))
