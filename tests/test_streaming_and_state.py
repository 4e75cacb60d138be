"""Streams restarted from their checkpoint end equal to the batch result; merges are idempotent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.keys import host_key, is_open
from fleetscope.operators import current_state as C
from fleetscope.sources.tables import read_table, stream_table
from fleetscope.streaming import counters as SC
from fleetscope.streaming import export as SE
from helpers import rows


def land_in_slices(df, folder: str, slices: int) -> list[str]:
    """Write ``df`` as ``slices`` parquet folders split by ``_seq`` (landing order)."""
    bounds = df.agg(F.min("_seq"), F.max("_seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + slices - 1) // slices
    paths = []
    for i in range(slices):
        part = df.where((F.col("_seq") >= lo + i * step) & (F.col("_seq") < lo + (i + 1) * step))
        path = os.path.join(folder, f"slice-{i:02d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def publish_slice(src: str, table_dir: str) -> None:
    os.makedirs(table_dir, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(table_dir, f"{os.path.basename(src)}-{f}"))


@pytest.fixture()
def landing(spark, sf001, tmp_path):
    """A landing folder for findings and assessments, filled slice by slice by the test."""
    stage = tmp_path / "stage"
    vul = land_in_slices(read_table(spark, sf001, "vulnerabilities"), str(stage / "v"), 3)
    ass = land_in_slices(read_table(spark, sf001, "assessments"), str(stage / "a"), 3)
    return str(tmp_path / "landed"), vul, ass


def test_stream_export_restart_equals_batch(spark, sf001, landing, tmp_path):
    landed, vul, _ = landing
    feed = read_table(spark, sf001, "notice_feed")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, path in enumerate(vul):
        publish_slice(path, os.path.join(landed, "vulnerabilities.parquet"))
        q = SE.start_stream_export(stream_table(spark, landed, "vulnerabilities"), feed, out, ckpt)
        q.awaitTermination()
    # A restart with nothing new adds nothing.
    SE.start_stream_export(stream_table(spark, landed, "vulnerabilities"), feed, out, ckpt).awaitTermination()
    streamed = SE.export_summary(SE.read_stream_export(spark, out))
    batch = SE.export_summary(SE.enriched_findings(read_table(spark, sf001, "vulnerabilities"), feed))
    assert rows(streamed) == rows(batch)
    assert streamed.count() == read_table(spark, sf001, "vulnerabilities").where(is_open("status")).count()


def test_a_batch_that_runs_again_counts_once(spark, sf0001, tmp_path):
    feed, findings = read_table(spark, sf0001, "notice_feed"), stream_table(spark, sf0001, "vulnerabilities")
    assessments = stream_table(spark, sf0001, "assessments")
    exported, counted = str(tmp_path / "exported"), str(tmp_path / "counted")

    def run():
        SE.start_stream_export(findings, feed, exported, str(tmp_path / "c1")).awaitTermination()
        SC.start_host_counters(findings, assessments, feed, counted, str(tmp_path / "c2")).awaitTermination()
        return rows(SE.export_summary(SE.read_stream_export(spark, exported))), rows(SC.current_counters(spark, counted))

    before = run()
    for name in ("c1", "c2"):  # as if stopped after the write and before the batch was marked as done
        for mark in ("0", ".0.crc"):
            os.remove(tmp_path / name / "commits" / mark)
    assert run() == before


def test_host_counters_restart_equals_batch(spark, sf001, landing, tmp_path):
    landed, vul, ass = landing
    feed = read_table(spark, sf001, "notice_feed")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for v, a in zip(vul, ass):
        publish_slice(v, os.path.join(landed, "vulnerabilities.parquet"))
        publish_slice(a, os.path.join(landed, "assessments.parquet"))
        SC.start_host_counters(stream_table(spark, landed, "vulnerabilities"),
                               stream_table(spark, landed, "assessments"), feed, out, ckpt).awaitTermination()
    current = SC.current_counters(spark, out)
    batch = SC.host_counters(SC.counter_pairs(read_table(spark, sf001, "vulnerabilities"),
                                              read_table(spark, sf001, "assessments"), feed))
    assert rows(current) == rows(batch)
    per_dataset = {r["kind"]: r["n"] for r in current.groupBy("kind").agg(F.sum("records").alias("n")).collect()}
    assert per_dataset["assessments"] == read_table(spark, sf001, "assessments").count()
    assert host_key is not None


def test_merge_is_idempotent_and_split_invariant(spark, sf001, tmp_path):
    vulns = read_table(spark, sf001, "vulnerabilities")
    cols = ["id", "aid", "status", "_seq"]
    once = C.merge_latest(spark, str(tmp_path / "one"), vulns, columns=cols)
    again = C.merge_latest(spark, str(tmp_path / "one"), vulns, columns=cols)
    assert rows(once) == rows(again)
    table = str(tmp_path / "split")
    bounds = sorted(r[0] for r in vulns.select("_seq").distinct().collect())
    cut1, cut2 = bounds[len(bounds) // 3], bounds[2 * len(bounds) // 3]
    for lo, hi in ((None, cut1), (cut1, cut2), (cut2, None)):
        part = vulns
        if lo is not None:
            part = part.where(F.col("_seq") >= lo)
        if hi is not None:
            part = part.where(F.col("_seq") < hi)
        split = C.merge_latest(spark, table, part, columns=cols)
    assert rows(split) == rows(once)
    assert once.count() == vulns.where(F.col("id").isNotNull() & (F.col("id") != "")).select("id").distinct().count()


def test_twelve_records_in_batches_of_five(spark, sf0001, tmp_path):
    from fleetscope.sources import schemas
    feed = read_table(spark, sf0001, "notice_feed")
    landed = tmp_path / "landing" / "vulnerabilities.parquet"
    rows_ = [{"id": f"v{i}", "aid": f"a{i % 3}", "status": "open", "_seq": i, "vulnerability_id": "CVE-0000-0000"}
             for i in range(12)]
    empty = spark.createDataFrame([], schemas.TABLES["vulnerabilities"])
    for n, chunk in enumerate((rows_[:5], rows_[5:10], rows_[10:])):
        part = spark.createDataFrame(chunk, "id STRING, aid STRING, status STRING, _seq BIGINT, vulnerability_id STRING")
        full = empty.unionByName(part, allowMissingColumns=True)
        full.coalesce(1).write.parquet(str(tmp_path / "stage" / f"s{n}"))
        publish_slice(str(tmp_path / "stage" / f"s{n}"), str(landed))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = SE.start_stream_export(stream_table(spark, str(tmp_path / "landing"), "vulnerabilities", 1), feed, out, ckpt)
    q.awaitTermination()
    logged = [b for b in os.listdir(os.path.join(out, "_spark_metadata")) if b.isdigit()]
    assert len(logged) == 3
    lines = sum(len(open(os.path.join(out, f)).read().splitlines()) for f in os.listdir(out) if f.endswith(".json"))
    assert lines == 12
