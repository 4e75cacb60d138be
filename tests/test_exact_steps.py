"""Steps that must happen once, completely or strictly, on rows made up for each test."""

from __future__ import annotations

import glob
import json
import os

import pytest

from fleetscope import storage
from fleetscope.functions import predicates as P
from fleetscope.functions.timestamps import parse_instant
from fleetscope.plans import lookups, reports, selections
from fleetscope.sinks import fanout


def test_records_are_delivered_once_per_call(spark, tmp_path):
    class Appended(fanout.RecordDestination):
        """Adds a line to a file for each record it gets."""

        def write_batch(self, records):
            with open(path, "a", encoding="utf-8") as out:
                out.write("x\n" * len(records))

    path = str(tmp_path / "delivered")
    report = fanout.write_custom({"things": spark.range(10)}, Appended())
    assert os.path.getsize(path) == 20
    for _ in range(2):
        assert [tuple(r) for r in report.collect()] == [("things", 10)]
    assert os.path.getsize(path) == 20


def test_dates_and_addresses_are_read_strictly(spark):
    rows = spark.createDataFrame([("12:30",), ("2026-02-03T04:05:06Z",), ("soon",), ("",), (None,)], "t STRING")
    assert [r[0] is not None for r in rows.select(parse_instant("t")).collect()] == [False, True, False, False, False]
    rows = spark.createDataFrame([("10.1.2.3",), ("10.1.2.3\n",), ("10.1.2",)], "a STRING")
    assert [r[0] for r in rows.select(P.in_cidr("a", "10.0.0.0/8")).collect()] == [True, False, False]


def test_unknown_group_names_select_nothing(spark, sf0001, monkeypatch):
    monkeypatch.setattr(selections, "SCOPE_GROUP_NAMES", ["no such group"])
    monkeypatch.setattr(selections, "SCOPE_TAGS", [])
    assert selections.scope_hosts(spark, sf0001).count() == 0


def test_jobs_write_their_counts(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(lookups.session, "new_run_dir", lambda spark, job: str(tmp_path / job))
    for job, flag in ((lookups.decorate_aid, "matched"), (lookups.strip_compliance_mappings, "changed")):
        found = job(spark, sf0001)
        report = json.loads(storage.read_text(str(tmp_path / job.__name__ / "report.json")))
        assert report == {"rows": found.count(), flag: found.where(flag).count()}
    reports.ingest_api_pages(spark, sf0001)
    pages = spark.read.parquet(str(tmp_path / "ingest_api_pages" / "errors"))
    failed = spark.read.parquet(str(tmp_path / "ingest_api_pages" / "failed_datasets"))
    assert pages.count() >= failed.count() > 0
    assert pages.select("dataset").distinct().count() == failed.count()


def test_stores_that_only_spark_reads(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.made-up.link./in", f"file://{tmp_path}")
    (tmp_path / "a.txt").write_text("x")
    assert storage.exists("viewfs://made-up/in/a.txt") and storage.is_file("viewfs://made-up/in/a.txt")
    assert storage.list_dir("viewfs://made-up/in") == ["a.txt"] and not storage.exists("viewfs://made-up/in/b")


def test_attempts_that_are_repeated_or_fail_deliver_nothing_twice(spark, tmp_path):
    import pyarrow as pa
    from pyspark.sql import functions as F

    folder, report = str(tmp_path / "out"), str(tmp_path / "report.json")
    writer = fanout.DeliveryWriter(lambda: fanout.JsonLinesFolder(folder), "things", 2, report)
    batches = [pa.RecordBatch.from_pydict({"id": [1, 2, 3]})]
    attempts = []
    for number in (1, 2):  # the same partition twice, as after a lost executor
        class Numbered(fanout.JsonLinesFolder):
            def open(self, dataset, partition_id, attempt, number=number):
                super().open(dataset, partition_id, number)
        writer.make = lambda kind=Numbered: kind(folder)
        attempts.append(writer.write(iter(batches)))
    writer.commit(attempts[1:])
    assert [p.read_text().count("\n") for p in (tmp_path / "out" / "things").iterdir()] == [3]

    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up for this test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        fanout.write_custom({"others": broken}, fanout.JsonLinesFolder(folder))
    assert not (tmp_path / "out" / "others").exists()
    found = fanout.write_custom({"others": spark.range(0, 100, 1, 4)}, fanout.JsonLinesFolder(folder)).first()
    assert (found.dataset, found.records) == ("others", 100)
    assert sum(p.read_text().count("\n") for p in (tmp_path / "out" / "others").iterdir()) == 100
