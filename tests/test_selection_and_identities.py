"""Host identities, alerts, export rules, and a caller's own selection, on rows made up for these tests."""

import json

import pytest

from fleetscope.operators import enrich as E
from fleetscope.operators.components import components
from fleetscope.operators.identities import link_host_identities
from fleetscope.operators.validate import validate_export
from fleetscope.streaming.alerts import read_alerts, start_exposure_alerts


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(1, 1), (3, 2), (2, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 2: 2, 3: 2}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_hosts_that_shared_an_agent_are_one_machine(spark):
    chain = [row for i in range(30) for row in ((f"h{i:02}", f"x{i}"), (f"h{i + 1:02}", f"x{i}"))]
    shared = [(f"s{i:03}", "everywhere") for i in range(200)]
    alone = [("x1", None), ("z", ""), ("z", ""), (None, "x1"), ("", "x2"), ("everywhere", "own")]  # IDs that read like agents
    found = {r.host_id: r[1:] for r in link_host_identities(spark.createDataFrame(chain + shared + alone, "id string, aid string")).collect()}
    assert found == {**{f"h{i:02}": ("h00", 31, 30) for i in range(31)}, **{f"s{i:03}": ("s000", 200, 1) for i in range(200)},
                     "x1": ("x1", 1, 0), "z": ("z", 1, 0), "everywhere": ("everywhere", 1, 1)}
    assert link_host_identities(spark.createDataFrame([], "id string, aid string")).collect() == []


def test_an_alert_is_raised_once_across_restarts(spark, tmp_path):
    schema = "aid string, vulnerability_id string, status string, cve struct<id:string,is_cisa_kev:boolean>"
    landing, alerts, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    deliveries = [
        [("a", "CVE-1", "Open", ("x", True)), ("a", "", "reopen", ("CVE-1", True)), ("b", None, "open", (None, True))],
        [("a", "CVE-1", "closed", ("x", True)), ("b", "CVE-1", "open", ("x", True)), ("", "CVE-1", "open", ("x", True))],
        [("a", "CVE-1", "open", ("x", True)), ("a", "CVE-2", "open", ("x", False)), ("a", "CVE-3", "open", None)],
    ]
    seen = []
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            start_exposure_alerts(spark.readStream.schema(schema).parquet(landing), alerts, checkpoint).awaitTermination()
        seen.append(sorted(tuple(r) for r in read_alerts(spark, alerts).collect()))
    assert seen == [[("a", "CVE-1")], [("a", "CVE-1"), ("b", "CVE-1")], [("a", "CVE-1"), ("b", "CVE-1")]]
    assert read_alerts(spark, str(tmp_path / "nothing")).collect() == []


def test_rules_of_exported_records(spark):
    def broken(dataset, *lines):
        table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_number int, line string")
        return sorted(tuple(r)[1:] for r in validate_export(table, dataset).collect())

    assert broken("applications", '{"cpe":"cpe:2.3:o:a:b"}', '{"cpe":"cpe:2.3:x:a"}', '{"cpe":""}', "{}", '{"cpe":" cpe:2.3:a:"}') == [
        (1, "cpe", "pattern"), (4, "cpe", "pattern")]
    assert broken("host_map", '{"_host_map_id":"1","cid":"2","aid":"3"}', '{"_host_map_id":"1","cid":null,"aid":"","more":1}', "no json") == [
        (1, "aid", "required"), (1, "cid", "required"), (1, "more", "additional"),
        (2, "_host_map_id", "required"), (2, "aid", "required"), (2, "cid", "required")]
    times = ["2026-01-31T10:00:00Z", "2026-01-31T10:00:00.5+02:00", "2026-01-31T10:00Z", "2026-02-31T10:00:00Z", "2026-01-31T10:00:00Z\n"]
    assert broken("manifest", *[json.dumps({"generated_at": t, "counts": {}}) for t in times], '{"generated_at":"2026-01-31T10:00:00Z"}') == [
        *((i, "generated_at", "date-time") for i in (2, 3, 4)), (5, "counts", "required")]


def test_a_group_is_found_by_its_name_as_stored(spark):
    groups = spark.createDataFrame([("1", "Lab"), ("2", " Lab"), ("3", "lab"), ("4", "Lab"), ("5", None)], "id string, name string")
    assert sorted(r.id for r in E.host_group_ids(groups, " Lab\t").collect()) == ["1", "4"]


def test_latest_details_of_a_host(spark):
    hosts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, _seq long")
    facets = spark.createDataFrame([("a", ["old"], 1), ("a", ["new"], 2), (None, ["lost"], 3)], "id string, risk_factors array<string>, _seq long")
    found = E.with_host_facets(hosts, facets, ["risk_factors"])
    assert {r._seq: r.risk_factors for r in found.collect()} == {1: ["new"], 2: ["new"], 3: None, 4: None}
    assert E.with_host_facets(hosts, facets, []) is hosts
