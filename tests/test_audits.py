"""Audits against plain Python over all rows, and on small rows made up for these tests."""

import datetime
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import activity, networks, quantiles, watchlist
from fleetscope.operators.software_ids import normalize_products
from fleetscope.plans import audits
from helpers import duck


def texts_in(value):
    """Every text in a record, whatever it lies in."""
    if isinstance(value, str):
        yield value
    elif isinstance(value, dict):
        for v in value.values():
            yield from texts_in(v)
    elif isinstance(value, list):
        for v in value:
            yield from texts_in(v)


def test_watchlist_equals_a_search_of_every_value(spark, odd):
    entries = [(r["seq"], (r["term"] or "").strip().lower()) for r in pq.read_table(f"{odd}/watchlist.parquet").to_pylist()]
    expected = {}
    for name in audits.SEARCHED:
        for record in pq.read_table(f"{odd}/{name}.parquet").to_pylist():
            own = "\0".join(texts_in(record)).lower()
            for seq, term in entries:
                if term and term in own:
                    n, first = expected.get((seq, name), (0, record["_seq"]))
                    expected[seq, name] = n + 1, min(first, record["_seq"])
    found = audits.search_watchlist(spark, odd).collect()
    assert {(r.seq, r.dataset): (r.records, r.first_seq) for r in found} == expected and len(found) == len(expected)


def test_terms_are_plain_text_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(watchlist, "PART_TERMS", 2)  # so that the terms take several readings
    records = spark.createDataFrame([(5, "A.c", [("x", ["BÜRO", None]), (None, None)], 7), (3, "abc", [], 7), (3, "abc", [], 7), (9, None, None, 7)],
                                    "_seq long, name string, parts array<struct<kind string, words array<string>>>, number int")
    terms = spark.createDataFrame([(1, " a.C\t"), (2, "büro"), (3, "c"), (4, "C"), (5, "buro"), (6, "7"), (7, ""), (8, None), (9, "name")],
                                  "seq long, term string")
    found = watchlist.search_watchlist(terms, {"d": records}).collect()
    assert {tuple(r) for r in found} == {(1, "d", 1, 5), (2, "d", 1, 5), (3, "d", 3, 3), (4, "d", 3, 3)}


def test_an_address_is_in_its_narrowest_network(spark):
    plan = spark.createDataFrame([(5, "10.0.0.0/8", "all"), (4, " 10.4.7.9/16 ", "first"), (6, "10.4.0.0/16", "again"), (1, "10.4.0.0/33", "x"),
                                  (2, "10.04.0.0/16", "x"), (3, None, "x"), (7, "0.0.0.0/0", None), (8, "10.4.1.1/32", "one")], "seq long, cidr string, name string")
    known = networks.read_networks(plan)
    assert {(r.network, r.name) for r in known.collect()} == {
        ("10.0.0.0/8", "all"), ("10.4.0.0/16", "first"), ("0.0.0.0/0", None), ("10.4.1.1/32", "one")}
    hosts = spark.createDataFrame([("10.4.1.1",), ("10.4.1.2",), ("10.5.0.0",), ("255.255.255.255",), ("10.4.1.256",), ("10.4.1.01",), (None,)], "address string")
    assert {tuple(r) for r in networks.narrowest_network(hosts, known).collect()} == {
        ("10.4.1.1", "10.4.1.1/32"), ("10.4.1.2", "10.4.0.0/16"), ("10.5.0.0", "10.0.0.0/8"), ("255.255.255.255", "0.0.0.0/0")}


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    at = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(a) == len(b)):] == long[at + 1:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_vendors_equal_all_pairs_compared(spark, request, scale):
    folder = request.getfixturevalue("odd" if scale == "odd" else "sf001")
    found = audits.audit_software(spark, folder).collect()
    entries = spark.read.parquet(f"{folder}/approved_software.parquet").where("product <> ''").withColumnRenamed("product", "name")
    entries = [(r.seq, r.v, r.p) for r in audits._named(entries).selectExpr("seq", "vendor v", "product p").collect()]
    for r in found:
        exact = [s for s, v, p in entries if (v, p) == (r.vendor, r.product)]
        near = [s for s, v, p in entries if p == r.product and one_apart(v, r.vendor)]
        assert (r.match, r.entry) == (("exact", min(exact)) if exact else ("near", min(near)) if near else ("none", None))
    assert len({(r.vendor, r.product) for r in found}) == len(found) and {r.match for r in found} == {"exact", "near", "none"}
    assert sum(r.installs for r in found) >= len({r[0] for r in duck(folder).sql(
        "SELECT id FROM applications WHERE id <> '' AND name IS NOT NULL").fetchall()}) * 0.9
    assert normalize_products(spark.createDataFrame([], "vendor string, name string")).count() == 0


def test_active_hosts_are_within_five_percent(spark, sf001):
    hosts = defaultdict(set)
    for name in ("vulnerabilities", "assessments"):
        for r in pq.read_table(f"{sf001}/{name}.parquet", columns=["aid", "landed_at"]).to_pylist():
            if r["aid"]:
                hosts[r["landed_at"].astimezone(datetime.timezone.utc).date()].add(r["aid"])
    found = {r.day: (r.hosts_1, r.hosts_7, r.hosts_30) for r in audits.active_hosts(spark, sf001).collect()}
    assert found.keys() == hosts.keys()
    for day, counts in found.items():
        for span, count in zip((1, 7, 30), counts):
            true = len(set().union(*(hosts.get(day - datetime.timedelta(k), ()) for k in range(span))))
            assert abs(count - true) <= 0.05 * true


def test_summaries_of_later_deliveries_are_merged(spark):
    def delivery(*rows):
        return activity.daily_hosts(spark.createDataFrame(rows, "aid string, at string").selectExpr("aid", "CAST(at AS TIMESTAMP) landed_at"))

    days = delivery(("a", "2025-01-01 01:00:00"), ("b", "2025-01-01 23:59:59"), (None, "2025-01-02 00:00:00")).union(
        delivery(("b", "2025-01-01 02:00:00"), ("c", "2025-01-01 02:00:00"), ("a", "2025-01-07 00:00:00"), ("", "2025-01-08 00:00:00")))
    assert [tuple(map(str, r)) for r in activity.active_hosts(days).orderBy("day").collect()] == [
        ("2025-01-01", "3.0", "3.0", "3.0"), ("2025-01-07", "1.0", "3.0", "3.0")]


def test_ranks_of_a_large_group(spark):
    chosen = random.Random(3)
    rows = [(g, chosen.choice([chosen.uniform(-3, 3), 1.25, -0.5])) for g in "aaab" for _ in range(chosen.randrange(30, 90))] + [(None, 4.0)]
    found = quantiles.ranked_values(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {
        "least": F.lit(1), "middle": F.floor((F.col("n") + 1) / 2), "most": F.col("n")})
    expected = Counter()
    for group in {g for g, _ in rows}:
        own = sorted(v for g, v in rows if g == group)
        expected[group, len(own), own[0], own[(len(own) + 1) // 2 - 1], own[-1]] += 1
    assert Counter(map(tuple, found.collect())) == expected
