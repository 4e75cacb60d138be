"""Predicate builders on small rows with nulls, empty strings and odd values."""

from __future__ import annotations

from fleetscope.functions import predicates as P
from fleetscope.session import sizing_conf


def kept(df, cond):
    return sorted(r["id"] for r in df.where(cond).collect())


def test_membership_and_negation(spark):
    df = spark.createDataFrame([("1", "LOW"), ("2", "HIGH"), ("3", None), ("4", "low")], "id STRING, s STRING")
    assert kept(df, P.in_set("s", ["LOW", "NONE"])) == ["1"]
    assert kept(df, P.not_in_set("s", ["LOW", "NONE"])) == ["2", "3", "4"]


def test_glob_is_literal_except_star(spark):
    df = spark.createDataFrame([("1", "srv-01"), ("2", "srv_01"), ("3", "SRV-02"), ("4", None), ("5", "srv-%x")],
                               "id STRING, h STRING")
    assert kept(df, P.glob("h", "srv-*")) == ["1", "5"]
    assert kept(df, P.glob("h", "srv_*")) == ["2"]
    assert kept(df, P.glob("h", "srv-%*")) == ["5"]


def test_glob_over_arrays_and_no_value(spark):
    df = spark.createDataFrame([("1", ["AB-CD", "x"], "m"), ("2", [], ""), ("3", None, None), ("4", ["ab-cd"], "m")],
                               "id STRING, macs ARRAY<STRING>, mac STRING")
    assert kept(df, P.glob_any("macs", "AB-*")) == ["1"]
    assert kept(df, P.no_value("mac")) == ["2", "3"]


def test_array_any_and_none(spark):
    df = spark.createDataFrame([("1", ["a", "b"]), ("2", ["c"]), ("3", None), ("4", [])], "id STRING, t ARRAY<STRING>")
    assert kept(df, P.array_any("t", ["a", "z"])) == ["1"]
    assert kept(df, P.array_none("t", ["a", "z"])) == ["2", "3", "4"]


def test_cidr(spark):
    df = spark.createDataFrame([("1", "10.1.2.3"), ("2", "10.256.0.1"), ("3", "11.0.0.1"), ("4", "::1"),
                                ("5", ""), ("6", None), ("7", "10.0.0"), ("8", " 10.0.0.1")], "id STRING, ip STRING")
    assert kept(df, P.in_cidr("ip", "10.0.0.0/8")) == ["1"]
    assert kept(df, P.in_cidr("ip", "10.1.2.0/24")) == ["1"]


def test_combined_skips_empty_clauses(spark):
    df = spark.createDataFrame([("1", True, None), ("2", False, "x"), ("3", None, "x")], "id STRING, a BOOLEAN, b STRING")
    assert kept(df, P.all_of(df["a"], None)) == ["1"]
    assert kept(df, P.any_of(df["a"], df["b"] == "x")) == ["1", "2", "3"]
    assert kept(df, P.all_of()) == ["1", "2", "3"]


def test_sizing_conf():
    conf = sizing_conf(100 * 2**40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 819200
    assert int(sizing_conf(1, cores=8)["spark.sql.shuffle.partitions"]) == 16
