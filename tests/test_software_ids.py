"""CPE names, worked out by hand for each rule."""

from __future__ import annotations

import pytest

from fleetscope.functions import cpe as C
from fleetscope.operators import software_ids as S

APP_DDL = "id STRING, vendor STRING, name STRING, version STRING, _seq BIGINT"


def frame(spark, rows):
    return spark.createDataFrame(rows, APP_DDL)


@pytest.mark.parametrize("raw,expected", [("c++", r"c\+\+"), ("a:b", r"a\:b"), ("python3.11", "python3.11"),
                                          ("-", "-"), ("", "*")])
def test_escape_cases(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v STRING")
    assert df.select(C.escape_component("v").alias("e")).first()["e"] == expected


def test_escape_is_not_idempotent(spark):
    df = spark.createDataFrame([("c++",)], "v STRING")
    twice = df.select(C.escape_component(C.escape_component("v")).alias("e")).first()["e"]
    assert twice == r"c\\\+\\\+"


def test_format_and_modes(spark):
    df = spark.createDataFrame([("", "curl", "7.88.1")], "v STRING, p STRING, ver STRING")
    assert df.select(C.format_cpe("v", "p", "ver").alias("c")).first()["c"] == "cpe:2.3:a:*:curl:7.88.1:*:*:*:*:*:*:*"
    raw = S.decorate_cpe_raw(frame(spark, [("a", "Acme Inc", "My Tool", "2.0", 1),
                                           ("b", None, "  ", "1", 2),
                                           ("c", "Acme", "Tool", "1.2+B", 3)])).orderBy("_seq").collect()
    assert raw[0]["cpe"] == "cpe:2.3:a:acme_inc:my_tool:2.0:*:*:*:*:*:*:*"
    assert raw[0]["cpe_match_type"] == "generated"
    assert raw[1]["cpe"] is None and raw[1]["cpe_match_type"] is None
    assert raw[2]["cpe"] == r"cpe:2.3:a:acme:tool:1.2\+B:*:*:*:*:*:*:*"


def test_vendor_override_follows_product_alias(spark):
    out = S.decorate_cpe_normalized(frame(spark, [("a", "Microsoft", "Chrome Installer", "1", 1)])).first()
    assert out["cpe"] == "cpe:2.3:a:google:chrome_installer:1:*:*:*:*:*:*:*"


# Worked out by hand, one rule after the other: vendor, name and version to their normal forms.
@pytest.mark.parametrize("given,expected", [
    (("Umbrella Ltd.", "Hive 3", "3"), ("umbrella", "hive", "3")),  # legal form; trailing number
    (("Soylent and/or its affiliates", "Green", None), ("soylent", "green", "*")),
    (("Tyrell <sales@tyrell.example>", "Nexus (deadbeef)", " 6 "), ("tyrell", "nexus", "6")),  # address; hash in brackets
    (("Ana Ruiz <ana@lists.ubuntu.com>", "libfoo-dev", "1+git"), ("", "libfoo", "1")),  # maintainer line, so a package
    (("Palo Alto Networks", "Global Protect", "+x"), ("paloaltonetworks", "globalprotect", "*")),  # both aliases
    (("CrowdStrike Inc", "Falcon Sensor", "7"), ("crowdstrike", "falcon", "7")),
    (("Wonka", "Mixer - 4.2 rc1", "4.2"), ("wonka", "mixer", "4.2")),  # version after a dash
    (("Wonka", "Mixer.app", "1"), ("wonka", "mixer.app", "1")),  # only one vendor's names lose it
    (("SUSE", "rubygem-rake-doc", "13"), ("suse", "rake", "13")),  # prefix and suffix of packages
    (("Docker", "engine-arm64", "1"), ("docker", "engine", "1")),
    (("Wonka", "engine-arm64", "1"), ("wonka", "engine-arm64", "1")),
    (("(none)", "Hooli Box (beta, x86)", "9+1+2"), ("", "hooli_box", "9")),
    ((None, "Nucleus_v3.2.1", None), ("", "nucleus", "*")),
    (("Pied Piper, LLC.", None, "+"), ("pied_piper", "", "*")),
])
def test_rules_by_hand(spark, given, expected):
    vendor, name, version = given
    row = S.normalize_versions(S.normalize_products(frame(spark, [("a", vendor, name, version, 1)]), vendor_out="vendor_norm")).first()
    assert (row["vendor_norm"], row["product_norm"], row["version_norm"]) == expected


def test_alias_tables_are_parameters(spark):
    df = frame(spark, [("a", "Initech LLC", "TPS Reports", "1", 1), ("b", "Microsoft", "Chrome", "2", 2)])
    out = {r["id"]: r["cpe"] for r in S.decorate_cpe_normalized(
        df, vendor_aliases={"initech": "initech_corp"}, product_aliases={("initech_corp", "tps_reports"): "tps"},
        overrides={}).collect()}
    assert out["a"] == "cpe:2.3:a:initech_corp:tps:1:*:*:*:*:*:*:*"
    assert out["b"] == "cpe:2.3:a:microsoft:chrome:2:*:*:*:*:*:*:*"
