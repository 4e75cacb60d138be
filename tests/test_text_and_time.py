"""Text and time helpers: Unicode trimming like Python's str.strip, XML text cleaning, run times."""

from __future__ import annotations

from fleetscope.functions.keys import host_key, safe_path_name
from fleetscope.functions.text import XML_ILLEGAL_CHARS, strip, xml_clean, xml_tag
from fleetscope.functions.timestamps import epoch_seconds, is_iso_date_time, iso_text


def test_strip_matches_python(spark):
    samples = ["  a b  ", " x ", "\t\ny\r\x1f", "", "z", "　全角　"]
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "s STRING")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == [s.strip() for s in samples] + [None]


def test_xml_cleaning(spark):
    df = spark.createDataFrame([("a\x00b\x08c\td\ne\x85f\x9fg\x7f",)], "s STRING")
    assert df.select(xml_clean("s")).first()[0] == "abc\td\ne\x85fg"
    assert "\x85" not in XML_ILLEGAL_CHARS and "\t" not in XML_ILLEGAL_CHARS
    assert xml_tag("2nd field") == "_2nd_field" and xml_tag("CAT I") == "CAT_I"


def test_iso_checks(spark):
    values = ["2025-01-01T00:00:00Z", "2025-01-01T00:00:00.5+05:30", "2025-01-01 00:00:00Z",
              "2025-01-01T00:00Z", "2025-13-01T00:00:00Z", "yesterday"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    assert [r[0] for r in df.select(is_iso_date_time("v")).collect()] == [True, True, False, False, False, False]


def test_run_time_helpers():
    assert epoch_seconds("2026-06-09T00:00:00+00:00") == 1780963200
    assert iso_text("2026-06-09T02:00:00+02:00") == "2026-06-09T00:00:00Z"


def test_host_keys_and_safe_names(spark):
    df = spark.createDataFrame([("a" * 40,), ("",), (None,), ("../x",)], "aid STRING")
    assert [r[0] for r in df.select(host_key("aid")).collect()] == ["a" * 32, "_no_aid", "_no_aid", "../x"]
    assert safe_path_name("../x") == "..%2Fx" and safe_path_name("..") == "%2E%2E"
