"""Records from whole columns against Arrow's own conversion."""

from datetime import datetime, timezone

import pyarrow as pa

from fleetscope.functions.records import records

SCHEMA = pa.schema([
    ("n", pa.int64()), ("x", pa.float64()), ("ok", pa.bool_()), ("text", pa.string()), ("at", pa.timestamp("us", "UTC")),
    ("apps", pa.list_(pa.struct([("id", pa.string()), ("ids", pa.list_(pa.int32()))]))),
    ("host", pa.struct([("tags", pa.list_(pa.string())), ("at", pa.timestamp("us", "UTC"))])), ("counts", pa.map_(pa.string(), pa.int64()))])
AT = datetime(2025, 12, 1, 7, 30, 0, 5, timezone.utc)
ROW = {"n": 2**60 + 1, "x": 0.5, "ok": True, "text": "é", "at": AT, "apps": [{"id": "a", "ids": [1, None]}, None, {"id": None, "ids": None}],
       "host": {"tags": ["x", None], "at": AT}, "counts": [("a", 1)]}


def test_records_are_those_of_arrow():
    batch = pa.RecordBatch.from_pylist([ROW, {}, {**ROW, "apps": [], "host": {}}, ROW, ROW], schema=SCHEMA)
    for start, length in ((0, 5), (1, 2), (3, 2), (4, 0)):
        part = batch.slice(start, length)
        assert repr(records(part)) == repr(part.to_pylist())

