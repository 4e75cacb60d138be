"""Software and hosts that arrive in any order, on small deliveries made up for this test."""

import random

from fleetscope.streaming import agents

SOFTWARE = "id string, _seq long, host struct<id string>, aid string"
HOSTS = "id string, aid string, _seq long"


def test_any_order_and_any_portions_end_alike(spark, tmp_path):
    software = [("p1", 1, ("h1",), None), ("p2", 2, ("h1",), "own"), ("p1", 7, ("h2",), "old"), ("p3", 3, None, "alone"), ("p4", 4, ("",), None),
                ("p5", 5, ("h9",), "own"), ("p5", 5, ("h9",), "own"), ("", 6, ("h1",), None), (None, 8, ("h1",), None), ("p6", 9, ("h1",), None)]
    hosts = [("h1", "a1", 1), ("h1", "a2", 5), ("h1", None, 6), ("h2", "b1", 2), ("", "c", 3), ("h1", "a0", 0), ("h2", "b1", 2)]
    expected = {("p1", 7, "h2", "b1"), ("p2", 2, "h1", "a2"), ("p3", 3, None, "alone"), ("p4", 4, "", None), ("p5", 5, "h9", "own"), ("p6", 9, "h1", "a2")}
    for seed in range(3):
        deliveries = [("software", r) for r in software] + [("hosts", r) for r in hosts]
        random.Random(seed).shuffle(deliveries)
        base = str(tmp_path / str(seed))
        # Each portion lands while the stream is stopped, and the stream goes on from its checkpoint.
        for at in range(0, len(deliveries), 6):
            for name, schema in (("software", SOFTWARE), ("hosts", HOSTS)):
                rows = [r for kind, r in deliveries[at:at + 6] if kind == name]
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
            streams = [spark.readStream.schema(schema).parquet(f"{base}/{name}") for name, schema in (("software", SOFTWARE), ("hosts", HOSTS))]
            agents.start_software_agents(*streams, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        assert {tuple(r) for r in agents.current_software(spark, f"{base}/out").collect()} == expected
