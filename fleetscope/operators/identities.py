"""Host IDs that are one machine, although it enrolled again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import blank_to_null, present
from fleetscope.operators.components import components
from fleetscope.session import written


def link_host_identities(hosts: DataFrame) -> DataFrame:
    """``host_id, machine_id, host_ids, agents``: one row for each host ID.

    Host IDs that had an agent in common are one machine, also through others.
    ``machine_id`` is its smallest host ID; ``host_ids`` and ``agents`` count its
    different IDs.  An agent links its hosts to the smallest of them, so one that
    is on very many hosts gives as many links and not all pairs.
    """
    seen = written(hosts.where(present("id")).select("id", blank_to_null(F.col("aid")).alias("aid")).distinct(), "host-agents")
    agents = written(seen.where("aid IS NOT NULL").groupBy("aid").agg(F.min("id").alias("first")), "agents")
    roots = components(seen.join(agents, "aid").select(F.col("id").alias("a"), F.col("first").alias("b")))
    machines = written(seen.select("id").distinct().join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("host_id"), F.coalesce("root", "id").alias("machine_id")), "machines")
    sizes = machines.groupBy("machine_id").agg(F.count("*").alias("host_ids"))
    agent_counts = agents.join(machines, F.col("first") == F.col("host_id")).groupBy("machine_id").agg(
        F.count("*").alias("agents"))
    return machines.join(sizes, "machine_id").join(agent_counts, "machine_id", "left").select(
        "host_id", "machine_id", "host_ids", F.coalesce("agents", F.lit(0)).cast("bigint").alias("agents"))
