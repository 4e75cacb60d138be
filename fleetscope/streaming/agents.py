"""Installed software with its host's current agent, whichever of the two arrives first.

Each host has a state of its own: its agent, from its newest delivery, and the
software on it. Software that arrives is written with the agent known by then;
when the agent arrives or changes, all software of the host is written again. Every
row carries the landing numbers that it comes from, so the newest one of each
program is the current one, in whatever order and portions both streams came.

State grows with hosts and programs, not with deliveries. Software without a host
needs none and passes by, so it never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetscope import storage
from fleetscope.functions.text import missing, present
from fleetscope.session import ship_package

UPDATE = "id STRING, _seq BIGINT, host_id STRING, aid STRING, _host_seq BIGINT"
#: The agent of a host and the delivery that it is from; ids, landing numbers and own agents of its software.
STATE = "aid STRING, host_seq BIGINT, ids ARRAY<STRING>, seqs ARRAY<BIGINT>, aids ARRAY<STRING>"
NO_HOST = -1


def _on_one_host(key: tuple, portions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a host's new deliveries, and write what they change."""
    aid, host_seq, *lists = state.get if state.exists else (None, NO_HOST, [], [], [])
    software = {i: (seq, own) for i, seq, own in zip(*lists)}
    agent, changed = (aid, host_seq), set()
    for rows in portions:
        for i, seq, own in zip(rows["id"], rows["_seq"], rows["aid"]):
            if i is None:
                if seq > host_seq:
                    aid, host_seq = own, seq
            elif i not in software or seq > software[i][0]:
                software[i] = (int(seq), own)
                changed.add(i)
    if (aid, host_seq) != agent:
        changed = software
    state.update((aid, int(host_seq), list(software), [seq for seq, _ in software.values()], [own for _, own in software.values()]))
    if changed:
        yield pd.DataFrame([(i, software[i][0], key[0], software[i][1] if host_seq == NO_HOST else aid, host_seq) for i in changed],
                           columns=["id", "_seq", "host_id", "aid", "_host_seq"])


def agent_updates(applications: DataFrame, hosts: DataFrame) -> DataFrame:
    """Streams of software and of hosts to a stream of ``UPDATE`` rows."""
    ship_package(applications.sparkSession)
    software = applications.where(present("id")).select("id", "_seq", F.col("host.id").alias("host_id"), "aid")
    agents = hosts.where(present("id") & present("aid")).select(F.lit(None).cast("string").alias("id"), "_seq", F.col("id").alias("host_id"), "aid")
    placed = software.where(present("host_id")).unionByName(agents).groupBy("host_id").applyInPandasWithState(
        _on_one_host, UPDATE, STATE, "append", GroupStateTimeout.NoTimeout)
    return placed.unionByName(software.where(missing("host_id")).withColumn("_host_seq", F.lit(NO_HOST).cast("long")))


def start_software_agents(applications: DataFrame, hosts: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing updates to a Parquet folder; ``available_now`` drains what has landed and stops."""
    writer = agent_updates(applications, hosts).writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_software(spark: SparkSession, out_dir: str) -> DataFrame:
    """``id, _seq, host_id, aid`` of each program as of all deliveries so far."""
    if not storage.exists(out_dir):
        return spark.createDataFrame([], UPDATE).drop("_host_seq")
    last = F.max_by(F.struct("_seq", "host_id", "aid"), F.struct("_seq", "_host_seq"))
    return spark.read.schema(UPDATE).parquet(out_dir).groupBy("id").agg(last.alias("_last")).select("id", "_last.*")
