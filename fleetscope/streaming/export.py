"""Incremental enrich-and-write of findings read as a file stream.

New files landing in the findings folder are read as micro-batches; open and
reopened findings get their advisory notices (a stream-static join against
the broadcast notice index) and are written as JSON Lines.  Spark's file sink
logs the files of each micro-batch under its number, and readers go by that
log: a batch that is run again after a stop counts once, also on an object
store, where folders can't be renamed in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import storage
from fleetscope.functions.keys import host_key, is_open
from fleetscope.operators import notices as N
from fleetscope.sinks import render
from fleetscope.sources import schemas

def enriched_findings(stream: DataFrame, feed: DataFrame) -> DataFrame:
    """Open findings of a stream with ``iavm_notices`` (null on a miss)."""
    index = N.notice_index(feed)
    return N.decorate_vulnerability_notices(stream.where(is_open("status")), index).drop("lookup_key")


def start_stream_export(stream: DataFrame, feed: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        compression: str | None = None) -> StreamingQuery:
    """Start the incremental export; ``availableNow`` drains what has landed and stops."""
    writer = (enriched_findings(stream, feed).writeStream.format("json").option("path", out_dir)
              .option("timestampFormat", render.TIMESTAMP_FORMAT).option("compression", compression or "none")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has published, with the enriched findings' schema."""
    ddl = schemas.ENRICHED["vulnerabilities"]
    if not storage.exists(out_dir):
        return spark.createDataFrame([], ddl)
    return (spark.read.schema(ddl).option("mode", "FAILFAST")
            .option("timestampFormat", render.TIMESTAMP_FORMAT)
            .json(out_dir))


def export_summary(exported: DataFrame, key_length: int = 32) -> DataFrame:
    """``(_seq, id, aid, host_key, notice_count)`` of exported findings."""
    return exported.select(
        "_seq", "id", "aid", host_key("aid", key_length).alias("host_key"),
        F.coalesce(F.size("iavm_notices"), F.lit(0)).cast("int").alias("notice_count"))
