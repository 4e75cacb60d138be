"""One alert for each host and known-exploited CVE, however often it is reported.

The state store remembers every pair that has been raised, without a time
limit, so its size is that of the alerts and not of the findings.  The file
sink logs the files of each micro-batch, so a batch that is run again after a
stop adds nothing, also on an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import storage
from fleetscope.functions.keys import is_open
from fleetscope.functions.text import present
from fleetscope.operators.notices import vulnerability_lookup_key

ALERT = "aid STRING, cve_id STRING"


def exposures(findings: DataFrame) -> DataFrame:
    """Distinct ``aid, cve_id`` of open findings that are known to be exploited (batch or stream)."""
    found = findings.where(is_open("status") & F.col("cve.is_cisa_kev") & present("aid"))
    return found.select("aid", vulnerability_lookup_key().alias("cve_id")).where(present("cve_id")).dropDuplicates()


def start_exposure_alerts(findings: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start raising alerts into a Parquet folder; ``available_now`` drains what has landed and stops."""
    writer = exposures(findings).writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    if not storage.exists(out_dir):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(out_dir)
