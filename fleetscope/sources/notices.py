"""The advisory notice feed: notice -> CVE cross-reference and feed metadata.

The feed lands either as a table (one row per notice with its CVE list) or as
XML documents; both become the same flat cross-reference, one row per notice
and listed CVE, carrying the document order (``seq`` then list position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.text import strip

XREF_COLUMNS = ["seq", "pos", "cve_id", "number", "severity", "title"]

# Schema of one <notice> element of the XML cross-reference feed.
NOTICE_XML_SCHEMA = (
    "_id STRING, _number STRING, _severity STRING, _title STRING, "
    "cvelist STRUCT<cve: ARRAY<STRING>>"
)


def read_notice_xref(feed: DataFrame) -> DataFrame:
    """One row per notice and CVE: trimmed, blanks dropped, repeats kept, nulls as ''."""
    exploded = feed.select(
        "seq", F.posexplode("cves").alias("pos", "raw_cve"),
        F.coalesce("number", F.lit("")).alias("number"),
        F.coalesce("severity", F.lit("")).alias("severity"),
        F.coalesce("title", F.lit("")).alias("title"),
    )
    return (exploded.withColumn("cve_id", strip("raw_cve"))
            .where(F.col("cve_id").isNotNull() & (F.col("cve_id") != ""))
            .select(*XREF_COLUMNS))


def read_notice_metadata(feed: DataFrame) -> DataFrame:
    """Per feed file, its trimmed generation date, or null when absent or blank."""
    return (feed.groupBy("feed_file")
            .agg(F.max(F.nullif(strip("date_generated"), F.lit(""))).alias("date_generated")))


def read_notice_feed_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read XML feed files into the feed table's shape (namespace prefixes ignored).

    ``seq`` increases with the position inside each file; order notices of several
    files by ``(feed_file, seq)``.
    """
    notices = (spark.read.format("xml").option("rowTag", "notice")
               .option("ignoreNamespace", "true").schema(NOTICE_XML_SCHEMA).load(path)
               .withColumn("feed_file", F.col("_metadata.file_path")))
    ordered = notices.withColumn("_row", F.monotonically_increasing_id())
    return ordered.select(
        F.col("_row").alias("seq"), "feed_file", F.lit(None).cast("string").alias("date_generated"),
        F.col("_id").alias("notice_id"), F.col("_number").alias("number"),
        F.col("_severity").alias("severity"), F.col("_title").alias("title"),
        F.coalesce(F.col("cvelist.cve"), F.array().cast("array<string>")).alias("cves"))


def read_notice_metadata_xml(spark: SparkSession, path: str) -> DataFrame:
    """Trimmed ``metaData/dateGenerated`` of each XML feed file, when present."""
    meta = (spark.read.format("xml").option("rowTag", "metaData").option("ignoreNamespace", "true")
            .schema("dateGenerated STRING").load(path).withColumn("feed_file", F.col("_metadata.file_path")))
    return read_notice_metadata(meta.withColumnRenamed("dateGenerated", "date_generated"))
