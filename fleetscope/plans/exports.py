"""Ready-made export jobs: write the inventory and report what was written.

Each function takes ``(spark, data_dir)``, writes into a fresh folder under
the session's output root (``spark.fleetscope.output.dir``, else the shared
checkpoint folder) and returns a small DataFrame describing the output.  The
counts come from the writes themselves (observed metrics) or from reading the
written files back, never from the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetscope import session, storage
from fleetscope.functions.keys import is_open
from fleetscope.functions.text import present
from fleetscope.operators import enrich as E
from fleetscope.operators import notices as N
from fleetscope.operators import transforms as T
from fleetscope.plans.inventory import (DEFAULT_RUN_TIME, EnrichOptions, Inventory, enrich, observed_counts, run_metadata,
                                        scoped_datasets)
from fleetscope.plans.inventory import export_inventory as run_export
from fleetscope.plans.lookups import XREF_SQL
from fleetscope.sinks import by_host, document, fanout, flat, refresh, render
from fleetscope.sources.tables import read_table, stream_table
from fleetscope.streaming import agents
from fleetscope.streaming import alerts as SA
from fleetscope.streaming import counters as SC
from fleetscope.streaming import export as SE

RUN_TIME = DEFAULT_RUN_TIME
#: Records repeat field names and notices, so their text is many times larger than the tables they come from.
COMPRESSION = "gzip"
# Upper bound on landed files per micro-batch, so a backlog is drained in bounded batches.
FILES_PER_TRIGGER = 1000
SCOPE_GROUP_NAMES = ["Cloud Lab", "Finance"]
SCOPE_TAGS = ["prod"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _raw_facts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: _t(spark, data_dir, n) for n in ("applications", "vulnerabilities", "assessments")}


def _hits(inv: Inventory) -> DataFrame:
    """Notice hits per host key from the scanned findings and assessments (their decorations are not needed)."""
    return N.host_notice_summary(inv.vulnerabilities, inv.assessments, inv.notice_feed, open_only=False)


# Reference SQL (DuckDB) for the counts the exports must report.
OPEN_SQL = "lower(status) IN ('open', 'reopen')"
HOST_MAP_COUNT_SQL = "SELECT count(DISTINCT id) FROM hosts WHERE id <> '' AND aid <> ''"
EXPORT_COUNTS_SQL = f"""
SELECT 'applications' AS dataset, count(*) AS records FROM applications
UNION ALL SELECT 'vulnerabilities', count(*) FROM vulnerabilities WHERE {OPEN_SQL}
UNION ALL SELECT 'assessments', count(*) FROM assessments
UNION ALL SELECT 'host_map', ({HOST_MAP_COUNT_SQL})
"""
RAW_COUNTS_SQL = """
SELECT 'applications' AS dataset, count(*) AS records FROM applications
UNION ALL SELECT 'vulnerabilities', count(*) FROM vulnerabilities
UNION ALL SELECT 'assessments', count(*) FROM assessments
"""
BY_HOST_ROWS_SQL = f"""
WITH m AS (SELECT id AS hid, arg_max_null(aid, _seq) AS maid FROM hosts
           WHERE id IS NOT NULL AND id <> '' AND aid IS NOT NULL AND aid <> '' GROUP BY id),
rows AS (
  SELECT 'applications' AS dataset, CASE WHEN m.hid IS NOT NULL THEN m.maid ELSE a.aid END AS aid
  FROM applications a LEFT JOIN m ON a.host.id = m.hid
  UNION ALL SELECT 'vulnerabilities', aid FROM vulnerabilities WHERE {OPEN_SQL}
  UNION ALL SELECT 'assessments', aid FROM assessments)
SELECT CASE WHEN aid IS NULL OR aid = '' THEN '_no_aid' ELSE substr(aid, 1, 32) END AS host_key, dataset FROM rows
"""


# --- Whole exports ------------------------------------------------------------------------

def export_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat JSON Lines export of the four datasets plus ``manifest.json``."""
    out = session.new_run_dir(spark, "export_inventory")
    errors: list[dict] = []
    observations: dict = {}
    inv = Inventory.load(spark, data_dir)
    datasets = enrich(inv, errors=errors, observations=observations)
    metadata = {**run_metadata(inv, "export_inventory"),
                "enrichment": lambda: observed_counts(observations, errors)}
    return run_export(datasets, storage.join(out, "export"), "jsonl", RUN_TIME, metadata=metadata, errors=errors,
                      compression=COMPRESSION)


EXPORT_INVENTORY_SQL = EXPORT_COUNTS_SQL


def export_inventory_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat XML export: one namespaced document per dataset plus ``manifest.xml``."""
    out = session.new_run_dir(spark, "export_inventory_xml")
    errors: list[dict] = []
    inv = Inventory.load(spark, data_dir)
    datasets = enrich(inv, errors=errors)
    return run_export(datasets, storage.join(out, "export"), "xml", RUN_TIME,
                      metadata=run_metadata(inv, "export_inventory_xml"), errors=errors, compression=COMPRESSION)


EXPORT_INVENTORY_XML_SQL = EXPORT_COUNTS_SQL


def export_inventory_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document; returns entries per section."""
    out = session.new_run_dir(spark, "export_inventory_document")
    errors: list[dict] = []
    datasets = enrich(Inventory.load(spark, data_dir), errors=errors)
    counts = run_export(datasets, storage.join(out, "document"), "document", RUN_TIME, errors=errors, compression=COMPRESSION)
    return counts.withColumnRenamed("dataset", "section").withColumnRenamed("records", "entries")


EXPORT_INVENTORY_DOCUMENT_SQL = f"SELECT dataset AS section, records AS entries FROM ({EXPORT_COUNTS_SQL})"


def export_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host JSON Lines export with host and fleet manifests; rows per host key and dataset."""
    out = session.new_run_dir(spark, "export_by_host")
    inv = Inventory.load(spark, data_dir)
    errors: list[dict] = []
    facts = {k: v for k, v in enrich(inv, EnrichOptions(notices=False), errors).items() if k != "host_map"}
    files = by_host.write_by_host(facts, storage.join(out, "by_host"), RUN_TIME, "jsonl",
                                  hits=_hits(inv), metadata=run_metadata(inv, "export_by_host"), errors=errors,
                                  compression=COMPRESSION, notices=N.notice_index(inv.notice_feed))
    return files.select("host_key", "dataset", "records")


EXPORT_BY_HOST_SQL = f"SELECT host_key, dataset, count(*) AS records FROM ({BY_HOST_ROWS_SQL}) GROUP BY 1, 2"


def export_by_host_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host XML export (one namespaced document per host and dataset) with XML manifests."""
    out = session.new_run_dir(spark, "export_by_host_xml")
    inv = Inventory.load(spark, data_dir)
    errors: list[dict] = []
    facts = {k: v for k, v in enrich(inv, EnrichOptions(notices=False), errors).items() if k != "host_map"}
    files = by_host.write_by_host(facts, storage.join(out, "by_host"), RUN_TIME, "xml",
                                  hits=_hits(inv), metadata=run_metadata(inv, "export_by_host_xml"), errors=errors,
                                  compression=COMPRESSION, notices=N.notice_index(inv.notice_feed))
    return files.select("host_key", "dataset", "records")


EXPORT_BY_HOST_XML_SQL = EXPORT_BY_HOST_SQL


REFRESH_FROM, REFRESH_TO = "2025-12-01T00:00:00Z", "2025-12-02T00:00:00Z"


def facts_as_of(spark: SparkSession, data_dir: str, instant: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The enriched facts that were current at an instant, and the notice hits of their hosts."""
    def current(name: str) -> DataFrame:
        rows = _t(spark, data_dir, name).where(present("id") & (F.col("landed_at") <= F.lit(instant).cast("timestamp")))
        last = Window.partitionBy("id").orderBy(F.desc("_seq"))
        return rows.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")

    inv = Inventory(_t(spark, data_dir, "hosts"), current("applications"), current("vulnerabilities").where(is_open("status")),
                    current("assessments"), _t(spark, data_dir, "notice_feed"))
    return {name: df for name, df in enrich(inv).items() if name != "host_map"}, _hits(inv)


def refresh_host_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-host export of one day brought up to the next, rewriting only the hosts that changed."""
    export = refresh.HostExport(spark, storage.join(session.new_run_dir(spark, "refresh_host_export"), "by_host"), COMPRESSION)
    for instant in (REFRESH_FROM, REFRESH_TO):
        facts, hits = facts_as_of(spark, data_dir, instant)
        changes = export.bring_up_to(facts, instant, hits)
    return changes


_AS_OF_SQL = """
  SELECT '{d}' AS dataset, _seq, {key} AS aid FROM (SELECT * FROM {d} WHERE id <> '' AND landed_at <= '{at}'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC) = 1) r {more}"""


def _as_of_sql(at: str) -> str:
    parts = [("applications", "CASE WHEN m.hid IS NOT NULL THEN m.maid ELSE r.aid END", "LEFT JOIN m ON r.host.id = m.hid"),
             ("vulnerabilities", "r.aid", f"WHERE {OPEN_SQL}"), ("assessments", "r.aid", "")]
    rows = " UNION ALL ".join(_AS_OF_SQL.format(d=d, key=key, at=at, more=more) for d, key, more in parts)
    return f"""SELECT CASE WHEN aid <> '' THEN substr(aid, 1, 32) ELSE '_no_aid' END AS host_key, count(*) AS records,
  list_sort(list(dataset || _seq)) AS ids FROM ({rows}) GROUP BY 1"""


REFRESH_HOST_EXPORT_SQL = f"""
WITH m AS (SELECT id AS hid, arg_max_null(aid, _seq) AS maid FROM hosts WHERE id <> '' AND aid <> '' GROUP BY id),
a AS ({_as_of_sql(REFRESH_FROM)}), b AS ({_as_of_sql(REFRESH_TO)})
SELECT host_key, CASE WHEN a.ids IS NULL THEN 'added' WHEN b.ids IS NULL THEN 'removed' WHEN a.ids = b.ids THEN 'kept' ELSE 'rewritten' END AS action,
       coalesce(b.records, 0) AS records
FROM a FULL JOIN b USING (host_key)
"""


def scoped_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat export of the hosts in two named groups with the 'prod' tag."""
    out = session.new_run_dir(spark, "scoped_export")
    datasets = scoped_datasets(Inventory.load(spark, data_dir), SCOPE_GROUP_NAMES, SCOPE_TAGS)
    return run_export(datasets, storage.join(out, "export"), "jsonl", RUN_TIME, errors=[], compression=COMPRESSION)


SCOPED_EXPORT_SQL = f"""
WITH g AS (SELECT list(id) AS ids FROM (SELECT name, arg_min(id, _seq) AS id FROM host_groups
                                        WHERE name IN ('Cloud Lab', 'Finance') GROUP BY name))
SELECT 'applications' AS dataset, count(*) AS records FROM applications
WHERE coalesce(list_has_any(host.groups, ['Cloud Lab', 'Finance']), false)
  AND coalesce(list_has_any(host.tags, ['SensorTags/prod']), false)
UNION ALL SELECT 'vulnerabilities', count(*) FROM vulnerabilities, g
WHERE coalesce({OPEN_SQL}, false) AND coalesce(list_has_any(host_info.groups, g.ids), false)
  AND coalesce(list_has_any(host_info.tags, ['SensorTags/prod']), false)
UNION ALL SELECT 'assessments', count(*) FROM assessments, g
WHERE coalesce(list_has_any(host.groups, g.ids), false) AND coalesce(list_has_any(host.tags, ['SensorTags/prod']), false)
UNION ALL SELECT 'host_map', ({HOST_MAP_COUNT_SQL})
"""


#: What to export of each dataset: programs, findings that are critical or known to be exploited, failed rules.
SELECTION = {
    "applications": "software_type = 'Application'",
    "vulnerabilities": "cve.severity = 'CRITICAL' OR cve.is_cisa_kev",
    "assessments": "finding.status = 'fail'",
}


def _on_known_agents(applications: DataFrame) -> DataFrame:
    return applications.where(present("aid"))


def _with_notices(findings: DataFrame) -> DataFrame:
    return findings.where(F.size("iavm_notices") > 0)


def export_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat export of selected records: a filter for each dataset, then steps that see the enriched records."""
    out = session.new_run_dir(spark, "export_selection")
    inv = Inventory.load(spark, data_dir, SELECTION)
    steps = [T.Step(_on_known_agents, datasets=("applications",)), T.Step(_with_notices, datasets=("vulnerabilities",))]
    return run_export(enrich(inv, EnrichOptions(steps=steps)), storage.join(out, "export"), "jsonl", RUN_TIME,
                      metadata=run_metadata(inv, "export_selection"), compression=COMPRESSION)


EXPORT_SELECTION_SQL = f"""
WITH m AS (SELECT id AS hid, arg_max_null(aid, _seq) AS aid FROM hosts WHERE id <> '' AND aid <> '' GROUP BY id)
SELECT 'applications' AS dataset, count(*) AS records FROM applications a LEFT JOIN m ON a.host.id = m.hid
WHERE software_type = 'Application' AND CASE WHEN m.hid IS NOT NULL THEN m.aid ELSE a.aid END <> ''
UNION ALL SELECT 'vulnerabilities', count(*) FROM vulnerabilities WHERE (cve.severity = 'CRITICAL' OR cve.is_cisa_kev)
  AND CASE WHEN vulnerability_id <> '' THEN vulnerability_id ELSE cve.id END IN (SELECT cve_id FROM ({XREF_SQL}))
UNION ALL SELECT 'assessments', count(*) FROM assessments WHERE finding.status = 'fail'
UNION ALL SELECT 'host_map', ({HOST_MAP_COUNT_SQL})
"""


def zip_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host export packed into one archive per host key; members per archive."""
    out = session.new_run_dir(spark, "zip_by_host")
    inv = Inventory.load(spark, data_dir)
    facts = {k: v for k, v in enrich(inv, EnrichOptions(notices=False)).items() if k != "host_map"}
    files = by_host.write_by_host(facts, storage.join(out, "by_host"), RUN_TIME, "jsonl",
                                  hits=_hits(inv), zip_mode="by_host", notices=N.notice_index(inv.notice_feed))
    return files.groupBy("host_key").agg(F.max("members").alias("members"))


ZIP_BY_HOST_SQL = f"SELECT host_key, count(DISTINCT dataset) + 1 AS members FROM ({BY_HOST_ROWS_SQL}) GROUP BY 1"


def zip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat JSON Lines export whose data files are each zipped; the manifest stays plain."""
    out = session.new_run_dir(spark, "zip_files")
    target = storage.join(out, "export")
    inv = Inventory.load(spark, data_dir)
    flat.write_jsonl(enrich(inv), target, RUN_TIME, run_metadata(inv, "zip_files"), errors=[], archive=True)
    return spark.read.parquet(storage.join(target, flat.ARCHIVES))


# --- Writers over the tables as given -------------------------------------------------------------

def write_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    out = session.new_run_dir(spark, "write_jsonl")
    counts = flat.write_jsonl(_raw_facts(spark, data_dir), storage.join(out, "export"), RUN_TIME, compression=COMPRESSION)
    return flat.counts_frame(spark, counts)


WRITE_JSONL_SQL = RAW_COUNTS_SQL


def write_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    out = session.new_run_dir(spark, "write_xml")
    counts = flat.write_xml(_raw_facts(spark, data_dir), storage.join(out, "export"), RUN_TIME, compression=COMPRESSION)
    return flat.counts_frame(spark, counts)


WRITE_XML_SQL = RAW_COUNTS_SQL


def write_inventory_json(spark: SparkSession, data_dir: str) -> DataFrame:
    out = session.new_run_dir(spark, "write_inventory_json")
    counts = document.write_inventory_json(_raw_facts(spark, data_dir), E.build_host_map(_t(spark, data_dir, "hosts")),
                                           storage.join(out, "document"), RUN_TIME, compression=COMPRESSION)
    return spark.createDataFrame(list(counts.items()), "section STRING, entries BIGINT")


WRITE_INVENTORY_JSON_SQL = f"""
SELECT dataset AS section, records AS entries FROM ({RAW_COUNTS_SQL})
UNION ALL SELECT 'host_map', ({HOST_MAP_COUNT_SQL})
"""


def write_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    out = session.new_run_dir(spark, "write_by_host")
    files = by_host.write_by_host(_raw_facts(spark, data_dir), storage.join(out, "by_host"), RUN_TIME, "jsonl",
                                  compression=COMPRESSION)
    return files.select("host_key", "dataset", "records")


WRITE_BY_HOST_SQL = f"""
SELECT host_key, dataset, count(*) AS records FROM (
  SELECT CASE WHEN aid IS NULL OR aid = '' THEN '_no_aid' ELSE substr(aid, 1, 32) END AS host_key, dataset
  FROM (SELECT 'applications' AS dataset, aid FROM applications
        UNION ALL SELECT 'vulnerabilities', aid FROM vulnerabilities
        UNION ALL SELECT 'assessments', aid FROM assessments)) GROUP BY 1, 2
"""


def write_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    out = session.new_run_dir(spark, "write_fanout")
    return fanout.write_fanout(_raw_facts(spark, data_dir), storage.join(out, "export"), ["jsonl", "xml"], RUN_TIME,
                               compression=COMPRESSION)


WRITE_FANOUT_SQL = f"""
SELECT f.format, c.dataset, c.records FROM ({RAW_COUNTS_SQL}) c, (SELECT unnest(['jsonl', 'xml']) AS format) f
"""


def write_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the three datasets in batches to a JSON Lines folder destination."""
    out = session.new_run_dir(spark, "write_custom")
    return fanout.write_custom(_raw_facts(spark, data_dir), fanout.JsonLinesFolder(storage.join(out, "delivered")))


WRITE_CUSTOM_SQL = RAW_COUNTS_SQL


def render_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record of the three datasets as its XML element text."""
    parts = []
    for name, df in _raw_facts(spark, data_dir).items():
        parts.append(df.select(F.lit(name).alias("dataset"), "_seq", "id",
                               render.xml_record(df).alias("xml")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- User steps ------------------------------------------------------------------------------------

def _suspicious_only(df: DataFrame) -> DataFrame:
    return df.where(F.coalesce(F.col("is_suspicious"), F.lit(False)))


def _to_do(record: dict, dataset: str) -> dict | None:
    """Drop closed findings and mark the others."""
    if (record["status"] or "").lower() == "closed":
        return None
    return {**record, "note": f"{record['status'] or 'unknown'}: to do"}


def apply_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """A frame step that keeps suspicious software, and a record step that drops and marks findings."""
    facts = {name: df.withColumn("note", F.lit(None).cast("string")) for name, df in _raw_facts(spark, data_dir).items()}
    steps = [T.Step(_suspicious_only, datasets=("applications",)),
             T.Step(_to_do, datasets=("vulnerabilities",), per_record=True)]
    columns = {"applications": ["is_suspicious"], "vulnerabilities": ["status"], "assessments": []}
    parts = [T.apply_transforms(facts[name].select("_seq", "id", "note", *more), name, steps).select(
        F.lit(name).alias("dataset"), "_seq", "id", "note") for name, more in columns.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


APPLY_TRANSFORMS_SQL = """
SELECT 'applications' AS dataset, _seq, id, NULL AS note FROM applications WHERE coalesce(is_suspicious, false)
UNION ALL SELECT 'vulnerabilities', _seq, id, coalesce(nullif(status, ''), 'unknown') || ': to do' FROM vulnerabilities
WHERE coalesce(lower(status), '') <> 'closed'
UNION ALL SELECT 'assessments', _seq, id, NULL FROM assessments
"""


# --- Streaming -------------------------------------------------------------------------------------

def stream_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental export to completion, restart it once, and summarise what it wrote."""
    out = session.new_run_dir(spark, "stream_export")
    feed = _t(spark, data_dir, "notice_feed")
    target, checkpoint = storage.join(out, "export"), storage.join(out, "checkpoint")
    for _ in range(2):
        q = SE.start_stream_export(stream_table(spark, data_dir, "vulnerabilities", FILES_PER_TRIGGER),
                                   feed, target, checkpoint, compression=COMPRESSION)
        q.awaitTermination()
    return SE.export_summary(SE.read_stream_export(spark, target))


STREAM_EXPORT_SQL = f"""
WITH x AS (SELECT cve_id, count(*) AS n FROM ({XREF_SQL}) GROUP BY cve_id)
SELECT v._seq, v.id, v.aid,
       CASE WHEN v.aid IS NULL OR v.aid = '' THEN '_no_aid' ELSE substr(v.aid, 1, 32) END AS host_key,
       coalesce(x.n, 0)::INT AS notice_count
FROM vulnerabilities v LEFT JOIN x ON x.cve_id = CASE WHEN v.vulnerability_id IS NULL OR v.vulnerability_id = ''
                                                      THEN v.cve.id ELSE v.vulnerability_id END
WHERE {OPEN_SQL}
"""


def stream_host_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running counters to completion, restart once, and return the current totals."""
    out = session.new_run_dir(spark, "stream_host_counters")
    feed = _t(spark, data_dir, "notice_feed")
    target, checkpoint = storage.join(out, "updates"), storage.join(out, "checkpoint")
    for _ in range(2):
        q = SC.start_host_counters(stream_table(spark, data_dir, "vulnerabilities", FILES_PER_TRIGGER),
                                   stream_table(spark, data_dir, "assessments", FILES_PER_TRIGGER),
                                   feed, target, checkpoint)
        q.awaitTermination()
    return SC.current_counters(spark, target)



STREAM_HOST_COUNTERS_SQL = f"""
WITH x AS ({XREF_SQL}),
v AS (SELECT aid, CASE WHEN vulnerability_id IS NULL OR vulnerability_id = '' THEN cve.id
                       ELSE vulnerability_id END AS cve FROM vulnerabilities WHERE {OPEN_SQL}),
a AS (SELECT aid, unnest(finding.rule.cve_ids) AS cve FROM assessments),
k AS (SELECT aid, 'vulnerabilities' AS kind FROM vulnerabilities WHERE {OPEN_SQL}
      UNION ALL SELECT aid, 'assessments' FROM assessments
      UNION ALL SELECT f.aid, 'notice:' || coalesce(x.severity, 'UNKNOWN')
      FROM (SELECT * FROM v UNION ALL SELECT * FROM a) f JOIN x ON f.cve = x.cve_id)
SELECT CASE WHEN aid IS NULL OR aid = '' THEN '_no_aid' ELSE substr(aid, 1, 32) END AS host_key, kind,
       count(*) AS records
FROM k GROUP BY 1, 2
"""


def stream_exposure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the alerts of all landed findings, restart once, and return what has been raised."""
    out = session.new_run_dir(spark, "stream_exposure_alerts")
    target, checkpoint = storage.join(out, "alerts"), storage.join(out, "checkpoint")
    for _ in range(2):
        SA.start_exposure_alerts(stream_table(spark, data_dir, "vulnerabilities", FILES_PER_TRIGGER),
                                 target, checkpoint).awaitTermination()
    return SA.read_alerts(spark, target)


STREAM_EXPOSURE_ALERTS_SQL = f"""
SELECT DISTINCT aid, CASE WHEN vulnerability_id <> '' THEN vulnerability_id ELSE cve.id END AS cve_id
FROM vulnerabilities WHERE {OPEN_SQL} AND cve.is_cisa_kev AND aid <> '' AND (vulnerability_id <> '' OR cve.id <> '')
"""


def stream_software_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all landed software and hosts, restart once, and return the current agent of each program."""
    out = session.new_run_dir(spark, "stream_software_agents")
    target, checkpoint = storage.join(out, "updates"), storage.join(out, "checkpoint")
    for _ in range(2):
        streams = [stream_table(spark, data_dir, name, FILES_PER_TRIGGER) for name in ("applications", "hosts")]
        agents.start_software_agents(*streams, target, checkpoint).awaitTermination()
    return agents.current_software(spark, target)


STREAM_SOFTWARE_AGENTS_SQL = """
WITH m AS (SELECT id AS hid, arg_max_null(aid, _seq) AS maid FROM hosts WHERE id <> '' AND aid <> '' GROUP BY id),
l AS (SELECT * FROM applications WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC) = 1)
SELECT l.id, l._seq, l.host.id AS host_id, CASE WHEN m.hid IS NOT NULL THEN m.maid ELSE l.aid END AS aid
FROM l LEFT JOIN m ON l.host.id = m.hid
"""
