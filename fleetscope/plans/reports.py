"""Ready-made summaries, quality checks, page ingestion and the current-state table.

Each function takes ``(spark, data_dir)``.  ``*_SQL`` constants state the same
result for DuckDB over the tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import session, storage
from fleetscope.operators import current_state as C
from fleetscope.operators import enrich as E
from fleetscope.operators import notices as N
from fleetscope.operators import summaries as A
from fleetscope.operators import validate as V
from fleetscope.plans.lookups import XREF_SQL
from fleetscope.sources import pages as PG
from fleetscope.sources import scans
from fleetscope.sources.tables import read_table

RUN_TIME = "2026-01-01T00:00:00Z"
HOST_KEY_SQL = "CASE WHEN aid IS NULL OR aid = '' THEN '_no_aid' ELSE substr(aid, 1, 32) END"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- Buckets -------------------------------------------------------------------------------

def application_mac_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.application_mac_buckets(_t(spark, data_dir, "applications"))


APPLICATION_MAC_BUCKETS_SQL = """
WITH m AS (SELECT trim(host.current_mac_address, E' \\t\\n\\r') AS mac FROM applications)
SELECT CASE WHEN mac IS NULL OR mac = '' THEN 'NO_MAC'
            WHEN regexp_matches(mac, '^[0-9A-Fa-f]{2}-') THEN upper(substr(mac, 1, 2)) || '-'
            ELSE 'OTHER' END AS bucket, count(*) AS records
FROM m GROUP BY 1
"""


def vulnerability_severity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vulnerability_severity_buckets(scans.scan_vulnerabilities(spark, data_dir))


VULNERABILITY_SEVERITY_BUCKETS_SQL = """
SELECT CASE WHEN upper(cve.severity) IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW') THEN upper(cve.severity)
            ELSE 'OTHER' END AS bucket, count(*) AS records
FROM vulnerabilities WHERE lower(status) IN ('open', 'reopen') GROUP BY 1
"""


def assessment_severity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.assessment_severity_buckets(_t(spark, data_dir, "assessments"))


ASSESSMENT_SEVERITY_BUCKETS_SQL = """
SELECT CASE WHEN upper(finding.rule.severity) IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFORMATIONAL')
            THEN upper(finding.rule.severity) ELSE 'OTHER' END AS bucket, count(*) AS records
FROM assessments GROUP BY 1
"""


def assessment_status_severity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.assessment_status_severity_matrix(_t(spark, data_dir, "assessments"))


ASSESSMENT_STATUS_SEVERITY_MATRIX_SQL = """
WITH c AS (
  SELECT CASE WHEN lower(finding.status) IN ('fail', 'pass', 'manual', 'unsupported')
              THEN lower(finding.status) ELSE 'OTHER_STATUS' END AS status,
         CASE WHEN upper(finding.rule.severity) IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFORMATIONAL')
              THEN upper(finding.rule.severity) ELSE 'OTHER_SEV' END AS severity
  FROM assessments),
g AS (SELECT s.status, v.severity
      FROM (SELECT unnest(['fail', 'pass', 'manual', 'unsupported', 'OTHER_STATUS']) AS status) s,
           (SELECT unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFORMATIONAL', 'OTHER_SEV']) AS severity) v)
SELECT g.status, g.severity, count(c.status) AS records
FROM g LEFT JOIN c ON g.status = c.status AND g.severity = c.severity GROUP BY 1, 2
"""


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per opened dataset with default scans; the host map is skipped, so it has no row."""
    datasets = {
        "applications": scans.scan_applications(spark, data_dir),
        "vulnerabilities": scans.scan_vulnerabilities(spark, data_dir),
        "assessments": scans.scan_assessments(spark, data_dir),
    }
    return A.dataset_counts(datasets)


DATASET_COUNTS_SQL = """
SELECT 'applications' AS dataset, count(*) AS records FROM applications
UNION ALL SELECT 'vulnerabilities', count(*) FROM vulnerabilities WHERE lower(status) IN ('open', 'reopen')
UNION ALL SELECT 'assessments', count(*) FROM assessments
"""


# --- Per-host layout and manifests ---------------------------------------------------------

def export_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The fact rows of an export: decorated applications, open findings, all assessments."""
    host_map = E.build_host_map(_t(spark, data_dir, "hosts"))
    apps = E.decorate_aid(_t(spark, data_dir, "applications"), host_map).drop("_aid_matched")
    return {
        "applications": apps,
        "vulnerabilities": scans.scan_vulnerabilities(spark, data_dir),
        "assessments": _t(spark, data_dir, "assessments"),
    }


KEYED_EXPORT_ROWS_SQL = f"""
WITH m AS (SELECT id AS hid, arg_max_null(aid, _seq) AS maid FROM hosts
           WHERE id IS NOT NULL AND id <> '' AND aid IS NOT NULL AND aid <> '' GROUP BY id),
rows AS (
  SELECT 'applications' AS dataset, 0 AS rnk, a._seq, a.cid,
         CASE WHEN m.hid IS NOT NULL THEN m.maid ELSE a.aid END AS aid
  FROM applications a LEFT JOIN m ON a.host.id = m.hid
  UNION ALL SELECT 'vulnerabilities', 1, _seq, cid, aid FROM vulnerabilities WHERE lower(status) IN ('open', 'reopen')
  UNION ALL SELECT 'assessments', 2, _seq, cid, aid FROM assessments)
SELECT dataset, rnk, _seq, cid, {HOST_KEY_SQL} AS host_key FROM rows
"""


def host_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.host_file_layout(export_rows(spark, data_dir), RUN_TIME)


HOST_FILE_LAYOUT_SQL = f"""
WITH r AS ({KEYED_EXPORT_ROWS_SQL}),
f AS (SELECT host_key, coalesce(substr(nullif(arg_min_null(cid, (rnk, _seq)), ''), 1, 12), 'unknown') AS cid12
      FROM r GROUP BY host_key),
d AS (SELECT DISTINCT host_key, dataset FROM r)
SELECT d.host_key, d.dataset, f.cid12,
       d.dataset || '--' || f.cid12 || '--' || d.host_key || '--1767225600.jsonl' AS file_name
FROM d JOIN f USING (host_key)
"""


def host_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.host_manifests(A.host_dataset_counts(export_rows(spark, data_dir)), RUN_TIME)


HOST_MANIFESTS_SQL = f"""
WITH r AS ({KEYED_EXPORT_ROWS_SQL}),
c AS (SELECT host_key, dataset, count(*) AS n FROM r GROUP BY 1, 2)
SELECT host_key, map_from_entries(list((dataset, n))) AS counts, '2026-01-01T00:00:00Z' AS generated_at
FROM c GROUP BY host_key
"""


def fleet_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = export_rows(spark, data_dir)
    hits = N.host_notice_summary(rows["vulnerabilities"], rows["assessments"], _t(spark, data_dir, "notice_feed"),
                               open_only=False)
    return A.fleet_manifest(A.host_dataset_counts(rows), session.written(hits, "notice-hits"))  # it is read twice


FLEET_MANIFEST_SQL = f"""
WITH r AS ({KEYED_EXPORT_ROWS_SQL}),
x AS ({XREF_SQL}),
v AS (SELECT aid, CASE WHEN vulnerability_id IS NULL OR vulnerability_id = '' THEN cve.id
                       ELSE vulnerability_id END AS cve
      FROM vulnerabilities WHERE lower(status) IN ('open', 'reopen')),
a AS (SELECT aid, unnest(finding.rule.cve_ids) AS cve FROM assessments),
h AS (SELECT {HOST_KEY_SQL} AS host_key, coalesce(x.severity, 'UNKNOWN') AS severity
      FROM (SELECT * FROM v UNION ALL SELECT * FROM a) f JOIN x ON f.cve = x.cve_id),
s AS (SELECT severity, count(*) AS n FROM h GROUP BY 1)
SELECT (SELECT count(DISTINCT host_key) FROM r) AS total_aids,
       (SELECT list(DISTINCT host_key ORDER BY host_key) FROM r) AS aid_directories,
       (SELECT CASE WHEN count(*) > 0 THEN map_from_entries(list((severity, n))) END FROM s) AS iavm_summary,
       (SELECT CASE WHEN count(*) > 0 THEN count(DISTINCT host_key) END FROM h) AS iavm_aids_affected
"""



# --- Quality ---------------------------------------------------------------------------------

def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of all records; the table of them and the rows that miss a required field are written."""
    return write_validation(spark, data_dir, session.new_run_dir(spark, "validate_records"))


def _violations(spark: SparkSession, data_dir: str) -> DataFrame:
    datasets = {n: _t(spark, data_dir, n) for n in ("applications", "vulnerabilities", "assessments", "hosts")}
    return V.validate_all(datasets)


def _validation_sql() -> str:
    """One UNION ALL branch per record rule, in DuckDB."""
    iso = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"
    branches = []
    for table, fields in V.REQUIRED.items():
        for f in fields:
            cond = f"{f} IS NULL" if f == "finding" else f"({f} IS NULL OR {f} = '')"
            branches.append(f"SELECT '{table}' AS dataset, _seq, id, '{f}' AS field, 'required' AS rule "
                            f"FROM {table} WHERE {cond}")
    for table, enums in V.ENUMS.items():
        for f, allowed in enums.items():
            values = ", ".join(f"'{v}'" for v in allowed)
            branches.append(f"SELECT '{table}', _seq, id, '{f}', 'enum' FROM {table} "
                            f"WHERE {f} IS NOT NULL AND {f} <> '' AND {f} NOT IN ({values})")
    for table, fields in V.TIMESTAMPS.items():
        for f in fields:
            branches.append(f"SELECT '{table}', _seq, id, '{f}', 'date-time' FROM {table} "
                            f"WHERE {f} IS NOT NULL AND {f} <> '' AND NOT (regexp_full_match({f}, '{iso}') "
                            f"AND try_cast({f} AS TIMESTAMPTZ) IS NOT NULL)")
    return "\nUNION ALL\n".join(branches)


VALIDATE_RECORDS_SQL = _validation_sql()


def write_validation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the violations table and each table's quarantined rows; returns the violations."""
    violations = _violations(spark, data_dir)
    violations.write.mode("errorifexists").parquet(storage.join(out_dir, "violations"))
    for name in ("applications", "vulnerabilities", "assessments"):
        _, bad = V.quarantine(_t(spark, data_dir, name), name)
        bad.write.mode("errorifexists").parquet(storage.join(out_dir, "quarantine", name))
    return spark.read.parquet(storage.join(out_dir, "violations"))


# --- Pages ---------------------------------------------------------------------------------------

def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset records of the good pages.  Written beside them: bad resources, a row for each error page,
    the first error of each failed dataset, and pages that carried nothing (204 included)."""
    unpacked = PG.unpack_pages(_t(spark, data_dir, "api_pages"))
    out_dir = session.new_run_dir(spark, "ingest_api_pages")
    unpacked.quarantine.write.parquet(storage.join(out_dir, "quarantine"))
    unpacked.errors.write.parquet(storage.join(out_dir, "errors"))
    PG.run_errors(spark.read.parquet(storage.join(out_dir, "errors"))).write.parquet(storage.join(out_dir, "failed_datasets"))
    unpacked.empty.write.parquet(storage.join(out_dir, "empty_pages"))
    return unpacked.records


INGEST_API_PAGES_SQL = """
WITH p AS (SELECT page_seq, body.resources AS res FROM api_pages
           WHERE NOT (status_code <> 204 AND (status_code >= 400 OR coalesce(len(body.errors) > 0, false)))),
r AS (SELECT page_seq, unnest(res) AS resource, unnest(generate_series(0, len(res) - 1)) AS pos FROM p)
SELECT page_seq, pos::INT AS pos, json_extract_string(resource, '$.id') AS id,
       json_extract_string(resource, '$.aid') AS aid, json_extract_string(resource, '$.cid') AS cid
FROM r WHERE json_valid(resource) AND json_type(resource::JSON) = 'OBJECT'
"""


def run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    unpacked = PG.unpack_pages(_t(spark, data_dir, "api_pages"))
    return PG.run_errors(unpacked.errors)


RUN_ERRORS_SQL = """
WITH e AS (SELECT dataset, page_seq,
                  coalesce(body.errors[1], 'status ' || status_code::VARCHAR) AS error
           FROM api_pages
           WHERE status_code <> 204 AND (status_code >= 400 OR coalesce(len(body.errors) > 0, false))),
f AS (SELECT dataset, arg_min(error, page_seq) AS error FROM e GROUP BY dataset)
SELECT dataset, error, (SELECT list(DISTINCT dataset ORDER BY dataset) FROM f) AS partial FROM f
"""


# --- Current state ---------------------------------------------------------------------------------

CURRENT_COLUMNS = ["id", "aid", "cid", "vulnerability_id", "status", "updated_timestamp", "_seq"]


def current_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed finding into a fresh current-state table, twice, and return it.

    The second merge of the same input shows the merge is idempotent: the
    table it produces equals the first.
    """
    table_dir = session.new_run_dir(spark, "current_vulnerabilities")
    vulns = _t(spark, data_dir, "vulnerabilities")
    C.merge_latest(spark, table_dir, vulns, columns=CURRENT_COLUMNS)
    return C.merge_latest(spark, table_dir, vulns, columns=CURRENT_COLUMNS)


CURRENT_VULNERABILITIES_SQL = """
SELECT id, arg_max_null(aid, _seq) AS aid, arg_max_null(cid, _seq) AS cid, arg_max_null(vulnerability_id, _seq) AS vulnerability_id,
       arg_max_null(status, _seq) AS status, arg_max_null(updated_timestamp, _seq) AS updated_timestamp, max(_seq) AS _seq
FROM vulnerabilities WHERE id IS NOT NULL AND id <> '' GROUP BY id
"""
