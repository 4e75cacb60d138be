"""Ready-made scans, filters, scoping, search, ordering and pages.

Each function takes ``(spark, data_dir)``; parameters are the module constants
next to it.  ``*_SQL`` constants state the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import session, storage
from fleetscope.functions import predicates as P
from fleetscope.functions.tags import normalize_tags as normalize_tag_array
from fleetscope.functions.timestamps import parse_instant
from fleetscope.operators import enrich as E
from fleetscope.operators import filters as Q
from fleetscope.sinks.host_buckets import read_host_rows, write_host_buckets
from fleetscope.sources import scans
from fleetscope.sources.tables import read_table

OPEN_SQL = "lower(status) IN ('open', 'reopen')"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- Scans ----------------------------------------------------------------------------------

def scan_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_hosts(spark, data_dir).select("_seq", "id", "aid", "cid", "hostname", "platform_name")


SCAN_HOSTS_SQL = "SELECT _seq, id, aid, cid, hostname, platform_name FROM hosts"


def scan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_applications(spark, data_dir).select(
        "_seq", "id", "aid", F.col("host.id").alias("host_id"), "name", "vendor", "version")


SCAN_APPLICATIONS_SQL = "SELECT _seq, id, aid, host.id AS host_id, name, vendor, version FROM applications"


def scan_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_vulnerabilities(spark, data_dir).select("_seq", "id", "aid", "vulnerability_id", "status")


SCAN_VULNERABILITIES_SQL = f"SELECT _seq, id, aid, vulnerability_id, status FROM vulnerabilities WHERE {OPEN_SQL}"


def scan_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_assessments(spark, data_dir).select(
        "_seq", "id", "aid", F.col("finding.status").alias("status"), F.col("finding.rule.id").alias("rule_id"))


SCAN_ASSESSMENTS_SQL = "SELECT _seq, id, aid, finding.status AS status, finding.rule.id AS rule_id FROM assessments"


def scan_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_host_groups(spark, data_dir).select("id", "name", "group_type", "_seq")


SCAN_HOST_GROUPS_SQL = "SELECT id, name, group_type, _seq FROM host_groups"



# --- Predicates -------------------------------------------------------------------------------

IN_SEVERITIES = ["CRITICAL", "HIGH"]
NOT_IN_SEVERITIES = ["LOW", "NONE"]
SINCE_BOUND = "2025-10-01T00:00:00Z"
HOSTNAME_GLOB = "srv-*"
ANY_TAGS = ["SensorTags/prod", "SensorTags/pci"]
CIDR_BLOCK = "10.0.0.0/8"


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities")
    return vulns.where(P.in_set("cve.severity", IN_SEVERITIES)).select(
        "_seq", "id", F.col("cve.severity").alias("severity"))


FILTER_IN_SQL = "SELECT _seq, id, cve.severity AS severity FROM vulnerabilities WHERE cve.severity IN ('CRITICAL', 'HIGH')"


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities")
    return vulns.where(P.not_in_set("cve.severity", NOT_IN_SEVERITIES)).select(
        "_seq", "id", F.col("cve.severity").alias("severity"))


FILTER_NOT_IN_SQL = """
SELECT _seq, id, cve.severity AS severity FROM vulnerabilities
WHERE cve.severity IS NULL OR cve.severity NOT IN ('LOW', 'NONE')
"""


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    assess = _t(spark, data_dir, "assessments")
    return assess.where(P.since("updated_timestamp", SINCE_BOUND)).select(
        "_seq", "id", parse_instant("updated_timestamp").alias("updated_at"))


FILTER_SINCE_SQL = """
SELECT _seq, id, try_cast(updated_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at FROM assessments
WHERE try_cast(updated_timestamp AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
"""


def filter_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    hosts = _t(spark, data_dir, "hosts")
    pattern = hosts.where(P.glob("hostname", HOSTNAME_GLOB)).select("_seq", "id", F.lit("pattern").alias("match"))
    empty = hosts.where(P.no_value("current_mac_address")).select("_seq", "id", F.lit("no_value").alias("match"))
    return pattern.unionByName(empty)


FILTER_WILDCARD_SQL = """
SELECT _seq, id, 'pattern' AS match FROM hosts WHERE starts_with(hostname, 'srv-')
UNION ALL
SELECT _seq, id, 'no_value' AS match FROM hosts WHERE current_mac_address IS NULL OR current_mac_address = ''
"""


def filter_array_any(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities")
    side = F.when(P.array_any("host_info.tags", ANY_TAGS), F.lit("any")).otherwise(F.lit("none"))
    return vulns.select("_seq", "id", side.alias("side"))


FILTER_ARRAY_ANY_SQL = """
SELECT _seq, id, CASE WHEN coalesce(list_has_any(host_info.tags, ['SensorTags/prod', 'SensorTags/pci']), false)
                      THEN 'any' ELSE 'none' END AS side
FROM vulnerabilities
"""


def filter_cidr(spark: SparkSession, data_dir: str) -> DataFrame:
    hosts = _t(spark, data_dir, "hosts")
    return hosts.where(P.in_cidr("external_ip", CIDR_BLOCK)).select("_seq", "id", "external_ip")


FILTER_CIDR_SQL = """
SELECT _seq, id, external_ip FROM hosts
WHERE regexp_full_match(external_ip, '(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})')
  AND split_part(external_ip, '.', 1)::INT = 10
  AND split_part(external_ip, '.', 2)::INT <= 255 AND split_part(external_ip, '.', 3)::INT <= 255
  AND split_part(external_ip, '.', 4)::INT <= 255
"""


def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities")
    cond = P.all_of(
        P.in_set(F.lower(F.col("status")), ["open", "reopen"]),
        P.any_of(F.col("cve.severity") == "CRITICAL", F.col("cve.is_cisa_kev") == F.lit(True)),
        None,
    )
    return vulns.where(cond).select("_seq", "id")


FILTER_COMBINED_SQL = f"""
SELECT _seq, id FROM vulnerabilities
WHERE coalesce({OPEN_SQL}, false)
  AND (coalesce(cve.severity = 'CRITICAL', false) OR coalesce(cve.is_cisa_kev, false))
"""


# --- Tags and scope --------------------------------------------------------------------------

TAG_PREFIX = "SensorTags/"
SCOPE_GROUP_NAMES = ["Cloud Lab", "Finance"]
SCOPE_TAGS = ["prod"]


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    hosts = _t(spark, data_dir, "hosts")
    return hosts.select("_seq", "id", normalize_tag_array("tags", TAG_PREFIX).alias("tags"))


NORMALIZE_TAGS_SQL = """
SELECT _seq, id, list_transform(tags, lambda t: CASE WHEN contains(trim(t, E' \\t\\n\\r'), '/')
                                               THEN trim(t, E' \\t\\n\\r')
                                               ELSE 'SensorTags/' || trim(t, E' \\t\\n\\r') END) AS tags
FROM hosts
"""


def scope_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact dataset narrowed to the two groups and the 'prod' tag, on its base filter."""
    groups = _t(spark, data_dir, "host_groups")
    # The matching groups are a handful of IDs of a reference table.
    ids = sorted({r["id"] for r in groups.where(F.col("name").isin(*SCOPE_GROUP_NAMES)).select("id").collect()})
    parts = []
    for dataset, values in (("applications", SCOPE_GROUP_NAMES), ("vulnerabilities", ids),
                            ("assessments", ids)):
        facts = _t(spark, data_dir, dataset)
        # An empty list would mean no group condition; names that match no group select nothing.
        df = Q.scope_hosts(facts if values else facts.limit(0), dataset, values, SCOPE_TAGS, tag_prefix=TAG_PREFIX)
        parts.append(df.select(F.lit(dataset).alias("dataset"), "_seq", "id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SCOPE_HOSTS_SQL = f"""
WITH g AS (SELECT list(id) AS ids FROM host_groups WHERE name IN ('Cloud Lab', 'Finance'))
SELECT 'applications' AS dataset, _seq, id FROM applications
WHERE coalesce(list_has_any(host.groups, ['Cloud Lab', 'Finance']), false)
  AND coalesce(list_has_any(host.tags, ['SensorTags/prod']), false)
UNION ALL
SELECT 'vulnerabilities', _seq, id FROM vulnerabilities, g
WHERE coalesce({OPEN_SQL}, false) AND coalesce(list_has_any(host_info.groups, g.ids), false)
  AND coalesce(list_has_any(host_info.tags, ['SensorTags/prod']), false)
UNION ALL
SELECT 'assessments', _seq, id FROM assessments, g
WHERE coalesce(list_has_any(host.groups, g.ids), false)
  AND coalesce(list_has_any(host.tags, ['SensorTags/prod']), false)
"""


# --- Query-service filters -----------------------------------------------------------------

def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.search_records(_t(spark, data_dir, "applications"), "notes").select("_seq", "id")


def filter_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _t(spark, data_dir, "applications")
    return Q.filter_applications(apps, name="notes", category="product", software_type="Application",
                                 is_suspicious=False).select("_seq", "id")


FILTER_APPLICATIONS_SQL = """
SELECT _seq, id FROM applications
WHERE contains(lower(name), 'notes') AND contains(lower(category), 'product')
  AND software_type = 'Application' AND is_suspicious = false
"""


def filter_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities")
    first = vulns.orderBy("_seq").select("vulnerability_id").limit(1).collect()
    vid = first[0]["vulnerability_id"] if first else None
    if vid is None or vid == "":
        # An empty parameter means no filter on the ID.
        vid = None
    return Q.filter_vulnerabilities(vulns, vulnerability_id=vid, is_suppressed=False).select("_seq", "id")


FILTER_VULNERABILITIES_SQL = """
SELECT _seq, id FROM vulnerabilities
WHERE vulnerability_id = (SELECT vulnerability_id FROM vulnerabilities ORDER BY _seq LIMIT 1)
  AND suppression_info.is_suppressed = false
"""


def filter_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    assess = _t(spark, data_dir, "assessments")
    return Q.filter_assessments(assess, status="PASS", rule_severity="medium",
                                rule_name="firewall").select("_seq", "id")


FILTER_ASSESSMENTS_SQL = """
SELECT _seq, id FROM assessments
WHERE lower(finding.status) = 'pass' AND lower(finding.rule.severity) = 'medium'
  AND contains(lower(finding.rule.name), 'firewall')
"""


# --- Ordering and pages ------------------------------------------------------------------------

def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities").select("_seq", "id", "updated_timestamp")
    return Q.ranked(vulns, "updated_timestamp", descending=True, as_instant=True)


SORT_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY try_cast(updated_timestamp AS TIMESTAMPTZ) DESC NULLS LAST,
                                   id ASC NULLS LAST, _seq ASC NULLS LAST) AS pos,
       _seq, id, updated_timestamp
FROM vulnerabilities
"""


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _t(spark, data_dir, "applications").select("_seq", "id")
    page = Q.paginate(apps, [F.col("_seq"), F.col("id")], limit=100, offset=200)
    return page.with_totals("_seq", "id")


PAGINATE_SQL = """
SELECT _seq, id, (SELECT count(*) FROM applications) AS total, 200 AS "offset", 100 AS "limit",
       greatest(0, least(100, (SELECT count(*) FROM applications) - 200)) AS "count"
FROM applications ORDER BY _seq, id LIMIT 100 OFFSET 200
"""


def records_by_aid(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities")
    first = vulns.orderBy("_seq").select("aid").limit(1).collect()
    aid = first[0]["aid"] if first else ""
    page = Q.records_by_aid(vulns.select("_seq", "id", "aid"), aid, limit=100, offset=0)
    return page.rows.select("_seq", "id", F.lit(page.total).cast("bigint").alias("total"))


RECORDS_BY_AID_SQL = """
WITH a AS (SELECT aid FROM vulnerabilities ORDER BY _seq LIMIT 1)
SELECT _seq, id, (SELECT count(*) FROM vulnerabilities WHERE aid = (SELECT aid FROM a)) AS total
FROM vulnerabilities WHERE aid = (SELECT aid FROM a) ORDER BY _seq, id LIMIT 100
"""


def records_by_aid_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``records_by_aid`` served from the host-bucketed layout: write it, then read one bucket."""
    vulns = _t(spark, data_dir, "vulnerabilities")
    first = vulns.orderBy("_seq").select("aid").limit(1).collect()
    aid = first[0]["aid"] if first else ""
    layout = storage.join(session.new_run_dir(spark, "host_buckets"), "vulnerabilities")
    write_host_buckets(vulns, layout)
    page = Q.paginate(read_host_rows(spark, layout, aid).select("_seq", "id"), [F.col("_seq"), F.col("id")], 100, 0)
    return page.rows.select("_seq", "id", F.lit(page.total).cast("bigint").alias("total"))


RECORDS_BY_AID_BUCKETED_SQL = RECORDS_BY_AID_SQL


def query_vulnerabilities_page(spark: SparkSession, data_dir: str) -> DataFrame:
    vulns = _t(spark, data_dir, "vulnerabilities")
    matched = Q.filter_vulnerabilities(vulns, is_suppressed=False, q="critical")
    page = Q.paginate(matched, [F.col("_seq"), F.col("id")], limit=50, offset=0)
    return page.with_totals("_seq", "id")


def query_applications_page(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _t(spark, data_dir, "applications")
    matched = Q.filter_applications(apps, category="browser", q="firefox")
    page = Q.paginate(matched, [F.col("_seq"), F.col("id")], limit=10, offset=3)
    return page.with_totals("_seq", "id")


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _t(spark, data_dir, "applications")
    return E.select_fields(apps, "applications", include=["id", "name", "version", "no_such_field"],
                           exclude=["name"], only_dataset="applications")


SELECT_FIELDS_SQL = "SELECT id, name, version FROM applications"


#: The optional blocks that a caller asks for; each dataset's others are left out.
REQUESTED_FACETS = {
    "hosts": ["system_insights", "risk_factors"],
    "applications": ["host_info"],
    "vulnerabilities": ["cve", "host_info"],
    "assessments": ["finding.rule"],
}


def select_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the four datasets as JSON, with the optional blocks that are asked for."""
    out = None
    for name, facets in REQUESTED_FACETS.items():
        rows = _t(spark, data_dir, name)
        if name == "hosts":
            rows = E.with_host_facets(rows, _t(spark, data_dir, "host_facets"), facets)
        rows = E.select_facets(rows, name, facets)
        part = rows.select(F.lit(name).alias("dataset"), "_seq", "id", F.to_json(F.struct("*")).alias("record"))
        out = part if out is None else out.unionByName(part)
    return out
