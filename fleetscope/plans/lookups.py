"""Ready-made jobs over a folder of landed tables: notices, host map, joins by ID.

Every function takes ``(spark, data_dir)`` and returns a DataFrame with flat,
named columns.  Where the result can be stated in SQL, a reference query for
DuckDB over the same tables (registered as views under their names) sits
beside the job as a ``*_SQL`` constant; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetscope import session, storage
from fleetscope.operators import enrich as E
from fleetscope.operators import filters as Q
from fleetscope.operators import identities as I
from fleetscope.operators import notices as N
from fleetscope.sources import notices as notice_sources
from fleetscope.sources.tables import read_table

NOTICE_STRUCT_SQL = "{'iavm_number': number, 'iavm_severity': severity, 'iavm_title': title}"

# The flat notice cross-reference in DuckDB: trimmed CVEs, blanks dropped, nulls as ''.
XREF_SQL = """
SELECT seq, pos, cve_id, coalesce(number, '') AS number, coalesce(severity, '') AS severity,
       coalesce(title, '') AS title
FROM (SELECT seq, number, severity, title,
             trim(unnest(cves), E' \\t\\n\\r') AS cve_id,
             unnest(generate_series(0, len(cves) - 1)) AS pos
      FROM notice_feed)
WHERE cve_id IS NOT NULL AND cve_id <> ''
"""

INDEX_SQL = f"""
SELECT cve_id, list({NOTICE_STRUCT_SQL} ORDER BY seq, pos) AS notices
FROM ({XREF_SQL}) GROUP BY cve_id
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def notice_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """CVE -> its notices in feed order, repeats kept."""
    return N.notice_index(_t(spark, data_dir, "notice_feed"))


NOTICE_INDEX_SQL = INDEX_SQL


def read_notice_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notice and listed CVE, in document order."""
    return notice_sources.read_notice_xref(_t(spark, data_dir, "notice_feed"))


READ_NOTICE_XREF_SQL = XREF_SQL


def read_notice_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed generation date of each feed file, null when absent or blank."""
    return notice_sources.read_notice_metadata(_t(spark, data_dir, "notice_feed"))


READ_NOTICE_METADATA_SQL = """
SELECT feed_file, max(nullif(trim(date_generated, E' \\t\\n\\r'), '')) AS date_generated
FROM notice_feed GROUP BY feed_file
"""


def decorate_vulnerability_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding (no status filter) with its notices by CVE; misses get null."""
    index = N.notice_index(_t(spark, data_dir, "notice_feed"))
    out = N.decorate_vulnerability_notices(_t(spark, data_dir, "vulnerabilities"), index)
    return out.select("_seq", "id", "lookup_key", "iavm_notices")


DECORATE_VULNERABILITY_NOTICES_SQL = f"""
WITH idx AS ({INDEX_SQL}),
v AS (SELECT _seq, id, CASE WHEN vulnerability_id IS NULL OR vulnerability_id = ''
                            THEN cve.id ELSE vulnerability_id END AS lookup_key
      FROM vulnerabilities)
SELECT v._seq, v.id, v.lookup_key, idx.notices AS iavm_notices
FROM v LEFT JOIN idx ON v.lookup_key = idx.cve_id
"""


def decorate_assessment_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assessment with the notices of all its rule's CVEs, in list order."""
    index = N.notice_index(_t(spark, data_dir, "notice_feed"))
    out = N.decorate_assessment_notices(_t(spark, data_dir, "assessments"), index)
    return out.select("_seq", "id", "iavm_notices")


def lookup_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices of each distinct vulnerability ID of the findings; [] when none."""
    index = N.notice_index(_t(spark, data_dir, "notice_feed"))
    vulns = _t(spark, data_dir, "vulnerabilities")
    cves = vulns.select(F.col("vulnerability_id").alias("cve_id")).where(
        F.col("cve_id").isNotNull() & (F.col("cve_id") != "")).distinct()
    return N.lookup_notices(cves, index)


LOOKUP_NOTICES_SQL = f"""
WITH idx AS ({INDEX_SQL}),
c AS (SELECT DISTINCT vulnerability_id AS cve_id FROM vulnerabilities
      WHERE vulnerability_id IS NOT NULL AND vulnerability_id <> '')
SELECT c.cve_id, coalesce(idx.notices, []) AS notices FROM c LEFT JOIN idx ON c.cve_id = idx.cve_id
"""


def host_notice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notice occurrences per host key and severity, open findings and all assessments."""
    return N.host_notice_summary(_t(spark, data_dir, "vulnerabilities"), _t(spark, data_dir, "assessments"),
                                 _t(spark, data_dir, "notice_feed"))


HOST_NOTICE_SUMMARY_SQL = f"""
WITH x AS ({XREF_SQL}),
v AS (SELECT aid, CASE WHEN vulnerability_id IS NULL OR vulnerability_id = '' THEN cve.id
                       ELSE vulnerability_id END AS cve
      FROM vulnerabilities WHERE lower(status) IN ('open', 'reopen')),
a AS (SELECT aid, unnest(finding.rule.cve_ids) AS cve FROM assessments),
r AS (SELECT aid, cve FROM v UNION ALL SELECT aid, cve FROM a)
SELECT CASE WHEN r.aid IS NULL OR r.aid = '' THEN '_no_aid' ELSE substr(r.aid, 1, 32) END AS host_key,
       coalesce(x.severity, 'UNKNOWN') AS severity, count(*) AS hits
FROM r JOIN x ON r.cve = x.cve_id GROUP BY 1, 2
"""


# --- Host map -----------------------------------------------------------------------

def build_host_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host ID -> (cid, aid) from assets with both keys; the latest delivery wins."""
    return E.build_host_map(_t(spark, data_dir, "hosts"))


BUILD_HOST_MAP_SQL = """
SELECT id AS _host_map_id, arg_max_null(cid, _seq) AS cid, arg_max_null(aid, _seq) AS aid
FROM hosts WHERE id IS NOT NULL AND id <> '' AND aid IS NOT NULL AND aid <> ''
GROUP BY id
"""


def _reported(df: DataFrame, job: str, flag: str) -> DataFrame:
    """Write ``df`` and, beside it, the number of rows and of those with ``flag``, counted on the way."""
    run_dir = session.new_run_dir(df.sparkSession, job)
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(flag).alias(flag)).write.parquet(storage.join(run_dir, "rows"))
    storage.write_json(storage.join(run_dir, "report.json"), seen.get)
    return df.sparkSession.read.parquet(storage.join(run_dir, "rows"))


def decorate_aid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with ``aid`` from the host map where ``host.id`` hits."""
    host_map = E.build_host_map(_t(spark, data_dir, "hosts"))
    out = E.decorate_aid(_t(spark, data_dir, "applications"), host_map)
    return _reported(out.select("_seq", "id", F.col("host.id").alias("host_id"), "aid",
                                F.col("_aid_matched").alias("matched")), "decorate_aid", "matched")


DECORATE_AID_SQL = f"""
WITH m AS ({BUILD_HOST_MAP_SQL})
SELECT a._seq, a.id, a.host.id AS host_id,
       CASE WHEN m._host_map_id IS NOT NULL THEN m.aid ELSE a.aid END AS aid,
       m._host_map_id IS NOT NULL AS matched
FROM applications a LEFT JOIN m ON a.host.id = m._host_map_id
"""


def filter_host_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-map entries of the tenant of the earliest landed host row."""
    hosts = _t(spark, data_dir, "hosts")
    first = hosts.orderBy("_seq").select("cid").limit(1).collect()
    cid = first[0]["cid"] if first else None
    host_map = E.build_host_map(hosts)
    if cid is None:
        return host_map.limit(0)
    return Q.filter_host_map(host_map, cid=cid)


FILTER_HOST_MAP_SQL = f"""
WITH m AS ({BUILD_HOST_MAP_SQL})
SELECT * FROM m WHERE cid = (SELECT cid FROM hosts ORDER BY _seq LIMIT 1)
"""


def link_host_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host IDs that are one machine, by the agents they have had in common."""
    return I.link_host_identities(_t(spark, data_dir, "hosts"))


LINK_HOST_IDENTITIES_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT id, aid FROM hosts WHERE id <> '' AND aid <> ''),
e AS (SELECT DISTINCT a.id AS x, b.id AS y FROM l a JOIN l b USING (aid)),
r AS (SELECT DISTINCT id AS x, id AS y FROM hosts WHERE id <> '' UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
m AS (SELECT x AS host_id, min(y) AS machine_id, count(*) AS host_ids FROM r GROUP BY x)
SELECT m.host_id, m.machine_id, m.host_ids, count(DISTINCT l.aid) AS agents
FROM m LEFT JOIN r ON r.x = m.host_id LEFT JOIN l ON l.id = r.y GROUP BY ALL
"""


# --- Groups ---------------------------------------------------------------------------

GROUP_NAME = "Cloud Lab"
REQUESTED_GROUP = " Cloud Lab "
RESOLVE_NAMES = ["Cloud Lab", " Finance ", "cloud lab", "Nonexistent", "", "  "]


def host_group_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs of the groups named 'Cloud Lab', which the request pads with spaces."""
    return E.host_group_ids(_t(spark, data_dir, "host_groups"), REQUESTED_GROUP)


HOST_GROUP_IDS_SQL = """
SELECT DISTINCT id FROM host_groups WHERE name = 'Cloud Lab'
"""


def resolve_group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution of a fixed request list, unresolved names included."""
    return E.resolve_group_names(_t(spark, data_dir, "host_groups"), RESOLVE_NAMES)


RESOLVE_GROUP_NAMES_SQL = """
WITH req AS (SELECT DISTINCT trim(n) AS name
             FROM (SELECT unnest(['Cloud Lab', ' Finance ', 'cloud lab', 'Nonexistent', '', '  ']) AS n)
             WHERE trim(n) <> ''),
g AS (SELECT name, arg_min(id, _seq) AS id FROM host_groups GROUP BY name)
SELECT req.name, g.id, g.id IS NOT NULL AS resolved FROM req LEFT JOIN g ON req.name = g.name
"""


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset rows in the earliest group named 'Cloud Lab'."""
    groups = _t(spark, data_dir, "host_groups")
    first = groups.where(F.col("name") == GROUP_NAME).orderBy("_seq").select("id").limit(1).collect()
    hosts = _t(spark, data_dir, "hosts")
    if not first:
        return hosts.select("_seq", "id", "aid").limit(0)
    return E.group_members(hosts, first[0]["id"]).select("_seq", "id", "aid")


GROUP_MEMBERS_SQL = """
SELECT _seq, id, aid FROM hosts
WHERE list_contains(groups, (SELECT id FROM host_groups WHERE name = 'Cloud Lab' ORDER BY _seq LIMIT 1))
"""


# --- Details by ID ------------------------------------------------------------------------

def vulnerability_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the findings that were ever delivered as closed."""
    vulns = _t(spark, data_dir, "vulnerabilities")
    ids = vulns.where(F.col("status") == "closed").select("id")
    return E.rows_with_ids(vulns, ids).select("_seq", "id", "status")


VULNERABILITY_DETAILS_SQL = """
SELECT _seq, id, status FROM vulnerabilities
WHERE id IN (SELECT id FROM vulnerabilities WHERE status = 'closed')
"""


def application_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, whole, of the applications ever flagged suspicious."""
    apps = _t(spark, data_dir, "applications")
    ids = apps.where(F.col("is_suspicious")).select("id")
    return E.rows_with_ids(apps, ids)


APPLICATION_DETAILS_SQL = """
SELECT * FROM applications WHERE id IN (SELECT id FROM applications WHERE is_suspicious)
"""


def remediation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remediations named by the affected apps of findings."""
    return E.remediation_details(_t(spark, data_dir, "vulnerabilities"), _t(spark, data_dir, "remediations"))


REMEDIATION_DETAILS_SQL = """
SELECT id, action, reference, link FROM remediations WHERE id IN (
  SELECT unnest(app.remediation.ids) FROM (SELECT unnest(apps) AS app FROM vulnerabilities))
"""


def rule_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules named by assessment findings."""
    out = E.rule_details(_t(spark, data_dir, "assessments"), _t(spark, data_dir, "rules"))
    return out.select("id", "name", "severity", "benchmark_name")


RULE_DETAILS_SQL = """
SELECT id, name, severity, benchmark_name FROM rules
WHERE id IN (SELECT finding.rule.id FROM assessments WHERE finding.rule.id <> '')
"""


def evaluation_logic_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence records that assessments or the apps of findings name."""
    return E.evaluation_logic_details(_t(spark, data_dir, "assessments"), _t(spark, data_dir, "vulnerabilities"),
                                      _t(spark, data_dir, "evaluation_logic"))


EVALUATION_LOGIC_DETAILS_SQL = """
SELECT * FROM evaluation_logic WHERE id <> '' AND id IN (
  SELECT finding.evaluation_logic.id FROM assessments
  UNION ALL SELECT app.evaluation_logic.id FROM (SELECT unnest(apps) AS app FROM vulnerabilities))
"""


def strip_compliance_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments without compliance mappings; ``changed`` marks rows that had a rule."""
    out = E.strip_compliance_mappings(_t(spark, data_dir, "assessments"))
    return _reported(out.select("_seq", "id", F.col("_rule_changed").alias("changed")), "strip_compliance_mappings", "changed")


STRIP_COMPLIANCE_MAPPINGS_SQL = "SELECT _seq, id, finding.rule IS NOT NULL AS changed FROM assessments"


DECORATE_ASSESSMENT_NOTICES_SQL = f"""
WITH idx AS ({INDEX_SQL}),
a AS (SELECT row_number() OVER () AS rn, _seq, id, finding.rule.cve_ids AS cves FROM assessments),
e AS (SELECT rn, unnest(cves) AS cve, unnest(generate_series(1, len(cves))) AS p FROM a),
h AS (SELECT e.rn, flatten(list(idx.notices ORDER BY e.p)) AS notices
      FROM e JOIN idx ON e.cve = idx.cve_id GROUP BY e.rn)
SELECT a._seq, a.id, h.notices AS iavm_notices FROM a LEFT JOIN h ON a.rn = h.rn
"""
