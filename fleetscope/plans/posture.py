"""Ready-made reports on where the fleet stands: controls, notices, fixes, changes, and pages of one host.

Findings and assessments are delivered again and again.  The reports take each
record's latest delivery, so delivering the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetscope.functions.keys import is_open
from fleetscope.functions.text import blank_to_null, present
from fleetscope.operators import enrich as E
from fleetscope.operators import filters as Q
from fleetscope.operators.joins import checked_broadcast
from fleetscope.operators.notices import vulnerability_lookup_key
from fleetscope.session import written
from fleetscope.sources.notices import read_notice_xref
from fleetscope.sources.tables import read_table

CHANGES_FROM, CHANGES_TO = "2025-10-01T00:00:00Z", "2025-12-01T00:00:00Z"


def latest(records: DataFrame, **columns: Column) -> DataFrame:
    """``id`` and ``columns`` of each record's latest delivery; records without an id are left out."""
    last = F.max_by(F.struct(*[c.alias(name) for name, c in columns.items()]), "_seq")
    return records.where(present("id")).groupBy("id").agg(last.alias("_last")).select("id", "_last.*")


def compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes and failures for each control of each framework, over the latest assessments."""
    rows = latest(read_table(spark, data_dir, "assessments"), aid=blank_to_null(F.col("aid")),
                  status=F.lower("finding.status"), mappings=F.col("finding.rule.compliance_mappings"))
    frameworks = rows.select("id", "aid", "status", F.explode("mappings").alias("m"))
    controls = frameworks.select("id", "aid", "status", "m.framework", "m.version", F.explode("m.controls").alias("c")).select(
        "id", "aid", "status", "framework", "version", F.col("c.control").alias("control")).where(
        present("framework") & present("control")).distinct()
    passed, failed = F.count_if(F.col("status") == "pass"), F.count_if(F.col("status") == "fail")
    return controls.groupBy("framework", "version", "control").agg(
        passed.alias("passed"), failed.alias("failed"), (F.count(F.lit(1)) - passed - failed).alias("other"),
        F.count_distinct(F.when(F.col("status") == "fail", F.col("aid"))).alias("failed_hosts")).withColumn(
        "pass_rate", F.try_divide("passed", F.col("passed") + F.col("failed")))


LATEST_ROWS = "SELECT * FROM {} WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC) = 1"

COMPLIANCE_SCORECARD_SQL = f"""
WITH l AS ({LATEST_ROWS.format("assessments")}),
m AS (SELECT id, aid, lower(finding.status) AS status, unnest(finding.rule.compliance_mappings) AS m FROM l),
c AS (SELECT id, aid, status, m.framework AS framework, m.version AS version, unnest(m.controls) AS c FROM m),
d AS (SELECT DISTINCT id, nullif(aid, '') AS aid, status, framework, version, c.control AS control FROM c
      WHERE framework <> '' AND c.control <> '')
SELECT framework, version, control, count(*) FILTER (status = 'pass') AS passed, count(*) FILTER (status = 'fail') AS failed,
       count(*) FILTER (coalesce(status, '') NOT IN ('pass', 'fail')) AS other,
       count(DISTINCT aid) FILTER (status = 'fail') AS failed_hosts,
       count(*) FILTER (status = 'pass') / nullif(count(*) FILTER (status IN ('pass', 'fail')), 0) AS pass_rate
FROM d GROUP BY ALL
"""


def remediation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended fixes, ranked by the number of current findings that each addresses."""
    found = latest(read_table(spark, data_dir, "vulnerabilities"), aid=blank_to_null(F.col("aid")), status=F.col("status"),
                   critical=F.coalesce(F.upper("cve.severity") == "CRITICAL", F.lit(False)),
                   fixes=F.array_distinct(F.transform("apps", lambda a: a["remediation_info"]["recommended_id"])))
    fixes = read_table(spark, data_dir, "remediations").groupBy(F.col("id").alias("remediation_id")).agg(
        F.min("action").alias("action"))
    named = found.where(is_open("status")).select("aid", "critical", F.explode("fixes").alias("remediation_id"))
    plan = named.join(checked_broadcast(fixes), "remediation_id").groupBy("remediation_id").agg(
        F.first("action").alias("action"), F.count(F.lit(1)).alias("findings"), F.count_if("critical").alias("critical"),
        F.count_distinct("aid").alias("hosts"))
    # One row for each fix: a reference table, numbered in one piece.
    rank = F.row_number().over(Window.orderBy(F.desc("findings"), "remediation_id"))
    return plan.withColumn("rank", rank.cast("bigint"))


REMEDIATION_PLAN_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_ROWS.format("vulnerabilities")}) WHERE lower(status) IN ('open', 'reopen')),
a AS (SELECT id, aid, cve, unnest(apps) AS app FROM l),
f AS (SELECT DISTINCT id, nullif(aid, '') AS aid, coalesce(upper(cve.severity) = 'CRITICAL', false) AS critical,
             app.remediation_info.recommended_id AS rid FROM a),
p AS (SELECT r.id AS remediation_id, r.action, count(*) AS findings, count(*) FILTER (critical) AS critical,
             count(DISTINCT f.aid) AS hosts
      FROM f JOIN (SELECT id, min(action) AS action FROM remediations GROUP BY id) r ON f.rid = r.id GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY findings DESC, remediation_id) AS rank FROM p
"""


def hosts_of_notices(found: DataFrame, listed: DataFrame) -> DataFrame:
    """``number, hosts``: the different ``aid`` of the findings, ``_cve, aid``, whose CVE a notice lists (``number, _cve``).

    Many notices list the same CVE, so findings are not repeated for each of them. Each CVE's hosts
    are bits, and a notice's hosts are the bits of its CVEs taken together.
    """
    known = found.where("aid IS NOT NULL")
    hosts = written(known.select("aid").distinct().withColumn("_host", F.monotonically_increasing_id()), "numbered-hosts")
    bits = known.join(hosts, "aid").select("_cve", F.bitmap_bucket_number("_host").alias("_bucket"), F.bitmap_bit_position("_host").alias("_bit"))
    # Dealt out first, so that a CVE's bits are set in one place and not once in each task that has some of its findings.
    per_cve = bits.repartition("_cve", "_bucket").groupBy("_cve", "_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    per_notice = per_cve.join(checked_broadcast(listed), "_cve").groupBy("number", "_bucket").agg(F.bitmap_or_agg("_bits").alias("_bits"))
    return per_notice.groupBy("number").agg(F.sum(F.bitmap_count("_bits")).alias("hosts"))


def notice_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current findings and hosts that each advisory notice still affects, cleared notices included."""
    feed = read_table(spark, data_dir, "notice_feed")
    notices = feed.where("number IS NOT NULL").groupBy("number").agg(
        F.max_by(F.struct("severity", "title"), "seq").alias("_last")).select("number", "_last.*")
    listed = read_notice_xref(feed.where("number IS NOT NULL")).select("number", F.col("cve_id").alias("_cve")).distinct()
    found = latest(read_table(spark, data_dir, "vulnerabilities"), aid=blank_to_null(F.col("aid")), status=F.col("status"),
                   _cve=vulnerability_lookup_key()).where(is_open("status"))
    found = written(found.join(checked_broadcast(listed.select("_cve").distinct()), "_cve", "left_semi").select("_cve", "aid"), "listed-findings")
    findings = listed.join(found.groupBy("_cve").agg(F.count(F.lit(1)).alias("_n")), "_cve").groupBy("number").agg(F.sum("_n").alias("findings"))
    counts = findings.join(hosts_of_notices(found, listed), "number", "left")
    return notices.join(counts, "number", "left").fillna(0, ["findings", "hosts"])


NOTICE_EXPOSURE_SQL = f"""
WITH l AS (SELECT id, nullif(aid, '') AS aid, coalesce(nullif(vulnerability_id, ''), cve.id) AS cve
           FROM ({LATEST_ROWS.format("vulnerabilities")}) WHERE lower(status) IN ('open', 'reopen')),
n AS (SELECT number, arg_max_null(severity, seq) AS severity, arg_max_null(title, seq) AS title
      FROM notice_feed WHERE number IS NOT NULL GROUP BY number),
c AS (SELECT number, unnest(cves) AS cve FROM notice_feed),
d AS (SELECT DISTINCT number, trim(cve, E' \\t\\n\\r') AS cve FROM c WHERE trim(cve, E' \\t\\n\\r') <> '')
SELECT n.number, n.severity, n.title, count(DISTINCT l.id) AS findings, count(DISTINCT l.aid) AS hosts
FROM n LEFT JOIN d ON n.number = d.number LEFT JOIN l ON d.cve = l.cve GROUP BY ALL
"""


def finding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to tell a receiver that has the open findings of one instant and wants those of a later one.

    Both states come from one aggregation over the findings.
    """
    rows = read_table(spark, data_dir, "vulnerabilities").where(present("id")).select(
        "id", "landed_at", "_seq", F.struct("_seq", "status", "aid").alias("_row"))

    def state(instant: str) -> Column:
        return F.max_by(F.when(F.col("landed_at") <= F.lit(instant).cast("timestamp"), F.col("_row")),
                        F.when(F.col("landed_at") <= F.lit(instant).cast("timestamp"), F.col("_seq")))

    both = rows.groupBy("id").agg(state(CHANGES_FROM).alias("_a"), state(CHANGES_TO).alias("_b"))
    before, after = (F.when(is_open(f"{side}.status"), F.col(side)) for side in ("_a", "_b"))
    both = both.select("id", before.alias("a"), after.alias("b"))
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("a._seq").eqNullSafe(F.col("b._seq"))).select(
        "id", change.alias("change"), F.when(F.col("b").isNull(), F.col("a.aid")).otherwise(F.col("b.aid")).alias("aid"),
        F.col("a._seq").alias("before_seq"), F.col("b._seq").alias("after_seq"))


FINDING_CHANGES_SQL = f"""
WITH a AS (SELECT * FROM (SELECT id, aid, status, _seq FROM vulnerabilities WHERE id <> '' AND landed_at <= TIMESTAMPTZ '{CHANGES_FROM}'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC) = 1) WHERE lower(status) IN ('open', 'reopen')),
b AS (SELECT * FROM (SELECT id, aid, status, _seq FROM vulnerabilities WHERE id <> '' AND landed_at <= TIMESTAMPTZ '{CHANGES_TO}'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC) = 1) WHERE lower(status) IN ('open', 'reopen'))
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN b.id IS NULL THEN a.aid ELSE b.aid END AS aid, a._seq AS before_seq, b._seq AS after_seq
FROM a FULL JOIN b ON a.id = b.id WHERE a._seq IS DISTINCT FROM b._seq
"""


def query_assessments_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page of the failed assessments of Windows rules that mention the registry."""
    matched = Q.filter_assessments(read_table(spark, data_dir, "assessments"), status="fail", rule_platform="windows", q="registry")
    return Q.paginate(matched, [F.col("_seq"), F.col("id")], limit=20, offset=5).with_totals("_seq", "id")


def query_host_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page of the software and one of the assessments of the first assessed host."""
    assessments = read_table(spark, data_dir, "assessments")
    aid = assessments.where(present("aid")).agg(F.min_by("aid", "_seq")).first()[0]
    applications = E.decorate_aid(read_table(spark, data_dir, "applications"),
                                  E.build_host_map(read_table(spark, data_dir, "hosts")))
    pages = [Q.records_by_aid(rows, aid).with_totals("_seq", "id").select(F.lit(name).alias("dataset"), "_seq", "id", "total", "count")
             for name, rows in (("applications", applications), ("assessments", assessments))]
    return pages[0].unionByName(pages[1])


QUERY_HOST_PAGES_SQL = """
WITH m AS (SELECT id AS hid, arg_max_null(aid, _seq) AS aid FROM hosts WHERE id <> '' AND aid <> '' GROUP BY id),
r AS (SELECT 'applications' AS dataset, a._seq, a.id, CASE WHEN m.hid IS NOT NULL THEN m.aid ELSE a.aid END AS aid
      FROM applications a LEFT JOIN m ON a.host.id = m.hid
      UNION ALL SELECT 'assessments', _seq, id, aid FROM assessments),
p AS (SELECT dataset, _seq, id, count(*) OVER (PARTITION BY dataset) AS total,
             row_number() OVER (PARTITION BY dataset ORDER BY _seq, id) AS n
      FROM r WHERE aid = (SELECT aid FROM assessments WHERE aid <> '' ORDER BY _seq LIMIT 1))
SELECT dataset, _seq, id, total, least(total, 100) AS count FROM p WHERE n <= 100
"""
