"""Ready-made audits of the inventory: indicators, networks, allowed software, references, activity, repair times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import cpe
from fleetscope.functions.keys import is_open
from fleetscope.functions.text import blank_to_null, missing, present
from fleetscope.functions.timestamps import ISO_DATE_TIME, is_iso_date_time, parse_instant
from fleetscope.operators import activity, networks, quantiles, references, watchlist
from fleetscope.operators.joins import checked_broadcast
from fleetscope.operators.search_index import SearchIndex
from fleetscope.operators.software_ids import normalize_products
from fleetscope.plans.posture import LATEST_ROWS, latest
from fleetscope.session import new_run_dir, written
from fleetscope.sources.tables import read_table

SEARCHED = ("hosts", "applications", "vulnerabilities", "assessments", "evaluation_logic")
SEARCH_TERMS = ("CVE-2024-1", "chrome")


def search_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each dataset that contain a term of the watchlist in any text value."""
    return watchlist.search_watchlist(read_table(spark, data_dir, "watchlist"), {name: read_table(spark, data_dir, name) for name in SEARCHED})


def search_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings with one of the terms anywhere in their record, field names included, by an index of the findings."""
    index = SearchIndex.build(read_table(spark, data_dir, "vulnerabilities"), new_run_dir(spark, "search-index"))
    found = None
    for term in SEARCH_TERMS:
        rows = index.search(term).select(F.lit(term).alias("term"), "_seq", "id")
        found = rows if found is None else found.unionByName(rows)
    return found


def network_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts and current findings of each planned network, and of the hosts outside all of them."""
    plan = written(networks.read_networks(read_table(spark, data_dir, "networks")), "networks")
    hosts = latest(read_table(spark, data_dir, "hosts"), aid=blank_to_null(F.col("aid")), address=F.col("external_ip"))
    placed = hosts.join(checked_broadcast(networks.narrowest_network(hosts, plan)), "address", "left").select(
        "id", "aid", F.coalesce("network", F.lit("none")).alias("network"))
    placed = written(placed, "placed-hosts")
    found = latest(read_table(spark, data_dir, "vulnerabilities"), aid=F.col("aid"), status=F.col("status"),
                   critical=F.upper("cve.severity") == "CRITICAL").where(is_open("status") & present("aid"))
    per_agent = found.groupBy("aid").agg(F.count(F.lit(1)).alias("findings"), F.count_if("critical").alias("critical"))
    # An agent under several host ids counts once in each of their networks.
    sums = placed.select("network", "aid").distinct().join(per_agent, "aid").groupBy("network").agg(
        F.sum("findings").alias("findings"), F.sum("critical").alias("critical"))
    counts = placed.groupBy("network").agg(F.count(F.lit(1)).alias("hosts"))
    rows = plan.select("network", "name").union(counts.where("network = 'none'").select("network", F.lit(None).cast("string")))
    return rows.join(counts, "network", "left").join(sums, "network", "left").fillna(0).select("network", "name", "hosts", "findings", "critical")


_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = "\\.".join([_OCTET] * 4)
_NUMBER = " + ".join(f"split_part({{0}}, '.', {k})::BIGINT * {256 ** (4 - k)}" for k in range(1, 5))

NETWORK_EXPOSURE_SQL = f"""
WITH t AS (SELECT seq, name, split_part(trim(cidr), '/', 1) AS a, split_part(trim(cidr), '/', 2)::INT AS len FROM networks
           WHERE regexp_full_match(trim(cidr), '{_ADDRESS}/(3[0-2]|[12][0-9]|[0-9])')),
n AS (SELECT len, ({_NUMBER.format("a")}) // (1::BIGINT << (32 - len)) * (1::BIGINT << (32 - len)) AS start, arg_min_null(name, seq) AS name
      FROM t GROUP BY ALL),
h AS (SELECT id, nullif(aid, '') AS aid, CASE WHEN regexp_full_match(external_ip, '{_ADDRESS}') THEN external_ip END AS ip
      FROM ({LATEST_ROWS.format("hosts")})),
p AS (SELECT h.id, h.aid, arg_max(n.start, n.len) AS start, max(n.len) AS len
      FROM h LEFT JOIN n ON ({_NUMBER.format("h.ip")}) BETWEEN n.start AND n.start + (1::BIGINT << (32 - n.len)) - 1 GROUP BY ALL),
v AS (SELECT aid, upper(cve.severity) = 'CRITICAL' AS critical FROM ({LATEST_ROWS.format("vulnerabilities")})
      WHERE lower(status) IN ('open', 'reopen') AND aid <> ''),
s AS (SELECT start, len, count(*) AS findings, count(*) FILTER (critical) AS critical
      FROM (SELECT DISTINCT start, len, aid FROM p) JOIN v USING (aid) GROUP BY ALL),
c AS (SELECT start, len, count(*) AS hosts FROM p GROUP BY ALL),
w AS (SELECT start, len, name FROM n UNION ALL SELECT start, len, NULL FROM c WHERE len IS NULL)
SELECT CASE WHEN w.len IS NULL THEN 'none' ELSE concat(w.start >> 24, '.', (w.start >> 16) & 255, '.', (w.start >> 8) & 255, '.', w.start & 255,
       '/', w.len) END AS network, w.name, coalesce(c.hosts, 0) AS hosts, coalesce(s.findings, 0) AS findings, coalesce(s.critical, 0) AS critical
FROM w LEFT JOIN c ON w.start IS NOT DISTINCT FROM c.start AND w.len IS NOT DISTINCT FROM c.len
LEFT JOIN s ON w.start IS NOT DISTINCT FROM s.start AND w.len IS NOT DISTINCT FROM s.len
"""


def _named(rows: DataFrame) -> DataFrame:
    """Rows with ``vendor`` and ``name`` in the form of CPE names."""
    staged = normalize_products(rows, out="_product", vendor_out="_vendor")
    return staged.withColumn("vendor", cpe.vendor_overridden("_vendor", "_product")).withColumn("product", F.col("_product")).drop("_vendor", "_product")


def audit_software(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed software on the allow-list, or one letter of the vendor away from an entry."""
    # Tables of their own, as filters would otherwise repeat the rules for names.
    installed = written(_named(read_table(spark, data_dir, "applications").select("id", "vendor", "name", F.col("host.id").alias("host"))), "named")
    software = written(installed.where("vendor <> '' OR product <> ''").groupBy("vendor", "product").agg(
        F.count_distinct(blank_to_null(F.col("id"))).alias("installs"), F.count_distinct(blank_to_null(F.col("host"))).alias("hosts")), "software")
    allowed = written(_named(read_table(spark, data_dir, "approved_software").where(present("product")).select(
        "seq", "vendor", F.col("product").alias("name"))), "named").groupBy("vendor", "product").agg(F.min("seq").alias("entry"))
    exact = software.join(checked_broadcast(allowed), ["vendor", "product"], "left")
    # Names one letter apart become the same when a letter is left out of one or both.
    variants = F.array_distinct(F.transform(F.sequence(F.lit(0), F.length("vendor")), lambda k: F.xxhash64(F.concat(
        F.substring("vendor", F.lit(1), k), F.substring("vendor", k + 2, F.length("vendor"))))))
    variants = F.array_union(variants, F.array(F.xxhash64("vendor")))
    entries = allowed.select("product", F.explode(variants).alias("_variant"), F.col("vendor").alias("_vendor"), F.col("entry").alias("_entry"))
    near = exact.where("entry IS NULL").select("vendor", "product", F.explode(variants).alias("_variant")).join(
        checked_broadcast(entries), ["product", "_variant"]).where(F.levenshtein("vendor", "_vendor") == 1).groupBy("vendor", "product").agg(
        F.min("_entry").alias("_near"))
    match = F.when(F.col("entry").isNotNull(), "exact").when(F.col("_near").isNotNull(), "near").otherwise("none")
    return exact.join(near, ["vendor", "product"], "left").select(
        "vendor", "product", match.alias("match"), F.coalesce("entry", "_near").alias("entry"), "installs", "hosts")


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to hosts, groups, rules, fixes and evidence that aren't there."""
    names = {*references.REFERENCES, *(t.split(".")[0] for fields in references.REFERENCES.values() for t in fields.values())}
    return references.dangling_references({name: read_table(spark, data_dir, name) for name in names})


# Each reference as dataset, field, a list of its values in a record, and the table and column that it names.
_REFERENCES = [
    ("hosts", "groups", "groups", "host_groups.id"),
    ("applications", "host.id", "[host.id]", "hosts.id"),
    ("applications", "groups", "groups", "host_groups.id"),
    ("vulnerabilities", "aid", "[aid]", "hosts.aid"),
    ("vulnerabilities", "host_info.groups", "host_info.groups", "host_groups.id"),
    ("vulnerabilities", "apps.remediation.ids", "flatten([a.remediation.ids FOR a IN apps])", "remediations.id"),
    ("vulnerabilities", "apps.remediation_info.recommended_id", "[a.remediation_info.recommended_id FOR a IN apps]", "remediations.id"),
    ("vulnerabilities", "apps.remediation_info.minimum_id", "[a.remediation_info.minimum_id FOR a IN apps]", "remediations.id"),
    ("vulnerabilities", "apps.evaluation_logic.id", "[a.evaluation_logic.id FOR a IN apps]", "evaluation_logic.id"),
    ("assessments", "aid", "[aid]", "hosts.aid"),
    ("assessments", "host.groups", "host.groups", "host_groups.id"),
    ("assessments", "finding.rule.id", "[finding.rule.id]", "rules.id"),
    ("assessments", "finding.evaluation_logic.id", "[finding.evaluation_logic.id]", "evaluation_logic.id"),
]

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{field}' AS field, value, count(*) AS records
FROM (SELECT unnest(list_distinct({values})) AS value FROM {dataset})
WHERE value <> '' AND value NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL) GROUP BY value"""
    for dataset, field, values, target in _REFERENCES for table, column in [target.split(".")])


def active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts heard from in the last 1, 7 and 30 days, for each day; daily summaries are kept as a table."""
    landed = [read_table(spark, data_dir, name).select("aid", "landed_at") for name in ("vulnerabilities", "assessments")]
    return activity.active_hosts(written(activity.daily_hosts(landed[0].union(landed[1])), "daily-hosts"))


def remediation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long closed findings were open, per severity and month of closing."""
    found = latest(read_table(spark, data_dir, "vulnerabilities"), status=F.lower("status"), opened=F.col("created_timestamp"),
                   closed=F.col("updated_timestamp"), severity=F.upper(F.when(missing("cve.severity"), "UNKNOWN").otherwise(F.col("cve.severity"))))
    closed = found.where((F.col("status") == "closed") & is_iso_date_time("opened") & is_iso_date_time("closed"))
    micros = F.unix_micros(parse_instant("closed")) - F.unix_micros(parse_instant("opened"))
    times = closed.select("severity", F.trunc(parse_instant("closed"), "month").alias("month"), (micros / 86_400_000_000).alias("days"))
    n = F.col("n")
    found = quantiles.ranked_values(times, ["severity", "month"], "days", {
        "_low": F.floor((n + 1) / 2), "_high": F.floor(n / 2) + 1, "p90_days": F.floor((9 * n + 9) / 10)})
    return found.select("severity", "month", n.alias("closed"), ((F.col("_low") + F.col("_high")) / 2).alias("median_days"), "p90_days")


REMEDIATION_TIMES_SQL = f"""
WITH l AS (SELECT coalesce(nullif(upper(cve.severity), ''), 'UNKNOWN') AS severity, created_timestamp AS a, updated_timestamp AS b
           FROM ({LATEST_ROWS.format("vulnerabilities")}) WHERE lower(status) = 'closed'),
t AS (SELECT severity, try_cast(a AS TIMESTAMPTZ) AS a, try_cast(b AS TIMESTAMPTZ) AS b FROM l
      WHERE regexp_full_match(a, '{ISO_DATE_TIME[1:-2]}') AND regexp_full_match(b, '{ISO_DATE_TIME[1:-2]}')),
d AS (SELECT severity, date_trunc('month', b AT TIME ZONE 'UTC')::DATE AS month, (epoch_us(b) - epoch_us(a)) / 86400000000 AS days
      FROM t WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT severity, month, count(*) AS closed, quantile_cont(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days FROM d GROUP BY ALL
"""
