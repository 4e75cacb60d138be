"""Declared schemas of the landed inventory tables (Spark DDL).

Streaming file sources need a schema up front, and JSON exports are read back
with these so that text never gets re-typed by inference (hex host IDs such as
``0123`` or ``1e5`` would otherwise turn into numbers).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

HOSTS = (
    "id STRING, aid STRING, cid STRING, hostname STRING, platform_name STRING, os_version STRING, "
    "product_type_desc STRING, external_ip STRING, current_mac_address STRING, "
    "last_seen_timestamp STRING, groups ARRAY<STRING>, tags ARRAY<STRING>, _seq BIGINT"
)

HOST_FACETS = (
    "id STRING, system_insights STRUCT<cpu_cores: BIGINT, memory_mb: BIGINT, disk_encrypted: BOOLEAN, "
    "last_boot_timestamp: STRING>, third_party STRUCT<source: STRING, asset_number: STRING, criticality: STRING>, "
    "risk_factors ARRAY<STRUCT<name: STRING, severity: STRING>>, _seq BIGINT"
)

HOST_GROUPS = (
    "id STRING, name STRING, group_type STRING, description STRING, created_timestamp STRING, _seq BIGINT"
)

APPLICATIONS = (
    "id STRING, cid STRING, name STRING, vendor STRING, version STRING, software_type STRING, "
    "name_vendor STRING, name_vendor_version STRING, versioning_scheme STRING, groups ARRAY<STRING>, "
    "category STRING, architectures ARRAY<STRING>, first_seen_timestamp STRING, "
    "last_updated_timestamp STRING, is_suspicious BOOLEAN, is_normalized BOOLEAN, "
    "host STRUCT<id: STRING, groups: ARRAY<STRING>, tags: ARRAY<STRING>, platform_name: STRING, "
    "product_type_desc: STRING, external_ip: STRING, current_mac_address: STRING>, "
    "aid STRING, _seq BIGINT, landed_at TIMESTAMP"
)

VULNERABILITIES = (
    "id STRING, cid STRING, aid STRING, vulnerability_id STRING, vulnerability_metadata_id STRING, "
    "data_providers ARRAY<STRUCT<provider: STRING>>, created_timestamp STRING, updated_timestamp STRING, "
    "status STRING, apps ARRAY<STRUCT<vendor_normalized: STRING, product_name_version: STRING, "
    "product_name_normalized: STRING, sub_status: STRING, remediation: STRUCT<ids: ARRAY<STRING>>, "
    "evaluation_logic: STRUCT<id: STRING>, remediation_info: STRUCT<recommended_id: STRING, "
    "minimum_id: STRING>>>, suppression_info STRUCT<is_suppressed: BOOLEAN>, confidence STRING, "
    "cve STRUCT<id: STRING, severity: STRING, is_cisa_kev: BOOLEAN, exprt_rating: STRING, "
    "exploit_status: STRING, base_score: DOUBLE>, host_info STRUCT<groups: ARRAY<STRING>, "
    "tags: ARRAY<STRING>, platform_name: STRING, product_type_desc: STRING, hostname: STRING>, "
    "_seq BIGINT, landed_at TIMESTAMP"
)

COMPLIANCE_MAPPINGS = (
    "ARRAY<STRUCT<framework: STRING, version: STRING, controls: ARRAY<STRUCT<id: STRING, control: STRING>>>>"
)

RULE_FIELDS = (
    "id: STRING, name: STRING, authority: STRING, platform_name: STRING, benchmark_type: STRING, "
    "benchmark_name: STRING, severity: STRING, recommendation_id: STRING, group_id: STRING, "
    "group_name: STRING, policy_id: STRING, policy_name: STRING, edited: BOOLEAN, "
    f"compliance_mappings: {COMPLIANCE_MAPPINGS}, cve_ids: ARRAY<STRING>"
)

ASSESSMENTS = (
    "id STRING, aid STRING, cid STRING, created_timestamp STRING, updated_timestamp STRING, "
    "finding STRUCT<status_since_timestamp: STRING, status: STRING, evaluation_reason: STRING, "
    f"evaluation_logic_type: STRING, rule: STRUCT<{RULE_FIELDS}>, evaluation_logic: STRUCT<id: STRING>>, "
    "host STRUCT<groups: ARRAY<STRING>, tags: ARRAY<STRING>, platform_name: STRING>, "
    "_seq BIGINT, landed_at TIMESTAMP"
)

EVALUATION_LOGIC = (
    "id STRING, aid STRING, cid STRING, logic ARRAY<STRUCT<title: STRING, type: STRING, expected: STRING, "
    "found: STRING, matched: BOOLEAN>>, _seq BIGINT"
)

RULES = (
    "id STRING, name STRING, authority STRING, platform_name STRING, benchmark_type STRING, "
    "benchmark_name STRING, severity STRING, recommendation_id STRING, group_id STRING, "
    "group_name STRING, policy_id STRING, policy_name STRING, edited BOOLEAN, "
    f"compliance_mappings {COMPLIANCE_MAPPINGS}, cve_ids ARRAY<STRING>, description STRING"
)

NOTICE_FEED = (
    "seq BIGINT, feed_file STRING, date_generated STRING, notice_id STRING, number STRING, "
    "severity STRING, title STRING, cves ARRAY<STRING>"
)

REMEDIATIONS = "id STRING, action STRING, reference STRING, link STRING"

API_PAGES = (
    "page_seq BIGINT, dataset STRING, status_code INT, body STRUCT<resources: ARRAY<STRING>, "
    "errors: ARRAY<STRING>, meta: STRUCT<pagination: STRUCT<after: STRING, total: BIGINT>>>, "
    "fetched_at TIMESTAMP"
)

HOST_MAP = "_host_map_id STRING, cid STRING, aid STRING"

NOTICE = "STRUCT<iavm_number: STRING, iavm_severity: STRING, iavm_title: STRING>"

TABLES = {
    "hosts": HOSTS,
    "host_facets": HOST_FACETS,
    "host_groups": HOST_GROUPS,
    "applications": APPLICATIONS,
    "vulnerabilities": VULNERABILITIES,
    "assessments": ASSESSMENTS,
    "evaluation_logic": EVALUATION_LOGIC,
    "rules": RULES,
    "notice_feed": NOTICE_FEED,
    "remediations": REMEDIATIONS,
    "api_pages": API_PAGES,
}

# Columns added by enrichment, per exported dataset.
ENRICHED = {
    "applications": APPLICATIONS + ", cpe STRING, cpe_match_type STRING",
    "vulnerabilities": VULNERABILITIES + f", iavm_notices ARRAY<{NOTICE}>",
    "assessments": ASSESSMENTS.replace(f", compliance_mappings: {COMPLIANCE_MAPPINGS}", "")
    + f", iavm_notices ARRAY<{NOTICE}>",
    "host_map": HOST_MAP,
}
