"""Host map, agent-ID decoration, projections and lookups by ID.

All of these are equi-joins or projections.  Tables that follow the fleet size
(host map) are joined through :func:`lookup_join`, which broadcasts them only
under a measured bound; reference tables (rules, remediations, groups) are
small by nature but go through the same check.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import blank_to_null, present, strip
from fleetscope.operators.joins import checked_broadcast, lookup_join


# --- Host map ---------------------------------------------------------------

def build_host_map(hosts: DataFrame, order_col: str = "_seq") -> DataFrame:
    """``(_host_map_id, cid, aid)`` from assets that have both an ID and an agent.

    Rows missing either key are dropped first, so a host whose latest delivery
    lost its agent keeps the agent of its latest delivery that had one.  Per
    host ID the delivery with the largest ``order_col`` wins (partial
    aggregation keeps the shuffle at one row per host and map task).
    """
    keyed = hosts.where(present("id") & present("aid"))
    last = keyed.groupBy(F.col("id").alias("_host_map_id")).agg(
        F.max_by(F.struct("cid", "aid"), order_col).alias("_last"))
    return last.select("_host_map_id", "_last.cid", "_last.aid")


def decorate_aid(applications: DataFrame, host_map: DataFrame) -> DataFrame:
    """Overwrite ``aid`` from the host map where ``host.id`` hits; misses keep their row.

    Adds ``_aid_matched`` (boolean).  ``cid`` is never copied and the row count
    is unchanged, since the host map is unique on its key.
    """
    dim = host_map.select(F.col("_host_map_id").alias("_hm_id"), F.col("aid").alias("_hm_aid"))
    joined = lookup_join(applications, blank_to_null(F.col("host.id")), dim, "_hm_id")
    matched = F.col("_hm_id").isNotNull()
    return (joined.withColumn("aid", F.when(matched, F.col("_hm_aid")).otherwise(F.col("aid")))
            .withColumn("_aid_matched", matched)
            .drop("_hm_id", "_hm_aid"))


# --- Projections --------------------------------------------------------------

def strip_compliance_mappings(assessments: DataFrame) -> DataFrame:
    """Drop ``finding.rule.compliance_mappings``; null findings and rules stay null.

    Adds ``_rule_changed``: true exactly when the row had a rule to change.
    """
    rule = F.col("finding.rule")
    # withField on a null struct stays null, and dropFields on a null rule too.
    finding = F.col("finding").withField("rule", rule.dropFields("compliance_mappings"))
    return (assessments.withColumn("_rule_changed", rule.isNotNull())
            .withColumn("finding", finding))


def select_fields(df: DataFrame, dataset: str, include: Iterable[str] | None = None,
                  exclude: Iterable[str] | None = None, only_dataset: str | None = None) -> DataFrame:
    """Keep or drop top-level fields, in record order.

    ``include`` wins, even when empty; unknown names are ignored.  With
    ``only_dataset`` set, other datasets pass untouched.
    """
    if only_dataset and dataset != only_dataset:
        return df
    if include is not None:
        wanted = set(include)
        return df.select(*[c for c in df.columns if c in wanted])
    if exclude:
        dropped = set(exclude)
        return df.select(*[c for c in df.columns if c not in dropped])
    return df


# Optional nested blocks per dataset: facet name -> top-level column or
# (column, nested field) it controls.
FACETS = {
    "hosts": {
        "system_insights": ("system_insights",),
        "third_party": ("third_party",),
        "risk_factors": ("risk_factors",),
    },
    "applications": {"host_info": ("host",)},
    "vulnerabilities": {
        "host_info": ("host_info",),
        "cve": ("cve",),
        "remediation": ("apps", "remediation"),
        "evaluation_logic": ("apps", "evaluation_logic"),
    },
    "assessments": {
        "host": ("host",),
        "finding.rule": ("finding", "rule"),
        "finding.evaluation_logic": ("finding", "evaluation_logic"),
    },
}


def _dropper(field: str):
    return lambda x: x.dropFields(field)


def with_host_facets(hosts: DataFrame, host_facets: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Assets with the asked-for detail blocks, which land in a table of their own.

    A host's latest delivery of details wins; a host without any gets nulls.
    """
    if not facets:
        return hosts
    last = host_facets.where(present("id")).groupBy("id").agg(F.max_by(F.struct(*facets), "_seq").alias("_last"))
    return hosts.join(last.select(F.col("id").alias("_facet_id"), "_last.*"),
                      F.col("id") == F.col("_facet_id"), "left").drop("_facet_id")


def select_facets(df: DataFrame, dataset: str, facets: Sequence[str] = ()) -> DataFrame:
    """Keep the optional blocks a caller asks for and drop the others.

    Unrequested blocks are removed by projection, so a columnar scan never
    reads them.  Blocks inside arrays of structs (a finding's ``apps``) are
    dropped element-wise.
    """
    known = FACETS.get(dataset)
    if known is None:
        raise ValueError(f"unknown dataset: {dataset}")
    unknown = set(facets) - set(known)
    if unknown:
        raise ValueError(f"unknown facets for {dataset}: {sorted(unknown)}")
    out = df
    for name, path in known.items():
        if name in facets or path[0] not in out.columns:
            continue
        if len(path) == 1:
            out = out.drop(path[0])
        elif dict(out.dtypes)[path[0]].startswith("array<"):
            out = out.withColumn(path[0], F.transform(path[0], _dropper(path[1])))
        else:
            out = out.withColumn(path[0], F.col(path[0]).dropFields(path[1]))
    return out


# --- Lookups by ID --------------------------------------------------------------

def rows_with_ids(df: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Every row of ``df`` whose ``id_col`` is in ``ids`` (repeats of ``df`` kept).

    A left semi join: each fact row appears at most once whatever the ID set
    holds.  The set often comes from a fact table, so it is not measured first:
    adaptive execution broadcasts it if it turns out small.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("_want")).distinct()
    return df.join(wanted, df[id_col] == wanted["_want"], "left_semi")


def remediation_ids(vulnerabilities: DataFrame) -> DataFrame:
    """Every ``apps[].remediation.ids[]`` entry of the findings (nulls contribute nothing)."""
    apps = vulnerabilities.select(F.explode("apps").alias("app"))
    return (apps.select(F.explode("app.remediation.ids").alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def _named(reference: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a reference table whose ``id`` is among ``ids``, which a fact table names again and again.

    The size check reads the reference table, and the fact table is read once:
    IDs that no reference row has are gone before the shuffle.
    """
    known = reference.select("id").where("id IS NOT NULL").distinct()
    return reference.join(ids.join(checked_broadcast(known), "id", "left_semi").distinct(), "id", "left_semi")


def remediation_details(vulnerabilities: DataFrame, remediations: DataFrame) -> DataFrame:
    """Remediation rows named by affected apps; dangling references are ignored."""
    return _named(remediations, remediation_ids(vulnerabilities))


def rule_details(assessments: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule rows named by ``finding.rule.id``."""
    ids = assessments.select(blank_to_null(F.col("finding.rule.id")).alias("id")).where("id IS NOT NULL")
    return _named(rules, ids)


def evaluation_logic_ids(assessments: DataFrame, vulnerabilities: DataFrame) -> DataFrame:
    """``(id, source)``: evidence IDs named by assessments and by the apps of findings."""
    a = assessments.select(F.col("finding.evaluation_logic.id").alias("id"),
                           F.lit("assessments").alias("source"))
    v = (vulnerabilities.select(F.explode("apps").alias("app"))
         .select(F.col("app.evaluation_logic.id").alias("id"), F.lit("vulnerabilities").alias("source")))
    return a.unionByName(v).where(present("id")).distinct()


def evaluation_logic_details(assessments: DataFrame, vulnerabilities: DataFrame,
                             evidence: DataFrame | None = None) -> DataFrame:
    """Evidence records for the named IDs; without an evidence table, the named IDs themselves."""
    ids = evaluation_logic_ids(assessments, vulnerabilities)
    if evidence is None:
        return ids
    return rows_with_ids(evidence, ids.select("id").distinct())


# --- Host groups ----------------------------------------------------------------

def host_group_ids(host_groups: DataFrame, name: str) -> DataFrame:
    """IDs of the groups stored under exactly ``name``, white space around the request left out."""
    return host_groups.where(F.col("name") == name.strip()).select("id").distinct()


def resolve_group_names(host_groups: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(name, id, resolved)`` per requested distinct trimmed name.

    Names match exactly as stored (case-sensitive); the group with the
    smallest ``_seq`` wins for a name that several groups carry.
    """
    spark = host_groups.sparkSession
    wanted = sorted({n.strip() for n in names if n is not None and n.strip()})
    requested = spark.createDataFrame([(n,) for n in wanted], "name STRING")
    first = (host_groups.groupBy("name")
             .agg(F.min_by("id", "_seq").alias("id")))
    joined = requested.join(F.broadcast(first.join(F.broadcast(requested), "name", "left_semi")),
                            "name", "left")
    return joined.select("name", "id", F.col("id").isNotNull().alias("resolved"))


class UnresolvedGroupsError(ValueError):
    """Raised when an export is asked for group names that match no group."""


def require_resolved(resolution: DataFrame) -> list[str]:
    """IDs of the resolved names; raises when any name is unresolved.

    The resolution has one row per requested name, so collecting it is bounded
    by the request, not by the data.
    """
    rows = resolution.collect()
    missing = sorted(r["name"] for r in rows if not r["resolved"])
    if missing:
        raise UnresolvedGroupsError(f"host groups not found: {missing}")
    return sorted({r["id"] for r in rows})


def group_members(hosts: DataFrame, group_id: str, where: Column | None = None) -> DataFrame:
    """Asset rows whose ``groups`` array holds ``group_id``, optionally filtered further."""
    out = hosts.where(F.coalesce(F.array_contains("groups", group_id), F.lit(False)))
    return out.where(where) if where is not None else out
