"""Scoping, query-service filters, free-text search, ordering and paging.

Every selection is a boolean ``Column``; a comparison with a null field is
null, which a filter rejects like false, so a null field never matches a set
parameter, and the negations say explicitly that absent values are kept.
Paging uses ``orderBy().offset().limit()``, which Spark plans as a top-k per
partition (``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetscope.functions.keys import is_open
from fleetscope.session import checkpoint_dir
from fleetscope.functions.predicates import all_of, array_any
from fleetscope.functions.tags import DEFAULT_TAG_PREFIX, normalize_tag_value
from fleetscope.functions.text import contains_ci, equals_ci
from fleetscope.functions.timestamps import parse_instant

FACT_DATASETS = ("applications", "vulnerabilities", "assessments")

# Where each fact dataset keeps its host's groups and tags, and whether the
# groups are matched by name (applications) or by ID (the others).
SCOPE_FIELDS = {
    "applications": ("host.groups", "host.tags", "name"),
    "vulnerabilities": ("host_info.groups", "host_info.tags", "id"),
    "assessments": ("host.groups", "host.tags", "id"),
}


def base_filter(dataset: str) -> Column | None:
    """The default selection of a dataset's scan: open findings; everything otherwise."""
    return is_open("status") if dataset == "vulnerabilities" else None


def scope_clause(dataset: str, group_values: Sequence[str] = (), tags: Sequence[str] = (),
                 tag_prefix: str = DEFAULT_TAG_PREFIX) -> Column | None:
    """Host scope of one fact dataset: any of the groups AND any of the normalised tags.

    ``group_values`` are group names for applications and group IDs otherwise.
    Blank values are dropped; an empty list adds no condition.
    """
    if dataset not in SCOPE_FIELDS:
        raise ValueError(f"unknown dataset: {dataset}")
    groups_path, tags_path, _ = SCOPE_FIELDS[dataset]
    groups = [g for g in group_values if g is not None and g.strip()]
    norm_tags = [normalize_tag_value(t, tag_prefix) for t in tags if t is not None and t.strip()]
    clauses = []
    if groups:
        clauses.append(array_any(groups_path, groups))
    if norm_tags:
        clauses.append(array_any(tags_path, norm_tags))
    return all_of(*clauses) if clauses else None


def scope_hosts(df: DataFrame, dataset: str, group_values: Sequence[str] = (),
                tags: Sequence[str] = (), base: Column | None | str = "default",
                tag_prefix: str = DEFAULT_TAG_PREFIX) -> DataFrame:
    """``(base) AND scope``: the base filter always applies first, then the host scope."""
    base_col = base_filter(dataset) if isinstance(base, str) else base
    scope = scope_clause(dataset, group_values, tags, tag_prefix)
    return df.where(all_of(base_col, scope))


# --- Query-service filters ---------------------------------------------------------

def _set(v) -> bool:
    return v is not None and v != ""


def record_text(df: DataFrame) -> Column:
    """A record's compact JSON form in lower case."""
    return F.lower(F.to_json(F.struct(*[F.col(c) for c in df.columns])))


def search_records(df: DataFrame, q: str | None) -> DataFrame:
    """Rows whose compact JSON form (key names included, nulls omitted) contains ``q``, any case."""
    if not _set(q):
        return df
    return df.where(record_text(df).contains(q.lower()))


def filter_applications(df: DataFrame, *, q: str | None = None, aid: str | None = None,
                        cid: str | None = None, name: str | None = None, vendor: str | None = None,
                        version: str | None = None, software_type: str | None = None,
                        is_suspicious: bool | None = None, name_vendor: str | None = None,
                        category: str | None = None) -> DataFrame:
    """Exact IDs, version and type; case-insensitive fragments; the suspicious flag; all ANDed."""
    clauses = [
        F.col("aid") == aid if _set(aid) else None,
        F.col("cid") == cid if _set(cid) else None,
        contains_ci("name", name) if _set(name) else None,
        contains_ci("vendor", vendor) if _set(vendor) else None,
        F.col("version") == version if _set(version) else None,
        F.col("software_type") == software_type if _set(software_type) else None,
        F.col("is_suspicious") == F.lit(is_suspicious) if is_suspicious is not None else None,
        contains_ci("name_vendor", name_vendor) if _set(name_vendor) else None,
        contains_ci("category", category) if _set(category) else None,
    ]
    return search_records(df.where(all_of(*clauses)), q)


def filter_vulnerabilities(df: DataFrame, *, q: str | None = None, aid: str | None = None,
                           cid: str | None = None, vulnerability_id: str | None = None,
                           is_suppressed: bool | None = None) -> DataFrame:
    """Exact agent, tenant and vulnerability ID (no ``cve.id`` fallback) and suppression state."""
    clauses = [
        F.col("aid") == aid if _set(aid) else None,
        F.col("cid") == cid if _set(cid) else None,
        F.col("vulnerability_id") == vulnerability_id if _set(vulnerability_id) else None,
        (F.col("suppression_info.is_suppressed") == F.lit(is_suppressed)
         if is_suppressed is not None else None),
    ]
    return search_records(df.where(all_of(*clauses)), q)


def filter_assessments(df: DataFrame, *, q: str | None = None, aid: str | None = None,
                       cid: str | None = None, status: str | None = None, rule_name: str | None = None,
                       rule_platform: str | None = None, rule_severity: str | None = None,
                       group_name: str | None = None) -> DataFrame:
    """Agent and tenant; case-insensitive status, platform and severity; name fragments."""
    clauses = [
        F.col("aid") == aid if _set(aid) else None,
        F.col("cid") == cid if _set(cid) else None,
        equals_ci("finding.status", status) if _set(status) else None,
        contains_ci("finding.rule.name", rule_name) if _set(rule_name) else None,
        equals_ci("finding.rule.platform_name", rule_platform) if _set(rule_platform) else None,
        equals_ci("finding.rule.severity", rule_severity) if _set(rule_severity) else None,
        contains_ci("finding.rule.group_name", group_name) if _set(group_name) else None,
    ]
    return search_records(df.where(all_of(*clauses)), q)


def filter_host_map(host_map: DataFrame, aid: str | None = None, cid: str | None = None) -> DataFrame:
    """Exact reverse lookup by agent and/or tenant; one agent may map to several host IDs."""
    return host_map.where(all_of(F.col("aid") == aid if _set(aid) else None,
                                 F.col("cid") == cid if _set(cid) else None))


# --- Ordering and paging -----------------------------------------------------------

MAX_LIMIT = 10_000


@dataclass
class Page:
    """One page of rows plus the totals a caller shows with it."""
    rows: DataFrame
    total: int
    offset: int
    limit: int

    @property
    def count(self) -> int:
        return max(0, min(self.limit, self.total - self.offset))

    def with_totals(self, *columns: str) -> DataFrame:
        """The page's rows with ``total, offset, limit, count`` on every row."""
        cols = [F.col(c) for c in columns] if columns else [F.col(c) for c in self.rows.columns]
        return self.rows.select(*cols, F.lit(self.total).cast("bigint").alias("total"),
                                F.lit(self.offset).cast("bigint").alias("offset"),
                                F.lit(self.limit).cast("bigint").alias("limit"),
                                F.lit(self.count).cast("bigint").alias("count"))


def check_page_args(limit: int, offset: int) -> None:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must be >= 0, got {offset}")


def paginate(df: DataFrame, order: Iterable[Column | str], limit: int = 100, offset: int = 0) -> Page:
    """Positions ``offset+1 .. offset+limit`` of ``df`` in ``order``; past the end is empty.

    The total is one counting job; the page is a bounded top-k.
    """
    check_page_args(limit, offset)
    total = df.count()
    rows = df.orderBy(*order).offset(offset).limit(limit)
    return Page(rows, total, offset, limit)


def sort_records(df: DataFrame, field: str, descending: bool = True, as_instant: bool = False,
                 tie_breakers: Sequence[str] = ("id", "_seq")) -> DataFrame:
    """Order by one field, missing values last, ties broken by the given columns ascending."""
    key = parse_instant(field) if as_instant else F.col(field)
    primary = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return df.orderBy(primary, *[F.col(c).asc_nulls_last() for c in tie_breakers])


# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def ranked(df: DataFrame, field: str, descending: bool = True, as_instant: bool = False,
           tie_breakers: Sequence[str] = ("id", "_seq")) -> DataFrame:
    """``sort_records`` with a 1-based ``pos`` column, numbered in parallel.

    The range-partitioned sort is materialised once (a reliable checkpoint, so
    both passes see the same partitions).  Each row's position is its row
    number inside its sorted partition plus the rows of all earlier partitions.
    """
    ordered = sort_records(df, field, descending, as_instant, tie_breakers)
    checkpoint_dir(df.sparkSession)
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", _PARTITION_SHIFT)
    local = F.col("_mid") - F.shiftleft(part, _PARTITION_SHIFT)
    # One row for each partition, so a small table at any scale.
    sizes = with_id.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    return with_id.withColumn("_part", part).join(F.broadcast(starts), "_part").select(
        (F.col("_start") + local + 1).cast("bigint").alias("pos"), *ordered.columns)


def records_by_aid(df: DataFrame, aid: str, limit: int = 100, offset: int = 0) -> Page:
    """One host's rows ordered by landing; an unknown host gives an empty page."""
    return paginate(df.where(F.col("aid") == aid), [F.col("_seq"), F.col("id")], limit, offset)
