"""The inventory export job: scan, enrich, write.

``enrich`` builds the four export datasets from landed tables:

* applications: every row, ``aid`` overwritten from the host map where
  ``host.id`` hits, plus a raw-mode CPE name (the default) or a normalised one;
* vulnerabilities: open and reopened findings (or a caller's filter), with
  advisory notices attached by CVE;
* assessments: compliance mappings removed, notices of every listed CVE;
* host_map: one row per host ID that has an agent, the latest delivery winning.

Every step is a projection or an equi-join against a table whose size is
checked before it is broadcast, so the fact tables are read once and never
shuffled by enrichment.  ``export_inventory`` then hands the datasets to one
of the writers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetscope import APP_NAME, __version__
from fleetscope.operators import enrich as E
from fleetscope.operators import notices as N
from fleetscope.operators import software_ids as S
from fleetscope.operators.filters import scope_hosts
from fleetscope.operators.joins import fits_broadcast
from fleetscope.operators.transforms import Step, apply_transforms
from fleetscope.sinks import by_host, document, fanout, flat, render
from fleetscope.sources import scans
from fleetscope.sources.notices import read_notice_metadata
from fleetscope.sources.tables import read_table

FACT_DATASETS = ("applications", "vulnerabilities", "assessments")
DEFAULT_RUN_TIME = "2026-01-01T00:00:00Z"


@dataclass
class Inventory:
    """Landed tables of one export."""
    hosts: DataFrame
    applications: DataFrame
    vulnerabilities: DataFrame
    assessments: DataFrame
    notice_feed: DataFrame | None = None
    host_groups: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str,
             filters: Mapping[str, Column | str] | None = None) -> "Inventory":
        """Typed scans of a folder of tables, each fact dataset narrowed by its filter, if it has one.

        Without a filter of their own, vulnerabilities get the open/reopen default.  Hosts are
        never narrowed: the host map must hold every host that a record can name.
        """
        where = dict(filters or {})
        if unknown := set(where) - set(FACT_DATASETS):
            raise ValueError(f"no filter can apply to {sorted(unknown)}")
        return cls(
            hosts=scans.scan_hosts(spark, data_dir),
            applications=scans.scan_applications(spark, data_dir, where.get("applications")),
            vulnerabilities=scans.scan_vulnerabilities(spark, data_dir, where.get("vulnerabilities")),
            assessments=scans.scan_assessments(spark, data_dir, where.get("assessments")),
            notice_feed=read_table(spark, data_dir, "notice_feed"),
            host_groups=read_table(spark, data_dir, "host_groups"),
        )


@dataclass
class EnrichOptions:
    cpe_mode: str = "raw"            # "raw" (export default), "normalized" or "none"
    notices: bool = True
    skip_host_map: bool = False
    groups: Sequence[str] = ()       # group IDs to scope to (names for applications)
    group_names: Sequence[str] = ()
    tags: Sequence[str] = ()
    steps: Sequence[Step] = ()       # the caller's own steps, over the enriched facts


def run_metadata(inv: Inventory, command: str) -> dict:
    """Provenance written into manifests: application, version, job and the feed's generation date.

    The generation date is the latest one the feed files carry (one aggregate value), left out
    when no file carries one.
    """
    meta = {"app_name": APP_NAME, "app_version": __version__, "command": command}
    if inv.notice_feed is not None:
        latest = read_notice_metadata(inv.notice_feed).agg(F.max("date_generated").alias("d")).first()["d"]
        if latest:
            meta["iavm_date_generated"] = latest
    return meta


def enrich(inv: Inventory, options: EnrichOptions | None = None,
           errors: list[dict] | None = None, observations: dict | None = None) -> dict[str, DataFrame]:
    """The export datasets, in export order; ``host_map`` is absent when skipped.

    With an ``errors`` list, a host map that cannot be built is reported there
    and applications go out undecorated, as when the host map is skipped.
    With an ``observations`` dict, the number of applications the host map
    decorated (``aid_decorated``) and of assessment rules whose compliance
    mappings were removed (``rules_stripped``) are observed while the
    datasets are written, at no extra pass over the data.
    """
    opt = options or EnrichOptions()
    apps, vulns, assess = inv.applications, inv.vulnerabilities, inv.assessments
    if opt.groups or opt.group_names or opt.tags:
        # The vulnerability scan already applied its base filter; scope on top of it.
        apps = scope_hosts(apps, "applications", opt.group_names, opt.tags)
        vulns = scope_hosts(vulns, "vulnerabilities", opt.groups, opt.tags, base=None)
        assess = scope_hosts(assess, "assessments", opt.groups, opt.tags)
    host_map = None if opt.skip_host_map else E.build_host_map(inv.hosts)
    if host_map is not None and errors is not None:
        try:
            fits_broadcast(host_map)
        except Exception as exc:
            errors.append({"dataset": "host_map", "error": f"{type(exc).__name__}: {exc}"})
            host_map = None
    if host_map is not None:
        apps = E.decorate_aid(apps, host_map)
        if observations is not None:
            observations["aid_decorated"] = Observation("aid_decorated")
            apps = apps.observe(observations["aid_decorated"],
                                F.count(F.when(F.col("_aid_matched"), F.lit(1))).alias("n"))
        apps = apps.drop("_aid_matched")
    if opt.cpe_mode == "raw":
        apps = S.decorate_cpe_raw(apps)
    elif opt.cpe_mode == "normalized":
        apps = S.decorate_cpe_normalized(apps)
    assess = E.strip_compliance_mappings(assess)
    if observations is not None:
        observations["rules_stripped"] = Observation("rules_stripped")
        assess = assess.observe(observations["rules_stripped"],
                                F.count(F.when(F.col("_rule_changed"), F.lit(1))).alias("n"))
    assess = assess.drop("_rule_changed")
    if opt.notices and inv.notice_feed is not None:
        index = N.notice_index(inv.notice_feed)
        vulns = N.decorate_vulnerability_notices(vulns, index).drop("lookup_key")
        assess = N.decorate_assessment_notices(assess, index)
    out = {"applications": apps, "vulnerabilities": vulns, "assessments": assess}
    out = {name: apply_transforms(df, name, opt.steps) for name, df in out.items()}
    if host_map is not None:
        out["host_map"] = host_map
    return out


def export_inventory(datasets: Mapping[str, DataFrame], out_dir: str, fmt: str = "jsonl",
                     run_time: str = DEFAULT_RUN_TIME, base: str = render.DEFAULT_NAMESPACE_BASE,
                     metadata: Mapping | None = None, hits: DataFrame | None = None,
                     zip_mode: str | None = None, errors: list[dict] | None = None,
                     compression: str | None = None) -> DataFrame:
    """Write the datasets in one layout and return ``(dataset, records)`` rows.

    ``fmt``: ``jsonl`` or ``xml`` (flat), ``document`` (one JSON document),
    ``by_host_jsonl`` or ``by_host_xml`` (one folder per host key; the host map
    is not part of that layout).  ``compression="gzip"`` makes all data files gzip files.
    """
    spark = next(iter(datasets.values())).sparkSession
    if fmt == "jsonl":
        return flat.counts_frame(spark, flat.write_jsonl(datasets, out_dir, run_time, metadata, errors, compression=compression))
    if fmt == "xml":
        return flat.counts_frame(spark, flat.write_xml(datasets, out_dir, run_time, base, metadata, errors, compression=compression))
    if fmt == "document":
        facts = {k: v for k, v in datasets.items() if k != "host_map"}
        counts = document.write_inventory_json(facts, datasets.get("host_map"), out_dir, run_time, errors, compression)
        return flat.counts_frame(spark, counts)
    if fmt in ("by_host_jsonl", "by_host_xml"):
        facts = {k: v for k, v in datasets.items() if k != "host_map"}
        files = by_host.write_by_host(facts, out_dir, run_time, fmt=fmt.rsplit("_", 1)[-1], hits=hits,
                                      metadata=metadata, zip_mode=zip_mode, base=base, compression=compression)
        return files.groupBy("dataset").sum("records").withColumnRenamed("sum(records)", "records")
    if fmt == "fanout":
        return fanout.write_fanout(datasets, out_dir, ["jsonl", "xml"], run_time, base, metadata, compression)
    raise ValueError(f"unknown export format: {fmt}")


def observed_counts(observations: dict, errors: list[dict] | None = None) -> dict:
    """Observed enrichment counts of datasets that were written; call after the writes."""
    failed = {e["dataset"] for e in errors or []}
    source = {"aid_decorated": "applications", "rules_stripped": "assessments"}
    return {name: int(obs.get["n"]) for name, obs in observations.items() if source.get(name) not in failed}


def scoped_datasets(inv: Inventory, group_names: Sequence[str], tags: Sequence[str],
                    options: EnrichOptions | None = None) -> dict[str, DataFrame]:
    """Resolve group names (failing on any unresolved name), then scope and enrich.

    The host map itself is never narrowed by the scope.
    """
    resolution = E.resolve_group_names(inv.host_groups, group_names)
    ids = E.require_resolved(resolution)
    names = sorted({n.strip() for n in group_names if n and n.strip()})
    return enrich(inv, replace(options or EnrichOptions(), groups=ids, group_names=names, tags=tags))
