"""Record rules of the published inventory schemas, checked as one Spark job.

Each rule is a ``when`` that yields a violation struct or null; the structs of
a row are gathered in one array, nulls compacted away and exploded, so every
table is read once and every violation becomes one row.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from fleetscope.functions.text import missing, present
from fleetscope.functions.timestamps import is_iso_date_time

REQUIRED = {
    "applications": ("id",),
    "vulnerabilities": ("id", "cid", "aid", "vulnerability_id", "status"),
    "assessments": ("id", "aid", "cid", "finding"),
}

ENUMS = {
    "vulnerabilities": {"status": ("open", "reopen", "closed")},
    "assessments": {
        "finding.status": ("pass", "fail", "error", "not_applicable", "manual", "unknown",
                           "unsupported", "inactive"),
        "finding.rule.severity": ("Critical", "High", "Medium", "Low", "Informational"),
    },
}

# Text date-time fields per dataset (ISO-8601 with seconds and an offset).
TIMESTAMPS = {
    "applications": ("first_seen_timestamp", "last_updated_timestamp"),
    "vulnerabilities": ("created_timestamp", "updated_timestamp"),
    "assessments": ("created_timestamp", "updated_timestamp", "finding.status_since_timestamp"),
    "hosts": ("last_seen_timestamp",),
}


def _violation(cond: Column, field: str, rule: str) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))


def _field_type(schema: StructType, path: str) -> DataType | None:
    """Type of a dotted field path in ``schema``, or None when the records do not carry it."""
    dtype: DataType = schema
    for part in path.split("."):
        if not isinstance(dtype, StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


def _is_missing(df: DataFrame, field: str) -> Column:
    dtype = _field_type(df.schema, field)
    if dtype is None:
        return F.lit(True)
    c = F.col(field)
    return missing(c) if isinstance(dtype, StringType) else c.isNull()


def violation_checks(df: DataFrame, dataset: str) -> list[Column]:
    """Rule columns for one table; rules on fields its records do not carry are skipped,
    except that an absent required field is missing on every row."""
    checks = []
    for field in REQUIRED.get(dataset, ()):
        checks.append(_violation(_is_missing(df, field), field, "required"))
    for field, allowed in ENUMS.get(dataset, {}).items():
        if _field_type(df.schema, field) is None:
            continue
        c = F.col(field)
        checks.append(_violation(~missing(c) & ~c.isin(*allowed), field, "enum"))
    for field in TIMESTAMPS.get(dataset, ()):
        if _field_type(df.schema, field) is None:
            continue
        c = F.col(field)
        checks.append(_violation(~missing(c) & ~is_iso_date_time(c), field, "date-time"))
    return checks


def validate_records(df: DataFrame, dataset: str) -> DataFrame:
    """``(dataset, _seq, id, field, rule)``: one row per violation of one table."""
    checks = violation_checks(df, dataset)
    found = F.array_compact(F.array(*checks))
    return (df.select("_seq", "id", F.explode(found).alias("v"))
            .select(F.lit(dataset).alias("dataset"), "_seq", "id", "v.field", "v.rule"))


def validate_all(datasets: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in datasets.items():
        part = validate_records(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine(df: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into ``(clean, quarantined)`` by its required-field rules."""
    bad = None
    for field in REQUIRED.get(dataset, ()):
        cond = _is_missing(df, field)
        bad = cond if bad is None else (bad | cond)
    if bad is None:
        return df, df.limit(0)
    bad = F.coalesce(bad, F.lit(False))
    return df.where(~bad), df.where(bad)


# --- Records of a finished export ---------------------------------------------------

#: Rules by dataset of an export: fields a record must have, the only ones it may have, and their forms.
EXPORT_REQUIRED = {"host_map": ("_host_map_id", "cid", "aid"), "manifest": ("generated_at", "counts")}
EXPORT_ONLY = {"host_map": ("_host_map_id", "cid", "aid")}
EXPORT_PATTERNS = {"applications": {"cpe": r"^cpe:2\.3:[aho]:"}}
EXPORT_TIMESTAMPS = {"manifest": ("generated_at",)}


def validate_export(lines: DataFrame, dataset: str, line_col: str = "line") -> DataFrame:
    """``dataset``, the other columns of ``lines``, ``field`` and ``rule``: one row per violation.

    ``line_col`` holds a record of the export as it was written, a JSON object; the
    other columns say where it is from.  A field that is absent, null or empty is
    missing, and so is every field of a line that is no object.
    """
    fields = F.col("_fields")

    checks = [_violation(missing(fields[f]), f, "required") for f in EXPORT_REQUIRED.get(dataset, ())]
    checks += [_violation(present(fields[f]) & ~fields[f].rlike(pattern), f, "pattern")
               for f, pattern in EXPORT_PATTERNS.get(dataset, {}).items()]
    checks += [_violation(present(fields[f]) & ~is_iso_date_time(fields[f]), f, "date-time")
               for f in EXPORT_TIMESTAMPS.get(dataset, ())]
    found = F.array_compact(F.array(*checks))
    if dataset in EXPORT_ONLY:
        more = F.array_except(F.map_keys(fields), F.array(*[F.lit(f) for f in EXPORT_ONLY[dataset]]))
        found = F.concat(found, F.coalesce(F.transform(more, lambda f: F.struct(
            f.alias("field"), F.lit("additional").alias("rule"))), F.array()))
    source = [c for c in lines.columns if c != line_col]
    return lines.withColumn("_fields", F.from_json(line_col, "map<string,string>")).select(
        F.lit(dataset).alias("dataset"), *source, F.explode(found).alias("_v")).select("dataset", *source, "_v.field", "_v.rule")
