"""References between datasets that name no row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import present

#: Of each dataset: fields that name rows of another table, as the path to them, and the table and column that they name.
REFERENCES = {
    "hosts": {"groups": "host_groups.id"},
    "applications": {"host.id": "hosts.id", "groups": "host_groups.id"},
    "vulnerabilities": {
        "aid": "hosts.aid", "host_info.groups": "host_groups.id", "apps.remediation.ids": "remediations.id",
        "apps.remediation_info.recommended_id": "remediations.id", "apps.remediation_info.minimum_id": "remediations.id",
        "apps.evaluation_logic.id": "evaluation_logic.id"},
    "assessments": {
        "aid": "hosts.aid", "host.groups": "host_groups.id", "finding.rule.id": "rules.id",
        "finding.evaluation_logic.id": "evaluation_logic.id"},
}


def values_at(records: DataFrame, field: str) -> Column:
    """The different values of a text field of each record, which may lie in lists or be one."""
    value = F.col(field)
    kind = records.select(value).schema[0].dataType.simpleString()
    if kind.startswith("array<array"):
        value = F.flatten(F.filter(value, lambda x: x.isNotNull()))
    elif not kind.startswith("array"):
        value = F.array(value)
    return F.array_distinct(value)


def _marked(values: Column, field: str, target: str) -> Column:
    return F.transform(values, lambda v: F.struct(F.lit(field).alias("field"), F.lit(target).alias("target"), v.alias("value")))


def dangling_references(tables: dict[str, DataFrame], references: dict[str, dict[str, str]] = REFERENCES) -> DataFrame:
    """Every value that names no row: ``dataset, field, value, records`` (rows of the dataset with it in that field).

    Null and empty values refer to nothing. Each dataset is read once. Values are
    counted before they are looked up, so that one with many records is one row.
    """
    named = None
    for dataset, fields in references.items():
        records = tables[dataset]
        held = [_marked(values_at(records, field), field, target) for field, target in fields.items()]
        own = records.select(F.explode(F.flatten(F.filter(F.array(*held), lambda x: x.isNotNull()))).alias("_r")).select("_r.*").where(
            present("value")).groupBy("field", "target", "value").agg(F.count(F.lit(1)).alias("records")).withColumn("dataset", F.lit(dataset))
        named = own if named is None else named.unionByName(own)
    known = None
    for target in sorted({t for fields in references.values() for t in fields.values()}):
        table, column = target.split(".")
        ids = tables[table].select(F.lit(target).alias("target"), F.col(column).alias("value")).where(present("value"))
        known = ids if known is None else known.union(ids)
    return named.join(known.distinct(), ["target", "value"], "left_anti").select("dataset", "field", "value", "records")
