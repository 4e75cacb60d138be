"""Record text for the writers, rendered JVM-side.

JSON uses ``to_json`` (compact UTF-8, null fields omitted).  XML uses
``to_xml`` after reshaping each record so that lists become ``<item>``
children, tag names are cleaned (space -> '_', leading digit -> '_') and
characters that XML forbids are removed from text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from fleetscope.functions.text import xml_clean, xml_tag

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark's XML codec treats fields starting with its attribute prefix ('_' by
# default) as attributes; records have no attributes, so a prefix that no
# field name starts with keeps ``_seq`` an element.
XML_ATTRIBUTE_PREFIX = "@attr@"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "true"}

# Namespace base of the XML documents; the dataset name and version follow it.
DEFAULT_NAMESPACE_BASE = "urn:fleetscope:schema"
SCHEMA_VERSION = "1.0.0"


def namespace(dataset: str, base: str = DEFAULT_NAMESPACE_BASE) -> str:
    return f"{base}:{dataset}:{SCHEMA_VERSION}"


def json_line(df: DataFrame) -> Column:
    """The record as one compact JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def _xml_ready(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return xml_clean(c)
    if isinstance(dtype, StructType):
        fields = [_xml_ready(c[f.name], f.dataType).alias(xml_tag(f.name)) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        items = F.transform(c, lambda x: _xml_ready(x, dtype.elementType))
        return F.when(c.isNotNull(), F.struct(items.alias("item")))
    if isinstance(dtype, MapType):
        entries = F.transform(F.map_entries(c), lambda e: F.struct(
            xml_clean(e["key"].cast("string")).alias("key"), _xml_ready(e["value"], dtype.valueType).alias("value")))
        return F.when(c.isNotNull(), F.struct(entries.alias("item")))
    return c


XML_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "attributePrefix": XML_ATTRIBUTE_PREFIX, "indent": ""}


def xml_record(df: DataFrame, record_tag: str = "record") -> Column:
    """The record as one XML element named ``record_tag``, on a single line.

    Line breaks inside text are written as character references, which XML
    parsers read back as the same characters, so every record is one line of
    its part file and parts can be read back line by line.
    """
    fields = [_xml_ready(F.col(f.name), f.dataType).alias(xml_tag(f.name)) for f in df.schema.fields]
    text = F.to_xml(F.struct(*fields), {"rowTag": record_tag, **XML_OPTIONS})
    text = text.substr(F.lit(1), F.length(text) - 1)
    return F.replace(F.replace(text, F.lit("\r"), F.lit("&#13;")), F.lit("\n"), F.lit("&#10;"))


def with_fields(record: Column, more: Column, fmt: str, record_tag: str = "record") -> Column:
    """The text of a record with the fields of another one, ``more``, after its own; as it is where ``more`` is null."""
    start, end, empty, comma = ("{", "}", "{}", ",") if fmt != "xml" else (f"<{record_tag}>", f"</{record_tag}>", f"<{record_tag}/>", "")
    own = record.substr(F.lit(1), F.length(record) - len(end))
    return F.when(more.isNull(), record).when(record == empty, more).otherwise(
        F.concat(own, F.lit(comma), more.substr(F.lit(len(start) + 1), F.length(more))))


def xml_schema(dtype: DataType) -> DataType:
    """The shape a record schema takes in XML: cleaned names, lists wrapped in ``item``."""
    if isinstance(dtype, StructType):
        return StructType([StructField(xml_tag(f.name), xml_schema(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return StructType([StructField("item", ArrayType(xml_schema(dtype.elementType), True), True)])
    if isinstance(dtype, MapType):
        entry = StructType([StructField("key", StringType(), True),
                            StructField("value", xml_schema(dtype.valueType), True)])
        return StructType([StructField("item", ArrayType(entry, True), True)])
    return dtype


def from_xml_shape(c: Column, dtype: DataType) -> Column:
    """Undo :func:`xml_schema` on a parsed value: original names, plain lists.

    An empty list and a missing one look alike in XML; both come back as an
    empty list when the element is present and as null when it is absent.
    """
    if isinstance(dtype, StructType):
        return F.when(c.isNotNull(), F.struct(*[from_xml_shape(c[xml_tag(f.name)], f.dataType).alias(f.name)
                                                for f in dtype.fields]))
    if isinstance(dtype, ArrayType):
        inner = F.transform(F.coalesce(c["item"], F.array().cast(ArrayType(xml_schema(dtype.elementType)))),
                            lambda x: from_xml_shape(x, dtype.elementType))
        return F.when(c.isNotNull(), inner)
    if isinstance(dtype, MapType):
        return F.when(c.isNotNull(), F.map_from_entries(F.transform(c["item"], lambda e: F.struct(
            e["key"].cast(dtype.keyType), from_xml_shape(e["value"], dtype.valueType)))))
    return c


# Datasets and manifests whose documents carry a namespace; other names get a plain root.
NAMESPACED = ("host_map", "applications", "vulnerabilities", "assessments", "manifest",
              "manifest-by-host", "manifest-aggregate")


def xml_header(dataset: str, base: str = DEFAULT_NAMESPACE_BASE) -> str:
    root = f'{dataset} xmlns="{namespace(dataset, base)}"' if dataset in NAMESPACED else dataset
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}>\n'


def xml_footer(dataset: str) -> str:
    return f"</{dataset}>\n"


def _xml_escape(text: str) -> str:
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;"))


def xml_value(tag: str, value) -> str:
    """Small driver-side values (manifests) rendered with the same rules as records."""
    t = xml_tag(str(tag))
    if isinstance(value, dict):
        inner = "".join(xml_value(k, v) for k, v in value.items())
        return f"<{t}>{inner}</{t}>"
    if isinstance(value, (list, tuple)):
        inner = "".join(xml_value("item", v) for v in value)
        return f"<{t}>{inner}</{t}>"
    if isinstance(value, bool):
        return f"<{t}>{'true' if value else 'false'}</{t}>"
    if value is None:
        return ""
    import re
    clean = re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x84\x86-\x9f]", "", str(value))
    return f"<{t}>{_xml_escape(clean)}</{t}>"


def xml_manifest(manifest: dict, base: str = DEFAULT_NAMESPACE_BASE, kind: str = "manifest") -> str:
    body = "".join(xml_value(k, v) for k, v in manifest.items())
    return (f'<?xml version="1.0" encoding="UTF-8"?>\n'
            f'<manifest xmlns="{namespace(kind, base)}">{body}</manifest>\n')
