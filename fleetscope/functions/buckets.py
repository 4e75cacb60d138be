"""Bucket labels used to slice and count findings and assessments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.text import col_of, strip

SEVERITY_BUCKETS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
RULE_SEVERITY_BUCKETS = (*SEVERITY_BUCKETS, "INFORMATIONAL")
STATUS_BUCKETS = ("fail", "pass", "manual", "unsupported")
OTHER = "OTHER"
OTHER_STATUS = "OTHER_STATUS"
OTHER_SEV = "OTHER_SEV"
NO_MAC = "NO_MAC"


def severity_bucket(severity: str | Column = "cve.severity",
                    buckets: tuple[str, ...] = SEVERITY_BUCKETS, other: str = OTHER) -> Column:
    """The upper-cased severity when it is one of ``buckets``, else ``other`` (null included)."""
    s = F.upper(col_of(severity))
    return F.when(s.isin(*buckets), s).otherwise(F.lit(other))


def status_bucket(status: str | Column = "finding.status") -> Column:
    """The lower-cased status when it is fail, pass, manual or unsupported, else OTHER_STATUS."""
    s = F.lower(col_of(status))
    return F.when(s.isin(*STATUS_BUCKETS), s).otherwise(F.lit(OTHER_STATUS))


def mac_bucket(mac: str | Column = "host.current_mac_address") -> Column:
    """'AB-' for a MAC starting with two hex digits and a hyphen, NO_MAC if missing, else OTHER."""
    m = strip(col_of(mac))
    return (F.when(m.isNull() | (m == ""), F.lit(NO_MAC))
            .when(m.rlike(r"^[0-9A-Fa-f]{2}-"), F.concat(F.upper(F.substring(m, 1, 2)), F.lit("-")))
            .otherwise(F.lit(OTHER)))
