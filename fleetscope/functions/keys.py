"""Keys shared by the per-host layout, summaries and streaming counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.text import col_of

NO_AID = "_no_aid"
DEFAULT_KEY_LENGTH = 32

# Finding states that count as open.
OPEN_STATUSES = ("open", "reopen")


def host_key(aid: str | Column = "aid", length: int = DEFAULT_KEY_LENGTH) -> Column:
    """First ``length`` characters of the agent ID, or ``_no_aid`` when it is missing."""
    a = F.nullif(col_of(aid), F.lit(""))
    return F.coalesce(F.substring(a, 1, length), F.lit(NO_AID))


def is_open(status: str | Column = "status") -> Column:
    """Findings whose status, lower-cased, is open or reopen (null is not open)."""
    return F.coalesce(F.lower(col_of(status)).isin(*OPEN_STATUSES), F.lit(False))


def safe_path_component(c: str | Column) -> Column:
    """Percent-escape a key so it can never act as a path: '%', '/', '\\' and dot-only names."""
    c = col_of(c)
    escaped = F.replace(F.replace(F.replace(c, F.lit("%"), F.lit("%25")),
                                  F.lit("/"), F.lit("%2F")),
                        F.lit("\\"), F.lit("%5C"))
    return F.when(escaped.rlike(r"^\.+$"), F.regexp_replace(escaped, r"\.", "%2E")).otherwise(escaped)


def safe_path_name(value: str) -> str:
    """Python twin of :func:`safe_path_component` for driver-side names."""
    v = value.replace("%", "%25").replace("/", "%2F").replace("\\", "%5C")
    if v and set(v) == {"."}:
        v = v.replace(".", "%2E")
    return v
