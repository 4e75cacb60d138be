"""ISO-8601 text timestamps as instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.text import col_of

# ISO-8601 date-time with seconds and a Z or +hh:mm offset (optional fraction).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(c: str | Column) -> Column:
    """Read text as a UTC timestamp; missing or unparsable text gives null.

    The text must start with a full date: a time alone would mean today.  Without
    an offset it is in the session's time zone, UTC in this library's sessions.
    """
    c = col_of(c)
    return F.when(c.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(c))


def is_iso_date_time(c: str | Column) -> Column:
    """True when text is an ISO-8601 date-time with seconds and an explicit offset."""
    c = col_of(c)
    return F.coalesce(c.rlike(ISO_DATE_TIME) & parse_instant(c).isNotNull(), F.lit(False))


def iso_text(ts: str) -> str:
    """Normalise a run time given as ISO text to ``YYYY-MM-DDTHH:MM:SSZ``."""
    from datetime import datetime, timezone
    dt = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def epoch_seconds(ts: str) -> int:
    from datetime import datetime, timezone
    dt = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp())
