"""Text helpers that keep Unicode semantics inside the JVM.

Spark's ``trim`` strips only the space character and Java's ``\\s`` is ASCII
unless ``(?U)`` is set, so trimming is done with a Unicode-aware pattern that
also covers the ASCII information separators Python treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII file, group, record and unit separators.
WS = r"[\s\x{1c}-\x{1f}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col_of(c), rf"(?U)^{WS}+|{WS}+$", "")


def missing(c: str | Column) -> Column:
    """True when a key is absent: null or the empty string."""
    c = col_of(c)
    return c.isNull() | (c == "")


def present(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & (c != "")


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def contains_ci(c: str | Column, fragment: str) -> Column:
    """Case-insensitive substring test; null never matches."""
    return F.lower(col_of(c)).contains(fragment.lower())


def equals_ci(c: str | Column, value: str) -> Column:
    """Case-insensitive equality; null never matches."""
    return F.lower(col_of(c)) == value.lower()


# Characters removed from XML text: C0 controls other than tab, LF and CR,
# DEL, and C1 controls other than U+0085.
XML_ILLEGAL = r"[\x{00}-\x{08}\x{0b}\x{0c}\x{0e}-\x{1f}\x{7f}-\x{84}\x{86}-\x{9f}]"


# The same characters as one string, for ``translate`` (a per-character map,
# much cheaper than a regular expression on every text value).
XML_ILLEGAL_CHARS = "".join(
    chr(i) for i in [*range(0x00, 0x09), 0x0B, 0x0C, *range(0x0E, 0x20), *range(0x7F, 0x85), *range(0x86, 0xA0)])


def xml_clean(c: str | Column) -> Column:
    """Remove the characters XML 1.0 text may not carry (tab, LF, CR and U+0085 stay)."""
    return F.translate(col_of(c), XML_ILLEGAL_CHARS, "")


def xml_tag(name: str) -> str:
    """Element name for a key: spaces become '_', a leading digit gets '_'."""
    tag = name.replace(" ", "_")
    if tag and tag[0].isdigit():
        tag = "_" + tag
    return tag
