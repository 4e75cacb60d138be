"""Row selections as boolean columns.

Each builder returns a ``Column`` that Catalyst can merge, push to the scan
where the predicate allows, and evaluate in generated code.  A comparison with
null yields null, which a filter treats like false, so positive predicates are
left bare (a ``coalesce`` around them would stop Parquet pushdown).  Negations
state their null handling explicitly, so a negated predicate keeps rows whose
field is absent.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.text import col_of
from fleetscope.functions.timestamps import parse_instant


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def in_set(c: str | Column, values: Iterable) -> Column:
    """Exact membership; a null field never matches."""
    return col_of(c).isin(*list(values))


def not_in_set(c: str | Column, values: Iterable) -> Column:
    """Negated membership that keeps rows where the field is absent."""
    c = col_of(c)
    return c.isNull() | ~c.isin(*list(values))


def since(c: str | Column, bound: str) -> Column:
    """ISO text at or after ``bound``; missing or unparsable text never matches."""
    return parse_instant(c) >= F.to_timestamp(F.lit(bound))


def glob_to_like(pattern: str) -> str:
    """Translate a '*' glob to a LIKE pattern, keeping every other character literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch in "\\%_":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def glob(c: str | Column, pattern: str) -> Column:
    """Case-sensitive glob match ('*' = any run of characters); null never matches."""
    return col_of(c).like(glob_to_like(pattern))


def glob_any(arr: str | Column, pattern: str) -> Column:
    """Some element of an array matches the glob."""
    like = glob_to_like(pattern)
    return _false_if_null(F.exists(col_of(arr), lambda x: x.like(like)))


def no_value(c: str | Column) -> Column:
    """The field has no value: null or the empty string."""
    c = col_of(c)
    return c.isNull() | (c == "")


def array_any(arr: str | Column, values: Iterable[str]) -> Column:
    """The array holds at least one of the values; a null array holds none."""
    vals = list(values)
    if not vals:
        return F.lit(False)
    return _false_if_null(F.arrays_overlap(col_of(arr), F.array(*[F.lit(v) for v in vals])))


def array_none(arr: str | Column, values: Iterable[str]) -> Column:
    return ~array_any(arr, values)


def ipv4_number(c: str | Column) -> Column:
    """Dotted IPv4 text as a number, or null unless it has four decimal octets 0-255."""
    c = col_of(c)
    pattern = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"
    octets = [F.regexp_extract(c, pattern, i).try_cast("long") for i in range(1, 5)]
    valid = c.rlike(pattern) & reduce(lambda a, b: a & b, [o <= 255 for o in octets])
    number = reduce(lambda acc, o: acc * 256 + o, octets[1:], octets[0])
    return F.when(_false_if_null(valid), number)


def in_cidr(c: str | Column, block: str) -> Column:
    """The address lies inside an IPv4 block such as ``10.0.0.0/8``."""
    network, _, bits = block.partition("/")
    prefix = int(bits) if bits else 32
    parts = [int(x) for x in network.split(".")]
    net = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
    shift = 32 - prefix
    ip = ipv4_number(c)
    return _false_if_null(F.shiftright(ip, shift) == F.lit(net >> shift))


def all_of(*clauses: Column | None) -> Column:
    """AND of the clauses; ``None`` clauses (empty filters) are skipped.

    As a filter, a clause that is null on a row rejects it, exactly as false.
    """
    kept = [c for c in clauses if c is not None]
    return reduce(lambda a, b: a & b, kept) if kept else F.lit(True)


def any_of(*clauses: Column | None) -> Column:
    """OR of the clauses; ``None`` clauses are skipped (none left selects everything).

    Null clauses count as false: ``null OR true`` is true and ``null OR false``
    rejects the row in a filter.
    """
    kept = [c for c in clauses if c is not None]
    return reduce(lambda a, b: a | b, kept) if kept else F.lit(True)
