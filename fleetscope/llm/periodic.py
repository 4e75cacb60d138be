"""Stretches of a text that repeat the same words over and over: runs.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Inside each run lie copies of one Lyndon word as long as its period,
its root: a word that is smaller than all of its own endings. For one of the two
orders of the alphabet, the longest Lyndon word at the root's place is the root.
The first phase of Baier's suffix sorter finds these longest Lyndon words: it
groups suffixes by them. So it runs once under each order, and each Lyndon word
that follows itself at once is extended to both sides as far as words agree.

Runs of three periods and at least ``MIN_WORDS`` words repeat every eight words
in them, so only stretches of a document that do are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.session import ship_package

#: A run has so many periods and words at least.
MIN_PERIODS, MIN_WORDS = 3, 24
#: Each piece of so many words inside a run occurs again in it; that follows from the two numbers above.
PIECE = 8
#: Words that are sorted together, but for longer documents.
BATCH_WORDS = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place; 0 is a border that belongs to none.

    Suffixes are grouped by their first word, and groups are taken from the
    largest down. Each member of a group extends the nearest suffix before it that
    is in a smaller group: what lies between is already part of that suffix's word.
    Suffixes of one group that are extended alike move on to a new group, right
    above their old one. When a group's turn comes, its word is final.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    values, starts = np.unique(codes[order], return_index=True)
    members = [part.tolist() for part in np.split(order, starts[1:])]
    group = np.searchsorted(values, codes).tolist()
    size = [1] * len(members)                 # length of each group's word
    below = list(range(-1, len(members) - 1))  # the next smaller group, and the next larger one
    above = list(range(1, len(members) + 1))
    before = list(range(-1, n - 1))            # nearest place that may be in a smaller group
    lengths = [0] * n
    done = bytearray(n)
    border = 0 if len(values) and values[0] == 0 else -1
    now = len(members) - 1
    while now > border:
        own, length = [i for i in members[now] if group[i] == now], size[now]
        members[now] = ()
        for i in own:
            done[i] = 1
            lengths[i] = length
        extended: dict[int, int] = {}
        for i in own:
            at = before[i]
            while at >= 0 and done[at]:
                at = before[at]
            before[i] = at
            if at >= 0:
                extended[at] = extended.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in extended.items():
            if group[at] != border:
                moved.setdefault((times, group[at]), []).append(at)
        # Words extended more often are larger, so they come to stand higher.
        for (times, old), places in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            new, upper = len(members), above[old]
            members.append(places)
            size.append(size[old] + times * length)
            below.append(old)
            above.append(upper)
            above[old] = new
            below[upper] = new
            for at in places:
                group[at] = new
        now = below[now]
    return np.array(lengths, np.int64)


def _equal_words(codes: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words agree from these two places on, forwards or backwards."""
    found, width = 0, 32
    most = len(codes) - other if step > 0 else one + 1
    while found < most:
        width = min(width, most - found)
        if step > 0:
            same = codes[one + found:one + found + width] == codes[other + found:other + found + width]
        else:
            same = (codes[one - found - width + 1:one - found + 1] == codes[other - found - width + 1:other - found + 1])[::-1]
        if not same.all():
            return found + int(same.argmin())
        found, width = found + width, width * 4
    return found


def find_runs(codes: np.ndarray, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of so many periods (three or more) and words, in order.

    ``codes`` are numbers from 1 for words; 0 separates texts.
    """
    n, found = len(codes), set()
    if n < 2:
        return []
    powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _BASE, np.uint64))])
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes.astype(np.uint64) * _BASE ^ _BASE >> np.uint64(7)) * powers[:-1])])
    top = int(codes.max()) + 1
    for ordered in (codes, np.where(codes > 0, top - codes, 0)):
        lengths = lyndon_lengths(ordered)
        at = np.arange(n)
        fits = (lengths > 0) & (at + 2 * lengths <= n)
        at, period = at[fits], lengths[fits]
        # Equal hashes of a word and of what follows it; the extension compares the words themselves.
        twice = (sums[at + period] - sums[at]) * powers[period] == sums[at + 2 * period] - sums[at + period]
        covered: dict[int, int] = {}
        for i, p in zip(at[twice].tolist(), period[twice].tolist()):
            if covered.get(p, -1) >= i + p:  # another root of the run before
                continue
            right = _equal_words(codes, i, i + p, 1)
            left = _equal_words(codes, i - 1, i + p - 1, -1) if i else 0
            start, length = i - left, left + p + right
            covered[p] = start + length
            if length >= max(min_periods * p, min_words):
                found.add((start, length, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_places(codes: np.ndarray) -> np.ndarray:
    """Which words lie in a piece of ``PIECE`` words that occurs again in the same text; 0 separates texts."""
    n = len(codes) - PIECE + 1
    inside = np.zeros(len(codes), bool)
    if n < 1:
        return inside
    text = np.cumsum(codes == 0).astype(np.uint64)
    hashes = text[:n] * _BASE
    for k in range(PIECE):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _BASE + codes[k:k + n].astype(np.uint64)
    whole = np.flatnonzero(text[PIECE - 1:] == text[:n])
    whole = whole[codes[whole] > 0]
    order = whole[np.argsort(hashes[whole], kind="stable")]
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(codes) + 1, np.int32)
    hit = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(again, hit, 1)
    np.add.at(again, hit + PIECE, -1)
    return np.cumsum(again[:-1]) > 0


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes  # a border stands before each text
    codes = np.zeros(int((sizes + 1).sum()), np.int64)
    for words, start in zip(texts, starts.tolist()):
        codes[start:start + len(words)] = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    # Only stretches that can hold a run are sorted, with a border before each.
    inside = repeating_places(codes)
    places = np.flatnonzero(inside | np.append(inside[1:], False))
    stretch = np.where(inside[places], codes[places], 0)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(stretch):
        at = int(places[start])
        text = int(np.searchsorted(starts, at, "right")) - 1
        found[text].append((at - int(starts[text]), length, period))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by a space, without those that a run has after its first period."""
    if not runs:
        return b" ".join(words).decode()
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)).decode()


def _batches_of_words(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode().split())  # of bytes: only ASCII white space separates words
        size += len(held[-1])
        if size >= BATCH_WORDS:
            yield held
            held, size = [], 0
    yield held


def find_repetitions(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of each text and the text without their repetitions.

    Returns per row of ``documents``: the id, ``runs`` (``start, length, period``
    in words, by start and period) and ``collapsed``, the words joined by a space
    without those that a run has after its first period. A null text has no words.
    Rows do not affect each other, so repeated ones get equal results.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([rows.schema.fields[0], T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in run.names]))
        for batch in batches:
            at = 0
            for texts in _batches_of_words(t.as_py() for t in batch.column(1)):
                found = runs_of_texts(texts)
                collapsed = [without_repeats(words, runs) for words, runs in zip(texts, found)]
                named = [[dict(zip(run.names, one)) for one in runs] for runs in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(named, kind), pa.array(collapsed, pa.string())],
                                                 ["id", "runs", "collapsed"])
                at += len(texts)

    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def summary(repetitions: DataFrame) -> DataFrame:
    """The run with most periods of each text, and digests of its runs and of the collapsed text.

    Of equally many periods, the first run and then the shorter period comes
    first; without a run these four columns are null. ``exponent_milli`` is the
    number of periods in thousandths, rounded down.
    """
    def order(a: Column, b: Column) -> Column:
        # Exact, also where two quotients would round to one number.
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"])).cast("int")

    most = F.try_element_at(F.array_sort("runs", order), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repetitions.withColumn("_most", most).select(
        *[c for c in repetitions.columns if c not in ("runs", "collapsed")], F.size("runs").cast("long").alias("n_runs"),
        "_most.start", "_most.length", "_most.period",
        F.expr("_most.length * 1000 div _most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
