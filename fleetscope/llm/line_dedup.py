"""Repeated lines, also when they differ a little, by MinHash.

A line is the set of its shingles, the five characters at each position. The
places of its smallest shingle hashes are its anchors, and the longer piece of
text at each anchor makes a key: of two alike lines, almost surely an anchor and
the text around it are common, while lines that only share a language's frequent
syllables have no key in common. Each line is first compared with two others that
share its key, by exact Jaccard similarity, and union-find joins the links. Lines
that share a key and are not joined yet are compared with two others again, and
then with all of them. Before that, a sketch of each line, a few words of bits, rules
out most pairs and none that are alike. Where very many such lines share a key, as
with a passage that is in many lines, they first get stricter keys, runs of their
smallest shingle hashes, and enough of them. Of each component only its first line
stays.

Lines are told apart by 64-bit hashes, so among 10^10 different lines about
three pairs are taken for equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.components import components
from fleetscope.operators.joins import checked_broadcast
from fleetscope.session import written

SHINGLE_CHARS, SIMILARITY = 5, 0.8
#: Anchors of a line; at similarity 0.8 no key is common with a chance under 1 in 100.
ANCHORS = 8
#: Characters of a key, for lines of these lengths. Two alike lines always have a range in common.
KEY_CHARS = [(8, 0, 32), (16, 24, 2**31 - 1)]
#: Lines that share a key and are compared as they are; more get runs of so many of their smallest hashes as keys.
#: At similarity 0.8 no run is common with a chance under 1 in 100.
FEW_LINES, RUN, SMALLEST = 512, 6, 80
#: Words of 64 bits in a line's sketch.
SKETCH_WORDS = 16
#: Low bits of an anchor are its place, the others its shingle's hash.
_PLACE_BITS = 28


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has it inside a loop."""
    return F.transform(F.array(value), use)[0]


def _units(line: Column) -> Column:
    """Two bytes for each character, so that a piece is found without reading what is before it."""
    return F.encode(line, "UTF-16BE")


def _piece_hash(units: Column, at: Column, chars: int) -> Column:
    return F.xxhash64(F.substring(units, at * 2 + 1, F.lit(2 * chars)))


def _places(units: Column) -> Column:
    """Where shingles start, from 0; a shorter line is one shingle."""
    return F.sequence(F.lit(0), F.greatest((F.octet_length(units) / 2).cast("int") - SHINGLE_CHARS, F.lit(0)))


def shingle_hashes(line: Column) -> Column:
    """Distinct hashes of the shingles at every position."""
    return _with(_units(line), lambda u: F.array_distinct(F.transform(_places(u), lambda at: _piece_hash(u, at, SHINGLE_CHARS))))


def anchors(units: Column) -> Column:
    """Places of the smallest shingle hashes."""
    marked = F.transform(_places(units), lambda at: F.shiftleft(F.shiftright(
        _piece_hash(units, at, SHINGLE_CHARS), _PLACE_BITS), _PLACE_BITS).bitwiseOR(at.cast("long")))
    # Few of a long line's hashes are small enough to matter, so only those are sorted.
    few = F.lit(-2.0**63) + F.lit(2.0**64 * 5 * ANCHORS) / F.octet_length(units) * 2
    small = _with(marked, lambda m: _with(F.filter(m, lambda x: x < few), lambda s: F.when(F.size(s) >= ANCHORS, s).otherwise(m)))
    return F.transform(F.slice(F.sort_array(small), 1, ANCHORS),
                       lambda x: x.bitwiseAND(F.lit(2**_PLACE_BITS - 1)).cast("int"))


def line_keys(line: Column) -> Column:
    """Distinct hashes of the text at each anchor, or of the last piece that is long enough."""
    def keys(units: Column, places: Column) -> Column:
        length = (F.octet_length(units) / 2).cast("int")
        return F.array_distinct(F.concat(*[
            F.when(length.between(least, most), F.transform(places, lambda at: _piece_hash(
                units, F.least(at, F.greatest(length - chars, F.lit(0))), chars))).otherwise(F.array().cast("array<bigint>"))
            for chars, least, most in KEY_CHARS]))

    return _with(_units(line), lambda u: _with(anchors(u), lambda places: keys(u, places)))


def lines_of(documents: DataFrame, text_col: str, *columns: str) -> DataFrame:
    """``columns``, ``_at`` (number of the line, from 0), ``_line`` and its ``_hash``, null for a blank line."""
    rows = documents.select(*columns, F.posexplode_outer(F.split(text_col, "\n")).alias("_at", "_line"))
    return rows.withColumn("_hash", F.when(F.trim("_line") != "", F.xxhash64("_line")))


def run_keys(line: Column) -> Column:
    """A key for each ``RUN`` of the smallest hashes that follow each other; fewer hashes are one."""
    return _with(F.slice(F.sort_array(shingle_hashes(line)), 1, SMALLEST), lambda smallest: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(smallest) - RUN + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(smallest, i, RUN))))


def sketches(texts: DataFrame) -> DataFrame:
    """``_hash, _line`` to ``_hash, _sketch``: the number of shingles and some words, whose bits tell if the shingles there are odd in number."""
    # Dealt by line before the first count, so that the second one needs no shuffle.
    shingles = texts.repartition("_hash").select("_hash", F.explode(shingle_hashes(F.col("_line"))).alias("_shingle"))
    word = F.pmod(F.shiftright("_shingle", 6), F.lit(SKETCH_WORDS)).cast("int")
    bits = shingles.groupBy("_hash", word.alias("_word")).agg(
        F.count("*").alias("_n"), F.expr("bit_xor(shiftleft(1L, cast(_shingle & 63 AS int)))").alias("_bits"))
    words = [F.coalesce(F.max(F.when(F.col("_word") == k, F.col("_bits"))), F.lit(0)).alias(f"w{k}") for k in range(SKETCH_WORDS)]
    return bits.groupBy("_hash").agg(F.sum("_n").alias("n"), *words).select(
        "_hash", F.struct("n", *[f"w{k}" for k in range(SKETCH_WORDS)]).alias("_sketch"))


def may_be_alike(a: Column, b: Column, similarity: float) -> Column:
    """False only for sketches of lines that are not alike.

    Each bit in which they differ is of a shingle that only one line has, and alike lines have few of those.
    """
    differ = F.abs(a["n"] - b["n"])
    bits = sum((F.bit_count(a[f"w{k}"].bitwiseXOR(b[f"w{k}"])) for k in range(1, SKETCH_WORDS)), F.bit_count(a["w0"].bitwiseXOR(b["w0"])))
    return F.greatest(differ, bits) <= (a["n"] + b["n"]) * ((1 - similarity) / (1 + similarity)) + 1e-6


def possible(links: DataFrame, drawn: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of ``links`` that may be alike by their sketches, ``_hash, _sketch`` in ``drawn``."""
    return links.join(drawn.toDF("a", "_a"), "a").join(drawn.toDF("_hash", "_b"), (F.col("b") == F.col("_hash")) & may_be_alike(
        F.col("_a"), F.col("_b"), similarity)).select("a", "b")


def alike(links: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of ``links`` whose lines, ``_hash, _line`` in ``texts``, have this Jaccard similarity."""
    sets = F.struct(shingle_hashes(F.col("_a")).alias("a"), shingle_hashes(F.col("_b")).alias("b"))
    is_alike = _with(sets, lambda s: _with(F.size(F.array_intersect(s["a"], s["b"])), lambda common: common >= similarity * (
        F.size(s["a"]) + F.size(s["b"]) - common)))
    return links.join(texts.toDF("a", "_a"), "a").join(texts.toDF("b", "_b"), "b").where(is_alike).select("a", "b")


def two_links(shared: DataFrame) -> DataFrame:
    """``_key, _hash`` to distinct pairs ``a, b``: each line with two that share its key, chosen by chance."""
    mixed = F.col("_hash").bitwiseXOR(F.xxhash64("_key"))
    ends = shared.groupBy("_key").agg(F.min(mixed).alias("_least"), F.max(mixed).alias("_most"))
    return _pairs(shared.join(ends, "_key").select("_hash", *[F.col(c).bitwiseXOR(F.xxhash64("_key")).alias(c) for c in ("_least", "_most")]))


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_hash").alias("a"), F.explode(F.array("_least", "_most")).alias("b")).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_lines(marks: DataFrame, documents: DataFrame, text_col: str, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of hashes of different lines that are alike, enough of them to connect their groups."""
    distinct = marks.where("_hash is not null").groupBy("_hash").agg(F.first("_keys").alias("_keys"))
    # Dealt by key once, for both the keys that different lines share and their lines.
    keyed = distinct.select("_hash", F.explode("_keys").alias("_key")).repartition("_key")
    ends = keyed.groupBy("_key").agg(F.min("_hash").alias("_least"), F.max("_hash").alias("_most")).where("_least != _most")
    shared = written(keyed.join(ends.hint("shuffle_hash"), "_key"), "line-keys")
    lines = written(shared.select("_hash").distinct(), "line-ends")
    texts = written(lines_of(documents, text_col).join(checked_broadcast(lines), "_hash").groupBy("_hash").agg(
        F.first("_line").alias("_line")), "line-texts")
    drawn = written(sketches(texts), "line-sketches")
    links = written(possible(_pairs(shared), drawn, similarity), "line-links")
    found = written(alike(links, texts, similarity), "similar-lines")
    shared = unjoined(shared.select("_key", "_hash"), components(found))
    more = written(possible(two_links(shared.select("_key", "_hash")), drawn, similarity).join(links, ["a", "b"], "left_anti"), "line-links")
    found = found.union(written(alike(more, texts, similarity), "similar-lines"))
    rest = written(unjoined_pairs(shared.select("_key", "_hash"), components(found), texts, drawn, similarity).join(
        links.union(more), ["a", "b"], "left_anti"), "line-pairs")
    return found.union(written(alike(rest, texts, similarity), "similar-lines"))


def unjoined(keyed: DataFrame, roots: DataFrame) -> DataFrame:
    """``_key, _hash`` with ``_group`` (component) and ``_lines`` (of the key), for keys that lines of different components share."""
    grouped = keyed.join(roots.toDF("_hash", "_root"), "_hash", "left").select("_key", "_hash", F.coalesce("_root", "_hash").alias("_group"))
    keys = grouped.groupBy("_key").agg(F.min("_group").alias("_least"), F.max("_group").alias("_most"),
                                       F.count("*").alias("_lines")).where("_least != _most")
    return written(grouped.join(keys.select("_key", "_lines"), "_key"), "unjoined-lines")


def unjoined_pairs(keyed: DataFrame, roots: DataFrame, texts: DataFrame, drawn: DataFrame,
                   similarity: float) -> DataFrame:
    """Pairs ``a, b`` of lines that share a key, ``_key, _hash`` in ``keyed``, are in different components and may be alike."""
    lines = unjoined(keyed, roots)

    def pairs(lines: DataFrame) -> DataFrame:
        lines = lines.select("_key", "_hash", "_group").join(drawn, "_hash").select("_key", "_hash", "_group", "_sketch")
        a, b = lines.toDF("_key", "a", "_a", "_sketch_a"), lines.toDF("_other", "b", "_b", "_sketch_b")
        return a.join(b, (F.col("_key") == F.col("_other")) & (F.col("a") < F.col("b")) & (F.col("_a") != F.col("_b")) & may_be_alike(
            F.col("_sketch_a"), F.col("_sketch_b"), similarity)).select("a", "b")

    many = lines.where(F.col("_lines") > FEW_LINES).select("_hash").distinct().join(texts, "_hash")
    stricter = unjoined(many.select(F.explode(run_keys(F.col("_line"))).alias("_key"), "_hash").distinct(), roots)
    return pairs(lines.where(F.col("_lines") <= FEW_LINES)).union(pairs(stricter)).distinct()


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Find the lines of each document that the corpus has already had, the same or alike.

    Returns per row of ``documents``: the id, ``n_lines``, ``n_repeated`` and
    ``repeated``, their numbers from 0; :func:`without_lines` takes them out. The
    first of a group of lines, by document id (null last) and number, is none of
    them. Blank lines stay. A null text has no lines.
    """
    documents = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = documents.withColumn("_row", F.monotonically_increasing_id())
    marks = written(lines_of(rows, "_text", "_row", "_id").select(
        "_row", "_id", "_at", "_hash", F.when(F.col("_hash").isNotNull(), line_keys(F.col("_line"))).alias("_keys")), "lines")
    roots = components(similar_lines(marks, documents, "_text", similarity))
    lines = marks.select("_row", "_id", "_at", "_hash").join(roots.toDF("_hash", "_root"), "_hash", "left").withColumn(
        "_group", F.coalesce("_root", "_hash"))
    place = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row"), F.col("_at").alias("at"))
    # A table of its own, so that Spark can split the partition of a line that is everywhere.
    firsts = written(lines.where("_group is not null").groupBy("_group").agg(
        F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1"), "first-lines")
    again = F.col("_first").isNotNull() & (place != F.col("_first"))
    return lines.join(firsts, "_group", "left").groupBy("_row", "_id").agg(
        F.count("_at").alias("n_lines"), F.sort_array(F.collect_list(F.when(again, F.col("_at")))).alias("repeated")).select(
        F.col("_id").alias(id_col), "n_lines", F.size("repeated").cast("long").alias("n_repeated"), "repeated")


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(numbers, at)), "\n")
