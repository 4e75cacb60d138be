"""Near-duplicate documents by order MinHash and banded alignment.

A document is a sequence of five-word shingles, each labelled with its number
of occurrence. For several hash functions, the few smallest labelled shingles
are taken and kept in text order; together they make one key. Documents share a
key if they have these shingles in common in the same order, which is sensitive
to edits and moves, not only to the set of words. Documents that share a key
are candidates, a banded alignment verifies them, and union-find joins the
verified links into groups.

Equal texts are one node throughout. Inside a bucket of candidates, each text
is linked to the most similar ones and along a maximum spanning tree of
estimated similarity, not to all others: the tree connects what any links above
the threshold connect, with a number of links that grows with the bucket and not
with its square. Only candidates that verified links have not joined are then
compared with all others of their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from fleetscope.operators.components import components
from fleetscope.session import ship_package, written

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Keys per document and shingles in each: a pair at similarity 0.8 shares none with a chance under 1 in 100,000.
KEYS, PER_KEY = 18, 3
#: One-permutation MinHash for estimates: bins of 8 bits.
BINS = 128
#: Estimates below this are no candidates: over four standard deviations under the threshold.
LEAST_ESTIMATE = 0.62
#: Texts of a bucket that are compared in one task, and links of each to its most similar ones.
BLOCK, NEAREST = 4096, 2
#: Texts of a bucket that are aligned with each other in one task.
ALIGNED_BLOCK = 512
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, KEYS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles in order; a shorter text is one shingle."""
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    found = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        found = _mixed(found + words[k:k + n])
    return found


def with_occurrences(found: np.ndarray) -> np.ndarray:
    """Each shingle's hash, changed for its second and later occurrences."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    again = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if not len(again):
        return found
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    number = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    labelled = np.empty_like(found)
    labelled[order] = np.where(number > 0, _mixed(ordered + number.astype(np.uint64)), ordered)
    return labelled


def sketch(words: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The order-MinHash keys of a text and its signature for estimates."""
    labelled = with_occurrences(shingles(words))
    values = _mixed(labelled[None, :] * _MULTIPLIERS[:, None])
    if len(labelled) > PER_KEY:
        at = np.sort(np.argpartition(values, PER_KEY - 1, axis=1)[:, :PER_KEY], axis=1)
    else:
        at = np.tile(np.arange(len(labelled)), (KEYS, 1))
    keys = np.arange(1, KEYS + 1, dtype=np.uint64)
    for k in range(at.shape[1]):
        keys = _mixed(keys + labelled[at[:, k]])
    ordered = np.sort(_mixed(labelled))[::-1]  # the smallest of a bin is written last
    signature = np.zeros(BINS, np.uint8)
    signature[(ordered & np.uint64(BINS - 1)).astype(np.intp)] = (ordered >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
    return keys.view(np.int64), signature.tobytes()


def estimates(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Estimated similarity of each signature to one."""
    filled = np.count_nonzero(signatures | one, axis=1)
    same = np.count_nonzero((signatures == one) & (one > 0), axis=1)
    return same / np.maximum(filled, 1)


def bucket_links(signatures: np.ndarray) -> set[tuple[int, int]]:
    """Links of a maximum spanning forest of the texts and to the most similar ones of each."""
    n, links = len(signatures), set()
    best, link = np.full(n, -1.0), np.zeros(n, np.int64)
    open_, now = np.ones(n, bool), 0
    for _ in range(n):
        open_[now] = False
        near = estimates(signatures, signatures[now])
        near[now] = -1
        if n > NEAREST + 1:
            for other in np.argpartition(-near, NEAREST)[:NEAREST]:
                if near[other] >= LEAST_ESTIMATE:
                    links.add((min(now, int(other)), max(now, int(other))))
        closer = open_ & (near > best)
        best[closer], link[closer] = near[closer], now
        if not open_.any():
            break
        now = int(np.where(open_, best, -2.0).argmax())
        if best[now] >= LEAST_ESTIMATE:
            links.add((min(now, int(link[now])), max(now, int(link[now]))))
    return links


def common_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of shingles at most ``band`` places apart.

    One bit per shingle of ``b`` inside the band; a set bit is not matched yet.
    """
    places: dict[int, int] = {}
    for j, x in enumerate(b.tolist()):
        places[x] = places.get(x, 0) | 1 << j
    low, high, row, matched = 0, min(band + 1, len(b)), (1 << min(band + 1, len(b))) - 1, 0
    for i, x in enumerate(a.tolist()):
        if i > band and low < len(b):  # the band moves on by one
            matched += 1 - (row & 1)
            row >>= 1
            low += 1
        if i and high < len(b):
            row |= 1 << high - low
            high += 1
        if x in places:
            window = (1 << high - low) - 1
            at = places[x] >> low & window
            hit = row & at
            row = ((row + hit) | (row & ~at)) & window
    return matched + (high - low) - row.bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that an alignment matches, as a share of all of both texts; 0 if surely under ``least``."""
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    # Texts this similar have at most so many unmatched shingles, and no match lies further off the diagonal.
    band = int(total * (1 - 2 * least / (1 + least))) + 1
    common = common_in_order(a, b, band)
    return common / (total - common)


def _words(text: str, hashes: _WordHashes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def with_hash(documents: DataFrame) -> DataFrame:
    """``_id, _text`` with ``_same`` between them, 128 bits that stand for the text."""
    return documents.select("_id", F.unhex(F.md5(F.col("_text").cast("binary"))).alias("_same"), "_text")


def sketched(documents: DataFrame) -> DataFrame:
    """``_id, _text`` to ``_id, _same`` (equal for equal texts), ``_keys``, ``_signature``."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [sketch(_words(t.as_py(), hashes)) for t in batch.column(2)]
            keys = np.concatenate([k for k, _ in found]) if found else np.empty(0, np.int64)
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * KEYS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(keys)),
                 pa.array([s for _, s in found], pa.binary())], ["_id", "_same", "_keys", "_signature"])

    rows = with_hash(documents)
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("_keys", T.ArrayType(T.LongType())),
                           T.StructField("_signature", T.BinaryType())])
    return rows.mapInArrow(make, schema)


def shared_keys(texts: DataFrame) -> DataFrame:
    """``_same, _keys, _group`` to rows ``_band, _key, _same, _group, _size`` of keys that texts of several groups share."""
    keyed = texts.select("_same", "_group", F.posexplode("_keys").alias("_band", "_key"))
    sizes = keyed.groupBy("_band", "_key").agg(F.count("*").alias("_size"), F.min("_group").alias("_least"), F.max("_group").alias(
        "_most")).where("_least != _most").select("_band", "_key", "_size")
    return keyed.join(sizes, ["_band", "_key"])


def meeting(places: DataFrame, block: int) -> DataFrame:
    """Rows with ``_band, _key, _size, _same`` to sorted rows ``_band, _key, _block, _same`` and the others' columns.

    Texts that share the first three are to be compared. A larger bucket is cut
    into blocks, and each two blocks meet in a task of their own, so that all texts
    meet. A spanning forest of the whole bucket lies within the forests of these pieces.
    """
    blocks = F.when(F.col("_size") > block, F.ceil(F.col("_size") / (block / 2))).otherwise(1)
    own = F.pmod(F.xxhash64("_same", "_band"), F.col("_blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda k: (k != F.col("_own")) | (F.col("_blocks") == 1))
    more = [c for c in places.columns if c not in ("_band", "_key", "_size", "_same")]
    return places.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", F.explode(others)).select(
        "_band", "_key", (F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other")).alias("_block"),
        "_same", *more).repartition("_band", "_key", "_block").sortWithinPartitions("_band", "_key", "_block", "_same")


def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Sorted rows of :func:`meeting`, with the first and last row (not included) of each bucket."""
    for rows in whole_groups(batches, 3):
        columns = [rows.column(k).to_numpy() for k in range(3)]
        changed = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        yield rows, np.concatenate([[0], changed]), np.append(changed, rows.num_rows)


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS)


def candidate_links(texts: DataFrame) -> DataFrame:
    """``_same, _keys, _signature`` of distinct texts to distinct candidate pairs ``a, b``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts, ends in buckets(batches):
            same, signatures = rows.column(3).combine_chunks(), _signatures(rows.column(4))
            pairs = starts[ends - starts == 2]
            one, two = signatures[pairs], signatures[pairs + 1]
            alike = np.count_nonzero((one == two) & (one > 0), axis=1) / np.maximum(np.count_nonzero(one | two, axis=1), 1)
            pairs = pairs[alike >= LEAST_ESTIMATE]
            left, right = [pairs], [pairs + 1]
            for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                found = np.array(sorted(bucket_links(signatures[start:end])), np.int64).reshape(-1, 2) + start
                left.append(found[:, 0])
                right.append(found[:, 1])
            yield pa.RecordBatch.from_arrays(
                [same.take(pa.array(np.concatenate(side))) for side in (left, right)], ["a", "b"])

    places = shared_keys(texts.withColumn("_group", F.xxhash64("_same"))).drop("_group")
    return meeting(places.join(texts.select("_same", "_signature"), "_same"), BLOCK).mapInArrow(link, "a binary, b binary") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def unjoined_places(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Where texts still have candidates that verified links, with components ``node, root``, have not joined to them.

    Returns ``_band, _key, _same, _group``. Of several keys that two texts share, they meet at the first one only.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts, ends in buckets(batches):
            group, keys, signatures = rows.column(4).to_numpy(), _all_keys(rows.column(5)), _signatures(rows.column(6))
            is_open = np.zeros(rows.num_rows, bool)
            for start, end in zip(starts.tolist(), ends.tolist()):
                for one in range(start, end - 1):
                    others = _to_compare(rows.column(0)[one].as_py(), group, keys, signatures, one, end)
                    is_open[one] |= len(others) > 0
                    is_open[others] = True
            yield from rows.filter(pa.array(is_open)).select(["_band", "_key", "_same", "_group"]).to_batches()

    grouped = texts.join(roots.toDF("_same", "_root"), "_same", "left").withColumn("_group", F.xxhash64(F.coalesce("_root", "_same")))
    return meeting(shared_keys(grouped).join(texts.select("_same", "_keys", "_signature"), "_same"), BLOCK).mapInArrow(
        find, "_band int, _key long, _same binary, _group long").distinct()


def _all_keys(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _to_compare(band: int, group: np.ndarray, keys: np.ndarray, signatures: np.ndarray, one: int, end: int) -> np.ndarray:
    """The rows after ``one`` whose texts may be near copies of its text, are in another group and share no earlier key."""
    others = one + 1 + np.flatnonzero(group[one + 1:end] != group[one])
    others = others[estimates(signatures[others], signatures[one]) >= LEAST_ESTIMATE]
    return others[~np.any(keys[others, :band] == keys[one, :band], axis=1)]


def unjoined_links(places: DataFrame, texts: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Near copies ``a, b`` among the texts at ``places``, compared where they meet; enough of them to connect their groups.

    ``found`` has ``_same, _shingles``, ``texts`` ``_same, _keys, _signature``.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts, ends in buckets(batches):
            same, group = rows.column(3), rows.column(4).to_numpy().copy()
            keys, signatures = _all_keys(rows.column(5)), _signatures(rows.column(6))
            sequences = [np.frombuffer(x.as_py(), np.uint32) for x in rows.column(7)]
            labelled = [np.sort(with_occurrences(x.astype(np.uint64))) for x in sequences]
            a, b = [], []
            for start, end in zip(starts.tolist(), ends.tolist()):
                for one in range(start, end - 1):
                    for other in _to_compare(rows.column(0)[one].as_py(), group, keys, signatures, one, end).tolist():
                        if group[one] == group[other]:  # joined meanwhile
                            continue
                        total = len(labelled[one]) + len(labelled[other])
                        common = len(np.intersect1d(labelled[one], labelled[other], assume_unique=True))
                        # No alignment matches more shingles than both texts have.
                        if common >= similarity * (total - common) and aligned_similarity(sequences[one], sequences[other], similarity) >= similarity:
                            group[group == group[other]] = group[one]
                            a.append(one)
                            b.append(other)
            yield pa.RecordBatch.from_arrays([same.take(pa.array(side, pa.int64())).combine_chunks() for side in (a, b)], ["a", "b"])

    sizes = places.groupBy("_band", "_key").agg(F.count("*").alias("_size"))
    rows = places.join(sizes, ["_band", "_key"]).join(texts.select("_same", "_keys", "_signature"), "_same").join(found, "_same")
    return meeting(rows, ALIGNED_BLOCK).mapInArrow(align, "a binary, b binary")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Batches sorted by their first ``keys`` columns, cut anew so that none ends inside a group."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        rows = rows.combine_chunks()
        last = rows.num_rows - 1
        differs = np.any([rows.column(k).to_numpy() != rows.column(k)[last].as_py() for k in range(keys)], axis=0)
        cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        if cut:
            yield rows.slice(0, cut).combine_chunks()
        held = rows.slice(cut)
    if held is not None:
        yield held.combine_chunks()


def shingle_table(ends: DataFrame, texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``_same, _shingles`` of each ``_same`` in ``ends``.

    ``texts`` has ``_id, _same, _text``; ``chosen`` the one ``_id`` whose row stands for each ``_same``.
    """
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [shingles(_words(t.as_py(), hashes)).astype(np.uint32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["_same", "_shingles"])

    ends = chosen.join(ends.distinct(), "_same").select(F.col("_same").alias("_end"), F.col("_id").alias("_end_id"))
    found = texts.join(ends, (F.col("_same") == F.col("_end")) & F.col("_id").eqNullSafe(F.col("_end_id"))) \
        .select("_same", "_text").mapInArrow(shingled, "_same binary, _shingles binary")
    return written(found.groupBy("_same").agg(F.first("_shingles").alias("_shingles")), "shingles")


def verified(links: DataFrame, texts: DataFrame, chosen: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose texts, found as in :func:`shingle_table`, align to ``similarity`` or more."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(2), batch.column(3)
            alike = [aligned_similarity(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32),
                                        similarity) >= similarity for x, y in zip(a, b)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    found = shingle_table(links.select(F.col("a").alias("_same")).union(links.select("b")), texts, chosen)
    return links.join(found.toDF("a", "_a"), "a").join(found.toDF("b", "_b"), "b").select("a", "b", "_a", "_b") \
        .mapInArrow(aligned, "a binary, b binary")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingles align to ``similarity`` or more.

    Returns per row of ``documents``: the id, ``class_id`` (smallest id of its
    group), ``class_size``, ``kept`` and ``text_hash`` (of the text as it is). A
    group holds all that links connect, so its ends may be less similar. Null
    texts count as empty, and empty texts are equal; null ids come last. Rows that
    repeat both id and text are kept or dropped together.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    marks = written(sketched(rows), "sketches")
    texts = marks.groupBy("_same").agg(F.min("_id").alias("_id"), F.first("_keys").alias("_keys"),
                                       F.first("_signature").alias("_signature"))
    links = written(candidate_links(texts), "candidates")
    chosen = texts.select("_same", "_id")
    found = written(verified(links, with_hash(rows), chosen, similarity), "near-links")
    # A rejected candidate may have stood before a real near copy, so what is not joined yet is compared in full.
    places = written(unjoined_places(texts, components(found)), "unjoined-texts")
    sequences = shingle_table(places.select("_same"), with_hash(rows), chosen)
    roots = components(found.union(unjoined_links(places, texts, sequences, similarity)))
    members = marks.select("_id", "_same").join(roots, F.col("_same") == F.col("node"), "left").select(
        "_id", "_same", F.coalesce("root", "_same").alias("_class"))
    members = written(members, "members")
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_same").alias("same")))
    classes = members.groupBy("_class").agg(first.alias("_first"), F.count("*").alias("class_size"))
    return members.join(classes, "_class").select(
        F.col("_id").alias(id_col), F.col("_first.id").alias("class_id"), "class_size",
        (F.col("_id").eqNullSafe(F.col("_first.id")) & (F.col("_same") == F.col("_first.same"))).alias("kept"),
        F.hex("_same").alias("text_hash"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``documents`` with one document of each group of :func:`near_duplicates`, all columns as they were."""
    dropped = near_duplicates(documents, similarity, id_col, text_col).where("not kept").select(
        F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    text_hash = F.upper(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    rows = documents.select(F.struct("*").alias("_document"), F.col(id_col).alias("_own_id"), text_hash.alias("_own_hash"))
    same = F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_hash") == F.col("_hash"))
    return rows.join(dropped, same, "left_anti").select("_document.*")
