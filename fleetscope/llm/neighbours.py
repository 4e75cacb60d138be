"""Nearest neighbours by a block matrix join.

Vectors are scaled to length 1, rounded to 8-bit integers and packed into
blocks. Parts of the candidates and of the queries, each of bounded size, meet in a
task. There each block of queries meets each block of candidates, and the product of
their integer matrices gives all cosines of the tile, up to an error that the
rounding residues bound. Only pairs that can still be among the nearest within
that bound are computed again from the original vectors. Heaps merge the
tiles of a query. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetscope.session import ship_package, written

#: Vectors in a block.
BLOCK = 4096
#: Sums of 8-bit products up to this length are exact in single precision.
_EXACT = 1024
#: Bytes of vectors, about, that a task holds at once of the candidates and of the queries.
GROUP_BYTES = 64 << 20


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rounded unit vectors, their scales, and the lengths of what rounding changed."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    return rounded, scale, np.sqrt(((unit - rounded * scale[:, None]) ** 2).sum(axis=1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with that of ``b``, in double precision."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
         least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a tile that can be among a query's ``k`` nearest: query row, id, cosine.

    ``least`` is the cosine of each query's k-th nearest so far.
    """
    (q, q_scale, q_off), (c, c_scale, c_off) = quantised(queries), quantised(vectors)
    product = np.zeros((len(q), len(c)))
    for at in range(0, q.shape[1], _EXACT):
        product += q[:, at:at + _EXACT].astype(np.float32) @ c[:, at:at + _EXACT].astype(np.float32).T
    near = product * q_scale[:, None] * c_scale
    # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|, with some room for rounding in double precision.
    off = q_off[:, None] + (1 + q_off[:, None]) * c_off + 1e-9
    own = query_ids[:, None] == ids
    near[own] = -np.inf
    if len(ids) > k:
        least = np.maximum(least, np.partition(near - off, len(ids) - k, axis=1)[:, len(ids) - k])
    rows, columns = np.nonzero((near + off >= least[:, None]) & ~own)
    return rows, ids[columns], cosines(queries[rows], vectors[columns])


def packed(vectors: DataFrame, id_col: str, vector_col: str, copies: int | None) -> DataFrame:
    """Blocks of vectors of one length: ``dims``, ``ids``, ``vectors``.

    Of equal vectors in a block only the ``copies`` smallest ids stay, if given:
    ties go to the smaller id, so no other can be among the nearest.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            lengths = np.unique(dims)
            for d in lengths:
                chosen = pa.array(np.flatnonzero(dims == d))
                own, flat = ids[chosen.to_numpy()], batch.column(1).take(chosen).flatten().to_numpy().reshape(-1, d)
                if copies:
                    order = np.argsort(own, kind="stable")
                    own, flat = own[order], flat[order]
                    _, group = np.unique(flat, axis=0, return_inverse=True)
                    order = np.argsort(group.ravel(), kind="stable")
                    ordered = group.ravel()[order]
                    place = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
                    kept = np.sort(order[place < copies])
                    own, flat = own[kept], flat[kept]
                for at in range(0, len(own), BLOCK):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(d)], pa.int32()), pa.array([own[at:at + BLOCK].astype("<i8").tobytes()]),
                         pa.array([flat[at:at + BLOCK].astype("<f8").tobytes()])], ["dims", "ids", "vectors"])

    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("dims"))
    return rows.mapInArrow(pack, "dims int, ids binary, vectors binary")


def blocks_of(cell: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each packed block."""
    for dims, ids, vectors in zip(*(cell.column(name) for name in ("dims", "ids", "vectors"))):
        yield np.frombuffer(ids.as_buffer(), "<i8"), np.frombuffer(vectors.as_buffer(), "<f8").reshape(-1, dims.as_py())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, nearest first.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the cosine
    in double precision. A query's own id is no candidate; ties go to the smaller
    id, and fewer candidates give fewer rows. Vectors that are null, zero or have
    null or non-finite components, and null ids, take no part; vectors of another
    length than the query's are no candidates. A repeated row counts once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    candidates = written(packed(vectors, id_col, vector_col, k + 1), "vectors")
    asked = written(packed(queries, id_col, vector_col, None), "queries")

    def parts(blocks: DataFrame, least: int) -> int:
        """How many parts of ``GROUP_BYTES`` the blocks make, ``least`` at least if there are as many blocks."""
        count, size = blocks.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("vectors")), F.lit(0))).first()
        return max(1, min(count, max(least, -(-size // GROUP_BYTES))))

    def dealt(blocks: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each block in a part of its own side, once for every part of the other side."""
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(own_parts)).cast("int")
        return blocks.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    strips, rounds = parts(candidates, 4 * spark.sparkContext.defaultParallelism), parts(asked, 1)

    def search(near: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        for query_ids, wanted in blocks_of(asking):
            heaps = {}
            for ids, own in blocks_of(near):
                least = np.array([heaps[q][0][0] if len(heaps.get(q, ())) == k else -np.inf for q in query_ids.tolist()])
                rows, others, scores = tile(query_ids, wanted, ids, own, k, least)
                # The heap's top is the worst: the smallest score, of equal ones the largest id.
                for query, i, score in zip(query_ids[rows].tolist(), others.tolist(), scores.tolist()):
                    heap, item = heaps.setdefault(query, []), (score, -i)
                    if item in heap:
                        continue
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)
            found += [(query, -i, score) for query, heap in heaps.items() for score, i in heap]
        return pa.Table.from_arrays([pa.array([r[n] for r in found], kind) for n, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                    ["query_id", "id", "score"])

    # Both sides of a cell are dealt by a shuffle; a join could choose to send all copies of the queries through the driver.
    cell = ["dims", "strip", "round"]
    merged = dealt(candidates, "strip", strips, "round", rounds).groupBy(*cell).cogroup(
        dealt(asked, "round", rounds, "strip", strips).groupBy(*cell)).applyInArrow(search, "query_id long, id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
