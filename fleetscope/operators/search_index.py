"""An index for free-text search: which records have which three bytes in a row.

Records are stored in files of bounded size. For each piece of three bytes and
each 64 neighbouring records of a file, one 64-bit number marks the records that
have it. Each task marks the records that it reads and stores the marks in order
of the pieces, so no marks are shuffled. A search combines the marks of the term's
pieces, opens only the files with a record that has them all, and checks only
those records' text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import session, storage
from fleetscope.operators.filters import record_text, search_records
from fleetscope.operators.joins import checked_broadcast

#: Records of a file, and neighbours that share a number of marks.
FILE_RECORDS, NEIGHBOURS = 100_000, 64
#: Numbers for pieces, and how many times ``NEIGHBOURS`` records a row of marks is for.
PIECES, ROW_NEIGHBOURS = 1 << 16, 512


def pieces(text: np.ndarray) -> np.ndarray:
    """Each three bytes in a row of UTF-8 ``text``, as one of ``PIECES`` numbers; two pieces rarely share one."""
    wide = text.astype(np.uint32)
    return ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1) >> 16).astype(np.intp)


def _row_per_piece(file: str, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """``found``, neighbours with their pieces and marks, as a row for each piece."""
    piece = np.concatenate([p for _, p, _ in found])
    order = np.argsort(piece, kind="stable")
    piece = piece[order]
    neighbours = np.repeat([group for group, _, _ in found], [len(p) for _, p, _ in found])[order]
    first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
    ends = pa.array(np.r_[first, len(piece)].astype(np.int32))
    marks = np.concatenate([m for _, _, m in found])[order].view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(piece[first].astype(np.int32)), pa.array([file] * len(first), pa.string()),
         pa.ListArray.from_arrays(ends, pa.array(neighbours.astype(np.int64))), pa.ListArray.from_arrays(ends, pa.array(marks))],
        ["piece", "file", "neighbours", "marks"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file, found, table = None, [], np.zeros(PIECES, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        files, numbers = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        texts = batch.column(2).cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        text, groups = np.frombuffer(texts.buffers()[2], np.uint8), numbers // NEIGHBOURS
        new = [i for i in range(len(files)) if not i or files[i] != files[i - 1] or groups[i] != groups[i - 1]]
        for start, end in zip(new, [*new[1:], len(files)]):
            if found and (files[start] != file or len(found) == ROW_NEIGHBOURS):
                yield _row_per_piece(file, found)
                found = []
            file = files[start]
            own = pieces(text[ends[start]:ends[end]])
            places = ends[start:end + 1] - ends[start]
            for i in range(end - start):
                # A piece that a record has twice gets the same mark twice.
                of_record = own[places[i]:max(places[i + 1] - 2, places[i])]
                table[of_record] |= np.uint64(1 << int(numbers[start + i] % NEIGHBOURS))
            marked = np.flatnonzero(table)
            found.append((groups[start], marked.astype(np.uint16), table[marked]))
            table[marked] = 0
    if found:
        yield _row_per_piece(file, found)


class SearchIndex:
    """The records and marks under ``folder``, written by :meth:`build`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.stored = spark, storage.join(folder, "records")
        self.records = spark.read.parquet(self.stored)
        self.marks = spark.read.parquet(storage.join(folder, "marks"))

    @classmethod
    def build(cls, records: DataFrame, folder: str, file_records: int = FILE_RECORDS) -> SearchIndex:
        """Store ``records`` and their index in ``folder``, which must be new or empty."""
        spark = records.sparkSession
        storage.require_empty(folder)
        session.ship_package(spark)
        stored = storage.join(folder, "records")
        records.write.option("maxRecordsPerFile", file_records).parquet(stored)
        rows = spark.read.schema(records.schema).parquet(stored)
        texts = rows.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"),
                            record_text(rows).alias("text"))
        marks = texts.mapInArrow(_mark, "piece int, file string, neighbours array<long>, marks array<long>")
        # In order of the pieces, so that a search skips most of each file.
        marks.sortWithinPartitions("piece").write.parquet(storage.join(folder, "marks"))
        return cls(spark, folder)

    def candidates(self, term: str) -> DataFrame | None:
        """``file, neighbours, marks`` of the records that have all pieces of ``term``; None for a term of under three bytes."""
        wanted = np.unique(pieces(np.frombuffer(term.lower().encode(), np.uint8))).tolist()
        if not wanted:
            return None
        marks = self.marks.where(F.col("piece").isin(wanted)).select("piece", "file", F.inline(F.arrays_zip("neighbours", "marks")))
        # Neighbours that were read in two batches have two numbers of marks.
        whole = marks.groupBy("piece", "file", "neighbours").agg(F.bit_or("marks").alias("marks"))
        return whole.groupBy("file", "neighbours").agg(F.bit_and("marks").alias("marks"), F.count("*").alias("pieces")).where(
            (F.col("pieces") == len(wanted)) & (F.col("marks") != 0)).drop("pieces")

    def search(self, term: str | None) -> DataFrame:
        """The rows that :func:`search_records` finds among all records. A term of under three bytes reads them all."""
        found = self.candidates(term) if term else None
        if found is None:
            return search_records(self.records, term)
        found = session.written(found, "search-candidates")
        files = [storage.join(self.stored, r.file) for r in found.select("file").distinct().collect()]
        if not files:
            return self.records.limit(0)
        rows = self.spark.read.schema(self.records.schema).parquet(*files)
        rows = rows.select(F.struct(*rows.columns).alias("_record"), F.col("_metadata.file_name").alias("file"),
                           F.col("_metadata.row_index").alias("_row"))
        rows = rows.withColumn("neighbours", F.floor(F.col("_row") / NEIGHBOURS))
        marked = F.expr(f"getbit(marks, cast(_row % {NEIGHBOURS} AS int)) = 1")
        return search_records(rows.join(checked_broadcast(found), ["file", "neighbours"]).where(marked).select("_record.*"), term)
