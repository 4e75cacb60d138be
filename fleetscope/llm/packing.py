"""Packing of tokenised documents into sequences of a fixed length.

Minimum bin slack: each sequence takes the longest piece left and the
combination of other lengths that fills it best, found by a subset-sum dynamic
program on a bitset. Pieces of one length are interchangeable, so the plan
works on the number of pieces of each length, at most as many rows as a
sequence has tokens, and uses each combination as often as the counts allow.
Spark tokenises the documents, counts the lengths and gives each piece its
place; the plan holds all pieces, however many there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetscope.llm.pretokens import WordIds, remembered
from fleetscope.session import ship_package, written

#: Pieces of one length are numbered in groups of about this size.
GROUP_ROWS = 10_000


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut what is longer than ``capacity``.

    Returns per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids_crc32``, the checksum of its ids as
    little-endian 32-bit integers. A null text is empty: its only id is ``end_id``.
    """
    ship_package(documents.sparkSession)
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(WordIds, tokenizer_path)
        for batch in batches:
            row, piece, length, check = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = words.of_text(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    row.append(i)
                    piece.append(k)
                    length.append(len(part) // 4)
                    check.append(crc32(part))
            k = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(k), pa.array(k.astype(np.int64) * capacity),
                 pa.array(length, pa.int64()), pa.array(check, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def fullest_combination(counts: dict[int, int], capacity: int) -> list[int]:
    """The longest available length and those that, with it, fill ``capacity`` best."""
    longest = max(counts)
    room, reach, steps = capacity - longest, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length] - (length == longest), room // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((reach, length, times))
            reach |= reach << length * times & (2 << room) - 1
            left, times = left - times, 2 * times
        if reach >> room:
            break
    filled, chosen = reach.bit_length() - 1, [longest]
    for before, length, times in reversed(steps):
        if not before >> filled & 1:
            chosen += [length] * times
            filled -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int]]]:
    """Places for all pieces, by length: (first number, first sequence, offset in it).

    The pieces of a length are numbered from 0. From each first number on, they
    go to successive sequences, at the same offset.
    """
    left = {length: n for length, n in counts.items() if n}
    used: Counter[int] = Counter()
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in left}
    sequence = 0
    while left:
        chosen = fullest_combination(left, capacity)
        each = Counter(chosen)
        times = min(left[length] // n for length, n in each.items())
        offset = 0
        for length in chosen:
            places[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        for length, n in each.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def numbered_by_length(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Number the pieces of each length from 0 as ``_number``, in groups of bounded size."""
    groups = -(-pieces.count() // GROUP_ROWS) or 1
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = pieces.groupBy("length", "_group").count().select(
        "length", "_group",
        (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    return pieces.withColumn("_within", within).join(before, ["length", "_group"]).withColumn(
        "_number", F.col("_before") + F.col("_within") - 1).drop("_group", "_before", "_within")


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the place in that sequence; a sequence's pieces follow each other
    without gaps from 0. Rows that repeat an id are packed as often as they come.
    """
    pieces = written(token_pieces(documents, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = plan_sequences(counts, capacity)
    first = {length: np.array(found, np.int64) for length, found in places.items()}
    plan, columns = documents.sparkSession.sparkContext.broadcast(first), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_number"))
            sequence, offset = np.empty_like(numbers), np.empty_like(numbers)
            for length in np.unique(lengths):
                found, of_length = plan.value[int(length)], lengths == length
                at = found[np.searchsorted(found[:, 0], numbers[of_length], side="right") - 1]
                sequence[of_length] = at[:, 1] + numbers[of_length] - at[:, 0]
                offset[of_length] = at[:, 2]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered_by_length(pieces, [id_col, "piece", "ids_crc32"]).mapInArrow(place, schema)
