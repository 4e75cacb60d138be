"""Search for many terms at once in all text values of a dataset.

Each record is read once, whatever the number of terms. Text values repeat a lot
(names, versions, rule texts), so in each batch only the different values are
searched, all terms in one go, and only counts leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.text import strip

#: Terms that a task searches for at once; more are searched in several readings.
PART_TERMS = 200_000


def text_values(value: Column, kind: T.DataType) -> Column | None:
    """All text values inside a column, also in nested fields and lists; None for a kind without any."""
    if isinstance(kind, T.StringType):
        return F.array(value)
    if isinstance(kind, T.StructType):
        parts = [text_values(value[f.name], f.dataType) for f in kind]
        parts = [F.coalesce(p, F.array().cast("array<string>")) for p in parts if p is not None]
        return F.concat(*parts) if parts else None
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, T.StringType):
            return value
        if text_values(F.lit(None), kind.elementType) is not None:
            return F.flatten(F.transform(value, lambda x: text_values(x, kind.elementType)))
    return None


def count_terms(records: DataFrame, terms: list[str]) -> DataFrame:
    """``term, records, first_seq``: rows that have the term in a text value, any case, and their smallest ``_seq``."""
    shared = records.sparkSession.sparkContext.broadcast(terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from ahocorasick import Automaton

        automaton = Automaton()
        for number, term in enumerate(shared.value):
            automaton.add_word(term, number)
        automaton.make_automaton()
        size = len(shared.value)
        for batch in batches:
            lists = batch.column(1)
            values = pc.list_flatten(lists).dictionary_encode()
            found = [sorted({number for _, number in automaton.iter(value.lower())}) if value else [] for value in values.dictionary.to_pylist()]
            hits = np.array([len(f) for f in found] + [0])
            flat = np.array([number for f in found for number in f], np.int64)
            # Terms of each value of each record: its different value's slice of ``flat``.
            index = pc.fill_null(values.indices, len(found)).to_numpy(zero_copy_only=False)
            times = hits[index]
            row = np.repeat(pc.list_parent_indices(lists).to_numpy(), times)
            at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            term = flat[np.repeat((np.cumsum(hits) - hits)[index], times) + at]
            pairs = np.unique(row * size + term)  # a record counts once
            row, term = pairs // size, pairs % size
            first = np.full(size, np.iinfo(np.int64).max)
            np.minimum.at(first, term, batch.column(0).to_numpy()[row])
            counts = np.bincount(term, minlength=size)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([shared.value[k] for k in seen], pa.string()), pa.array(counts[seen]), pa.array(first[seen])],
                                             ["term", "records", "first_seq"])

    values = text_values(F.struct("*"), records.schema)
    return records.select(F.coalesce("_seq", F.lit(np.iinfo(np.int64).max)).alias("_seq"), values.alias("values")).mapInArrow(
        search, "term string, records long, first_seq long").groupBy("term").agg(
        F.sum("records").alias("records"), F.min("first_seq").alias("first_seq"))


def search_watchlist(watchlist: DataFrame, datasets: dict[str, DataFrame]) -> DataFrame:
    """For each entry of the watchlist and dataset with a record that contains its term: ``seq, dataset, records, first_seq``.

    Terms are plain text of any length, without the white space around them; blank
    ones are ignored. Case doesn't matter, accents do. Only text is searched: no
    field names, numbers, booleans or timestamp columns.
    """
    @F.pandas_udf("string")
    def lower(terms):  # the same rules for terms and values
        return terms.str.lower()

    entries = watchlist.select("seq", lower(strip("term")).alias("term")).where("term <> ''")
    parts = entries.agg(F.approx_count_distinct("term")).first()[0] // PART_TERMS + 1
    found = None
    for part in range(parts):
        own = entries.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part).select("term").distinct()
        terms = sorted(r.term for r in own.collect())
        for name, records in datasets.items() if terms else ():
            counts = count_terms(records, terms).withColumn("dataset", F.lit(name))
            found = counts if found is None else found.unionByName(counts)
    if found is None:
        return watchlist.sparkSession.createDataFrame([], "seq long, dataset string, records long, first_seq long")
    return entries.join(found, "term").select("seq", "dataset", "records", "first_seq")
