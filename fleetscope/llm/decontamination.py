"""Passages of test items inside documents, by a generalised suffix automaton.

The automaton holds every sequence of words that occurs in the items. A document
streams through it word by word; the state tells the longest sequence that ends
at the word and occurs in an item. Where that is as long as a window, the words
are contaminated. An item shorter than a window counts as a whole.

Items are cut into parts of a bounded number of words, which overlap by less than
a window. Each part gets an automaton of its own, built by one task, and the
documents are read once for each part: a benchmark of usual size is one.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetscope.session import ship_package, written

WINDOW_WORDS = 10
#: Words of all items in one automaton, which takes some 200 bytes for each.
PART_WORDS = 500_000
#: Letters, digits and everything beyond ASCII; A-Z count as a-z.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Automaton:
    """Generalised suffix automaton of sequences of words, each with the id of its item."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]  # state 0 is the empty sequence
        self.link, self.length = [-1], [0]
        coded = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for item, words in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extended(last, code)
        #: Of states that hold a window: the items that it occurs in.
        self.items: dict[int, set] = {}
        for item, codes in coded:
            state = 0
            for at, code in enumerate(codes, 1):
                state = self.next[state][code]
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                if at == len(codes) or at >= window:
                    self.items.setdefault((state, min(at, window)), set()).add(item)
        self._find_alerts()

    def _extended(self, last: int, code: int) -> int:
        """Add a word to the sequence that ends in state ``last``."""
        after = self.next
        known = after[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = -1
        if known is None:
            new = self._state({}, -1, self.length[last] + 1)
            while last >= 0 and code not in after[last]:
                after[last][code] = new
                last = self.link[last]
            if last < 0:
                self.link[new] = 0
                return new
            known = after[last][code]
        if self.length[known] == self.length[last] + 1:
            self.link[new] = known
            return new
        # What ends here now ends elsewhere too, so it needs a state apart from longer sequences.
        copy = self._state(dict(after[known]), self.link[known], self.length[last] + 1)
        while last >= 0 and after[last].get(code) == known:
            after[last][code] = copy
            last = self.link[last]
        self.link[known] = copy
        if new < 0:
            return copy
        self.link[new] = copy
        return new

    def _state(self, after: dict[int, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _find_alerts(self) -> None:
        """For each state the shortest match that completes a window or a short item, and those that end there."""
        ends: dict[int, list[tuple[int, frozenset]]] = {}
        for (state, length), items in self.items.items():
            ends.setdefault(state, []).append((length, frozenset(items)))
        none = 1 << 60
        self.alert, self.ends = [none] * len(self.link), {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):  # links lead to shorter ones
            link = self.link[state]
            own = self.ends.get(link, [])
            if state in ends:
                own = sorted([*own, *ends[state]], key=lambda end: end[0])
            if own:
                self.ends[state], self.alert[state] = own, own[0][0]
        self.items = {}

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans ``start, end`` of words inside windows, in order and apart from each other, and the ids of their items."""
        after, link, length, alert = self.next, self.link, self.length, self.alert
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = matched = 0
        for end, code in enumerate(map(self.numbers.get, words), 1):
            if code is None:
                state = matched = 0
                continue
            to = after[state].get(code)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = after[state].get(code)
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched >= alert[state]:
                fitting = [e for e in self.ends[state] if e[0] <= matched]
                start = end - fitting[-1][0]
                for _, items in fitting:
                    found |= items
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, found


def automata(items: DataFrame, window: int, part_words: int, id_col: str, text_col: str) -> list[bytes]:
    """A pickled automaton for each part of the items."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pieces = [], []
            for i, text in enumerate(batch.column(1)):
                words = words_of(text.as_py())
                for at in range(0, max(len(words) - window + 1, min(len(words), 1)), part_words):
                    row.append(i)
                    pieces.append(b" ".join(words[at:at + part_words + window - 1]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), pa.array(pieces, pa.binary())], ["item", "words"])

    def build(rows: pa.Table) -> pa.Table:
        pairs = zip(rows["item"].to_pylist(), rows["words"].to_pylist())
        built = Automaton([(item, words.split()) for item, words in pairs], window)
        return pa.table({"automaton": pa.array([pickle.dumps(built)], pa.binary())})

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema.fields[0], T.StructField("words", T.BinaryType())])
    pieces = written(rows.mapInArrow(cut, schema), "item-words")
    size = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts = size // (6 * part_words) + 1  # a word has some six letters
    built = pieces.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(parts))).groupBy("part").applyInArrow(build, "automaton binary")
    return [row.automaton for row in built.toLocalIterator()] or [pickle.dumps(Automaton([], window))]


def _joined(spans: Column) -> Column:
    """Spans in order and apart from each other."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def _matched(rows: DataFrame, items: DataFrame, window: int, part_words: int, item_id_col: str, item_text_col: str) -> DataFrame:
    """``_carried, _text`` to ``_carried, n_words, passages, items``."""
    ship_package(rows.sparkSession)
    parts = automata(items, window, part_words, item_id_col, item_text_col)
    if len(parts) > 1:  # rows of several readings are put together by number
        rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    else:
        rows = rows.withColumn("_row", F.lit(0).cast("long"))
    rows = rows.select("_row", "_carried", "_text")
    item = items.schema[item_id_col].dataType
    schema = T.StructType([
        *rows.schema.fields[:2], T.StructField("n_words", T.LongType()),
        T.StructField("passages", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(item))])

    def reading(automaton: bytes) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(automaton)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found_by = pickle.loads(shared.value)
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            for batch in batches:
                sizes, passages, found = [], [], []
                for text in batch.column(2):
                    words = words_of(text.as_py())
                    spans, ids = found_by.matches(words)
                    sizes.append(len(words))
                    passages.append([{"start": start, "end": end} for start, end in spans])
                    found.append([i for i in ids if i is not None])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(passages, spans_type),
                     pa.array(found, pa.list_(to_arrow_type(item)))], schema.names)

        return rows.mapInArrow(match, schema)

    found = reading(parts[0])
    for part in parts[1:]:
        found = found.union(reading(part))
    if len(parts) > 1:
        found = found.groupBy("_row").agg(
            F.first("_carried").alias("_carried"), F.first("n_words").alias("n_words"),
            _joined(F.flatten(F.collect_list("passages"))).alias("passages"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return found.select("_carried", "n_words", "passages", "items")


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", part_words: int = PART_WORDS) -> DataFrame:
    """Find the words of each document that lie in a window of ``window`` consecutive words of an item.

    Returns per row of ``documents``: the id, ``n_words``, ``passages`` (``start``
    and ``end`` in words, from 0, the end not included) and ``items``, the ids of the
    items found. An item of fewer words is one window. Null texts have no words.
    Items that repeat an id count as one; those without an id are found, but not listed.
    """
    rows = documents.select(F.col(id_col).alias("_carried"), F.col(text_col).alias("_text"))
    return _matched(rows, items, window, part_words, item_id_col, item_text_col).withColumnRenamed("_carried", id_col)


def remove_passages(documents: DataFrame, items: DataFrame, max_coverage: float = 0.5, window: int = WINDOW_WORDS, text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", part_words: int = PART_WORDS) -> DataFrame:
    """``documents`` without the passages of :func:`find_passages`, all other text and columns as they were.

    A document goes if passages hold more than ``max_coverage`` of its words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("_text")
            texts = [without_words(text.as_py(), passages.as_py()) for text, passages in zip(batch.column(at), batch.column(at + 1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["_document", "_text"])

    rows = documents.select(F.struct("*").alias("_carried"), F.col(text_col).alias("_text"))
    found = _matched(rows, items, window, part_words, item_id_col, item_text_col)
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    left = found.where(hit <= max_coverage * F.col("n_words")).select(
        F.col("_carried").alias("_document"), F.col("_carried")[text_col].alias("_text"), "passages")
    left = left.mapInArrow(cut, T.StructType([left.schema["_document"], left.schema["_text"]]))
    return left.select(*[F.col("_text").alias(c) if c == text_col else F.col("_document")[c].alias(c) for c in documents.columns])


def without_words(text: str | None, passages: list[dict]) -> str | None:
    """The text without the words from ``start`` up to ``end`` of each passage, and what stands between these words."""
    if not passages:
        return text
    raw = text.encode()
    places = [match.span() for match in re.finditer(rb"[^ ]+", raw.translate(_TO_WORDS))]
    kept, at = [], 0
    for passage in passages:
        kept.append(raw[at:places[passage["start"]][0]])
        at = places[passage["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def summary(found: DataFrame) -> DataFrame:
    """The number of words and items found, with a digest of the item ids in the order of their texts."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(*[c for c in found.columns if c not in ("n_words", "passages", "items")], "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
