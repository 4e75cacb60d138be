"""Alignment of two tokenizers: which of their tokens end at the same byte of a text.

Each text is tokenised by both. On batches of texts, Arrow kernels look up the
length of each token, add the lengths up within each text and join both lists of
tokens on text and end. Where tokens of both end together, the text is cut into
groups, and the two tokens are linked. Links are counted in each task, and Spark
adds the counts up.

Of two linked tokens the shorter one is an ending of the other. A token has no more
endings than bytes, and an ending is one token at most, or two where a byte also has a
token of its own. So there are fewer different pairs than twice the bytes of both
vocabularies, however large the corpus: their counts fit in every task.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.session import ship_package, written

#: Characters of texts, and links, that are worked on at once, but for longer texts.
BATCH_CHARS = BATCH_LINKS = 500_000
#: How the byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer from its JSON file, with the bytes of each token."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        model, special = content["model"], {t["content"] for t in content["added_tokens"] if t["special"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"ids of {path} aren't in the order of its merges")
        # Special tokens are left out, so that their strings are plain text.
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        names = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            names[i] = token
        self.names = pa.array(names, pa.binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokens:
    """A sentencepiece tokenizer, with the bytes of each token."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.names = pa.array([self._name(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())], pa.binary())

    @staticmethod
    def _name(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=4)
def _loaded(kind: type, path: str) -> ByteTokens | PieceTokens:
    """One copy in a worker process, kept between tasks."""
    return kind(path)


@lru_cache(maxsize=2)
def _labels(n: int) -> pa.Array:
    """Each number in decimal, followed by a comma, a bar or a semicolon."""
    return pa.array([f"{i}{mark}" for i in range(n) for mark in ",|;"])


class _Side:
    """Tokens of one tokenizer over a batch of texts, as flat Arrow arrays."""

    def __init__(self, ids: list[np.ndarray], names: pa.Array):
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        self.lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.empty(0, np.uint32)))
        self.names = names

    def exact(self, texts: list[bytes]) -> np.ndarray:
        """Of which texts the tokens' bytes, joined, are the text."""
        joined = self.names.take(pc.list_flatten(self.lists))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1][self.lists.offsets.to_numpy()] if len(joined) else np.zeros(
            len(texts) + 1, np.int32)
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        return np.array([data[start:end] == text for start, end, text in zip(ends[:-1].tolist(), ends[1:].tolist(), texts)], bool)

    def ends(self, name: str) -> pa.Table:
        """Text, end within it, id and place of each token."""
        tokens, text = pc.list_flatten(self.lists), pc.list_parent_indices(self.lists)
        sums = pc.cumulative_sum(pc.cast(pc.binary_length(self.names).take(tokens), pa.int64()))
        before = pa.array(np.concatenate([[0], sums.to_numpy()])[self.lists.offsets.to_numpy()[:-1]])
        return pa.table({"text": text, "end": pc.subtract(sums, before.take(text)), name: tokens, f"{name}_at": pa.array(np.arange(len(tokens)))})


def _group_texts(a: _Side, b: _Side, a_ends: np.ndarray, b_ends: np.ndarray) -> list[memoryview]:
    """For each text its groups as ``a1,a2|b1;a3|b2,b3``; ``a_ends`` and ``b_ends`` are the places of linked tokens, in order."""
    a_ids, b_ids = pc.list_flatten(a.lists).to_numpy(), pc.list_flatten(b.lists).to_numpy()
    a_marks, b_marks = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_marks[a_ends], b_marks[b_ends] = 1, 2
    # A token comes after all tokens of earlier groups and, if it is of the second kind, after the first kind's of its own.
    a_group, b_group = np.cumsum(a_marks > 0) - (a_marks > 0), np.cumsum(b_marks > 0) - (b_marks > 0)
    labels = np.empty(len(a_ids) + len(b_ids), np.int64)
    labels[np.arange(len(a_ids)) + np.concatenate([[0], b_ends + 1])[a_group]] = a_ids.astype(np.int64) * 3 + a_marks
    labels[np.arange(len(b_ids)) + (a_ends + 1)[b_group]] = b_ids.astype(np.int64) * 3 + b_marks
    written_out = _labels(max(len(a.names), len(b.names))).take(pa.array(labels))
    limits = np.frombuffer(written_out.buffers()[1], np.int32)[:len(labels) + 1][a.lists.offsets.to_numpy() + b.lists.offsets.to_numpy()]
    data = memoryview(written_out.buffers()[2])
    return [data[start:max(start, end - 1)] for start, end in zip(limits[:-1].tolist(), limits[1:].tolist())]


def aligned_batch(texts: list[str], first: ByteTokens, second: PieceTokens) -> dict[str, np.ndarray | list]:
    """Columns of :func:`align` for these texts."""
    spaced = [(" " + text).encode() for text in texts]
    one, two = first.encode(texts), second.encode(texts)
    fits = _Side(one, first.names).exact(spaced) & _Side(two, second.names).exact(spaced) & np.array([len(t) > 0 for t in texts], bool)
    none = np.empty(0, np.uint32)
    a = _Side([ids if fit else none for ids, fit in zip(one, fits)], first.names)
    b = _Side([ids if fit else none for ids, fit in zip(two, fits)], second.names)
    links = a.ends("a").join(b.ends("b"), ["text", "end"], join_type="inner", use_threads=False).sort_by("a_at")
    of_text = np.bincount(links["text"].to_numpy(), minlength=len(texts)).astype(np.int64)
    a_ends, b_ends = links["a_at"].to_numpy(), links["b_at"].to_numpy()
    digests = [hashlib.sha256(x).hexdigest() if fit else "" for x, fit in zip(_group_texts(a, b, a_ends, b_ends), fits)] if fits.any() else [
        ""] * len(texts)
    pairs = links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()
    return {"n_a": pc.list_value_length(a.lists).to_numpy().astype(np.int64), "n_b": pc.list_value_length(b.lists).to_numpy().astype(np.int64),
            "n_groups": of_text, "groups_sha256": digests,
            "links": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(of_text)]).astype(np.int32)), pa.array(pairs))}


def _slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices that have about ``most`` of these sizes together, or are one row."""
    changes = np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy()) // most)) + 1
    for start, end in pairwise([0, *changes.tolist(), batch.num_rows]):
        if start < end:
            yield batch.slice(start, end - start)


def align(documents: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer over each text.

    Returns per row of ``documents``: the id, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``groups_sha256`` (of the ids as ``a1,a2|b1;a3|b2,b3``) and
    ``links``: a number for each two tokens that end together, the first's id above
    32 bits of the second's. Texts that are null, empty or changed by a tokenizer,
    so that its tokens don't join to the text, have no tokens and an empty digest.
    """
    ship_package(documents.sparkSession)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _loaded(ByteTokens, first_path), _loaded(PieceTokens, second_path)
        for batch in batches:
            for rows in _slices(batch, pc.fill_null(pc.utf8_length(batch.column(1)), 0), BATCH_CHARS):
                columns = aligned_batch([t or "" for t in rows.column(1).to_pylist()], first, second)
                yield pa.RecordBatch.from_arrays([rows.column(0), *(x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values())],
                                                 ["id", *columns])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema.fields[0], *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")),
                           T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(make, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each two tokens are linked: ``a, b, links`` and ``is_best``, whether no other ``a`` has more links with ``b``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch, pc.list_value_length(batch.column(0)), BATCH_LINKS):
                links = pa.table({"link": pc.list_flatten(rows.column(0))})
                counts = links.group_by("link", use_threads=False).aggregate([([], "count_all")])
                yield from counts.rename_columns(["link", "n"]).combine_chunks().to_batches()

    counts = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("links")).select(
        F.shiftright("link", 32).cast("int").alias("a"), F.col("link").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "links")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("is_best"))


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with, instead of ``links``, ``n_links``, ``n_best`` (links that are best) and ``count_sum`` (of all links' counts)."""
    known = counts.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("link"), "links", F.col("is_best").cast("long").alias("best"))
    shared = aligned.sparkSession.sparkContext.broadcast(known.toArrow())
    others = [f for f in aligned.schema.fields if f.name != "links"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch, pc.list_value_length(batch.column(len(others))), BATCH_LINKS):
                lists = rows.column(len(others))
                links = pa.table({"text": pc.list_parent_indices(lists), "link": pc.list_flatten(lists)})
                found = links.join(shared.value, "link", join_type="inner", use_threads=False).group_by("text", use_threads=False).aggregate(
                    [("best", "sum"), ("links", "sum")])
                sums = np.zeros((2, rows.num_rows), np.int64)
                sums[:, found["text"].to_numpy()] = found["best_sum"].to_numpy(), found["links_sum"].to_numpy()
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pc.cast(pc.list_value_length(lists), pa.int64()), *map(pa.array, sums)],
                                                 schema.names)

    schema = T.StructType([*others, *(T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum"))])
    return aligned.select(*[f.name for f in others], "links").mapInArrow(score, schema)


def summary(documents: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Both tokenizers' tokens, groups and links of each document, and how common its links are in the whole corpus."""
    aligned = written(align(documents, first_path, second_path), "aligned-tokens")
    return link_scores(aligned, pair_counts(aligned))
