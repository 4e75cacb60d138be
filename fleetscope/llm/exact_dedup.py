"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed length. Sorting the distinct blocks gives
each an integer name; adjacent names are paired, and the distinct pairs are
sorted and named in turn, until one name is left for each document. Names stand
for contents one to one, so two documents share the last name exactly if their
texts are equal: no hash takes part.

The first name is given to a document's opening, its length together with its
first block. A document whose opening no other has is thereby identified, and
only the rest go through the other blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import written

BLOCK_CHARS = 1024


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def named(rows: DataFrame, parts: list[str], name: str) -> DataFrame:
    """The distinct values of ``parts`` with their place in sort order as ``name``.

    Places have gaps between partitions; they are unique and keep the order.
    """
    return written(
        rows.select(*parts).distinct().orderBy(*parts).withColumn(name, F.monotonically_increasing_id()),
        "names")


def block_identities(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``_row, _text`` to ``_row, _identity``: equal identities mean equal texts."""
    positions = F.sequence(F.lit(0), F.greatest(F.length("_text") - 1, F.lit(0)), F.lit(block_chars))
    blocks = texts.select("_row", "_text", F.posexplode(positions).alias("_pos", "_at")).select(
        "_row", "_pos", F.expr(f"substring(_text, _at + 1, {block_chars})").alias("_block"))
    level = written(
        blocks.join(named(blocks, ["_block"], "_name"), "_block").select("_row", "_pos", "_name"), "level")
    last = level.agg(F.max("_pos")).first()[0] or 0
    while last > 0:
        even = F.col("_pos") % 2 == 0
        pairs = level.groupBy("_row", F.expr("_pos div 2").cast("int").alias("_pos")).agg(
            F.max(F.when(even, F.col("_name"))).alias("_left"),
            F.coalesce(F.max(F.when(~even, F.col("_name"))), F.lit(-1)).alias("_right"))
        names = named(pairs, ["_left", "_right"], "_name")
        level = written(pairs.join(names, ["_left", "_right"]).select("_row", "_pos", "_name"), "level")
        last //= 2
    return level.select("_row", F.col("_name").alias("_identity"))


def mark_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_chars: int = BLOCK_CHARS, with_columns: bool = True) -> DataFrame:
    """Find the groups of documents whose texts are equal up to white space.

    Returns a row for each row of ``documents``: its columns (only the id
    unless ``with_columns``) and ``keep_id`` (smallest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). Input
    columns with one of these names are replaced.

    A null text counts as empty, and empty texts are copies of each other. Null
    ids come after all others. Of rows that repeat both id and text one is kept.
    An empty table gives an empty result.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    columns = [c for c in documents.columns if c not in added] if with_columns else [id_col]
    carried = F.struct(*[F.col(f"`{c}`") for c in columns])
    return _marked(documents, carried, id_col, text_col, block_chars).select("_document.*", *added)


def _marked(documents: DataFrame, carried: Column, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """What :func:`mark_copies` adds, next to ``carried`` as ``_document``."""
    rows = documents.select(
        carried.alias("_document"), F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
    rows = rows.withColumns({"_length": F.length("_text"),
                             "_opening": F.expr(f"substring(_text, 1, {block_chars})")})
    # A table of its own, so that Spark can split the partition of an opening that very many share.
    shared = written(rows.groupBy("_length", "_opening").count().where("count > 1").select(
        "_length", "_opening", F.lit(True).alias("_shared")), "openings")
    opened = written(
        rows.withColumn("text_sha256", F.sha2(F.col("_text").cast("binary"), 256))
        .join(shared, ["_length", "_opening"], "left")
        .select("_document", "_id", "text_sha256", F.when(F.col("_shared"), F.col("_text")).alias("_text"),
                F.monotonically_increasing_id().alias("_row")), "opened")

    identities = block_identities(opened.where("_text is not null").select("_row", "_text"), block_chars)
    # The smallest id stays, nulls last; the row number settles repeated rows.
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"),
                           F.col("_row").alias("row")))
    members = written(opened.where("_text is not null").select("_row", "_id").join(identities, "_row"), "members")
    groups = members.groupBy("_identity").agg(first.alias("_first"), F.count("*").alias("_size"))
    found = members.join(groups.where("_size > 1"), "_identity").select("_row", "_first", "_size")
    return opened.join(found, "_row", "left").select(
        "_document",
        F.when(F.col("_first").isNull(), F.col("_id")).otherwise(F.col("_first.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_first.row") == F.col("_row"), F.lit(True)).alias("kept"),
        "text_sha256")


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with one row of each group of equal texts (see :func:`mark_copies`), all columns as they were."""
    return _marked(documents, F.struct("*"), id_col, text_col, block_chars).where("kept").select("_document.*")
