"""Number of tokens of each document, without the token ids.

A document is a table of pre-tokens and their frequencies. Each distinct
pre-token's pieces are counted once, joined to the frequencies, and summed. The
join happens where the document is: a task keeps the counts of the pre-tokens
it has met, so no text and no (document, pre-token) pair is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.pretokens import SpacedPieceCounts, remembered, spaced_pieces
from fleetscope.session import ship_package


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library, at
    the same place on every executor. Counts are those of the library without
    added begin or end tokens; a special token's string in a text counts as it
    does there. A null text is empty and has no tokens. Ids are passed on as
    they are, null and repeated ones too.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = remembered(SpacedPieceCounts, tokenizer_path)
        for batch in batches:
            tokens = []
            for text in batch.column(1):
                start, rest = spaced_pieces(text.as_py())
                frequencies = Counter(rest)
                tokens.append(pieces.of_text(start)
                              + sum(n * pieces[piece] for piece, n in frequencies.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
