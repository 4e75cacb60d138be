"""Mixing of documents to target weights by entropy balancing.

Of all ways to repeat or thin out documents so that each source supplies its
target number of words, entropy balancing takes the one that changes the share
of each word least. Other columns, such as the language, can have targets of their
own at the same time. The convex dual has one unknown for each target, and the rate
of a document is exponential in the sum of its own unknowns. Newton steps find them,
for all targets of a column at once: gradient and curvature are sums over the
documents, which one pass has added up for each combination of source, language
and so on, as its documents share a rate.

Rates are then rounded to whole copies: each document gets the whole part, and
one more if a hash of it is under its combination's threshold, which is placed where
the words taken just stay within what the rates give. A few single documents that
change sides close the gap that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetscope.session import written

#: No document is taken more often, and no source supplies more than so many times its words.
MAX_COPIES = 3
#: Steps end when the words off their targets are this share of all, or, as with targets that contradict each other, stop falling.
PRECISION, NEWTON_STEPS = 1e-9, 100
#: Documents per combination that are then taken once more or less, to come closest to the target.
CHANGES = 4
_HASH_BITS, _STEP_BITS = 52, 13


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _key(value: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _draw(document_id: Column, text: Column) -> Column:
    """A number of 52 bits for each document, the same in each run."""
    return F.shiftrightunsigned(F.xxhash64(document_id, text), 64 - _HASH_BITS)


def capped_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the sum of ``source_size`` out by ``weight`` as ``target``.

    A target stops at ``max_copies`` times its source's size; the excess goes to
    the others by weight, again and again until none is above.
    """
    cap, share = F.col("source_size") * max_copies, None
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        capped = F.lit(False) if share is None else cap <= F.col("weight") * share
        taken, open_weight = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        new_share = (total - (taken or 0)) / open_weight if open_weight else share or 0.0
        if share is not None and new_share <= share:
            break
        share = new_share
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(share))))


def balanced_rates(cells: DataFrame, targets: list[DataFrame], max_copies: int = MAX_COPIES) -> DataFrame:
    """``cells`` with ``rate``, by Newton steps on the dual.

    A cell has ``_size`` words and ``_key``, an array with its group in each of
    ``targets``, tables of ``_group`` and ``target``. For the unknown of a group the
    gradient is its target less the words that its cells give at their present
    rates, and the curvature is those words.
    """
    duals = [t.select("_group", "target", F.lit(0.0).alias("_x")) for t in targets]

    def tilted() -> DataFrame:
        rows = cells.withColumn("_sum", F.lit(0.0))
        for at, dual in enumerate(duals):
            rows = rows.withColumn("_group", F.col("_key")[at]).join(dual.select("_group", "_x"), "_group").withColumn(
                "_sum", F.col("_sum") + F.col("_x")).drop("_group", "_x")
        return rows.withColumn("rate", F.least(F.exp("_sum"), F.lit(float(max_copies)))).drop("_sum")

    total, before = cells.agg(F.sum("_size")).first()[0] or 0, None
    for step in range(NEWTON_STEPS):
        off = 0.0
        for at, dual in enumerate(duals):
            words = tilted().groupBy(F.col("_key")[at].alias("_group")).agg(F.sum(F.col("_size") * F.col("rate")).alias("_words"))
            change = F.least(F.try_divide("target", "_words") - 1, F.lit(2.0))  # null for a group without words
            duals[at] = written(dual.join(words, "_group").select(
                "_group", "target", F.when(F.col("target") > 0, F.col("_x") + F.coalesce(change, F.lit(0.0))).otherwise(-1e3).alias("_x"),
                F.abs(F.col("target") - F.col("_words")).alias("_off")), "duals")
            off += duals[at].agg(F.sum("_off")).first()[0] or 0.0
        if off <= PRECISION * total or step > 5 and off > 0.99 * before:
            break
        before = off
    return tilted()


def _thresholds(sized: DataFrame, cells: DataFrame) -> DataFrame:
    """``cells`` with what rounds their documents' rates: ``_whole``, ``_below`` and ``_changed``.

    The threshold is found digit by digit: sum the words by the next digit of the
    documents' draws, and go on inside the one in which the target is reached.
    """
    now = cells.withColumns({
        "_whole": F.floor("rate"), "_below": F.lit(0).cast("long"),
        "_left": (F.col("rate") - F.floor("rate")) * F.col("_size")})
    for shift in range(_HASH_BITS - _STEP_BITS, -1, -_STEP_BITS):
        digit = F.shiftright("_draw", shift)
        inside = sized.join(now.select("_key", "_below"), "_key").where(
            F.shiftright("_draw", shift + _STEP_BITS) == F.col("_below"))
        sums = inside.groupBy("_key", digit.alias("_digit")).agg(F.sum("size").alias("_words"))
        before = F.sum("_words").over(Window.partitionBy("_key").orderBy("_digit")) - F.col("_words")
        reached = sums.withColumn("_before", before).join(now.select("_key", "_left"), "_key").where(
            F.col("_before") <= F.col("_left")).groupBy("_key").agg(
            F.max(F.struct("_digit", "_before", "_words")).alias("_at"))
        # Past the last document's digit if even that one fits in.
        fits = F.coalesce(F.col("_at._before") + F.col("_at._words") <= F.col("_left"), F.lit(False))
        now = written(now.join(reached, "_key", "left").select(
            *cells.columns, "_whole",
            F.when(F.col("_at").isNull(), F.shiftleft("_below", _STEP_BITS))
            .otherwise(F.col("_at._digit") + fits.cast("int")).alias("_below"),
            (F.col("_left") - F.when(F.col("_at").isNull(), 0).when(fits, F.col("_at._before") + F.col("_at._words"))
             .otherwise(F.col("_at._before"))).alias("_left")), "thresholds")
    now = now.withColumn("_changed", F.array().cast("array<bigint>"))
    for _ in range(CHANGES):
        change = F.when(F.col("_draw") < F.col("_below"), -F.col("size")).otherwise(F.col("size"))
        closer = sized.join(now.select("_key", "_below", "_left", "_changed"), "_key").withColumn("_change", change).where(
            (F.abs(F.col("_left") - F.col("_change")) < F.abs("_left")) & ~F.array_contains("_changed", F.col("_draw")))
        best = closer.groupBy("_key").agg(F.min(F.struct(
            F.abs(F.col("_left") - F.col("_change")).alias("gap"), "_draw", "_change")).alias("_best"))
        now = written(now.join(best, "_key", "left").select(
            *cells.columns, "_whole", "_below",
            (F.col("_left") - F.coalesce("_best._change", F.lit(0))).alias("_left"),
            F.when(F.col("_best").isNull(), F.col("_changed"))
            .otherwise(F.array_append("_changed", F.col("_best._draw"))).alias("_changed")), "thresholds")
    return now


def _copies(max_copies: int) -> Column:
    more = (F.col("_draw") < F.col("_below")) != F.array_contains("_changed", F.col("_draw"))
    return F.least(F.col("_whole") + more.cast("int"), F.lit(max_copies)).cast("int")


def _cell(columns: list[str]) -> Column:
    return F.array(*[_key(F.col(c)) for c in columns])


def _plan(documents: DataFrame, weights: dict[str, DataFrame], max_copies: int, id_col: str,
          text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sizes, how to round each cell's rate, and the targets of the first column's values."""
    sized = written(documents.select(
        F.col(id_col).alias("_id"), _cell(list(weights)).alias("_key"), word_count(F.col(text_col)).alias("size"),
        _draw(F.col(id_col), F.col(text_col)).alias("_draw")), "sizes")
    cells = written(sized.groupBy("_key").agg(F.sum("size").alias("_size")), "cells")
    targets = []
    for at, (column, own) in enumerate(weights.items()):
        totals = cells.groupBy(F.col("_key")[at].alias("_group")).agg(F.sum("_size").alias("source_size"))
        weighted = own.select(_key(F.col(column)).alias("_group"), F.col("weight").cast("double"))
        sources = written(totals.join(weighted, "_group", "left").fillna(0.0, ["weight"]), "sources")
        targets.append(written(capped_targets(sources, max_copies), "targets"))
    return sized, _thresholds(sized, written(balanced_rates(cells, targets, max_copies), "rates")), targets[0]


def mix_report(documents: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, id_col: str = "doc_id",
               text_col: str = "text", source_col: str = "source", others: dict[str, DataFrame] | None = None) -> DataFrame:
    """What a mix takes of each document: id, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    ``weights`` has a row for each source (null is one) and its ``weight``; a
    source without one is not taken. ``others`` has such a table for each other
    column whose values are to have their shares too. Targets that can't all be met
    are met as far as the steps come. Sizes are in words, and ``taken`` counts
    repeats. Rows that repeat id and text are rounded alike.
    """
    sized, plan, targets = _plan(documents, {source_col: weights, **(others or {})}, max_copies, id_col, text_col)
    own = plan.join(targets.select("_group", "source_size", "target"), F.col("_key")[0] == F.col("_group"))
    return sized.join(own, "_key").withColumn("copies", _copies(max_copies)).select(
        F.col("_id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix(documents: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", others: dict[str, DataFrame] | None = None) -> DataFrame:
    """``documents`` as the mix takes them: each as often as :func:`mix_report` says, all columns as they were."""
    weights = {source_col: weights, **(others or {})}
    _, plan, _ = _plan(documents, weights, max_copies, id_col, text_col)
    rows = documents.select(F.struct("*").alias("_document"), _cell(list(weights)).alias("_key"),
                            _draw(F.col(id_col), F.col(text_col)).alias("_draw"))
    return rows.join(plan.select("_key", "_whole", "_below", "_changed"), "_key").withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), _copies(max_copies)))).select("_document.*")


def repeating_weights(documents: DataFrame, cycle: int = 3, source_col: str = "source") -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code-point order, null last."""
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    return documents.select(source_col).distinct().withColumn(
        "weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))
