"""Chat conversations as training examples, one for each assistant turn.

A turn is written as ``<|im_start|>role``, a line feed, its text and
``<|im_end|>`` with a line feed. Each assistant turn becomes an example of its
own (prefix-target expansion): all turns before it are context, and only its
text is trained on. Control strings inside roles and texts are escaped, so the
turns can be read back as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """Text in which ``<|`` is always followed by a further ``|``, as in no control string."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("<|nl|>"))


def examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` to one example for each assistant turn.

    Returns ``conv_id``, ``example`` (from 0), ``text`` and ``loss_start``,
    ``loss_end``: the characters to train on. Turns after the last assistant
    turn, or all if there is none, come in a last example with nothing to train
    on. Turns go by number; of equal numbers, by role and text, and null numbers
    come first. Null roles and texts are empty; a null ``conv_id`` is a conversation.

    The last example of a conversation holds it whole in one row, and so does the
    task that builds its examples.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    whole = conversations.groupBy("conv_id").agg(turns.alias("_turns")).select(
        "conv_id", F.transform("_turns", lambda t: F.concat(
            F.lit(START), _role(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(END))).alias("_written"),
        F.transform("_turns", lambda t: F.coalesce(t["role"] == "assistant", F.lit(False))).alias("_trained"),
        F.transform("_turns", lambda t: F.length(escaped(t["text"]))).alias("_chars"))
    last = F.size("_written")
    ends = F.filter(F.sequence(F.lit(1), last), lambda k: F.element_at("_trained", k) | (k == last))
    ends = whole.select("*", F.posexplode(ends).alias("example", "_end"))
    end = F.length("text") - len(END)
    return ends.select(
        "conv_id", "example", F.array_join(F.slice("_written", 1, F.col("_end")), "").alias("text"),
        F.element_at("_trained", F.col("_end")).alias("_loss"), F.element_at("_chars", F.col("_end")).alias("_n")).select(
        "conv_id", "example", "text", F.when(F.col("_loss"), end - F.col("_n")).otherwise(F.length("text")).alias("loss_start"),
        F.when(F.col("_loss"), end).otherwise(F.length("text")).alias("loss_end"))


def turns_of(text: Column) -> Column:
    """The turns of an example, as an array of ``role, text``."""
    written = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(written, lambda t: F.struct(
        unescaped(F.replace(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), "\n", 1),
                            F.lit("<|nl|>"), F.lit("\n"))).alias("role"),
        unescaped(F.substring(t, F.locate("\n", t) + 1, F.lit(2**31 - 1))).alias("text")))


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from :func:`examples`, per conversation.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed for each
    turn) come from the last example; ``loss_chars`` and ``loss_sha256`` from the
    text to train on in all of them; ``formatted_chars`` is their length.
    """
    loss = unescaped(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    read = formatted.groupBy("conv_id").agg(
        turns_of(F.max_by("text", "example")).alias("_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))),
                                 lambda x: x["loss"]), "").alias("_loss"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
