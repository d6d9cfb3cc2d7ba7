"""Conversations as single training strings, and back.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each block.  Turns of one
role that follow each other share a block, with ``<|im_next|>`` between their
texts.  Control strings inside roles and texts, also those of other common
templates, are broken up by a backslash, and backslashes are doubled, so that
every text can be restored.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: Control strings of common chat templates start like this.
_CONTROL = r"<(?=[|<\\]|/?s>|/?SYS)|\[(?=/?INST|\\)"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Rows ``(conv_id, formatted, segments)`` from rows ``(conv_id, turn, role, text)``.

    ``segments`` cuts ``formatted`` into parts ``(text, loss)``; loss is true for the texts of
    ``trained_role``.  Turns are sorted by ``turn`` (null first), then role and text; null roles and
    texts are empty, and repeated rows are turns of their own.  Rows with a null
    ``conv_id`` form one conversation.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # each turn beside the roles before and after it
    none = F.array(F.lit(None).cast("string"))
    roles = F.col("turns.role")
    around = sorted_turns.select("conv_id", F.arrays_zip(
        F.col("turns"), F.concat(none, F.slice(roles, 1, F.size("turns") - 1)).alias("before"),
        F.concat(F.slice(roles, 2, F.size("turns")), none).alias("after")).alias("turns"))

    def parts(t: Column) -> Column:
        role = t["turns"]["role"]
        opening = F.when(role.eqNullSafe(t["before"]), NEXT).otherwise(F.concat(F.lit(START), escape(role), F.lit(SEPARATOR)))
        closing = F.when(role.eqNullSafe(t["after"]), "").otherwise(END)
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(opening, F.lit(False)), part(escape(t["turns"]["text"]), role == trained_role),
                       part(closing, F.lit(False)))

    return around.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments")) \
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.regexp_replace(block, r"<\|im_end\|>$", ""), r"<\|im_sep\|>")
        return F.transform(F.split(halves[1], r"<\|im_next\|>"), lambda text: F.struct(
            unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss(segments: Column) -> Column:
    """All text that the model is trained on, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
