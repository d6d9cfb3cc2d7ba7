"""Documents that contain benchmark items, also with other numbers, names or units.

Both sides are turned into templates: numbers, capitalised words and units of
measurement become typed placeholders.  Windows of template words, and of plain
lower-case words, are joined by hash, and matches on one diagonal form an
alignment.  Its literal windows always count, the others if the slots in matched windows are filled
consistently: the same value in the benchmark always stands for the same value in
the document.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.storage import saved

WINDOW = 8
#: Benchmarks of up to this many windows (about 32 MB) are sent to all tasks; larger ones are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Units of measurement, after lower-casing.
UNITS = ["mm", "cm", "m", "km", "in", "inch", "inches", "ft", "foot", "feet", "yard", "yards", "mile", "miles",
         "mg", "g", "kg", "gram", "grams", "kilogram", "kilograms", "oz", "ounce", "ounces", "lb", "lbs",
         "pound", "pounds", "ton", "tons", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
         "meter", "meters", "metre", "metres", "kilometer", "kilometers", "kilometre", "kilometres",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros",
         "percent", "degree", "degrees", "mph", "kmh", "watt", "watts", "volt", "volts"]


def words(text: Column) -> Column:
    """Runs of letters and runs of digits, in order."""
    apart = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\p{N})(?=\p{L})|(?<=\p{L})(?=\p{N})", " ")
    return F.filter(F.split(apart, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def template(word: Column) -> Column:
    """A placeholder for numbers, capitalised words and units; other words in lower case."""
    return (F.when(word.rlike(r"^\p{N}"), "<number>")
            .when(word.rlike(r"^\p{Lu}\p{Ll}"), "<name>")
            .when(F.lower(word).isin(UNITS), "<unit>")
            .otherwise(F.lower(word)))


def is_slot(word: Column) -> Column:
    return template(word).startswith("<")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hashes(coded: Column) -> Column:
    return _let(coded, lambda c: F.transform(
        F.sequence(F.lit(1), F.size(c) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(c, i, WINDOW))))


def _windows(text: Column) -> Column:
    """Place and hash of each window of template words, and of each window of lower-case words that differs from it."""
    def both(own: Column) -> Column:
        typed = _hashes(F.transform(own, lambda w: F.xxhash64(template(w))))
        plain = _hashes(F.transform(own, lambda w: F.xxhash64(F.lower(w))))
        pairs = F.arrays_zip(typed.alias("typed"), plain.alias("plain"))
        return F.flatten(F.transform(pairs, lambda p, i: F.transform(
            F.array_distinct(F.array(p["typed"], p["plain"])), lambda h: F.struct(i.alias("at"), h.alias("window")))))

    return _let(words(text), lambda own: F.when(F.size(own) >= WINDOW, both(own)))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Columns: ``doc_id``, ``doc_key`` (a hash of ``doc_id`` and ``text``), ``item_id``, ``coverage`` (share of the
    item's windows found), ``verbatim`` (false if slots were filled anew; case does not matter).  An item
    is contained from ``min_coverage`` on.  Null texts and texts of fewer than
    eight words match nothing, and repeated rows give one result.
    """
    items = benchmark.select("item_id", "text", words(F.col("text")).alias("item_words")).where(F.size("item_words") >= WINDOW) \
        .dropDuplicates()
    items = saved(items.withColumn("item_key", F.xxhash64("item_id", "item_words")), "benchmark-items")
    wanted = saved(items.select("item_key", F.explode(_windows(F.col("text"))).alias("w"))
                   .select("item_key", F.col("w.at").alias("item_at"), "w.window"), "benchmark-windows")
    small = wanted.count() <= BROADCAST_WINDOWS
    key = F.xxhash64("doc_id", "text")
    seen = docs.select(key.alias("doc_key"), F.explode(_windows(F.col("text"))).alias("w")) \
        .select("doc_key", F.col("w.at").alias("doc_at"), "w.window")
    # one row for each item, document and diagonal
    lines = saved(seen.join(F.broadcast(wanted) if small else wanted, "window")
                  .groupBy("doc_key", "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift"))
                  .agg(F.collect_set("item_at").alias("found")), "alignments")
    enough = lines.join(items.select("item_key", (F.size("item_words") - (WINDOW - 1)).alias("windows")), "item_key") \
        .groupBy("doc_key", "item_key").agg((F.sum(F.size("found")) / F.first("windows")).alias("share")) \
        .where(F.col("share") >= min_coverage)
    lines = lines.join(enough.select("doc_key", "item_key"), ["doc_key", "item_key"], "left_semi")
    held = docs.select("doc_id", key.alias("doc_key"), "text").join(lines.select("doc_key").distinct(), "doc_key", "left_semi") \
        .dropDuplicates(["doc_key"]).select("doc_id", "doc_key", words(F.col("text")).alias("doc_words"))
    both = lines.join(items, "item_key").join(held, "doc_key")

    def ours(at: Column) -> Column:
        return F.slice("item_words", at + 1, WINDOW)

    def theirs(at: Column) -> Column:
        return F.slice("doc_words", at + F.col("shift") + 1, WINDOW)

    def lower(own: Column) -> Column:
        return F.transform(own, F.lower)

    filled = F.transform("found", lambda at: F.filter(
        F.zip_with(ours(at), theirs(at), lambda a, b: F.struct(
            F.lower(a).alias("ours"), F.lower(b).alias("theirs"), is_slot(a).alias("slot"))), lambda p: p["slot"]))
    judged = both.select("doc_id", "doc_key", "item_id", "item_words", "found",
                         F.filter("found", lambda at: lower(ours(at)) == lower(theirs(at))).alias("literal"),
                         F.array_distinct(F.flatten(filled)).alias("slots"))
    # "slots" holds distinct pairs: no benchmark value may stand in two of them
    consistent = F.size(F.array_distinct("slots.ours")) == F.size("slots")
    counted = judged.withColumn("counted", F.when(consistent, F.col("found")).otherwise(F.col("literal")))
    return (counted.where(F.size("counted") > 0)
            .groupBy("doc_id", "doc_key", "item_id", "item_words").agg(
                (F.size(F.array_distinct(F.flatten(F.collect_list("counted"))))
                 / (F.size("item_words") - (WINDOW - 1))).alias("coverage"),
                F.min(F.size("counted") == F.size("literal")).alias("verbatim"))
            .where(F.col("coverage") >= min_coverage)
            .groupBy("doc_id", "doc_key", "item_id").agg(F.max("coverage").alias("coverage"), F.max("verbatim").alias("verbatim")))
