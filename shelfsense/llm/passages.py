"""Removal of lines and longer passages that repeat across a corpus.

Every line (a paragraph, in texts that have one in each line) is compared by a hash
of its letters and digits in lower case.  All occurrences are ranked by document and place; the
first one stays and the others go, however short they are.

Passages that were copied into the middle of a line have no line of their own.  For them, lines are
cut further, at sentence ends and capitalised words, and each pair of neighbouring
pieces is hashed.  Later occurrences go where they form a run of enough words.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.storage import prepare_python, saved

#: Empty places between pieces: after a line or sentence, and before a capitalised word.
BORDER = r"(?<=\n)|(?<=\s)(?=\p{P}?\p{Lu})|(?<=[.!?…]\s)|(?<=[。！？])"
#: Kinds of units: a line, two neighbouring pieces, or a single piece that is long enough for a passage.
LINE, PAIR, SINGLE = 0, 1, 2


def pieces_of(text: Column) -> Column:
    """The pieces of ``text``; joined again they give the text."""
    return F.split(text, BORDER)


def letters(unit: Column) -> Column:
    """The unit's letters and digits in lower case."""
    return F.regexp_replace(F.lower(unit), r"[^\p{L}\p{M}\p{N}]+", "")


def hashed_units(docs: DataFrame, min_words: int) -> DataFrame:
    """Rows ``(doc_id, doc_key, kind, unit, digest)`` for the lines, pairs and long pieces of all texts.

    Lines without letters and digits have no row.
    """
    def words(piece: Column) -> Column:
        return F.length(piece) - F.length(F.translate(piece, " \n", "")) + 1

    lines = F.transform(F.split("text", "\n"), letters)
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc_key"), lines.alias("lines"),
                         F.transform(pieces_of(F.col("text")), lambda p: F.struct(
                             F.xxhash64(letters(p)).alias("hash"), (words(p) >= min_words).alias("long"))).alias("pieces"))
    following = F.slice("pieces", F.lit(2), F.greatest(F.size("pieces"), F.lit(1)))

    def unit(kind: int, number: Column, digest: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), number.alias("unit"), digest.alias("digest"))

    units = F.concat(
        F.transform("lines", lambda line, i: unit(LINE, i, F.when(line != "", F.xxhash64(line, F.lit(LINE))))),
        F.transform(F.arrays_zip("pieces", following.alias("following")), lambda p, i: unit(
            PAIR, i, F.when(p["following"].isNotNull(), F.xxhash64(p["pieces"]["hash"], p["following"]["hash"])))),
        F.transform("pieces", lambda p, i: unit(SINGLE, i, F.when(p["long"], p["hash"]))))
    return pieces.select("doc_id", "doc_key", F.inline(units)).where(F.col("digest").isNotNull())


def repeated_places(pieces: list[str], repeated: Iterable[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """Where the text of ``pieces`` has units that are ``repeated`` (kind and number), as merged spans of characters."""
    units: dict[int, set[int]] = {LINE: set(), PAIR: set(), SINGLE: set()}
    for kind, unit in repeated:
        units[kind].add(unit)
    found, place = [], 0
    for i, line in enumerate("".join(pieces).split("\n")):
        if i in units[LINE]:
            found.append((place, place + len(line) + 1))
        place += len(line) + 1
    length, start, end, words = place - 1, 0, 0, 0
    for i, piece in enumerate(pieces):
        end += len(piece)
        if i in units[PAIR] or i - 1 in units[PAIR] or i in units[SINGLE]:
            words += len(piece.split())
            if i in units[PAIR]:
                continue
            if words >= min_words:
                found.append((start, end))
        start, words = end, 0
    spans: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if spans and a <= spans[-1][1]:
            first, last = spans.pop()
            a, b = first, max(last, b)
        spans.append((a, min(b, length)))
    return spans


def remove_repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Replace ``text`` by the text without repeated lines and passages and add ``removed_spans``.

    Occurrences are ranked by ``doc_id`` (null first) and position, and the earliest one of
    each unit stays.  Later copies of a line go at any length, with their line end; lines without letters and
    digits stay.  Later copies of other passages go from ``min_words`` words on.
    ``removed_spans`` has their start and end in the original text, in characters.  All rows and
    other columns are kept: a text that consists of earlier passages becomes empty, null
    stays null, and rows that repeat both ``doc_id`` and ``text`` count as one document and get the same text.
    """
    prepare_python(docs.sparkSession)
    units = saved(hashed_units(docs, min_words), "units")
    place = F.struct("doc_id", "doc_key", "kind", "unit")
    # written, so that the join below can split the rows of a very frequent line over tasks
    firsts = saved(units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where(F.col("first") != F.col("last")).select("digest", "first"), "first_units")
    repeats = units.join(firsts, "digest").where(~place.eqNullSafe(F.col("first"))) \
        .groupBy("doc_key").agg(F.collect_list(F.struct("kind", "unit")).alias("repeated"))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def without(pieces: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for own, marks in zip(pieces, repeated, strict=True):
            if marks is None:
                out.append((None, []))
                continue
            text, kept, last = "".join(own), [], 0
            spans = repeated_places(list(own), [(m["kind"], m["unit"]) for m in marks], min_words)
            for start, end in spans:
                kept.append(text[last:start])
                last = end
            out.append(("".join(kept) + text[last:], [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["text", "removed"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("doc_key"))
    found = rows.join(repeats, "doc_key", "left")
    shown = F.when(F.col("repeated").isNotNull(), pieces_of(F.col("row.text")))
    changed = found.select("row", "repeated", without(shown, F.col("repeated")).alias("cut"))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(F.col("cut.text"))
    return changed.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_spans"],
                          F.col("cut.removed").alias("removed_spans"))
