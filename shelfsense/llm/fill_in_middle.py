"""Fill-in-the-middle form of training texts.

A text is cut at two unit borders into prefix, middle and suffix, and the middle moves
to the end, so that a model learns to fill gaps.  Borders are found on whole
machine words: the UTF-8 bytes of a batch are viewed as 64-bit integers, arithmetic
marks the bytes that end a unit, set bits are counted for each word, a search in the
running count gives the word of the n-th border, and the last step finds the border
within that word.  Python returns only the places of the cuts; Spark cuts and joins the texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.storage import prepare_python

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Fills texts up to whole words.  As a continuation byte it is neither a line end nor the start of a character.
PADDING = b"\x80"
_ONE = np.uint64(1)
_HIGH = np.uint64(0x8080808080808080)
_REST = np.uint64(0x7F7F7F7F7F7F7F7F)
_LINE_ENDS = np.uint64(0x0A0A0A0A0A0A0A0A)


def line_ends(words: np.ndarray) -> np.ndarray:
    """``words`` with only the high bit of every line-feed byte set."""
    other = words ^ _LINE_ENDS
    return ~(((other & _REST) + _REST) | other | _REST)


def character_ends(words: np.ndarray) -> np.ndarray:
    """``words`` with only the high bit of every byte set that comes before the start of a character."""
    starts = ~(words & ~(words << _ONE)) & _HIGH
    following = np.append(starts[1:], _HIGH)
    return (starts >> np.uint64(8)) | (following << np.uint64(56))


UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"line": line_ends, "character": character_ends}


class Borders:
    """The unit borders of a batch of UTF-8 texts."""

    def __init__(self, texts: list[bytes], unit: str) -> None:
        self.bytes = np.array([len(t) for t in texts], dtype=np.int64)
        width = -(-self.bytes // 8)
        self.first = np.cumsum(width) - width
        joined = b"".join(t + PADDING * (-len(t) % 8) for t in texts)
        self.marks = UNITS[unit](np.frombuffer(joined, dtype="<u8"))
        self.counts = np.append(0, np.cumsum(np.bitwise_count(self.marks), dtype=np.int64))
        self.before = self.counts[self.first]
        self.inner = self.counts[self.first + width] - self.before
        unfinished = [bool(t) and not t.endswith(b"\n") for t in texts] if unit == "line" else 0
        self.units = self.inner + unfinished

    def end_of(self, unit: np.ndarray) -> np.ndarray:
        """The byte at which unit number ``unit`` of each text ends (0: the text's start)."""
        marked = (unit > 0) & (unit <= self.inner)
        nth = (self.before + unit)[marked]
        word = np.searchsorted(self.counts, nth) - 1
        marks, skip = self.marks[word], nth - self.counts[word] - 1
        for done in range(7):
            marks = np.where(skip > done, marks & (marks - _ONE), marks)
        byte = np.bitwise_count((marks & (~marks + _ONE)) - _ONE) >> 3
        out = np.where(unit > 0, self.bytes, 0)
        out[marked] = (word - self.first[marked]) * 8 + byte + 1
        return np.minimum(out, self.bytes)


def cut_places(text: Column, first: Column, second: Column, unit: str) -> Column:
    """A struct of the text's number of ``units`` and the two bytes at which its middle starts and ends.

    The cuts stand after the smaller and the larger of ``first`` and ``second``, modulo the units plus one.
    """
    @F.pandas_udf("units long, start long, end long")
    def places(texts: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
        borders = Borders(list(texts), unit)
        cuts = np.stack([a.to_numpy(), b.to_numpy()]) % (borders.units + 1)
        return pd.DataFrame({"units": borders.units, "start": borders.end_of(cuts.min(axis=0)),
                             "end": borders.end_of(cuts.max(axis=0))})

    return places(text.cast("binary"), first, second)


def fill_in_middle(docs: DataFrame, unit: str = "line", share: int = 100, suffix_first: int = 50,
                   seed: int = 7) -> DataFrame:
    """Add ``units``, ``fim_form``, ``fim_text``, ``prefix_chars`` and ``middle_chars`` to documents.

    ``unit`` is ``line`` or ``character``.  Of 100 documents about ``share`` are rearranged, and
    of these ``suffix_first`` start with the suffix (form ``spm``), the others with the prefix
    (``psm``).  The draws depend on ``seed`` and ``doc_id`` alone, so repeated rows get equal
    results; rows without id share one draw.  Texts that are empty or contain one of the marks
    stay as they are (``plain``, without character counts).  A null text counts as empty.
    Input columns with the names of added ones are replaced.
    """
    prepare_python(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (third % 100 >= share)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    cut = F.struct(cut_places(text, first, second, unit).alias("at"), form.alias("form"))
    added = ["units", "fim_form", "fim_text", "prefix_chars", "middle_chars"]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("row"), text.alias("text"), cut.alias("cut"))

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), start + 1, end - start).cast("string")

    start, end = F.col("cut.at.start").cast("int"), F.col("cut.at.end").cast("int")
    prefix, middle = part(F.lit(0), start), part(start, end)
    suffix = part(end, F.octet_length("text"))
    by_form = F.when(F.col("cut.form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)) \
        .when(F.col("cut.form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)) \
        .otherwise(F.col("text"))
    moved = F.col("cut.form") != "plain"
    return rows.select("row.*", F.col("cut.at.units").alias("units"), F.col("cut.form").alias("fim_form"),
                       by_form.alias("fim_text"), F.when(moved, F.length(prefix).cast("long")).alias("prefix_chars"),
                       F.when(moved, F.length(middle).cast("long")).alias("middle_chars"))


def restored(fim_text: Column, fim_form: Column) -> Column:
    """The original text, rebuilt from the rearranged one and its form."""
    part = F.split(fim_text, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    return F.when(fim_form == "psm", F.concat(part[1], part[3], part[2])) \
        .when(fim_form == "spm", F.concat(part[2], part[3], part[1])).otherwise(fim_text)
