"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over character 4-grams.
The counts come from every training document; a task counts the grams of its
own documents with NumPy and Spark adds the partial counts up.  A document
gets the language whose model has the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.storage import prepare_python, saved, unused_name

ORDER = 4
UNDETERMINED = "und"
#: Characters scored at once, so that very long texts need no more memory than short ones.
CHUNK = 1 << 17

PREDICTION = "lang string, cross_entropy double, deviation double, chars long, confidence double"


def letters_only(text: Column) -> Column:
    """Lower-case letters with single spaces between words; empty without a letter.

    Three spaces in front and one behind give every letter a full context, so that
    texts of one letter can be scored too.
    """
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(has_letters(text), F.concat(F.lit(" " * (ORDER - 1)), words, F.lit(" "))).otherwise("")


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters as 16-bit codes with a zero after each text, and each text's length + 1."""
    wide = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return np.where(wide > 0xFFFF, wide % 0xFFFF + 1, wide).astype(np.uint64), sizes


def _grams(codes: np.ndarray) -> np.ndarray:
    """The 4-gram that starts at each position, 16 bits a character, the first one highest."""
    out = codes[: len(codes) - ORDER + 1].copy()
    for i in range(1, ORDER):
        out <<= np.uint64(16)
        out |= codes[i: len(codes) - ORDER + 1 + i]
    return out


def _whole(grams: np.ndarray) -> np.ndarray:
    """True where no character of the gram is the zero between two texts."""
    ok = np.ones(len(grams), dtype=bool)
    for i in range(ORDER):
        ok &= (grams >> np.uint64(16 * i)) & np.uint64(0xFFFF) != 0
    return ok


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gram counts of one partition, per language."""
    parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*parts[lang], strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.add.reduceat(counts, first)

    for pdf in batches:
        for lang, text in pdf.groupby("lang")["text"]:
            codes, _ = _codes(text.tolist())
            for at in range(0, max(0, len(codes) - ORDER + 1), CHUNK):
                grams = _grams(codes[at: at + CHUNK + ORDER - 1])
                parts.setdefault(lang, []).append(np.unique(grams[_whole(grams)], return_counts=True))
            if len(parts.get(lang, ())) > 16:
                parts[lang] = [merged(lang)]
    for lang in parts:
        keys, counts = merged(lang)
        if len(keys):
            yield pd.DataFrame({"lang": lang, "gram": keys.view(np.int64), "n": counts})


@dataclass
class Level:
    """Grams of one length and their contexts as sorted arrays, with a score for each."""
    grams: np.ndarray
    probability: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _last(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each gram."""
    return grams & np.uint64((1 << 16 * order) - 1)


class CharacterModel:
    """An interpolated Kneser-Ney model of one language, from the counts of its 4-grams (sorted)."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, alphabet: int) -> None:
        self.alphabet = alphabet
        self.levels: list[Level] = []
        tables = [(grams, counts)]
        for order in range(ORDER - 1, 0, -1):
            # shorter grams count the different characters seen before them
            tables.insert(0, np.unique(_last(tables[0][0], order), return_counts=True))
        for order, (keys, seen) in enumerate(tables, 1):
            once, twice = np.count_nonzero(seen == 1), np.count_nonzero(seen == 2)
            discount = float(np.clip(once / (once + 2 * twice), 0.1, 0.9)) if once else 0.5
            contexts, place, kinds = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(place, seen)
            backoff = discount * kinds / total
            lower = self.probability(_last(keys, order - 1), order - 1)
            own = (seen - discount) / total[place] + backoff[place] * lower
            self.levels.append(Level(keys, own.astype(np.float32), contexts, backoff.astype(np.float32)))

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """P(last character | the ones before it) for each gram of ``order`` characters."""
        if order == 0:
            return np.full(len(grams), 1 / self.alphabet, dtype=np.float32)
        level = self.levels[order - 1]
        at, found = _find(level.grams, grams)
        out = level.probability[at]
        rest = grams[~found]
        if len(rest):
            at, known = _find(level.contexts, rest >> np.uint64(16))
            out[~found] = self.probability(_last(rest, order - 1), order - 1) * np.where(known, level.backoff[at], 1)
        return out


@dataclass
class LanguageModels:
    """The fitted models.  ``typical``: by language the mean cross-entropy of its own texts,
    its spread between texts and its spread between characters."""
    models: dict[str, CharacterModel]
    typical: dict[str, tuple[float, float, float]]

    def score(self, texts: list[str]) -> pd.DataFrame:
        """Best language, its cross-entropy, the deviation of its characters, length, confidence."""
        n, langs = len(texts), len(self.models)
        total, square, chars = np.zeros((langs, n)), np.zeros((langs, n)), np.zeros(n)
        codes, sizes = _codes(texts)
        owner = np.repeat(np.arange(n), sizes)
        for at in range(0, max(0, len(codes) - ORDER + 1), CHUNK):
            grams = _grams(codes[at: at + CHUNK + ORDER - 1])
            keep = _whole(grams)
            whose = owner[at: at + len(grams)][keep]
            chars += np.bincount(whose, minlength=n)
            distinct, place = np.unique(grams[keep], return_inverse=True)
            for i, model in enumerate(self.models.values()):
                surprise = -np.log(model.probability(distinct).astype(np.float64))
                total[i] += np.bincount(whose, surprise[place], n)
                square[i] += np.bincount(whose, (surprise ** 2)[place], n)
        size = np.maximum(chars, 1)
        entropy = total / size
        best = entropy.argmin(axis=0)
        row = np.arange(n)
        odds = np.exp(np.minimum(size, 40) * (entropy[best, row] - entropy))
        seen = np.array([t != "" for t in texts], dtype=bool)
        low = entropy[best, row]
        return pd.DataFrame({
            "lang": np.where(seen, np.array(list(self.models), dtype=object)[best], UNDETERMINED),
            "cross_entropy": np.where(seen, low, np.nan),
            "deviation": np.sqrt(np.maximum(square[best, row] / size - low ** 2, 0)),
            "chars": chars.astype(np.int64),
            "confidence": np.where(seen, 1 / odds.sum(axis=0), 0.0)})


def fit(labelled: DataFrame) -> LanguageModels | None:
    """Learn one model for each ``lang`` of ``labelled`` (columns ``lang``, ``text``).

    All rows with a language and a letter are counted, and every gram is kept.
    The models reach the driver and every task; they take about 12 bytes for each
    different 4-gram of a language, whose number levels off as the corpus grows.
    The typical cross-entropies come from all different texts of each language.
    None if there is no row to learn from.
    """
    spark = labelled.sparkSession
    prepare_python(spark)
    usable = labelled.select("lang", "text").where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    counts = saved(usable.select("lang", letters_only(F.col("text")).alias("text"))
                   .mapInPandas(_count, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    tables = {}
    for lang in sorted(r["lang"] for r in counts.select("lang").distinct().collect()):
        own = counts.where(F.col("lang") == lang).select("gram", "n").toPandas()
        grams = own["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(grams)
        tables[lang] = grams[order], own["n"].to_numpy(np.int64)[order]
    if not tables:
        return None
    alphabet = len(np.unique(np.concatenate([np.unique(_last(grams, 1)) for grams, _ in tables.values()]))) + 1
    models = LanguageModels({lang: CharacterModel(*own, alphabet) for lang, own in tables.items()}, {})
    _calibrate(models, usable)
    return models


def _calibrate(model: LanguageModels, usable: DataFrame) -> None:
    """Set ``typical`` from every text whose own language is found; copies of a text count once."""
    scored = usable.select("lang", F.xxhash64("text").alias("digest"), predict(F.col("text"), model, usable).alias("p"))
    found = scored.where(F.col("p.lang") == F.col("lang")).dropDuplicates(["lang", "digest"]).groupBy("lang").agg(
        F.avg("p.cross_entropy").alias("mean"), F.stddev_pop("p.cross_entropy").alias("texts"),
        F.avg("p.deviation").alias("chars")).collect()
    model.typical.update({r["lang"]: (r["mean"], r["texts"], r["chars"]) for r in found})


def predict(text: Column, model: LanguageModels, frame: DataFrame) -> Column:
    """A struct column ``PREDICTION`` for each whole text of ``frame``."""
    shared = frame.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def best(values: pd.Series) -> pd.DataFrame:
        return shared.value.score(values.tolist())

    return best(letters_only(text))


def identify(docs: DataFrame, model: LanguageModels | None, tolerance: float = 8.0) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to ``docs`` (column ``text``).

    ``lang_pred`` is ``und`` for null texts and texts without a letter, and for
    every text if there is no model.  ``lang_rejected`` is true for these and for texts that are no
    language: their cross-entropy lies over ``tolerance`` usual deviations above
    that of the language's own texts; short texts deviate more.  Columns of these
    names that ``docs`` already has are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0),
                                 "lang_rejected": F.lit(True)})
    prepare_python(docs.sparkSession)
    name = unused_name(docs, "prediction")
    found = F.col(name)
    limit = F.lit(None).cast("double")
    for lang, (mean, between, within) in model.typical.items():
        spread = F.lit(between + 0.02) + F.lit(within) / F.sqrt(F.greatest(found["chars"], F.lit(1)))
        limit = F.when(found["lang"] == lang, F.lit(mean) + tolerance * spread).otherwise(limit)
    return (docs.withColumn(name, predict(F.col("text"), model, docs))
            .withColumns({"lang_pred": found["lang"], "lang_score": found["confidence"],
                          "lang_rejected": (found["lang"] == UNDETERMINED)
                          | F.coalesce(found["cross_entropy"] > limit, F.lit(False))})
            .drop(name))
