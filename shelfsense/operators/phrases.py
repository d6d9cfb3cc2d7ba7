"""Phrase tables: n-grams, skip-grams and term combinations with counts.

Each job turns a text column into ``(key..., gram, n)`` rows.  Grams are
generated inside the JVM with ``sequence``/``transform`` over the token
array and counted within it, so a text's grams never leave its task.

Back-off: a text with fewer tokens than the gram order gives one gram of
all its tokens (where the job backs off); a text without tokens gives none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.text import col_


def _seq(lo: Column, hi: Column) -> Column:
    """lo..hi ascending, empty when hi < lo (``sequence`` would count down)."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def contiguous_grams(tokens: Column, n: int, sep: str = " ", backoff: bool = True) -> Column:
    """Runs of ``n`` consecutive tokens joined by ``sep``."""
    if n < 1:
        raise ValueError("gram order must be at least 1")
    size = F.size(tokens)
    grams = F.transform(_seq(F.lit(1), size - n + 1),
                        lambda i: F.concat_ws(sep, *[F.get(tokens, i + (k - 1)) for k in range(n)]))
    if not backoff:
        return grams
    return F.when((size > 0) & (size < n), F.array(F.array_join(tokens, sep))).otherwise(grams)


def skip_grams(tokens: Column, n: int, skip: int, sep: str = " ") -> Column:
    """Pairs (n=2) or triples (n=3) where each step advances 1 to skip+1 tokens."""
    size = F.size(tokens)
    step = skip + 1
    if n == 2:
        grams = F.flatten(F.transform(
            _seq(F.lit(1), size - 1),
            lambda i: F.transform(_seq(i + 1, F.least(i + step, size)),
                                  lambda j: F.concat_ws(sep, F.get(tokens, i - 1), F.get(tokens, j - 1)))))
        return F.when((size > 0) & (size < 2), F.array(F.array_join(tokens, sep))).otherwise(grams)
    if n == 3:
        grams = F.flatten(F.flatten(F.transform(
            _seq(F.lit(1), size - 2),
            lambda i: F.transform(
                _seq(i + 1, F.least(i + step, size - 1)),
                lambda j: F.transform(
                    _seq(j + 1, F.least(j + step, size)),
                    lambda k: F.concat_ws(sep, F.get(tokens, i - 1), F.get(tokens, j - 1),
                                          F.get(tokens, k - 1)))))))
        return F.when((size > 0) & (size < 3), skip_grams(tokens, 2, skip, sep)).otherwise(grams)
    raise ValueError("skip-grams are defined for orders 2 and 3")


def term_combinations(tokens: Column, n: int, sep: str = " ") -> Column:
    """All C(L, n) order-preserving combinations of ``n`` tokens, n = 1 to 4."""
    size = F.size(tokens)

    def tok(i):
        return F.get(tokens, i - 1)

    if n == 1:
        grams = tokens
    elif n == 2:
        grams = F.flatten(F.transform(_seq(F.lit(1), size - 1), lambda i: F.transform(
            _seq(i + 1, size), lambda j: F.concat_ws(sep, tok(i), tok(j)))))
    elif n == 3:
        grams = F.flatten(F.flatten(F.transform(_seq(F.lit(1), size - 2), lambda i: F.transform(
            _seq(i + 1, size - 1), lambda j: F.transform(
                _seq(j + 1, size), lambda k: F.concat_ws(sep, tok(i), tok(j), tok(k)))))))
    elif n == 4:
        grams = F.flatten(F.flatten(F.flatten(F.transform(_seq(F.lit(1), size - 3), lambda i: F.transform(
            _seq(i + 1, size - 2), lambda j: F.transform(
                _seq(j + 1, size - 1), lambda k: F.transform(
                    _seq(k + 1, size), lambda m: F.concat_ws(sep, tok(i), tok(j), tok(k), tok(m)))))))))
    else:
        raise ValueError("term combinations are defined for orders 1 to 4")
    if n == 1:
        return grams
    return F.when((size > 0) & (size < n), F.array(F.array_join(tokens, sep))).otherwise(grams)


def mixed_grams(tokens: Column, orders: Sequence[int] = (1, 2, 3), sep: str = " ") -> Column:
    """Contiguous grams of several orders together, without back-off."""
    return F.concat(*[contiguous_grams(tokens, n, sep, backoff=False) for n in orders])


def gram_table(df: DataFrame, keys: Sequence[str], tokens: Column | str, grams_of,
               gram_col: str = "gram", count_col: str = "n") -> DataFrame:
    """``(keys..., gram, n)``: how often each gram of ``grams_of(tokens)`` occurs in the rows of equal ``keys``.

    The rows of equal keys are brought together first, so that only texts are
    shuffled.  Their grams are then sorted and counted as one array: no task holds a
    table of the grams of all its texts, which would outgrow its memory.
    Arrays are projected as columns first, so expressions that index into them
    read them instead of computing them again.
    """
    rows = (df.select(*keys, col_(tokens).alias("_toks"))
            .groupBy(*keys).agg(F.collect_list("_toks").alias("_texts"))
            .select(*keys, F.sort_array(F.flatten(F.transform("_texts", grams_of))).alias("_grams")))
    size = F.size("_grams")
    rows = rows.select(*keys, "_grams", F.filter(
        _seq(F.lit(0), size - 1),
        lambda i: (i == 0) | (F.get("_grams", i) != F.get("_grams", i - 1))).alias("_starts"))
    runs = F.transform("_starts", lambda start, i: F.struct(
        F.get("_grams", start).alias(gram_col),
        (F.coalesce(F.get("_starts", i + 1), size) - start).cast("bigint").alias(count_col)))
    return rows.select(*keys, F.inline(runs))
