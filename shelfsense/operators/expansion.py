"""Query expansion: the commonest title trigram among the pairs of a query.

1. ``rare_title_tokens``: the rarest tenth of title tokens (over pair rows)
   act as stop words.
2. ``drop_stop_tokens``: titles without those tokens, order and repeats kept.
3. ``modal_title_trigram``: per query, the most frequent trigram of its
   pairs' filtered titles.
4. ``expand_queries``: the trigram attached to every pair as ``alter_query``.

Pairs are first reduced to ``(search_term, product_title, pairs)`` counts,
and every title is tokenised once, so a popular query or product costs one
row per distinct title instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.ranking import global_row_number
from shelfsense.functions.text import eligible_query_tokens, hit_count, space_tokens
from shelfsense.operators.phrases import contiguous_grams


def stop_count(distinct_tokens: int, threshold: float = 0.9) -> int:
    """How many of the rarest tokens are stop words: int((1 - threshold) * V)."""
    return int((1.0 - threshold) * distinct_tokens)


def rare_title_tokens(pairs: DataFrame, threshold: float = 0.9, title: str = "product_title") -> DataFrame:
    """The ``int((1 - threshold) * V)`` least frequent of V distinct title tokens.

    Titles are split on each single space, counted once per pair row.
    Ties go to the smaller token in code-point order; rank 1 is the rarest.
    """
    per_title = (pairs.where(F.col(title).isNotNull())
                 .groupBy(title).agg(F.count(F.lit(1)).alias("_pairs")))
    counts = (per_title.select(F.explode(space_tokens(title)).alias("token"), "_pairs")
              .groupBy("token").agg(F.sum("_pairs").cast("bigint").alias("n")))
    counts = counts.cache()
    m = stop_count(counts.count(), threshold)
    if m == 0:
        counts.unpersist()
        return pairs.sparkSession.createDataFrame([], "rank BIGINT, token STRING, n BIGINT")
    ranked = global_row_number(counts, ["n", "token"], "rank")
    counts.unpersist()
    return ranked.where(F.col("rank") <= m).select(F.col("rank").cast("bigint"), "token", "n")


def drop_stop_tokens(texts: DataFrame, stops: DataFrame, text: str = "product_title",
                     out: str = "kept", base_stops: Sequence[str] = ()) -> DataFrame:
    """Each distinct text split on single spaces, minus tokens in ``stops.token``.

    The stop table grows with the vocabulary, so it is joined (not inlined):
    tokens are exploded with their position, anti-joined, and regrouped in
    order.  ``out`` is '' when no token remains.  ``base_stops`` is a short list of
    lower-case words that go too, whatever their case in the text.
    """
    distinct = texts.where(F.col(text).isNotNull()).select(text).distinct()
    toks = distinct.select(text, F.posexplode(space_tokens(text)).alias("pos", "token"))
    if base_stops:
        toks = toks.where(~F.lower("token").isin(list(base_stops)))
    kept = toks.join(stops.select("token").distinct(), "token", "left_anti")
    joined = (kept.groupBy(text)
              .agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
              .select(text, F.transform("_t", lambda s: s["token"]).alias("tokens")))
    return (distinct.join(joined, text, "left")
            .select(text, F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
            .select(text, "tokens", F.array_join("tokens", " ").alias(out)))


def modal_title_trigram(pairs: DataFrame, stops: DataFrame, n: int = 3,
                        base_stops: Sequence[str] = ()) -> DataFrame:
    """Per query, the most frequent title n-gram over its pairs (every pair counts).

    Ties go to the smaller gram in code-point order.  A query whose titles
    give no gram has NULL ``alter_query`` and ``n`` = 0.
    """
    rows = pairs.where(F.col("search_term").isNotNull() & F.col("product_title").isNotNull())
    per = rows.groupBy("search_term", "product_title").agg(F.count(F.lit(1)).alias("_pairs"))
    titles = drop_stop_tokens(per, stops, "product_title", base_stops=base_stops)
    grams = titles.select("product_title",
                          F.explode(contiguous_grams(F.col("tokens"), n, " ")).alias("gram"))
    counts = (per.join(grams, "product_title")
              .groupBy("search_term", "gram").agg(F.sum("_pairs").cast("bigint").alias("n")))
    best = (counts.groupBy("search_term")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("gram"))).alias("_b"))
            .select("search_term", F.col("_b.gram").alias("alter_query"), (-F.col("_b.neg")).alias("n")))
    queries = per.select("search_term").distinct()
    return (queries.join(best, "search_term", "left")
            .select("search_term", "alter_query", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def expand_queries(pairs: DataFrame, modal: DataFrame) -> DataFrame:
    """Attach ``alter_query`` (the modal title trigram of the query) to every pair."""
    return pairs.join(modal.select("search_term", "alter_query"), "search_term", "left")


def query_expansion_hits(expanded: DataFrame) -> DataFrame:
    """Tokens of ``alter_query`` found in the stored title and description."""
    toks = eligible_query_tokens("alter_query")
    return expanded.select(
        "id", "split",
        hit_count(toks, "product_title").alias("alter_in_title"),
        hit_count(toks, "product_description").alias("alter_in_description"))


def query_rewrites(pairs: DataFrame, corrected: DataFrame, modal: DataFrame) -> DataFrame:
    """``(search_term, corrected, alter_query)`` for every distinct query.

    ``corrected`` maps lower-case queries to their corrected spelling, so queries
    that differ in case alone are corrected alike.
    """
    queries = pairs.where(F.col("search_term").isNotNull()).select("search_term").distinct()
    spelling = corrected.select(F.col("search_term").alias("_lower"), "corrected")
    return (queries.withColumn("_lower", F.lower("search_term")).join(spelling, "_lower", "left")
            .join(modal.select("search_term", "alter_query"), "search_term", "left")
            .select("search_term", "corrected", "alter_query"))
