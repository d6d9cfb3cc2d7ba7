"""Data profile reports: key overlap, top brands, grade histogram, query words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsense.functions.stopwords import ENGLISH_STOP_WORDS
from shelfsense.operators.catalog import brand_lookup


def key_overlap(named_tables: Sequence[tuple[str, DataFrame]], key: str = "product_uid") -> DataFrame:
    """Distinct-key count of every region of the tables' Venn diagram.

    Each table contributes its distinct non-NULL keys tagged with one bit;
    the union is grouped by key with a bitwise OR, then counted per mask.
    One row per non-empty membership combination, zero counts included,
    with a boolean ``in_<name>`` column per table.
    """
    if not named_tables:
        raise ValueError("need at least one table")
    spark: SparkSession = named_tables[0][1].sparkSession
    tagged = None
    for bit, (_, df) in enumerate(named_tables):
        keys = (df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
                .distinct().withColumn("bit", F.lit(1 << bit)))
        tagged = keys if tagged is None else tagged.unionByName(keys)
    masks = tagged.groupBy("k").agg(F.bit_or("bit").alias("mask"))
    counts = masks.groupBy("mask").agg(F.count(F.lit(1)).alias("n_products"))
    every = spark.range(1, 1 << len(named_tables)).select(F.col("id").cast("int").alias("mask"))
    out = every.join(F.broadcast(counts), "mask", "left")  # at most 2^tables rows
    cols = [((F.col("mask").bitwiseAND(F.lit(1 << bit))) > 0).alias(f"in_{name}")
            for bit, (name, _) in enumerate(named_tables)]
    return out.select(*cols, F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))


def top_brands(attrs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent raw brand values over attribute rows.

    Ties go to the smaller value in code-point order, NULL (one group) last.
    """
    counts = brand_lookup(attrs).groupBy("brand").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc_nulls_last("brand")).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc_nulls_last("brand"))
    return top.select(F.row_number().over(w).alias("rank"), "brand", "n_rows")


def label_histogram(df: DataFrame, col: str = "relevance", bins: int = 10) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum value.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    A constant column is widened by 0.5 on each side.  Empty bins have n = 0.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, n BIGINT")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    every = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = every.join(F.broadcast(counts), "bin", "left")  # at most `bins` rows
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n")).orderBy("bin")


def top_query_words(pairs: DataFrame, col: str = "search_term", k: int = 10,
                    stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                    extra_stops: Sequence[str] = ("", "x")) -> DataFrame:
    """The ``k`` most frequent words over all queries (every row counts).

    Words: lower-case, split at every character other than a-z and hyphen.
    """
    stops = list(dict.fromkeys([*stop_words, *extra_stops]))
    words = (pairs.where(F.col(col).isNotNull())
             .select(F.explode(F.split(F.lower(col), "[^a-z-]", -1)).alias("word"))
             .where(~F.col("word").isin(stops)))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")
