"""Approximate nearest neighbours by inner product.

Vectors are dealt to lists around centroids.  Within a probed list, candidates
are compared on randomly rotated vectors, a block of columns at a time; after each
block a hypothesis test abandons the candidates whose distance so far
makes a place among the best unlikely.  One more dimension, which makes all vectors equally
long, turns the largest inner product into the smallest distance.  How many lists are
probed follows from the exact neighbours of some of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.llm.storage import prepare_python, saved

COLUMNS = 16
#: How far below its expectation a partial distance may lie by chance, in units of 1 / sqrt(columns).
DOUBT = 2.1
#: Vectors of a list, and queries for it, that one task holds.
BLOCK = 20_000
#: Queries whose exact neighbours decide how many lists are probed.
TRIALS = 256
#: Vectors that every query is compared with first; what scores below the best of them is not passed on.
FIRST = 10_000
RESULT = "query long, key long, score double"


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that brings each to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(axis=1), 0))
    return np.column_stack([x, rest])


def scan(points: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Numbers of about the ``k`` points nearest to ``query``, all rotated; more if the rest was not worth ruling out."""
    width = points.shape[1]
    first = ((points[:4 * k] - query) ** 2).sum(axis=1)
    alive, sums = np.arange(len(first), len(points)), np.zeros(max(0, len(points) - len(first)))
    bound = np.partition(first, k - 1)[k - 1] if len(first) > k else np.inf
    for start in range(0, width, COLUMNS):
        end = min(start + COLUMNS, width)
        sums = sums + ((points[alive, start:end] - query[start:end]) ** 2).sum(axis=1)
        keep = sums <= bound * (end / width) * (1 + DOUBT / np.sqrt(end)) ** 2 if end < width else sums <= bound
        alive, sums = alive[keep], sums[keep]
    return np.r_[np.arange(len(first)), alive]


def _nearest_lists(centroids: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
    gap = (centroids ** 2).sum(axis=1) - 2 * x @ centroids.T
    return np.argsort(gap, axis=1, kind="stable")[:, :n]


def _centroids(sample: np.ndarray, lists: int, turns: int = 8) -> np.ndarray:
    """Plain k-means on a sample."""
    centres = sample[np.random.default_rng(3).permutation(len(sample))[:lists]].copy()
    for _ in range(turns):
        own = _nearest_lists(centres, sample, 1)[:, 0]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _exact_lists(indexed: DataFrame, names: np.ndarray, asked: np.ndarray, k: int) -> pd.DataFrame:
    """The lists that hold the ``k`` best vectors of each trial query: rows ``(trial, list)``, from all vectors."""
    shared = indexed.sparkSession.sparkContext.broadcast((names, asked))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, queries = shared.value
        scores, lists = np.full((len(own), k), -np.inf), np.full((len(own), k), -1)
        for pdf in batches:
            new = queries @ np.stack(pdf["v"].to_numpy()).T
            new[own[:, None] == pdf["key"].to_numpy()] = -np.inf
            scores = np.column_stack([scores, new])
            lists = np.column_stack([lists, np.broadcast_to(pdf["list"].to_numpy(), new.shape)])
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            scores, lists = np.take_along_axis(scores, top, 1), np.take_along_axis(lists, top, 1)
        trial, at = np.nonzero(scores > -np.inf)
        yield pd.DataFrame({"trial": trial, "list": lists[trial, at], "score": scores[trial, at]})

    order = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "list"))
    return indexed.select("key", "v", "list").mapInPandas(best, "trial int, list int, score double") \
        .withColumn("n", order).where(F.col("n") <= k).select("trial", "list").toPandas()


def _probes_for(recall: float, centroids: np.ndarray, asked: np.ndarray, exact: pd.DataFrame) -> int:
    """The fewest nearest lists of each query that together hold the share ``recall`` of the exact neighbours."""
    if exact.empty:
        return 1
    turn = np.argsort(_nearest_lists(centroids, asked, len(centroids)), axis=1)
    needed = np.sort(turn[exact["trial"], exact["list"]]) + 1
    return int(needed[max(0, int(np.ceil(recall * len(needed))) - 1)])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is finite and not zero, in double precision."""
    wide = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return wide.where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, list_size: int = 400, probes: int = 24,
           sample_rows: int = 40_000, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query: rows ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no candidate, ties go to the smaller
    id, and ``score`` is the exact inner product in double precision.  Null, zero and non-finite vectors
    take no part, nor do vectors whose length differs from the most common one.  Equal vectors are
    searched once and stand for all their ids.  Centroids come from about ``sample_rows``
    vectors; every vector is indexed.  At least ``probes`` lists are probed for each query, and as many more as
    hold the share ``recall`` of the exact neighbours of ``TRIALS`` queries.
    """
    spark = vectors.sparkSession
    prepare_python(spark)
    all_rows = usable(vectors)
    width = all_rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = width["n"]
    # of equal vectors, only the k + 1 smallest ids can be results
    order = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = saved(all_rows.where(F.size("v") == width).withColumn("n", order).where(F.col("n") <= k + 1)
                     .groupBy("v").agg(F.min("vec_id").alias("key"), F.collect_list("vec_id").alias("ids")), "vectors")
    asked = saved(usable(queries).where(F.size("v") == width).select("v", F.col("vec_id").alias("query_id")), "queries")
    keys = asked.join(distinct.select("v", "key"), "v", "left")
    keys = keys.select("query_id", "v", F.coalesce("key", -F.col("query_id") - 1).alias("query"))
    total = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate(
        "v", F.lit(0.0), lambda a, x: a + x * x)).alias("square")).first()
    longest, lists = float(np.sqrt(total["square"])), int(np.clip(total["n"] // list_size, 1, 4096))
    share = min(1.0, sample_rows / total["n"])
    some = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) <= int(share * 1_000_003)).select("v").toPandas()
    centres = _centroids(lengthened(np.stack(some["v"].to_numpy()), longest), lists)
    shared = spark.sparkContext.broadcast((centres, rotation(width + 1)))

    def near(n: int, flat: bool):
        @F.pandas_udf("array<int>")
        def lists_of(v: pd.Series) -> pd.Series:
            x = np.stack(v.to_numpy())
            x = np.column_stack([x, np.zeros(len(x))]) if flat else lengthened(x, longest)
            return pd.Series(list(_nearest_lists(shared.value[0], x, n).astype(np.int32)))
        return lists_of

    indexed = saved(distinct.select("key", "v", near(1, False)("v")[0].alias("list")), "index")
    wanted = keys.dropDuplicates(["query"]).select("query", "v")
    if lists > probes:
        trials = wanted.orderBy(F.xxhash64("query"), "query").limit(TRIALS).toPandas()
        if len(trials):
            asked_for = np.stack(trials["v"].to_numpy())
            exact = _exact_lists(indexed, trials["query"].to_numpy(), asked_for, k)
            flat = np.column_stack([asked_for, np.zeros(len(asked_for))])
            probes = max(probes, _probes_for(recall, centres, flat, exact))
    first = spark.sparkContext.broadcast(np.stack(some["v"].to_numpy()[:FIRST]))

    @F.pandas_udf("double")
    def least(v: pd.Series) -> pd.Series:
        if len(first.value) <= k:
            return pd.Series(np.full(len(v), -np.inf))
        scores = np.stack(v.to_numpy()) @ first.value.T
        bound = np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        return pd.Series(bound - 1e-9 * (1 + np.abs(scores).max(axis=1)))

    wanted = saved(wanted.withColumn("least", least("v")), "bounds")
    probed = wanted.select("query", "v", "least", F.explode(near(probes, True)("v")).alias("list"))
    sizes = indexed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).join(
        probed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("rounds")), "list")
    sizes = saved(sizes, "list-sizes")
    points = indexed.join(F.broadcast(sizes), "list") \
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")) \
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    probed = probed.join(F.broadcast(sizes), "list") \
        .withColumn("round", F.pmod(F.xxhash64("query"), F.col("rounds")).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "key": [], "score": []}).astype({"query": int, "key": int})
        turn = shared.value[1]
        left = left.sort_values("key")
        x, q = np.stack(left["v"].to_numpy()), np.stack(right["v"].to_numpy())
        points, asked = lengthened(x, longest) @ turn, np.column_stack([q, np.zeros(len(q))]) @ turn
        names, out = left["key"].to_numpy(), []
        for query, least_score, plain, turned in zip(right["query"], right["least"], q, asked, strict=True):
            found = scan(points, turned, k + 1)
            scores = x[found] @ plain
            found, scores = found[scores >= least_score], scores[scores >= least_score]
            best = np.lexsort((names[found], -scores))[:k + 1]
            out.append(pd.DataFrame({"query": query, "key": names[found][best], "score": scores[best]}))
        return pd.concat(out)

    part = ["list", "block", "round"]
    found = points.select(*part, "key", "v").groupBy(*part).cogroup(
        probed.select(*part, "query", "v", "least").groupBy(*part)).applyInPandas(compare, RESULT)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    top = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    result = top.join(distinct.select("key", F.explode("ids").alias("vec_id")), "key") \
        .join(keys.select("query", "query_id"), "query").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
