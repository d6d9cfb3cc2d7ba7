"""Near-duplicate documents by weighted MinHash over five-word shingles.

A document is a multiset of shingles.  Each shingle sends out a Poisson
process over time and weight, seeded by its hash; every point falls into one
of the signature's registers, and only points below the shingle's count matter.
A register keeps its earliest point, so two documents agree in a register with
a probability equal to their weighted Jaccard similarity.  Signatures are cut
into bands, documents that share a band are candidates, and a candidate becomes
a link only after its whole multisets have been compared.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsense.llm.components import connected_components
from shelfsense.llm.storage import prepare_python, saved

SHINGLE = 5
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
#: Ends of the time cells.  A process is drawn cell by cell, as far as a document needs it.
CELLS = [4.0 ** k for k in range(-4, 8)]
#: Words whose shingles are held in memory at once.
CHUNK_WORDS = 1 << 17


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each lower-case word of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def shingles(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each document's shingles in order: the document's number and the shingle's hash.

    A document of one to four words has one shingle, that of all its words.
    """
    sizes = np.fromiter((len(w) for w in words), dtype=np.int64, count=len(words))
    starts = np.cumsum(sizes + SHINGLE) - sizes - SHINGLE
    flat = np.zeros(int((sizes + SHINGLE).sum()), dtype=np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    if len(owner):
        place = np.arange(len(owner)) + SHINGLE * owner
        flat[place] = np.concatenate(words).astype(np.int64).view(np.uint64)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(words)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    out = np.zeros(len(owner), dtype=np.uint64)
    for i in range(SHINGLE):
        out = mix(out + flat[at + i])
    return owner, out


def _counted(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document with their counts."""
    bits = np.uint64(max(1, int(owner.max(initial=0)).bit_length()))
    keys, counts = np.unique((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits),
                             return_counts=True)
    # the low bits alone name the shingle, whatever the size of the batch
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), keys << bits >> np.uint64(20), counts


@functools.cache
def _poisson(rate: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... points."""
    most = int(rate + 12 * math.sqrt(rate) + 12)
    return np.cumsum([math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(most)])


def signatures(words: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each document; all infinite for one without words."""
    owner, hashes = shingles(words)
    out = np.full((len(words), REGISTERS), np.inf)
    if not len(owner):
        return out
    owner, hashes, counts = _counted(owner, hashes)
    weight = np.bincount(owner, counts, len(words))
    open_docs = weight > 0
    began = 0.0
    for cell, end in enumerate(CELLS):
        # a document is done once its latest register is earlier than this cell
        live = open_docs[owner]
        if not live.any():
            break
        doc, base, count = owner[live], hashes[live], counts[live]
        low, high = 0, 1
        while len(doc):  # weights in (0, 1], (1, 2], (2, 4], ...
            seeds = mix(base * np.uint64(64) + np.uint64(cell) + (np.uint64(high) << np.uint64(50)))
            points = np.searchsorted(_poisson((high - low) * (end - began)), _uniform(seeds))
            from_ = np.repeat(np.arange(len(doc)), points)
            nth = np.arange(len(from_)) - np.repeat(np.cumsum(points) - points, points)
            draw = mix(seeds[from_] + nth.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
            time = began + (end - began) * _uniform(draw)
            draw = mix(draw)
            level = low + 1 + (_uniform(draw) * (high - low)).astype(np.int64)
            register = (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
            below = level <= count[from_]
            np.minimum.at(out.reshape(-1), doc[from_][below] * REGISTERS + register[below], time[below])
            more = count > high
            doc, base, count = doc[more], base[more], count[more]
            low, high = high, 2 * high
        open_docs &= ~np.isfinite(out).all(axis=1)
        began = end
    return out


def band_hashes(words: list[np.ndarray]) -> list[np.ndarray]:
    """The signature's bands as hashes, with the band's number mixed in; none without words."""
    out: list[np.ndarray] = []
    for part in in_chunks(words):
        registers = signatures(part)
        bits = registers.view(np.uint64).reshape(len(part), BANDS, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
        for i in range(ROWS):
            bands = mix(bands + bits[:, :, i])
        out += [b if len(w) else b[:0] for b, w in zip(bands.view(np.int64), part, strict=True)]
    return out


def multiset(words: list[np.ndarray]) -> list[np.ndarray]:
    """Each document's shingles as a set: the second copy of a shingle is an element of its own."""
    out: list[np.ndarray] = []
    for part in in_chunks(words):
        owner, hashes = shingles(part)
        owner, hashes, counts = _counted(owner, hashes)
        each = np.repeat(np.arange(len(owner)), counts)
        nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        items = mix(hashes[each] + nth.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)).view(np.int64)
        out += np.split(items, np.searchsorted(owner[each], np.arange(1, len(part))))
    return out


def in_chunks(words: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Cut a batch where its words would need too much memory at once."""
    out: list[list[np.ndarray]] = []
    size = CHUNK_WORDS
    for w in words:
        if size >= CHUNK_WORDS:
            out.append([])
            size = 0
        out[-1].append(w)
        size += len(w)
    return out


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bands(words: pd.Series) -> pd.Series:
    return pd.Series(band_hashes(words.tolist()))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _multiset(words: pd.Series) -> pd.Series:
    return pd.Series(multiset(words.tolist()))


def text_key(text: Column) -> Column:
    """Sixteen bytes that equal texts share; null for a null text."""
    return F.unhex(F.md5(text))


def _links(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose multisets overlap enough, with their ``similarity``."""
    both = (pairs.join(items.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
            .join(items.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", (common / (F.size("x") + F.size("y") - common)).alias("similarity"))
            .where(F.col("similarity") >= similarity))


def _rare_pairs(nodes: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Pairs from different components that can be similar enough: none of these is left out.

    If two sets overlap that much, they share one of their rarest elements: one
    of the first ``size - ceil(similarity * size) + 1`` in order of frequency.  The
    first element that they share also has enough elements after it on both
    sides to make up the overlap, so other matches are passed over.
    """
    elements = nodes.join(items, "node").select("node", "component", F.size("items").alias("size"),
                                                F.explode("items").alias("item"))
    seen = elements.groupBy("item").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") > 1)
    own = Window.partitionBy("node")
    ranked = elements.join(seen, "item").withColumns({
        "nth": F.row_number().over(own.orderBy("seen", "item")), "shared": F.count(F.lit(1)).over(own)})
    # elements that no other text has come first
    left_over = F.col("shared") - F.col("nth")
    rare = saved(ranked.where(left_over + 1 >= F.col("size") * similarity - 1e-6)
                 .select("item", "node", "component", "size", left_over.alias("after")), "rare-shingles")
    # elements within one component, such as those of a large group of copies, can't give a pair
    crossing = rare.groupBy("item").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where(F.col("lo") != F.col("hi")).select("item")
    rare = saved(rare.join(crossing, "item", "left_semi"), "rare-shingles")
    # sizes and places decide whether two sets can overlap enough, so their few combinations are
    # compared first; sets that differ a little too much then never meet, however many there are
    kinds = saved(rare.select("item", "size", "after").distinct(), "rare-shingles")
    x, y = (kinds.select("item", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "after"))) for side in "xy")
    overlap = 1 + F.least("after_x", "after_y")
    needed = (F.col("size_x") + F.col("size_y")) * (similarity / (1 + similarity)) - 1e-6
    fitting = saved(x.join(y, "item").where(overlap >= needed), "rare-shingles")
    left, right = (rare.select("item", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "after", "node", "component")))
                   for side in "xy")
    return left.join(fitting, ["item", "size_x", "after_x"]).join(right, ["item", "size_y", "after_y"]) \
        .where(F.col("component_x") < F.col("component_y")) \
        .select(F.greatest("node_x", "node_y").alias("a"), F.least("node_x", "node_y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row ``(doc_id, class_id, text_key, links)`` for each row of ``docs``.

    Documents belong to one class if a chain of links joins them; ``class_id``
    is the smallest ``doc_id`` of the class and ``links`` the number of other texts that
    the document's text was found similar to.  Equal texts are one node.  A null text and a text
    without a word are similar to nothing but their equals; null texts are
    classes of their own.  Repeated rows get equal results.

    Within a band's bucket no list of all pairs is made: members are first held
    against the bucket's most central text, and only members that are then
    still in different classes, and share a rare shingle, are compared with each other.
    """
    prepare_python(docs.sparkSession)
    rows = docs.select("doc_id", text_key(F.col("text")).alias("node"), word_hashes(F.col("text")).alias("words"))
    signed = saved(rows.select("doc_id", "node", _bands("words").alias("bands")), "signatures")
    buckets = signed.where(F.col("node").isNotNull()).groupBy("node").agg(F.first("bands").alias("bands")) \
        .select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    members = saved(buckets.join(shared, "bucket"), "buckets")
    # the text that copies were made from shares more bands with them than they do with each other
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    nodes = members.select("node").distinct()
    texts = docs.select(text_key(F.col("text")).alias("node"), "text").join(nodes, "node", "left_semi")
    items = saved(texts.dropDuplicates(["node"])
                  .select("node", _multiset(word_hashes(F.col("text"))).alias("items")), "shingles")

    def pairs(a: str, b: str, frame: DataFrame) -> DataFrame:
        return frame.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    stars = saved(pairs("node", "centre", members.join(centres, "bucket")), "stars")
    links = saved(_links(stars, items, similarity), "links")
    parts = connected_components(links)
    # members of a bucket that are in different classes so far
    placed = members.select("bucket", "node").join(parts, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where(F.col("lo") != F.col("hi")).select("bucket")
    rest = saved(placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct(), "undecided")
    across = _rare_pairs(rest, items, similarity).join(stars, ["a", "b"], "left_anti")
    more = saved(_links(across, items, similarity), "links")
    if not more.isEmpty():
        links = links.union(more)
        parts = connected_components(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    named = signed.select("doc_id", "node").join(parts, "node", "left").join(degrees, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    # written first, so that Spark can split the rows of a large class in the join
    least = saved(named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("class_id")),
                  "classes")
    return named.join(least, "component", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.col("node").alias("text_key"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))
