"""Assignment of documents to shards of equal size.

Bytes, tokens and rows are balanced together, and equal texts stay together.  A
large group of equal texts is placed by itself; only one with more bytes than a shard
is cut, into as few parts as that takes.  Small groups share a fixed number of hash
bundles.  So the driver has a bounded number of things to place, one after the
other, largest first, each into the shard whose free capacity fits it best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.llm.storage import saved

#: Hash bundles for each shard.  Groups over 1/ALONE of a shard are placed alone.
BUNDLES, ALONE = 512, 64
#: Rows are numbered in pieces of at most 1/COUNTED of a shard, so that no task has to sort a hot group.
COUNTED = 8


def place(units: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``units`` has a row of sizes (bytes, tokens, rows) for each.

    Of the shards that have room for a unit's bytes, it goes where the dot product of its sizes and the
    free capacities is highest, all measured in shards; without such a shard, where most bytes are free.
    """
    share = units / np.maximum(units.sum(axis=0), 1) * shards
    free = np.ones((shards, units.shape[1]))
    out = np.zeros(len(units), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        room = free[:, 0] >= share[i, 0]
        out[i] = best = int(np.argmax(np.where(room, free @ share[i], -np.inf) if room.any() else free[:, 0]))
        free[best] -= share[i]
    return out


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Rows ``(doc_id, size, text_crc32, shard, slot)`` for all rows of ``docs``.

    ``size`` is the text's UTF-8 length plus eight (null: eight) and ``slot`` counts a shard's
    rows from zero without gaps.  Equal texts share a shard, unless their group has more
    bytes than a shard.  Repeated rows are placed like any equal texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    names = ["size", "tokens", "rows"]
    total = rows.agg(*sums).first()
    groups = rows.groupBy("group").agg(*sums)
    part = F.greatest(*[F.col(n) * shards / F.lit(max(total[n] or 0, 1)) for n in names])
    # at most 3 * shards * ALONE rows
    large = groups.select("group", part.alias("part"), (F.col("size") * shards / max(total["size"] or 0, 1)).alias("full")).where(F.col("part") > 1 / ALONE) \
        .orderBy(F.desc("part"), "group").toPandas()
    pieces = np.ceil(large["part"] * COUNTED).astype(np.int64)
    large["first"] = shards * BUNDLES + np.cumsum(pieces) - pieces
    large["pieces"] = pieces
    # the first piece of the part that each piece belongs to: a group has as many parts as the shards that it fills
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    parts = np.repeat(np.ceil(large["full"]).clip(1).astype(np.int64), pieces)
    whole = np.repeat(large["first"], pieces).to_numpy() + -(-(nth * parts // np.repeat(pieces, pieces)) * np.repeat(pieces, pieces) // parts)
    spark = docs.sparkSession
    known = spark.createDataFrame(large[["group", "first", "pieces"]].astype("int64"), "group long, first long, pieces long")
    unit = F.coalesce(F.col("first") + F.pmod(F.xxhash64("doc_id", "size"), F.col("pieces")),
                      F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES)))
    packed = rows.join(F.broadcast(known), "group", "left").withColumn("unit", unit)
    sizes = packed.groupBy("unit").agg(*sums).orderBy("unit").toPandas()
    own = sizes["unit"].to_numpy(np.int64)
    sizes["part"] = np.append(np.arange(shards * BUNDLES), whole)[own].astype(np.int64)
    together = sizes.groupby("part")[names].sum()
    found = place(together.to_numpy(np.float64).reshape(-1, 3), shards)
    sizes["shard"] = found[together.index.searchsorted(sizes["part"])]
    sizes["before"] = sizes.groupby("shard")["rows"].cumsum() - sizes["rows"]
    placed = spark.createDataFrame(sizes[["unit", "shard", "before"]].astype("int64"), "unit long, shard int, before long")
    nth = F.row_number().over(Window.partitionBy("unit").orderBy("doc_id", "text_crc32")) - 1
    return packed.join(F.broadcast(placed), "unit").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + nth).alias("slot"))
