"""Global ranks without a single-task window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here the rows are range-partitioned and sorted by the order columns, each
row takes its position inside its partition from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33 bits), and the sizes of the earlier partitions are added.
Only one small row per partition is aggregated for the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole DataFrame.

    ``order`` must be a total order (add a unique column to break ties);
    otherwise positions of tied rows are arbitrary.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.repartitionByRange(*( [num_partitions] if num_partitions else []), *cols) \
        .sortWithinPartitions(*cols)
    tagged = (sorted_df.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    # the tag depends on the physical partitioning, so freeze it once
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # one row per partition: a bounded table, safe to broadcast
    out = tagged.join(F.broadcast(offsets), "_part", "left")
    return (out.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
            .drop("_mid", "_part", "_pos", "_offset"))
