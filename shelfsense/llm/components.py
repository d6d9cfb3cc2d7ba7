"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.storage import saved


def _towards_minimum(links: DataFrame, node: str, other: str) -> DataFrame:
    """Give every row the smallest neighbour of its ``node``.

    The minimum is pre-aggregated, written and joined back: Spark can split the links
    of a hub over many tasks only if no aggregate stands between shuffle and join.
    """
    least = saved(links.groupBy(node).agg(F.min(other).alias("least")), "components")
    return links.join(least, node)


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the component's smallest node.  Alternates two steps that
    keep all connections: every node links its larger neighbours, then its
    smaller ones, to its smallest neighbour.  The edges become stars after about
    log(longest path) turns.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = saved(edges.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct(),
                  "components")
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _towards_minimum(both, "a", "b").where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        small = _towards_minimum(large, "a", "b")
        after = saved(small.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(small.select("a", F.col("least").alias("b"))).distinct(), "components")
        # the turn changed nothing: both tables hold the same distinct rows
        if after.count() == edges.count() and after.join(edges, ["a", "b"], "left_anti").isEmpty():
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
