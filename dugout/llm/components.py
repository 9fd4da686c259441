"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as ``(node, root)``.

    ``links`` has two columns of one ordered type, read as undirected links.
    Each turn hangs a node's larger neighbours below its smallest one, then a
    node's smaller neighbours likewise, until nothing changes; the number of
    turns grows with the logarithm of a component's size.  Neighbours are only
    ever reduced to their minimum, so a node with very many links is no group
    of its own.  Each turn is written to the session's checkpoint folder.
    Null nodes and links of a node to itself are left out.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs = pairs.where("node > root").distinct().checkpoint()
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        pairs = _hang_smaller(_hang_larger(pairs)).checkpoint()
    return pairs


def _fingerprint(pairs: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    # Dealt anew, so that adaptive execution may split the join at a node with very many links.
    least = least.hint("rebalance")
    larger = both.where("root > node").join(least, "node")
    return larger.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    moved = pairs.join(least.hint("rebalance"), "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.where("node > root").unionByName(least.withColumnRenamed("least", "root")).distinct()
