"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every node in ``links`` (columns ``a`` and ``b``, both long).

    Returns ``node, root``: one row per node that has a link to another, with the same
    root for all nodes of a component. Links with a null end or from a node to itself
    count as none, so an empty table gives an empty result.

    Each turn lets every node follow its neighbour (or itself) that comes first in a
    hashed order, and keeps the distinct links between the nodes followed. The graph
    shrinks by a constant share each turn, whatever its shape; nothing but the question
    whether links are left reaches the driver.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    turns = []
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b").alias("place"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a").alias("place"), F.col("a").alias("node"))
        follows = stored(ends.groupBy("a").agg(first.alias("first"))
                         .select(F.col("a").alias("node"), F.least("first", own)["node"].alias("to")), "follows")
        turns.append(follows)
        links = stored(links.join(follows.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                       .join(follows.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
                       .where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .distinct(), "links")
    if not turns:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = turns.pop().select("node", F.col("to").alias("root"))
    while turns:
        later = roots.select(F.col("node").alias("to"), "root")
        roots = stored(turns.pop().join(later, "to", "left")
                       .select("node", F.coalesce("root", "to").alias("root")), "roots")
    return roots
