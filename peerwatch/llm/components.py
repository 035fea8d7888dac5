"""Connected components of a link table by repeated contraction, wholly in joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every id that occurs in `links` (columns a and b, longs): id, root.

    In each round every id takes the smallest id next to it, and the links are carried over to those ids;
    links inside one id go away. Chains shrink by half or more each round. A link may be given in
    either direction, repeatedly, or from an id to itself. No links give an empty table.
    """
    pairs = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    edges = stored(pairs.distinct(), "links")
    rounds = []
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("root"))
        parent = stored(parent, "parents")
        rounds.append(parent)
        left = parent.select(F.col("id").alias("a"), F.col("root").alias("a2"))
        right = parent.select(F.col("id").alias("b"), F.col("root").alias("b2"))
        moved = edges.join(left, "a").join(right, "b").where("a2 <> b2")
        edges = stored(
            moved.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links"
        )
        if edges.isEmpty():
            break
    roots = rounds[0]
    for later in rounds[1:]:
        step = later.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = roots.join(step, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    return roots
