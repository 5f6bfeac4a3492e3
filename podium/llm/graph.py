"""Connected components of a link table that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Return (node, component_id) for every node of ``links`` (columns a and b).

    ``component_id`` is the smallest node that links reach.  Two alternating
    steps rewire links towards the smallest neighbour until every component is
    a star around its smallest node; the number of steps grows with the
    logarithm of the longest path.  Neighbours are never gathered into lists, so
    a node with very many links is an ordinary skewed join.  Null ends and links
    from a node to itself are ignored; a table without links gives no rows.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component_id"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)
