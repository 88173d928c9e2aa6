"""Connected components of a large graph by alternating star contraction, with no edge list on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each larger neighbour of a node at the least node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for every node of an edge, roots left out.

    ``edges`` has two non-null bigint columns; direction, repeats and loops do
    not matter. Each round is written to shared storage, so a lost executor
    never costs more than the round it was working on.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "stars")
    state = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = found
        current = stored(_small_star(_large_star(current)), "stars")
