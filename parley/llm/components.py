"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.text_batches import stored


def _toward_smallest(links: DataFrame, *, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node of its neighbourhood.

    With ``larger_only`` the neighbours above the node move, otherwise those below it and the
    node itself. Both steps keep the components and never add links.
    """
    if larger_only:
        directed = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        near = directed.select(F.col("low").alias("node"), F.col("high").alias("other"))
    else:
        near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    # One row per node: partial aggregation keeps a node with very many links from landing in one task.
    smallest = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    # Both sides grow with the links, so neither is sent to every executor.
    joined = near.join(smallest.hint("merge"), "node")
    moved = joined.where(F.col("other") > F.col("node")) if larger_only else joined
    moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low"))
    if not larger_only:
        moved = moved.unionByName(smallest.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (low, high)``, named by its smallest node.

    Links from a node to itself and repeated links change nothing; a node without other links
    gives no row. The links are stored after every pass, so a lost executor repeats one pass only.
    The number of passes grows with the logarithm of the longest chain.
    """
    links = links.where("low <> high").select(
        F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
    )
    links = stored(spark, links.distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()
        if found == state or found[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = found
        links = stored(spark, _toward_smallest(_toward_smallest(links, larger_only=True), larger_only=False), "links")
