"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.storage import stored


def _star(links: DataFrame, toward_larger: bool) -> DataFrame:
    """Re-hang neighbours of each node on the smallest node around it.

    ``links`` holds (node, low) with low < node. The large star moves the
    larger neighbours, the small star the smaller ones and the node itself.
    """
    flipped = links.select(F.col("low").alias("node"), F.col("node").alias("other"))
    pairs = links.select("node", F.col("low").alias("other"))
    around = pairs.unionByName(flipped) if toward_larger else pairs
    lowest = stored(around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least")))
    joined = around.join(lowest, "node")
    if toward_larger:
        moved = joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("least").alias("low")).unionByName(
            lowest.select("node", F.col("least").alias("low"))
        )
    return stored(moved.where("node <> low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component).

    ``links`` has two long columns, a and b. Alternates large-star and
    small-star steps until nothing moves; the number of links never grows and
    each step's aggregate is combined before its shuffle, so a node with very
    many links is no bottleneck. Nodes without links are absent, and so are
    links with a null end. An empty table gives an empty table.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = _star(_star(links, True), False)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(roots)
