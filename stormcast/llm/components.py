"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stormcast.llm.storage import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(id, component_id)`` for every node that has a link to another.

    ``component_id`` is the smallest node reachable. Links are redirected to
    ever smaller neighbours (alternating large and small stars) until they
    form one star per component, so the number of passes grows with the
    logarithm of the longest path. Every pass is joins and map-side minima:
    no node's neighbours are gathered in one place.
    """
    edges = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                   .where("u != v").distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()))
