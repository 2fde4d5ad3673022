"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.sources.sinks import stage


def _with_least(links: DataFrame) -> DataFrame:
    """Each row (a, b) with ``low``, the least b of its a.

    The join compares ``~a``: the aggregate is laid out by a, and a join on a
    itself would inherit that layout, which adaptive execution cannot split. So
    a node with very many links is shared out between tasks.
    """
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(F.bitwise_not("a").alias("_key"), "low")
    return links.withColumn("_key", F.bitwise_not("a")).join(least, "_key").drop("_key")


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` holds two bigint columns, the ends of each link; null ends and
    links of a node to itself say nothing. Returns (node, root) for every node
    with a link, roots included. Each round joins the larger neighbours of a
    node to its least neighbour, then the smaller ones, until nothing changes:
    all nodes of a component then hang on its least one. Chains of any length
    end in about log^2 rounds. Every round is stored, which cuts the lineage.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = stage(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = _with_least(large)
        edges = stage(
            small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(small.select("a", F.col("low").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
