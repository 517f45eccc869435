"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """Write a narrow table to the shared checkpoint folder and go on from
    there: its rows no longer change or get recomputed, whatever fails.
    Spark deletes the files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from every node of an undirected link table.

    Returns ``node, component``, one row per node that has a link to another
    node; missing ends and self-links are ignored.  Rounds alternate between
    hanging larger and smaller neighbours onto the smallest neighbour until
    only stars remain, so a long chain takes a number of rounds that grows
    with its logarithm.  The smallest neighbour is found by an aggregate, so
    no task gathers the neighbours of a hub.
    """
    edges = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = None
    while True:
        # Every node sees all its neighbours; the larger ones move to its smallest.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Every node sees its smaller neighbours; they and it move to the smallest.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = settled(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select("component", "component").toDF("node", "component").distinct())
