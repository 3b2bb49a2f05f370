"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_close.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component`` for every node that has an edge to another and isn't
    the smallest of its component. NULL nodes and edges from a node to itself are ignored.

    Links always point from a larger to a smaller node. Each round moves every link to the
    smallest node known at its far end, then ties a node's several roots to the smallest of
    them; chains halve with each round. No node's neighbours are ever gathered: all steps
    are minima and joins, which also hold for a node that a third of all rows link to.
    """
    links = stored(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    while not _settled(links):
        moved = links.join(_lowest(links, "root"), "root", "left").select(
            "node", F.coalesce("low", "root").alias("root"))
        lowest = _lowest(moved, "node")
        tied = moved.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"),
                                                                      F.col("low").alias("root"))
        links = stored(lowest.withColumnRenamed("low", "root").union(tied).distinct(), "links")
    return links.withColumnRenamed("root", "component")


def _lowest(links: DataFrame, name: str) -> DataFrame:
    return links.groupBy(F.col("node").alias(name)).agg(F.min("root").alias("low"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one root and no root has a root of its own."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("root", F.lit(0), F.lit(1)))
    return ends.groupBy("end").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").isEmpty()
