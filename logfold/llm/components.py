"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hung(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node under its least neighbour: the larger ones, or the smaller ones and itself."""
    links = _both_ways(links).where("a <> b")
    if not larger:
        links = links.where("b < a")
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = links.where("b > a" if larger else "true").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node of ``links`` (``a``, ``b``); the root is the component's least node.

    Nodes are moved in turn under the least node that their neighbours know, until every
    component is a star. Each turn is stored, so a lost executor costs one turn at most.
    """
    links, before = stored(links.where("a <> b").distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = stored(_hung(_hung(links, larger=True), larger=False), "components")
