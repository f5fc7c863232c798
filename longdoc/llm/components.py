"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longdoc.llm.tables import keep


def _smallest(links: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has a single smaller neighbour or only larger ones."""
    ends = links.select("a", F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("up")))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows. The
    graph shrinks to stars around the smallest node of each component in a
    number of steps that grows with the logarithm of the longest path. Each
    step aggregates before it shuffles, so a node with very many neighbours is
    no burden to a single task. Self links and repeats are allowed; nulls are
    dropped. Returns (node, component) for every node
    but the smallest of each component.
    """
    edge = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = keep(links.where("a <> b").select(*edge).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = (
            both.join(_smallest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        links = (
            links.join(_smallest(links), "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = keep(links, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
