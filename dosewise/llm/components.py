"""Connected components of links, kept distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.tables import settled


def _rows(*ends: tuple[str, str]) -> Column:
    """One link ``u``, ``v`` for each pair of columns, without reading the rows again."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in ends)))


def _are_stars(edges: DataFrame) -> bool:
    """Whether the links of every component point at its smallest id, and nothing is left to do."""
    ends = edges.select(_rows(("u", "v"), ("v", "v")))
    return ends.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low < high").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each end of the links ``a``, ``b`` (long, any order, repeats allowed).

    Returns ``id`` and ``component_id``. Alternating star steps: every node
    sends its larger neighbours to the smallest node around it, then its smaller
    ones, until all links of a component point at its smallest id. Each step
    only aggregates minimums and joins, so a node with very many links is
    combined before it is shuffled and its join can be split.
    """
    edges = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )

    while not _are_stars(edges):
        # larger neighbours, and the node itself's smallest neighbour
        both = edges.select(_rows(("u", "v"), ("v", "u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).where("u <> v").distinct()
        # smaller neighbours
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = settled(large.join(least, "u").select(_rows(("v", "m"), ("u", "m"))).where("u <> v").distinct())
    return edges.select(
        F.col("u").alias("id"), F.col("v").alias("component_id")
    ).union(edges.select("v", "v").distinct())
