"""Connected components of links between ids, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.common import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink every id's neighbours (the larger, or the smaller and itself) to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .unionByName(least.select("a", F.col("least").alias("b"))))
    return out.where("a > b").distinct()


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``id`` and the smallest id it reaches, ``component_id``, for every linked id but the smallest ones.

    Each round hangs neighbours on smaller ids in turn, larger neighbours first,
    until every component is a star around its smallest id; the number of rounds
    grows with the logarithm of a component's size. Neighbours are never gathered
    in one row: only minima are grouped.
    """
    a, b = F.col(first), F.col(second)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while True:
        edges = saved(_star(_star(edges, True), False), "stars")
        # In a star, an id hangs on one other, and nothing hangs on it.
        roles = edges.select(F.col("a").alias("id"), F.lit(1).alias("hangs")).unionByName(
            edges.select(F.col("b").alias("id"), F.lit(0).alias("hangs")))
        uses = roles.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.count_if(F.col("hangs") == 0).alias("holds"))
        if uses.where("hangs > 1 or (hangs = 1 and holds > 0)").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
