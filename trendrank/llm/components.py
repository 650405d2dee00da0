"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.storage import checkpoint


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _point_at_least(links: DataFrame, neighbours: DataFrame, onto_self: bool) -> DataFrame:
    """Links every node's neighbours to the least node among them and itself. The least
    neighbour is aggregated before it is joined back, so a node with very many neighbours
    is never gathered in one place."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if onto_self:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where the component is the
    smallest node that can be reached. Direction, repeats and self-links do not matter; a
    null end makes a link void.

    Each pass links every node's larger neighbours to its smallest one, then does the same
    for its smaller neighbours. This keeps components whole, never adds links and ends in
    one star around the smallest node of each component after a number of passes that
    grows with the logarithm of the graph. Passes are cut by reliable checkpoints.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = links.where("a = b").select("a", "b")
    links = checkpoint(links.where("a > b").distinct().union(alone.distinct()))
    stars = links.where("a > b")
    before = None
    while True:
        both = _both_ways(stars)
        larger = _point_at_least(both.where("b > a"), both, onto_self=True)
        stars = checkpoint(_point_at_least(larger, larger, onto_self=True))
        now = tuple(
            stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()  # one row
        )
        if now == before:
            break
        before = now
    found = stars.union(stars.select(F.col("b").alias("a"), "b")).union(links.where("a = b"))
    return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
