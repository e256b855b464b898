"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored


def _toward_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours to the least node that each node sees.

    With ``larger``, a node ties its larger neighbours to the least of its
    neighbours and itself; else it ties its smaller neighbours and itself to
    the least of these."""
    both = edges.union(edges.select("b", "a"))
    seen = both if larger else both.where("b < a")
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = seen.join(least, "a").where("b > a" if larger else "true").select(F.col("least").alias("a"), "b")
    if not larger:
        moved = moved.union(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the least node that it is connected with.

    Edges move until all of them start at a root (the alternating star method);
    the number of passes grows with the logarithm of the longest path.  Each
    pass is a minimum and a join by node, so that no node's neighbours meet in
    one group."""
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    print_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = None
    while (now := print_of(edges)) != before:
        before = now
        edges = stored(_toward_least(_toward_least(edges, True), False), "edges")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(edges.select("a", "a").distinct())
