"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; a component's id is its smallest node.

    `links` has two long columns, a and b.  Each turn hangs every node's larger
    neighbours on its smallest neighbour, then its smaller ones, until nothing
    moves; the number of turns grows with the logarithm of the longest chain.
    Minima are combined before they are shuffled and no node's neighbours are
    ever gathered.  Every turn is written to shared storage.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, last = materialize(edges, "links"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last or not mark[0]:
            # Every node now hangs on its component's smallest, which hangs on none.
            smallest = edges.select("b").distinct()
            return edges.toDF("node", "component").union(smallest.select("b", F.col("b").alias("component")))
        last = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(small.filter("a <> b").distinct(), "links")
