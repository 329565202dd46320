"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.scratch import written


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable ``id`` of every node: columns ``id, component``.

    ``links`` has the columns ``a, b`` in either direction; nulls and loops are
    ignored. Each step ties larger neighbours to the smallest one and then each
    node to its smallest smaller one, until only stars are left. That takes a
    number of steps of the order of the logarithm of the graph's size. No step
    gathers the neighbours of a node; a node of very many links is a skewed join
    key that adaptive execution splits.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = written(small.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        links = after
        sides = links.select(F.col("a").alias("id"), F.lit(1).alias("parents"), F.lit(0).alias("children")).union(
            links.select(F.col("b").alias("id"), F.lit(0).alias("parents"), F.lit(1).alias("children"))
        )
        sides = sides.groupBy("id").agg(F.sum("parents").alias("parents"), F.sum("children").alias("children"))
        if sides.where("parents > 1 or (parents > 0 and children > 0)").isEmpty():
            break
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
