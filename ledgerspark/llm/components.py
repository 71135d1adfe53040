"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ledgerspark.llm.steps import written



def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    Links are replaced by links to ever smaller neighbours, first from the
    larger neighbours of each node, then from the smaller ones, until every
    component is a star around its root. That takes about as many rounds as
    the logarithm of the longest chain, and each round's table is written.
    """
    spark = links.sparkSession
    state = lambda e: tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .filter("u != v").distinct(), "links")
    now = state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        outer = (both.filter("v > u").join(least, F.col("u") == F.col("n"))
                 .select(F.col("v").alias("u"), F.least("m", "n").alias("v")).distinct())
        least = outer.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        inner = outer.join(least, F.col("u") == F.col("n"))
        edges = written(inner.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(
            F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").filter("u != v").distinct(),
            "links")
        before, now = now, state(edges)
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
