"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import work_folder


def _written(df: DataFrame) -> DataFrame:
    """Write a round's edges to the shared checkpoint folder, so that lineage doesn't grow."""
    path = work_folder(df.sparkSession, "edges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a and b); the component is its smallest node.

    Large-star and small-star steps alternate: each links a node's neighbours to the smallest of
    them, first the greater neighbours, then the smaller ones. Paths shrink to stars in a number of
    rounds that grows with the logarithm of the longest path. Minima are aggregated before they are
    shuffled, and a node with very many neighbours is a skewed join side, which adaptive execution
    splits. Edges with a null end are ignored; loops give a node its own component.
    """
    nodes = edges.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    loops = nodes.filter("a = b").select("a")
    links = _written(
        nodes.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = _written(links)
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        inner = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _written(inner.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return found.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
