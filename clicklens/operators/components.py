"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.sources.shared import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    A component's label is its smallest node. Edges have no direction; loops and
    repeated edges are allowed.

    Every round replaces edges by edges to smaller nodes until each component is
    a star around its smallest node ("large-star" and "small-star", Kiveris et
    al., 2014). The longest path shrinks by a factor each round, so the rounds
    grow with its logarithm; the loop ends only when nothing changes. Each step
    is a ``min`` per node and a join, and no node's neighbours are gathered.
    """

    def links(df: DataFrame) -> DataFrame:
        return df.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def to_smallest(neighbours: DataFrame) -> DataFrame:
        smallest = neighbours.groupBy("u").agg(F.min("v").alias("m"))
        return neighbours.join(smallest, "u").withColumn("m", F.least("u", "m"))

    edges = edges.where("a is not null and b is not null")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current = materialize(links(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), "components")
    state = None
    while True:
        new = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = links(to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        ends = F.explode(F.array("u", "v")).alias("u")
        current = materialize(links(to_smallest(larger).select(ends, F.col("m").alias("v"))), "components")
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))
