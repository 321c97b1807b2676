"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Components of an undirected graph: (node, component), labelled by the smallest node.

    Alternates two steps until no edge changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours and itself.  Paths shrink by a factor in
    every round, so a long chain needs few rounds.  Smallest neighbours are aggregated
    before they are joined, so a node with very many edges is not gathered in one task.
    """
    a, b = F.greatest(src, dst), F.least(src, dst)
    links = stored(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
                   .select(a.alias("a"), b.alias("b")).distinct(), "component-links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = links.where("a != b")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.a", "e.b").where("a != b").distinct(), "component-links")
    return nodes.join(links.select(F.col("a").alias("node"), "b"), "node", "left") \
        .select("node", F.coalesce("b", "node").alias("component"))
