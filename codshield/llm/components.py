"""Connected components of an edge table, computed on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``node, root`` for each node of ``edges`` (columns ``a`` and ``b``): root is the component's smallest node.

    Alternates large-star and small-star steps: each links neighbours to the
    smallest node in sight, so the number of passes grows with the logarithm of the
    longest chain and the edge table never grows.  A minimum per node is a partial
    aggregate and the joins are split when a node has very many edges.  Each pass
    is checkpointed, which cuts the lineage and survives lost executors.
    """
    current = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .filter("u <> v").distinct().checkpoint()
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest(both), "u").filter("v > u") \
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        low = _lowest(large)
        small = large.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        current = small.union(low.select("u", F.col("low").alias("v"))).distinct().checkpoint()
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
