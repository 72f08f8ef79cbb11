"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.scratch import stored


def _all_at_roots(edges: DataFrame) -> bool:
    """Whether each larger id has one edge only, to an id without an edge to a smaller one."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    return (ends.groupBy("end.id").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
            .where("up > 1 OR up = 1 AND down = 1").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id that an edge (a, b) names.

    Alternates two steps until all edges lead to such an id: each node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    number of rounds grows with the logarithm of the graph's size. `edges` is read
    more than once, so it should be stored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Now every edge leads from a larger to a smaller id.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "edges")
        if _all_at_roots(edges):
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
