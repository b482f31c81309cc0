"""How far the triangle count of a random world strays from its mean, exactly.

The variance is the sum of the triangles' own variances and the covariances of
all pairs that depend on each other.  Two different triangles share one edge or
none, and only those that share one do.  For triangles at an edge of probability
p whose other two edges have products q and q', the covariance is p (1 - p) q q'.
Summed over all pairs at the edge that is p (1 - p) ((sum of q)^2 - sum of q^2), so
each edge needs two sums and no pair is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ugraph.operators.triangles import find_triangles


def triangle_count_spread(graph: DataFrame) -> DataFrame:
    """One row: ``expected_triangles`` and ``stddev_triangles``; both 0 without triangles."""
    at_edge = F.explode(F.array(*(
        F.struct(F.col(x).alias("x"), F.col(y).alias("y"), F.col(p).alias("p"), (F.col(q) * F.col(r)).alias("q"),
                 own.alias("own"))
        # Each triangle counts itself at one of its edges.
        for x, y, p, q, r, own in (("a", "b", "p_ab", "p_bc", "p_ac", F.col("probability")),
                                   ("b", "c", "p_bc", "p_ab", "p_ac", F.lit(0.0)),
                                   ("a", "c", "p_ac", "p_ab", "p_bc", F.lit(0.0))))))
    edges = (find_triangles(graph).select(at_edge.alias("e")).select("e.*").groupBy("x", "y")
             .agg(F.first("p").alias("p"), F.sum("q").alias("q"), F.sum(F.col("q") * F.col("q")).alias("squares"),
                  F.sum("own").alias("mean"), F.sum(F.col("own") * (1 - F.col("own"))).alias("alone")))
    pairs = F.greatest(F.col("q") * F.col("q") - F.col("squares"), F.lit(0.0))
    return edges.agg(F.coalesce(F.sum("mean"), F.lit(0.0)).alias("expected_triangles"),
                     F.sqrt(F.coalesce(F.sum(F.col("alone") + F.col("p") * (1 - F.col("p")) * pairs), F.lit(0.0)))
                     .alias("stddev_triangles"))
