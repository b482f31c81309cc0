"""Turning a plain edge list into uncertain graphs.

Probabilities come from a hash of the seed and the canonical edge (see
``ugraph.functions.probability``), so they are reproducible and do not
depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ugraph.functions.probability import (
    DISTRIBUTIONS,
    distribution_probability,
    normal_probability,
    power_law_probability,
    uniform_probability,
)


def plain_graph(plain: DataFrame) -> DataFrame:
    """``node_1, node_2`` rows -> distinct undirected pairs ``src < dst``, no loops."""
    return (plain.filter(F.col("node_1").isNotNull() & F.col("node_2").isNotNull()
                         & (F.col("node_1") != F.col("node_2")))
            .select(F.least("node_1", "node_2").alias("src"), F.greatest("node_1", "node_2").alias("dst"))
            .distinct())


def assign_uniform(edges: DataFrame, seed: int = 42) -> DataFrame:
    return edges.select("src", "dst", uniform_probability(seed).alias("probability"))


def assign_normal(edges: DataFrame, seed: int = 42, mean: float = 0.5, stddev: float = 0.1) -> DataFrame:
    """Normal probabilities; values below 0 *and above 1* both become 0."""
    return edges.select("src", "dst", normal_probability(seed, mean, stddev).alias("probability"))


def assign_power_law(edges: DataFrame, seed: int = 42, a: float = 0.7) -> DataFrame:
    """Power-function probabilities with density ``a * x^(a-1)`` on [0, 1]."""
    return edges.select("src", "dst", power_law_probability(seed, a).alias("probability"))


def uncertain_graphs(edges: DataFrame, seed: int = 42, distributions=DISTRIBUTIONS) -> DataFrame:
    """One row per (distribution, edge): ``distribution, src, dst, probability``."""
    tagged = edges.select(F.explode(F.array(*[F.lit(d) for d in distributions])).alias("distribution"),
                          "src", "dst")
    prob = F.lit(None).cast("double")
    for d in distributions:
        prob = F.when(F.col("distribution") == d, distribution_probability(d, seed)).otherwise(prob)
    return tagged.select("distribution", "src", "dst", prob.alias("probability"))


def edges_with_all_distributions(edges: DataFrame, seed: int = 42, distributions=DISTRIBUTIONS) -> DataFrame:
    """One row per edge with a struct of its probability under every distribution."""
    return edges.select("src", "dst", F.struct(*[distribution_probability(d, seed).alias(d)
                                                 for d in distributions]).alias("probability"))
