"""Reproducible edge probabilities derived from a hash of the edge.

A draw ``u_d`` for edge ``(src, dst)`` is the first 32 bits of
``md5("seed:d:src:dst")`` read as an unsigned integer, plus one half, over
2^32.  It lies strictly inside (0, 1), does not depend on partitioning, and
any engine with MD5 can recompute it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hashed_uniform(seed: int, draw: int, src: str = "src", dst: str = "dst") -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(str(draw)),
                       F.col(src).cast("string"), F.col(dst).cast("string"))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint").cast("double")
    return (word + F.lit(0.5)) / F.lit(TWO_POW_32)


def clamp_unit(v: Column) -> Column:
    """Values outside [0, 1] become 0 (values above 1 too, not 1)."""
    return F.when((v >= 0.0) & (v <= 1.0), v).otherwise(F.lit(0.0))


def uniform_probability(seed: int = 42, src: str = "src", dst: str = "dst") -> Column:
    return hashed_uniform(seed, 1, src, dst)


def normal_probability(seed: int = 42, mean: float = 0.5, stddev: float = 0.1,
                       src: str = "src", dst: str = "dst") -> Column:
    """Box-Muller normal draw from two hashed uniforms, clamped as above."""
    u1 = hashed_uniform(seed, 1, src, dst)
    u2 = hashed_uniform(seed, 2, src, dst)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return clamp_unit(F.lit(mean) + F.lit(stddev) * z)


def power_law_probability(seed: int = 42, a: float = 0.7, src: str = "src", dst: str = "dst") -> Column:
    """Power-function draw with density ``a * x^(a-1)`` on [0, 1] (inverse CDF)."""
    return clamp_unit(F.pow(hashed_uniform(seed, 1, src, dst), F.lit(1.0 / a)))


DISTRIBUTIONS = ("uniform", "normal", "power_law")


def distribution_probability(name: str, seed: int = 42, src: str = "src", dst: str = "dst") -> Column:
    if name == "uniform":
        return uniform_probability(seed, src, dst)
    if name == "normal":
        return normal_probability(seed, src=src, dst=dst)
    if name == "power_law":
        return power_law_probability(seed, src=src, dst=dst)
    raise ValueError(f"unknown distribution {name!r}")
