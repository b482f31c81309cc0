"""Edge validity and orientation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_probability(p: str | Column = "probability") -> Column:
    """True for a probability that is not null, not NaN and inside [0, 1]."""
    p = F.col(p) if isinstance(p, str) else p
    return p.isNotNull() & ~F.isnan(p) & (p >= 0.0) & (p <= 1.0)


def valid_edge(src: str = "src", dst: str = "dst", probability: str = "probability") -> Column:
    """True for a row that can be an edge: both ends present, no self-loop,
    and a valid probability.  False (never null) otherwise."""
    ok = (F.col(src).isNotNull() & F.col(dst).isNotNull()
          & (F.col(src) != F.col(dst)) & valid_probability(probability))
    return F.coalesce(ok, F.lit(False))


def low_end(src: str = "src", dst: str = "dst") -> Column:
    """The smaller endpoint of an undirected edge (both ends non-null)."""
    return F.least(F.col(src), F.col(dst))


def high_end(src: str = "src", dst: str = "dst") -> Column:
    """The larger endpoint of an undirected edge (both ends non-null)."""
    return F.greatest(F.col(src), F.col(dst))
