"""Triangle label and score expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def triangle_label(a: str = "a", b: str = "b", c: str = "c") -> Column:
    """The label ``"a,b,c"`` of a triangle."""
    return F.concat_ws(",", F.col(a).cast("string"), F.col(b).cast("string"), F.col(c).cast("string"))


def triangle_score(p_ab: str = "p_ab", p_bc: str = "p_bc", p_ac: str = "p_ac") -> Column:
    """Probability that all three edges exist: ``(p_ab * p_bc) * p_ac``.

    The multiplication order is fixed so every enumeration strategy gives the
    same bits for the same triangle.
    """
    return (F.col(p_ab) * F.col(p_bc)) * F.col(p_ac)


def rank_order(probability: str = "probability", descending: bool = True) -> list[Column]:
    """Rank order: probability (descending by default), then a, b, c ascending."""
    p = F.col(probability).desc() if descending else F.col(probability).asc()
    return [p, F.col("a").asc(), F.col("b").asc(), F.col("c").asc()]
