"""Equal-width histogram bin expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """``min(floor((x - lo) * bins / (hi - lo)), bins - 1)``; 0 when ``hi = lo``.

    The last bin is closed, so the maximum falls into bin ``bins - 1``.
    """
    raw = F.floor((x - lo) * F.lit(float(bins)) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def bin_lower(b: Column, lo: Column, hi: Column, bins: int) -> Column:
    return lo + b * (hi - lo) / F.lit(float(bins))


def bin_upper(b: Column, lo: Column, hi: Column, bins: int) -> Column:
    return lo + (b + F.lit(1)) * (hi - lo) / F.lit(float(bins))
