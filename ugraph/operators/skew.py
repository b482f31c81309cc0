"""Joining a value of each key onto rows in which some keys are very frequent.

A plain shuffle join sends all rows of a key to one task, so a vertex that
stands in a tenth of all edges would hold that task back.  Frequent keys are few
by definition: at most ``rows / limit`` keys have more than ``limit`` rows.
Their values are broadcast, and their rows stay spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is frequent when it has more than this share of the rows, so at most 1,000 keys are.
FREQUENT_SHARE = 1e-3


def attach_values(rows: DataFrame, values: DataFrame, key: str, frequent: Column, how: str = "left") -> DataFrame:
    """``rows`` with the other columns of ``values``, which holds each ``key`` once.

    ``frequent`` is a condition on ``values`` that marks the keys of very many
    rows; it must hold for a bounded number of keys, as these are broadcast.
    With ``how="inner"`` rows without a value are dropped.
    """
    names = [c for c in values.columns if c != key]
    value = F.struct(*names)
    frequent = F.coalesce(frequent, F.lit(False))
    few = values.where(frequent).select(key, value.alias("_few"))
    # Always 0, but computed from the key: a plain 0 would be taken out of the join's keys, and the rows not be spread.
    zero = F.pmod(F.hash(key), F.lit(1)).alias("_spread")
    many = values.where(~frequent).select(key, zero, value.alias("_many"))
    # Rows that have their value already get a spread number, so that they do not meet in one task.
    spread = F.when(F.col("_few").isNull(), 0).otherwise(F.pmod(F.hash(*rows.columns), F.lit(1 << 20)) + 1)
    joined = (rows.join(F.broadcast(few), key, "left").withColumn("_spread", spread)
              .join(many, [key, "_spread"], "left").withColumn("_value", F.coalesce("_few", "_many")))
    if how == "inner":
        joined = joined.where(F.col("_value").isNotNull())
    return joined.select(*rows.columns, *(F.col("_value")[n].alias(n) for n in names))
