"""Connected components of a link table, without gathering links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ugraph.session import LoopTable


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of ``links`` (``a``, ``b``) with the least id it is connected to.

    Returns ``id`` and ``component``.  Each round hangs every vertex below the
    least neighbour that it sees, first from the larger ends and then from the
    smaller, so that paths halve; rounds stop when only stars remain.  Minima
    are combined before the shuffle and joined back, so the centre of a huge
    star is never one group.  Every round is written as a table, so that the next
    is planned by its true size.
    """
    pairs = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct()
    table = LoopTable(links.sparkSession, "linked")
    pairs = table.put(pairs)
    size, before = _fingerprint(pairs), None
    while size != before:
        pairs = table.put(_hang(_hang(pairs, larger=True), larger=False))
        before, size = size, _fingerprint(pairs)
    return pairs.select(F.col("v").alias("id"), F.col("u").alias("component")).union(
        pairs.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct())


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (else the smaller) neighbours of each vertex with the least vertex around it."""
    down = pairs.select(F.col("v").alias("id"), F.col("u").alias("other"))
    around = down.union(pairs.select("u", "v")) if larger else down
    least = around.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    joined = around.join(least, "id")
    moved = joined.where("other > id" if larger else "other < id").select(F.col("other").alias("v"), F.col("least").alias("u"))
    if not larger:
        moved = moved.union(least.select("id", "least"))
    return moved.where("u < v").distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
