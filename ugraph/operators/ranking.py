"""Top-k, bottom-k and full ranking of triangles and edges.

Rank order is ``probability DESC, a, b, c``: a total order, so every answer
is deterministic.  ``top_k`` plans as Spark's TakeOrderedAndProject: each
partition keeps its own best ``k`` rows and only those reach the final merge,
so the shuffle carries ``k`` rows per partition whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ugraph.functions.triangles import rank_order, triangle_label
from ugraph.session import ensure_checkpoint_dir


# Above this k the answer is ranked by a distributed sort instead of
# TakeOrderedAndProject, whose per-task buffer and final single-task merge
# hold k rows in memory.
LARGE_K = 100_000


def _check_k(k: int) -> int:
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, not {k!r}")
    return k


def ranked(top: DataFrame, descending: bool = True) -> DataFrame:
    """Number an already-limited triangle set (at most k rows) in rank order.

    The window has no partition key, so it is only ever used on a frame whose
    size is bounded by k.
    """
    w = Window.orderBy(*rank_order(descending=descending))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "a", "b", "c", triangle_label().alias("triangle"), "probability")


def top_k_triangles(triangles: DataFrame, k: int, large_k: int = LARGE_K) -> DataFrame:
    """The k most probable triangles, ranked from 1; all of them if fewer.

    For ``k`` above ``large_k`` the triangles are ranked by ``rank_all`` (a
    range-partitioned sort that spills) and cut at k, so no task ever holds
    k rows.
    """
    _check_k(k)
    if k > large_k:
        r = rank_all(triangles)
        return r.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
    return ranked(triangles.orderBy(*rank_order()).limit(k))


def bottom_k_triangles(triangles: DataFrame, k: int, large_k: int = LARGE_K) -> DataFrame:
    """The k least probable triangles (probability ascending, then a, b, c)."""
    _check_k(k)
    if k > large_k:
        r = rank_all(triangles, descending=False)
        return r.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
    return ranked(triangles.orderBy(*rank_order(descending=False)).limit(k), descending=False)


def merge_top_k(new: DataFrame, known: DataFrame, k: int, large_k: int = LARGE_K) -> DataFrame:
    """UNION ALL of two triangle sets, re-ranked to k.

    Both inputs need ``a, b, c, probability``; extra columns are dropped.
    """
    _check_k(k)
    cols = ["a", "b", "c", "probability"]
    return top_k_triangles(new.select(*cols).unionByName(known.select(*cols)), k, large_k)


GROUP_PARTS = 32


def best_of_groups(triangles: DataFrame, group: str, k: int) -> DataFrame:
    """The rows of the k most probable triangles of each ``group``, with their ``rank`` from 1.

    A group is ranked in ``GROUP_PARTS`` parts first, and only the k best of
    each part are ranked together.  So whatever k is, no task sorts all
    triangles of a large group.
    """
    _check_k(k)
    best = triangles.withColumn("part", F.pmod(F.xxhash64("a", "b", "c"), F.lit(GROUP_PARTS)))
    for keys in ([group, "part"], [group]):
        w = Window.partitionBy(*keys).orderBy(*rank_order())
        best = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return best.drop("part").withColumn("rank", F.col("rank").cast("int"))


def top_k_per_group(triangles: DataFrame, group: str, k: int) -> DataFrame:
    """The k most probable triangles of each ``group``, ranked from 1 in each: ``group``, then as ``top_k_triangles``."""
    return best_of_groups(triangles, group, k).select(group, "rank", "a", "b", "c", triangle_label().alias("triangle"), "probability")


def top_edges(graph: DataFrame, n: int = 2) -> DataFrame:
    """The n most probable edges (ties broken by src, dst), ranked from 1."""
    _check_k(n)
    order = [F.col("probability").desc(), F.col("src").asc(), F.col("dst").asc()]
    top = graph.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "src", "dst", "probability")


def rank_all(triangles: DataFrame, descending: bool = True) -> DataFrame:
    """Rank every triangle (rank from 1, BIGINT) without a single-task window.

    The triangles are range-partitioned and sorted in rank order; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits, row number in the lower ones).  The
    sorted rows are checkpointed to the session's checkpoint folder so the
    partitioning is fixed, the per-partition counts (one row per partition)
    give each partition's offset, and a broadcast join of those offsets
    turns positions into global ranks.  Needs a checkpoint folder.
    """
    ordered = (triangles.orderBy(*rank_order(descending=descending))
               .select("a", "b", "c", "probability",
                       F.spark_partition_id().alias("part"),
                       F.monotonically_increasing_id().alias("pos")))
    ensure_checkpoint_dir(triangles.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition: a small side of proven size.
    offsets = F.broadcast(counts.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    within = F.col("pos") - F.shiftleft(F.col("part").cast("bigint"), 33)
    return (ordered.join(offsets, "part")
            .select((F.col("before") + within + 1).cast("bigint").alias("rank"),
                    "a", "b", "c", triangle_label().alias("triangle"), "probability"))
