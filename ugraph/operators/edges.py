"""Edge-table operators: orientation, cleaning and probability filters.

A *clean graph* has one row per undirected edge, ``src < dst``, with the
highest probability among that pair's valid rows.  Every triangle operator
expects a clean graph.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ugraph.functions.edges import high_end, low_end, valid_edge, valid_probability


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Put the smaller endpoint first on every row; keeps every row.

    Rows with a missing endpoint are returned as given.
    """
    both = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return edges.select(
        F.when(both, low_end()).otherwise(F.col("src")).alias("src"),
        F.when(both, high_end()).otherwise(F.col("dst")).alias("dst"),
        "probability")


def drop_self_loops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Remove rows whose two endpoints are equal; a missing endpoint is not a loop."""
    return edges.filter(F.col(src).isNull() | F.col(dst).isNull() | (F.col(src) != F.col(dst)))


def valid_oriented_rows(edges: DataFrame) -> DataFrame:
    """Valid rows only (see ``valid_edge``), oriented ``src < dst``; repeats kept."""
    return (edges.filter(valid_edge())
            .select(low_end().alias("src"), high_end().alias("dst"), "probability"))


def merge_repeats(rows: DataFrame) -> DataFrame:
    """Oriented rows -> each pair once, with its highest probability."""
    return rows.groupBy("src", "dst").agg(F.max("probability").alias("probability"))


def build_graph(edges: DataFrame, storage: StorageLevel | None = None,
                min_probability: float | None = None, strict: bool = False) -> DataFrame:
    """Raw edge rows -> clean graph.

    Drops rows with a missing endpoint, self-loops and probabilities that are
    null, NaN or outside [0, 1] *before* orienting, then keeps each unordered
    pair once with its highest probability.  The aggregation combines map-side,
    so repeated rows of a hot pair collapse before the shuffle.

    ``min_probability`` keeps only the edges whose probability is at least
    (``strict``: above) that value.  A pair's highest probability reaches the
    value exactly when one of its rows does, so the filter is applied to the
    rows, before the aggregation, where Parquet can skip data.
    """
    if min_probability is not None:
        lim = F.lit(float(min_probability))
        edges = edges.filter(F.col("probability") > lim if strict else F.col("probability") >= lim)
    graph = merge_repeats(valid_oriented_rows(edges))
    if storage is not None:
        graph = graph.persist(storage)
    return graph


def heavy_edges(graph: DataFrame, threshold: float) -> DataFrame:
    """Edges with ``probability >= threshold`` (inclusive)."""
    return graph.filter(F.col("probability") >= F.lit(float(threshold)))


def edges_above(graph: DataFrame, threshold: float) -> DataFrame:
    """Edges with ``probability > threshold`` (strict)."""
    return graph.filter(F.col("probability") > F.lit(float(threshold)))


def light_edges(graph: DataFrame, lower: float, upper: float) -> DataFrame:
    """Edges in the half-open band ``lower <= probability < upper``."""
    p = F.col("probability")
    return graph.filter((p >= F.lit(float(lower))) & (p < F.lit(float(upper))))


def edges_from_vertex(edges: DataFrame, vertex) -> DataFrame:
    """Rows whose *first* endpoint is ``vertex``, exactly as stored."""
    return edges.filter(F.col("src") == F.lit(vertex))


def union_edges(heavy: DataFrame, light: DataFrame) -> DataFrame:
    """UNION ALL of two disjoint edge sets, matched by column name."""
    return heavy.unionByName(light)


def edge_cleaning_report(edges: DataFrame) -> DataFrame:
    """How many raw rows each cleaning rule removes, and how many edges remain.

    Each row is charged to the first rule it fails: missing endpoint, bad
    probability, self-loop.  ``duplicates`` are valid rows beyond the first of
    their unordered pair.
    """
    null_end = F.col("src").isNull() | F.col("dst").isNull()
    bad_p = ~F.coalesce(valid_probability("probability"), F.lit(False))
    loop = F.col("src") == F.col("dst")
    cls = (F.when(null_end, F.lit("null_endpoint"))
           .when(bad_p, F.lit("bad_probability"))
           .when(loop, F.lit("self_loop"))
           .otherwise(F.lit("valid")))
    tagged = edges.select(cls.alias("cls"), "src", "dst")
    # Per pair: row count; per class: row count.  Valid pairs are counted
    # after a map-side combined group-by, never by shipping rows whole.
    pairs = (tagged.filter(F.col("cls") == "valid")
             .groupBy(low_end().alias("lo"), high_end().alias("hi"))
             .agg(F.count("*").alias("n")))
    pair_stats = pairs.agg(F.count("*").alias("edges"), F.coalesce(F.sum("n"), F.lit(0)).alias("valid_rows"))
    class_stats = tagged.agg(
        F.count("*").alias("input_rows"),
        F.count_if(F.col("cls") == "null_endpoint").alias("null_endpoint"),
        F.count_if(F.col("cls") == "bad_probability").alias("bad_probability"),
        F.count_if(F.col("cls") == "self_loop").alias("self_loop"))
    # Both sides are single-row aggregates.
    return class_stats.crossJoin(pair_stats).select(
        "input_rows", "null_endpoint", "bad_probability", "self_loop",
        (F.col("valid_rows") - F.col("edges")).alias("duplicates"),
        "edges")


def conflicting_edge_rows(edges: DataFrame) -> DataFrame:
    """Unordered pairs whose valid rows carry at least two distinct probabilities."""
    return (valid_oriented_rows(edges)
            .groupBy("src", "dst")
            .agg(F.count("*").alias("rows"),
                 F.min("probability").alias("low"),
                 F.max("probability").alias("high"))
            .filter(F.col("low") < F.col("high")))
