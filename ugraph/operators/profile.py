"""Graph profiles: vertices, degrees, histograms, fits and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ugraph.functions.edges import valid_edge
from ugraph.functions.histogram import bin_index, bin_lower, bin_upper
from ugraph.operators.ranking import top_k_per_group
from ugraph.operators.triangles import find_triangles, hub_oriented, pair_out_edges, triangle_count, vertex_degrees
from ugraph.session import ensure_checkpoint_dir


def vertices(graph: DataFrame) -> DataFrame:
    """Distinct endpoints of the graph as ``id``."""
    return graph.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def degrees(graph: DataFrame) -> DataFrame:
    """Undirected, unweighted degree per vertex of a clean graph."""
    return vertex_degrees(graph)


def top_degree_vertices(graph: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-degree vertices with their share of all edges."""
    if n < 1:
        raise ValueError("n must be >= 1")
    order = [F.col("degree").desc(), F.col("id").asc()]
    top = degrees(graph).orderBy(*order).limit(n)
    edges = graph.agg(F.count("*").alias("edges"))
    # ``edges`` is a one-row aggregate.
    return (top.crossJoin(F.broadcast(edges))
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "id", "degree", (F.col("degree") / F.col("edges")).alias("share")))


def histogram(values: DataFrame, column: str, bins: int, count_name: str) -> DataFrame:
    """Equal-width histogram of ``column`` over its observed [min, max].

    One row per non-empty bin: bin, lower, upper and the count.  The range is
    a one-row aggregate joined to every value; the counts combine map-side.
    """
    if bins < 1:
        raise ValueError("bins must be >= 1")
    x = F.col(column)
    rng = values.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    binned = (values.select(x).crossJoin(F.broadcast(rng))
              .select(bin_index(x, lo, hi, bins).alias("bin"), "_lo", "_hi"))
    counts = binned.groupBy("bin", "_lo", "_hi").agg(F.count("*").alias(count_name))
    b = F.col("bin")
    return counts.select("bin", bin_lower(b, lo, hi, bins).alias("lower"),
                         bin_upper(b, lo, hi, bins).alias("upper"), count_name)


def degree_histogram(graph: DataFrame, bins: int = 100) -> DataFrame:
    return histogram(degrees(graph), "degree", bins, "vertices")


def probability_histogram(graph: DataFrame, bins: int = 100) -> DataFrame:
    return histogram(graph, "probability", bins, "edges")


def triangle_probability_histogram(graph: DataFrame, bins: int = 100) -> DataFrame:
    """Histogram of the triangles' scores, which are kept once for the range and the counts."""
    ensure_checkpoint_dir(graph.sparkSession)
    scores = find_triangles(graph).select("probability").checkpoint()
    return histogram(scores, "probability", bins, "triangles")


def graph_summary(edges: DataFrame) -> DataFrame:
    """Rows, vertices, distinct undirected pairs and self-loops of a raw edge list.

    Vertices and pairs are counted over rows with both endpoints present; a
    self-loop is a pair of its own.  Distinct counts are exact.
    """
    both = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    rows = edges.agg(F.count("*").alias("input_rows"))
    loops = both.agg(F.count_if(F.col("src") == F.col("dst")).alias("self_loops"))
    verts = (both.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
             .agg(F.count("*").alias("vertices")))
    pairs = (both.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).distinct()
             .agg(F.count("*").alias("edges")))
    # All four are one-row aggregates.
    return (rows.crossJoin(verts).crossJoin(pairs).crossJoin(loops)
            .select("input_rows", "vertices", "edges", "self_loops"))


def probability_distribution_fit(graph: DataFrame) -> DataFrame:
    """Moments and the power-function exponent of the edge probabilities.

    ``power_exponent`` is the maximum-likelihood ``a`` of density
    ``a * x^(a-1)`` on (0, 1]: ``-n / sum(ln x)`` over edges with x > 0.
    """
    p = F.col("probability")
    pos = F.when(p > 0, p)
    s = graph.agg(F.count("*").alias("edges"), F.avg(p).alias("mean"),
                  F.stddev_pop(p).alias("stddev"),
                  F.count(pos).alias("_n"), F.sum(F.log(pos)).alias("_s"))
    return s.select("edges", "mean", "stddev",
                    F.when((F.col("_n") > 0) & (F.col("_s") != 0), -F.col("_n") / F.col("_s"))
                    .alias("power_exponent"))


def approx_distinct_vertices(raw_edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the vertex count of the clean graph.

    The clean graph's vertices are exactly the endpoints of valid rows, so no
    deduplication shuffle is needed; each task keeps one sketch of a few
    tens of kilobytes.
    """
    ends = raw_edges.filter(valid_edge()).select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("double").alias("vertices_estimate"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_probability_quantiles(graph: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate edge-probability quantiles (rank error at most n / accuracy)."""
    qs = [float(q) for q in quantiles]
    row = graph.agg(F.percentile_approx("probability", qs, accuracy).alias("v"))
    return (row.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
                       .alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.value").alias("value")))


def expected_triangle_count(graph: DataFrame) -> DataFrame:
    """Triangle count and the expected number of triangles (sum of scores)."""
    t = find_triangles(graph)
    return t.agg(F.count("*").alias("triangles"),
                 F.coalesce(F.sum("probability"), F.lit(0.0)).alias("expected_triangles"))


TENTHS = tuple(x / 10 for x in range(9, -1, -1))


def triangles_per_threshold(graph: DataFrame, thresholds=TENTHS) -> DataFrame:
    """Triangles whose three edges all reach each threshold, in one enumeration.

    A triangle survives threshold t exactly when its weakest edge is >= t, so
    one pass over the triangles counts every threshold at once.
    """
    t = find_triangles(graph).select(F.least("p_ab", "p_bc", "p_ac").alias("weakest"))
    counts = t.agg(*[F.count_if(F.col("weakest") >= F.lit(float(x))).alias(f"t{i}")
                     for i, x in enumerate(thresholds)])
    pairs = F.array(*[F.struct(F.lit(float(x)).alias("threshold"), F.col(f"t{i}").alias("triangles"))
                      for i, x in enumerate(thresholds)])
    return (counts.select(F.explode(pairs).alias("s"))
            .select(F.col("s.threshold").alias("threshold"), F.col("s.triangles").cast("bigint").alias("triangles")))


def approx_triangle_count(graph: DataFrame, relative_error: float = 0.05, seed: int = 7) -> DataFrame:
    """Estimate the triangle count by sampling the vertices wedges are rooted at.

    Under the hub orientation every triangle is counted once, at its
    lowest-ranked vertex.  Roots are kept with rate ``q`` by a hash of the
    vertex id, only the kept roots' wedges are formed and closed, and the
    closed count is divided by ``q``.  The estimate's variance depends on how
    evenly the roots share the triangles, for which their wedge counts stand
    in; ``q`` is set so that ``relative_error`` is four standard deviations.
    """
    o = hub_oriented(graph, "probability")
    wedges = F.col("m") * (F.col("m") - 1) / 2
    total, squares = (o.groupBy("u").agg(F.count("*").alias("m"))
                      .agg(F.coalesce(F.sum(wedges), F.lit(0.0)), F.coalesce(F.sum(wedges * wedges), F.lit(0.0))).first())
    rate = 1 / (1 + (relative_error / 4) ** 2 * total ** 2 / squares) if squares else 1.0
    # A 31-bit hash of the root id, compared with the rate.
    keep = (F.abs(F.xxhash64(F.col("u"), F.lit(seed))) % F.lit(1 << 31)) < F.lit(int(rate * (1 << 31)))
    roots = o.filter(keep)
    closing = o.select(F.col("u").alias("v1"), F.col("v").alias("v2"))
    closed = pair_out_edges(roots, "probability").join(closing, ["v1", "v2"])
    return closed.agg((F.count("*") / F.lit(rate)).alias("triangles_estimate"))


def expected_degrees(graph: DataFrame) -> DataFrame:
    """Per vertex: degree and expected degree (sum of its edge probabilities)."""
    ends = graph.select(F.explode(F.array(F.struct(F.col("src").alias("id"), "probability"),
                                          F.struct(F.col("dst").alias("id"), "probability"))).alias("e"))
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.count("*").alias("degree"), F.sum("e.probability").alias("expected_degree"))


def edge_triangle_support(graph: DataFrame) -> DataFrame:
    """Per edge of the graph: triangles containing it and their expected number.

    Edges in no triangle have 0 and 0.0.  Each triangle contributes to its
    three edges; the counts combine map-side before the shuffle.
    """
    t = find_triangles(graph)
    per = (t.select(F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                      F.struct(F.col("b").alias("src"), F.col("c").alias("dst")),
                                      F.struct(F.col("a").alias("src"), F.col("c").alias("dst")))).alias("e"),
                    "probability")
           .groupBy(F.col("e.src").alias("src"), F.col("e.dst").alias("dst"))
           .agg(F.count("*").alias("triangles"), F.sum("probability").alias("expected_triangles")))
    return (graph.join(per, ["src", "dst"], "left")
            .select("src", "dst", "probability",
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    F.coalesce("expected_triangles", F.lit(0.0)).alias("expected_triangles")))


def vertex_best_triangle(graph: DataFrame) -> DataFrame:
    """Per vertex in at least one triangle: its most probable triangle.

    Ties go to the smallest ``(a, b, c)``.  The choice is a plain aggregate
    (``min`` of ``(-probability, a, b, c)``), so it combines map-side and a
    vertex in many triangles never gathers them in one place.
    """
    t = find_triangles(graph)
    key = F.struct((-F.col("probability")).alias("neg"), F.col("a"), F.col("b"), F.col("c"),
                   F.col("probability"))
    best = (t.select(F.explode(F.array("a", "b", "c")).alias("id"), key.alias("k"))
            .groupBy("id").agg(F.min("k").alias("k")))
    return best.select("id", F.col("k.a").alias("a"), F.col("k.b").alias("b"), F.col("k.c").alias("c"),
                       F.concat_ws(",", F.col("k.a").cast("string"), F.col("k.b").cast("string"),
                                   F.col("k.c").cast("string")).alias("triangle"),
                       F.col("k.probability").alias("probability"))


def top_k_per_vertex(graph: DataFrame, k: int = 3) -> DataFrame:
    """The k most probable triangles through each vertex, ranked from 1 per vertex."""
    through = find_triangles(graph).select(F.explode(F.array("a", "b", "c")).alias("id"), "a", "b", "c", "probability")
    return top_k_per_group(through, "id", k)


def expected_triangles_per_threshold(graph: DataFrame, thresholds=TENTHS) -> DataFrame:
    """Expected number of triangles whose edges all reach each threshold, and its share of the whole.

    Chooses a start threshold by expected mass rather than by count.  One
    enumeration serves all thresholds.
    """
    t = find_triangles(graph).select(F.least("p_ab", "p_bc", "p_ac").alias("weakest"), "probability")
    everything = F.sum("probability")
    sums = t.agg(F.array(*[F.struct(
        F.lit(float(x)).alias("threshold"),
        F.coalesce(F.sum(F.when(F.col("weakest") >= float(x), F.col("probability"))), F.lit(0.0)).alias("expected_triangles"))
        for x in thresholds]).alias("rungs"), everything.alias("everything"))
    return (sums.select(F.explode("rungs").alias("r"), "everything")
            .select("r.threshold", "r.expected_triangles",
                    F.when(F.col("everything") > 0, F.col("r.expected_triangles") / F.col("everything")).alias("share")))
