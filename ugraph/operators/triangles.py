"""Triangle enumeration on a clean graph, by joins only.

Three strategies give the same rows:

* ``find_triangles`` -- wedge join plus closing join on a *hub-ordered*
  orientation of the graph.  A hub is a vertex of degree above
  ``sqrt(m)`` (m edges); each edge points from its endpoint of lower rank
  ``(is_hub, id)`` to the higher one.  A non-hub then has at most
  ``sqrt(m)`` out-edges and a hub at most the number of hubs (``2 sqrt(m)``),
  so the wedges number O(m^1.5) however skewed the degrees are (the bound
  of Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last
  Reducer", WWW 2011).  The hub set has a proven size bound, so it is
  broadcast and orienting the edges needs no shuffle.  Ids are sorted back
  into ``a < b < c`` before scoring.  A vertex with more than ``BLOCK``
  out-neighbours has them cut into blocks, and each pair of blocks is joined
  under a key of its own, so no task forms all wedges of a vertex.
* ``wedges`` + ``close_wedges`` -- the same two joins on the id orientation,
  with the wedges exposed as a table of their own, for wedges already at hand.
* ``triangles_by_adjacency`` -- neighbour lists per vertex, intersected per edge.

Every output row carries ``a < b < c`` (in the id column's own order), the
three edge probabilities and the score ``(p_ab * p_bc) * p_ac``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ugraph.functions.triangles import triangle_label, triangle_score
from ugraph.operators.skew import FREQUENT_SHARE

#: Neighbours of a vertex that meet in one task.
BLOCK = 1024
#: Vertices that may have more; they are broadcast, so blocks grow before this number is passed.
MAX_SPLIT = 1 << 22


def vertex_degrees(graph: DataFrame) -> DataFrame:
    """Degree of every vertex of a clean graph: ``id, degree``."""
    return (graph.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count("*").alias("degree")))


def frequent_ends(ends: DataFrame) -> DataFrame:
    """How often each ``id`` stands in ``ends``: ``id, n``, and ``total``, the number of rows.

    One rollup gives every count and, in its grand-total row, the total.
    """
    r = ends.rollup("id").agg(F.count("*").alias("n"), F.grouping("id").alias("total_row"))
    total = r.filter(F.col("total_row") == 1).select(F.col("n").alias("total"))
    # ``total`` is one row.
    return r.filter(F.col("total_row") == 0).crossJoin(F.broadcast(total)).select("id", "n", "total")


def block_size(edges: Column) -> Column:
    """How many neighbours of a vertex meet in one task at most: ``BLOCK``, or more once too many vertices have that many."""
    return F.greatest(F.lit(BLOCK), 2 * edges / MAX_SPLIT)


def hubs(graph: DataFrame) -> DataFrame:
    """Vertices of high degree: ``id``, whether it is a ``hub`` (degree above ``sqrt(m)``), and ``parts``.

    ``parts`` is the number of blocks into which its out-neighbours are cut.  At
    most ``2 sqrt(m)`` vertices are hubs and at most ``MAX_SPLIT`` others need
    cutting, which bounds the size of this table whatever the graph looks like.
    """
    m = F.col("total") / 2
    out = F.least(F.col("n"), 2 * F.sqrt(m))
    return (frequent_ends(graph.select(F.explode(F.array("src", "dst")).alias("id")))
            .filter(F.col("n") > F.least(F.sqrt(m), block_size(m)))
            .select("id", (F.col("n") > F.sqrt(m)).alias("hub"), F.ceil(out / block_size(m)).cast("int").alias("parts")))


def hub_oriented(graph: DataFrame, payload: str = "probability", hub_table: DataFrame | None = None) -> DataFrame:
    """Orient each edge from its lower-ranked to its higher-ranked endpoint.

    Rank is ``(is_hub, id)``.  Returns ``u, v, hv, parts, <payload>`` with
    ``hv`` the hub flag of ``v``, which the wedge ordering needs, and ``parts``
    the number of blocks of ``u``.  The hub table is broadcast (its size is
    bounded), so the edges are oriented where they lie.

    ``hub_table`` may be the hubs of a larger graph that contains this one:
    degrees only shrink in a subgraph, so the bounds still hold, and a
    search over many subgraphs computes the hubs once.
    """
    table = hubs(graph) if hub_table is None else hub_table
    ends = {end: F.broadcast(table.select(F.col("id").alias(end), F.struct("hub", "parts").alias(f"_{end}")))
            for end in ("src", "dst")}
    g = graph.join(ends["src"], "src", "left").join(ends["dst"], "dst", "left")
    h_src, h_dst = (F.coalesce(F.col(f"_{end}.hub"), F.lit(False)) for end in ends)
    # src < dst on every row, so src comes first unless only src is a hub.
    src_first = ~(h_src & ~h_dst)
    return g.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.when(src_first, h_dst).otherwise(h_src).alias("hv"),
        F.coalesce(F.when(src_first, F.col("_src.parts")).otherwise(F.col("_dst.parts")), F.lit(1)).alias("parts"),
        F.col(payload))


def in_cells(oriented: DataFrame) -> DataFrame:
    """Deal the out-edges of each vertex to cells, so that two of them meet in exactly one.

    The neighbours ``v`` of ``u`` are cut into ``parts`` blocks, and each pair
    of blocks is a cell.  An edge is copied to the ``parts`` cells of its block;
    with one block there is one cell and no copy.  Adds ``cell``, ``block`` and
    ``own``, which is set in the cell that pairs the block with itself.
    """
    dealt = oriented.select("*", F.pmod(F.hash("v"), "parts").alias("block"),
                            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    cell = F.least("block", "other").cast("bigint") * F.col("parts") + F.greatest("block", "other")
    return (dealt.withColumns({"cell": cell, "own": F.col("block") == F.col("other")}).drop("other", "parts"))


def meet_once() -> Column:
    """Of two edges in a cell, whether this is the cell where they are paired: blocks ``b1``, ``b2``, flags ``o1``, ``o2``."""
    return (F.col("b1") != F.col("b2")) | (F.col("o1") & F.col("o2"))


def out_edges(oriented: DataFrame, payload: str, side: int) -> DataFrame:
    """One side of the wedge join, its columns numbered."""
    names = {"v": "v", "hv": "h", payload: "e", "block": "b", "own": "o"}
    return oriented.select("u", "cell", *(F.col(c).alias(f"{name}{side}") for c, name in names.items()))


def rank_before(h1: str, v1: str, h2: str, v2: str) -> Column:
    """``(is_hub, id)`` of the first vertex sorts before that of the second."""
    return ((~F.col(h1)) & F.col(h2)) | ((F.col(h1) == F.col(h2)) & (F.col(v1) < F.col(v2)))


def sorted_triangle(x: Column, y: Column, z: Column, e_xy: Column, e_xz: Column, e_yz: Column):
    """Sort three distinct ids into a < b < c and pick each edge's payload."""
    a = F.least(x, y, z)
    c = F.greatest(x, y, z)
    b = F.when((x != a) & (x != c), x).when((y != a) & (y != c), y).otherwise(z)
    # The edge joining two of the ids is the one that misses the third.
    e_ab = F.when(c == z, e_xy).when(c == y, e_xz).otherwise(e_yz)
    e_bc = F.when(a == x, e_yz).when(a == y, e_xz).otherwise(e_xy)
    e_ac = F.when(b == x, e_yz).when(b == y, e_xz).otherwise(e_xy)
    return a, b, c, e_ab, e_bc, e_ac


def id_oriented(graph: DataFrame, payload: str = "probability") -> DataFrame:
    """As ``hub_oriented``, but each edge runs from its lower to its higher id."""
    many = (frequent_ends(graph.select(F.col("src").alias("id"))).filter(F.col("n") > block_size(F.col("total")))
            .select(F.col("id").alias("src"), F.ceil(F.col("n") / block_size(F.col("total"))).cast("int").alias("parts")))
    return (graph.join(F.broadcast(many), "src", "left")
            .select(F.col("src").alias("u"), F.col("dst").alias("v"), F.lit(False).alias("hv"),
                    F.coalesce("parts", F.lit(1)).alias("parts"), payload))


def pair_out_edges(oriented: DataFrame, payload: str) -> DataFrame:
    """Every two out-edges of a vertex once, the lower-ranked end first: ``u, v1, v2, e1, e2``."""
    cells = in_cells(oriented)
    return (out_edges(cells, payload, 1).join(out_edges(cells, payload, 2), ["u", "cell"])
            .filter(rank_before("h1", "v1", "h2", "v2") & meet_once()).select("u", "v1", "v2", "e1", "e2"))


def enumerate_triangles(graph: DataFrame, payload: str, orientation: str = "hub",
                        hub_table: DataFrame | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """Triangles of ``graph`` with each edge's ``payload`` column: a, b, c, e_ab, e_bc, e_ac.

    ``exclude`` (columns ``a, b, c``) drops wedges whose triangle is listed,
    before the closing join, so excluded triangles cost no closing work.  The
    caller decides whether it is small enough to broadcast.
    """
    if orientation == "hub":
        o = hub_oriented(graph, payload, hub_table)
    elif orientation == "id":
        o = id_oriented(graph, payload)
    else:
        raise ValueError(f"orientation must be 'hub' or 'id', not {orientation!r}")
    wedge = pair_out_edges(o, payload)
    closing = o.select(F.col("u").alias("v1"), F.col("v").alias("v2"), F.col(payload).alias("e3"))
    if exclude is not None:
        ids = sorted_triangle(F.col("u"), F.col("v1"), F.col("v2"), F.lit(0), F.lit(0), F.lit(0))[:3]
        wedge = (wedge.withColumns({"a": ids[0], "b": ids[1], "c": ids[2]})
                 .join(exclude.select("a", "b", "c"), ["a", "b", "c"], "left_anti"))
    closed = wedge.join(closing, ["v1", "v2"])
    a, b, c, e_ab, e_bc, e_ac = sorted_triangle(
        F.col("u"), F.col("v1"), F.col("v2"), F.col("e1"), F.col("e2"), F.col("e3"))
    return closed.select(a.alias("a"), b.alias("b"), c.alias("c"),
                         e_ab.alias("e_ab"), e_bc.alias("e_bc"), e_ac.alias("e_ac"))


def find_triangles(graph: DataFrame, orientation: str = "hub", hub_table: DataFrame | None = None,
                   exclude: DataFrame | None = None) -> DataFrame:
    """Every triangle of a clean graph once: a, b, c, p_ab, p_bc, p_ac, probability.

    ``orientation="id"`` forms wedges at the lowest id instead, which is
    cheaper by one small aggregation but unbounded when a low id is a hub.
    ``exclude`` skips the listed triangles at the wedge stage.
    """
    t = enumerate_triangles(graph, "probability", orientation, hub_table, exclude)
    return t.select("a", "b", "c",
                    F.col("e_ab").alias("p_ab"), F.col("e_bc").alias("p_bc"), F.col("e_ac").alias("p_ac"),
                    triangle_score("e_ab", "e_bc", "e_ac").alias("probability"))


def triangle_count(graph: DataFrame) -> DataFrame:
    """One row: ``triangles``, the number of triangles of the graph."""
    return find_triangles(graph).agg(F.count("*").alias("triangles"))


def wedges(graph: DataFrame) -> DataFrame:
    """Open paths ``b - a - c`` with ``a < b < c``: a, b, c, p_ab, p_ac.

    A wedge is formed at its lowest id, so a low-id vertex with many higher
    neighbours yields the square of that number of rows, though never in one
    task; ``find_triangles`` avoids them by ordering hubs last.
    """
    return pair_out_edges(id_oriented(graph), "probability").select(
        F.col("u").alias("a"), F.col("v1").alias("b"), F.col("v2").alias("c"),
        F.col("e1").alias("p_ab"), F.col("e2").alias("p_ac"))


def wedges_without(graph: DataFrame, known: DataFrame) -> DataFrame:
    """The ``wedges`` whose triangle is not in ``known`` (``a, b, c``).

    There are far more wedges than edges, so they are not shuffled to meet the
    known triangles.  Each edge ``a - b`` brings the third ids known for it, and
    a wedge is dropped where it is formed.
    """
    thirds = (known.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.collect_set("c").alias("thirds")))
    edges = (graph.join(thirds, ["src", "dst"], "left")
             .select("src", "dst", F.struct(F.col("probability").alias("p"), "thirds").alias("e")))
    return (pair_out_edges(id_oriented(edges, "e"), "e")
            .filter(~F.coalesce(F.array_contains("e1.thirds", F.col("v2")), F.lit(False)))
            .select(F.col("u").alias("a"), F.col("v1").alias("b"), F.col("v2").alias("c"),
                    F.col("e1.p").alias("p_ab"), F.col("e2.p").alias("p_ac")))


def close_wedges(wedge_rows: DataFrame, graph: DataFrame) -> DataFrame:
    """Keep the wedges whose third edge ``b - c`` exists and attach its probability."""
    bc = graph.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("probability").alias("p_bc"))
    return (wedge_rows.join(bc, ["b", "c"])
            .select("a", "b", "c", "p_ab", "p_bc", "p_ac",
                    triangle_score().alias("probability")))


def current_scores(triangles: DataFrame, graph: DataFrame) -> DataFrame:
    """``triangles`` (``a, b, c``) with their ``probability`` in ``graph``, null where they are no triangle there.

    Each edge is looked up, so the graph's own triangles are never enumerated.
    """
    for x, y in ("ab", "bc", "ac"):
        edge = graph.select(F.col("src").alias(x), F.col("dst").alias(y), F.col("probability").alias(f"_p_{x}{y}"))
        triangles = triangles.join(edge, [x, y], "left")
    return (triangles.withColumn("probability", triangle_score("_p_ab", "_p_bc", "_p_ac"))
            .drop("_p_ab", "_p_bc", "_p_ac"))


def exclude_known_triangles(triangles: DataFrame, known: DataFrame) -> DataFrame:
    """Triangles whose ``(a, b, c)`` is not in ``known`` (an anti join)."""
    return triangles.join(known.select("a", "b", "c"), ["a", "b", "c"], "left_anti")


def exclude_known_wedges(wedge_rows: DataFrame, known: DataFrame) -> DataFrame:
    """Wedges whose triangle ``(a, b, c)`` is already known, removed before closing."""
    return wedge_rows.join(known.select("a", "b", "c"), ["a", "b", "c"], "left_anti")


def adjacency_lists(graph: DataFrame) -> DataFrame:
    """Higher neighbours of each vertex, sorted by id: ``src, neighbors``.

    ``neighbors`` is ``ARRAY<STRUCT<dst, probability>>``.  One row holds a
    vertex's whole list, so a vertex with a huge number of higher neighbours
    makes one huge row; ``triangles_by_adjacency`` uses the hub order instead.
    """
    return (graph.groupBy("src")
            .agg(F.sort_array(F.collect_list(F.struct("dst", "probability"))).alias("neighbors")))


def triangles_by_adjacency(graph: DataFrame) -> DataFrame:
    """Triangles built from neighbour lists; same rows as ``find_triangles``.

    Each vertex ``u`` gets the list of its out-neighbours in the hub order
    of ``hub_oriented`` (at most ``2 sqrt(m)`` of them).  For every oriented
    edge ``u -> v`` both lists are sorted together, where a third vertex of
    both stands beside itself and brings the probabilities of its two edges.
    """
    o = hub_oriented(graph)
    lists = (o.groupBy("u")
             .agg(F.collect_list(F.struct(F.col("v").alias("w"), F.col("probability").alias("p"))).alias("out")))
    lu = lists.select(F.col("u"), F.col("out").alias("out_u"))
    lv = lists.select(F.col("u").alias("v"), F.col("out").alias("out_v"))
    # A vertex at the upper end of very many edges has its list copied, so that those edges stay spread.  Lists of the
    # upper ends come first: edges to a vertex without one are in no triangle and carry no list further.
    often = F.broadcast(frequent_ends(o.select(F.col("v").alias("id"))).filter(F.col("n") > F.col("total") * FREQUENT_SHARE)
                        .select(F.col("id").alias("v"), F.ceil(F.col("n") / (F.col("total") * FREQUENT_SHARE)).alias("copies")))
    copies = F.coalesce("copies", F.lit(1))
    lv = (lv.join(often, "v", "left")
          .select("v", "out_v", F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)).alias("copy")))
    e = (o.join(often, "v", "left")
         .select("u", "v", F.col("probability").alias("p_uv"), F.pmod(F.xxhash64("u"), copies).alias("copy"))
         .join(lv, ["v", "copy"]).join(lu, "u"))

    def tagged(column: str, side: int) -> Column:
        return F.transform(column, lambda s: F.struct(s["w"].alias("w"), F.lit(side).alias("side"), s["p"].alias("p")))

    both = e.select("u", "v", "p_uv", F.sort_array(F.concat(tagged("out_u", 0), tagged("out_v", 1))).alias("x"))
    beside = both.select("u", "v", "p_uv", F.arrays_zip("x", F.slice("x", 2, F.size("x")).alias("y")).alias("z"))
    x = (beside.select("u", "v", "p_uv", F.explode(F.filter("z", lambda s: s["x"]["w"] == s["y"]["w"])).alias("s"))
         .select("u", "v", F.col("s.x.w").alias("w"), "p_uv", F.col("s.x.p").alias("p_uw"), F.col("s.y.p").alias("p_vw")))
    a, b, c, p_ab, p_bc, p_ac = sorted_triangle(
        F.col("u"), F.col("v"), F.col("w"), F.col("p_uv"), F.col("p_uw"), F.col("p_vw"))
    return x.select(a.alias("a"), b.alias("b"), c.alias("c"),
                    p_ab.alias("p_ab"), p_bc.alias("p_bc"), p_ac.alias("p_ac"),
                    triangle_score().alias("probability"))


def dedup_triangles(matches: DataFrame) -> DataFrame:
    """One row per triangle from repeated matches: a, b, c, matches, probability (highest)."""
    return (matches.groupBy("a", "b", "c")
            .agg(F.count("*").alias("matches"), F.max("probability").alias("probability")))


def triangle_matches_on_rows(rows: DataFrame) -> DataFrame:
    """Triangles matched on oriented but *unmerged* edge rows, one row per triangle.

    Repeated rows multiply the matches of a triangle.  Instead of producing
    every match and deduplicating (a product of repeat counts per triangle),
    the rows of each pair are first combined into ``(rows, highest
    probability)``.  Since scores never decrease when an edge probability
    grows, the best match uses each pair's highest probability, and the
    number of matches is the product of the three pairs' row counts.
    """
    pairs = (rows.groupBy("src", "dst")
             .agg(F.struct(F.count("*").alias("n"), F.max("probability").alias("p")).alias("e")))
    t = enumerate_triangles(pairs, "e")
    return t.select("a", "b", "c",
                    (F.col("e_ab.n") * F.col("e_bc.n") * F.col("e_ac.n")).alias("matches"),
                    triangle_score("e_ab.p", "e_bc.p", "e_ac.p").alias("probability"))


def vertex_triangle_counts(graph: DataFrame) -> DataFrame:
    """Per vertex of the graph: triangles containing it and their expected number."""
    t = find_triangles(graph)
    per = (t.select(F.explode(F.array("a", "b", "c")).alias("id"), "probability")
           .groupBy("id").agg(F.count("*").alias("triangles"), F.sum("probability").alias("expected_triangles")))
    verts = graph.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return (verts.join(per, "id", "left")
            .select("id",
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    F.coalesce("expected_triangles", F.lit(0.0)).alias("expected_triangles")))


def local_clustering(graph: DataFrame) -> DataFrame:
    """Local clustering coefficient per vertex: triangles over possible pairs."""
    deg = vertex_degrees(graph)
    t = find_triangles(graph)
    per = (t.select(F.explode(F.array("a", "b", "c")).alias("id"))
           .groupBy("id").agg(F.count("*").alias("triangles")))
    d = F.col("degree")
    return (deg.join(per, "id", "left")
            .select("id", "degree",
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    F.when(d >= 2, F.coalesce("triangles", F.lit(0)) / (d * (d - 1) / 2.0)).alias("clustering")))


def label_triangles(triangles: DataFrame) -> DataFrame:
    """Add the label ``triangle = "a,b,c"``."""
    return triangles.withColumn("triangle", triangle_label())


def score_triangles(triangles: DataFrame) -> DataFrame:
    """Add (or replace) ``probability = (p_ab * p_bc) * p_ac``."""
    return triangles.withColumn("probability", triangle_score())
