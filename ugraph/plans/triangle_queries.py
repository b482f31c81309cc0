"""Queries that enumerate, count or summarise the triangles of the clean graph.

A triangle is ids a < b < c with ab, bc and ac all edges of G; its
probability is ``(p_ab * p_bc) * p_ac``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ugraph.operators import profile as P
from ugraph.operators import triangles as TR
from ugraph.operators.edges import heavy_edges, valid_oriented_rows
from ugraph.plans.common import clean_graph, raw_edges
from ugraph.plans.graph_queries import CANONICAL_EDGES_SQL

ALL_TRIANGLES_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL})
SELECT ab.src AS a, ab.dst AS b, bc.dst AS c, ab.probability AS p_ab, bc.probability AS p_bc,
       ac.probability AS p_ac, (ab.probability * bc.probability) * ac.probability AS probability
FROM g ab JOIN g bc ON bc.src = ab.dst JOIN g ac ON ac.src = ab.src AND ac.dst = bc.dst
"""
HEAVY_TRIANGLES_SQL = f"""
SELECT * FROM ({ALL_TRIANGLES_SQL}) t WHERE p_ab >= 0.8 AND p_bc >= 0.8 AND p_ac >= 0.8
"""
TRIANGLE_COUNT_SQL = f"SELECT count(*) AS triangles FROM ({ALL_TRIANGLES_SQL})"
EXPECTED_TRIANGLE_COUNT_SQL = f"""
SELECT count(*) AS triangles, coalesce(sum(probability), 0) AS expected_triangles FROM ({ALL_TRIANGLES_SQL})
"""
WEDGES_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL})
SELECT ab.src AS a, ab.dst AS b, ac.dst AS c, ab.probability AS p_ab, ac.probability AS p_ac
FROM g ab JOIN g ac ON ab.src = ac.src AND ab.dst < ac.dst
"""
VERTEX_TRIANGLE_COUNTS_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL}), t AS ({ALL_TRIANGLES_SQL}),
v AS (SELECT src AS id FROM g UNION SELECT dst FROM g),
x AS (SELECT id, count(*) AS n, sum(probability) AS s FROM (
        SELECT a AS id, probability FROM t UNION ALL SELECT b, probability FROM t
        UNION ALL SELECT c, probability FROM t) GROUP BY id)
SELECT v.id, coalesce(x.n, 0) AS triangles, coalesce(x.s, 0.0) AS expected_triangles
FROM v LEFT JOIN x ON v.id = x.id
"""
LOCAL_CLUSTERING_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL}), t AS ({ALL_TRIANGLES_SQL}),
d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM g UNION ALL SELECT dst FROM g) GROUP BY id),
x AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t)
      GROUP BY id)
SELECT d.id, d.degree, coalesce(x.n, 0) AS triangles,
       CASE WHEN d.degree >= 2 THEN coalesce(x.n, 0) / (d.degree * (d.degree - 1) / 2) END AS clustering
FROM d LEFT JOIN x ON d.id = x.id
"""
TRIANGLES_PER_THRESHOLD_SQL = f"""
WITH t AS (SELECT least(p_ab, p_bc, p_ac) AS w FROM ({ALL_TRIANGLES_SQL})),
th AS (SELECT unnest([0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.0])::DOUBLE AS threshold)
SELECT threshold, (SELECT count(*) FROM t WHERE w >= threshold) AS triangles FROM th
"""
EXPECTED_TRIANGLES_PER_THRESHOLD_SQL = f"""
WITH t AS (SELECT least(p_ab, p_bc, p_ac) AS w, probability AS p FROM ({ALL_TRIANGLES_SQL})),
th AS (SELECT unnest([0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.0])::DOUBLE AS threshold),
e AS (SELECT threshold, coalesce((SELECT sum(p) FROM t WHERE w >= threshold), 0) AS expected_triangles FROM th)
SELECT threshold, expected_triangles, expected_triangles / nullif((SELECT sum(p) FROM t), 0) AS share FROM e
"""
ADJACENCY_LISTS_SQL = f"""
SELECT src, list({{'dst': dst, 'probability': probability}} ORDER BY dst) AS neighbors
FROM ({CANONICAL_EDGES_SQL}) GROUP BY src
"""
DEDUP_TRIANGLE_MATCHES_SQL = """
WITH r AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst, probability FROM prob_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    AND probability IS NOT NULL AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)
SELECT ab.src AS a, ab.dst AS b, bc.dst AS c, count(*) AS matches,
       max((ab.probability * bc.probability) * ac.probability) AS probability
FROM r ab JOIN r bc ON bc.src = ab.dst JOIN r ac ON ac.src = ab.src AND ac.dst = bc.dst
GROUP BY 1, 2, 3
"""


def all_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triangle of G once, with its edge probabilities and score."""
    return TR.find_triangles(clean_graph(spark, tables_dir))


def heavy_triangles(spark: SparkSession, tables_dir: str, theta: float = 0.8) -> DataFrame:
    """Triangles of the heavy subgraph (all three edges >= theta)."""
    return TR.find_triangles(heavy_edges(clean_graph(spark, tables_dir, min_probability=theta), theta))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.triangle_count(clean_graph(spark, tables_dir))


def expected_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.expected_triangle_count(clean_graph(spark, tables_dir))


def wedges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.wedges(clean_graph(spark, tables_dir))


def closed_wedges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wedges whose third edge exists.

    Only closed wedges are returned, so they are formed in the bounded hub
    order instead of closing the table of all open wedges.
    """
    return TR.find_triangles(clean_graph(spark, tables_dir))


def triangles_by_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.triangles_by_adjacency(clean_graph(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.adjacency_lists(clean_graph(spark, tables_dir))


def dedup_triangle_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles matched on unmerged valid rows: match count and best score."""
    return TR.triangle_matches_on_rows(valid_oriented_rows(raw_edges(spark, tables_dir)))


def vertex_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.vertex_triangle_counts(clean_graph(spark, tables_dir))


def local_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.local_clustering(clean_graph(spark, tables_dir))


def triangle_probability_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    return P.triangle_probability_histogram(clean_graph(spark, tables_dir), bins)


def triangles_per_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.triangles_per_threshold(clean_graph(spark, tables_dir))


def approx_triangle_count(spark: SparkSession, tables_dir: str, relative_error: float = 0.05) -> DataFrame:
    return P.approx_triangle_count(clean_graph(spark, tables_dir), relative_error)


def expected_triangles_per_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.expected_triangles_per_threshold(clean_graph(spark, tables_dir))


TRIANGLE_PROBABILITY_HISTOGRAM_SQL = f"""
WITH x AS (SELECT probability AS x FROM ({ALL_TRIANGLES_SQL})), s AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 100 / (hi - lo)), 99) END AS INTEGER) AS bin,
             lo, hi FROM x, s)
SELECT bin, lo + bin * (hi - lo) / 100 AS lower, lo + (bin + 1) * (hi - lo) / 100 AS upper, count(*) AS triangles
FROM b GROUP BY bin, lo, hi
"""

EXPECTED_DEGREES_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL})
SELECT id, count(*) AS degree, sum(probability) AS expected_degree
FROM (SELECT src AS id, probability FROM g UNION ALL SELECT dst, probability FROM g) GROUP BY id
"""
EDGE_TRIANGLE_SUPPORT_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL}), t AS ({ALL_TRIANGLES_SQL}),
s AS (SELECT src, dst, count(*) AS n, sum(probability) AS e FROM (
        SELECT a AS src, b AS dst, probability FROM t UNION ALL SELECT b, c, probability FROM t
        UNION ALL SELECT a, c, probability FROM t) GROUP BY src, dst)
SELECT g.src, g.dst, g.probability, coalesce(s.n, 0) AS triangles, coalesce(s.e, 0.0) AS expected_triangles
FROM g LEFT JOIN s ON g.src = s.src AND g.dst = s.dst
"""
VERTEX_BEST_TRIANGLE_SQL = f"""
WITH t AS ({ALL_TRIANGLES_SQL}),
v AS (SELECT a AS id, a, b, c, probability FROM t UNION ALL SELECT b, a, b, c, probability FROM t
      UNION ALL SELECT c, a, b, c, probability FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY probability DESC, a, b, c) AS n FROM v)
SELECT id, a, b, c, concat_ws(',', a, b, c) AS triangle, probability FROM r WHERE n = 1
"""


def expected_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and expected degree of every vertex of G."""
    return P.expected_degrees(clean_graph(spark, tables_dir))


def edge_triangle_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle support of every edge of G, the input of truss decompositions."""
    return P.edge_triangle_support(clean_graph(spark, tables_dir))


def vertex_best_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most probable triangle through each vertex."""
    return P.vertex_best_triangle(clean_graph(spark, tables_dir))

TOP_K_PER_VERTEX_SQL = f"""
WITH t AS ({ALL_TRIANGLES_SQL}),
v AS (SELECT a AS id, a, b, c, probability FROM t UNION ALL SELECT b, a, b, c, probability FROM t
      UNION ALL SELECT c, a, b, c, probability FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY probability DESC, a, b, c) AS rank FROM v)
SELECT id, CAST(rank AS INTEGER) AS rank, a, b, c, concat_ws(',', a, b, c) AS triangle, probability
FROM r WHERE rank <= 3
"""


def top_k_per_vertex(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most probable triangles through each vertex of G."""
    return P.top_k_per_vertex(clean_graph(spark, tables_dir), k)
