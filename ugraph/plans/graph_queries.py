"""Queries over the uncertain edge list: cleaning, filters, profiles.

The clean graph G is ``prob_edges`` without rows that have a missing
endpoint, a self-loop, or a probability that is null, NaN or outside
[0, 1]; each unordered pair once as (smaller id, larger id) with its
highest probability.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.functions.edges import high_end, low_end, valid_edge
from ugraph.operators import edges as E
from ugraph.operators import profile as P
from ugraph.operators.ranking import top_edges as rank_top_edges
from ugraph.plans.common import clean_graph, raw_edges
from ugraph.sources.tables import read_table

CANONICAL_EDGES_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, max(probability) AS probability
FROM prob_edges
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
  AND probability IS NOT NULL AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
GROUP BY 1, 2
"""

EDGE_PROBABILITY_DRIFT_SQL = """
WITH g AS (
  SELECT version, least(src, dst) AS src, greatest(src, dst) AS dst, max(probability) AS p FROM edge_snapshots
  WHERE src <> dst AND NOT isnan(probability) AND probability BETWEEN 0 AND 1 GROUP BY ALL)
SELECT src, dst, a.p AS prob_before, b.p AS prob_after, b.p - a.p AS change,
       CASE WHEN a.p IS NULL THEN 'added' WHEN b.p IS NULL THEN 'removed' WHEN b.p > a.p THEN 'raised'
            WHEN b.p < a.p THEN 'lowered' ELSE 'same' END AS status
FROM (FROM g WHERE version = 2) a FULL JOIN (FROM g WHERE version = 3) b USING (src, dst)
"""

CANONICALIZE_RAW_EDGES_SQL = """
SELECT CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN least(src, dst) ELSE src END AS src,
       CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN greatest(src, dst) ELSE dst END AS dst,
       probability
FROM prob_edges
"""

HEAVY_EDGES_SQL = f"SELECT * FROM ({CANONICAL_EDGES_SQL}) g WHERE probability >= 0.8"
EDGES_ABOVE_THRESHOLD_SQL = f"SELECT * FROM ({CANONICAL_EDGES_SQL}) g WHERE probability > 0.7"
LIGHT_EDGES_SQL = f"SELECT * FROM ({CANONICAL_EDGES_SQL}) g WHERE probability >= 0.5 AND probability < 0.8"
VERTEX_EDGES_SQL = "SELECT src, dst, probability FROM prob_edges WHERE src = 7777777777777777"
VERTEX_LIST_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL})
SELECT src AS id FROM g UNION SELECT dst FROM g
"""
DEGREES_SQL = f"""
WITH g AS ({CANONICAL_EDGES_SQL})
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM g UNION ALL SELECT dst FROM g) GROUP BY id
"""
TOP_DEGREE_VERTICES_SQL = f"""
WITH d AS ({DEGREES_SQL}), m AS (SELECT count(*) AS edges FROM ({CANONICAL_EDGES_SQL}))
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree,
       degree / edges AS share
FROM d, m ORDER BY degree DESC, id LIMIT 10
"""
TOP_EDGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY probability DESC, src, dst) AS INTEGER) AS rank, src, dst, probability
FROM ({CANONICAL_EDGES_SQL}) ORDER BY probability DESC, src, dst LIMIT 2
"""
PLAIN_EDGES_WITHOUT_LOOPS_SQL = """
SELECT node_1, node_2 FROM plain_edges WHERE node_2 IS NULL OR node_1 <> node_2
"""
EDGE_CLEANING_REPORT_SQL = """
WITH c AS (
  SELECT src, dst, CASE
    WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
    WHEN probability IS NULL OR isnan(probability) OR probability < 0 OR probability > 1 THEN 'bad_probability'
    WHEN src = dst THEN 'self_loop' ELSE 'valid' END AS cls
  FROM prob_edges),
p AS (SELECT count(*) AS edges, coalesce(sum(n), 0) AS valid_rows
      FROM (SELECT count(*) AS n FROM c WHERE cls = 'valid' GROUP BY least(src, dst), greatest(src, dst)))
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE cls = 'null_endpoint') AS null_endpoint,
       count(*) FILTER (WHERE cls = 'bad_probability') AS bad_probability,
       count(*) FILTER (WHERE cls = 'self_loop') AS self_loop,
       (SELECT valid_rows - edges FROM p) AS duplicates,
       (SELECT edges FROM p) AS edges
FROM c
"""
CONFLICTING_EDGE_ROWS_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS rows,
       min(probability) AS low, max(probability) AS high
FROM prob_edges
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
  AND probability IS NOT NULL AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
GROUP BY 1, 2 HAVING count(DISTINCT probability) >= 2
"""
GRAPH_PROFILE_SQL = """
WITH r AS (SELECT * FROM prob_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT (SELECT count(*) FROM prob_edges) AS input_rows,
       (SELECT count(*) FROM (SELECT src FROM r UNION SELECT dst FROM r)) AS vertices,
       (SELECT count(*) FROM (SELECT DISTINCT least(src, dst), greatest(src, dst) FROM r)) AS edges,
       (SELECT count(*) FROM r WHERE src = dst) AS self_loops
"""
PLAIN_GRAPH_SUMMARY_SQL = """
WITH r AS (SELECT * FROM plain_edges WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL)
SELECT (SELECT count(*) FROM plain_edges) AS input_rows,
       (SELECT count(*) FROM (SELECT node_1 FROM r UNION SELECT node_2 FROM r)) AS vertices,
       (SELECT count(*) FROM (SELECT DISTINCT least(node_1, node_2), greatest(node_1, node_2) FROM r)) AS edges,
       (SELECT count(*) FROM r WHERE node_1 = node_2) AS self_loops
"""


def _histogram_sql(values_sql: str, count_name: str) -> str:
    return f"""
WITH x AS ({values_sql}), s AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 100 / (hi - lo)), 99) END AS INTEGER) AS bin,
             lo, hi FROM x, s)
SELECT bin, lo + bin * (hi - lo) / 100 AS lower, lo + (bin + 1) * (hi - lo) / 100 AS upper,
       count(*) AS {count_name}
FROM b GROUP BY bin, lo, hi
"""


DEGREE_HISTOGRAM_SQL = _histogram_sql(f"SELECT degree AS x FROM ({DEGREES_SQL})", "vertices")
PROBABILITY_HISTOGRAM_SQL = _histogram_sql(f"SELECT probability AS x FROM ({CANONICAL_EDGES_SQL})", "edges")
PROBABILITY_DISTRIBUTION_FIT_SQL = f"""
SELECT count(*) AS edges, avg(probability) AS mean, stddev_pop(probability) AS stddev,
       CASE WHEN count(*) FILTER (WHERE probability > 0) = 0
              OR sum(ln(probability)) FILTER (WHERE probability > 0) = 0 THEN NULL
            ELSE -(count(*) FILTER (WHERE probability > 0)) / sum(ln(probability)) FILTER (WHERE probability > 0)
       END AS power_exponent
FROM ({CANONICAL_EDGES_SQL})
"""


def canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean graph G itself."""
    return clean_graph(spark, tables_dir)


def canonicalize_raw_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, smaller endpoint first; invalid rows kept as they are."""
    return E.canonicalize_edges(raw_edges(spark, tables_dir))


def edge_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.edge_cleaning_report(raw_edges(spark, tables_dir))


def conflicting_edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.conflicting_edge_rows(raw_edges(spark, tables_dir))


def plain_edges_without_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.drop_self_loops(read_table(spark, tables_dir, "plain_edges"), "node_1", "node_2")


def heavy_edges(spark: SparkSession, tables_dir: str, theta: float = 0.8) -> DataFrame:
    """Edges of G with probability >= theta; the bound reaches the Parquet scan."""
    return E.heavy_edges(clean_graph(spark, tables_dir, min_probability=theta), theta)


def edges_above_threshold(spark: SparkSession, tables_dir: str, theta: float = 0.7) -> DataFrame:
    """Edges of G with probability > theta; the bound reaches the Parquet scan."""
    return E.edges_above(clean_graph(spark, tables_dir, min_probability=theta, strict=True), theta)


def light_edges(spark: SparkSession, tables_dir: str, lower: float = 0.5, upper: float = 0.8) -> DataFrame:
    """Edges of G in [lower, upper).  Only the lower bound may go below the
    highest-probability aggregation: a pair with one row above ``upper`` is out."""
    return E.light_edges(clean_graph(spark, tables_dir, min_probability=lower), lower, upper)


def vertex_edges(spark: SparkSession, tables_dir: str, v: int = 7777777777777777) -> DataFrame:
    return E.edges_from_vertex(raw_edges(spark, tables_dir), v)


def vertex_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.vertices(clean_graph(spark, tables_dir))


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.degrees(clean_graph(spark, tables_dir))


def top_degree_vertices(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return P.top_degree_vertices(clean_graph(spark, tables_dir), n)


def degree_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    return P.degree_histogram(clean_graph(spark, tables_dir), bins)


def probability_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    return P.probability_histogram(clean_graph(spark, tables_dir), bins)


def top_edges(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return rank_top_edges(clean_graph(spark, tables_dir), n)


def probability_distribution_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.probability_distribution_fit(clean_graph(spark, tables_dir))


def approx_distinct_vertices(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    return P.approx_distinct_vertices(raw_edges(spark, tables_dir), rsd)


def approx_probability_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_probability_quantiles(clean_graph(spark, tables_dir))


def plain_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    plain = read_table(spark, tables_dir, "plain_edges")
    return P.graph_summary(plain.select(F.col("node_1").alias("src"), F.col("node_2").alias("dst")))


def graph_profile(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile of the raw edge list; writes both histograms beside it.

    Returns the one-row profile; ``output_dir`` receives ``profile``,
    ``degree_histogram`` and ``probability_histogram`` tables.
    """
    from ugraph.plans.common import output_folder
    from ugraph.sources.sinks import publish_table

    out = output_folder(spark, "graph_profile", output_dir)
    raw = raw_edges(spark, tables_dir)
    # Both histograms read the clean graph: build it once for the job.
    graph = clean_graph(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_table(spark, P.degree_histogram(graph), f"{out}/degree_histogram")
        publish_table(spark, P.probability_histogram(graph), f"{out}/probability_histogram")
    finally:
        graph.unpersist()
    return publish_table(spark, P.graph_summary(raw), f"{out}/profile")


def edge_probability_drift(spark: SparkSession, tables_dir: str, earlier: int = 2, later: int = 3) -> DataFrame:
    """How the probability of every pair changed between two deliveries of a graph.

    Both deliveries are cleaned in one aggregation: a pair's rows meet once,
    with its highest probability in each delivery side by side.
    """
    rows = read_table(spark, tables_dir, "edge_snapshots").filter(F.col("version").isin(earlier, later))
    best = [F.max(F.when(F.col("version") == v, F.col("probability"))) for v in (earlier, later)]
    before, after = F.col("prob_before"), F.col("prob_after")
    return (rows.filter(valid_edge())
            .groupBy(low_end().alias("src"), high_end().alias("dst"))
            .agg(best[0].alias("prob_before"), best[1].alias("prob_after"))
            .select("src", "dst", "prob_before", "prob_after", (after - before).alias("change"),
                    F.when(before.isNull(), "added").when(after.isNull(), "removed").when(after > before, "raised")
                    .when(after < before, "lowered").otherwise("same").alias("status")))
