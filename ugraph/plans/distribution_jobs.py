"""Jobs on the plain edge list made uncertain by each probability model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ugraph import schemas
from ugraph.functions.probability import DISTRIBUTIONS
from ugraph.functions.triangles import triangle_score
from ugraph.operators.ranking import top_k_per_group
from ugraph.operators.triangles import enumerate_triangles
from ugraph.operators.uncertain import edges_with_all_distributions, plain_graph, uncertain_graphs
from ugraph.plans.common import output_folder
from ugraph.sources.tables import read_edges_csv, read_table

PLAIN_GRAPH_SQL = """
SELECT DISTINCT least(node_1, node_2) AS src, greatest(node_1, node_2) AS dst
FROM plain_edges WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL AND node_1 <> node_2
"""
_U1 = "((('0x' || substr(md5(concat_ws(':', 42, 1, src, dst)), 1, 8))::BIGINT::DOUBLE + 0.5) / 4294967296)"
_U2 = "((('0x' || substr(md5(concat_ws(':', 42, 2, src, dst)), 1, 8))::BIGINT::DOUBLE + 0.5) / 4294967296)"
_NORMAL = f"(0.5 + 0.1 * sqrt(-2 * ln({_U1})) * cos(2 * pi() * {_U2}))"
_POWER = f"pow({_U1}, 1 / 0.7)"
MAKE_UNCERTAIN_GRAPHS_SQL = f"""
WITH p AS ({PLAIN_GRAPH_SQL})
SELECT 'uniform' AS distribution, src, dst, {_U1} AS probability FROM p
UNION ALL
SELECT 'normal', src, dst, CASE WHEN {_NORMAL} BETWEEN 0 AND 1 THEN {_NORMAL} ELSE 0 END FROM p
UNION ALL
SELECT 'power_law', src, dst, CASE WHEN {_POWER} BETWEEN 0 AND 1 THEN {_POWER} ELSE 0 END FROM p
"""
_DIST_TRIANGLES = f"""
WITH g AS ({MAKE_UNCERTAIN_GRAPHS_SQL})
SELECT ab.distribution, ab.src AS a, ab.dst AS b, bc.dst AS c,
       (ab.probability * bc.probability) * ac.probability AS probability
FROM g ab JOIN g bc ON bc.distribution = ab.distribution AND bc.src = ab.dst
JOIN g ac ON ac.distribution = ab.distribution AND ac.src = ab.src AND ac.dst = bc.dst
"""
EXPECTED_TRIANGLES_BY_DISTRIBUTION_SQL = f"""
SELECT distribution, count(*) AS triangles, sum(probability) AS expected_triangles
FROM ({_DIST_TRIANGLES}) GROUP BY distribution
"""
TOP_K_BY_DISTRIBUTION_SQL = f"""
SELECT * FROM (
  SELECT distribution,
         CAST(row_number() OVER (PARTITION BY distribution ORDER BY probability DESC, a, b, c) AS INTEGER) AS rank,
         a, b, c, concat_ws(',', a, b, c) AS triangle, probability
  FROM ({_DIST_TRIANGLES})) WHERE rank <= 100
"""


def _plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plain_graph(read_table(spark, tables_dir, "plain_edges"))


def make_uncertain_graphs(spark: SparkSession, tables_dir: str, seed: int = 42,
                          output_dir: str | None = None) -> DataFrame:
    """Write each distribution's graph as headerless ``src,dst,probability`` text.

    One pass writes all three: the files of distribution ``d`` land in
    ``<output>/distribution=<d>/`` and hold only ``src,dst,probability``
    lines.  Returns the rows read back from the written files
    (``distribution, src, dst, probability``), so the result is exactly what
    the files hold.
    """
    out = output_folder(spark, "make_uncertain_graphs", output_dir)
    graphs = uncertain_graphs(_plain(spark, tables_dir), seed)
    (graphs.write.partitionBy("distribution").option("header", "false")
     .csv(out))
    schema = T.StructType([*schemas.PROB_EDGES, T.StructField("distribution", T.StringType())])
    return read_edges_csv(spark, out, schema).select("distribution", "src", "dst", "probability")


def _distribution_triangles(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    """Triangles of the plain graph scored under every distribution, in one enumeration."""
    t = enumerate_triangles(edges_with_all_distributions(_plain(spark, tables_dir), seed), "probability")
    return t.select("a", "b", "c", *[
        triangle_score(f"e_ab.{d}", f"e_bc.{d}", f"e_ac.{d}").alias(d) for d in DISTRIBUTIONS])


def expected_triangles_by_distribution(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    t = _distribution_triangles(spark, tables_dir, seed)
    sums = t.agg(F.count("*").alias("triangles"),
                 *[F.coalesce(F.sum(d), F.lit(0.0)).alias(d) for d in DISTRIBUTIONS])
    rows = F.array(*[F.struct(F.lit(d).alias("distribution"), F.col(d).alias("expected_triangles"))
                     for d in DISTRIBUTIONS])
    return (sums.select("triangles", F.explode(rows).alias("r"))
            .select("r.distribution", "triangles", "r.expected_triangles"))


def top_k_by_distribution(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Each distribution's k most probable triangles, ranked in one pass over one enumeration."""
    scores = F.array(*[F.struct(F.lit(d).alias("distribution"), F.col(d).alias("probability")) for d in DISTRIBUTIONS])
    t = _distribution_triangles(spark, tables_dir, seed).select("a", "b", "c", F.explode(scores).alias("s"))
    return top_k_per_group(t.select("s.distribution", "a", "b", "c", "s.probability"), "distribution", k)
