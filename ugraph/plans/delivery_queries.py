"""Queries that compare the answers of two readings of a graph: two deliveries, or two ways to order its ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.functions.triangles import triangle_label, triangle_score
from ugraph.operators.edges import build_graph, merge_repeats
from ugraph.operators.pruning import check_k, materialize
from ugraph.operators.ranking import best_of_groups, top_k_triangles
from ugraph.operators.triangles import current_scores, find_triangles
from ugraph.plans.common import output_folder
from ugraph.sources.sinks import publish_table
from ugraph.sources.tables import read_edges_text, read_table

TOP_K_CHANGES_SQL = """
WITH g AS (SELECT version, least(src, dst) AS src, greatest(src, dst) AS dst, max(probability) AS p FROM edge_snapshots
           WHERE src <> dst AND NOT isnan(probability) AND probability BETWEEN 0 AND 1 GROUP BY ALL),
t AS (SELECT ab.version, ab.src AS a, ab.dst AS b, bc.dst AS c, (ab.p * bc.p) * ac.p AS probability
      FROM g ab JOIN g bc ON bc.version = ab.version AND bc.src = ab.dst
      JOIN g ac ON ac.version = ab.version AND ac.src = ab.src AND ac.dst = bc.dst),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY version ORDER BY probability DESC, a, b, c) AS INTEGER) AS rank FROM t),
o AS (SELECT * FROM r WHERE version = 2), n AS (SELECT * FROM r WHERE version = 3)
SELECT a, b, c, CASE WHEN o.rank <= 100 THEN o.rank END AS rank_before, CASE WHEN n.rank <= 100 THEN n.rank END AS rank_after,
       o.probability AS prob_before, n.probability AS prob_after,
       CASE WHEN o.rank <= 100 AND n.rank <= 100 THEN 'stayed' WHEN o.rank <= 100 THEN 'left' ELSE 'entered' END AS status
FROM o FULL JOIN n USING (a, b, c) WHERE o.rank <= 100 OR n.rank <= 100
"""


def top_k_changes(spark: SparkSession, tables_dir: str, k: int = 100, earlier: int = 2, later: int = 3,
                  output_dir: str | None = None) -> DataFrame:
    """Which of the k most probable triangles entered, left or stayed between two deliveries of a graph.

    Triangles outside one of the answers are looked up edge by edge there, so
    a triangle that only fell in rank keeps its probability on both sides.
    """
    check_k(k)
    out = output_folder(spark, "top_k_changes", output_dir)
    rows = read_table(spark, tables_dir, "edge_snapshots")
    graphs = [build_graph(rows.filter(F.col("version") == v)) for v in (earlier, later)]
    before, after = (materialize(top_k_triangles(find_triangles(g), k)).select("a", "b", "c", F.col("rank").alias(name))
                     for g, name in zip(graphs, ("rank_before", "rank_after")))
    changes = before.join(after, ["a", "b", "c"], "full")
    for graph, name in zip(graphs, ("prob_before", "prob_after")):
        changes = current_scores(changes, graph).withColumnRenamed("probability", name)
    status = (F.when(F.col("rank_before").isNull(), "entered").when(F.col("rank_after").isNull(), "left")
              .otherwise("stayed"))
    return publish_table(spark, changes.withColumn("status", status).select(
        "a", "b", "c", "rank_before", "rank_after", "prob_before", "prob_after", "status"), f"{out}/result")


def compare_id_orders(spark: SparkSession, edge_files: str, k: int = 10) -> DataFrame:
    """Top-k triangles of text edge files with ids ordered as numbers and as text, side by side.

    The order of ids decides ties and in which order a triangle's edge
    probabilities are multiplied, so both answers may differ slightly; anything
    more points to a fault in one of the readings.  Only edges between ids in
    the usual form of non-negative 64-bit numbers take part.  Triangles are
    found once; each brings the sort keys of both readings.
    """
    check_k(k)
    edges = read_edges_text(spark, edge_files)
    for end in ("src", "dst"):
        edges = edges.filter(F.col(end).rlike("^(0|[1-9][0-9]*)$")).withColumn(end, F.col(end).try_cast("bigint"))
    p = F.col("probability")
    graph = merge_repeats(edges.filter((F.col("src") != F.col("dst")) & (p >= 0) & (p <= 1))
                          .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "probability"))
    ids = F.array("a", "b", "c")
    text = F.array_sort(ids.cast("array<string>"))
    # The probability of the edge between two ids in text order: the one that misses the third.
    edge = {(x, y): F.when(F.get("text", z) == F.col("c").cast("string"), F.col("p_ab"))
            .when(F.get("text", z) == F.col("a").cast("string"), F.col("p_bc")).otherwise(F.col("p_ac"))
            for x, y, z in ((0, 1, 2), (1, 2, 0), (0, 2, 1))}
    found = (find_triangles(graph).withColumn("text", text)
             .withColumns({"p_xy": edge[0, 1], "p_yz": edge[1, 2], "p_xz": edge[0, 2]})
             .select(ids.alias("ids"), triangle_label().alias("numeric_label"), F.col("probability").alias("numeric_prob"),
                     "text", F.array_join("text", ",").alias("text_label"),
                     triangle_score("p_xy", "p_yz", "p_xz").alias("text_prob")))
    # Numbers padded with zeros sort as text like numbers, so one ranking serves both readings.
    readings = F.explode(F.array(
        F.struct(F.lit("numeric").alias("reading"), F.col("numeric_prob").alias("probability"),
                 F.transform("ids", lambda i: F.lpad(i.cast("string"), 19, "0")).alias("keys")),
        F.struct(F.lit("text").alias("reading"), F.col("text_prob").alias("probability"), F.col("text").alias("keys"))))
    both = found.select("*", readings.alias("r")).select(
        "ids", "numeric_label", "text_label", "numeric_prob", "text_prob", "r.reading", "r.probability",
        *(F.get("r.keys", i).alias(name) for i, name in enumerate("abc")))
    same = ["ids", "numeric_label", "text_label", "numeric_prob", "text_prob"]
    rank = {r: F.max(F.when(F.col("reading") == r, F.col("rank"))).alias(f"{r}_rank") for r in ("numeric", "text")}
    return (best_of_groups(both, "reading", k).groupBy(*same).agg(*rank.values())
            .select(*(F.get("ids", i).alias(name) for i, name in enumerate("abc")), "numeric_rank", "text_rank",
                    "numeric_label", "text_label", "numeric_prob", "text_prob"))
