"""Queries that check today's graph against triangle answers saved earlier."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ugraph.functions.triangles import rank_order, triangle_label
from ugraph.operators.edges import valid_oriented_rows
from ugraph.operators.pruning import check_k, materialize, top_k_seeded
from ugraph.operators.ranking import top_k_triangles
from ugraph.operators.runs import normalize_runs
from ugraph.operators.triangles import current_scores, exclude_known_triangles, find_triangles, wedges_without
from ugraph.plans.common import clean_graph, output_folder, raw_edges
from ugraph.plans.graph_queries import CANONICAL_EDGES_SQL
from ugraph.plans.topk_jobs import EXHAUSTIVE_TOP_K_SQL
from ugraph.plans.triangle_queries import ALL_TRIANGLES_SQL
from ugraph.sources.saved import known_triangles, parse_saved_triangles, typed_triangles
from ugraph.sources.sinks import publish_table
from ugraph.sources.tables import read_table, triangles_from_rows

_PARSED_SQL = """
WITH d AS (SELECT DISTINCT * FROM saved_triangles),
p AS (SELECT *, list_transform(string_split(triangle, ','), lambda x: trim(x)) AS parts FROM d),
v AS (SELECT *, list_transform(parts, lambda x: TRY_CAST(x AS BIGINT)) AS ids FROM p
      WHERE len(parts) = 3 AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[0-9]+'))))
SELECT result_id, run_id, rank, list_sort(ids)[1] AS a, list_sort(ids)[2] AS b, list_sort(ids)[3] AS c,
       concat_ws(',', list_sort(ids)[1], list_sort(ids)[2], list_sort(ids)[3]) AS triangle, triangle_prob
FROM v WHERE list_bool_and(list_transform(ids, lambda x: x IS NOT NULL)) AND len(list_distinct(ids)) = 3
"""
LOAD_SAVED_TRIANGLES_SQL = _PARSED_SQL
SAVED_TRIANGLES_RESCORED_SQL = f"""
WITH s AS ({_PARSED_SQL}), t AS ({ALL_TRIANGLES_SQL}),
g AS (SELECT a, b, c, count(DISTINCT result_id) AS times_saved, max(triangle_prob) AS best_saved_prob
      FROM s GROUP BY a, b, c)
SELECT g.a, g.b, g.c, times_saved, best_saved_prob, t.probability AS current_prob,
       t.probability IS NOT NULL AS still_triangle
FROM g LEFT JOIN t ON g.a = t.a AND g.b = t.b AND g.c = t.c
"""
NEW_TRIANGLES_VS_SAVED_SQL = f"""
WITH s AS ({_PARSED_SQL}), t AS ({ALL_TRIANGLES_SQL})
SELECT a, b, c, probability FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.a = t.a AND s.b = t.b AND s.c = t.c)
"""
WEDGES_EXCLUDING_SAVED_SQL = f"""
WITH s AS ({_PARSED_SQL}), g AS ({CANONICAL_EDGES_SQL}),
w AS (SELECT ab.src AS a, ab.dst AS b, ac.dst AS c, ab.probability AS p_ab, ac.probability AS p_ac
      FROM g ab JOIN g ac ON ab.src = ac.src AND ab.dst < ac.dst)
SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.a = w.a AND s.b = w.b AND s.c = w.c)
"""
MERGE_SAVED_TOP_K_SQL = f"""
WITH s AS ({_PARSED_SQL}), t AS ({ALL_TRIANGLES_SQL}),
cur AS (SELECT a, b, c, probability FROM t ORDER BY probability DESC, a, b, c LIMIT 100),
sav AS (SELECT a, b, c, max(triangle_prob) AS probability FROM s WHERE triangle_prob IS NOT NULL GROUP BY a, b, c),
cand AS (SELECT a, b, c, probability, 'current' AS source FROM cur
         UNION ALL
         SELECT a, b, c, probability, 'saved' FROM sav
         WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.a = sav.a AND cur.b = sav.b AND cur.c = sav.c))
SELECT CAST(row_number() OVER (ORDER BY probability DESC, a, b, c) AS INTEGER) AS rank, a, b, c,
       concat_ws(',', a, b, c) AS triangle, probability, source
FROM cand ORDER BY probability DESC, a, b, c LIMIT 100
"""


SAVED_RUN_AGREEMENT_SQL = f"""
WITH s AS (SELECT * FROM ({_PARSED_SQL}) WHERE run_id IS NOT NULL),
r AS (SELECT DISTINCT run_id, split_part(script, '.', 1) AS algorithm, dataset, k FROM run_log),
ans AS (SELECT s.run_id, algorithm, dataset, k, a, b, c, max(triangle_prob) AS score
        FROM s JOIN r USING (run_id) GROUP BY ALL),
sz AS (SELECT run_id, algorithm, dataset, k, count(*) AS triangles FROM ans GROUP BY ALL),
ref AS (SELECT dataset, k, arg_min(algorithm, (algorithm, run_id)) AS reference_algorithm,
               arg_min(run_id, (algorithm, run_id)) AS reference_run_id,
               arg_min(triangles, (algorithm, run_id)) AS reference_triangles FROM sz GROUP BY dataset, k),
pairs AS (SELECT sz.*, reference_algorithm, reference_run_id, reference_triangles
          FROM sz JOIN ref USING (dataset, k) WHERE algorithm <> reference_algorithm),
sh AS (SELECT p.run_id, count(*) AS shared,
              count(*) FILTER (WHERE abs(m.score - o.score)
                               <= 1e-6 * greatest(abs(m.score), abs(o.score), 1.0)) AS same_score
       FROM pairs p JOIN ans m ON m.run_id = p.run_id
       JOIN ans o ON o.run_id = p.reference_run_id AND o.a = m.a AND o.b = m.b AND o.c = m.c
       GROUP BY p.run_id)
SELECT dataset, k, p.run_id, algorithm, reference_run_id, reference_algorithm, triangles, reference_triangles,
       coalesce(shared, 0) AS shared, coalesce(same_score, 0) AS same_score,
       coalesce(shared, 0) / (triangles + reference_triangles - coalesce(shared, 0)) AS jaccard
FROM pairs p LEFT JOIN sh USING (run_id)
"""


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_triangles")


def load_saved_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_saved_triangles(_saved(spark, tables_dir))


def saved_triangles_rescored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct saved triangle: times saved, best saved score, today's score.

    Today's score is looked up edge by edge (three joins of the saved
    triangles with the clean graph), so only saved triangles are scored and
    the graph's triangles are never enumerated.
    """
    s = parse_saved_triangles(_saved(spark, tables_dir))
    per = s.groupBy("a", "b", "c").agg(F.count_distinct("result_id").alias("times_saved"),
                                       F.max("triangle_prob").alias("best_saved_prob"))
    cur = F.col("probability")
    return (current_scores(per, clean_graph(spark, tables_dir))
            .select("a", "b", "c", "times_saved", "best_saved_prob", cur.alias("current_prob"),
                    cur.isNotNull().alias("still_triangle")))


def new_triangles_vs_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = find_triangles(clean_graph(spark, tables_dir))
    return exclude_known_triangles(t, known_triangles(_saved(spark, tables_dir))).select("a", "b", "c", "probability")


def wedges_excluding_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wedges_without(clean_graph(spark, tables_dir), known_triangles(_saved(spark, tables_dir)))


def merge_saved_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Today's top k merged with saved answers (best non-null saved score), re-ranked to k.

    Only the k best of each side can reach the answer, so each side is cut
    to k rows before the union.
    """
    # Used twice below, so the k rows are kept.
    cur = (materialize(top_k_triangles(find_triangles(clean_graph(spark, tables_dir)), k))
           .select("a", "b", "c", "probability", F.lit("current").alias("source")))
    saved = (parse_saved_triangles(_saved(spark, tables_dir))
             .filter(F.col("triangle_prob").isNotNull())
             .groupBy("a", "b", "c").agg(F.max("triangle_prob").alias("probability"))
             .join(cur.select("a", "b", "c"), ["a", "b", "c"], "left_anti"))
    saved_top = (top_k_triangles(saved, k).select("a", "b", "c", "probability")
                 .withColumn("source", F.lit("saved")))
    order = rank_order()
    both = cur.unionByName(saved_top).orderBy(*order).limit(k)
    # At most k rows: the unpartitioned window is bounded.
    return both.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "a", "b", "c", triangle_label().alias("triangle"), "probability", "source")


SEEDED_TOP_K_SQL = f"""
WITH s AS ({_PARSED_SQL}),
g AS (SELECT a, b, c, max(CASE WHEN NOT isnan(triangle_prob) THEN triangle_prob END) AS saved_prob FROM s GROUP BY a, b, c)
SELECT t.*, g.a IS NOT NULL AS known, saved_prob
FROM ({EXHAUSTIVE_TOP_K_SQL}) t LEFT JOIN g ON g.a = t.a AND g.b = t.b AND g.c = t.c
"""


def seeded_top_k(spark: SparkSession, tables_dir: str, k: int = 100, answers: Iterable[tuple[str, float]] = (),
                 output_dir: str | None = None) -> DataFrame:
    """The exact top k of today's graph, searched from what earlier runs found.

    ``answers`` may add triangles held in memory, as ``(label, score)``, to
    those of the saved table.  ``known`` tells whether an earlier answer named
    the triangle, and ``saved_prob`` the highest score that it had there.  The
    earlier answers only shorten the search: rows, ranks and ``probability``
    are today's, whatever was saved.
    """
    check_k(k)
    out = output_folder(spark, "seeded_top_k", output_dir)
    score = F.when(~F.isnan("probability"), F.col("probability"))
    earlier = materialize(
        typed_triangles(_saved(spark, tables_dir).select("triangle", F.col("triangle_prob").alias("probability")))
        .union(triangles_from_rows(spark, answers)).groupBy("a", "b", "c").agg(F.max(score).alias("saved_prob")))
    rows = valid_oriented_rows(raw_edges(spark, tables_dir))
    top = top_k_seeded(rows, k, earlier.select("a", "b", "c"))
    result = (top.join(earlier.withColumn("known", F.lit(True)), ["a", "b", "c"], "left")
              .select(*top.columns, F.coalesce("known", F.lit(False)).alias("known"), "saved_prob"))
    return publish_table(spark, result, f"{out}/result")


def saved_run_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far saved answers of different scripts agree on the same dataset and k.

    Per (dataset, k) the reference run is the one with the smallest
    ``(algorithm, run_id)`` among runs that saved an answer; every run of a
    *different* algorithm in the group is compared with it: answer sizes,
    shared triangles, shared triangles whose saved scores agree within
    1e-6 (scores may have passed through 32-bit floats), and the Jaccard
    index of the two triangle sets.  Each run meets one reference, so the
    work is linear in the saved rows.
    """
    s = parse_saved_triangles(_saved(spark, tables_dir)).filter(F.col("run_id").isNotNull())
    runs = normalize_runs(read_table(spark, tables_dir, "run_log")).select("run_id", "algorithm", "dataset", "k")
    answers = (s.join(runs, "run_id")
               .groupBy("run_id", "algorithm", "dataset", "k", "a", "b", "c")
               .agg(F.max("triangle_prob").alias("score")))
    sizes = answers.groupBy("run_id", "algorithm", "dataset", "k").agg(F.count("*").alias("triangles"))
    ref = (sizes.groupBy("dataset", "k")
           .agg(F.min(F.struct("algorithm", "run_id", "triangles")).alias("r"))
           .select("dataset", "k", F.col("r.algorithm").alias("reference_algorithm"),
                   F.col("r.run_id").alias("reference_run_id"), F.col("r.triangles").alias("reference_triangles")))
    pairs = sizes.join(ref, ["dataset", "k"]).filter(F.col("algorithm") != F.col("reference_algorithm"))
    ref_answers = answers.select(F.col("run_id").alias("reference_run_id"), "a", "b", "c",
                                 F.col("score").alias("reference_score"))
    mine = answers.join(pairs.select("run_id", "reference_run_id"), "run_id")
    shared = (mine.join(ref_answers, ["reference_run_id", "a", "b", "c"])
              .groupBy("run_id")
              .agg(F.count("*").alias("shared"),
                   F.count_if(F.abs(F.col("score") - F.col("reference_score"))
                              <= F.lit(1e-6) * F.greatest(F.abs("score"), F.abs("reference_score"), F.lit(1.0)))
                   .alias("same_score")))
    out = pairs.join(shared, "run_id", "left").fillna(0, ["shared", "same_score"])
    union = F.col("triangles") + F.col("reference_triangles") - F.col("shared")
    return out.select("dataset", "k", "run_id", "algorithm", "reference_run_id", "reference_algorithm",
                      "triangles", "reference_triangles", "shared", "same_score",
                      F.try_divide(F.col("shared").cast("double"), union).alias("jaccard"))
