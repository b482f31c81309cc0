"""Whole top-k jobs over ``prob_edges``: read, clean, search, publish.

Rank order is probability descending, then a, b, c ascending.  The
exhaustive, pruned, incremental and resumable jobs return the same exact
answer; the ladder jobs are approximate by design.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ugraph.operators import pruning as PR
from ugraph.operators.edges import valid_oriented_rows
from ugraph.operators.ranking import bottom_k_triangles as rank_bottom_k
from ugraph.operators.ranking import rank_all, top_k_triangles
from ugraph.operators.triangles import find_triangles
from ugraph.plans.common import clean_graph, output_folder, raw_edges
from ugraph.plans.graph_queries import CANONICAL_EDGES_SQL
from ugraph.plans.triangle_queries import ALL_TRIANGLES_SQL
from ugraph.session import ensure_checkpoint_dir
from ugraph.sources import fs
from ugraph.sources.sinks import publish_table


def _top_k_sql(k: int, descending: bool = True) -> str:
    direction = "DESC" if descending else "ASC"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY probability {direction}, a, b, c) AS INTEGER) AS rank,
       a, b, c, concat_ws(',', a, b, c) AS triangle, probability
FROM ({ALL_TRIANGLES_SQL}) t ORDER BY probability {direction}, a, b, c LIMIT {k}
"""


EXHAUSTIVE_TOP_K_SQL = _top_k_sql(100)
BOTTOM_K_TRIANGLES_SQL = _top_k_sql(100, descending=False)
ALL_TRIANGLES_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY probability DESC, a, b, c) AS rank,
       a, b, c, concat_ws(',', a, b, c) AS triangle, probability
FROM ({ALL_TRIANGLES_SQL}) t
"""
# The ladder answer: the first rung of 0.7, 0.4, 0 (strict) whose subgraph
# holds k triangles, else the last rung.
LADDER_TOP_K_SQL = f"""
WITH t AS ({ALL_TRIANGLES_SQL}), w AS (SELECT *, least(p_ab, p_bc, p_ac) AS weakest FROM t),
r AS (SELECT CASE WHEN (SELECT count(*) FROM w WHERE weakest > 0.7) >= 100 THEN 0.7
                  WHEN (SELECT count(*) FROM w WHERE weakest > 0.4) >= 100 THEN 0.4 ELSE 0.0 END AS rung)
SELECT CAST(row_number() OVER (ORDER BY probability DESC, a, b, c) AS INTEGER) AS rank,
       a, b, c, concat_ws(',', a, b, c) AS triangle, probability
FROM w, r WHERE weakest > rung ORDER BY probability DESC, a, b, c LIMIT 100
"""


# Rungs 0.8, 0.7, ..., 0.0 visited until the heavy subgraph holds k = 1000
# triangles; a triangle survives rung t when its weakest edge is >= t.
_RUNG_COUNTS_SQL = f"""
WITH t AS (SELECT least(p_ab, p_bc, p_ac) AS w, probability FROM ({ALL_TRIANGLES_SQL})),
r AS (SELECT i AS step, (8 - i) / 10 AS threshold FROM range(0, 9) AS s(i)),
c AS (SELECT step, threshold, (SELECT count(*) FROM t WHERE w >= threshold) AS n FROM r),
stop AS (SELECT coalesce(min(step), 8) AS step FROM c WHERE n >= 1000)
"""
THRESHOLD_DESCENT_SQL = _RUNG_COUNTS_SQL + """
SELECT CAST(c.step AS INTEGER) AS step, threshold, least(n, 1000) AS triangles_found
FROM c, stop WHERE c.step <= stop.step
"""
_BOUND_SQL = _RUNG_COUNTS_SQL + f""",
g AS ({CANONICAL_EDGES_SQL}),
top2 AS (SELECT probability FROM g ORDER BY probability DESC LIMIT 2),
p AS (SELECT max(probability) AS p1, CASE WHEN count(*) = 2 THEN min(probability) END AS p2 FROM top2),
th AS (SELECT c.threshold, least(c.n, 1000) AS candidates FROM c, stop WHERE c.step = stop.step),
tau AS (SELECT min(probability) AS tau FROM (
          SELECT probability FROM t, th WHERE w >= th.threshold ORDER BY probability DESC LIMIT 1000)),
b AS (SELECT th.threshold, candidates, tau, p1, p2,
             CASE WHEN tau IS NOT NULL AND p1 * p2 <> 0 THEN tau / (p1 * p2) END AS bound FROM th, tau, p)
"""
PRUNING_BOUND_SQL = _BOUND_SQL + "SELECT threshold, candidates, tau, p1, p2, bound FROM b"
LIGHT_BAND_STATS_SQL = _BOUND_SQL + """,
l AS (SELECT CASE WHEN bound IS NULL THEN 0.0 ELSE least(threshold, bound * (1 - 1e-12)) END AS lower,
             threshold AS upper FROM b)
SELECT lower, upper, (SELECT count(*) FROM g WHERE probability >= lower AND probability < upper) AS edges,
       (SELECT min(probability) FROM g WHERE probability >= lower AND probability < upper) AS min_probability
FROM l
"""
PRUNED_SEARCH_EDGES_SQL = _BOUND_SQL + """,
l AS (SELECT CASE WHEN bound IS NULL THEN 0.0 ELSE least(threshold, bound * (1 - 1e-12)) END AS lower FROM b)
SELECT g.* FROM g, l WHERE probability >= lower
"""


def edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid, oriented rows of ``prob_edges``, repeats included."""
    return valid_oriented_rows(raw_edges(spark, tables_dir))


def exhaustive_top_k(spark: SparkSession, tables_dir: str, k: int = 100,
                     output_dir: str | None = None) -> DataFrame:
    """The k most probable triangles by full enumeration, published as a table."""
    PR.check_k(k)
    out = output_folder(spark, "exhaustive_top_k", output_dir)
    result = top_k_triangles(find_triangles(clean_graph(spark, tables_dir)), k)
    return publish_table(spark, result, f"{out}/result")


def pruned_top_k(spark: SparkSession, tables_dir: str, k: int = 100, start: float = 0.8,
                 step: float = 0.1, output_dir: str | None = None) -> DataFrame:
    """Exact top-k by threshold descent and bound correction, published as a table."""
    PR.check_k(k)
    PR.descent_rungs(start, step)
    out = output_folder(spark, "pruned_top_k", output_dir)
    return publish_table(spark, PR.top_k_pruned(edge_rows(spark, tables_dir), k, start, step), f"{out}/result")


def incremental_top_k(spark: SparkSession, tables_dir: str, k: int = 100, start: float = 0.8,
                      step: float = 0.1, output_dir: str | None = None) -> DataFrame:
    """As ``pruned_top_k``, but every round skips the triangles already found."""
    PR.check_k(k)
    PR.descent_rungs(start, step)
    out = output_folder(spark, "incremental_top_k", output_dir)
    result = PR.top_k_pruned(edge_rows(spark, tables_dir), k, start, step, incremental=True)
    return publish_table(spark, result, f"{out}/result")


def ladder_top_k(spark: SparkSession, tables_dir: str, k: int = 100, ladder=PR.DEFAULT_LADDER,
                 output_dir: str | None = None) -> DataFrame:
    """Approximate top-k from the first ladder rung holding k triangles."""
    PR.check_k(k)
    out = output_folder(spark, "ladder_top_k", output_dir)
    return publish_table(spark, PR.top_k_ladder(edge_rows(spark, tables_dir), k, ladder), f"{out}/result")


def ladder_incremental_top_k(spark: SparkSession, tables_dir: str, k: int = 100, ladder=PR.DEFAULT_LADDER,
                             output_dir: str | None = None) -> DataFrame:
    """The ladder answer, carrying triangles found on earlier rungs forward."""
    PR.check_k(k)
    out = output_folder(spark, "ladder_incremental_top_k", output_dir)
    result = PR.top_k_ladder(edge_rows(spark, tables_dir), k, ladder, incremental=True)
    return publish_table(spark, result, f"{out}/result")


def all_triangles_ranked(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every triangle with its global rank, published as a table."""
    ensure_checkpoint_dir(spark)
    out = output_folder(spark, "all_triangles_ranked", output_dir)
    return publish_table(spark, rank_all(find_triangles(clean_graph(spark, tables_dir))), f"{out}/result")


def bottom_k_triangles(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return rank_bottom_k(find_triangles(clean_graph(spark, tables_dir)), k)


def threshold_descent(spark: SparkSession, tables_dir: str, k: int = 1000, start: float = 0.8,
                      step: float = 0.1) -> DataFrame:
    """One row per rung visited: step, threshold, triangles found (capped at k)."""
    d = PR.threshold_descent(edge_rows(spark, tables_dir), k, start, step, candidates=False)
    return spark.createDataFrame(d.rungs, "step int, threshold double, triangles_found bigint")


def _bound(spark: SparkSession, tables_dir: str, k: int, start: float, step: float) -> tuple[DataFrame, PR.Bound]:
    rows = edge_rows(spark, tables_dir)
    return rows, PR.pruning_bound(rows, PR.threshold_descent(rows, k, start, step))


def pruning_bound(spark: SparkSession, tables_dir: str, k: int = 1000, start: float = 0.8,
                  step: float = 0.1) -> DataFrame:
    """The stopping rung, its candidates, tau, p1, p2 and the bound."""
    _, b = _bound(spark, tables_dir, k, start, step)
    return spark.createDataFrame(
        [(b.threshold, b.candidates, b.tau, b.p1, b.p2, b.bound)],
        "threshold double, candidates bigint, tau double, p1 double, p2 double, bound double")


def light_band_stats(spark: SparkSession, tables_dir: str, k: int = 1000, start: float = 0.8,
                     step: float = 0.1) -> DataFrame:
    """Size and minimum of the band between the bound and the stopping rung."""
    rows, b = _bound(spark, tables_dir, k, start, step)
    return spark.createDataFrame([(b.lower, b.threshold, *PR.light_band_stats(rows, b.lower, b.threshold))],
                                 "lower double, upper double, edges bigint, min_probability double")


def pruned_search_edges(spark: SparkSession, tables_dir: str, k: int = 1000, start: float = 0.8,
                        step: float = 0.1, output_dir: str | None = None) -> DataFrame:
    """The final search graph of the pruned job: heavy edges plus the light band."""
    out = output_folder(spark, "pruned_search_edges", output_dir)
    return publish_table(spark, PR.pruned_search_edges(*_bound(spark, tables_dir, k, start, step)), f"{out}/result")


class RoundLimitReached(RuntimeError):
    """Raised when a resumable job stops after its allowed number of rounds."""


def resumable_pruned_top_k(spark: SparkSession, tables_dir: str, k: int = 100, start: float = 0.8,
                           step: float = 0.1, state_dir: str | None = None,
                           max_rounds: int | None = None) -> DataFrame:
    """The pruned job made restartable.

    Each finished round is recorded durably in ``state_dir``: the round's
    candidates as a table and a small JSON marker written after them.  A
    rerun with the same ``state_dir`` skips every recorded round and goes on
    from the last one.  The final answer is published once, atomically, to
    ``state_dir/result``; a rerun after that simply reads it.

    ``max_rounds`` stops this invocation after that many new rounds by
    raising ``RoundLimitReached`` (for time-boxed runs); rerun to continue.
    """
    PR.check_k(k)
    rungs = PR.descent_rungs(start, step)
    ensure_checkpoint_dir(spark)
    state = output_folder(spark, "resumable_pruned_top_k", state_dir)
    result_path = f"{state}/result"
    params = {"k": k, "start": start, "step": step}

    def recorded():
        done = []
        for name in fs.list_names(spark, state):
            if name.startswith("round-") and name.endswith(".json"):
                done.append(json.loads(fs.read_text(spark, f"{state}/{name}")))
        return sorted(done, key=lambda r: r["round"])

    earlier = recorded()
    if earlier and earlier[0]["params"] != params:
        raise ValueError(f"{state} holds rounds of another run: {earlier[0]['params']}")
    if fs.exists(spark, f"{result_path}/_SUCCESS"):
        return spark.read.parquet(result_path)

    budget = [max_rounds]

    def record(info: dict, candidates: DataFrame) -> None:
        if budget[0] is not None:
            if budget[0] <= 0:
                raise RoundLimitReached(f"stopped before round {info['round']}")
            budget[0] -= 1
        # A fresh folder per attempt: a crashed attempt's files are never reused.
        info["table"] = f"round-{info['round']:03d}-{uuid.uuid4().hex}.parquet"
        candidates.write.parquet(f"{state}/{info['table']}")
        fs.write_text(spark, f"{state}/round-{info['round']:03d}.json", json.dumps(info))

    rows = edge_rows(spark, tables_dir)
    row_counts, highest = PR.reaching(rows, "probability", rungs)
    searched = recorded()
    last = searched[-1] if searched else None
    # Go on from the last recorded search.
    while last is None or (last["found"] < k and last["threshold"] != 0.0):
        i = PR.next_rung(row_counts, k, None if last is None else last["round"])
        cand = PR.materialize(top_k_triangles(find_triangles(PR.heavy_graph(rows, rungs[i])), k))
        n, tau = PR.candidate_stats(cand)
        last = {"round": i, "threshold": rungs[i], "found": n, "tau": tau, "params": params}
        record(last, cand)
    final = spark.read.parquet(f"{state}/{last['table']}")
    if last["threshold"] != 0.0:
        final = PR.complete_top_k(rows, k, last["threshold"], final, PR.lowest_useful(last["tau"], highest))
    return publish_table(spark, final, result_path)
