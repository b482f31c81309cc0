"""Round trips, restarts, the run-time model and the sketches."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from ugraph import schemas
from ugraph.operators.profile import approx_probability_quantiles, approx_triangle_count
from ugraph.operators.edges import build_graph
from ugraph.operators.runtime_model import fit_runtime_model, predict_runtimes
from ugraph.operators.runs import normalize_runs
from ugraph.operators.triangles import triangle_count
from ugraph.plans import topk_jobs as TJ
from ugraph.plans.common import raw_edges
from ugraph.sources.sinks import write_edges_csv, write_triangles
from ugraph.sources.tables import read_csv_with_header, read_edges_csv, read_edges_text, read_table, triangles_from_rows


def test_edge_csv_round_trip(make_edges, spark, scratch):
    rows = [(1, 2, 0.1), (3, 4, 1 / 3), (5, 6, 9.5e-05), (7, 8, 0.30000000000000004)]
    write_edges_csv(make_edges(rows), f"{scratch}/e")
    back = read_edges_csv(spark, f"{scratch}/e", schemas.PROB_EDGES).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    inferred = read_edges_csv(spark, f"{scratch}/e").collect()
    assert sorted(tuple(r) for r in inferred) == sorted(rows)
    text = read_edges_text(spark, f"{scratch}/e").collect()
    assert sorted((int(r["src"]), int(r["dst"]), r["probability"]) for r in text) == sorted(rows)


def test_triangle_csv_quotes_labels(make_edges, spark, scratch):
    from ugraph.operators.ranking import top_k_triangles
    from ugraph.operators.triangles import find_triangles
    res = top_k_triangles(find_triangles(build_graph(make_edges([(1, 2, 0.5), (2, 3, 0.5), (1, 3, 0.5)]))), 5)
    write_triangles(res, f"{scratch}/t", format="csv")
    back = spark.read.option("header", "true").csv(f"{scratch}/t").collect()
    assert [r["triangle"] for r in back] == ["1,2,3"]


def test_resumable_job_survives_stops(spark, small_dir, scratch):
    want = [tuple(r) for r in TJ.exhaustive_top_k(spark, small_dir, k=100).orderBy("rank").collect()]
    state = f"{scratch}/state"
    stops = 0
    while True:
        try:
            got = TJ.resumable_pruned_top_k(spark, small_dir, k=100, start=0.9, step=0.1,
                                            state_dir=state, max_rounds=1)
            break
        except TJ.RoundLimitReached:
            stops += 1
    assert stops >= 1
    assert [tuple(r) for r in got.orderBy("rank").collect()] == want
    again = TJ.resumable_pruned_top_k(spark, small_dir, k=100, start=0.9, step=0.1, state_dir=state)
    assert [tuple(r) for r in again.orderBy("rank").collect()] == want
    with pytest.raises(ValueError):
        TJ.resumable_pruned_top_k(spark, small_dir, k=50, start=0.9, step=0.1, state_dir=state)


def test_runtime_model_holds_out(spark, data_root):
    runs = read_table(spark, os.path.join(data_root, "sf0.1"), "run_log")
    n = normalize_runs(runs)
    ok = n.filter(F.col("time_sec").isNotNull() & (F.col("exit_code").isNull() | (F.col("exit_code") == 0)))
    test_ids = ok.filter(F.xxhash64("run_id") % 5 == 0).select("run_id")
    train = runs.join(test_ids, "run_id", "left_anti")
    pred = predict_runtimes(fit_runtime_model(train), runs)
    assert pred.filter(F.col("predicted_time_sec") <= 0).count() == 0
    assert pred.count() == runs.select("run_id").distinct().count()
    held = (pred.join(test_ids, "run_id").join(ok.select("run_id", "time_sec"), "run_id")
            .select((F.abs(F.col("predicted_time_sec") - F.col("time_sec")) / F.col("time_sec")).alias("e")))
    assert held.agg(F.percentile("e", 0.5)).first()[0] <= 0.25


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approx_triangle_count_keeps_its_error(spark, data_root, size):
    g = build_graph(raw_edges(spark, os.path.join(data_root, size)))
    exact = triangle_count(g).first()[0]
    for seed in (7, 8, 9):
        assert abs(approx_triangle_count(g, seed=seed).first()[0] - exact) <= 0.05 * exact


def test_used_folders_are_refused(spark, small_dir, scratch):
    from ugraph.plans.topk_jobs import exhaustive_top_k
    assert exhaustive_top_k(spark, small_dir, k=5, output_dir=scratch + "/top").count() == 5
    with pytest.raises(FileExistsError):
        exhaustive_top_k(spark, small_dir, k=9, output_dir=scratch + "/top")


def test_graphs_without_edges_stay_empty(spark, scratch):
    from ugraph.plans.distribution_jobs import make_uncertain_graphs
    spark.createDataFrame([(1, 1)], "node_1 long, node_2 long").write.parquet(scratch + "/plain_edges.parquet")
    got = make_uncertain_graphs(spark, scratch, output_dir=scratch + "/graphs")
    assert got.columns == ["distribution", "src", "dst", "probability"] and got.count() == 0


def test_per_vertex_ranking_takes_any_k(spark, small_dir):
    from ugraph.plans.triangle_queries import top_k_per_vertex
    g = build_graph(raw_edges(spark, small_dir))
    assert top_k_per_vertex(spark, small_dir, k=100_000).count() == 3 * triangle_count(g).first()[0]


def test_approx_quantiles_rank_error(spark, small_dir):
    g = build_graph(raw_edges(spark, small_dir))
    probs = sorted(r[0] for r in g.select("probability").collect())
    n = len(probs)
    for r in approx_probability_quantiles(g).collect():
        lo, hi = r["q"] * n - 0.01 * n, r["q"] * n + 0.01 * n
        ranks = [i + 1 for i, p in enumerate(probs) if p == r["value"]]
        assert any(lo <= x <= hi for x in ranks)


def test_approx_distinct_vertices(spark, data_root):
    from ugraph.plans.graph_queries import VERTEX_LIST_SQL, approx_distinct_vertices
    d = os.path.join(data_root, "sf0.01")
    exact = len(duck(d).execute(VERTEX_LIST_SQL).fetchall())
    est = approx_distinct_vertices(spark, d).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_header_csv_and_saved_rows(spark, scratch):
    path = f"{scratch}/runs.csv"
    with open(path, "w") as fh:
        fh.write("script,cores,dataset,k,time\n")
        fh.write("df_pruned.py,8,bands_uniform,100, 12.5\n")
        fh.write("rdd_exhaustive.py,1,proteins,10,600.25\n")
    df = read_csv_with_header(spark, path, rename={"time": "time_text"})
    assert df.columns == ["script", "cores", "dataset", "k", "time_text"]
    assert [r["time_text"] for r in df.orderBy("script").collect()] == ["12.5", "600.25"]
    known = triangles_from_rows(spark, [("1,2,3", 0.5), ("4,5,6", 0.25)]).orderBy("a").collect()
    assert [(r["a"], r["b"], r["c"], r["probability"]) for r in known] == [(1, 2, 3, 0.5), (4, 5, 6, 0.25)]
    assert triangles_from_rows(spark, []).count() == 0


def test_command_line_runs_a_job(spark, small_dir, scratch):
    from ugraph.__main__ import main, parse
    with pytest.raises(SystemExit):
        parse(["no_such_job", "--tables", small_dir])
    assert main(["exhaustive_top_k", "--tables", small_dir, "--k", "3", "--output", f"{scratch}/out"]) == 0
    got = spark.read.parquet(f"{scratch}/out/result").orderBy("rank").collect()
    want = TJ.exhaustive_top_k(spark, small_dir, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_text_reader_separator_is_literal(spark, scratch):
    path = f"{scratch}/pipes.txt"
    with open(path, "w") as fh:
        fh.write("1|2|0.5\n3|4|x\n")
    rows = sorted(tuple(r) for r in read_edges_text(spark, path, sep="|").collect())
    assert rows == [("1", "2", 0.5), ("3", "4", None)]
