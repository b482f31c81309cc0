"""Text edge lines, saved labels and run-log normalisation on rows built here."""

import datetime as dt

from ugraph import schemas
from ugraph.operators.runs import normalize_runs
from ugraph.sources import edge_lines as EL
from ugraph.sources.saved import parse_saved_triangles


def lines_df(spark, lines):
    rows = [("f1.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.EDGE_LINES)


def test_line_classes_and_reasons(spark):
    # Made-up delivered lines, one per rule.
    lines = [
        "src,dst,probability",      # header: skipped
        "",                          # blank: skipped
        "   ",                       # blank after trimming: skipped
        "1,2,0.5",
        " 3 , 4 ,0.25 \r",           # spaces and a carriage return
        "5,6,0.7,an evidence tag",   # fourth field ignored
        "7,8",                       # two fields
        "7\t8\t0.5",                 # tab-separated: one field
        ",8,0.5",                    # empty src
        "7,8,nan",
        "7,8,inf",
        "7,8,abc",
        "7,8,9.5e-05",
        "7,8,1.5",
        "7,8,-0.1",
        "9,9,0.5",                   # loop
        "a,B,1.0",                   # text ids are fine
        "3\t,\t4,\t0.5\t",            # tabs beside commas
    ]
    got = {r["line_no"]: (r["status"], r["reason"], r["src"], r["dst"], r["probability"])
           for r in EL.classify_lines(lines_df(spark, lines)).collect()}
    assert got[1][0] == got[2][0] == got[3][0] == "skipped"
    assert got[4] == ("accepted", None, "1", "2", 0.5)
    assert got[5] == ("accepted", None, "3", "4", 0.25)
    assert got[6] == ("accepted", None, "5", "6", 0.7)
    assert [got[i][1] for i in (7, 8, 9)] == ["fields"] * 3
    assert [got[i][1] for i in (10, 11, 12)] == ["probability"] * 3
    assert got[13] == ("accepted", None, "7", "8", 9.5e-05)
    assert [got[i][1] for i in (14, 15)] == ["range", "range"]
    assert got[16][1] == "loop"
    assert got[17] == ("accepted", None, "a", "B", 1.0)
    assert got[18] == ("accepted", None, "3", "4", 0.5)


def test_text_graph_keeps_highest_and_text_order(spark):
    lines = ["10,9,0.2", "9,10,0.6", "10,9,0.4"]
    g = EL.text_graph(EL.classify_lines(lines_df(spark, lines))).collect()
    assert [(r["src"], r["dst"], r["probability"]) for r in g] == [("10", "9", 0.6)]


def test_repeated_delivery_counts_once(spark):
    rows = [("f.csv", 1, "1,2,0.5"), ("f.csv", 1, "1,2,0.5"), ("f.csv", 2, "x")]
    audit = EL.file_audit(EL.classify_lines(spark.createDataFrame(rows, schemas.EDGE_LINES))).collect()
    assert [(r["lines"], r["accepted"], r["skipped"], r["rejected"]) for r in audit] == [(2, 1, 0, 1)]


def test_saved_labels(spark):
    # Made-up saved answers, most of them malformed on purpose.
    rows = [
        (1, 10, 1, "3,1,2", 0.5),
        (2, 10, 2, "4, 5 ,6", None),
        (3, 10, 3, "7,8", 0.4),
        (4, 10, 4, "", 0.4),
        (5, 10, 5, "9,9,10", 0.4),
        (6, 10, 6, "09,9,10", 0.4),                      # 09 and 9 are the same number
        (7, 10, 7, "1,x,2", 0.4),
        (8, 10, 8, "99999999999999999999,1,2", 0.4),     # does not fit a BIGINT id
        (1, 10, 1, "3,1,2", 0.5),                        # identical repeat
        (9, None, 9, "1,2,3", 0.3),
    ]
    got = parse_saved_triangles(spark.createDataFrame(rows, schemas.SAVED_TRIANGLES)).orderBy("result_id").collect()
    assert [(r["result_id"], r["a"], r["b"], r["c"], r["triangle"], r["triangle_prob"]) for r in got] == [
        (1, 1, 2, 3, "1,2,3", 0.5), (2, 4, 5, 6, "4,5,6", None), (9, 1, 2, 3, "1,2,3", 0.3)]


def test_run_normalisation(spark):
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Made-up log rows: padded, empty, missing and non-numeric times.
    rows = [
        (1, "df_pruned.py", 8, "bands_power_law", 100, 0.8, " 12.5", 0, t, t),
        (2, "src/rdd_exhaustive.py", 1, "proteins", 10, None, "", 137, t, t),
        (3, "df_exhaustive.py", None, "roads_uniform", 10, None, None, None, t, t),
        (4, "df_ladder_a.py", 2, "bands_normal", 10, None, "n/a", 0, t, t),
        (1, "df_pruned.py", 8, "bands_power_law", 100, 0.8, " 12.5", 0, t, t),
    ]
    got = normalize_runs(spark.createDataFrame(rows, schemas.RUN_LOG)).orderBy("run_id").collect()
    assert [(r["run_id"], r["algorithm"], r["distribution"], r["time_sec"]) for r in got] == [
        (1, "df_pruned", "power_law", 12.5), (2, "src/rdd_exhaustive", "", None),
        (3, "df_exhaustive", "uniform", None), (4, "df_ladder_a", "normal", None)]
