"""Answers carried over from earlier runs, and graphs and logs that arrive as files."""

import os

import pytest

from tests.helpers import answer, as_answer, clean, top_k, triangles
from tests.test_structure import clique, random_rows
from ugraph import schemas
from ugraph.plans import delivery_queries as DQ
from ugraph.plans import run_queries as RQ
from ugraph.plans import saved_queries as SV
from ugraph.sources.tables import read_csv_with_header

ROWS = random_rows(7, 30, 260, (0.2, 0.5, 0.9, 0.95)) + clique([100, 101, 102], 0.99)
SAVED = {
    "none": [],
    "many": [(",".join(map(str, t[:3])), 0.1) for t in triangles(clean(ROWS))[::2]],
    "stale": [("500,501,502", 1.0), ("100, 102,101", 0.5), ("102,101,100", float("nan")), ("100,101,102", None)],
    "invalid": [("1,2", 0.9), ("", 0.9), ("1,1,2", 0.9), ("a,b,c", 0.9), ("1,2,99999999999999999999", 0.9)],
}


@pytest.mark.parametrize("saved", SAVED)
def test_saved_answers_change_only_what_is_known(spark, make_edges, scratch, saved):
    make_edges(ROWS).write.parquet(f"{scratch}/prob_edges.parquet")
    half = len(SAVED[saved]) // 2
    (spark.createDataFrame([(i, 1, i, label, p) for i, (label, p) in enumerate(SAVED[saved][:half])], schemas.SAVED_TRIANGLES)
     .write.parquet(f"{scratch}/saved_triangles.parquet"))
    got = SV.seeded_top_k(spark, scratch, k=20, answers=SAVED[saved][half:])
    assert answer(got) == as_answer(top_k(triangles(clean(ROWS)), 20))
    best = {}
    for label, p in SAVED[saved]:
        ids = label.replace(" ", "").split(",")
        if len(set(ids)) == 3 and all(i.isdigit() for i in ids):
            best.setdefault(tuple(sorted(map(int, ids))), []).append(p)
    for r in got.collect():
        scores = best.get((r["a"], r["b"], r["c"]))
        assert r["known"] == (scores is not None)
        assert r["saved_prob"] == max((p for p in scores or () if p is not None and p == p), default=None)


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_ids_ordered_as_text_and_as_numbers(spark, scratch):
    lines = ["src,dst,probability", "9,10,0.1", " 10 ,100,0.7\r", "100,9,0.3,note", "9,100,0.2", "9,11,0.5", "11,10,0.5",
             "010,9,1.0", "+9,10,1.0", "99999999999999999999,9,1", "9,9,1", "9,10,nan", "9,10,2", "9,10", "",
             "a,10,1", "2,3,0.5", "3,1,0.5", "1,2,0.5", "20,3,0.5", "20,1,0.5"]
    write_lines(f"{scratch}/in", "edges.txt", lines)
    got = {(r["a"], r["b"], r["c"]): tuple(r)[3:] for r in DQ.compare_id_orders(spark, f"{scratch}/in", k=1).collect()}
    # (1, 2, 3) and (1, 3, 20) tie: as text, 20 comes before 3.
    assert got == {(1, 2, 3): (1, 1, "1,2,3", "1,2,3", 0.125, 0.125)}
    got = {(r["a"], r["b"], r["c"]): tuple(r)[3:] for r in DQ.compare_id_orders(spark, f"{scratch}/in", k=9).collect()}
    assert got[1, 3, 20] == (2, 2, "1,3,20", "1,20,3", 0.125, 0.125)
    assert got[9, 10, 11] == (3, 3, "9,10,11", "10,11,9", (0.1 * 0.5) * 0.5, (0.5 * 0.5) * 0.1)
    assert got[9, 10, 100] == (4, 4, "9,10,100", "10,100,9", (0.1 * 0.7) * 0.3, (0.7 * 0.3) * 0.1)
    assert len(got) == 4


def test_columns_are_bound_by_each_header(spark, scratch):
    write_lines(f"{scratch}/in/experiment=main", "a.csv", ["script,cores,dataset,k,time", 'a.py,8,"x,y",10, 1.5 ', "a.py,,z,10,"])
    write_lines(f"{scratch}/in/experiment=main", "b.csv", ["k,time,script,dataset,cores", '10,"",b.py,"x,y",8', "20,2,b.py,z,8"])
    write_lines(f"{scratch}/in/experiment=other", "c.csv", ["k,time,script,dataset,cores"])
    df = read_csv_with_header(spark, f"{scratch}/in", schema=RQ.RUN_FILE_SCHEMA)
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, [
        ("a.py", 8, "x,y", 10, " 1.5 ", "main"), ("a.py", None, "z", 10, None, "main"),
        ("b.py", 8, "x,y", 10, "", "main"), ("b.py", 8, "z", 20, "2", "main")]))
    report = RQ.experiment_files_report(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [tuple(r) for r in report] == [("main", 4, 2, 2, 1, 2, 2, 8)]
    write_lines(f"{scratch}/in/experiment=main", "d.csv", ["script,cores", "a.py,8"])
    with pytest.raises(ValueError):
        read_csv_with_header(spark, f"{scratch}/in", schema=RQ.RUN_FILE_SCHEMA)
