"""Small graphs with known answers, and the edge cases of the cleaning rules."""

import math

import pytest
from pyspark.sql import types as T

from tests.helpers import answer
from ugraph.operators import pruning as PR
from ugraph.operators.edges import build_graph, heavy_edges, light_edges, union_edges
from ugraph.operators.ranking import top_k_triangles
from ugraph.operators.triangles import find_triangles, vertex_degrees

TOY = [(1, 2, 0.1), (2, 4, 0.9), (4, 1, 0.8), (2, 3, 0.6), (3, 4, 0.2), (4, 5, 0.7), (1, 3, 0.5),
       (1, 6, 0.9), (2, 6, 0.9)]
TOY_ANSWER = [((2, 3, 4), 0.108), ((1, 2, 6), 0.081), ((1, 3, 4), 0.080), ((1, 2, 4), 0.072), ((1, 2, 3), 0.030)]
ADVERSARIAL = [(1, 2, 1.0), (1, 3, 0.69), (2, 3, 1.0), (2, 4, 0.71), (2, 5, 0.71), (4, 5, 0.71), (4, 6, 0.8),
               (5, 6, 0.9)]


def close(got, want):
    assert [g[:3] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert math.isclose(g[3], w[1], rel_tol=0, abs_tol=1e-12)


def exhaustive(edges, k):
    return answer(top_k_triangles(find_triangles(build_graph(edges)), k))


def test_toy_graph(make_edges):
    close(exhaustive(make_edges(TOY), 10), TOY_ANSWER)


def test_toy_degrees(make_edges):
    deg = {r["id"]: r["degree"] for r in vertex_degrees(build_graph(make_edges(TOY))).collect()}
    assert deg == {1: 4, 2: 4, 3: 3, 4: 4, 5: 1, 6: 2}


def test_adversarial_exhaustive(make_edges):
    close(exhaustive(make_edges(ADVERSARIAL), 10),
          [((1, 2, 3), 0.69), ((4, 5, 6), 0.5112), ((2, 4, 5), 0.357911)])


@pytest.mark.parametrize("incremental", [False, True])
def test_adversarial_pruned(make_edges, incremental):
    g = build_graph(make_edges(ADVERSARIAL))
    got = answer(PR.top_k_pruned(g, 2, start=0.7, step=0.1, incremental=incremental))
    assert [x[:3] for x in got] == [(1, 2, 3), (4, 5, 6)]


def test_adversarial_bound(make_edges):
    g = build_graph(make_edges(ADVERSARIAL))
    d = PR.threshold_descent(g, 2, 0.7, 0.1)
    b = PR.pruning_bound(g, d)
    assert (b.p1, b.p2) == (1.0, 1.0)
    assert math.isclose(b.bound, 0.357911, abs_tol=1e-12)
    n, low = PR.light_band_stats(g, b.lower, b.threshold)
    assert (n, low) == (1, 0.69)


@pytest.mark.parametrize("incremental", [False, True])
def test_adversarial_ladder_misses_the_best(make_edges, incremental):
    g = build_graph(make_edges(ADVERSARIAL))
    got = answer(PR.top_k_ladder(g, 2, incremental=incremental))
    assert [x[:3] for x in got] == [(4, 5, 6), (2, 4, 5)]


def test_incremental_scores_are_bit_identical(make_edges):
    g = build_graph(make_edges(ADVERSARIAL))
    want = exhaustive(make_edges(ADVERSARIAL), 3)
    got = answer(PR.top_k_pruned(g, 3, start=0.7, step=0.1, incremental=True))
    assert got == want


def test_ties_break_by_ids(make_edges):
    k4 = [(a, b, 0.5) for a in range(1, 5) for b in range(a + 1, 5)]
    got = exhaustive(make_edges(k4), 2)
    assert got == [(1, 2, 3, 0.125), (1, 2, 4, 0.125)]


def test_string_ids_order_as_text(spark):
    schema = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
                           T.StructField("probability", T.DoubleType())])
    e = spark.createDataFrame([("2", "9", 0.5), ("9", "10", 0.5), ("10", "2", 0.5)], schema)
    got = top_k_triangles(find_triangles(build_graph(e)), 5).collect()
    assert [r["triangle"] for r in got] == ["10,2,9"]


def test_integer_ids_order_as_numbers(make_edges):
    e = make_edges([(2, 9, 0.5), (9, 10, 0.5), (10, 2, 0.5)])
    got = top_k_triangles(find_triangles(build_graph(e)), 5).collect()
    assert [r["triangle"] for r in got] == ["2,9,10"]


def test_repeats_loops_and_reversals_change_nothing(make_edges):
    dirty = TOY + [(2, 1, 0.05), (3, 3, 0.9), (1, 2, 0.1), (6, 1, 0.2)]
    close(exhaustive(make_edges(dirty), 10), TOY_ANSWER)


def test_invalid_rows_are_dropped(make_edges):
    # Made-up invalid rows: a missing endpoint and bad probabilities.
    dirty = TOY + [(None, 3, 0.9), (1, None, 0.9), (5, 6, None), (5, 6, float("nan")), (5, 6, -0.1),
                   (5, 6, 1.5), (3, 5, float("nan"))]
    close(exhaustive(make_edges(dirty), 10), TOY_ANSWER)


def test_tiny_probability_is_a_number(make_edges):
    g = build_graph(make_edges(ADVERSARIAL + [(7, 8, 9e-05)]))
    assert PR.two_largest(g) == (1.0, 1.0)
    got = answer(PR.top_k_pruned(g, 2, start=0.7, step=0.1))
    assert [x[:3] for x in got] == [(1, 2, 3), (4, 5, 6)]


@pytest.mark.parametrize("incremental", [False, True])
def test_bound_uses_the_kth_best(make_edges, incremental):
    rows = [r if r[:2] != (1, 3) else (1, 3, 0.45) for r in ADVERSARIAL]
    g = build_graph(make_edges(rows))
    got = answer(PR.top_k_pruned(g, 2, start=0.7, step=0.1, incremental=incremental))
    assert [x[:3] for x in got] == [(4, 5, 6), (1, 2, 3)]
    assert math.isclose(got[0][3], 0.5112, abs_tol=1e-12) and math.isclose(got[1][3], 0.45, abs_tol=1e-12)


def test_zero_probability_edge(make_edges):
    g = build_graph(make_edges([(1, 2, 0.0), (2, 3, 0.5), (1, 3, 0.5)]))
    assert answer(top_k_triangles(find_triangles(g), 1)) == [(1, 2, 3, 0.0)]
    assert answer(PR.top_k_pruned(g, 1)) == [(1, 2, 3, 0.0)]
    assert answer(PR.top_k_pruned(g, 1, incremental=True)) == [(1, 2, 3, 0.0)]
    assert answer(PR.top_k_ladder(g, 1)) == []
    assert answer(PR.top_k_ladder(g, 1, incremental=True)) == []


@pytest.mark.parametrize("rows", [[], [(1, 2, 0.5)], [(1, 2, 0.5), (2, 3, 0.5), (3, 4, 0.5)]])
def test_no_triangles_gives_an_empty_answer(make_edges, rows):
    g = build_graph(make_edges(rows))
    for df in (top_k_triangles(find_triangles(g), 3), PR.top_k_pruned(g, 3), PR.top_k_ladder(g, 3)):
        assert df.columns == ["rank", "a", "b", "c", "triangle", "probability"]
        assert df.count() == 0


@pytest.mark.parametrize("bad", [dict(k=0), dict(k=-1), dict(k=1.5), dict(start=1.2), dict(start=-0.1),
                                 dict(step=0), dict(step=-0.1)])
def test_invalid_parameters_raise(make_edges, bad):
    g = build_graph(make_edges(TOY))
    args = dict(k=2, start=0.8, step=0.1)
    args.update(bad)
    with pytest.raises(ValueError):
        PR.top_k_pruned(g, **args)


def test_rungs_are_exact():
    assert PR.descent_rungs(0.8, 0.1) == [0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.0]
    assert PR.descent_rungs(0.75, 0.1)[-2:] == [0.05, 0.0]
    assert PR.descent_rungs(0.0, 0.1) == [0.0]


def test_triangle_plan_stays_in_the_jvm(make_edges):
    plan = find_triangles(build_graph(make_edges(TOY)))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan


def test_label_and_score_operators(spark):
    from ugraph.operators.triangles import label_triangles, score_triangles
    t = spark.createDataFrame([(1, 2, 3, 0.5, 0.5, 0.8)], "a bigint, b bigint, c bigint, p_ab double, p_bc double, "
                                                          "p_ac double")
    r = label_triangles(score_triangles(t)).first()
    assert (r["triangle"], r["probability"]) == ("1,2,3", (0.5 * 0.5) * 0.8)


def test_named_incremental_variants(make_edges):
    g = build_graph(make_edges(ADVERSARIAL))
    assert answer(PR.top_k_incremental(g, 2, start=0.7)) == answer(PR.top_k_pruned(g, 2, start=0.7))
    assert answer(PR.top_k_ladder_incremental(g, 2)) == answer(PR.top_k_ladder(g, 2))


@pytest.mark.parametrize("strict", [False, True])
def test_rows_per_rung(make_edges, strict):
    rows = [(i, i + 1, i / 40) for i in range(41)]
    for rungs in (PR.descent_rungs(0.8, 0.1), PR.descent_rungs(1.0, 0.003), [0.4, 0.7, 0.0], [0.5]):
        want = [sum(p > t if strict else p >= t for _, _, p in rows) for t in rungs]
        assert PR.rung_row_counts(make_edges(rows), rungs, strict) == want


def test_searches_take_repeated_rows(make_edges):
    rows = make_edges(ADVERSARIAL + [(a, b, p / 2) for a, b, p in ADVERSARIAL])
    want = exhaustive(make_edges(ADVERSARIAL), 2)
    assert answer(PR.top_k_pruned(rows, 2)) == answer(PR.top_k_pruned(rows, 2, incremental=True)) == want


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_known_triangles_are_skipped(make_edges, max_bytes):
    g = build_graph(make_edges(TOY))
    known = top_k_triangles(find_triangles(g), 2)
    left = PR.triangles_excluding(g, known, max_bytes).select("a", "b", "c").collect()
    assert sorted(tuple(r) for r in left) == sorted(t for t, _ in TOY_ANSWER[2:])


def test_heavy_and_light_edges_unite(make_edges):
    g = build_graph(make_edges(TOY))
    both = union_edges(heavy_edges(g, 0.6), light_edges(g, 0.2, 0.6)).collect()
    assert sorted(tuple(r) for r in both) == sorted(tuple(r) for r in heavy_edges(g, 0.2).collect())
