"""Every strategy against brute force on small random graphs with many ties."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import answer, as_answer, clean, ladder_top_k, top_k, triangles
from ugraph.operators import pruning as PR
from ugraph.operators import triangles as TR
from ugraph.operators.edges import build_graph
from ugraph.operators.ranking import bottom_k_triangles, rank_all, top_k_triangles
from ugraph.operators.triangles import (
    close_wedges,
    find_triangles,
    triangle_matches_on_rows,
    triangles_by_adjacency,
    wedges,
)
from ugraph.operators.edges import valid_oriented_rows


def random_rows(seed, n=14, m=45):
    rnd = random.Random(seed)
    levels = [0.0, 0.1, 0.25, 0.5, 0.69, 0.7, 0.71, 0.8, 0.9, 1.0]
    rows = []
    for _ in range(m):
        a, b = rnd.randrange(n), rnd.randrange(n)
        p = rnd.choice(levels) if rnd.random() < 0.7 else round(rnd.random(), 3)
        rows.append((a, b, p))
    # A hub joined to most vertices, plus repeats and reversed repeats.
    rows += [(n, x, rnd.choice(levels)) for x in range(0, n, 2)]
    rows += [(b, a, p) for a, b, p in rows[:5]]
    return rows


def tri_rows(df):
    return sorted(tuple(r) for r in df.select("a", "b", "c", "p_ab", "p_bc", "p_ac", "probability").collect())


@pytest.mark.parametrize("seed", range(4))
def test_enumerations_agree_with_brute_force(make_edges, seed):
    rows = random_rows(seed)
    want = sorted(triangles(clean(rows)))
    g = build_graph(make_edges(rows))
    assert tri_rows(find_triangles(g)) == want
    assert tri_rows(find_triangles(g, orientation="id")) == want
    assert tri_rows(triangles_by_adjacency(g)) == want
    assert tri_rows(close_wedges(wedges(g), g)) == want


@pytest.mark.parametrize("seed", range(2))
def test_top_k_strategies_agree(make_edges, seed):
    rows = random_rows(seed)
    tris = triangles(clean(rows))
    g = build_graph(make_edges(rows)).cache()
    for k in (1, 4, 200):
        want = as_answer(top_k(tris, k))
        assert answer(top_k_triangles(find_triangles(g), k)) == want
        for start, step in ((0.8, 0.1), (0.75, 0.3)):
            assert answer(PR.top_k_pruned(g, k, start, step)) == want
            assert answer(PR.top_k_pruned(g, k, start, step, incremental=True)) == want
        lad = as_answer(ladder_top_k(clean(rows), k))
        assert answer(PR.top_k_ladder(g, k)) == lad
        assert answer(PR.top_k_ladder(g, k, incremental=True)) == lad
        assert answer(bottom_k_triangles(find_triangles(g), k)) == as_answer(top_k(tris, k, descending=False))
    g.unpersist()


def test_rank_all_numbers_every_triangle(make_edges):
    rows = random_rows(11, n=20, m=90)
    tris = top_k(triangles(clean(rows)), 10 ** 9)
    ranked = rank_all(find_triangles(build_graph(make_edges(rows)).repartition(5))).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(tris) + 1))
    assert [(r["a"], r["b"], r["c"], r["probability"]) for r in ranked] == as_answer(tris)


def test_matches_on_rows_equal_dedup_of_all_matches(make_edges):
    rows = random_rows(5) + random_rows(5)[:20]
    oriented = [(min(a, b), max(a, b), p) for a, b, p in rows if a != b]
    want = {}
    by_pair = {}
    for a, b, p in oriented:
        by_pair.setdefault((a, b), []).append(p)
    verts = sorted({x for e in by_pair for x in e})
    for a in verts:
        for b in verts:
            for c in verts:
                if a < b < c and (a, b) in by_pair and (b, c) in by_pair and (a, c) in by_pair:
                    scores = [(x * y) * z for x in by_pair[(a, b)] for y in by_pair[(b, c)] for z in by_pair[(a, c)]]
                    want[(a, b, c)] = (len(scores), max(scores))
    got = triangle_matches_on_rows(valid_oriented_rows(make_edges(rows))).collect()
    assert {(r["a"], r["b"], r["c"]): (r["matches"], r["probability"]) for r in got} == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7), st.sampled_from([0.0, 0.3, 0.5, 0.7, 0.8, 1.0])),
                min_size=0, max_size=30),
       st.integers(1, 6))
def test_flipping_endpoints_changes_nothing(make_edges, rows, k):
    flipped = [(b, a, p) for a, b, p in rows]
    want = as_answer(top_k(triangles(clean(rows)), k))
    assert answer(top_k_triangles(find_triangles(build_graph(make_edges(flipped))), k)) == want
    assert answer(PR.top_k_pruned(build_graph(make_edges(rows)), k)) == want


def test_large_k_path_equals_buffered_top_k(make_edges):
    rows = random_rows(3, n=18, m=80)
    tris = triangles(clean(rows))
    g = build_graph(make_edges(rows))
    for k in (1, 7, len(tris), len(tris) + 5):
        assert answer(top_k_triangles(find_triangles(g), k, large_k=0)) == as_answer(top_k(tris, k))
        assert answer(bottom_k_triangles(find_triangles(g), k, large_k=0)) == as_answer(
            top_k(tris, k, descending=False))


def test_hub_orientation_bounds_out_degree(make_edges):
    # A hub with the lowest id joined to every other vertex, plus a sparse ring.
    n = 400
    rows = [(0, v, 0.5) for v in range(1, n)] + [(v, v + 1, 0.6) for v in range(1, n - 1)]
    g = build_graph(make_edges(rows))
    m = g.count()
    from ugraph.operators.triangles import hub_oriented
    out = hub_oriented(g).groupBy("u").count().agg({"count": "max"}).first()[0]
    by_id = g.groupBy("src").count().agg({"count": "max"}).first()[0]
    assert by_id == n - 1
    assert out <= 2 * m ** 0.5
    assert tri_rows(find_triangles(g)) == sorted(triangles(clean(rows)))


def test_string_ids_pruned_search(spark):
    from pyspark.sql import types as T
    rnd = random.Random(9)
    ids = ["1", "10", "2", "9", "a", "B", "node7", "77", "8", "100"]
    rows = [(rnd.choice(ids), rnd.choice(ids), rnd.choice([0.2, 0.5, 0.7, 0.71, 0.8, 0.9, 1.0]))
            for _ in range(45)]
    schema = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
                           T.StructField("probability", T.DoubleType())])
    g = build_graph(spark.createDataFrame(rows, schema))
    tris = triangles(clean(rows))
    for k in (1, 5, 50):
        want = as_answer(top_k(tris, k))
        assert answer(top_k_triangles(find_triangles(g), k)) == want
        assert answer(PR.top_k_pruned(g, k)) == want
        assert answer(PR.top_k_pruned(g, k, incremental=True)) == want


@pytest.mark.parametrize("find", [find_triangles, lambda g: find_triangles(g, "id"), lambda g: close_wedges(wedges(g), g)])
def test_wedges_of_a_low_hub_are_split(make_edges, monkeypatch, find):
    monkeypatch.setattr(TR, "BLOCK", 8)
    rows = [(0, i, 0.5) for i in range(1, 200)] + [(i, i + 1, 0.25) for i in range(1, 199)] + [(300, i, 0.5) for i in range(50)]
    g = build_graph(make_edges(rows))
    assert tri_rows(find(g)) == sorted(triangles(clean(rows)))
    for oriented in (TR.id_oriented(g), TR.hub_oriented(g)):
        cells = TR.in_cells(oriented)
        largest = cells.groupBy("u", "cell").count().agg({"count": "max"}).first()[0]
        # Two blocks at most meet in a cell; hashing makes them somewhat uneven.
        assert largest <= 5 * 8
