"""Physical-plan checks: pushdown, pruning, bounded top-k, no Python in the hot path."""

import os
import re

import pytest

from ugraph.operators.ranking import top_k_triangles
from ugraph.operators.triangles import find_triangles, triangles_by_adjacency
from ugraph.operators.pruning import heavy_graph
from ugraph.plans import graph_queries as GQ
from ugraph.plans.common import clean_graph
from ugraph.plans.distribution_jobs import top_k_by_distribution
from ugraph.plans.saved_queries import merge_saved_top_k, wedges_excluding_saved
from ugraph.plans.text_jobs import classified_lines
from ugraph.plans.topk_jobs import edge_rows
from ugraph.plans.triangle_queries import triangle_probability_histogram
from ugraph.sources.edge_lines import text_graph


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_probability_bound_reaches_the_scan(spark, d):
    p = plan(GQ.heavy_edges(spark, d))
    assert "PushedFilters" in p and "GreaterThanOrEqual(probability,0.8)" in p


def test_a_rung_filters_the_scan(spark, d):
    p = plan(heavy_graph(edge_rows(spark, d), 0.7))
    assert "GreaterThanOrEqual(probability,0.7)" in p.split("PushedFilters")[1]


def test_edges_are_shuffled_without_their_lines(spark, d):
    shuffles = [x for x in plan(text_graph(classified_lines(spark, d))).split("\n") if "Exchange" in x]
    assert len(shuffles) == 1 and "hashpartitioning(src" in shuffles[0]


@pytest.mark.parametrize("query", [merge_saved_top_k, top_k_by_distribution, triangle_probability_histogram])
def test_triangles_are_enumerated_once(spark, d, query):
    # Closing a wedge joins on two ids; what was kept of an earlier enumeration is read back instead.
    assert plan(query(spark, d)).count("Join [v1") <= (query is top_k_by_distribution)


def test_vertex_filter_reaches_the_scan(spark, d):
    assert "EqualTo(src,7777777777777777)" in plan(GQ.vertex_edges(spark, d))


def test_scan_reads_only_the_needed_columns(spark, d):
    p = plan(GQ.plain_edges_without_loops(spark, d))
    assert "ReadSchema: struct<node_1:bigint,node_2:bigint>" in p
    p = plan(GQ.degrees(spark, d))
    assert "ReadSchema: struct<src:bigint,dst:bigint,probability:double>" in p


def test_top_k_is_bounded_and_jvm_only(spark, d):
    q = top_k_triangles(find_triangles(clean_graph(spark, d)), 100)
    q.collect()
    p = plan(q)
    assert "TakeOrderedAndProject" in p
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in p


def test_per_vertex_top_k_limits_before_the_shuffle(spark, d):
    from ugraph.plans.triangle_queries import top_k_per_vertex
    q = top_k_per_vertex(spark, d)
    q.collect()
    lines = plan(q).split("\n")
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(id" in line]
    # Final plan first: the final limit, then the shuffle by vertex, then the partial limit under it.
    assert len(limits) >= 2 and shuffles and limits[0] < shuffles[0] < limits[1]
    with pytest.raises(ValueError):
        top_k_per_vertex(spark, d, k=0)


def test_wedges_are_not_shuffled_to_leave_out_saved_ones(spark, d):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "LeftAnti" not in plan(wedges_excluding_saved(spark, d))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_edges_of_a_frequent_upper_end_stay_spread(spark, d):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert re.search(r"Join \[v#\d+L?, copy#\d+L?\]", plan(triangles_by_adjacency(clean_graph(spark, d))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
