"""Each table-level query against the SQL that states its result, on the given tables."""

import pytest

from tests.helpers import assert_same_rows, duck
from ugraph.plans import delivery_queries as DQ
from ugraph.plans import distribution_jobs as DJ
from ugraph.plans import graph_queries as GQ
from ugraph.plans import run_queries as RQ
from ugraph.plans import saved_queries as SV
from ugraph.plans import text_jobs as TX
from ugraph.plans import topk_jobs as TJ
from ugraph.plans import triangle_queries as TQ

CASES = [
    (GQ.canonical_edges, GQ.CANONICAL_EDGES_SQL),
    (GQ.canonicalize_raw_edges, GQ.CANONICALIZE_RAW_EDGES_SQL),
    (GQ.edge_cleaning_report, GQ.EDGE_CLEANING_REPORT_SQL),
    (GQ.conflicting_edge_rows, GQ.CONFLICTING_EDGE_ROWS_SQL),
    (GQ.plain_edges_without_loops, GQ.PLAIN_EDGES_WITHOUT_LOOPS_SQL),
    (GQ.heavy_edges, GQ.HEAVY_EDGES_SQL),
    (GQ.edges_above_threshold, GQ.EDGES_ABOVE_THRESHOLD_SQL),
    (GQ.light_edges, GQ.LIGHT_EDGES_SQL),
    (GQ.vertex_edges, GQ.VERTEX_EDGES_SQL),
    (GQ.vertex_list, GQ.VERTEX_LIST_SQL),
    (GQ.degrees, GQ.DEGREES_SQL),
    (GQ.top_degree_vertices, GQ.TOP_DEGREE_VERTICES_SQL),
    (GQ.degree_histogram, GQ.DEGREE_HISTOGRAM_SQL),
    (GQ.probability_histogram, GQ.PROBABILITY_HISTOGRAM_SQL),
    (GQ.top_edges, GQ.TOP_EDGES_SQL),
    (GQ.probability_distribution_fit, GQ.PROBABILITY_DISTRIBUTION_FIT_SQL),
    (GQ.plain_graph_summary, GQ.PLAIN_GRAPH_SUMMARY_SQL),
    (GQ.graph_profile, GQ.GRAPH_PROFILE_SQL),
    (TQ.all_triangles, TQ.ALL_TRIANGLES_SQL),
    (TQ.heavy_triangles, TQ.HEAVY_TRIANGLES_SQL),
    (TQ.triangle_count, TQ.TRIANGLE_COUNT_SQL),
    (TQ.expected_triangle_count, TQ.EXPECTED_TRIANGLE_COUNT_SQL),
    (TQ.wedges, TQ.WEDGES_SQL),
    (TQ.closed_wedges, TQ.ALL_TRIANGLES_SQL),
    (TQ.triangles_by_adjacency, TQ.ALL_TRIANGLES_SQL),
    (TQ.dedup_triangle_matches, TQ.DEDUP_TRIANGLE_MATCHES_SQL),
    (TQ.adjacency_lists, TQ.ADJACENCY_LISTS_SQL),
    (TQ.vertex_triangle_counts, TQ.VERTEX_TRIANGLE_COUNTS_SQL),
    (TQ.local_clustering, TQ.LOCAL_CLUSTERING_SQL),
    (TQ.triangle_probability_histogram, TQ.TRIANGLE_PROBABILITY_HISTOGRAM_SQL),
    (TQ.triangles_per_threshold, TQ.TRIANGLES_PER_THRESHOLD_SQL),
    (TQ.expected_triangles_per_threshold, TQ.EXPECTED_TRIANGLES_PER_THRESHOLD_SQL),
    (GQ.edge_probability_drift, GQ.EDGE_PROBABILITY_DRIFT_SQL),
    (TQ.expected_degrees, TQ.EXPECTED_DEGREES_SQL),
    (TQ.edge_triangle_support, TQ.EDGE_TRIANGLE_SUPPORT_SQL),
    (TQ.vertex_best_triangle, TQ.VERTEX_BEST_TRIANGLE_SQL),
    (TQ.top_k_per_vertex, TQ.TOP_K_PER_VERTEX_SQL),
    (TJ.exhaustive_top_k, TJ.EXHAUSTIVE_TOP_K_SQL),
    (TJ.pruned_top_k, TJ.EXHAUSTIVE_TOP_K_SQL),
    (TJ.incremental_top_k, TJ.EXHAUSTIVE_TOP_K_SQL),
    (TJ.ladder_top_k, TJ.LADDER_TOP_K_SQL),
    (TJ.ladder_incremental_top_k, TJ.LADDER_TOP_K_SQL),
    (TJ.all_triangles_ranked, TJ.ALL_TRIANGLES_RANKED_SQL),
    (TJ.bottom_k_triangles, TJ.BOTTOM_K_TRIANGLES_SQL),
    (TJ.threshold_descent, TJ.THRESHOLD_DESCENT_SQL),
    (TJ.pruning_bound, TJ.PRUNING_BOUND_SQL),
    (TJ.light_band_stats, TJ.LIGHT_BAND_STATS_SQL),
    (TJ.pruned_search_edges, TJ.PRUNED_SEARCH_EDGES_SQL),
    (DJ.make_uncertain_graphs, DJ.MAKE_UNCERTAIN_GRAPHS_SQL),
    (DJ.expected_triangles_by_distribution, DJ.EXPECTED_TRIANGLES_BY_DISTRIBUTION_SQL),
    (DJ.top_k_by_distribution, DJ.TOP_K_BY_DISTRIBUTION_SQL),
    (TX.load_edge_lines, TX.LOAD_EDGE_LINES_SQL),
    (TX.edge_line_rejects, TX.EDGE_LINE_REJECTS_SQL),
    (TX.edge_file_audit, TX.EDGE_FILE_AUDIT_SQL),
    (TX.text_top_k, TX.TEXT_TOP_K_SQL),
    (TX.text_pruned_top_k, TX.TEXT_TOP_K_SQL),
    (TX.text_incremental_top_k, TX.TEXT_TOP_K_SQL),
    (TX.text_ladder_top_k, TX.TEXT_LADDER_TOP_K_SQL),
    (TX.text_ladder_incremental_top_k, TX.TEXT_LADDER_TOP_K_SQL),
    (SV.load_saved_triangles, SV.LOAD_SAVED_TRIANGLES_SQL),
    (SV.saved_triangles_rescored, SV.SAVED_TRIANGLES_RESCORED_SQL),
    (SV.merge_saved_top_k, SV.MERGE_SAVED_TOP_K_SQL),
    (SV.new_triangles_vs_saved, SV.NEW_TRIANGLES_VS_SAVED_SQL),
    (SV.wedges_excluding_saved, SV.WEDGES_EXCLUDING_SAVED_SQL),
    (SV.saved_run_agreement, SV.SAVED_RUN_AGREEMENT_SQL),
    (SV.seeded_top_k, SV.SEEDED_TOP_K_SQL),
    (DQ.top_k_changes, DQ.TOP_K_CHANGES_SQL),
    (RQ.run_log_report, RQ.RUN_LOG_REPORT_SQL),
    (RQ.compare_runs, RQ.COMPARE_RUNS_SQL),
    (RQ.extreme_runs, RQ.EXTREME_RUNS_SQL),
    (RQ.run_grid_coverage, RQ.RUN_GRID_COVERAGE_SQL),
    (RQ.runtime_grid, RQ.RUNTIME_GRID_SQL),
    (RQ.runs_by_family, RQ.RUNS_BY_FAMILY_SQL),
    (RQ.failed_runs, RQ.FAILED_RUNS_SQL),
    (RQ.speedup_by_cores, RQ.SPEEDUP_BY_CORES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    import os
    d = os.path.join(data_root, request.param)
    return d, duck(d)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    d, con = tables
    assert_same_rows(query(spark, d).toPandas(), con.execute(sql).df())


def test_saved_run_agreement_has_pairs_at_larger_scale(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.1")
    got = SV.saved_run_agreement(spark, d).toPandas()
    assert len(got) > 0
    assert_same_rows(got, duck(d).execute(SV.SAVED_RUN_AGREEMENT_SQL).df())
