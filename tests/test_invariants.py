"""Laws that hold between queries, checked on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from ugraph.plans import graph_queries as GQ
from ugraph.plans import triangle_queries as TQ


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request, data_root):
    return os.path.join(data_root, request.param)


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_degree_and_histogram_laws(spark, d):
    edges = GQ.canonical_edges(spark, d).count()
    assert total(GQ.degrees(spark, d), "degree") == 2 * edges
    assert total(GQ.degree_histogram(spark, d), "vertices") == GQ.vertex_list(spark, d).count()
    assert total(GQ.probability_histogram(spark, d), "edges") == edges
    assert GQ.canonical_edges(spark, d).filter(F.col("src") >= F.col("dst")).count() == 0


def test_triangle_laws(spark, d):
    n = TQ.triangle_count(spark, d).first()[0]
    assert TQ.all_triangles(spark, d).count() == n
    assert total(TQ.vertex_triangle_counts(spark, d), "triangles") == 3 * n
    assert total(TQ.triangle_probability_histogram(spark, d), "triangles") == n
    per = [r["triangles"] for r in TQ.triangles_per_threshold(spark, d).orderBy(F.col("threshold").desc()).collect()]
    assert per == sorted(per) and per[-1] == n
    assert total(TQ.edge_triangle_support(spark, d), "triangles") == 3 * n


def test_cleaning_report_adds_up(spark, d):
    r = GQ.edge_cleaning_report(spark, d).first()
    assert r["input_rows"] == r["null_endpoint"] + r["bad_probability"] + r["self_loop"] + r["duplicates"] + r["edges"]
    assert r["edges"] == GQ.canonical_edges(spark, d).count()
