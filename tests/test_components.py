"""Connected components against union-find, with shapes that are hard for one of its steps."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ugraph.operators import components
from ugraph.operators.components import connected_components
from ugraph.operators.skew import attach_values


def union_find(edges):
    parent = {}

    def root(i):
        parent.setdefault(i, i)
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in list(parent)}


def shuffled_ids(edges, seed):
    """The same shape under other, large ids."""
    rng = random.Random(seed)
    new = {}
    for i in {x for e in edges for x in e}:
        new[i] = rng.randrange(1 << 60)
    return [(new[a], new[b]) for a, b in edges]


SHAPES = {
    "long path": shuffled_ids([(i, i + 1) for i in range(700)], 1),
    "path in id order": [(i, i + 1) for i in range(300)],
    "star and tail": [(9_000, i) for i in range(3_000)] + [(i, i + 1) for i in range(10_000, 10_040)] + [(2_999, 10_000)],
    "random": [(random.Random(i).randrange(600), random.Random(i + 999).randrange(600)) for i in range(420)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (3, 3), (5, 5)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_components_equal_union_find(spark, shape):
    edges = SHAPES[shape]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len({r["id"] for r in got})
    assert {r["id"]: r["component"] for r in got} == union_find(edges)


def test_components_of_nothing(spark):
    edges = spark.createDataFrame([(None, 1), (2, None)], "src long, dst long")
    assert connected_components(edges).collect() == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_values_reach_rows_of_frequent_and_rare_keys(spark, how):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7), (3, 8), (None, 9)], "key long, x long")
    values = spark.createDataFrame([(1, "hot", 50), (2, "rare", 1), (4, "unused", 0)], "key long, name string, n long")
    got = attach_values(rows, values, "key", F.col("n") > 10, how).select("key", "x", "name").collect()
    names = {1: "hot", 2: "rare"}
    want = [(k, x, names.get(k)) for k, x in [(1, i) for i in range(50)] + [(2, 7), (3, 8), (None, 9)]]
    assert sorted(map(str, map(tuple, got))) == sorted(str(w) for w in want if how == "left" or w[2])


def test_rows_of_frequent_keys_are_not_dealt_by_key_alone(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).selectExpr("id % 2 AS key", "id AS x")
        values = rows.groupBy("key").agg(F.count("*").alias("n"))
        plan = attach_values(rows, values, "key", F.col("n") > 10)._jdf.queryExecution().executedPlan().toString()
        pairs = spark.range(100).selectExpr("id + 1 AS v", "0L AS u")
        hang = spark.sql(components._LARGER, pairs=pairs, limit=10)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(key#\d+L, _spread", plan)
    assert re.search(r"hashpartitioning\(id#\d+L, spread", hang)
