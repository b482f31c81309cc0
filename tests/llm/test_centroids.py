"""Clusters against plain k-means that compares every vector with every centroid."""

import hashlib
import math
import random

import pytest

from ugraph.llm import centroids


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centres = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {n: sum(d for _, d, m in found if m == n) for _, _, n in found}
    return sorted((i, n, d, inertia[n], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()) for i, d, n in found)


def near_some_centres(n, seed, spread):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    return [(i, [x + rng.gauss(0, spread) for x in rng.choice(centres)]) for i in range(n)]


CASES = {
    "clear": (near_some_centres(400, 1, 0.05), 12, 5),
    "mixed": (near_some_centres(400, 2, 0.8), 20, 5),
    "ties": ([(i, [(i * k) % 3 / 256 for k in range(64)]) for i in range(90)] * 2, 11, 5),
    "odd": ([(1, None), (2, [1.0]), (3, [None] * 64), (4, [math.nan] * 64), (5, [math.inf] * 64), (6, [0.5] * 64),
             (6, [0.5] * 64), (7, [-0.001] * 64), (8, [0.25] * 65), (9, [])], 40, 5),
    "one cluster": (near_some_centres(30, 3, 0.5), 1, 2),
    "none": ([(1, None)], 40, 5),
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_plain_search(spark, case):
    rows, clusters, rounds = CASES[case]
    given = spark.createDataFrame([(i, v, "x", -1) for i, v in rows], "vec_id long, embedding array<double>, nearest string, cluster int")
    got = centroids.cluster_vectors(given.repartition(3), clusters, rounds)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, clusters, rounds)


def test_given_embeddings(spark, data_root):
    given = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in given.collect()]
    assert sorted(map(tuple, centroids.cluster_vectors(given).collect())) == plain_clusters(rows, 40, 5)
