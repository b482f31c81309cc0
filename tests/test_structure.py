"""Truss numbers, centrality and spread against direct computations on small graphs."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest

from tests.helpers import clean, triangles
from ugraph.operators.edges import build_graph
from ugraph.operators.spread import triangle_count_spread


def random_rows(seed, n, m, probabilities=(0.0, 0.25, 0.5, 1.0)):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n), rng.choice(probabilities)) for _ in range(m)]


def clique(ids, p=0.5):
    return [(a, b, p) for a, b in combinations(ids, 2)]


def peeled(edges):
    """Truss numbers by removing the weakest edges first."""
    around, numbers, t = {}, {}, 2
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    left = set(edges)
    while left:
        weak = [e for e in left if len(around[e[0]] & around[e[1]]) <= t - 2]
        if not weak:
            t += 1
        for a, b in weak:
            numbers[a, b] = t
            left.discard((a, b))
            around[a].discard(b)
            around[b].discard(a)
    return numbers


GRAPHS = {
    "random": random_rows(1, 40, 420),
    "cliques and a path": clique(range(7)) + clique(range(5, 11)) + [(20, 21, 1.0), (21, 22, 1.0), (10, 20, 0.5)],
    "no triangle": [(i, i + 1, 0.5) for i in range(9)],
    "shared edge": [(0, 1, 0.5)] + [(x, i, 0.5) for i in range(2, 60) for x in (0, 1)],
    "nothing": [(1, 1, 0.5), (None, 2, 0.5)],
}


def solved(graph, follow=0.85):
    """Scores from the linear equations."""
    ids = sorted({v for e in graph for v in e})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    p = np.zeros((n, n))
    for (a, b), x in graph.items():
        p[at[a], at[b]] = p[at[b], at[a]] = x
    w = p.sum(axis=1)
    step = np.where(w[:, None] > 0, p / np.where(w > 0, w, 1)[:, None], 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - follow * step.T, np.full(n, (1 - follow) / n))))


WALKS = {
    "random": random_rows(2, 60, 130, (0.0, 1e-5, 0.3, 0.9)),
    "two sides": [(0, i, i / 50) for i in range(1, 50)] + [(100, 101, 0.5), (101, 102, 0.001)],
    "communities": clique(range(12), 0.9) + clique(range(20, 32), 0.4) + [(3, 25, 0.001), (40, 41, 0.0)],
    "all impossible": [(1, 2, 0.0), (2, 3, 0.0)],
}


@pytest.mark.parametrize("rows", [clique(range(5), 0.3)[:9] + [(0, 9, 0.5)], random_rows(5, 6, 14, (0.1, 0.7, 1.0)),
                                  clique(range(4), 1.0), [(1, 2, 0.5)]])
def test_spread_over_all_worlds(make_edges, rows):
    graph = clean(rows)
    edges, found = list(graph), [{(t[0], t[1]), (t[1], t[2]), (t[0], t[2])} for t in triangles(graph)]
    mean = square = 0.0
    for world in product([False, True], repeat=len(edges)):
        chance = math.prod(graph[e] if there else 1 - graph[e] for e, there in zip(edges, world))
        there = {e for e, is_there in zip(edges, world) if is_there}
        count = sum(t <= there for t in found)
        mean, square = mean + chance * count, square + chance * count * count
    got = triangle_count_spread(build_graph(make_edges(rows))).first()
    assert got["expected_triangles"] == pytest.approx(mean)
    assert got["stddev_triangles"] == pytest.approx(math.sqrt(max(square - mean * mean, 0)), abs=1e-6)
