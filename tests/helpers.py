"""Brute-force references and result comparison used by the tests."""

from __future__ import annotations

import glob
import math
import os
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd


def clean(rows):
    """The clean graph of raw ``(src, dst, p)`` rows as ``{(lo, hi): p}``."""
    g = {}
    for s, d, p in rows:
        if s is None or d is None or s == d or p is None or (isinstance(p, float) and math.isnan(p)):
            continue
        if p < 0 or p > 1:
            continue
        key = (min(s, d), max(s, d))
        g[key] = max(g.get(key, p), p)
    return g


def triangles(g):
    """Every triangle of ``{(lo, hi): p}`` as ``(a, b, c, p_ab, p_bc, p_ac, score)``."""
    adj = {}
    for (a, b) in g:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = []
    for a in sorted(adj):
        higher = sorted(x for x in adj[a] if x > a)
        for b, c in combinations(higher, 2):
            if (b, c) in g:
                pab, pbc, pac = g[(a, b)], g[(b, c)], g[(a, c)]
                out.append((a, b, c, pab, pbc, pac, (pab * pbc) * pac))
    return out


def top_k(tris, k, descending=True):
    key = (lambda t: (-t[6], t[0], t[1], t[2])) if descending else (lambda t: (t[6], t[0], t[1], t[2]))
    return sorted(tris, key=key)[:k]


def ladder_top_k(g, k, ladder=(0.7, 0.4, 0.0)):
    for t in ladder:
        sub = {e: p for e, p in g.items() if p > t}
        tris = triangles(sub)
        if len(tris) >= k or t == ladder[-1]:
            return top_k(tris, k)


def answer(df):
    """``(a, b, c, probability)`` rows of a ranked Spark answer, in rank order."""
    return [(r["a"], r["b"], r["c"], r["probability"]) for r in df.orderBy("rank").collect()]


def as_answer(tris):
    return [(t[0], t[1], t[2], t[6]) for t in tris]


def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return ("r", tuple(_cell(x) for x in v.asDict().values()))
    if isinstance(v, dict):
        return ("r", tuple(_cell(x) for x in v.values()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("r", tuple(_cell(x) for x in list(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2 ** 53:
            return ("n", int(v))
        return ("f", v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _cell(v.item())
    if isinstance(v, pd.Timestamp):
        return ("t", (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_datetime64())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", v)
    return ("s", str(v))


def _sort_key(row):
    return tuple((0, "") if c is None else (1, c[0], f"{c[1]:.9g}" if c[0] == "f" else str(c[1])) for c in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel=1e-9):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(_cell(v) for v in r) for r in got.itertuples(index=False, name=None)), key=_sort_key)
    w = sorted((tuple(_cell(v) for v in r) for r in want.itertuples(index=False, name=None)), key=_sort_key)
    for i, (x, y) in enumerate(zip(g, w)):
        for j, (a, b) in enumerate(zip(x, y)):
            if a is None or b is None:
                assert a == b, (i, got.columns[j], a, b)
            elif a[0] == "f" or b[0] == "f":
                assert math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=1e-12), (i, got.columns[j], a, b)
            else:
                assert a == b, (i, got.columns[j], a, b)
