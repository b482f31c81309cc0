"""Exact threshold pruning and the approximate threshold ladder.

Pruned search (exact).  Lower a threshold ``t`` until the heavy subgraph (edges
with ``probability >= t``) holds k triangles, doubling its edges from search to
search; call the k-th best score ``tau``.  A triangle with an edge of probability ``q`` scores
at most ``q * p1 * p2`` (p1, p2 the two largest edge probabilities), so only
edges with ``q >= tau / (p1 * p2)`` can enter the answer.  If no edge lies
between that bound and ``t`` the candidates are final; otherwise one more
search over the edges down to the bound gives the exact answer.

Ladder search (approximate by design).  Take the first rung of a fixed
ladder whose strict subgraph (``probability > t``) holds k triangles and
return its top k, with no correction: a top triangle with an edge at or
below the chosen rung is missed.

Both searches take oriented edge rows in which a pair may repeat.  A pair's
highest probability reaches a threshold exactly when one of its rows does, so
every rung filters the rows first, at the scan where the source allows it, and
merges and shuffles only what is left.

Only scalars (counts, minima, thresholds) reach the Python driver.  The
candidates of each round stay in Spark and are materialised with a reliable
checkpoint, so later rounds neither recompute them nor grow their plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ugraph.operators.edges import edges_above, heavy_edges, light_edges, merge_repeats
from ugraph.operators.ranking import merge_top_k, top_edges, top_k_triangles
from ugraph.operators.triangles import current_scores, find_triangles
from ugraph.session import ensure_checkpoint_dir

# Relative slack applied to the bound so that rounding cannot drop a
# triangle whose score ties with the k-th candidate.
BOUND_SLACK = 1e-12
# The fixed ladder of the approximate search.
DEFAULT_LADDER = (0.7, 0.4, 0.0)
# Known-triangle sets up to this many bytes of ids are broadcast to the anti join.
BROADCAST_MAX_BYTES = 32 << 20


def descent_rungs(start: float = 0.8, step: float = 0.1) -> list[float]:
    """Rungs ``start, start - step, ...`` in exact decimal steps, ending at 0."""
    if isinstance(start, bool) or not isinstance(start, (int, float)) or not 0.0 <= start <= 1.0:
        raise ValueError(f"start must be a number in [0, 1], not {start!r}")
    if isinstance(step, bool) or not isinstance(step, (int, float)) or not step > 0.0:
        raise ValueError(f"step must be a number > 0, not {step!r}")
    s, d = Decimal(repr(float(start))), Decimal(repr(float(step)))
    rungs = []
    while s > 0:
        rungs.append(float(s))
        s -= d
    rungs.append(0.0)
    return rungs


def check_k(k: int) -> int:
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, not {k!r}")
    return k


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def candidate_stats(candidates: DataFrame) -> tuple[int, float | None]:
    row = candidates.agg(F.count("*").alias("n"), F.min("probability").alias("tau")).first()
    return int(row["n"]), row["tau"]


def triangles_excluding(graph: DataFrame, known: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Triangles of ``graph`` that are not in ``known``, skipped at the wedge stage.

    Wedges whose triangle is already known are dropped before the closing
    join, so known triangles cost no closing work.  ``known`` should be
    materialised: its ids are measured, and up to ``max_bytes`` of them are
    broadcast, which spares a shuffle of all wedges.
    """
    ids = known.select("a", "b", "c")
    width = sum((F.octet_length(F.col(c).cast("string")) + 8 for c in ids.columns), F.lit(0))
    size = ids.agg(F.coalesce(F.sum(width), F.lit(0))).first()[0]
    return find_triangles(graph, exclude=F.broadcast(ids) if size <= max_bytes else ids)


@dataclass
class Descent:
    """Outcome of the threshold descent."""
    k: int
    rungs: list[tuple[int, float, int]] = field(default_factory=list)  # (step, threshold, found)
    threshold: float | None = None
    candidates: DataFrame | None = None
    count: int = 0
    tau: float | None = None

    @property
    def final(self) -> bool:
        """The candidates are the answer without a bound check."""
        return self.threshold == 0.0


def first_rung(value: Column, rungs: list[float], strict: bool = False) -> Column:
    """The position of the first of the falling ``rungs`` that a value reaches (``strict``: exceeds), by binary search."""
    steps = F.lit([float(t) for t in rungs])
    jumps = F.lit([1 << i for i in reversed(range(len(rungs).bit_length()))])

    def ahead(at, jump):
        t = F.get(steps, at + jump - 1)
        return F.when(t >= value if strict else t > value, at + jump).otherwise(at)

    return F.aggregate(jumps, F.lit(0), ahead)


def reaching(values: DataFrame, column: str, rungs: list[float], strict: bool = False) -> tuple[list[int], float | None]:
    """How many values reach each of ``rungs``, and the highest value.

    Values are counted by the first rung that they reach and summed downwards,
    so the cost hardly grows with the number of rungs.
    """
    steps = sorted(set(rungs), reverse=True)
    found = (values.select(first_rung(F.col(column), steps, strict).alias("first"), column)
             .groupBy("first").agg(F.count("*").alias("n"), F.max(column).alias("highest")).collect())
    added, reached, total = {r["first"]: r["n"] for r in found}, {}, 0
    for i, t in enumerate(steps):
        total += added.get(i, 0)
        reached[t] = total
    return [reached[t] for t in rungs], max((r["highest"] for r in found), default=None)


def rung_row_counts(rows: DataFrame, rungs: list[float], strict: bool = False) -> list[int]:
    """Rows at or above (``strict``: above) every rung."""
    return reaching(rows, "probability", rungs, strict)[0]


def max_triangles(edges: int) -> float:
    """Most triangles a graph with this many edges can hold, ``(2e)^1.5 / 6`` (Rivin)."""
    return (2.0 * edges) ** 1.5 / 6.0


def heavy_graph(rows: DataFrame, threshold: float) -> DataFrame:
    """The clean graph of all edges with ``probability >= threshold``."""
    return merge_repeats(heavy_edges(rows, threshold))


def next_rung(row_counts: list[int], k: int, searched: int | None = None) -> int:
    """The rung to search next.

    The first is the highest whose rows could hold k triangles.  Each later one
    has at least twice the rows of the one before, so all searches together cost
    little more than the last, however fine the steps are.
    """
    last = len(row_counts) - 1
    if searched is None:
        return next((i for i, n in enumerate(row_counts) if max_triangles(n) >= k), last)
    return next((i for i in range(searched + 1, last) if row_counts[i] >= 2 * row_counts[searched]), last)


def threshold_descent(rows: DataFrame, k: int, start: float = 0.8, step: float = 0.1,
                      candidates: bool = True) -> Descent:
    """Find the first rung whose heavy subgraph holds k triangles, with the count of every rung down to it.

    A triangle belongs to every rung down from the one that its weakest edge
    reaches.  So one enumeration counts all rungs above it, and only few rungs
    are searched (see ``next_rung``).  Without ``candidates`` the top k of the
    stopping rung are left out.
    """
    check_k(k)
    rungs = descent_rungs(start, step)
    row_counts = rung_row_counts(rows, rungs)
    at = None
    while True:
        at = next_rung(row_counts, k, at)
        weakest = find_triangles(heavy_graph(rows, rungs[at])).select(F.least("p_ab", "p_bc", "p_ac").alias("weakest"))
        found, _ = reaching(weakest, "weakest", rungs[:at + 1])
        if found[-1] >= k or at == len(rungs) - 1:
            break
    stop = next((i for i, n in enumerate(found) if n >= k), at)
    out = Descent(k=k, rungs=[(i, rungs[i], min(found[i], k)) for i in range(stop + 1)], threshold=rungs[stop],
                  count=min(found[stop], k))
    if candidates:
        out.candidates = materialize(top_k_triangles(find_triangles(heavy_graph(rows, out.threshold)), k))
        out.tau = candidate_stats(out.candidates)[1]
    return out


def two_largest(graph: DataFrame) -> tuple[float | None, float | None]:
    """The two largest edge probabilities, equal values counted apart."""
    rows = top_edges(graph, 2).orderBy("rank").collect()
    p = [r["probability"] for r in rows] + [None, None]
    return p[0], p[1]


@dataclass
class Bound:
    threshold: float
    candidates: int
    tau: float | None
    p1: float | None
    p2: float | None
    bound: float | None

    @property
    def lower(self) -> float:
        """Lowest edge probability the final search must include."""
        if self.bound is None:
            return 0.0
        return min(self.threshold, self.bound * (1.0 - BOUND_SLACK))


def pruning_bound(rows: DataFrame, descent: Descent) -> Bound:
    """The lowest edge probability that can still enter the top k.

    The heavy subgraph of the stopping rung holds a triangle or is the whole
    graph, so the two largest probabilities are found there.
    """
    p1, p2 = two_largest(heavy_graph(rows, descent.threshold))
    tau = descent.tau
    bound = None
    if tau is not None and p1 is not None and p2 is not None and p1 * p2 != 0:
        bound = tau / (p1 * p2)
    return Bound(descent.threshold, descent.count, tau, p1, p2, bound)


def light_band_stats(rows: DataFrame, lower: float, upper: float) -> tuple[int, float | None]:
    """Number of edges with ``lower <= probability < upper`` and the least of their probabilities."""
    row = light_edges(heavy_graph(rows, lower), lower, upper).agg(
        F.count("*").alias("n"), F.min("probability").alias("m")).first()
    return int(row["n"]), row["m"]


def pruned_search_edges(rows: DataFrame, bound: Bound) -> DataFrame:
    """Heavy edges and the light band below them, which is every edge with ``p >= lower``."""
    return heavy_graph(rows, bound.lower)


def lowest_useful(tau: float | None, highest: float | None) -> float:
    """The least probability of an edge in any triangle that scores ``tau`` or more, if no edge has more than ``highest``."""
    return tau / (highest * highest) * (1.0 - BOUND_SLACK) if tau and highest else 0.0


def complete_top_k(rows: DataFrame, k: int, threshold: float, candidates: DataFrame, lower: float,
                   incremental: bool = False) -> DataFrame:
    """The exact top k from the candidates of a threshold: edges from ``lower`` up to it may still add triangles."""
    if lower >= threshold or light_edges(rows, lower, threshold).isEmpty():
        return candidates
    search = heavy_graph(rows, lower)
    if incremental:
        return merge_top_k(triangles_excluding(search, candidates), candidates, k)
    return top_k_triangles(find_triangles(search), k)


def top_k_pruned(rows: DataFrame, k: int, start: float = 0.8, step: float = 0.1,
                 incremental: bool = False) -> DataFrame:
    """Exact top-k triangles by threshold descent and bound correction.

    Equal to ``top_k_triangles(find_triangles(merge_repeats(rows)), k)`` for
    any start and step.  With ``incremental`` each search skips the triangles
    already found and merges them back.
    """
    check_k(k)
    rungs = descent_rungs(start, step)
    row_counts, highest = reaching(rows, "probability", rungs)
    at, best, count = None, None, 0
    while at is None or (count < k and at < len(rungs) - 1):
        at = next_rung(row_counts, k, at)
        heavy = heavy_graph(rows, rungs[at])
        if incremental and best is not None:
            best = merge_top_k(triangles_excluding(heavy, best), best, k)
        else:
            best = top_k_triangles(find_triangles(heavy), k)
        best = materialize(best)
        count, tau = candidate_stats(best)
    if at == len(rungs) - 1:
        return best
    return complete_top_k(rows, k, rungs[at], best, lowest_useful(tau, highest), incremental)


def top_k_ladder(rows: DataFrame, k: int, ladder=DEFAULT_LADDER, incremental: bool = False) -> DataFrame:
    """Approximate top-k from the first ladder rung (strict ``>``) holding k triangles.

    With ``incremental`` the triangles of earlier rungs are carried forward
    and skipped on later rungs; the answer is the same.
    """
    check_k(k)
    rungs = list(ladder)
    if not rungs:
        raise ValueError("the ladder needs at least one rung")
    row_counts = rung_row_counts(rows, rungs, strict=True)
    known = None
    cand = None
    for i, t in enumerate(rungs):
        if i < len(rungs) - 1 and max_triangles(row_counts[i]) < k:
            continue
        sub = merge_repeats(edges_above(rows, t))
        if incremental and known is not None:
            cand = merge_top_k(triangles_excluding(sub, known), known, k)
        else:
            cand = top_k_triangles(find_triangles(sub), k)
        cand = materialize(cand)
        n, _ = candidate_stats(cand)
        known = cand
        if n >= k:
            break
    return cand


def top_k_incremental(rows: DataFrame, k: int, start: float = 0.8, step: float = 0.1) -> DataFrame:
    """The pruned answer, each round skipping the triangles already found."""
    return top_k_pruned(rows, k, start, step, incremental=True)


def top_k_ladder_incremental(rows: DataFrame, k: int, ladder=DEFAULT_LADDER) -> DataFrame:
    """The ladder answer, carrying triangles between rungs."""
    return top_k_ladder(rows, k, ladder, incremental=True)


def top_k_seeded(rows: DataFrame, k: int, known: DataFrame) -> DataFrame:
    """Exact top-k triangles, with the search bounded by triangles ``known`` from earlier (``a, b, c``, each once).

    Known triangles that still exist are scored by looking up their edges.  If
    there are k of them, the k-th best score bounds the edges that can matter,
    without any descent; with fewer the search descends as usual.
    """
    check_k(k)
    still = current_scores(known, merge_repeats(rows)).filter(F.col("probability").isNotNull())
    count, tau = candidate_stats(materialize(top_k_triangles(still, k)))
    if count < k:
        return top_k_pruned(rows, k)
    highest = rows.agg(F.max("probability")).first()[0]
    return top_k_triangles(find_triangles(heavy_graph(rows, lowest_useful(tau, highest))), k)
