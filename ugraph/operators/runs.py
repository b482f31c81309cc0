"""Analytics over the job-timing log.

Normalised runs: the log with identical repeated rows once; ``algorithm`` is
the script name before its first ``.``; ``distribution`` is the dataset name
after its first ``_`` (empty when it has none); ``time_sec`` is the trimmed
``time`` text read as a decimal number, null when missing or not a number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ugraph.functions.numbers import parse_decimal

NORMALIZED_COLUMNS = ["run_id", "algorithm", "cores", "dataset", "distribution", "k", "threshold",
                      "time_sec", "exit_code", "started_at", "logged_at"]


def algorithm_of(script: Column) -> Column:
    return F.substring_index(script, ".", 1)


def distribution_of(dataset: Column) -> Column:
    """Everything after the first underscore; empty when there is none."""
    return F.regexp_extract(dataset, r"^[^_]*_([\s\S]*)$", 1)


def normalize_runs(runs: DataFrame, keep_script: bool = False) -> DataFrame:
    """The normalised runs table (one row per distinct log row).

    Rows that share a ``run_id`` are copies of one another, so deduplicating
    on ``run_id`` alone removes them with a single-key shuffle.
    """
    d = runs.dropDuplicates(["run_id"])
    cols = [F.col("run_id"), algorithm_of(F.col("script")).alias("algorithm"), F.col("cores"),
            F.col("dataset"), distribution_of(F.col("dataset")).alias("distribution"), F.col("k"),
            F.col("threshold"), parse_decimal(F.trim(F.col("time"))).alias("time_sec"),
            F.col("exit_code"), F.col("started_at"), F.col("logged_at")]
    if keep_script:
        cols.insert(1, F.col("script"))
    return d.select(*cols)


def compare_runs(runs: DataFrame, labels: Mapping[str, str], cores: int = 8, dataset: str = "bands_normal",
                 thresholds: Sequence[float] = (0.5, 0.8)) -> DataFrame:
    """Selected algorithms side by side across k, one column per starting threshold.

    ``labels`` maps algorithm names to display labels.  Each cell is the
    least ``time_sec``; ``time_none`` holds runs that take no threshold.
    """
    n = normalize_runs(runs)
    mapping = F.create_map(*[x for kv in labels.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    sel = n.filter(F.col("algorithm").isin(list(labels)) & (F.col("cores") == cores)
                   & (F.col("dataset") == dataset) & F.col("time_sec").isNotNull())
    aggs = [F.min(F.when(F.col("threshold") == F.lit(float(t)), F.col("time_sec")))
            .alias("time_" + f"{t:.1f}".replace(".", "")) for t in thresholds]
    aggs.append(F.min(F.when(F.col("threshold").isNull(), F.col("time_sec"))).alias("time_none"))
    return sel.groupBy(F.element_at(mapping, F.col("algorithm")).alias("label"), "k").agg(*aggs)


def extreme_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The n fastest and the n slowest timed runs, each ranked from 1."""
    if n < 1:
        raise ValueError("n must be >= 1")
    timed = normalize_runs(runs).filter(F.col("time_sec").isNotNull())
    cols = ["run_id", "algorithm", "cores", "dataset", "k", "time_sec"]
    fast_order = [F.col("time_sec").asc(), F.col("run_id").asc()]
    slow_order = [F.col("time_sec").desc(), F.col("run_id").asc()]
    fast = timed.orderBy(*fast_order).limit(n).select(
        F.lit("fastest").alias("kind"), F.row_number().over(Window.orderBy(*fast_order)).cast("int").alias("rank"),
        *cols)
    slow = timed.orderBy(*slow_order).limit(n).select(
        F.lit("slowest").alias("kind"), F.row_number().over(Window.orderBy(*slow_order)).cast("int").alias("rank"),
        *cols)
    return fast.unionByName(slow)


def run_grid_coverage(runs: DataFrame) -> DataFrame:
    """How much of the script x cores x dataset x k grid the log covers."""
    d = runs.dropDuplicates(["run_id"])
    factors = ["script", "cores", "dataset", "k"]
    full = F.col("script").isNotNull() & F.col("cores").isNotNull() & F.col("dataset").isNotNull() & F.col("k").isNotNull()
    cells = (d.filter(full).select(*factors).distinct().agg(F.count("*").alias("cells")))
    per = d.agg(F.count("*").alias("runs"),
                F.count_distinct("script").alias("scripts"), F.count_distinct("cores").alias("cores_values"),
                F.count_distinct("dataset").alias("datasets"), F.count_distinct("k").alias("k_values"))
    grid = F.col("scripts") * F.col("cores_values") * F.col("datasets") * F.col("k_values")
    # Both sides are one-row aggregates.
    return (per.crossJoin(cells)
            .select("runs", "scripts", "cores_values", "datasets", "k_values", grid.alias("grid"), "cells",
                    F.when(grid != 0, F.col("cells") / grid).alias("coverage")))


def runtime_grid(runs: DataFrame) -> DataFrame:
    """Run count, mean and least time per algorithm, distribution, cores and k."""
    t = normalize_runs(runs).filter(F.col("time_sec").isNotNull() & F.col("cores").isNotNull())
    return t.groupBy("algorithm", "distribution", "cores", "k").agg(
        F.count("*").alias("runs"), F.avg("time_sec").alias("mean_time_sec"),
        F.min("time_sec").alias("min_time_sec"))


def runs_by_family(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs and mean times per API and algorithm family (exact script match).

    Unmatched scripts form their own group with null api and family.  The
    catalog holds one row per script; Spark broadcasts it when its size
    statistics are small and shuffles otherwise.
    """
    n = normalize_runs(runs, keep_script=True)
    j = n.join(catalog.select("script", "api", "family"), "script", "left")
    return j.groupBy("api", "family").agg(
        F.count("*").alias("runs"), F.count("time_sec").alias("timed_runs"),
        F.avg("time_sec").alias("mean_time_sec"))


def failed_runs(runs: DataFrame) -> DataFrame:
    """Runs with a non-zero exit code: their times are not measurements."""
    n = normalize_runs(runs)
    return (n.filter(F.col("exit_code").isNotNull() & (F.col("exit_code") != 0))
            .select("run_id", "algorithm", "dataset", "k", "cores", "exit_code", "time_sec"))


def successful_timed(runs: DataFrame) -> DataFrame:
    n = normalize_runs(runs)
    return n.filter(F.col("time_sec").isNotNull()
                    & (F.col("exit_code").isNull() | (F.col("exit_code") == 0)))


def speedup_by_cores(runs: DataFrame) -> DataFrame:
    """Speed-up of each algorithm from more cores, against its one-core time.

    Per (algorithm, dataset, k, cores): the best time of successful runs and
    ``speedup = best one-core time / best time``; null where no one-core run
    exists.  Failed runs (non-zero exit) are left out.
    """
    ok = successful_timed(runs).filter(F.col("cores").isNotNull())
    keys = ["algorithm", "dataset", "k"]
    best = ok.groupBy(*keys, "cores").agg(F.count("*").alias("runs"), F.min("time_sec").alias("best_time_sec"))
    base = best.filter(F.col("cores") == 1).select(*keys, F.col("best_time_sec").alias("one_core_time_sec"))
    return (best.join(base, keys, "left")
            .select(*keys, "cores", "runs", "best_time_sec", "one_core_time_sec",
                    F.try_divide(F.col("one_core_time_sec"), F.col("best_time_sec")).alias("speedup")))
