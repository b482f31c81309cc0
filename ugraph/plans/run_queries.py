"""Queries over the job-timing log ``run_log`` (and ``script_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ugraph.functions.numbers import is_decimal
from ugraph.operators import runs as R
from ugraph.operators.runtime_model import fit_runtime_model, predict_runtimes
from ugraph.plans.common import output_folder
from ugraph.sources.sinks import publish_table
from ugraph.sources.tables import read_csv_with_header, read_table

# Algorithms compared side by side, with their display labels.
COMPARE_LABELS = {"df_exhaustive": "baseline", "df_pruned": "optimization 1", "df_pruned_reuse": "optimization 2"}

NORMALIZED_RUNS_SQL = """
SELECT run_id, split_part(script, '.', 1) AS algorithm, cores, dataset,
       CASE WHEN strpos(dataset, '_') > 0 THEN substr(dataset, strpos(dataset, '_') + 1) ELSE '' END AS distribution,
       k, threshold,
       CASE WHEN regexp_full_match(trim(time), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(time) AS DOUBLE) END AS time_sec,
       exit_code, started_at, logged_at
FROM (SELECT DISTINCT * FROM run_log)
"""
RUN_LOG_REPORT_SQL = NORMALIZED_RUNS_SQL
COMPARE_RUNS_SQL = f"""
WITH n AS ({NORMALIZED_RUNS_SQL})
SELECT CASE algorithm WHEN 'df_exhaustive' THEN 'baseline' WHEN 'df_pruned' THEN 'optimization 1'
                      ELSE 'optimization 2' END AS label, k,
       min(time_sec) FILTER (WHERE threshold = 0.5) AS time_05,
       min(time_sec) FILTER (WHERE threshold = 0.8) AS time_08,
       min(time_sec) FILTER (WHERE threshold IS NULL) AS time_none
FROM n WHERE algorithm IN ('df_exhaustive', 'df_pruned', 'df_pruned_reuse') AND cores = 8
  AND dataset = 'bands_normal' AND time_sec IS NOT NULL
GROUP BY 1, 2
"""
EXTREME_RUNS_SQL = f"""
WITH n AS (SELECT * FROM ({NORMALIZED_RUNS_SQL}) WHERE time_sec IS NOT NULL)
(SELECT 'fastest' AS kind, CAST(row_number() OVER (ORDER BY time_sec, run_id) AS INTEGER) AS rank,
        run_id, algorithm, cores, dataset, k, time_sec FROM n ORDER BY time_sec, run_id LIMIT 10)
UNION ALL
(SELECT 'slowest', CAST(row_number() OVER (ORDER BY time_sec DESC, run_id) AS INTEGER),
        run_id, algorithm, cores, dataset, k, time_sec FROM n ORDER BY time_sec DESC, run_id LIMIT 10)
"""
RUN_GRID_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
p AS (SELECT count(*) AS runs, count(DISTINCT script) AS scripts, count(DISTINCT cores) AS cores_values,
             count(DISTINCT dataset) AS datasets, count(DISTINCT k) AS k_values FROM d),
c AS (SELECT count(*) AS cells FROM (SELECT DISTINCT script, cores, dataset, k FROM d
      WHERE script IS NOT NULL AND cores IS NOT NULL AND dataset IS NOT NULL AND k IS NOT NULL))
SELECT runs, scripts, cores_values, datasets, k_values, scripts * cores_values * datasets * k_values AS grid,
       cells, CASE WHEN scripts * cores_values * datasets * k_values <> 0
                   THEN cells / (scripts * cores_values * datasets * k_values) END AS coverage
FROM p, c
"""
RUNTIME_GRID_SQL = f"""
SELECT algorithm, distribution, cores, k, count(*) AS runs, avg(time_sec) AS mean_time_sec,
       min(time_sec) AS min_time_sec
FROM ({NORMALIZED_RUNS_SQL}) WHERE time_sec IS NOT NULL AND cores IS NOT NULL GROUP BY 1, 2, 3, 4
"""
RUNS_BY_FAMILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
n AS (SELECT script, CASE WHEN regexp_full_match(trim(time), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN CAST(trim(time) AS DOUBLE) END AS time_sec FROM d)
SELECT c.api, c.family, count(*) AS runs, count(n.time_sec) AS timed_runs, avg(n.time_sec) AS mean_time_sec
FROM n LEFT JOIN script_catalog c ON n.script = c.script GROUP BY 1, 2
"""
SPEEDUP_BY_CORES_SQL = f"""
WITH n AS (SELECT * FROM ({NORMALIZED_RUNS_SQL})
           WHERE time_sec IS NOT NULL AND (exit_code IS NULL OR exit_code = 0) AND cores IS NOT NULL),
b AS (SELECT algorithm, dataset, k, cores, count(*) AS runs, min(time_sec) AS best_time_sec
      FROM n GROUP BY 1, 2, 3, 4)
SELECT b.algorithm, b.dataset, b.k, b.cores, b.runs, b.best_time_sec, o.best_time_sec AS one_core_time_sec,
       o.best_time_sec / b.best_time_sec AS speedup
FROM b LEFT JOIN b o ON o.algorithm = b.algorithm AND o.dataset = b.dataset AND o.k = b.k AND o.cores = 1
"""
FAILED_RUNS_SQL = f"""
SELECT run_id, algorithm, dataset, k, cores, exit_code, time_sec
FROM ({NORMALIZED_RUNS_SQL}) WHERE exit_code IS NOT NULL AND exit_code <> 0
"""


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def run_log_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the log with its declared schema, normalise it, publish the runs table."""
    out = output_folder(spark, "run_log_report", output_dir)
    return publish_table(spark, R.normalize_runs(_runs(spark, tables_dir)), f"{out}/runs")


def compare_runs(spark: SparkSession, tables_dir: str, cores: int = 8, dataset: str = "bands_normal") -> DataFrame:
    return R.compare_runs(_runs(spark, tables_dir), COMPARE_LABELS, cores, dataset)


def extreme_runs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return R.extreme_runs(_runs(spark, tables_dir), n)


def run_grid_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.run_grid_coverage(_runs(spark, tables_dir))


def runtime_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.runtime_grid(_runs(spark, tables_dir))


def runs_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.runs_by_family(_runs(spark, tables_dir), read_table(spark, tables_dir, "script_catalog"))


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.failed_runs(_runs(spark, tables_dir))


def speedup_by_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.speedup_by_cores(_runs(spark, tables_dir))


def run_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the run-time model on the log and predict every run's time."""
    runs = _runs(spark, tables_dir)
    return predict_runtimes(fit_runtime_model(runs), runs)


RUN_FILE_SCHEMA = T.StructType([T.StructField("script", T.StringType()), T.StructField("cores", T.IntegerType()),
                                T.StructField("dataset", T.StringType()), T.StructField("k", T.LongType()),
                                T.StructField("time", T.StringType())])


def experiment_files_report(spark: SparkSession, log_files: str, output_dir: str | None = None) -> DataFrame:
    """How large each experiment is against its grid, from timing logs delivered as CSV files.

    ``log_files`` holds one folder ``experiment=<name>`` for each experiment,
    with files that have a header.  All runs are first published as one typed
    table, ``runs``.  Per experiment the report has its ``runs``, those with a
    time (``timed_runs``), the distinct values of each setting, and ``grid``,
    their product: more runs than that mean repeats, fewer mean gaps.
    """
    out = output_folder(spark, "experiment_files_report", output_dir)
    runs = publish_table(spark, read_csv_with_header(spark, log_files, schema=RUN_FILE_SCHEMA), f"{out}/runs")
    settings = {"script": "scripts", "cores": "cores_values", "dataset": "datasets", "k": "k_values"}
    # Equal settings are counted together first, so an experiment of very many runs is a few rows.
    cells = runs.groupBy("experiment", *settings).agg(
        F.count("*").alias("runs"), F.count_if(is_decimal(F.trim("time"))).alias("timed_runs"))
    grid = F.lit(1)
    for name in settings.values():
        grid = grid * F.col(name)
    return (cells.groupBy("experiment")
            .agg(F.sum("runs").alias("runs"), F.sum("timed_runs").alias("timed_runs"),
                 *(F.count_distinct(c).alias(name) for c, name in settings.items()))
            .withColumn("grid", grid))
