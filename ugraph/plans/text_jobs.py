"""Jobs on the text-delivered graph ``edge_lines``.

Lines are parsed by ``ugraph.sources.edge_lines``; the graph T has string
ids compared as text, each unordered pair once with its highest accepted
probability.  Probabilities are always compared as numbers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ugraph.operators import pruning as PR
from ugraph.operators.edges import merge_repeats
from ugraph.operators.ranking import top_k_triangles
from ugraph.operators.triangles import find_triangles
from ugraph.plans.common import output_folder
from ugraph.session import ensure_checkpoint_dir
from ugraph.sources import edge_lines as EL
from ugraph.sources.sinks import publish_tables
from ugraph.sources.tables import read_table

_CLASSIFIED_SQL = """
WITH d AS (SELECT DISTINCT ON (file, line_no) file, line_no, line FROM edge_lines),
t AS (SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS w, trim(line, w) AS x FROM d),
f AS (SELECT *, string_split(x, ',') AS parts FROM t),
g AS (SELECT file, line_no, line, x, len(parts) AS n,
             trim(parts[1], w) AS s, trim(parts[2], w) AS e, trim(parts[3], w) AS ptxt FROM f),
h AS (SELECT *, CASE WHEN regexp_full_match(ptxt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(ptxt AS DOUBLE) END AS p FROM g)
SELECT file, line_no, line,
  CASE WHEN x = '' OR x = 'src,dst,probability' THEN 'skipped'
       WHEN n < 3 OR s = '' OR e = '' OR p IS NULL OR p < 0 OR p > 1 OR s = e THEN 'rejected'
       ELSE 'accepted' END AS status,
  CASE WHEN x = '' OR x = 'src,dst,probability' THEN NULL
       WHEN n < 3 OR s = '' OR e = '' THEN 'fields'
       WHEN p IS NULL THEN 'probability'
       WHEN p < 0 OR p > 1 THEN 'range'
       WHEN s = e THEN 'loop' END AS reason,
  s AS src, e AS dst, p AS probability
FROM h
"""
LOAD_EDGE_LINES_SQL = f"""
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, max(probability) AS probability
FROM ({_CLASSIFIED_SQL}) WHERE status = 'accepted' GROUP BY 1, 2
"""
EDGE_LINE_REJECTS_SQL = f"SELECT file, line_no, line, reason FROM ({_CLASSIFIED_SQL}) WHERE status = 'rejected'"
EDGE_FILE_AUDIT_SQL = f"""
SELECT file, count(*) AS lines, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM ({_CLASSIFIED_SQL}) GROUP BY file
"""
_TEXT_TRIANGLES_SQL = f"""
WITH g AS ({LOAD_EDGE_LINES_SQL})
SELECT ab.src AS a, ab.dst AS b, bc.dst AS c, least(ab.probability, bc.probability, ac.probability + 0) AS weakest,
       (ab.probability * bc.probability) * ac.probability AS probability
FROM g ab JOIN g bc ON bc.src = ab.dst JOIN g ac ON ac.src = ab.src AND ac.dst = bc.dst
"""
TEXT_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY probability DESC, a, b, c) AS INTEGER) AS rank,
       a, b, c, concat_ws(',', a, b, c) AS triangle, probability
FROM ({_TEXT_TRIANGLES_SQL}) ORDER BY probability DESC, a, b, c LIMIT 100
"""
TEXT_LADDER_TOP_K_SQL = f"""
WITH w AS ({_TEXT_TRIANGLES_SQL}),
r AS (SELECT CASE WHEN (SELECT count(*) FROM w WHERE weakest > 0.7) >= 100 THEN 0.7
                  WHEN (SELECT count(*) FROM w WHERE weakest > 0.4) >= 100 THEN 0.4 ELSE 0.0 END AS rung)
SELECT CAST(row_number() OVER (ORDER BY probability DESC, a, b, c) AS INTEGER) AS rank,
       a, b, c, concat_ws(',', a, b, c) AS triangle, probability
FROM w, r WHERE weakest > rung ORDER BY probability DESC, a, b, c LIMIT 100
"""


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line with its status, reason and parsed fields."""
    return EL.classify_lines(read_table(spark, tables_dir, "edge_lines"))


def load_edge_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the delivered files; publish the clean edges, the quarantine and the audit.

    The three tables appear together below one output folder, so a run that
    stops halfway can be repeated and counts no file twice.
    """
    out = output_folder(spark, "load_edge_lines", output_dir)
    c = classified_lines(spark, tables_dir)
    publish_tables(spark, {"rejects": EL.rejected_lines(c), "audit": EL.file_audit(c), "edges": EL.text_graph(c)}, out)
    return spark.read.parquet(f"{out}/edges")


def edge_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EL.rejected_lines(classified_lines(spark, tables_dir))


def edge_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EL.file_audit(classified_lines(spark, tables_dir))


def _text_job(spark: SparkSession, tables_dir: str, name: str, output_dir: str | None, search) -> DataFrame:
    """Parse, search the accepted edge rows, publish the quarantine and the answer together."""
    ensure_checkpoint_dir(spark)
    out = output_folder(spark, name, output_dir)
    c = classified_lines(spark, tables_dir)
    # Parsing is the costly part; what it leaves of each line is short.
    rows = EL.accepted_edges(c).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_tables(spark, {"rejects": EL.rejected_lines(c), "result": search(rows)}, out)
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/result")


def text_top_k(spark: SparkSession, tables_dir: str, k: int = 100, output_dir: str | None = None) -> DataFrame:
    """Exhaustive top-k triangles of the text graph."""
    PR.check_k(k)
    return _text_job(spark, tables_dir, "text_top_k", output_dir,
                     lambda rows: top_k_triangles(find_triangles(merge_repeats(rows)), k))


def text_pruned_top_k(spark: SparkSession, tables_dir: str, k: int = 100, start: float = 0.8,
                      step: float = 0.1, output_dir: str | None = None) -> DataFrame:
    PR.check_k(k)
    PR.descent_rungs(start, step)
    return _text_job(spark, tables_dir, "text_pruned_top_k", output_dir,
                     lambda rows: PR.top_k_pruned(rows, k, start, step))


def text_incremental_top_k(spark: SparkSession, tables_dir: str, k: int = 100, start: float = 0.8,
                           step: float = 0.1, output_dir: str | None = None) -> DataFrame:
    PR.check_k(k)
    PR.descent_rungs(start, step)
    return _text_job(spark, tables_dir, "text_incremental_top_k", output_dir,
                     lambda rows: PR.top_k_pruned(rows, k, start, step, incremental=True))


def text_ladder_top_k(spark: SparkSession, tables_dir: str, k: int = 100, ladder=PR.DEFAULT_LADDER,
                      output_dir: str | None = None) -> DataFrame:
    PR.check_k(k)
    return _text_job(spark, tables_dir, "text_ladder_top_k", output_dir,
                     lambda rows: PR.top_k_ladder(rows, k, ladder))


def text_ladder_incremental_top_k(spark: SparkSession, tables_dir: str, k: int = 100, ladder=PR.DEFAULT_LADDER,
                                  output_dir: str | None = None) -> DataFrame:
    PR.check_k(k)
    return _text_job(spark, tables_dir, "text_ladder_incremental_top_k", output_dir,
                     lambda rows: PR.top_k_ladder(rows, k, ladder, incremental=True))
