"""Streaming ingest of delivered edge lines, and a live top-k of triangles.

The source folder holds Parquet files of ``file, line_no, line`` rows, one
or more per delivered file.  Every micro-batch:

1. drops lines already seen (``dropDuplicates`` on ``file, line_no`` keeps
   the seen keys in the streaming state store, across batches and restarts);
2. parses them with the rules of ``ugraph.sources.edge_lines``;
3. appends the rejected lines to the quarantine and the batch's per-file
   line counts to the audit;
4. upserts the accepted pairs, keeping the highest probability seen.
   Because that merge is commutative and idempotent, a batch commits only
   its own *delta* (its pairs with their highest probability), which costs
   O(batch); the table is the highest-probability merge of the last *base*
   and the deltas after it.  Every ``compact_every`` batches the merge is
   written as a new base, so reads stay cheap;
5. optionally republishes the k most probable triangles, reading only the
   merged edges around the batch's pairs and the previous answer.

The live top-k is maintained incrementally.  Upserts only raise
probabilities, so a triangle without a touched edge keeps its score; if it
was not in the previous top k, k triangles still beat it.  The new top k is
therefore the top k of the previous answer (rescored) and the triangles
that contain a touched pair, which are found by joining the touched pairs
with the graph's neighbour rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ugraph import schemas
from ugraph.operators.ranking import top_k_triangles
from ugraph.operators.triangles import sorted_triangle
from ugraph.session import LoopTable
from ugraph.sources import edge_lines as EL
from ugraph.streaming.commits import CommitLog
from ugraph.streaming.runner import run_available

TEXT_EDGES = schemas.edge_schema(T.StringType())
REJECTS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
TOP_K = schemas.ranked_schema(T.StringType())
AUDIT = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("accepted", T.LongType()), T.StructField("skipped", T.LongType()),
    T.StructField("rejected", T.LongType())])


def triangles_through(pairs: DataFrame, graph: DataFrame) -> DataFrame:
    """Triangles of ``graph`` that contain at least one of ``pairs`` (a, b, c, probability)."""
    both = (graph.select(F.col("src").alias("x"), F.col("dst").alias("y"), "probability")
            .unionByName(graph.select(F.col("dst").alias("x"), F.col("src").alias("y"), "probability")))
    uw = both.select(F.col("x").alias("src"), F.col("y").alias("w"), F.col("probability").alias("p_uw"))
    vw = both.select(F.col("x").alias("dst"), F.col("y").alias("w"), F.col("probability").alias("p_vw"))
    t = (pairs.select("src", "dst", F.col("probability").alias("p_uv"))
         .join(uw, "src").join(vw, ["dst", "w"]))
    a, b, c, p_ab, p_bc, p_ac = sorted_triangle(F.col("src"), F.col("dst"), F.col("w"),
                                                 F.col("p_uv"), F.col("p_uw"), F.col("p_vw"))
    return (t.select(a.alias("a"), b.alias("b"), c.alias("c"), ((p_ab * p_bc) * p_ac).alias("probability"))
            .dropDuplicates(["a", "b", "c"]))


def rescore(triangles: DataFrame, graph: DataFrame) -> DataFrame:
    """Today's score of each ``(a, b, c)`` in ``graph``."""
    ab = graph.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("probability").alias("p_ab"))
    bc = graph.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("probability").alias("p_bc"))
    ac = graph.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("probability").alias("p_ac"))
    return (triangles.select("a", "b", "c").join(ab, ["a", "b"]).join(bc, ["b", "c"]).join(ac, ["a", "c"])
            .select("a", "b", "c", ((F.col("p_ab") * F.col("p_bc")) * F.col("p_ac")).alias("probability")))


def edge_table(spark: SparkSession, state: dict | None) -> DataFrame:
    """The edge table as of a commit: base and deltas merged by highest probability."""
    if not state:
        return spark.createDataFrame([], TEXT_EDGES)
    paths = ([state["base"]] if state.get("base") else []) + list(state.get("deltas", []))
    if not paths:
        return spark.createDataFrame([], TEXT_EDGES)
    rows = spark.read.schema(TEXT_EDGES).parquet(*paths)
    return rows.groupBy("src", "dst").agg(F.max("probability").alias("probability"))


def neighbourhood(spark: SparkSession, state: dict, vertices: DataFrame) -> DataFrame:
    """Merged edges of the table that touch any of ``vertices`` (column ``id``).

    Only rows at one of those vertices are merged, so a batch reads the
    table but aggregates and joins just the part around its changes.
    """
    paths = ([state["base"]] if state.get("base") else []) + list(state.get("deltas", []))
    rows = spark.read.schema(TEXT_EDGES).parquet(*paths)
    v = vertices.select("id").distinct()
    near = (rows.join(v.withColumnRenamed("id", "src"), "src", "left_semi")
            .unionByName(rows.join(v.withColumnRenamed("id", "dst"), "dst", "left_semi")))
    return near.groupBy("src", "dst").agg(F.max("probability").alias("probability"))


def run_edge_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    top_k: int | None = None, files_per_batch: int = 1, compact_every: int = 8) -> CommitLog:
    """Apply every delivered file in ``source_dir`` and stop (``availableNow``).

    ``table_dir`` receives the commit log with the edge table (base and
    deltas), the ``rejects`` quarantine and the ``audit``, plus ``top_k``
    when a k is given.  The live top-k reads only the neighbourhood of the
    batch's pairs and of the previous answer.  Rerunning with the same
    folders resumes from the recorded progress.
    """
    log = CommitLog(spark, table_dir)
    every = max(1, int(compact_every))
    around = LoopTable(spark, "edge_stream")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        last = log.latest()
        state = dict(last["tables"]) if last else {"base": None, "deltas": []}
        classified = EL.classify_lines(batch).persist()
        try:
            rej_path = log.new_folder(batch_id, "rejects")
            EL.rejected_lines(classified).write.parquet(rej_path)
            audit_path = log.new_folder(batch_id, "audit")
            EL.file_audit(classified).write.parquet(audit_path)
            delta_path = log.new_folder(batch_id, "delta")
            EL.text_graph(classified).write.parquet(delta_path)
            deltas = list(state.get("deltas", [])) + [delta_path]
            base = state.get("base")
            if len(deltas) >= every:
                base_path = log.new_folder(batch_id, "base")
                edge_table(spark, {"base": base, "deltas": deltas}).write.parquet(base_path)
                base, deltas = base_path, []
            tables = {"base": base, "deltas": deltas, "rejects": rej_path, "audit": audit_path}
            if top_k is not None:
                changed = spark.read.schema(TEXT_EDGES).parquet(delta_path).select("src", "dst")
                previous = log.read_latest("top_k", TOP_K)
                ids = (changed.select(F.explode(F.array("src", "dst")).alias("id"))
                       .unionByName(previous.select(F.explode(F.array("a", "b", "c")).alias("id"))))
                near = around.put(neighbourhood(spark, tables, ids))
                touched_now = near.join(changed, ["src", "dst"])
                candidates = (rescore(previous, near)
                              .unionByName(triangles_through(touched_now, near))
                              .dropDuplicates(["a", "b", "c"]))
                top_path = log.new_folder(batch_id, "top_k")
                top_k_triangles(candidates, top_k).write.parquet(top_path)
                tables["top_k"] = top_path
            log.commit(batch_id, tables)
        finally:
            classified.unpersist()

    stream = (spark.readStream.schema(schemas.EDGE_LINES)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir)
              .dropDuplicates(["file", "line_no"]))
    run_available(spark, stream.writeStream.foreachBatch(apply), checkpoint_dir)
    return log


def ingest_audit(log: CommitLog) -> DataFrame:
    """Per file, the line counts of every committed batch added up."""
    a = log.read_all("audit", AUDIT)
    return a.groupBy("file").agg(*[F.sum(c).alias(c) for c in ("lines", "accepted", "skipped", "rejected")])


def stream_edge_upsert(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1,
                       compact_every: int = 8) -> DataFrame:
    """Run the ingest stream; return the clean edge table after the last batch."""
    log = run_edge_stream(spark, source_dir, f"{state_dir}/tables", f"{state_dir}/checkpoint",
                          files_per_batch=files_per_batch, compact_every=compact_every)
    last = log.latest()
    return edge_table(spark, last["tables"] if last else None)


def stream_top_k(spark: SparkSession, source_dir: str, state_dir: str, k: int = 100,
                 files_per_batch: int = 1) -> DataFrame:
    """Run the ingest stream with a live top-k; return the answer after the last batch."""
    log = run_edge_stream(spark, source_dir, f"{state_dir}/tables", f"{state_dir}/checkpoint",
                          top_k=k, files_per_batch=files_per_batch)
    return log.read_latest("top_k", TOP_K)
