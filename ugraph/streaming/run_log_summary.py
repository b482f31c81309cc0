"""Streaming summary of the job-timing log.

Log rows stream in from Parquet files; rows already seen (same ``run_id``)
are dropped by the streaming state store, across batches and restarts.
Per (algorithm, dataset, cores, k) the stream keeps the run count and the
best time; every micro-batch publishes the complete current summary
through the commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ugraph import schemas
from ugraph.functions.numbers import parse_decimal
from ugraph.operators.runs import algorithm_of
from ugraph.streaming.commits import CommitLog
from ugraph.streaming.runner import run_available

SUMMARY = T.StructType([
    T.StructField("algorithm", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("cores", T.IntegerType()), T.StructField("k", T.LongType()),
    T.StructField("runs", T.LongType()), T.StructField("best_time_sec", T.DoubleType())])


def run_log_summary_stream(spark: SparkSession, source_dir: str, state_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Run the summary stream over ``source_dir``; return the summary after the last batch."""
    log = CommitLog(spark, f"{state_dir}/tables")
    rows = (spark.readStream.schema(schemas.RUN_LOG)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir)
            .dropDuplicates(["run_id"]))
    summary = (rows.filter(F.col("cores").isNotNull())
               .groupBy(algorithm_of(F.col("script")).alias("algorithm"), "dataset", "cores", "k")
               .agg(F.count("*").alias("runs"),
                    F.min(parse_decimal(F.trim(F.col("time")))).alias("best_time_sec")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        path = log.new_folder(batch_id, "summary")
        batch.select(*SUMMARY.fieldNames()).write.parquet(path)
        log.commit(batch_id, {"summary": path})

    run_available(spark, summary.writeStream.outputMode("complete").foreachBatch(publish), f"{state_dir}/checkpoint")
    return log.read_latest("summary", SUMMARY)
