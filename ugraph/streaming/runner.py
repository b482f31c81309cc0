"""Running a stream over all input that has been delivered."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

LEAST_PARTS = 8
PARTITIONS = "spark.sql.shuffle.partitions"


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Apply everything available to ``writer``, in batches, and stop.

    A new stream takes the number of its state stores from the session's shuffle
    partitions and keeps it for good.  Every batch loads and commits each store,
    however few its rows, so there are no more stores than cores to run them.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), max(LEAST_PARTS, spark.sparkContext.defaultParallelism))))
    try:
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        spark.conf.set(PARTITIONS, before)
    query.awaitTermination()
