"""Session helpers: where jobs may write intermediate and result tables.

Jobs that cut lineage or publish results write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The folder is read from the
session; this module never picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ugraph.sources import fs


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.
    When neither is set, a ``_checkpoints`` folder below the session's
    warehouse folder (shared storage on a cluster) is used and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/ugraph/{name}/{uuid.uuid4().hex}"


class LoopTable:
    """The state of a loop as a table in the shared folder, written anew in each round.

    A written table cuts the lineage, survives lost executors and has its true
    size in later plans, where the estimates of a checkpoint multiply from
    round to round.  The table of the round before is deleted once the next one
    is complete, so a loop holds two at most, and the last one when it ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_dir(spark, name)
        self.rounds = 0

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the table before it, and return it read back."""
        self.rounds += 1
        path = f"{self.folder}/{self.rounds}"
        df.write.parquet(path)
        if self.rounds > 1:
            fs.delete_folder(self.spark, f"{self.folder}/{self.rounds - 1}")
        return self.spark.read.schema(df.schema).parquet(path)


def build_session(master: str | None = None, app_name: str = "ugraph",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so joins pick broadcast or sort-merge from runtime sizes,
    skewed partitions are split and small shuffles are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               # Broadcast only small build sides; big ones are cheaper to shuffle.
               .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "4MB")
               .config("spark.sql.session.timeZone", "UTC")
               # Streaming de-duplication keeps one key per line or run seen;
               # RocksDB keeps that state on disk instead of the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
