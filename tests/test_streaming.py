"""Streaming jobs against their batch counterparts, including a stop and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from ugraph.operators.ranking import top_k_triangles
from ugraph.operators.runs import normalize_runs
from ugraph.operators.triangles import find_triangles
from ugraph.session import LoopTable
from ugraph.sources import edge_lines as EL
from ugraph.sources.tables import read_table
from ugraph.streaming.commits import CommitLog
from ugraph.streaming.edge_upsert import ingest_audit, stream_edge_upsert, stream_top_k
from ugraph.streaming.run_log_summary import run_log_summary_stream


def land(df, folder, column):
    df.withColumn("part", F.col(column)).repartition("part").write.partitionBy("part").parquet(folder)


def deliveries(spark, small_dir):
    lines = read_table(spark, small_dir, "edge_lines")
    # Split the delivered lines into three files and re-deliver some rows,
    # so the stream sees several batches and repeated lines.
    split = lines.withColumn("file", F.concat(F.col("file"), F.lit("#"), (F.col("line_no") % 3).cast("string")))
    return split.unionByName(split.filter(F.col("line_no") % 7 == 0))


def test_upsert_stream_equals_batch_load(spark, small_dir, scratch):
    lines = deliveries(spark, small_dir)
    land(lines, f"{scratch}/landing", "file")
    got = stream_edge_upsert(spark, f"{scratch}/landing", f"{scratch}/state")
    want = EL.text_graph(EL.classify_lines(lines))
    assert_same_rows(got.toPandas().sort_values(["src", "dst"]).reset_index(drop=True),
                     want.toPandas().sort_values(["src", "dst"]).reset_index(drop=True))


def test_upsert_stream_resumes(spark, small_dir, scratch):
    lines = deliveries(spark, small_dir)
    first = lines.filter(F.col("file").endswith("#0"))
    rest = lines.filter(~F.col("file").endswith("#0"))
    land(first, f"{scratch}/landing", "file")
    stream_edge_upsert(spark, f"{scratch}/landing", f"{scratch}/state")
    # More files arrive after a stop; the restarted stream applies only them.
    land_more = f"{scratch}/landing"
    rest.withColumn("part", F.col("file")).repartition("part").write.mode("append").partitionBy("part").parquet(land_more)
    got = stream_edge_upsert(spark, land_more, f"{scratch}/state")
    want = EL.text_graph(EL.classify_lines(lines))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    audit = ingest_audit(CommitLog(spark, f"{scratch}/state/tables"))
    want_audit = EL.file_audit(EL.classify_lines(lines))
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, want_audit.collect()))


def test_live_top_k_equals_batch_top_k(spark, small_dir, scratch):
    lines = deliveries(spark, small_dir)
    land(lines, f"{scratch}/landing", "file")
    got = stream_top_k(spark, f"{scratch}/landing", f"{scratch}/state", k=25)
    graph = EL.text_graph(EL.classify_lines(lines))
    want = top_k_triangles(find_triangles(graph), 25)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [tuple(r) for r in want.orderBy("rank").collect()]


def test_run_log_stream_counts_copies_once(spark, small_dir, scratch):
    runs = read_table(spark, small_dir, "run_log")
    late = dt.datetime(2027, 6, 1)
    # A copy of some rows delivered again much later.
    again = runs.filter(F.col("run_id") % 4 == 0)
    stream_in = runs.withColumn("month", F.date_format("logged_at", "yyyy-MM")).unionByName(
        again.withColumn("month", F.lit(late.strftime("%Y-%m"))))
    stream_in.repartition("month").write.partitionBy("month").parquet(f"{scratch}/landing")
    got = run_log_summary_stream(spark, f"{scratch}/landing", f"{scratch}/state")
    n = normalize_runs(runs).filter(F.col("cores").isNotNull())
    want = n.groupBy("algorithm", "dataset", "cores", "k").agg(
        F.count_distinct("run_id").alias("runs"), F.min("time_sec").alias("best_time_sec"))
    cols = ["algorithm", "dataset", "cores", "k", "runs", "best_time_sec"]
    assert_same_rows(got.select(*cols).toPandas(), want.select(*cols).toPandas())
    assert os.path.isdir(f"{scratch}/state/checkpoint")


def test_run_log_stream_resumes_after_a_stop(spark, small_dir, scratch):
    runs = read_table(spark, small_dir, "run_log").withColumn("month", F.date_format("logged_at", "yyyy-MM"))
    early = runs.filter(F.col("month") <= "2026-06")
    late = runs.filter(F.col("month") > "2026-06")
    early.write.partitionBy("month").parquet(f"{scratch}/landing")
    run_log_summary_stream(spark, f"{scratch}/landing", f"{scratch}/state")
    # More log files arrive after the stop, including a copy of an early row.
    late.unionByName(early.limit(3)).write.mode("append").partitionBy("month").parquet(f"{scratch}/landing")
    got = run_log_summary_stream(spark, f"{scratch}/landing", f"{scratch}/state")
    n = normalize_runs(runs.drop("month")).filter(F.col("cores").isNotNull())
    want = n.groupBy("algorithm", "dataset", "cores", "k").agg(
        F.count_distinct("run_id").alias("runs"), F.min("time_sec").alias("best_time_sec"))
    cols = ["algorithm", "dataset", "cores", "k", "runs", "best_time_sec"]
    assert_same_rows(got.select(*cols).toPandas(), want.select(*cols).toPandas())


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "96")
    yield
    assert spark.conf.get("spark.sql.shuffle.partitions") == "96"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_state_stores_do_not_outnumber_cores(spark, small_dir, scratch, many_partitions):
    land(deliveries(spark, small_dir).filter("line_no % 3 = 0"), f"{scratch}/landing", "file")
    stream_edge_upsert(spark, f"{scratch}/landing", f"{scratch}/state")
    stores = [n for n in os.listdir(f"{scratch}/state/checkpoint/state/0") if n.isdigit()]
    assert 0 < len(stores) <= max(8, spark.sparkContext.defaultParallelism) < 96


def test_live_top_k_searches_few_partitions(spark, small_dir, scratch, many_partitions, monkeypatch):
    searched, put = [], LoopTable.put
    monkeypatch.setattr(LoopTable, "put", lambda table, df: (kept := put(table, df), searched.append(kept.rdd.getNumPartitions()))[0])
    read_table(spark, small_dir, "edge_lines").coalesce(1).write.parquet(f"{scratch}/landing")
    stream_top_k(spark, f"{scratch}/landing", f"{scratch}/state", k=10)
    assert searched and max(searched) <= max(8, spark.sparkContext.defaultParallelism)
