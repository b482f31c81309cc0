"""Sinks: edge CSV files, triangle answers, and atomically published tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ugraph.sources import fs


def write_edges_csv(edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Edges as headerless ``src,dst,probability`` text that reads back exactly.

    Doubles are written in Java's round-trip form, so reading the files with a
    DOUBLE schema gives back the same bits.
    """
    (edges.select("src", "dst", "probability")
     .write.mode(mode).option("header", "false").csv(path))


def write_triangles(result: DataFrame, path: str, format: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a triangle answer.  CSV output quotes the comma-holding label."""
    writer = result.write.mode(mode).format(format)
    if format == "csv":
        writer = writer.option("header", "true").option("quoteAll", "true")
    writer.save(path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write several tables as ``folder/<name>`` and make them visible together, by one rename.

    A run that stops between two tables leaves no ``folder``, so it can be
    repeated.  A ``folder`` that exists is an error.
    """
    if fs.exists(spark, folder):
        raise FileExistsError(f"{folder} holds an earlier result; choose another folder")
    staging = f"{folder}._staging-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{staging}/{name}")
    fs.rename(spark, staging, folder)


def publish_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` all at once and return it read back.

    The rows go to a staging folder beside ``path`` first; one rename then
    makes the finished table visible, so readers never see half a result and
    a rerun after a crash starts cleanly.  A ``path`` that exists is an error,
    so a folder used before never passes off its old rows as the new answer.
    """
    if fs.exists(spark, path):
        raise FileExistsError(f"{path} holds an earlier result; choose another folder")
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    fs.rename(spark, staging, path)
    return spark.read.parquet(path)
