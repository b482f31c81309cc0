"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ugraph.operators.edges import build_graph
from ugraph.session import new_work_dir
from ugraph.sources.tables import read_table


def raw_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prob_edges")


def clean_graph(spark: SparkSession, tables_dir: str, min_probability: float | None = None,
                strict: bool = False) -> DataFrame:
    """The query-ready graph of ``prob_edges``, optionally only its edges at or above a probability."""
    return build_graph(raw_edges(spark, tables_dir), min_probability=min_probability, strict=strict)


def output_folder(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else new_work_dir(spark, name)
