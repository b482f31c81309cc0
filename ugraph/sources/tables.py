"""Readers for the input tables and for delimited edge files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ugraph import schemas
from ugraph.functions.numbers import parse_decimal
from ugraph.sources.saved import typed_triangles


# Stands for a quoted empty field while a file is read, which would otherwise become null.
_QUOTED_EMPTY = "\x01"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known Parquet tables with its declared schema.

    Only the declared columns are read, so Parquet column pruning and filter
    pushdown apply to every job built on top.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_edges_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headerless ``src,dst,probability`` CSV files as an edge table.

    With no schema the columns are typed by inference and named by position.
    """
    reader = spark.read.option("header", "false")
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    return df.toDF("src", "dst", "probability")


def read_csv_with_header(spark: SparkSession, path: str, rename: Mapping[str, str] | None = None,
                         schema: T.StructType | None = None) -> DataFrame:
    """CSV files with a header line.

    Without a schema all columns are text, and leading blanks in fields are
    ignored.  With one, each file's columns are bound by the names in its own
    header, so files may order them differently, and values come back as they
    were written, blanks included.  Folders named ``column=value`` below
    ``path`` add that column.
    """
    if schema is not None:
        df = _bound_by_header(spark, path, schema)
    else:
        df = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "true").csv(path)
    return df.withColumnsRenamed(dict(rename)) if rename else df


def _bound_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    names = schema.fieldNames()
    is_header = F.array_sort(F.split("value", ",")) == F.array(*map(F.lit, sorted(names)))
    # One row a file, as many as the reader lists anyway.
    headers = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
               .groupBy("file").agg(F.max(F.when(is_header, F.col("value"))).alias("header")).collect())
    files = {}
    for r in headers:
        if r["header"] is None:
            raise ValueError(f"{r['file']} has no header with the columns {', '.join(names)}")
        files.setdefault(r["header"], []).append(r["file"])
    if not files:
        return spark.createDataFrame([], schema)
    tables = [spark.read.schema(T.StructType([schema[n] for n in header.split(",")]))
              .option("header", "true").option("enforceSchema", "false").option("emptyValue", _QUOTED_EMPTY)
              .option("basePath", path).csv(sorted(of_order))
              for header, of_order in sorted(files.items())]
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    text = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return (first.replace(_QUOTED_EMPTY, "", subset=text)
            .select(*names, *(c for c in first.columns if c not in names)))


def read_edges_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Plain text edge files: string ids, fields after the third ignored.

    White space around fields is dropped.  A probability that is not a decimal
    number becomes null rather than failing the job, and so does that of a
    header.  ``sep`` is taken literally, not as a pattern.
    """
    fields = F.split(F.col("value"), "\\Q" + sep + "\\E")
    src, dst, p = (F.trim(F.get(fields, i), F.lit(" \t\n\x0b\f\r")) for i in range(3))
    return (spark.read.option("lineSep", "\n").text(path)
            .select(src.alias("src"), dst.alias("dst"), parse_decimal(p).alias("probability")))


def triangles_from_rows(spark: SparkSession, rows: Iterable[tuple[str, float]]) -> DataFrame:
    """Earlier ``(label, probability)`` answers held in memory as a typed triangle table.

    Invalid labels are left out (see ``ugraph.sources.saved``).  May be empty.
    """
    return typed_triangles(spark.createDataFrame(list(rows), "triangle string, probability double"))
