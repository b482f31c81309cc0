"""Declared schemas of the input tables and of the results.

Reading with a declared schema means no inference pass over the data and a
stable interface between jobs.
"""

from pyspark.sql import types as T

PROB_EDGES = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("probability", T.DoubleType()),
])

PLAIN_EDGES = T.StructType([
    T.StructField("node_1", T.LongType()),
    T.StructField("node_2", T.LongType()),
])

EDGE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("script", T.StringType()),
    T.StructField("cores", T.IntegerType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("k", T.LongType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("exit_code", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

SAVED_TRIANGLES = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("triangle", T.StringType()),
    T.StructField("triangle_prob", T.DoubleType()),
])

SCRIPT_CATALOG = T.StructType([
    T.StructField("script", T.StringType()),
    T.StructField("api", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("exact", T.BooleanType()),
    T.StructField("uses_threshold", T.BooleanType()),
])

EDGE_SNAPSHOTS = T.StructType([T.StructField("version", T.LongType()), *PROB_EDGES])

TABLES = {
    "edge_snapshots": EDGE_SNAPSHOTS,
    "prob_edges": PROB_EDGES,
    "plain_edges": PLAIN_EDGES,
    "edge_lines": EDGE_LINES,
    "run_log": RUN_LOG,
    "saved_triangles": SAVED_TRIANGLES,
    "script_catalog": SCRIPT_CATALOG,
}


def edge_schema(id_type: T.DataType = T.LongType()) -> T.StructType:
    """Schema of a clean edge table with ids of the given type."""
    return T.StructType([
        T.StructField("src", id_type),
        T.StructField("dst", id_type),
        T.StructField("probability", T.DoubleType()),
    ])


def ranked_schema(id_type: T.DataType = T.LongType(), rank_type: T.DataType = T.IntegerType()) -> T.StructType:
    """Schema of a ranked triangle answer."""
    return T.StructType([
        T.StructField("rank", rank_type),
        T.StructField("a", id_type),
        T.StructField("b", id_type),
        T.StructField("c", id_type),
        T.StructField("triangle", T.StringType()),
        T.StructField("probability", T.DoubleType()),
    ])
