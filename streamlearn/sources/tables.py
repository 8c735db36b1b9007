"""Declared schemas of the input tables and readers that use them.

Reading with a declared schema (instead of inferring one) is what lets the
same definitions serve batch reads and streaming reads, where Spark requires
an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPARSE_VECTOR = T.StructType([
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

LABELED_COUNTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("sparse_features", SPARSE_VECTOR),
    T.StructField("note", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

CENTER_SETS = T.StructType([
    T.StructField("set_name", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("weight", T.DoubleType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WORD_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("word", T.StringType()),
])

VOCAB_TERMS = T.StructType([
    T.StructField("term_idx", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "labeled_counts": LABELED_COUNTS,
    "points": POINTS,
    "drift_points": POINTS,
    "center_sets": CENTER_SETS,
    "csv_lines": CSV_LINES,
    "word_events": WORD_EVENTS,
    "vocab_terms": VOCAB_TERMS,
    "score_requests": SCORE_REQUESTS,
    "probes": PROBES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
