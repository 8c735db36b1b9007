"""Numbered lines of text files that many tasks read together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Every line of the text files at ``path`` as (``file``, ``line_no`` from 1, ``line``).

    Each task reads a stretch of a file and numbers its lines; the stretches' counts then say where
    each begins.  The lines are written to the new folder ``store`` in between, so that both steps see the same stretches however
    Spark shares out the file.  Only a line feed ends a line, and nothing follows the last one.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("stretch"),
        F.monotonically_increasing_id().alias("id"))
    raw.write.parquet(store)
    lines = spark.read.schema(raw.schema).parquet(store)
    earlier = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (lines.groupBy("file", "stretch").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                 .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    # One row for each stretch, 128 MB of text by default.
    return (lines.join(F.broadcast(stretches), ["file", "stretch"])
            .select("file", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line"))
