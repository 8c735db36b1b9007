"""Landed files and the streams that read them.

Producers land micro-batches (one hour of data each) in a folder, and the
streaming jobs read that folder with Spark's file source.  To backfill a
stream from a historical table (or to reprocess it from scratch), the table
is landed again in the same layout: one folder per batch, with modification
times in batch order, so the file source delivers the batches in ascending
order.  The table is written from the tasks that read it, without a shuffle, so a
batch has a file from each task that held some of it.  Batches with fewer files than
others get empty ones, so that a trigger takes the same number of files and always a whole batch.
Only the empty files and the modification times are the driver's work.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..streaming.snapshots import HadoopFS

_PART_SUFFIXES = (".parquet", ".txt")


def _order_files_by_mtime(spark: SparkSession, target: str, key_of_dir) -> int:
    """Give every data file a modification time that follows its folder's order key."""
    fs = HadoopFS(spark, target)
    files = [f for f in fs.list_files(target) if f.endswith(_PART_SUFFIXES)
             and "/_" not in f.split(target, 1)[-1]]
    keyed = sorted((key_of_dir(f), f) for f in files)
    base = int(time.time() * 1000) - 1000 * (len(keyed) + 10)
    for i, (_, f) in enumerate(keyed):
        fs.set_mtime(f, base + 1000 * i)
    return len(keyed)


def _files_by_batch(fs: HadoopFS, source: str) -> dict[int, int]:
    """How many files each batch of a landed folder has."""
    folders = [name for name in fs.list_names(source) if "=" in name]
    return {int(name.split("=")[1]): sum(f.endswith(_PART_SUFFIXES) for f in fs.list_names(f"{source}/{name}")) for name in folders}


def land_by_batch(df: DataFrame, target: str, batch_col: str = "batch_seq", more: bool = False) -> int:
    """Write ``df`` as Parquet under ``target/<batch_col>=<b>/``; returns the number of files.

    Tables stored in the order of their batches give one or two files a batch.  With
    ``more``, the folder may have earlier batches already.
    """
    spark = df.sparkSession
    fs = HadoopFS(spark, target)
    before = _files_by_batch(fs, target) if more else {}
    df.write.mode("append" if more else "error").partitionBy(batch_col).parquet(target)
    files = _files_by_batch(fs, target)
    most = max(files.values(), default=0)
    short = {batch: most - n for batch, n in files.items() if n < most and batch not in before}
    if short:
        empty = f"{target.rstrip('/')}-empty"
        spark.createDataFrame([], df.drop(batch_col).schema).coalesce(1).write.mode("overwrite").parquet(empty)
        source = next(f for f in fs.list_files(empty) if f.endswith(_PART_SUFFIXES))
        for batch, missing in short.items():
            for i in range(missing):
                fs.copy(source, f"{target}/{batch_col}={batch}/part-empty-{i:05d}.parquet")

    def batch_of(path: str) -> int:
        return int(path.split(f"{batch_col}=")[1].split("/")[0])

    return _order_files_by_mtime(spark, target, batch_of)


def files_per_batch(spark: SparkSession, source: str) -> int:
    """How many files the newest batch of a landed folder has, and with it those that a stream has yet to read."""
    files = _files_by_batch(HadoopFS(spark, source), source)
    return max(1, files[max(files)]) if files else 1


def read_batch_stream(spark: SparkSession, source: str, schema: T.StructType,
                      batches_per_trigger: int | None = 1) -> DataFrame:
    """Stream a landed folder with a declared schema, oldest batch first; None takes all at once."""
    reader = spark.readStream.schema(schema)
    if batches_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", batches_per_trigger * files_per_batch(spark, source))
    return reader.parquet(source)


def land_text_files(lines: DataFrame, target: str, batch: Column, *,
                    file_col: str = "file_name", line_no_col: str = "line_no",
                    line_col: str = "line") -> int:
    """Write each file's lines, in line order, as one text file per ``file_col``.

    ``batch`` is the batch that a file belongs to, by its name.  The files get
    modification times in the order of batch and name.  Batches with fewer
    files than others get empty ones, which have no lines.  Returns the number
    of files that every batch then has, so that a stream can take whole batches.
    """
    spark = lines.sparkSession
    fs = HadoopFS(spark, target)
    (lines.select(file_col, line_no_col, line_col).repartition(file_col)
     .sortWithinPartitions(file_col, line_no_col)
     .select(F.col(line_col).alias("value"), file_col)
     .write.mode("error").partitionBy(file_col).text(target))
    batches = {r[file_col]: r["_batch"] for r in lines.select(file_col).distinct().withColumn("_batch", batch).collect()}
    unescaped = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    ranks, folders = {}, {}
    for folder in fs.list_names(target):
        if "=" in folder:
            name = unescaped(folder.split("=", 1)[1])
            ranks[folder] = (batches[name], name)
            folders.setdefault(batches[name], []).append(folder)
    most = max(map(len, folders.values()), default=1)
    for own in folders.values():
        for i in range(most - len(own)):
            fs.write_text(f"{target}/{own[0]}/part-empty-{i:05d}.txt", "")
    _order_files_by_mtime(spark, target, lambda path: ranks[path.rsplit("/", 2)[1]])
    return most


def read_text_stream(spark: SparkSession, source: str, files_per_trigger: int | None = 1,
                     file_col: str = "file_name") -> DataFrame:
    """Stream landed text files as (file_name, line_no, line), one row per line; None takes all files at once.

    Each file is read whole and split on newlines, which numbers the lines
    exactly (1-based) without relying on how Spark splits files; a final
    newline does not make an extra empty line.  Carriage returns stay part of
    the line.
    """
    reader = spark.readStream.schema(T.StructType([T.StructField("value", T.StringType()),
                                                   T.StructField(file_col, T.StringType())]))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.text(source, wholetext=True)
    body = F.when(F.col("value").endswith("\n"),
                  F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    return (raw.select(file_col, F.posexplode(F.split(body, "\n", -1)).alias("_i", "line"))
            .select(file_col, (F.col("_i") + 1).cast("long").alias("line_no"), "line"))
