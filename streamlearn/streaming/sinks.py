"""Sinks for micro-batches: a user function per batch, idempotent folders, live tables."""

from __future__ import annotations

import json
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .snapshots import HadoopFS, SnapshotStore

BatchFunction = Callable[[DataFrame, int], None]


def foreach_batch_sink(stream: DataFrame, fn: BatchFunction, checkpoint: str, *,
                       query_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Call ``fn(batch, batch_id)`` once per micro-batch, with a checkpoint.

    Spark may call ``fn`` again for the same ``batch_id`` after a failure, so
    ``fn`` should be idempotent per id (as :class:`EpochFolderSink` is).
    """
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


class EpochFolderSink:
    """Append each micro-batch to ``root/epoch=<id>/``, at most once per id.

    A batch id whose folder already holds a committed write (``_SUCCESS``)
    is skipped, so a replayed batch is not written twice; a partial folder
    from a failed attempt is overwritten.
    """

    def __init__(self, spark: SparkSession, root: str,
                 transform: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)
        self.transform = transform

    def path(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch}"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if self.fs.exists(f"{self.path(epoch)}/_SUCCESS"):
            return
        out = self.transform(batch, epoch) if self.transform else batch
        out.write.mode("overwrite").parquet(self.path(epoch))

    def read(self, schema=None) -> DataFrame:
        """Everything written so far; with ``schema``, an empty table if that is nothing."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not self.fs.exists(self.root):
            if schema is not None:
                return self.spark.createDataFrame([], schema)
            raise RuntimeError(f"nothing has been written under {self.root}")
        return reader.parquet(self.root)


def _parse_schema(schema):
    """A StructType from a StructType or a DDL string such as ``"a int, b string"``."""
    from pyspark.sql import types as T
    if isinstance(schema, T.StructType):
        return schema
    fields = []
    for part in schema.split(","):
        name, type_name = part.strip().split(None, 1)
        fields.append(T.StructField(name, T._parse_datatype_string(type_name)))
    return T.StructType(fields)


class SmallResultSink(EpochFolderSink):
    """Like :class:`EpochFolderSink`, for per-batch results of a handful of rows.

    The batch is reduced by ``transform`` to a result bounded by the number
    of keys (for example one count per feed), which is collected and written
    as one JSON file per batch id with no further Spark job.  A result of
    more than ``max_rows`` rows is written by Spark instead, in the same format.
    """

    def __init__(self, spark: SparkSession, root: str,
                 transform: Callable[[DataFrame, int], DataFrame], schema, max_rows: int = 100_000) -> None:
        super().__init__(spark, root, transform)
        self.schema = _parse_schema(schema)
        self.max_rows = max_rows

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        done = f"{self.path(epoch)}/_SUCCESS"
        if self.fs.exists(done):
            return
        result = self.transform(batch, epoch)
        rows = result.limit(self.max_rows + 1).collect()
        if len(rows) > self.max_rows:
            result.write.mode("overwrite").json(self.path(epoch))
            return
        names = self.schema.fieldNames()
        text = "\n".join(json.dumps(dict(zip(names, r))) for r in rows)
        self.fs.mkdirs(self.path(epoch))
        self.fs.write_text(f"{self.path(epoch)}/part-00000.json", text + ("\n" if rows else ""))
        self.fs.write_text(done, "")

    def read(self, schema=None) -> DataFrame:
        if not self.fs.exists(self.root):
            raise RuntimeError(f"nothing has been written under {self.root}")
        return self.spark.read.schema(schema or self.schema).json(self.root)


def _aggregate_query(aggregate: DataFrame, mode: str, publish: BatchFunction, checkpoint: str, name: str | None,
                     available_now: bool, state_partitions: int | None) -> StreamingQuery:
    """Start a streaming aggregate with its own number of state partitions."""
    writer = (aggregate.writeStream.outputMode(mode)
              .foreachBatch(lambda df, epoch: publish(df, epoch))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = aggregate.sparkSession
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def update_query(aggregate: DataFrame, publish: BatchFunction, checkpoint: str, *, available_now: bool = True,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Call ``publish(rows, batch_id)`` with the rows of a streaming aggregate that each micro-batch has changed.

    ``state_partitions`` is the number of partitions of the aggregate's state (default: the cluster's cores), which Spark
    fixes when the checkpoint is first used.
    """
    return _aggregate_query(aggregate, "update", publish, checkpoint, None, available_now, state_partitions)


class LiveTable:
    """A streaming aggregate published as a uniquely named view, replaced whole per trigger.

    Each trigger's complete result becomes a new immutable snapshot version
    and the view is re-pointed at it, so a reader of the view always sees one
    trigger's whole table.  Unlike Spark's memory sink, the table lives in
    the shared file system rather than in driver memory, so it can grow
    with the data.  After a restart the view shows the last table committed,
    new data or not.  Of the versions written in a run, the last ``KEPT_VERSIONS``
    stay, for readers that are still at one.
    """

    KEPT_VERSIONS = 10

    def __init__(self, spark: SparkSession, root: str, base_name: str) -> None:
        self.spark = spark
        self.store = SnapshotStore(spark, root)
        self.name = f"{base_name}_{uuid.uuid4().hex[:8]}"
        self._written: list[int] = []

    def publish(self, batch: DataFrame, epoch: int, stream_id: str = "live") -> None:
        if not self.store.applied(stream_id, epoch):
            m = self.store.commit(batch, batch=epoch, stream_id=stream_id, epoch=epoch, rows=-1)
            self._written.append(m.version)
        self._show_latest()
        while len(self._written) > self.KEPT_VERSIONS:
            self.store.drop(self._written.pop(0))

    def _show_latest(self) -> None:
        latest = self.store.latest()
        if latest is not None:
            self.store.read(latest.version).createOrReplaceTempView(self.name)

    def start(self, aggregate: DataFrame, checkpoint: str, *, available_now: bool = True,
              state_partitions: int | None = None) -> StreamingQuery:
        """Run a streaming aggregate in complete mode into this table.

        The aggregate's state store is split into ``state_partitions``
        (default: the cluster's cores).  Spark fixes that number when a
        checkpoint is first used, so it is set for this query's start only,
        rather than inherited from whatever the session's shuffle setting is.
        """
        self._show_latest()
        return _aggregate_query(aggregate, "complete", self.publish, checkpoint, self.name, available_now, state_partitions)

    def read(self) -> DataFrame:
        """The newest whole table."""
        return self.store.read()
