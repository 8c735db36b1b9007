"""A live table that writes only the rows a trigger has changed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .sinks import EpochFolderSink, update_query
from .snapshots import SnapshotStore

# Changes are merged into the table once they outgrow it, and this many bytes.
MERGE_BYTES = 64 << 20
# A table smaller than that is merged after so many triggers, which spares its readers many small files.
MERGE_TRIGGERS = 20


class ChangeTable:
    """A streaming aggregate published as the changed rows of every trigger.

    Each trigger adds a folder with the rows that it changed, at most once however often it is replayed.  The table is
    the newest row of every key.  When the changes outgrow the table as last merged, they are merged into a new version
    of it; over time, that writes each change about twice.  A reader settles on the triggers that are complete when it
    begins, so it sees whole triggers only.  The changes stay for those who follow the table.  After each
    trigger, and after a restart, the unique view ``name`` shows the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], *, name: str = "changes", merge_bytes: int = MERGE_BYTES) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.name = f"{name}_{uuid.uuid4().hex[:8]}"
        self.merge_bytes = merge_bytes
        self.log = EpochFolderSink(spark, f"{root.rstrip('/')}/changes")
        self.merged = SnapshotStore(spark, f"{root.rstrip('/')}/merged")
        self._sizes: dict[int, int] = {}  # bytes of the triggers known to be complete
        self._schema: T.StructType | None = None  # of the changes, once a trigger has shown it

    def publish(self, changed: DataFrame, epoch: int) -> None:
        self.log(changed, epoch)
        self._schema = changed.schema
        base = self.merged.latest()
        size = self.merged.fs.size(self.merged.data_path(base.version)) if base else 0
        waiting = self._epochs(base.batch if base else -1)
        if sum(self._sizes[e] for e in waiting) > max(self.merge_bytes, size) or size < self.merge_bytes and len(waiting) >= MERGE_TRIGGERS:
            self.merged.commit(self.read(), batch=epoch, rows=-1)
        self.read().createOrReplaceTempView(self.name)

    def _epochs(self, after: int) -> list[int]:
        """Complete triggers after one."""
        found = [int(name.split("=")[1]) for name in self.log.fs.list_names(self.log.root) if name.startswith("epoch=")]
        for e in found:
            if e > after and e not in self._sizes and self.log.fs.exists(f"{self.log.path(e)}/_SUCCESS"):
                self._sizes[e] = self.log.fs.size(self.log.path(e))
        return sorted(e for e in found if e > after and e in self._sizes)

    def start(self, aggregate: DataFrame, checkpoint: str, *, available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
        """Run a streaming aggregate, whose keys are those of the table, into it."""
        if self.merged.latest() is not None or self._epochs(-1):
            self.read().createOrReplaceTempView(self.name)
        return update_query(aggregate, self.publish, checkpoint, available_now=available_now, state_partitions=state_partitions)

    def changes(self, after: int = -1) -> DataFrame:
        """The rows changed by each complete trigger after ``after``, with its number as ``epoch``."""
        epochs = self._epochs(after)
        if not epochs:
            raise RuntimeError(f"no trigger after {after} is complete under {self.log.root}")
        reader = self.spark.read.option("basePath", self.log.root)
        if self._schema is not None:
            reader = reader.schema(T.StructType([*self._schema, T.StructField("epoch", T.IntegerType())]))
        return reader.parquet(*map(self.log.path, epochs))

    def read(self) -> DataFrame:
        """The table as of the last complete trigger."""
        base = self.merged.latest()
        if base is None:
            rows = self.changes()
        elif not self._epochs(base.batch):
            return self.merged.read(base.version)
        else:
            rows = self.changes(base.batch).unionByName(self.merged.read(base.version).withColumn("epoch", F.lit(base.batch)))
        others = [c for c in rows.columns if c not in (*self.keys, "epoch")]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "epoch").alias("_newest"))
                .select(*self.keys, "_newest.*"))
