"""Streaming trainers: fold every micro-batch into durable, versioned model state.

A trainer is the body of a ``foreachBatch`` sink.  For each micro-batch it

1. skips the batch if the ledger of the newest version shows it was applied
   (a replay after a failure, or a restart from the checkpoint);
2. aggregates the batch's usable rows into model-sized statistics (one
   distributed job; only the aggregate reaches the driver);
3. combines them with the previous version and commits the result as the
   next version together with the updated ledger.

Rejected rows are written by a second query on the same source into the
quarantine folder.  Writers are serialised by a lock file in the model
folder and by the query name, so one model has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.sqlexpr import finite_vector, quote_ident
from ..operators import kmeans as km
from ..operators import naive_bayes as nb
from .snapshots import Manifest, SnapshotStore

# prepare(batch) -> usable rows; rejects(batch) -> rows for the quarantine
Prepare = Callable[[DataFrame], DataFrame]


class StreamTrainer:
    """Template for a model trained one micro-batch at a time."""

    state_schema: T.StructType

    def __init__(self, spark: SparkSession, model_root: str, prepare: Prepare, *,
                 rejects: Prepare | None = None, batch_of: Column | None = None,
                 quarantine_root: str | None = None) -> None:
        self.spark = spark
        self.store = SnapshotStore(spark, model_root)
        self.prepare = prepare
        self.rejects = rejects
        self.batch_of = batch_of if batch_of is not None else F.col("batch_seq")
        self.quarantine_root = quarantine_root or f"{model_root.rstrip('/')}/quarantine"
        self._cache: tuple[int, Any] | None = None

    # To be provided by each model ------------------------------------------
    def updates(self, usable: DataFrame, prev: Manifest | None, after: int | None) -> Iterator[tuple[Any, int]]:
        """(model, batch) for every logical batch of a micro-batch, in ascending order.

        Each model is the one before it, at first that of ``prev``, with the batch
        folded in.  Batches up to ``after`` were committed before a crash.
        """
        raise NotImplementedError

    def model_at(self, manifest: Manifest | None) -> Any:
        """The model of a committed version, or an empty one."""
        raise NotImplementedError

    def state_rows(self, model: Any) -> list[tuple]:
        """The (model-sized) state table of a model."""
        raise NotImplementedError

    def check_ready(self) -> None:
        """Raise if training may not start (for example, no initial state)."""

    # The foreachBatch body ---------------------------------------------------
    def apply_batch(self, batch: DataFrame, epoch: int, stream_id: str) -> Manifest | None:
        """Fold one micro-batch into the model, unless the ledger shows it was applied.

        Every logical batch in it becomes a version of its own.
        """
        if self.store.applied(stream_id, epoch):
            return None
        prev = self.store.latest()
        made = self.updates(self.prepare(batch), prev, self.store.applied_until(stream_id, epoch))
        current = next(made, None)
        if current is None:
            # No usable row: the state stays as it was, unless the batch was empty.
            batch_no = batch.agg(F.max(self.batch_of)).first()[0]
            if batch_no is None:
                return None
            current = (self.model_at(prev), batch_no)
        while current is not None:
            following = next(made, None)
            model, batch_no = current
            m = self.store.commit_rows(self.state_rows(model), self.state_schema, batch=batch_no,
                                       stream_id=stream_id, epoch=epoch, more=following is not None)
            self._cache = (m.version, model)
            current = following
        return m

    def start(self, stream: DataFrame, checkpoint: str, *, stream_id: str | None = None,
              query_name: str | None = None, available_now: bool = True,
              rejects_stream: DataFrame | None = None) -> list[StreamingQuery]:
        """Start training from ``stream`` (and its quarantine query, if any).

        The stream's identity in the ledger defaults to its checkpoint.
        Rejected rows go to the quarantine folder through Spark's file sink,
        which is exactly-once on its own checkpoint.  They are taken from
        ``rejects_stream`` if given: the same source, read in larger steps.
        """
        self.check_ready()
        sid = stream_id or checkpoint
        self.store.acquire(sid)
        queries = []
        try:
            writer = (stream.writeStream
                      .foreachBatch(lambda df, epoch: self.apply_batch(df, epoch, sid))
                      .option("checkpointLocation", checkpoint))
            if query_name:
                writer = writer.queryName(query_name)
            if available_now:
                writer = writer.trigger(availableNow=True)
            queries.append(writer.start())
            if self.rejects is not None:
                qw = (self.rejects(stream if rejects_stream is None else rejects_stream).writeStream.format("parquet")
                      .option("path", f"{self.quarantine_root}/stream={_safe(sid)}")
                      .option("checkpointLocation", f"{checkpoint.rstrip('/')}-quarantine"))
                if available_now:
                    qw = qw.trigger(availableNow=True)
                queries.append(qw.start())
            return queries
        except Exception:
            for q in queries:
                q.stop()
            self.store.release()
            raise

    def run(self, stream: DataFrame, checkpoint: str, **kwargs) -> None:
        """Train on everything available now, then stop and release the model."""
        queries = self.start(stream, checkpoint, available_now=True, **kwargs)
        try:
            for q in queries:
                q.awaitTermination()
        finally:
            self.store.release()
        for q in queries:
            if q.exception() is not None:
                raise RuntimeError(f"training stream failed: {q.exception()}")


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in name)[-80:]


class NaiveBayesTrainer(StreamTrainer):
    """State: class statistics (label, pos, n_rows, feature_sum)."""

    state_schema = T.StructType([
        T.StructField("label", T.DoubleType()), T.StructField("pos", T.IntegerType()),
        T.StructField("n_rows", T.LongType()), T.StructField("feature_sum", T.DoubleType())])

    def __init__(self, spark: SparkSession, model_root: str, prepare: Prepare,
                 num_features: int, *, smoothing: float = 1.0, **kwargs) -> None:
        super().__init__(spark, model_root, prepare, **kwargs)
        self.num_features = num_features
        self.smoothing = smoothing

    def model_at(self, manifest: Manifest | None) -> dict:
        """{label: (n_rows, [sums])} of a committed version."""
        if manifest is None:
            return {}
        if self._cache is not None and self._cache[0] == manifest.version:
            return self._cache[1]
        out: dict = {}
        for r in self.store.read(manifest.version).collect():
            n, sums = out.get(r["label"], (r["n_rows"], [0.0] * self.num_features))
            sums[r["pos"] - 1] = r["feature_sum"]
            out[r["label"]] = (n, sums)
        return out

    def state_rows(self, model: dict) -> list[tuple]:
        return [(float(lab), j + 1, int(n), float(v)) for lab, (n, sums) in sorted(model.items())
                for j, v in enumerate(sums)]

    def updates(self, usable: DataFrame, prev: Manifest | None, after: int | None) -> Iterator[tuple[dict, int]]:
        rows = self.batch_sums(usable).collect()
        model = self.model_at(prev)
        for batch_no in sorted({r["b"] for r in rows if after is None or r["b"] > after}):
            model = dict(model)
            for r in rows:
                if r["b"] == batch_no:
                    n0, s0 = model.get(r["label"], (0, [0.0] * self.num_features))
                    model[r["label"]] = (n0 + r["n"], [a + float(b) for a, b in zip(s0, r["s"])])
            yield model, batch_no

    def batch_sums(self, usable: DataFrame) -> DataFrame:
        """Per logical batch ``b`` and label: the number of rows ``n`` and the array ``s`` of feature sums."""
        if self.num_features > nb.MAX_SUMMED_FEATURES:
            by_position = nb.class_stats(usable.select(self.batch_of.alias("b"), "label", "features_dense"), self.num_features, group_cols=["b"])
            in_order = F.sort_array(F.collect_list(F.struct("pos", "feature_sum")))
            return by_position.groupBy("b", "label").agg(F.max("n_rows").alias("n"), in_order["feature_sum"].alias("s"))
        x = quote_ident("features_dense")
        sums = "array(" + ", ".join(f"sum(get({x}, {j}))" for j in range(self.num_features)) + ")"
        return usable.groupBy(self.batch_of.alias("b"), "label").agg(F.count(F.lit(1)).alias("n"), F.expr(sums).alias("s"))

    def model(self, version: int | None = None) -> DataFrame:
        return nb.model_from_stats(self.store.read(version), self.smoothing)

    def backfill(self, usable: DataFrame, *, batch_col: str = "batch_seq",
                 stream_id: str = "backfill") -> list[Manifest]:
        """Commit one version per historical batch in a single pass over ``usable``.

        The statistics are additive, so the state after batch b is the
        running sum of per-batch statistics: one keyed aggregation, a
        running window over a model-sized table, and one partitioned write.
        """
        if self.store.latest() is not None:
            raise RuntimeError(f"backfill needs an empty model folder, {self.store.root} has versions")
        batch_stats = nb.class_stats(usable, self.num_features, group_cols=[batch_col]).cache()
        try:
            labels = sorted(r[0] for r in batch_stats.select("label").distinct().collect())
            batches = sorted(r[0] for r in batch_stats.select(batch_col).distinct().collect())
            if not batches:
                return []
            cum = nb.cumulative_stats(batch_stats, labels, self.num_features, batch_col=batch_col)
            index = self.spark.createDataFrame([(b, i) for i, b in enumerate(batches)],
                                               f"{batch_col} int, version int")
            states = cum.join(F.broadcast(index), batch_col).drop(batch_col)
            return self.store.commit_many(states, batches, stream_id=stream_id)
        finally:
            batch_stats.unpersist()

    def model_history(self) -> DataFrame:
        """The model after every committed version, with its ``batch_seq``.

        Versions that share a logical batch (several files of one batch) are
        reduced to the newest one.
        """
        hist = self.store.history(self.store.newest_per_batch())
        return nb.model_from_stats(hist, self.smoothing, group_cols=["version", "batch_seq"]) \
            .drop("version")


class KMeansTrainer(StreamTrainer):
    """State: (cluster, center, weight); version 0 is the validated start."""

    state_schema = km.STATE_SCHEMA

    def __init__(self, spark: SparkSession, model_root: str, prepare: Prepare, *,
                 features_col: str = "features", **kwargs) -> None:
        super().__init__(spark, model_root, prepare, **kwargs)
        self.features_col = features_col

    def initialize(self, start: km.Centers) -> Manifest:
        """Write a validated start as version 0; training refuses to run without it."""
        if self.store.latest() is not None:
            raise RuntimeError(f"model under {self.store.root} is already initialised")
        m = self.store.commit_rows(start.to_rows(), self.state_schema, batch=None)
        self._cache = (m.version, start)
        return m

    def check_ready(self) -> None:
        if self.store.latest() is None:
            raise RuntimeError("k-means training needs initial centres: call initialize() "
                               "with a valid start set first")

    def centers(self, version: int | None = None) -> km.Centers:
        m = self.store.require_latest() if version is None else self.store.manifest(version)
        return self.model_at(m)

    def model_at(self, manifest: Manifest | None) -> km.Centers:
        if manifest is None:
            raise RuntimeError("k-means state is not initialised")
        if self._cache is not None and self._cache[0] == manifest.version:
            return self._cache[1]
        return km.Centers.from_df(self.store.read(manifest.version))

    def state_rows(self, model: km.Centers) -> list[tuple]:
        return model.to_rows()

    def _before(self, manifest: Manifest, batch_no: int) -> km.Centers:
        """The centres as they stood before a batch, of which parts may be committed already."""
        while manifest.batch == batch_no and manifest.version > 0:
            manifest = self.store.manifest(manifest.version - 1)
        return self.model_at(manifest)

    def updates(self, usable: DataFrame, prev: Manifest | None, after: int | None) -> Iterator[tuple[km.Centers, int]]:
        current = self.model_at(prev)
        if after is not None:
            usable = usable.where(self.batch_of > after)
        # A micro-batch mostly has one batch, so the first pass takes it for one, and for a new one.
        stepped, (low, high) = km.step_with_range(current, usable, self.batch_of, self.features_col)
        if low is None:
            return
        if low == high and low != prev.batch:
            yield stepped, low
            return
        points = usable.where(F.expr(finite_vector(self.features_col, current.dim)))
        for batch_no in sorted(r[0] for r in points.select(self.batch_of.alias("b")).distinct().collect()):
            base = self._before(prev, batch_no) if batch_no == prev.batch else current
            rows = usable.where(self.batch_of == F.lit(batch_no))
            stepped, _ = km.step_with_range(base, rows, self.batch_of, self.features_col)
            current = stepped if base is current else km.carried_over(base, stepped, current)
            yield current, batch_no
