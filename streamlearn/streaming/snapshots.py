"""Versioned model state on a shared file system.

Layout under a model's root folder::

    state/v=00000007/part-*.parquet   the state table of version 7
    manifests/00000007.json           written after the data; makes v7 visible
    _writer.lock                      names the one stream that may write, and when it last did

A version exists only once its manifest exists, and the manifest is written
(to a temporary name, then renamed) after Spark has committed the data, so a
crash between the two leaves an invisible, harmless folder.  Versions are
never changed after commit: a reader that picked a version sees one whole
state however training proceeds.  Each manifest carries the ledger of the
last micro-batch applied per input stream, which is how a replayed batch is
recognised and skipped (exactly-once updates on top of at-least-once
delivery), and the logical batch (``batch_seq``) the version is as of.

All file access goes through Hadoop's FileSystem API, so the same code runs on
a local disk, HDFS or an object store that supports atomic rename.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A writer that has committed nothing for so long is taken for dead by other streams.
LEASE_SECONDS = 6 * 3600


class HadoopFS:
    """Small helpers over ``org.apache.hadoop.fs.FileSystem`` for one root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self.root = root.rstrip("/")
        self._fs = self.path(self.root).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def write_text(self, p: str, text: str, overwrite: bool = True) -> None:
        out = self._fs.create(self.path(p), overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_exclusive(self, p: str, text: str) -> bool:
        """Create ``p`` only if it does not exist; False if someone else holds it."""
        try:
            self.write_text(p, text, overwrite=False)
            return True
        except Exception as exc:  # the JVM raises FileAlreadyExistsException
            if "exist" in str(exc).lower():
                return False
            raise

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self.path(src), self.path(dst)))

    def delete(self, p: str, recursive: bool = False) -> None:
        self._fs.delete(self.path(p), recursive)

    def size(self, p: str) -> int:
        """Bytes of all files under a folder."""
        return int(self._fs.getContentSummary(self.path(p)).getLength())

    def copy(self, src: str, dst: str) -> None:
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(self._fs, self.path(src), self._fs, self.path(dst), False, self._conf)

    def set_mtime(self, p: str, millis: int) -> None:
        self._fs.setTimes(self.path(p), millis, -1)

    def list_files(self, p: str, recursive: bool = True) -> list[str]:
        it = self._fs.listFiles(self.path(p), recursive)
        out = []
        while it.hasNext():
            out.append(it.next().getPath().toString())
        return out


@dataclass(frozen=True)
class Manifest:
    version: int
    batch: int | None
    rows: int
    streams: dict[str, int] = field(default_factory=dict)
    meta: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "batch": self.batch, "rows": self.rows,
                           "streams": self.streams, "meta": self.meta}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        d = json.loads(text)
        return cls(int(d["version"]), d.get("batch"), int(d.get("rows", 0)),
                   {k: int(v) for k, v in d.get("streams", {}).items()}, d.get("meta", {}))


class SnapshotStore:
    """Immutable, numbered versions of one model's state table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)
        self._owner: str | None = None

    # Paths ---------------------------------------------------------------
    def data_path(self, version: int) -> str:
        return f"{self.root}/state/v={version:08d}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:08d}.json"

    # Reading -------------------------------------------------------------
    def versions(self) -> list[int]:
        names = self.fs.list_names(f"{self.root}/manifests")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, version: int) -> Manifest:
        return Manifest.from_json(self.fs.read_text(self._manifest_path(version)))

    def manifests(self) -> list[Manifest]:
        return [self.manifest(v) for v in self.versions()]

    def latest(self) -> Manifest | None:
        vs = self.versions()
        return self.manifest(vs[-1]) if vs else None

    def require_latest(self) -> Manifest:
        m = self.latest()
        if m is None:
            raise RuntimeError(f"no model state has been committed under {self.root}")
        return m

    def as_of_batch(self, batch: int) -> Manifest | None:
        """Newest version whose logical batch is <= ``batch``."""
        best = None
        for m in self.manifests():
            if m.batch is not None and m.batch <= batch:
                if best is None or m.version > best.version:
                    best = m
        return best

    def as_of_batches(self, batches: list[int]) -> dict[int, int]:
        """{batch: newest version whose logical batch is <= it}, reading the manifests once."""
        committed = sorted((m.batch, m.version) for m in self.manifests() if m.batch is not None)
        out: dict[int, int] = {}
        for b in batches:
            best = None
            for mb, v in committed:
                if mb <= b and (best is None or v > best):
                    best = v
            if best is not None:
                out[b] = best
        return out

    def read(self, version: int | None = None) -> DataFrame:
        """The state table of one committed version (the newest by default)."""
        if version is None:
            m = self.require_latest()
        elif not self.fs.exists(self._manifest_path(version)):
            raise RuntimeError(f"version {version} is not committed under {self.root}")
        else:
            m = self.manifest(version)
        schema = m.meta.get("schema")
        if m.meta.get("format") == "json":
            return self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).json(
                self.data_path(m.version))
        return self.spark.read.parquet(self.data_path(m.version))

    def newest_per_batch(self) -> list[int]:
        """The last version of every logical batch; a batch can take several versions."""
        newest: dict[int, int] = {}
        for m in self.manifests():
            if m.batch is not None:
                newest[m.batch] = max(m.version, newest.get(m.batch, -1))
        return sorted(newest.values())

    def history(self, versions: list[int] | None = None) -> DataFrame:
        """Committed versions as one table with ``version`` and ``batch_seq`` columns.

        Versions written in different formats (a backfill and a stream, say)
        are read each in its own; folders that were never committed are not read.
        """
        ms = [self.manifest(v) for v in (self.versions() if versions is None else sorted(set(versions)))]
        if not ms:
            raise RuntimeError(f"no model state has been committed under {self.root}")
        index = self.spark.createDataFrame([(m.version, m.batch) for m in ms],
                                           "version int, batch_seq int")
        by_format: dict[str | None, list[str]] = {}
        for m in ms:
            json_schema = m.meta.get("schema") if m.meta.get("format") == "json" else None
            by_format.setdefault(json_schema, []).append(self.data_path(m.version))
        parts = []
        for json_schema, paths in by_format.items():
            reader = self.spark.read.option("basePath", f"{self.root}/state")
            if json_schema is None:
                parts.append(reader.parquet(*paths))
            else:
                schema = T.StructType.fromJson(json.loads(json_schema)).add("v", T.IntegerType())
                parts.append(reader.schema(schema).json(paths))
        data = reduce(DataFrame.unionByName, parts).withColumnRenamed("v", "version")
        return data.join(F.broadcast(index), "version")

    # Ledger ----------------------------------------------------------------
    def applied(self, stream_id: str, epoch: int) -> bool:
        """Has micro-batch ``epoch`` of ``stream_id`` already been folded in?"""
        m = self.latest()
        return m is not None and m.streams.get(stream_id, -1) >= epoch

    def applied_until(self, stream_id: str, epoch: int) -> int | None:
        """Last logical batch committed from a micro-batch that was cut short, if it was this one."""
        m = self.latest()
        open_epoch, batch = (m.meta.get("open", {}).get(stream_id) or [None, None]) if m else [None, None]
        return batch if open_epoch == epoch else None

    # Writing ---------------------------------------------------------------
    def acquire(self, stream: str, lease_seconds: float = LEASE_SECONDS) -> None:
        """Become the single writer; fails while another stream holds the model.

        A stream that crashed takes its own lock back when it restarts. The lock
        of another one lapses ``lease_seconds`` after its last commit.
        """
        lock = f"{self.root}/_writer.lock"
        self.fs.mkdirs(self.root)
        mine = json.dumps({"stream": stream, "renewed": time.time()})
        if not self.fs.create_exclusive(lock, mine):
            held = json.loads(self.fs.read_text(lock) or "{}")
            if held.get("stream") != stream and time.time() - held.get("renewed", 0) < lease_seconds:
                raise RuntimeError(f"model under {self.root} is already being trained by {held['stream']}")
            self.fs.write_text(lock, mine)
        self._owner = stream

    def _renew(self) -> None:
        if self._owner is not None:
            self.fs.write_text(f"{self.root}/_writer.lock", json.dumps({"stream": self._owner, "renewed": time.time()}))

    def release(self) -> None:
        if self._owner is not None:
            self.fs.delete(f"{self.root}/_writer.lock")
            self._owner = None

    def drop(self, version: int) -> None:
        """Remove a version that the caller has written; its manifest goes first."""
        self.fs.delete(self._manifest_path(version))
        self.fs.delete(self.data_path(version), recursive=True)

    def commit(self, state: DataFrame, *, batch: int | None, stream_id: str | None = None,
               epoch: int | None = None, meta: dict[str, Any] | None = None,
               rows: int | None = None) -> Manifest:
        """Write ``state`` as the next version and make it visible.

        ``rows`` records the state's row count when the caller knows it;
        otherwise the written version is counted (from Parquet metadata).
        """
        prev = self.latest()
        version = 0 if prev is None else prev.version + 1
        streams = dict(prev.streams) if prev else {}
        if stream_id is not None and epoch is not None:
            streams[stream_id] = epoch
        path = self.data_path(version)
        state.write.mode("overwrite").parquet(path)
        if rows is None:
            rows = self.spark.read.parquet(path).count()
        m = Manifest(version, batch, rows, streams, meta or {})
        tmp = f"{self.root}/manifests/_tmp-{uuid.uuid4().hex}"
        self.fs.mkdirs(f"{self.root}/manifests")
        self.fs.write_text(tmp, m.to_json())
        if not self.fs.rename(tmp, self._manifest_path(version)):
            raise RuntimeError(f"could not commit version {version} under {self.root}")
        self._renew()
        return m

    def commit_rows(self, rows: list[tuple], schema: T.StructType, *, batch: int | None,
                    stream_id: str | None = None, epoch: int | None = None, more: bool = False) -> Manifest:
        """Commit a model-sized state held on the driver, written as one JSON file.

        With ``more``, further batches of the same micro-batch follow: the ledger
        then notes how far it was applied, and not yet that it was.

        No Spark job is needed for a state of a few hundred rows; readers
        get it back through Spark's JSON reader with the recorded schema.
        """
        prev = self.latest()
        version = 0 if prev is None else prev.version + 1
        streams = dict(prev.streams) if prev else {}
        meta: dict[str, Any] = {"format": "json", "schema": schema.json()}
        if stream_id is not None and epoch is not None:
            if more:
                meta["open"] = {stream_id: [epoch, batch]}
            else:
                streams[stream_id] = epoch
        path = self.data_path(version)
        names = schema.fieldNames()
        lines = [json.dumps(dict(zip(names, r)), allow_nan=True) for r in rows]
        self.fs.mkdirs(path)
        self.fs.write_text(f"{path}/part-00000.json", "\n".join(lines) + ("\n" if lines else ""))
        self.fs.write_text(f"{path}/_SUCCESS", "")
        m = Manifest(version, batch, len(rows), streams, meta)
        tmp = f"{self.root}/manifests/_tmp-{uuid.uuid4().hex}"
        self.fs.mkdirs(f"{self.root}/manifests")
        self.fs.write_text(tmp, m.to_json())
        if not self.fs.rename(tmp, self._manifest_path(version)):
            raise RuntimeError(f"could not commit version {version} under {self.root}")
        self._renew()
        return m

    def commit_many(self, states: DataFrame, batches: list[int], *, version_col: str = "version",
                    stream_id: str | None = None, meta: dict[str, Any] | None = None) -> list[Manifest]:
        """Backfill: write several consecutive versions in one job, then their manifests.

        ``states`` holds the state of every new version, tagged with
        ``version_col`` = 0, 1, ... in the order of ``batches`` (one logical
        batch per version).  The data lands in one partitioned write; each
        manifest is then committed in version order, so readers see the
        versions appear one by one, each whole.
        """
        prev = self.latest()
        first = 0 if prev is None else prev.version + 1
        streams = dict(prev.streams) if prev else {}
        shifted = states.withColumn("v", (F.col(version_col) + F.lit(first)).cast("int")).drop(version_col)
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        shifted.write.partitionBy("v").parquet(staging)
        counts = {r["v"]: r["n"] for r in
                  self.spark.read.parquet(staging).groupBy("v").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.fs.mkdirs(f"{self.root}/state")
        self.fs.mkdirs(f"{self.root}/manifests")
        out = []
        for i, b in enumerate(batches):
            v = first + i
            src = f"{staging}/v={v}"
            if self.fs.exists(src):
                if not self.fs.rename(src, self.data_path(v)):
                    raise RuntimeError(f"could not move version {v} into place under {self.root}")
            else:
                self.spark.createDataFrame([], states.drop(version_col).schema) \
                    .write.parquet(self.data_path(v))
            if stream_id is not None:
                streams[stream_id] = b
            m = Manifest(v, b, int(counts.get(v, 0)), dict(streams), meta or {})
            tmp = f"{self.root}/manifests/_tmp-{uuid.uuid4().hex}"
            self.fs.write_text(tmp, m.to_json())
            if not self.fs.rename(tmp, self._manifest_path(v)):
                raise RuntimeError(f"could not commit version {v} under {self.root}")
            out.append(m)
        self.fs.delete(staging, recursive=True)
        return out

