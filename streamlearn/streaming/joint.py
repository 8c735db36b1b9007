"""One Naive Bayes model trained by several streams at the same time."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import naive_bayes as nb
from .snapshots import HadoopFS
from .trainers import NaiveBayesTrainer, Prepare


class JointNaiveBayes:
    """A model whose class statistics are kept by stream and added up when it is read.

    Every stream has a trainer of its own under ``root``, with its own versions, ledger and lock.  So no stream
    waits for another, each restarts from its own checkpoint, and a batch that is replayed counts once.  The joint
    model at any moment covers what each of them has committed, always in whole batches.
    """

    def __init__(self, spark: SparkSession, root: str, prepare: Prepare, num_features: int, *, smoothing: float = 1.0) -> None:
        self.spark = spark
        self.root = f"{root.rstrip('/')}/streams"
        self.prepare = prepare
        self.num_features = num_features
        self.smoothing = smoothing

    def trainer(self, stream: str) -> NaiveBayesTrainer:
        """The trainer of one stream; the same name finds the same state again after a restart."""
        return NaiveBayesTrainer(self.spark, f"{self.root}/{quote(stream, safe='')}", self.prepare, self.num_features)

    def stats(self) -> DataFrame:
        """Class statistics over all streams, from the newest version of each."""
        stores = [NaiveBayesTrainer(self.spark, f"{self.root}/{name}", self.prepare, self.num_features).store
                  for name in HadoopFS(self.spark, self.root).list_names(self.root)]
        newest = [(store, store.latest()) for store in stores]
        parts = [store.read(m.version) for store, m in newest if m is not None]
        if not parts:
            raise RuntimeError(f"no stream has committed anything under {self.root}")
        return nb.merge_stats(*parts)

    def model(self) -> DataFrame:
        """(class_idx, label, log_prior, log_theta, n_rows), one row per class."""
        stats = self.stats()
        rows = stats.groupBy("label").agg(F.max("n_rows").alias("n_rows"))
        return nb.model_from_stats(stats, self.smoothing).join(rows, "label")
