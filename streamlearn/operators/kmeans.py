"""Mini-batch k-means with weighted centres and no forgetting.

A step assigns every point of one batch to its nearest centre (squared
Euclidean distance, lowest index on ties) against the centres as they stood
before the batch, then moves each centre with ``m`` new points summing to
``S`` from ``(c, w)`` to ``((w*c + S) / (w + m), w + m)``.  Clusters that get
no point stay as they are.

The centres are model-sized (k x dim numbers), so they travel to the
executors as literals inside the generated code: assignment is a projection
with no join, and a step's statistics are one keyed aggregation whose
partial aggregate runs before the shuffle, so the shuffle holds at most k
rows per task however large or skewed the batch is.  Several models can be
stepped over the same batch in one pass (see :func:`step_many`).
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from typing import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqlexpr import finite_vector, quote_ident, squared_distance
from ..functions.vectors import bad_element, vector_qualifies

INF = float("inf")

# Above this many centre coordinates the per-cluster expressions get too large
# for code generation; assignment then runs vectorised in pandas batches.
MAX_LITERAL_CELLS = 4096
# Steps over models with at most this many (cluster x (dim + 1)) cells in total
# aggregate to a single row instead of grouping by (model, cluster).
MAX_GLOBAL_AGG_CELLS = 1024

STATE_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
    T.StructField("weight", T.DoubleType(), False),
])


@dataclass(frozen=True)
class Centers:
    """A k-means model: centre coordinates and weights, cluster id = position."""

    centers: tuple[tuple[float, ...], ...]
    weights: tuple[float, ...]

    @property
    def k(self) -> int:
        return len(self.centers)

    @property
    def dim(self) -> int:
        return len(self.centers[0])

    @classmethod
    def from_lists(cls, centers: Sequence[Sequence[float]], weights: Sequence[float]) -> "Centers":
        """Validated start: k >= 1 centres of one positive length, finite values, weights >= 0."""
        if len(centers) == 0:
            raise ValueError("k-means needs at least one centre")
        if len(centers) != len(weights):
            raise ValueError(f"{len(centers)} centres but {len(weights)} weights")
        dims = {len(c) for c in centers}
        if len(dims) != 1 or 0 in dims:
            raise ValueError(f"centres must share one positive length, got lengths {sorted(dims)}")
        for c in centers:
            if any(v is None or not math.isfinite(v) for v in c):
                raise ValueError("centre coordinates must be finite numbers")
        for w in weights:
            if w is None or not math.isfinite(w) or w < 0:
                raise ValueError(f"weights must be finite and >= 0, got {w}")
        return cls(tuple(tuple(float(v) for v in c) for c in centers),
                   tuple(float(w) for w in weights))

    @classmethod
    def random(cls, k: int, dim: int, weight: float, seed: int) -> "Centers":
        """k standard-normal centres of equal weight, reproducible from the seed.

        Coordinate (0-based cluster c, 1-based position p) comes from ``md5("seed:c:p")``: hex
        digits 1-8 and 9-16, each as ``(value + 0.5) / 2**32``, go through the
        Box-Muller transform.  The result does not depend on any ordering.
        """
        if k < 1 or dim < 1:
            raise ValueError("k and dim must be >= 1")
        if weight < 0:
            raise ValueError("weight must be >= 0")
        rows = []
        for c in range(k):
            coords = []
            for p in range(1, dim + 1):
                h = hashlib.md5(f"{seed}:{c}:{p}".encode()).hexdigest()
                u1 = (int(h[0:8], 16) + 0.5) / 2 ** 32
                u2 = (int(h[8:16], 16) + 0.5) / 2 ** 32
                coords.append(math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2))
            rows.append(coords)
        return cls.from_lists(rows, [weight] * k)

    @classmethod
    def from_df(cls, df: DataFrame, cluster_col: str = "cluster", center_col: str = "center",
                weight_col: str = "weight") -> "Centers":
        """Collect a (cluster, center, weight) table; it is model-sized (k rows)."""
        rows = df.select(cluster_col, center_col, weight_col).orderBy(cluster_col).collect()
        if not rows:
            raise ValueError("no centres: the k-means state is empty")
        ids = [r[0] for r in rows]
        if ids != list(range(len(rows))):
            raise ValueError(f"clusters must be exactly 0..k-1, got {ids}")
        return cls.from_lists([list(r[1]) for r in rows], [r[2] for r in rows])

    def to_rows(self) -> list[tuple[int, list[float], float]]:
        return [(i, list(c), w) for i, (c, w) in enumerate(zip(self.centers, self.weights))]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), STATE_SCHEMA)

    def updated(self, counts: dict[int, int], sums: dict[int, Sequence[float]]) -> "Centers":
        """Move each centre that got points to the weighted mean of itself and them."""
        centers, weights = [], []
        for i, (c, w) in enumerate(zip(self.centers, self.weights)):
            m = counts.get(i, 0)
            if m > 0:
                s = sums[i]
                w2 = w + m
                centers.append(tuple((w * cj + sj) / w2 for cj, sj in zip(c, s)))
                weights.append(w2)
            else:
                centers.append(c)
                weights.append(w)
        return Centers(tuple(centers), tuple(weights))


# ---------------------------------------------------------------- assignment

def point_qualifies(features: Column | str, dim: int) -> Column:
    """A point is usable: NULL-free, finite and of the model's dimension."""
    return vector_qualifies(features, dim, allow_negative=True)


def distance_array(features_col: str, centers: Centers) -> Column:
    """Array of squared Euclidean distances to every centre, as one literal expression."""
    return F.expr("array(" + ", ".join(squared_distance(features_col, c) for c in centers.centers) + ")")


def nearest_in_array(dists: Column) -> tuple[Column, Column]:
    """(index, distance) of the smallest element; the first one on ties."""
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def _fits_literals(centers: Centers) -> bool:
    return centers.k * centers.dim <= MAX_LITERAL_CELLS


def assign(df: DataFrame, centers: Centers, *, features_col: str = "features",
           cluster_col: str = "cluster", distance_col: str = "sq_distance") -> DataFrame:
    """Append the nearest cluster index and its squared distance to every row.

    Rows must already qualify (see :func:`point_qualifies`).  The distances
    are computed once into an array column, and the minimum and its first
    position are read from it.
    """
    if _fits_literals(centers):
        with_d = df.withColumn("_dists", distance_array(features_col, centers))
        idx, best = nearest_in_array(F.col("_dists"))
        return (with_d.withColumn(distance_col, best)
                .withColumn(cluster_col, idx)
                .drop("_dists"))
    return _assign_vectorised(df, centers, features_col, cluster_col, distance_col)





def _assign_vectorised(df: DataFrame, centers: Centers, features_col: str,
                       cluster_col: str, distance_col: str) -> DataFrame:
    """Assignment for models too large for literal expressions.

    The centres are broadcast once, so they have to fit in an executor's memory, and
    each Arrow batch of rows is assigned with numpy, one centre at a time, so
    memory stays at rows x dim per batch.  Ties keep the lowest index.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(np.asarray(centers.centers, dtype=np.float64))
    schema = T.StructType(df.schema.fields + [
        T.StructField(distance_col, T.DoubleType()), T.StructField(cluster_col, T.IntegerType())])

    def run(batches: Iterable) -> Iterable:
        c = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{distance_col: np.zeros(0), cluster_col: np.zeros(0, dtype=np.int32)})
                continue
            x = np.stack(pdf[features_col].to_numpy()).astype(np.float64)
            best_d = np.full(len(x), np.inf)
            best_i = np.zeros(len(x), dtype=np.int32)
            for i in range(c.shape[0]):
                d = ((x - c[i]) ** 2).sum(axis=1)
                better = d < best_d
                best_d[better] = d[better]
                best_i[better] = i
            yield pdf.assign(**{distance_col: best_d, cluster_col: best_i})

    return df.mapInPandas(run, schema)


def predict(df: DataFrame, centers: Centers, *, features_col: str = "features",
            prediction_col: str = "prediction") -> DataFrame:
    """Append the integer cluster index; refuses input that already has the column."""
    if prediction_col in df.columns:
        raise ValueError(f"input already has a column named {prediction_col!r}")
    out = assign(df, centers, features_col=features_col, cluster_col=prediction_col,
                 distance_col="_sq_distance")
    return out.drop("_sq_distance")


# ---------------------------------------------------------------- statistics

def cluster_sums(assigned: DataFrame, dim: int, *, features_col: str = "features",
                 cluster_col: str = "cluster", group_cols: Sequence[str] = ()) -> DataFrame:
    """Per cluster: ``n_rows`` and the per-coordinate sums as ``sums`` (array)."""
    x = quote_ident(features_col)
    agg = (assigned.groupBy(*group_cols, cluster_col)
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.expr("array(" + ", ".join(f"sum(get({x}, {j}))" for j in range(dim)) + ")").alias("sums")))
    return agg.withColumnRenamed(cluster_col, "cluster")


def cluster_stats_long(sums: DataFrame) -> DataFrame:
    """(cluster, pos, n_rows, feature_sum) with 1-based ``pos``."""
    return sums.select("cluster", F.posexplode("sums").alias("pos", "feature_sum"), "n_rows") \
        .select("cluster", (F.col("pos") + 1).cast("int").alias("pos"), "n_rows", "feature_sum")


def step(centers: Centers, batch: DataFrame, features_col: str = "features") -> Centers:
    """One mini-batch step over the qualifying rows of ``batch``."""
    return step_many([centers], batch, features_col=features_col)[0]


def packed_points(points: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """The vectors of all qualifying points in blocks: one binary ``block`` of doubles, position by position.

    Passes that read the points again and again take them from blocks without looking at single rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(-1, dim)
                yield pa.RecordBatch.from_arrays([pa.array([x.T.tobytes()], pa.binary())], names=["block"])

    return (points.select(F.col(features_col).alias("_x")).where(F.expr(finite_vector("_x", dim)))
            .mapInArrow(run, "block binary"))


def nearest_sums(blocks: DataFrame, centers: Centers) -> tuple[dict[int, int], dict[int, list[float]]]:
    """How many of the :func:`packed_points` are nearest to each centre, and the sums of their coordinates.

    Every task returns one row per cluster.  The centres are data of the tasks, not part of the
    generated code, so that all rounds over the same points share that code.
    """
    k, dim, places = centers.k, centers.dim, np.asarray(centers.centers, dtype=np.float64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dim))
        for block in (value for batch in batches for value in batch.column(0)):
            x = np.frombuffer(block.as_buffer(), np.float64).reshape(dim, -1)
            best, cluster = np.full(x.shape[1], np.inf), np.zeros(x.shape[1], np.int64)
            for i, place in enumerate(places):
                far = np.zeros(x.shape[1])
                for own, at in zip(x, place):
                    far += (own - at) ** 2
                cluster[far < best] = i
                np.minimum(best, far, out=best)
            counts += np.bincount(cluster, minlength=k)
            for j, own in enumerate(x):
                sums[:, j] += np.bincount(cluster, weights=own, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.float64()))],
                                         names=["cluster", "n", "sums"])

    total = "array(" + ", ".join(f"sum(get(sums, {j}))" for j in range(dim)) + ") AS sums"
    rows = (blocks.mapInArrow(run, "cluster int, n long, sums array<double>")
            .groupBy("cluster").agg(F.sum("n").alias("n"), F.expr(total)).collect())
    return {r["cluster"]: r["n"] for r in rows}, {r["cluster"]: list(r["sums"]) for r in rows}


def settle(start: Centers, points: DataFrame, tolerance: float, features_col: str = "features") -> Centers:
    """k-means over a whole table, repeated until a round moves no centre by more than ``tolerance``.

    Each round moves every centre to the plain mean of its points; centres without points stay, and the weights
    of ``start`` play no part.  The weights returned are the numbers of points.  A round is one distributed
    aggregation, and there are as many as it takes, so the vectors are packed once and kept in memory, or on disk.
    """
    if not tolerance > 0:
        raise ValueError(f"the tolerance must be above 0, got {tolerance}")
    blocks = packed_points(points, start.dim, features_col).persist(StorageLevel.MEMORY_AND_DISK)
    current = start
    try:
        while True:
            moved = Centers(current.centers, (0.0,) * current.k).updated(*nearest_sums(blocks, current))
            farthest = max(math.dist(a, b) for a, b in zip(current.centers, moved.centers))
            current = moved
            if farthest <= tolerance:
                return current
    finally:
        blocks.unpersist()


def _step_global(models: Sequence[Centers], pts: DataFrame, dim: int) -> tuple[list[Centers], int | None]:
    """One step for models with few clusters in total: a single global aggregation.

    Every (model, cluster) gets its own conditional count and sums, so the
    batch is aggregated to one row with no per-model copies of the points and
    no keyed shuffle: each task emits one partial row.
    """
    x = quote_ident("_x")
    nearest_of = [f"CAST(array_position(_d{s}, array_min(_d{s})) - 1 AS INT) AS _c{s}"
                  for s in range(len(models))]
    dists = pts.selectExpr("_x", "_b", *[
        "array(" + ", ".join(squared_distance("_x", c) for c in m.centers) + f") AS _d{s}"
        for s, m in enumerate(models)])
    tagged = dists.selectExpr("_x", "_b", *nearest_of)
    aggs = ["max(_b) AS _b", "min(_b) AS _b_min"]
    for s, m in enumerate(models):
        for k in range(m.k):
            aggs.append(f"count_if(_c{s} = {k}) AS n_{s}_{k}")
            aggs.append("array(" + ", ".join(f"sum(CASE WHEN _c{s} = {k} THEN get({x}, {j}) END)"
                                            for j in range(dim)) + f") AS s_{s}_{k}")
    row = tagged.selectExpr(*aggs).first()
    out = []
    for s, m in enumerate(models):
        counts = {k: row[f"n_{s}_{k}"] for k in range(m.k)}
        sums = {k: [0.0 if v is None else v for v in row[f"s_{s}_{k}"]] for k in range(m.k)}
        out.append(m.updated(counts, sums))
    return out, (row["_b_min"], row["_b"])


def step_with_range(centers: Centers, batch: DataFrame, batch_of: Column,
                    features_col: str = "features") -> tuple[Centers, tuple[int | None, int | None]]:
    """Step over rows taken as one batch; also their smallest and largest logical batch."""
    models, span = _step([centers], batch, features_col, batch_of)
    return models[0], span


def carried_over(base: Centers, stepped: Centers, current: Centers) -> Centers:
    """Add to ``current`` the points that moved ``base`` to ``stepped``.

    For a batch that arrives in parts: each part is assigned against the centres
    from before the batch, and all of them move the centres together.
    """
    counts, sums = {}, {}
    for i, (w0, w1) in enumerate(zip(base.weights, stepped.weights)):
        if w1 > w0:
            counts[i] = w1 - w0
            sums[i] = [w1 * b - w0 * a for a, b in zip(base.centers[i], stepped.centers[i])]
    return current.updated(counts, sums)


def step_many(models: Sequence[Centers], batch: DataFrame,
              features_col: str = "features") -> list[Centers]:
    """One step of each model over the whole of ``batch`` taken as one batch."""
    return _step(models, batch, features_col, None)[0]


def _step(models: Sequence[Centers], batch: DataFrame, features_col: str,
          batch_of: Column | None) -> tuple[list[Centers], int | None]:
    """Step several models over one batch in a single pass.

    Each row is assigned under every model; the (model, cluster) pairs are
    aggregated together, so the batch is read once however many models
    train.  Only the aggregate (sum of k over models rows) reaches the driver.
    """
    if not models:
        return [], (None, None)
    dim = models[0].dim
    if any(m.dim != dim for m in models):
        raise ValueError("models stepped together must share one dimension")
    tag = batch_of if batch_of is not None else F.lit(None).cast("int")
    pts = (batch.select(F.col(features_col).alias("_x"), tag.alias("_b"))
           .where(F.expr(finite_vector("_x", dim))))
    if any(not _fits_literals(m) for m in models):
        if len(models) > 1:
            parts = [_step([m], batch, features_col, batch_of) for m in models]
            return [part[0][0] for part in parts], parts[0][1]
        tagged = (_assign_vectorised(pts, models[0], "_x", "_cluster", "_d")
                  .select("_x", "_b", F.lit(0).alias("_model"), "_cluster"))
    elif sum(m.k for m in models) * (dim + 1) <= MAX_GLOBAL_AGG_CELLS:
        return _step_global(models, pts, dim)
    else:
        dists = pts.selectExpr("_x", "_b", *[
            "array(" + ", ".join(squared_distance("_x", c) for c in m.centers) + f") AS _d{s}"
            for s, m in enumerate(models)])
        nearest_of = [f"CAST(array_position(_d{s}, array_min(_d{s})) - 1 AS INT)" for s in range(len(models))]
        tagged = dists.selectExpr("_x", "_b", "inline(array(" + ", ".join(
            f"named_struct('_model', {s}, '_cluster', {e})" for s, e in enumerate(nearest_of)) + "))")
    x = quote_ident("_x")
    sums = (tagged.groupBy("_model", "_cluster")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_b").alias("_b"), F.min("_b").alias("_b_min"),
                 F.expr("array(" + ", ".join(f"sum(get({x}, {j}))" for j in range(dim)) + ")").alias("sums"))
            .withColumnRenamed("_cluster", "cluster").collect())
    counts: list[dict[int, int]] = [dict() for _ in models]
    totals: list[dict[int, list[float]]] = [dict() for _ in models]
    for r in sums:
        counts[r["_model"]][r["cluster"]] = r["n_rows"]
        totals[r["_model"]][r["cluster"]] = list(r["sums"])
    hi = [r["_b"] for r in sums if r["_b"] is not None]
    lo = [r["_b_min"] for r in sums if r["_b_min"] is not None]
    span = (min(lo), max(hi)) if hi else (None, None)
    return [m.updated(counts[s], totals[s]) for s, m in enumerate(models)], span


# ------------------------------------------------------------ start sets

GAP = "cluster_gap"
DIM_MISMATCH = "dim_mismatch"
BAD_VALUE = "bad_value"
NEGATIVE_WEIGHT = "negative_weight"


def check_center_sets(sets: DataFrame) -> DataFrame:
    """One row per set: k, common dim (NULL if lengths differ), valid, first failing reason.

    One aggregation keyed by set name; a set is a handful of rows.
    """
    w = F.col("weight")
    agg = sets.groupBy("set_name").agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.count_distinct("cluster").alias("_distinct"),
        F.min("cluster").alias("_min_c"),
        F.max("cluster").alias("_max_c"),
        F.count("cluster").alias("_nonnull_c"),
        F.min(F.size("center")).alias("_min_d"),
        F.max(F.size("center")).alias("_max_d"),
        F.max(F.exists("center", bad_element).cast("int")).alias("_bad"),
        F.max((w.isNull() | F.isnan(w) | (F.abs(w) == F.lit(INF)) | (w < 0)).cast("int")).alias("_neg"),
    )
    gap = ~((F.col("_nonnull_c") == F.col("k")) & (F.col("_distinct") == F.col("k"))
            & (F.col("_min_c") == 0) & (F.col("_max_c") == F.col("k") - 1))
    mismatch = (F.col("_min_d") != F.col("_max_d")) | (F.col("_min_d") == 0)
    reason = (F.when(gap, F.lit(GAP))
              .when(mismatch, F.lit(DIM_MISMATCH))
              .when(F.col("_bad") == 1, F.lit(BAD_VALUE))
              .when(F.col("_neg") == 1, F.lit(NEGATIVE_WEIGHT)))
    return agg.select(
        "set_name", "k",
        F.when(F.col("_min_d") == F.col("_max_d"), F.col("_min_d")).cast("int").alias("dim"),
        reason.isNull().alias("valid"),
        reason.alias("reason"))


def load_start(sets: DataFrame, set_name: str) -> Centers:
    """The centres of one named set, refused with its reason if the set is invalid."""
    one = sets.where(F.col("set_name") == set_name)
    check = check_center_sets(one).collect()
    if not check:
        raise ValueError(f"no start set named {set_name!r}")
    if not check[0]["valid"]:
        raise ValueError(f"start set {set_name!r} is invalid: {check[0]['reason']}")
    return Centers.from_df(one)
