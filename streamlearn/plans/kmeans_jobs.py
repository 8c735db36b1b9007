"""Clustering jobs over the point table.

Training is sequential by nature: each batch is assigned against the
centres left by the batch before.  :func:`train_by_batch` therefore runs one
distributed aggregation per batch (reading only that batch, by a filter that
reaches the Parquet scan) and keeps the model-sized centres on the driver
between steps.  Several start sets train together, so each batch is read
once however many models learn from it.  The streaming trainer applies the
very same step per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import kmeans as km
from ..operators.estimators import StreamingKMeans
from ..sources.tables import read_table
from ..session import fresh_dir
from ..streaming.snapshots import SnapshotStore
from .common import POINT_DIM, WARM_START, persist_if_small, qualifying_points

# Largest table of per-batch centres (batches x k x dim) shipped to every task
# to assign each point against the centres of its own batch.
MAX_HISTORY_CELLS = 5_000_000
# The snapshot read by the fixed-model jobs: the model after this batch.
SNAPSHOT_BATCH = 47


def start_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "center_sets")


def warm_start(spark: SparkSession, tables_dir: str) -> km.Centers:
    return km.load_start(start_sets(spark, tables_dir), WARM_START)


def train_by_batch(points: DataFrame, starts: list[km.Centers], *, batch_col: str = "batch_seq",
                   until: int | None = None,
                   descending: bool = False) -> tuple[list[int], list[list[km.Centers]]]:
    """Step every start model once per batch, in ascending (or descending) batch order.

    Returns the batches and, for each batch, the models after it.  Only the
    per-batch (model, cluster) aggregates reach the driver.
    """
    pts = points if until is None else points.where(F.col(batch_col) <= until)
    pts, persisted = persist_if_small(pts.select(batch_col, "features"))
    try:
        batches = sorted((r[0] for r in pts.select(batch_col).distinct().collect()), reverse=descending)
        history: list[list[km.Centers]] = []
        current = list(starts)
        for b in batches:
            current = km.step_many(current, pts.where(F.col(batch_col) == b))
            history.append(current)
    finally:
        if persisted:
            pts.unpersist()
    return batches, history


def _centers_df(spark: SparkSession, c: km.Centers) -> DataFrame:
    return c.to_df(spark)


def kmeans_init_centers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which start sets can begin clustering, with their size and dimension.

    Each valid set is written as version 0 of its own model folder, ready for
    training; invalid sets are refused and get no folder.
    """
    sets = start_sets(spark, tables_dir)
    checks = km.check_center_sets(sets)
    valid = [r["set_name"] for r in checks.where("valid").select("set_name").collect()]
    root = fresh_dir(spark, "kmeans-starts")
    for name in valid:
        trainer = _stream_trainer(spark, f"{root}/{name}")
        trainer.initialize(km.load_start(sets, name))
    return checks


def kmeans_nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest warm-start centre of every distinct point."""
    assigned = km.assign(qualifying_points(spark, tables_dir), warm_start(spark, tables_dir))
    return assigned.select("point_id", "cluster", "sq_distance").distinct()


def kmeans_cluster_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and coordinate: points of batch 0 assigned to it and their sums."""
    start = warm_start(spark, tables_dir)
    batch0 = qualifying_points(spark, tables_dir).where(F.col("batch_seq") == 0)
    sums = km.cluster_sums(km.assign(batch0, start), start.dim)
    return km.cluster_stats_long(sums)


def kmeans_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mini-batch step from the warm start over batch 0."""
    start = warm_start(spark, tables_dir)
    batch0 = qualifying_points(spark, tables_dir).where(F.col("batch_seq") == 0)
    return _centers_df(spark, km.step(start, batch0))


def kmeans_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimator entry point: one step over the whole table as a single batch."""
    start = warm_start(spark, tables_dir)
    est = StreamingKMeans(k=start.k).setInitialCenters([list(c) for c in start.centers],
                                                       list(start.weights))
    model = est.fit(qualifying_points(spark, tables_dir))
    return _centers_df(spark, model.centers)


def kmeans_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model as it stood after batch 47, read from its committed version."""
    store = trained_store(spark, tables_dir, until=SNAPSHOT_BATCH)
    m = store.as_of_batch(SNAPSHOT_BATCH)
    if m is None:
        raise RuntimeError(f"no clustering state committed for batch {SNAPSHOT_BATCH}")
    return store.read(m.version)


def trained_store(spark: SparkSession, tables_dir: str, until: int | None = None) -> SnapshotStore:
    """Backfill a fresh model folder: version 0 is the start, then one version per batch."""
    start = warm_start(spark, tables_dir)
    batches, history = train_by_batch(qualifying_points(spark, tables_dir), [start], until=until)
    store = SnapshotStore(spark, fresh_dir(spark, "kmeans-model"))
    store.commit(_centers_df(spark, start).coalesce(1), batch=None)
    rows = [(i, c, list(center), w) for i, models in enumerate(history)
            for c, center, w in models[0].to_rows()]
    states = spark.createDataFrame(rows, "version int, cluster int, center array<double>, weight double")
    store.commit_many(states, batches, stream_id="backfill")
    return store


def _history_table(spark: SparkSession, batches: list[int], before: list[km.Centers]) -> DataFrame:
    """(batch_seq, centers array<array<double>>): the centres each batch is assigned against."""
    rows = [(b, [list(c) for c in m.centers]) for b, m in zip(batches, before)]
    return spark.createDataFrame(rows, "batch_seq int, centers array<array<double>>")


def assign_against_history(points: DataFrame, batches: list[int], before: list[km.Centers]) -> DataFrame:
    """Assign every point against the centres its own batch saw before its step.

    The per-batch centres are a table of batches x k x dim numbers, joined
    on the batch key by broadcast (its size is checked: a shuffle on the batch
    key would put whole batches in single tasks); distances are generated
    expressions over the joined arrays.
    """
    spark = points.sparkSession
    k, dim = before[0].k, before[0].dim
    if len(batches) * k * dim > MAX_HISTORY_CELLS:
        # Too large to ship to every task: assign each batch with its own
        # literal centres; each part reads only its batch.
        out = None
        for b, m in zip(batches, before):
            part = km.assign(points.where(F.col("batch_seq") == b), m)
            out = part if out is None else out.unionByName(part)
        return out
    hist = _history_table(spark, batches, before)
    joined = points.join(F.broadcast(hist), "batch_seq")
    dists = "array(" + ", ".join(
        " + ".join(f"pow(get(features, {j}) - get(get(centers, {c}), {j}), 2)" for j in range(dim))
        for c in range(k)) + ")"
    with_d = joined.withColumn("_dists", F.expr(dists)).drop("centers")
    idx, best = km.nearest_in_array(F.col("_dists"))
    return with_d.withColumn("sq_distance", best).withColumn("cluster", idx).drop("_dists")


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    start = warm_start(spark, tables_dir)
    pts = qualifying_points(spark, tables_dir)
    batches, history = train_by_batch(pts, [start])
    before = [start] + [h[0] for h in history[:-1]]
    return assign_against_history(pts, batches, before)


def kmeans_arrival_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster each point was put in on arrival, against the centres before its batch."""
    return _arrivals(spark, tables_dir).select("point_id", "batch_seq", "cluster", "sq_distance").distinct()


def kmeans_batch_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of each arriving batch under the model trained on all earlier batches."""
    return (_arrivals(spark, tables_dir).groupBy("batch_seq")
            .agg(F.count(F.lit(1)).alias("n_points"), F.sum("sq_distance").alias("cost"))
            .select(F.col("batch_seq").cast("int"), "n_points", "cost",
                    (F.col("cost") / F.col("n_points")).alias("mean_cost")))


def final_model(spark: SparkSession, tables_dir: str) -> km.Centers:
    start = warm_start(spark, tables_dir)
    _, history = train_by_batch(qualifying_points(spark, tables_dir), [start])
    return history[-1][0] if history else start


def _distinct_assigned(spark: SparkSession, tables_dir: str, model: km.Centers) -> DataFrame:
    """Distinct points (deliveries of one id are equal) with their nearest final centre."""
    assigned = km.assign(qualifying_points(spark, tables_dir), model)
    return assigned.select("point_id", "cluster", "sq_distance").distinct()


def kmeans_cluster_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean squared distance of every cluster of the final model."""
    model = final_model(spark, tables_dir)
    per = (_distinct_assigned(spark, tables_dir, model).groupBy("cluster")
           .agg(F.count(F.lit(1)).alias("n_points"), F.avg("sq_distance").alias("mean_sq_distance")))
    clusters = spark.createDataFrame([(i, w) for i, w in enumerate(model.weights)],
                                     "cluster int, weight double")
    return (clusters.join(per, "cluster", "left")
            .select("cluster", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    "mean_sq_distance", "weight"))


def kmeans_top_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 points farthest from their nearest final centre (a top-k report)."""
    model = final_model(spark, tables_dir)
    top = (_distinct_assigned(spark, tables_dir, model)
           .orderBy(F.col("sq_distance").desc(), F.col("point_id").asc()).limit(100))
    # At most 100 rows: numbering them needs no partitioning.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("sq_distance").desc(), F.col("point_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "point_id", "cluster", "sq_distance")


def kmeans_multi_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train from every valid start set of the point dimension; rank by final cost."""
    sets = start_sets(spark, tables_dir)
    ok = (km.check_center_sets(sets).where(F.col("valid") & (F.col("dim") == POINT_DIM))
          .select("set_name", "k").orderBy("set_name").collect())
    if not ok:
        raise RuntimeError("no valid start set of the point dimension")
    names = [r["set_name"] for r in ok]
    starts = [km.Centers.from_df(sets.where(F.col("set_name") == n)) for n in names]
    pts = qualifying_points(spark, tables_dir)
    _, history = train_by_batch(pts, starts)
    finals = history[-1] if history else starts
    # Distinct points, each costed under every final model in one pass.
    distinct_pts = pts.select("point_id", "features").dropDuplicates(["point_id"])
    costs = [F.array_min(km.distance_array("features", m)) for m in finals]
    totals = distinct_pts.agg(*[F.sum(c).alias(f"_c{i}") for i, c in enumerate(costs)]).first()
    rows = [(n, s.k, float(totals[f"_c{i}"] or 0.0)) for i, (n, s) in enumerate(zip(names, starts))]
    out = spark.createDataFrame(rows, T.StructType([
        T.StructField("set_name", T.StringType()), T.StructField("k", T.IntegerType()),
        T.StructField("final_cost", T.DoubleType())]))
    # One row per start set: ranking runs over a handful of rows.
    rank = Window.partitionBy(F.lit(0)).orderBy("final_cost", "set_name")
    return out.withColumn("rank", F.row_number().over(rank).cast("int"))


def kmeans_order_sensitivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on drifting points by ascending and by descending batch, and measure how far the centres differ."""
    start = warm_start(spark, tables_dir)
    points = qualifying_points(spark, tables_dir, "drift_points")
    runs = [train_by_batch(points, [start], descending=down)[1] for down in (False, True)]
    up, down = (history[-1][0] if history else start for history in runs)
    rows = [(i, list(a), v, list(b), w, sum((x - y) ** 2 for x, y in zip(a, b)))
            for i, (a, v, b, w) in enumerate(zip(up.centers, up.weights, down.centers, down.weights))]
    return spark.createDataFrame(rows, "cluster int, center_ascending array<double>, weight_ascending double, "
                                       "center_descending array<double>, weight_descending double, sq_distance double")


def kmeans_batch_agreement_job(spark: SparkSession, tables_dir: str, tolerance: float = 1e-4) -> DataFrame:
    """Where a model trained batch by batch and one settled on the whole table put the same drifting points.

    Both begin at the warm start.  One row per pair of clusters that share points; few large pairs mean
    that the stream has found the groups that the whole table shows.
    """
    start = warm_start(spark, tables_dir)
    points, persisted = persist_if_small(qualifying_points(spark, tables_dir, "drift_points").select("batch_seq", "features"))
    try:
        _, history = train_by_batch(points, [start])
        settled = km.settle(start, points, tolerance)
    finally:
        if persisted:
            points.unpersist()
    streamed = km.assign(points, history[-1][0] if history else start, cluster_col="stream_cluster", distance_col="_from_stream")
    both = km.assign(streamed, settled, cluster_col="batch_cluster", distance_col="_from_batch")
    return both.groupBy("stream_cluster", "batch_cluster").agg(F.count(F.lit(1)).alias("n_points"))


# ------------------------------------------------------------------ streams

def _prepare_points(batch: DataFrame) -> DataFrame:
    return batch.where(km.point_qualifies("features", POINT_DIM))


def _reject_points(batch: DataFrame) -> DataFrame:
    return batch.where(~km.point_qualifies("features", POINT_DIM))


def _stream_trainer(spark: SparkSession, root: str):
    from ..streaming.trainers import KMeansTrainer
    return KMeansTrainer(spark, root, _prepare_points, rejects=_reject_points)


def kmeans_stream_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres after every micro-batch of the point stream, from the warm start."""
    from ..sources.landing import read_batch_stream
    from ..sources.tables import POINTS
    from .stream_jobs import landed
    run = fresh_dir(spark, "kmeans-stream")
    src = landed(spark, tables_dir, "points", run)
    trainer = _stream_trainer(spark, f"{run}/model")
    trainer.initialize(warm_start(spark, tables_dir))
    trainer.run(read_batch_stream(spark, src, POINTS), f"{run}/checkpoint",
                rejects_stream=read_batch_stream(spark, src, POINTS, batches_per_trigger=None))
    hist = trainer.store.history(trainer.store.newest_per_batch())
    return hist.select(F.col("batch_seq").cast("int"), "cluster", "center", "weight")


def kmeans_random_start_job(spark: SparkSession, tables_dir: str, k: int = 6, weight: float = 0.01, seed: int = 42) -> DataFrame:
    """Train on the point stream from ``k`` seeded standard-normal centres; the start depends on nothing but the seed."""
    from ..sources.landing import read_batch_stream
    from ..sources.tables import POINTS
    from .stream_jobs import landed
    run = fresh_dir(spark, "kmeans-random")
    start = km.Centers.random(k, POINT_DIM, weight, seed)
    trainer = _stream_trainer(spark, f"{run}/model")
    trainer.initialize(start)
    source = landed(spark, tables_dir, "points", run)
    trainer.run(read_batch_stream(spark, source, POINTS), f"{run}/checkpoint", rejects_stream=read_batch_stream(spark, source, POINTS, batches_per_trigger=None))
    final = trainer.centers()
    rows = [(i, list(a), list(b), w) for i, (a, b, w) in enumerate(zip(start.centers, final.centers, final.weights))]
    return spark.createDataFrame(rows, "cluster int, start_center array<double>, center array<double>, weight double")


def kmeans_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign the point stream to the clusters of the model committed after batch 47."""
    from ..sources.tables import POINTS
    from ..streaming.sinks import run_to_end
    from .stream_jobs import landed
    store = trained_store(spark, tables_dir, until=SNAPSHOT_BATCH)
    m = store.as_of_batch(SNAPSHOT_BATCH)
    if m is None:
        raise RuntimeError(f"no clustering state committed for batch {SNAPSHOT_BATCH}")
    model = km.Centers.from_df(store.read(m.version))
    run = fresh_dir(spark, "kmeans-predict")
    src = landed(spark, tables_dir, "points", run)
    stream = spark.readStream.schema(POINTS).parquet(src)
    scored = km.predict(_prepare_points(stream), model).select("point_id", "prediction")
    q = (scored.writeStream.format("parquet").option("path", f"{run}/out")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    # Every delivery of a point carries the same vector, hence the same cluster.
    return spark.read.schema(scored.schema).parquet(f"{run}/out").distinct()


def kmeans_live_reads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the model repeatedly while the point stream trains it.

    Each read takes the newest committed version and checks that it is whole:
    k centres of the point dimension, and total weight equal to the start's
    plus the qualifying deliveries of the batches it covers.  One row per read.
    """
    import time

    from ..sources.landing import read_batch_stream
    from ..sources.tables import POINTS
    from .stream_jobs import landed
    run = fresh_dir(spark, "kmeans-live")
    src = landed(spark, tables_dir, "points", run)
    start = warm_start(spark, tables_dir)
    per_batch = {r[0]: r[1] for r in qualifying_points(spark, tables_dir)
                 .groupBy("batch_seq").count().collect()}
    trainer = _stream_trainer(spark, f"{run}/model")
    trainer.initialize(start)
    queries = trainer.start(read_batch_stream(spark, src, POINTS), f"{run}/checkpoint")
    reads = []
    try:
        while True:
            active = any(q.isActive for q in queries)
            m = trainer.store.latest()
            state = trainer.store.read(m.version).collect()
            expected = sum(start.weights) + sum(n for b, n in per_batch.items()
                           if m.batch is not None and b <= m.batch)
            weight = sum(r["weight"] for r in state)
            whole = (len(state) == start.k and all(len(r["center"]) == POINT_DIM for r in state)
                     and abs(weight - expected) <= 1e-6 * max(1.0, expected))
            reads.append((len(reads) + 1, m.version, m.batch, len(state), float(weight), whole))
            if not active:
                break
            time.sleep(0.5)
    finally:
        for q in queries:
            q.awaitTermination()
        trainer.store.release()
    return spark.createDataFrame(reads, "read_no int, version int, batch_seq int, k int, "
                                        "total_weight double, whole boolean")


# ------------------------------------------------------ reference SQL (DuckDB)

def _sq_distance_sql(point: str, center: str, dim: int) -> str:
    return " + ".join(f"({point}[{j}] - {center}[{j}]) * ({point}[{j}] - {center}[{j}])"
                      for j in range(1, dim + 1))


_QUALIFYING_POINTS_SQL = f"""
SELECT * FROM points WHERE features IS NOT NULL AND len(features) = {POINT_DIM}
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
"""

_ASSIGNED_SQL = f"""
WITH c AS (SELECT cluster, center, weight FROM center_sets WHERE set_name = '{WARM_START}'),
p AS (SELECT *, row_number() OVER () AS rid FROM ({_QUALIFYING_POINTS_SQL})),
d AS (SELECT p.*, c.cluster, {_sq_distance_sql("p.features", "c.center", POINT_DIM)} AS sq
      FROM p CROSS JOIN c),
a AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY sq, cluster) AS rn
        FROM d) WHERE rn = 1)
"""

KMEANS_INIT_CENTERS_SQL = """
WITH s AS (
  SELECT set_name, count(*) AS k, count(DISTINCT cluster) AS dc, min(cluster) AS mn, max(cluster) AS mx,
         min(len(center)) AS dmin, max(len(center)) AS dmax,
         bool_or(len(list_filter(center, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0) AS bad,
         bool_or(weight IS NULL OR isnan(weight) OR isinf(weight) OR weight < 0) AS neg
  FROM center_sets GROUP BY set_name),
r AS (SELECT *, CASE WHEN NOT (dc = k AND mn = 0 AND mx = k - 1) THEN 'cluster_gap'
                     WHEN dmin <> dmax OR dmin = 0 THEN 'dim_mismatch'
                     WHEN bad THEN 'bad_value' WHEN neg THEN 'negative_weight' END AS reason FROM s)
SELECT set_name, k::INTEGER AS k, CASE WHEN dmin = dmax THEN dmin::INTEGER END AS dim,
       reason IS NULL AS valid, reason FROM r
"""

KMEANS_NEAREST_SQL = _ASSIGNED_SQL + """
SELECT DISTINCT point_id, cluster::INTEGER AS cluster, sq AS sq_distance FROM a
"""

KMEANS_CLUSTER_STATS_SQL = _ASSIGNED_SQL + """,
tok AS (SELECT cluster, generate_subscripts(features, 1) AS pos, unnest(features) AS x FROM a WHERE batch_seq = 0)
SELECT cluster::INTEGER AS cluster, pos::INTEGER AS pos, count(*) AS n_rows, sum(x) AS feature_sum
FROM tok GROUP BY cluster, pos
"""

_SUMS_SQL = ", ".join(f"sum(features[{j}])" for j in range(1, POINT_DIM + 1))
_STEP_SQL = """,
s AS (SELECT cluster, count(*) AS m, [{sums}] AS sums FROM a WHERE {where} GROUP BY cluster)
SELECT c.cluster::INTEGER AS cluster,
       CASE WHEN s.m IS NULL THEN c.center
            ELSE list_transform(range(1, {dim} + 1), lambda j: (c.weight * c.center[j] + s.sums[j]) / (c.weight + s.m))
       END AS center,
       c.weight + coalesce(s.m, 0) AS weight
FROM c LEFT JOIN s ON s.cluster = c.cluster
"""

KMEANS_UPDATE_SQL = _ASSIGNED_SQL + _STEP_SQL.format(sums=_SUMS_SQL, where="batch_seq = 0", dim=POINT_DIM)

KMEANS_FIT_SQL = _ASSIGNED_SQL + _STEP_SQL.format(sums=_SUMS_SQL, where="TRUE", dim=POINT_DIM)

