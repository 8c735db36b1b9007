"""Mini-batch k-means: a worked example with a tie and an idle cluster, and a brute-force check."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlearn.operators import kmeans as km
from streamlearn.plans import kmeans_jobs
from streamlearn.plans.common import qualifying_points


def batch(spark, pts):
    return spark.createDataFrame([(p,) for p in pts], "features array<double>")


def test_tie_and_idle_cluster(spark):
    start = km.Centers.from_lists([[0, 0], [10, 0], [100, 100]], [1, 1, 1])
    one = km.step(start, batch(spark, [[1.0, 0.0], [5.0, 0.0], [9.0, 3.0]]))
    assert one.centers == ((2.0, 0.0), (9.5, 1.5), (100.0, 100.0))
    assert one.weights == (3.0, 2.0, 1.0)
    two = km.step(one, batch(spark, [[2.0, 4.0], [11.0, 0.0]]))
    assert two.centers == ((2.0, 1.0), (10.0, 1.0), (100.0, 100.0))
    assert two.weights == (4.0, 3.0, 1.0)


def test_zero_weight_moves_to_mean(spark):
    start = km.Centers.from_lists([[0, 0], [100, 100]], [0, 0])
    out = km.step(start, batch(spark, [[1.0, 1.0], [3.0, 3.0]]))
    assert out.centers == ((2.0, 2.0), (100.0, 100.0)) and out.weights == (2.0, 0.0)


def test_random_start_is_reproducible():
    c = km.Centers.random(2, 3, 1.0, 42)
    assert c.centers[0] == pytest.approx((0.218838, 1.762882, 1.228023), abs=1e-6)
    assert c == km.Centers.random(2, 3, 1.0, 42)


def test_invalid_starts_refused(spark, odd):
    checks = {r.set_name: r for r in kmeans_jobs.kmeans_init_centers_job(spark, odd).collect()}
    assert checks["warm-start"].valid and checks["warm-start"].dim == 8
    assert checks["bad-gap"].reason == "cluster_gap"
    assert checks["bad-dim"].reason == "dim_mismatch" and checks["bad-dim"].dim is None
    assert checks["bad-nan"].reason == "bad_value"
    assert checks["bad-negative"].reason == "negative_weight"
    with pytest.raises(ValueError):
        km.load_start(kmeans_jobs.start_sets(spark, odd), "bad-gap")


def test_training_matches_brute_force(spark, tiny):
    start = kmeans_jobs.warm_start(spark, tiny)
    pts = qualifying_points(spark, tiny).where(F.col("batch_seq") < 6)
    batches, history = kmeans_jobs.train_by_batch(pts, [start])
    rows = pts.select("batch_seq", "features").collect()
    c = np.array(start.centers)
    w = np.array(start.weights)
    for b in batches:
        x = np.array([r.features for r in rows if r.batch_seq == b])
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        c, w = c.copy(), w.copy()
        for k in range(len(w)):
            m = (a == k).sum()
            if m:
                c[k] = (w[k] * c[k] + x[a == k].sum(axis=0)) / (w[k] + m)
                w[k] += m
    final = history[-1][0]
    assert np.allclose(np.array(final.centers), c, atol=1e-9)
    assert np.allclose(np.array(final.weights), w)
    assert sum(final.weights) == pytest.approx(sum(start.weights) + len(rows))


def test_vectorised_assignment_matches_literal(spark, tiny, monkeypatch):
    start = kmeans_jobs.warm_start(spark, tiny)
    pts = qualifying_points(spark, tiny).where(F.col("batch_seq") < 3)
    literal = sorted(km.assign(pts, start).select("point_id", "batch_seq", "cluster", "sq_distance").collect())
    step_literal = km.step(start, pts)
    monkeypatch.setattr(km, "MAX_LITERAL_CELLS", 0)
    vectorised = sorted(km.assign(pts, start).select("point_id", "batch_seq", "cluster", "sq_distance").collect())
    assert [r[:3] for r in literal] == [r[:3] for r in vectorised]
    assert all(a[3] == pytest.approx(b[3]) for a, b in zip(literal, vectorised))
    step_vectorised = km.step(start, pts)
    assert step_vectorised.weights == step_literal.weights
    assert np.allclose(np.array(step_vectorised.centers), np.array(step_literal.centers))


def test_estimator_refuses_unusable_points(spark):
    from streamlearn.operators.estimators import StreamingKMeans
    estimator = StreamingKMeans().setInitialCenters([[0.0, 0.0], [9.0, 9.0]], [1.0, 1.0])
    rows = [([1.0, 1.0], "x"), ([8.0, -8.0], "y")]
    model = estimator.fit(spark.createDataFrame(rows, "features array<double>, sq_distance string"))
    assert sum(model.centers.weights) == 4.0
    for bad in (None, [1.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0]):
        with pytest.raises(ValueError, match="2 finite features"):
            estimator.fit(spark.createDataFrame([*rows, (bad, "z")], "features array<double>, sq_distance string"))


def test_settling_reads_the_points_once(spark):
    from streamlearn.operators.kmeans import Centers, nearest_sums, packed_points, settle
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    vectors = [([float(x), float(x % 7)],) for x in range(400)] + [(None,), ([1.0],), ([float("nan"), 0.0],)]
    points = spark.createDataFrame(vectors, "features array<double>").mapInArrow(counted, "features array<double>")
    start = Centers.from_lists([[0.0, 0.0], [1.0, 0.0], [2.0, 0.0]], [1.0, 1.0, 1.0])
    settled = settle(start, points, 1e-9)
    assert read.value == len(vectors)
    counts, sums = nearest_sums(packed_points(points, 2), settled)
    assert tuple(map(float, (counts[i] for i in range(3)))) == settled.weights and sum(counts.values()) == 400
    assert all(abs(s / counts[i] - c) < 1e-9 for i in range(3) for s, c in zip(sums[i], settled.centers[i]))
