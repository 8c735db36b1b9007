"""Clustering jobs against a numpy re-computation on the first batches of the point table."""

import numpy as np
import pytest

from streamlearn.plans import kmeans_jobs
from streamlearn.session import fresh_dir

BATCHES = 5


@pytest.fixture(scope="module")
def small_tables(spark, odd):
    """The odd tables cut to the first batches, so that sequential training stays short."""
    root = fresh_dir(spark, "test-small-points")
    spark.read.parquet(f"{odd}/points.parquet").where(f"batch_seq < {BATCHES}") \
        .write.parquet(f"{root}/points.parquet")
    spark.read.parquet(f"{odd}/center_sets.parquet").write.parquet(f"{root}/center_sets.parquet")
    return root


def _qualifying(spark, root):
    rows = spark.read.parquet(f"{root}/points.parquet").collect()
    out = []
    for r in rows:
        f = r.features
        if f is not None and len(f) == 8 and all(v is not None and np.isfinite(v) for v in f):
            out.append((r.point_id, r.batch_seq, np.array(f, dtype=float)))
    return out


def _start(spark, root, name="warm-start"):
    rows = sorted(spark.read.parquet(f"{root}/center_sets.parquet").where(f"set_name = '{name}'").collect(),
                  key=lambda r: r.cluster)
    return np.array([r.center for r in rows], dtype=float), np.array([r.weight for r in rows], dtype=float)


def _train(points, c, w):
    before = {}
    for b in sorted({p[1] for p in points}):
        before[b] = c.copy()
        x = np.array([p[2] for p in points if p[1] == b])
        a = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        c, w = c.copy(), w.copy()
        for k in range(len(w)):
            m = int((a == k).sum())
            if m:
                c[k] = (w[k] * c[k] + x[a == k].sum(axis=0)) / (w[k] + m)
                w[k] += m
    return c, w, before


def _nearest(x, c):
    d = ((x - c) ** 2).sum(axis=1)
    return int(d.argmin()), float(d.min())


def test_arrivals_cost_sizes_outliers(spark, small_tables):
    pts = _qualifying(spark, small_tables)
    c0, w0 = _start(spark, small_tables)
    final, weights, before = _train(pts, c0, w0)

    arrivals = {(r.point_id, r.batch_seq): (r.cluster, r.sq_distance)
                for r in kmeans_jobs.kmeans_arrival_assignments_job(spark, small_tables).collect()}
    for pid, b, x in pts:
        k, d = _nearest(x, before[b])
        assert arrivals[(pid, b)][0] == k and arrivals[(pid, b)][1] == pytest.approx(d)

    cost = {r.batch_seq: r for r in kmeans_jobs.kmeans_batch_cost_job(spark, small_tables).collect()}
    for b in before:
        ds = [_nearest(x, before[b])[1] for _, bb, x in pts if bb == b]
        assert cost[b].n_points == len(ds) and cost[b].cost == pytest.approx(sum(ds))

    distinct = {pid: x for pid, _, x in pts}
    assigned = {pid: _nearest(x, final) for pid, x in distinct.items()}
    sizes = {r.cluster: r for r in kmeans_jobs.kmeans_cluster_sizes_job(spark, small_tables).collect()}
    assert sorted(sizes) == list(range(len(weights)))
    for k, r in sizes.items():
        ds = [d for kk, d in assigned.values() if kk == k]
        assert r.n_points == len(ds) and r.weight == pytest.approx(weights[k])
        assert (r.mean_sq_distance is None) if not ds else r.mean_sq_distance == pytest.approx(np.mean(ds))

    top = kmeans_jobs.kmeans_top_outliers_job(spark, small_tables).orderBy("rank").collect()
    want = sorted(distinct, key=lambda pid: (-assigned[pid][1], pid))[:100]
    assert [r.point_id for r in top] == want
    assert [r.rank for r in top] == list(range(1, len(want) + 1))


def test_multi_start_ranks_valid_sets(spark, small_tables):
    pts = _qualifying(spark, small_tables)
    distinct = {pid: x for pid, _, x in pts}
    got = {r.set_name: r for r in kmeans_jobs.kmeans_multi_start_job(spark, small_tables).collect()}
    assert set(got) == {"warm-start", "cold-zero", "single"}
    costs = {}
    for name in got:
        final, _, _ = _train(pts, *_start(spark, small_tables, name))
        costs[name] = sum(_nearest(x, final)[1] for x in distinct.values())
        assert got[name].final_cost == pytest.approx(costs[name])
    order = sorted(costs, key=lambda n: (costs[n], n))
    assert [got[n].rank for n in order] == [1, 2, 3]


def test_history_assignment_without_broadcast_matches(spark, small_tables, monkeypatch):
    from streamlearn.plans.common import qualifying_points
    start = kmeans_jobs.warm_start(spark, small_tables)
    pts = qualifying_points(spark, small_tables)
    batches, history = kmeans_jobs.train_by_batch(pts, [start])
    before = [start] + [h[0] for h in history[:-1]]
    cols = ["point_id", "batch_seq", "cluster", "sq_distance"]
    joined = sorted(kmeans_jobs.assign_against_history(pts, batches, before).select(*cols).collect())
    monkeypatch.setattr(kmeans_jobs, "MAX_HISTORY_CELLS", 0)
    looped = sorted(kmeans_jobs.assign_against_history(pts, batches, before).select(*cols).collect())
    assert [r[:3] for r in joined] == [r[:3] for r in looped]
    assert all(a[3] == pytest.approx(b[3]) for a, b in zip(joined, looped))


def test_agreement_of_streamed_and_settled_clusters(spark, odd):
    root = fresh_dir(spark, "test-drift")
    spark.read.parquet(f"{odd}/drift_points.parquet").where(f"batch_seq < {BATCHES}").write.parquet(f"{root}/drift_points.parquet")
    spark.read.parquet(f"{odd}/center_sets.parquet").write.parquet(f"{root}/center_sets.parquet")
    spark.read.parquet(f"{root}/drift_points.parquet").write.parquet(f"{root}/points.parquet")
    pts = _qualifying(spark, root)
    c, w = _start(spark, root)
    streamed, _, _ = _train(pts, c, w)
    x = np.array([p[2] for p in pts])
    while True:
        nearest = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([x[nearest == k].mean(axis=0) if (nearest == k).any() else c[k] for k in range(len(c))])
        still = np.linalg.norm(moved - c, axis=1).max() <= 1e-4
        c = moved
        if still:
            break
    want = {}
    for p in x:
        pair = (_nearest(p, streamed)[0], _nearest(p, c)[0])
        want[pair] = want.get(pair, 0) + 1
    got = kmeans_jobs.kmeans_batch_agreement_job(spark, root)
    assert got.columns == ["stream_cluster", "batch_cluster", "n_points"]
    assert {(r[0], r[1]): r[2] for r in got.collect()} == want


def test_settling_needs_a_tolerance(spark):
    from streamlearn.operators.kmeans import Centers, settle
    points = spark.createDataFrame([([0.0],), ([1.0],), ([9.0],), ([11.0],)], "features array<double>")
    settled = settle(Centers.from_lists([[0.0], [1.0], [99.0]], [5.0, 5.0, 5.0]), points, 1e-9)
    assert settled.centers == ((0.5,), (10.0,), (99.0,)) and settled.weights == (2.0, 2.0, 0.0)
    with pytest.raises(ValueError):
        settle(settled, points, 0.0)
