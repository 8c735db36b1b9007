"""Streaming trainers: per-batch versions, exactly-once replays, restarts, shared models."""

import pytest
from pyspark.sql import functions as F

from streamlearn.operators import kmeans as km
from streamlearn.operators import naive_bayes as nb
from streamlearn.plans import stream_jobs
from streamlearn.plans.common import NUM_FEATURES, training_rejects, training_rows, usable_points
from streamlearn.session import fresh_dir
from streamlearn.sources.landing import read_batch_stream
from streamlearn.sources.tables import LABELED_COUNTS, POINTS
from streamlearn.streaming.sinks import LiveTable
from streamlearn.streaming.trainers import KMeansTrainer, NaiveBayesTrainer


def nb_trainer(spark, root):
    return NaiveBayesTrainer(spark, root, usable_points, NUM_FEATURES, rejects=training_rejects)


def model_rows(df):
    return sorted((r.class_idx, r.label, round(r.log_prior, 12), tuple(round(t, 12) for t in r.log_theta))
                  for r in df.collect())


def test_stream_equals_batch_fit_after_every_batch(spark, tiny):
    run = fresh_dir(spark, "test-nb-stream")
    src = stream_jobs.landed(spark, tiny, "labeled_counts", run, where="batch_seq < 4")
    trainer = nb_trainer(spark, f"{run}/model")
    trainer.run(read_batch_stream(spark, src, LABELED_COUNTS), f"{run}/ck")
    ms = trainer.store.manifests()
    assert [m.batch for m in ms] == [0, 1, 2, 3]
    pts = usable_points(training_rows(spark, tiny))
    for m in ms:
        prefix = nb.model_from_stats(nb.class_stats(pts.where(F.col("batch_seq") <= m.batch), NUM_FEATURES))
        assert model_rows(trainer.model(m.version)) == model_rows(prefix)
    # The quarantine received exactly the rejected rows.
    q = spark.read.parquet(f"{run}/model/quarantine")
    assert q.count() == training_rejects(training_rows(spark, tiny).where("batch_seq < 4")).count()


def test_replay_is_skipped_and_restart_resumes(spark, tiny):
    run = fresh_dir(spark, "test-nb-replay")
    src = stream_jobs.landed(spark, tiny, "labeled_counts", run, where="batch_seq < 3")
    trainer = nb_trainer(spark, f"{run}/model")
    trainer.run(read_batch_stream(spark, src, LABELED_COUNTS), f"{run}/ck")
    last = trainer.store.latest()
    batch1 = spark.read.parquet(src).where("batch_seq = 1")
    assert trainer.apply_batch(batch1, 1, f"{run}/ck") is None
    assert trainer.store.latest().version == last.version
    # A restart on the same checkpoint finds nothing new and changes nothing.
    trainer.run(read_batch_stream(spark, src, LABELED_COUNTS), f"{run}/ck")
    assert trainer.store.latest().version == last.version


def test_one_writer_at_a_time(spark):
    root = fresh_dir(spark, "test-lock")
    trainer = nb_trainer(spark, root)
    trainer.store.acquire("first")
    with pytest.raises(RuntimeError):
        trainer.store.acquire("second")
    trainer.store.release()


def test_kmeans_needs_a_start(spark, tiny):
    run = fresh_dir(spark, "test-km")
    trainer = KMeansTrainer(spark, f"{run}/model", lambda b: b)
    src = stream_jobs.landed(spark, tiny, "points", run, where="batch_seq < 2")
    with pytest.raises(RuntimeError):
        trainer.run(read_batch_stream(spark, src, POINTS), f"{run}/ck")
    start = km.Centers.from_lists([[0.0] * 8, [1.0] * 8], [1.0, 1.0])
    trainer.initialize(start)
    trainer.run(read_batch_stream(spark, src, POINTS).where(km.point_qualifies("features", 8)),
                f"{run}/ck")
    versions = trainer.store.manifests()
    assert [m.batch for m in versions] == [None, 0, 1]
    n = spark.read.parquet(src).where(km.point_qualifies("features", 8)).count()
    assert sum(trainer.centers().weights) == pytest.approx(2.0 + n)


KM_ROWS = [(0, [1.0, 0.0]), (0, [5.0, 0.0]), (0, [9.0, 3.0]), (1, [2.0, 4.0]), (1, [11.0, 0.0])]


def km_trainer(spark, name):
    trainer = KMeansTrainer(spark, fresh_dir(spark, name), lambda b: b)
    trainer.initialize(km.Centers.from_lists([[0, 0], [10, 0], [100, 100]], [1, 1, 1]))
    return trainer


def test_kmeans_steps_each_batch_of_a_catch_up_trigger(spark):
    trainer = km_trainer(spark, "test-km-catch-up")
    trainer.apply_batch(spark.createDataFrame(KM_ROWS, "batch_seq int, features array<double>"), 0, "s")
    model = trainer.centers()
    assert model.centers == ((2.0, 1.0), (10.0, 1.0), (100.0, 100.0))
    assert model.weights == (4.0, 3.0, 1.0)
    assert [m.batch for m in trainer.store.manifests()] == [None, 0, 1]


def test_kmeans_batch_in_several_parts_is_one_step(spark):
    trainer = km_trainer(spark, "test-km-parts")
    for epoch, part in enumerate([KM_ROWS[:1], KM_ROWS[1:2], KM_ROWS[2:4], KM_ROWS[4:]]):
        trainer.apply_batch(spark.createDataFrame(part, "batch_seq int, features array<double>"), epoch, "s")
    model = trainer.centers()
    for got, expected in zip(model.centers, ((2.0, 1.0), (10.0, 1.0), (100.0, 100.0))):
        assert got == pytest.approx(expected)
    assert model.weights == (4.0, 3.0, 1.0)


def test_catch_up_trigger_cut_short_is_finished_once(spark, tiny):
    rows = training_rows(spark, tiny).where("batch_seq < 3")
    whole, broken = (nb_trainer(spark, fresh_dir(spark, f"test-nb-{n}")) for n in ("whole", "broken"))
    whole.apply_batch(rows, 0, "s")
    assert [m.batch for m in whole.store.manifests()] == [0, 1, 2]

    commit, left = broken.store.commit_rows, [2]

    def crash(*args, **kwargs):
        if not left[0]:
            raise OSError("made up for the test: the driver dies here")
        left[0] -= 1
        return commit(*args, **kwargs)

    broken.store.commit_rows = crash
    with pytest.raises(OSError):
        broken.apply_batch(rows, 0, "s")
    restarted = nb_trainer(spark, broken.store.root)
    restarted.apply_batch(rows, 0, "s")
    assert [m.batch for m in restarted.store.manifests()] == [0, 1, 2]
    assert model_rows(restarted.model()) == model_rows(whole.model())
    assert restarted.apply_batch(rows, 0, "s") is None


def test_history_reads_backfilled_and_streamed_versions(spark, tiny):
    rows = training_rows(spark, tiny)
    trainer = nb_trainer(spark, fresh_dir(spark, "test-mixed"))
    trainer.backfill(usable_points(rows.where("batch_seq < 2")))
    trainer.apply_batch(rows.where("batch_seq = 2"), 0, "s")
    history = trainer.model_history()
    for batch in range(3):
        fitted = nb.model_from_stats(nb.class_stats(usable_points(rows.where(F.col("batch_seq") <= batch)), NUM_FEATURES))
        assert model_rows(history.where(F.col("batch_seq") == batch)) == model_rows(fitted)


def test_crashed_stream_takes_its_lock_back(spark):
    root = fresh_dir(spark, "test-lease")
    nb_trainer(spark, root).store.acquire("mine")
    nb_trainer(spark, root).store.acquire("mine")
    with pytest.raises(RuntimeError):
        nb_trainer(spark, root).store.acquire("other")
    nb_trainer(spark, root).store.acquire("other", lease_seconds=0)


def test_live_table_is_readable_after_a_restart(spark):
    root = fresh_dir(spark, "test-live")
    first = LiveTable(spark, root, "counts")
    for epoch in range(LiveTable.KEPT_VERSIONS + 3):
        first.publish(spark.range(epoch + 1), epoch)
    assert len(first.store.versions()) == LiveTable.KEPT_VERSIONS
    last = LiveTable.KEPT_VERSIONS + 2
    again = LiveTable(spark, root, "counts")
    again.publish(spark.range(99), last)  # a replay
    assert spark.table(again.name).count() == last + 1


def test_kmeans_stream_equals_backfill(spark, tiny):
    from streamlearn.plans import kmeans_jobs
    from streamlearn.plans.common import qualifying_points
    run = fresh_dir(spark, "test-km-cross")
    src = stream_jobs.landed(spark, tiny, "points", run, where="batch_seq < 5")
    start = kmeans_jobs.warm_start(spark, tiny)
    trainer = KMeansTrainer(spark, f"{run}/model", lambda b: b.where(km.point_qualifies("features", 8)))
    trainer.initialize(start)
    trainer.run(read_batch_stream(spark, src, POINTS), f"{run}/ck")
    batches, history = kmeans_jobs.train_by_batch(
        qualifying_points(spark, tiny).where("batch_seq < 5"), [start])
    committed = {m.batch: m.version for m in trainer.store.manifests() if m.batch is not None}
    assert sorted(committed) == batches
    for b, models in zip(batches, history):
        got = trainer.centers(committed[b])
        assert got.weights == pytest.approx(models[0].weights)
        for a, e in zip(got.centers, models[0].centers):
            assert a == pytest.approx(e, abs=1e-9)
