"""State that several streams write, and tables that grow by their changes."""

import pytest

from streamlearn.operators import naive_bayes as nb
from streamlearn.session import fresh_dir
from streamlearn.streaming import changes
from streamlearn.streaming.changes import ChangeTable
from streamlearn.streaming.joint import JointNaiveBayes


def _trigger(spark, numbers, epoch):
    """Every number's newest square, made up for the test: what a trigger changed."""
    return spark.createDataFrame([(i, i * i + epoch) for i in numbers], "k int, v int")


@pytest.mark.parametrize("merge_bytes, triggers", [(1 << 40, 20), (1 << 40, 2), (0, 20)])
def test_table_is_the_newest_row_of_every_key(spark, monkeypatch, merge_bytes, triggers):
    monkeypatch.setattr(changes, "MERGE_TRIGGERS", triggers)
    root = fresh_dir(spark, "test-changes")
    table = ChangeTable(spark, root, ["k"], merge_bytes=merge_bytes)
    want = {}
    for epoch, numbers in enumerate([range(1000), [5], [], [5, 7, 1001], range(0, 1000, 2), [1]]):
        table.publish(_trigger(spark, numbers, epoch), epoch)
        table.publish(_trigger(spark, numbers, 99), epoch)  # a replay changes nothing
        want |= {i: i * i + epoch for i in numbers}
        assert {r.k: r.v for r in spark.table(table.name).collect()} == want
    assert bool(table.merged.versions()) == (merge_bytes == 0 or triggers == 2)
    # One changed key of a thousand takes a small part of what the whole table took.
    assert table.log.fs.size(table.log.path(1)) < table.log.fs.size(table.log.path(0)) / 5
    assert {r.k for r in table.changes(after=4).collect()} == {1}
    # A trigger that was cut short is not seen.
    _trigger(spark, [1], 7).write.parquet(f"{root}/changes/epoch=7")
    table.log.fs.delete(f"{root}/changes/epoch=7/_SUCCESS")
    assert {r.k: r.v for r in ChangeTable(spark, root, ["k"]).read().collect()} == want


def test_streams_that_take_turns_make_one_model(spark):
    rows = [(0, 0.0, [3.0, 0.0]), (0, 1.0, [0.0, 4.0]), (1, 0.0, [2.0, 1.0]), (1, 2.0, [1.0, 1.0]), (2, 1.0, [0.0, 2.0])]
    batch = spark.createDataFrame(rows, "batch_seq int, label double, features_dense array<double>")
    joint = JointNaiveBayes(spark, fresh_dir(spark, "test-joint"), lambda b: b, 2)
    with pytest.raises(RuntimeError, match="no stream has committed"):
        joint.model()
    for stream, b, epoch in (("a/1", 0, 0), ("b", 1, 0), ("a/1", 0, 0), ("a/1", 2, 1), ("b", 1, 0)):
        joint.trainer(stream).apply_batch(batch.where(f"batch_seq = {b}"), epoch, stream)
    whole = nb.class_stats(batch, 2)
    assert sorted(map(tuple, joint.stats().collect())) == sorted(map(tuple, whole.select(*nb.STATS_COLUMNS).collect()))
    assert {r.label: r.n_rows for r in joint.model().collect()} == {0.0: 2, 1.0: 2, 2.0: 1}
