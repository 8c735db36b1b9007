"""Naive Bayes over vectors too long for one column per feature."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.estimators import StreamingNaiveBayes
from streamlearn.operators.keyed_scores import classify, count_model
from streamlearn.streaming.trainers import NaiveBayesTrainer
from streamlearn.session import fresh_dir

WIDTH = 100_000


@pytest.fixture(scope="module")
def sparse_rows():
    draw = np.random.default_rng(3)
    rows = []
    for i in range(60):
        label = float(i % 3)
        at = np.unique(np.append(draw.integers(0, WIDTH, 20), int(label) * 7))
        rows.append((i, label, WIDTH, at.tolist(), draw.integers(1, 5, len(at)).astype(float).tolist()))
    return rows


def _expected(rows, width):
    """(log priors, log likelihoods) by plain sums."""
    labels = sorted({r[1] for r in rows})
    n, sums = np.zeros(len(labels)), np.zeros((len(labels), width))
    for _, label, _, at, values in rows:
        n[labels.index(label)] += 1
        np.add.at(sums[labels.index(label)], at, values)
    return np.log(n + 1) - np.log(n.sum() + len(labels)), np.log(sums + 1) - np.log(sums.sum(1, keepdims=True) + width)


def test_estimator_takes_long_sparse_vectors(spark, sparse_rows):
    prior, theta = _expected(sparse_rows, WIDTH)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    table = spark.createDataFrame([(i, label, Vectors.sparse(d, at, x)) for i, label, d, at, x in sparse_rows], schema)
    model = StreamingNaiveBayes().fit(table)
    params = model.fitted()
    assert model.getNumFeatures() == WIDTH
    assert np.allclose(params.log_prior, prior) and np.allclose(params.log_theta, theta)
    for r in model.transform(table).collect():
        raw = prior + np.array([t[r.features.indices] @ r.features.values for t in theta])
        assert np.allclose(r.rawPrediction, raw) and r.prediction == raw.argmax()


def test_sums_by_position_equal_sums_by_column(spark, tiny, monkeypatch):
    rows = [(0.0, [3.0, 0.0, 1.0]), (0.0, [2.0, 1.0, 0.0]), (1.0, [0.0, 0.0, 0.0]), (2.0, [0.0, 1.0, 5.0])]
    points = spark.createDataFrame([(7, *r) for r in rows] + [(8, *rows[0])], "batch_seq int, label double, features_dense array<double>")
    trainer = NaiveBayesTrainer(spark, fresh_dir(spark, "test-wide"), lambda b: b, 3)

    def both():
        stats = nb.class_stats(points, 3, group_cols=["batch_seq"]).select("batch_seq", *nb.STATS_COLUMNS)
        return sorted(map(tuple, stats.collect())), sorted(map(tuple, trainer.batch_sums(points).collect()))

    by_column = both()
    monkeypatch.setattr(nb, "MAX_SUMMED_FEATURES", 0)
    assert both() == by_column


@pytest.mark.parametrize("bad", [None, Vectors.sparse(99, [1], [1.0]), Vectors.sparse(100, [1], [-1.0]), Vectors.dense([float("nan")] * 100)])
def test_long_vectors_are_checked(spark, bad):
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    rows = spark.createDataFrame([(0.0, Vectors.sparse(100, [3], [1.0])), (1.0, bad)], schema)
    with pytest.raises(Exception, match="every row needs 100 finite"):
        StreamingNaiveBayes(numFeatures=100).fit(rows).model_table.collect()


def test_model_in_a_table_scores_like_one_in_arrays(spark, sparse_rows):
    prior, theta = _expected(sparse_rows, WIDTH)
    entries = spark.createDataFrame([(i, label, at + 1, x) for i, label, _, ats, xs in sparse_rows for at, x in zip(ats, xs)],
                                    "id long, label double, pos int, amount double")
    sums = entries.groupBy("label", "pos").agg(F.sum("amount").alias("feature_sum"))
    terms, classes = count_model(sums, {0.0: 20, 1.0: 20, 2.0: 20}, WIDTH)
    stranger = spark.createDataFrame([(99, 0.0, 50_001, 2.0)], entries.schema)
    found = {r.id: r for r in classify(entries.union(stranger), terms, classes, id_cols=["id"], key_cols=["pos"]).collect()}
    for i, _, _, at, x in [*sparse_rows, (99, 0.0, WIDTH, [50_000], [2.0])]:
        raw = prior + theta[:, at] @ np.array(x)
        shares = np.exp(raw - raw.max())
        assert found[i].predicted_label == raw.argmax()
        assert found[i].max_probability == pytest.approx(1 / shares.sum())
