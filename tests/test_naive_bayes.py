"""Naive Bayes: a three-class example worked by hand, and laws of the statistics."""

import math

import pytest
from pyspark.sql import functions as F

from streamlearn.operators import naive_bayes as nb
from streamlearn.operators.estimators import StreamingNaiveBayes

ROWS = [(0.0, [3.0, 0.0, 1.0]), (0.0, [2.0, 1.0, 0.0]), (0.0, [4.0, 0.0, 0.0]),
        (1.0, [0.0, 4.0, 1.0]), (1.0, [1.0, 2.0, 0.0]), (2.0, [0.0, 1.0, 5.0])]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(ROWS, "label double, features_dense array<double>")


def test_class_stats(points):
    got = {(r.label, r.pos): (r.n_rows, r.feature_sum) for r in nb.class_stats(points, 3).collect()}
    assert got[(0.0, 1)] == (3, 9.0) and got[(0.0, 2)] == (3, 1.0)
    assert got[(1.0, 2)] == (2, 6.0) and got[(2.0, 3)] == (1, 5.0)
    assert len(got) == 9


def test_model_by_hand(points):
    model = {r.label: r for r in nb.model_from_stats(nb.class_stats(points, 3)).collect()}
    assert [model[v].class_idx for v in (0.0, 1.0, 2.0)] == [0, 1, 2]
    assert math.exp(model[0.0].log_prior) == pytest.approx(4 / 9)
    assert math.exp(model[2.0].log_prior) == pytest.approx(2 / 9)
    assert [math.exp(t) for t in model[1.0].log_theta] == pytest.approx([2 / 11, 7 / 11, 2 / 11])
    assert [math.exp(t) for t in model[2.0].log_theta] == pytest.approx([1 / 9, 2 / 9, 6 / 9])


def test_scores_and_thresholds(spark, points):
    params = nb.NaiveBayesParams.from_model(nb.model_from_stats(nb.class_stats(points, 3)))
    probes = spark.createDataFrame([(1, [1.0, 1.0, 1.0]), (2, [0.0, 3.0, 0.0])],
                                   "id int, features array<double>")
    out = {r.id: r for r in nb.predict(probes, params, with_vectors=True).collect()}
    assert out[1].rawPrediction == pytest.approx([-5.039223, -4.960094, -5.610844], abs=1e-6)
    assert out[1].probability == pytest.approx([0.377793, 0.408902, 0.213305], abs=1e-6)
    assert out[1].prediction == 1 and out[2].prediction == 1
    assert out[2].probability == pytest.approx([0.014456, 0.958337, 0.027207], abs=1e-6)
    thr = {r.id: r.prediction for r in nb.predict(probes, params, thresholds=[0.4, 0.5, 0.1]).collect()}
    assert thr == {1: 2, 2: 1}


def test_softmax_does_not_overflow(spark):
    df = spark.createDataFrame([([1000.0, 999.0, -1e6],)], "raw array<double>")
    p = df.select(nb.softmax(F.col("raw")).alias("p")).first().p
    assert sum(p) == pytest.approx(1.0, abs=1e-12) and p[0] > p[1] > p[2] >= 0


def test_merge_is_order_free(points):
    a = nb.class_stats(points.where("label <> 2"), 3)
    b = nb.class_stats(points.where("label = 2"), 3)
    whole = sorted(nb.class_stats(points, 3).collect())
    assert sorted(nb.merge_stats(a, b).collect()) == whole
    assert sorted(nb.merge_stats(b, a).collect()) == whole


def test_estimator_learns_its_input_and_keeps_params(points):
    est = StreamingNaiveBayes(smoothing=2.0, featuresCol="features_dense")
    model = est.fit(points)
    assert model.getSmoothing() == 2.0 and model.numClasses == 3
    smaller = est.fit(points.where("label = 0"))
    assert smaller.numClasses == 1


def test_cumulative_stats_match_prefix_fits(spark, points):
    tagged = points.withColumn("batch_seq", F.when(F.col("label") == 2.0, 1).otherwise(0))
    per_batch = nb.class_stats(tagged, 3, group_cols=["batch_seq"])
    cum = nb.cumulative_stats(per_batch, [0.0, 1.0, 2.0], 3)
    first = sorted((r.label, r.pos, r.n_rows, r.feature_sum) for r in cum.where("batch_seq = 0").collect())
    expect = sorted((r.label, r.pos, r.n_rows, r.feature_sum)
                    for r in nb.class_stats(points.where("label < 2"), 3).collect())
    assert first == expect
    assert cum.where("batch_seq = 1").count() == 9


def test_matrix_scoring_matches_literal_scoring(spark, points, monkeypatch):
    probes = spark.createDataFrame([(1, [1.0, 1.0, 1.0]), (2, [0.0, 3.0, 0.0])],
                                   "id int, features array<double>")
    for smoothing in (1.0, 0.0):
        params = nb.NaiveBayesParams.from_model(nb.model_from_stats(nb.class_stats(points, 3), smoothing))
        monkeypatch.setattr(nb, "MAX_LITERAL_CELLS", 4096)
        literal = {(r.id, r.class_idx): r.raw_score
                   for r in nb.raw_scores(probes, params, id_cols=["id"]).collect()}
        monkeypatch.setattr(nb, "MAX_LITERAL_CELLS", 0)
        matrix = {(r.id, r.class_idx): r.raw_score
                  for r in nb.raw_scores(probes, params, id_cols=["id"]).collect()}
        assert matrix.keys() == literal.keys()
        assert all(matrix[k] == pytest.approx(literal[k]) for k in literal)


def test_large_model_path_matches_literal_path(spark, tiny, monkeypatch):
    from streamlearn.plans import naive_bayes_jobs as jobs
    literal = {r.request_id: r for r in jobs.nb_predict_job(spark, tiny).collect()}
    probs = {(r.request_id, r.class_idx): r.probability for r in jobs.nb_probabilities_job(spark, tiny).collect()}
    monkeypatch.setattr(nb, "MAX_LITERAL_CELLS", 0)
    joined = {r.request_id: r for r in jobs.nb_predict_job(spark, tiny).collect()}
    jprobs = {(r.request_id, r.class_idx): r.probability for r in jobs.nb_probabilities_job(spark, tiny).collect()}
    assert joined.keys() == literal.keys()
    for k, r in literal.items():
        assert (joined[k].prediction, joined[k].predicted_label) == (r.prediction, r.predicted_label)
        assert joined[k].max_probability == pytest.approx(r.max_probability, abs=1e-12)
    assert jprobs.keys() == probs.keys()
    assert all(jprobs[k] == pytest.approx(probs[k], abs=1e-12) for k in probs)


def test_every_scoring_job_takes_large_models(spark, tiny, monkeypatch):
    from streamlearn.plans import naive_bayes_jobs as jobs
    for job in (jobs.nb_predict_thresholds_job, jobs.nb_holdout_confusion_job, jobs.nb_smoothing_sweep_job):
        monkeypatch.setattr(nb, "MAX_LITERAL_CELLS", 4096)
        literal = sorted(map(tuple, job(spark, tiny).collect()))
        monkeypatch.setattr(nb, "MAX_LITERAL_CELLS", 0)
        assert sorted(map(tuple, job(spark, tiny).collect())) == literal


def test_estimator_takes_assembled_vectors_and_keeps_columns(spark):
    from pyspark.ml.feature import VectorAssembler
    rows = spark.createDataFrame([(0.0, 3.0, 0.0, "x"), (0.0, 2.0, 1.0, "y"), (1.0, 0.0, 4.0, "z")],
                                 "label double, a double, b double, prediction string")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    out = StreamingNaiveBayes(predictionCol="guess").fit(rows).transform(rows).collect()
    assert [(r.prediction, r.guess) for r in out] == [("x", 0), ("y", 0), ("z", 1)]


@pytest.mark.parametrize("bad", [None, [1.0], [1.0, 2.0, 3.0], [1.0, None], [1.0, float("nan")], [1.0, float("inf")], [1.0, -1.0]])
def test_estimator_refuses_unusable_vectors(spark, bad):
    rows = spark.createDataFrame([(0.0, [1.0, 2.0]), (1.0, bad)], "label double, features array<double>")
    with pytest.raises(Exception, match="every row needs 2 finite"):
        StreamingNaiveBayes(numFeatures=2).fit(rows).model_table.collect()
