"""Pipelines of the library's stages that are saved and loaded."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel

from streamlearn.operators.estimators import Standardizer, StreamingKMeans, StreamingNaiveBayes
from streamlearn.operators.kmeans import Centers
from streamlearn.plans.purchase_jobs import kmeans_customer_segments_job
from streamlearn.session import fresh_dir


def test_stages_keep_their_state_and_parameters(spark):
    rows = spark.createDataFrame([(0.0, [3.0, 0.0]), (0.0, [2.0, 1.0]), (1.0, [0.0, 4.0])], "label double, features array<double>")
    clusters = StreamingKMeans(tol=0.01, featuresCol="standardized", predictionCol="cluster").setInitialCenters([[0.0, 0.0], [1.0, -1.0]], [1.0, 2.0])
    pipeline = Pipeline(stages=[Standardizer(), clusters, StreamingNaiveBayes(smoothing=0.5, thresholds=[0.9, 0.1])])
    folder = fresh_dir(spark, "test-pipeline")
    pipeline.write().save(f"{folder}/unfitted")
    again = Pipeline.load(f"{folder}/unfitted")
    assert again.getStages()[1].initial_centers == clusters.initial_centers
    fitted = pipeline.fit(rows)
    fitted.write().save(f"{folder}/fitted")
    loaded = PipelineModel.load(f"{folder}/fitted")
    assert [s.uid for s in loaded.stages] == [s.uid for s in fitted.stages]
    assert loaded.stages[2].getSmoothing() == 0.5 and loaded.stages[2].getThresholds() == [0.9, 0.1]
    want = fitted.transform(rows).collect()
    assert loaded.transform(rows).collect() == want and again.fit(rows).transform(rows).collect() == want


def test_customer_segments(spark, odd):
    rows = kmeans_customer_segments_job(spark, odd).collect()
    x = np.array([[r.recency_days, r.n_orders, r.total_spent] for r in rows], float)
    spread = x.std(0)
    x = np.divide(x - x.mean(0), spread, out=np.zeros_like(x), where=spread > 0)
    c = np.array(Centers.random(4, 3, 0.0, 42).centers)
    while True:
        nearest = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
        moved = np.array([x[nearest == k].mean(0) if (nearest == k).any() else c[k] for k in range(4)])
        still = np.linalg.norm(moved - c, axis=1).max() <= 1e-3
        c = moved
        if still:
            break
    assert len({r.o_custkey for r in rows}) == len(rows) and min(r.recency_days for r in rows) == 0
    assert [r.segment for r in rows] == ((x[:, None] - c[None]) ** 2).sum(2).argmin(1).tolist()
