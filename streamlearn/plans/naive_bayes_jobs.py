"""Batch jobs over the training table: preparation, fitting, scoring, evaluation.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; fitting
a model runs the (model-sized) statistics aggregation eagerly, the way an
estimator's ``fit`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import naive_bayes as nb
from ..operators.estimators import StreamingNaiveBayes, StreamingNaiveBayesModel
from ..operators.labeled import drop_redeliveries
from ..session import fresh_dir
from .common import (NUM_FEATURES, TRAINING_CHECKS_SQL, scoring_rows, training_rejects,
                     training_rows, usable_points, write_then_read)

# Largest per-batch model table (batches x classes x features) shipped to
# every task for scoring rows by the model of their own batch.
MAX_PER_BATCH_MODEL_CELLS = 2_000_000

# Smoothing values compared by the sweep.
SWEEP_SMOOTHING = (0.25, 0.5, 1.0, 2.0, 4.0)


def fit_model(points: DataFrame, smoothing: float = 1.0) -> StreamingNaiveBayesModel:
    est = StreamingNaiveBayes(smoothing=smoothing, numFeatures=NUM_FEATURES,
                              featuresCol="features_dense", labelCol="label")
    return est.fit(points)


def labeled_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid training rows as (row_id, batch_seq, label, features_dense).

    The rows that fail a check go to a quarantine folder, with their reason.
    """
    rows = training_rows(spark, tables_dir)
    training_rejects(rows).write.parquet(fresh_dir(spark, "quarantine-labeled"))
    return usable_points(rows)


def labeled_points_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unusable training rows, with their reason, to a quarantine table."""
    rejects = training_rejects(training_rows(spark, tables_dir))
    return write_then_read(rejects, fresh_dir(spark, "quarantine-labeled"))


def drop_redeliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_redeliveries(training_rows(spark, tables_dir))


def nb_class_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nb.class_stats(usable_points(training_rows(spark, tables_dir)), NUM_FEATURES)


def nb_merge_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the two halves of the stream, trained apart, then merged."""
    pts = usable_points(training_rows(spark, tables_dir))
    first = nb.class_stats(pts.where(F.col("batch_seq") <= 47), NUM_FEATURES)
    second = nb.class_stats(pts.where(F.col("batch_seq") >= 48), NUM_FEATURES)
    return nb.merge_stats(first, second)


def nb_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_model(usable_points(training_rows(spark, tables_dir))).model_table


def nb_model_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of classes and features and the smoothing; fails if nothing is usable."""
    model = fit_model(usable_points(training_rows(spark, tables_dir)))
    shape = model.model_table.agg(F.count(F.lit(1)).alias("n"),
                                  F.max(F.size("log_theta")).alias("d"))
    return shape.select(
        F.when(F.col("n") == 0, F.raise_error(F.lit(
            "cannot size the Naive Bayes model: no usable training row")))
        .otherwise(F.col("n")).cast("int").alias("num_classes"),
        F.col("d").cast("int").alias("num_features"),
        F.lit(float(model.getSmoothing())).alias("smoothing"))


def _full_model(spark: SparkSession, tables_dir: str) -> nb.NaiveBayesParams:
    """The model fitted on all usable rows."""
    return fit_model(usable_points(training_rows(spark, tables_dir))).fitted()


def nb_raw_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nb.raw_scores(scoring_rows(spark, tables_dir), _full_model(spark, tables_dir), id_cols=["request_id"])


def nb_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nb.probabilities(scoring_rows(spark, tables_dir), _full_model(spark, tables_dir), id_cols=["request_id"])


def nb_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nb.predict(scoring_rows(spark, tables_dir), _full_model(spark, tables_dir)).select(
        "request_id", "prediction", "predicted_label", "max_probability")


def nb_predict_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of label 0.0 needs four times the probability of the others to win."""
    params = fit_model(usable_points(training_rows(spark, tables_dir))).fitted()
    thresholds = [4.0 if lab == 0.0 else 1.0 for lab in params.labels]
    return nb.predict(scoring_rows(spark, tables_dir), params, thresholds=thresholds).select(
        "request_id", "prediction", "predicted_label")


def _split(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Holdout split by record id: ids divisible by 5 test, the rest train."""
    test = F.col("row_id") % 5 == 0
    return points.where(~test), points.where(test)


def nb_holdout_confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of true against predicted label on the held-out fifth."""
    train, test = _split(usable_points(training_rows(spark, tables_dir), keep=("row_id",)))
    params = fit_model(train).fitted()
    scored = nb.predict(test, params, features_col="features_dense")
    return (scored.groupBy(F.col("label").alias("actual_label"), "predicted_label")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def nb_smoothing_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy for several smoothing values from one set of statistics.

    The training statistics are aggregated once; all models come out of one
    small job, and the test rows are scored under every model in one pass.
    """
    train, test = _split(usable_points(training_rows(spark, tables_dir), keep=("row_id",)))
    stats = nb.class_stats(train, NUM_FEATURES)
    sweep = stats.select(F.explode(F.array(*[F.lit(a) for a in SWEEP_SMOOTHING])).alias("smoothing"), "*")
    models = nb.model_from_stats(sweep, "smoothing", group_cols=["smoothing"]).collect()
    per_a: dict[float, list] = {}
    for r in sorted(models, key=lambda r: (r["smoothing"], r["class_idx"])):
        per_a.setdefault(r["smoothing"], []).append(r)
    hits = []
    for a in SWEEP_SMOOTHING:
        rows = per_a[a]
        params = nb.NaiveBayesParams(tuple(r["label"] for r in rows),
                                     tuple(r["log_prior"] for r in rows),
                                     tuple(tuple(r["log_theta"]) for r in rows))
        pred = params.label_of(params.prediction_from(params.raw_array("features_dense")))
        hits.append(F.sum((pred == F.col("label")).cast("long")).alias(f"_hit{len(hits)}"))
    totals = test.agg(F.count(F.lit(1)).alias("n_test"), *hits)
    per_value = F.array(*[F.struct(F.lit(a).alias("smoothing"), F.col(f"_hit{i}").alias("n_correct"))
                          for i, a in enumerate(SWEEP_SMOOTHING)])
    return (totals.select("n_test", F.inline(per_value))
            .select("smoothing", "n_test", "n_correct",
                    (F.col("n_correct") / F.col("n_test")).alias("accuracy")))


def nb_cross_feed_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every feed, how well a model of all other feeds' rows classifies its rows.

    The statistics are additive, so the model without a feed is the total less that
    feed's share: one pass trains all models, and another scores each row by its own.
    """
    points = usable_points(training_rows(spark, tables_dir), keep=("feed",))
    own = write_then_read(nb.class_stats(points, NUM_FEATURES, group_cols=["feed"]), fresh_dir(spark, "feed-stats"))
    total = own.groupBy("label", "pos").agg(F.sum("n_rows").alias("all_rows"), F.sum("feature_sum").alias("all_sum"))
    # Each feed gets all cells of the model, also those it has no rows for.
    every = own.select("feed").distinct().crossJoin(total).join(own, ["feed", "label", "pos"], "left")
    others = every.select("feed", "label", "pos", (F.col("all_rows") - F.coalesce("n_rows", F.lit(0))).alias("n_rows"),
                          (F.col("all_sum") - F.coalesce("feature_sum", F.lit(0.0))).alias("feature_sum")).where("n_rows > 0")
    models = write_then_read(nb.models_as_arrays(nb.model_from_stats(others, group_cols=["feed"]), ["feed"]), fresh_dir(spark, "feed-models"))
    models, n_classes = nb.models_to_join(models)
    raw = nb.raw_scores_unrolled("features_dense", "priors", "thetas", n_classes, NUM_FEATURES)
    scored = points.join(models, "feed").withColumn("prediction", nb.first_argmax_array(raw))
    right = F.coalesce(F.get("labels", F.col("prediction")) == F.col("label"), F.lit(False))
    return (scored.groupBy("feed").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(right).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_rows")))


def nb_label_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First batch of every class, its row count and its index in the final model."""
    pts = usable_points(training_rows(spark, tables_dir))
    per_label = pts.groupBy("label").agg(F.min("batch_seq").alias("first_batch"),
                                         F.count(F.lit(1)).alias("n_rows"))
    # One row per class: the ranking window runs over a model-sized table.
    rank = Window.partitionBy(F.lit(0)).orderBy("label")
    return per_label.select("label", F.col("first_batch").cast("int"), "n_rows",
                            (F.dense_rank().over(rank) - 1).cast("int").alias("final_class_idx"))


# ----------------------------------------------- rows scored by their batch

def score_by_batch_model(rows: DataFrame, batch_stats: DataFrame, *, include_current: bool,
                         features_col: str, batch_col: str = "batch_seq",
                         how: str = "inner") -> DataFrame:
    """Score each row with the model trained on batches up to its own (or before it).

    Adds ``prediction`` (class index) and ``predicted_label``.  The per-batch
    models form a table of batches x classes x features cells; it is joined
    on the batch key with a broadcast when its size allows, since a shuffle
    on the batch key would put whole batches in single tasks.  Beyond that
    size the rows are scored batch by batch with literal models.
    """
    spark = rows.sparkSession
    labels = [r["label"] for r in batch_stats.select("label").distinct().collect()]
    batches = [r[0] for r in rows.select(batch_col).distinct().collect()]
    cum = nb.cumulative_stats(batch_stats, sorted(labels), NUM_FEATURES, batch_col=batch_col,
                              include_current=include_current,
                              extra_batches=spark.createDataFrame([(b,) for b in batches],
                                                                  f"{batch_col} int"))
    models = nb.model_from_stats(cum, 1.0, group_cols=[batch_col])
    cells = max(1, len(batches)) * max(1, len(labels)) * NUM_FEATURES
    if cells <= MAX_PER_BATCH_MODEL_CELLS:
        arrays = nb.models_as_arrays(models, [batch_col])
        joined = rows.join(F.broadcast(arrays), batch_col, how)
        raw = nb.raw_scores_unrolled(features_col, "priors", "thetas", max(1, len(labels)), NUM_FEATURES)
        pred = nb.first_argmax_array(raw)
        return (joined.withColumn("prediction", pred)
                .withColumn("predicted_label", F.get(F.col("labels"), F.col("prediction")))
                .drop("labels", "priors", "thetas"))
    out = None
    for b in sorted(batches):
        mb = models.where(F.col(batch_col) == b)
        part = rows.where(F.col(batch_col) == b)
        if mb.limit(1).count() == 0:
            if how == "inner":
                continue
            scored = part.withColumn("prediction", F.lit(None).cast("int")) \
                .withColumn("predicted_label", F.lit(None).cast("double"))
        else:
            scored = nb.predict(part, nb.NaiveBayesParams.from_model(mb), features_col=features_col) \
                .drop("max_probability")
        out = scored if out is None else out.unionByName(scored)
    if out is None:
        return rows.limit(0).withColumn("prediction", F.lit(None).cast("int")) \
            .withColumn("predicted_label", F.lit(None).cast("double"))
    return out


def nb_prequential_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test, then train: each batch is scored by the model of all earlier batches."""
    pts = usable_points(training_rows(spark, tables_dir))
    batch_stats = write_then_read(nb.class_stats(pts, NUM_FEATURES, group_cols=["batch_seq"]), fresh_dir(spark, "batch-stats"))
    scored = score_by_batch_model(pts, batch_stats, include_current=False,
                                  features_col="features_dense", how="inner")
    return (scored.groupBy("batch_seq")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum((F.col("predicted_label") == F.col("label")).cast("long")).alias("n_correct"))
            .select(F.col("batch_seq").cast("int"), "n_rows", "n_correct",
                    (F.col("n_correct") / F.col("n_rows")).alias("accuracy")))


# ------------------------------------------------------ reference SQL (DuckDB)

LABELED_POINTS_SQL = TRAINING_CHECKS_SQL + """
SELECT row_id, batch_seq, label, list_transform(vec, lambda x: x + 0.0) AS features_dense
FROM chk WHERE reason IS NULL
"""

LABELED_POINTS_REJECTS_SQL = TRAINING_CHECKS_SQL + """
SELECT row_id, batch_seq, arrived_at, reason FROM chk WHERE reason IS NOT NULL
"""

DROP_REDELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_seq, arrived_at) AS rn
  FROM labeled_counts) WHERE rn = 1
"""

CLASS_STATS_SQL = TRAINING_CHECKS_SQL + """,
tok AS (SELECT label, generate_subscripts(vec, 1) AS pos, unnest(vec) AS x FROM chk WHERE reason IS NULL)
SELECT label, pos::INTEGER AS pos, count(*) AS n_rows, sum(x) AS feature_sum FROM tok GROUP BY label, pos
"""

MODEL_SQL = CLASS_STATS_SQL.replace(
    "SELECT label, pos::INTEGER AS pos, count(*) AS n_rows, sum(x) AS feature_sum FROM tok GROUP BY label, pos",
    """, stats AS (SELECT label, pos::INTEGER AS pos, count(*) AS n_rows, sum(x) AS feature_sum
               FROM tok GROUP BY label, pos),
per AS (SELECT label, max(n_rows) AS n, sum(feature_sum) AS total FROM stats GROUP BY label),
totals AS (SELECT sum(n) AS big_n, count(*) AS c FROM per)
SELECT (dense_rank() OVER (ORDER BY p.label) - 1)::INTEGER AS class_idx, p.label,
       ln(p.n + 1.0) - ln(g.big_n + g.c * 1.0) AS log_prior,
       list(ln(s.feature_sum + 1.0) - ln(p.total + 12 * 1.0) ORDER BY s.pos) AS log_theta
FROM per p, totals g, stats s WHERE s.label = p.label
GROUP BY p.label, p.n, p.total, g.big_n, g.c""")

MODEL_SHAPE_SQL = """
SELECT count(*)::INTEGER AS num_classes, 12 AS num_features, 1.0::DOUBLE AS smoothing
FROM (""" + MODEL_SQL + ")"

LABEL_ARRIVALS_SQL = TRAINING_CHECKS_SQL + """
SELECT label, min(batch_seq)::INTEGER AS first_batch, count(*) AS n_rows,
       (dense_rank() OVER (ORDER BY label) - 1)::INTEGER AS final_class_idx
FROM chk WHERE reason IS NULL GROUP BY label
"""


def _model_ctes(keys: tuple[str, ...] = (), smoothing: str = "1.0", d: int = NUM_FEATURES) -> str:
    """CTEs ``stats``, ``per`` and ``model`` over a CTE ``train(keys..., label, x)``."""
    k = "".join(f"{c}, " for c in keys)
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    a = smoothing
    return f"""
tokens AS (SELECT {k}label, generate_subscripts(x, 1) AS pos, unnest(x) AS v FROM train),
stats AS (SELECT {k}label, pos, count(*) AS n_rows, sum(v) AS feature_sum
          FROM tokens GROUP BY {k}label, pos),
per AS (SELECT {k}label, max(n_rows) AS n, sum(feature_sum) AS total,
               list(feature_sum ORDER BY pos) AS sums FROM stats GROUP BY {k}label),
model AS (SELECT {k}(dense_rank() OVER ({part} ORDER BY label) - 1)::INTEGER AS class_idx, label,
                 ln(n + {a}) - ln(sum(n) OVER ({part}) + count(*) OVER ({part}) * {a}) AS log_prior,
                 list_transform(sums, lambda s: ln(s + {a}) - ln(total + {d} * {a})) AS log_theta
          FROM per)"""


def _raw_sql(req: str = "q", model: str = "m", d: int = NUM_FEATURES) -> str:
    return f"{model}.log_prior + " + " + ".join(
        f"{req}.x[{j}] * {model}.log_theta[{j}]" for j in range(1, d + 1))


_VALID_SQL = TRAINING_CHECKS_SQL + """,
valid AS (SELECT row_number() OVER () AS rid, row_id, batch_seq, label,
                 list_transform(vec, lambda x: x + 0.0) AS x
          FROM chk WHERE reason IS NULL)"""

_REQUESTS_SQL = """
req AS (SELECT request_id, batch_seq, features AS x FROM score_requests
        WHERE features IS NOT NULL AND len(features) = 12
          AND len(list_filter(features, lambda v: v IS NULL OR isnan(v) OR isinf(v) OR v < 0)) = 0)"""

_SCORED_SQL = _VALID_SQL + """,
train AS (SELECT label, x FROM valid),""" + _model_ctes() + "," + _REQUESTS_SQL + f""",
raw AS (SELECT q.request_id, m.class_idx, m.label, {_raw_sql()} AS raw_score FROM req q CROSS JOIN model m),
shifted AS (SELECT *, raw_score - max(raw_score) OVER (PARTITION BY request_id) AS d FROM raw),
prob AS (SELECT *, exp(d) / sum(exp(d)) OVER (PARTITION BY request_id) AS probability FROM shifted)"""

RAW_SCORES_SQL = _SCORED_SQL + """
SELECT request_id, class_idx, raw_score FROM raw
"""

PROBABILITIES_SQL = _SCORED_SQL + """
SELECT request_id, class_idx, probability FROM prob
"""

PREDICT_SQL = _SCORED_SQL + """
SELECT request_id, class_idx AS prediction, label AS predicted_label, probability AS max_probability
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY raw_score DESC, class_idx) AS rn
      FROM prob) WHERE rn = 1
"""

PREDICT_THRESHOLDS_SQL = _SCORED_SQL + """
SELECT request_id, class_idx AS prediction, label AS predicted_label
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                ORDER BY probability / (CASE WHEN label = 0.0 THEN 4.0 ELSE 1.0 END) DESC, class_idx) AS rn
      FROM prob) WHERE rn = 1
"""

HOLDOUT_CONFUSION_SQL = _VALID_SQL + """,
train AS (SELECT label, x FROM valid WHERE row_id % 5 <> 0),""" + _model_ctes() + f""",
q AS (SELECT rid, label AS actual_label, x FROM valid WHERE row_id % 5 = 0),
raw AS (SELECT q.rid, q.actual_label, m.class_idx, m.label, {_raw_sql()} AS raw_score
        FROM q CROSS JOIN model m),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY raw_score DESC, class_idx)
                        AS rn FROM raw) WHERE rn = 1)
SELECT actual_label, label AS predicted_label, count(*) AS n_rows FROM best GROUP BY actual_label, label
"""

SMOOTHING_SWEEP_SQL = _VALID_SQL + """,
grid AS (SELECT unnest([0.25, 0.5, 1.0, 2.0, 4.0]::DOUBLE[]) AS smoothing),
train AS (SELECT g.smoothing, v.label, v.x FROM valid v CROSS JOIN grid g WHERE v.row_id % 5 <> 0),""" \
    + _model_ctes(("smoothing",), smoothing="smoothing") + f""",
q AS (SELECT rid, label AS actual_label, x FROM valid WHERE row_id % 5 = 0),
raw AS (SELECT m.smoothing, q.rid, q.actual_label, m.class_idx, m.label, {_raw_sql()} AS raw_score
        FROM q CROSS JOIN model m),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY smoothing, rid
                                   ORDER BY raw_score DESC, class_idx) AS rn FROM raw) WHERE rn = 1)
SELECT smoothing, count(*) AS n_test, count_if(label = actual_label) AS n_correct,
       count_if(label = actual_label) / count(*) AS accuracy
FROM best GROUP BY smoothing
"""

PREQUENTIAL_ACCURACY_SQL = _VALID_SQL + """,
batches AS (SELECT DISTINCT batch_seq AS b FROM valid),
train AS (SELECT t.b, v.label, v.x FROM batches t JOIN valid v ON v.batch_seq < t.b),""" \
    + _model_ctes(("b",)) + f""",
raw AS (SELECT q.batch_seq, q.rid, q.label AS actual_label, m.class_idx, m.label,
               {_raw_sql()} AS raw_score
        FROM valid q JOIN model m ON m.b = q.batch_seq),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY raw_score DESC, class_idx)
                        AS rn FROM raw) WHERE rn = 1)
SELECT batch_seq, count(*) AS n_rows, count_if(label = actual_label) AS n_correct,
       count_if(label = actual_label) / count(*) AS accuracy
FROM best GROUP BY batch_seq
"""
