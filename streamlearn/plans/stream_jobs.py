"""Streaming jobs over the training and scoring tables.

Each job replays its input table through Spark's file stream source, one
micro-batch per ``batch_seq`` in ascending order (see
:mod:`streamlearn.sources.landing`), in a fresh folder under the shared
scratch root, runs the stream to the end, and returns the published result
as a batch DataFrame.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.vectors import vector_qualifies
from ..operators import naive_bayes as nb
from ..operators import token_counts as tc
from ..operators.labeled import labeled_points
from ..session import fresh_dir
from ..sources.landing import land_by_batch, read_batch_stream
from ..sources.tables import LABELED_COUNTS, SCORE_REQUESTS, read_table
from ..streaming.changes import ChangeTable
from ..streaming.joint import JointNaiveBayes
from ..streaming.scoring import score_with_newest
from ..streaming.sinks import (EpochFolderSink, LiveTable, SmallResultSink, foreach_batch_sink,
                               run_to_end)
from ..streaming.snapshots import SnapshotStore
from ..streaming.trainers import NaiveBayesTrainer
from .common import (NUM_FEATURES, TOKEN_CHECKS_SQL, training_rejects, training_rows,
                     usable_points)
from .naive_bayes_jobs import _REQUESTS_SQL, _VALID_SQL, _model_ctes, _raw_sql

SNAPSHOT_BATCH = 47


def landed(spark: SparkSession, tables_dir: str, table: str, run: str,
           where: str | None = None) -> str:
    """Land ``table`` (optionally filtered) batch by batch; returns the folder.

    Reviewers' notes are long, and no stream reads them.
    """
    df = read_table(spark, tables_dir, table).drop("note")
    if where:
        df = df.where(where)
    path = f"{run}/landing/{table}"
    land_by_batch(df, path)
    return path


def _prepare_training(batch: DataFrame) -> DataFrame:
    return usable_points(batch)


def stream_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered per (batch, feed), counted inside each micro-batch."""
    run = fresh_dir(spark, "stream-scan")
    src = landed(spark, tables_dir, "labeled_counts", run)
    sink = SmallResultSink(spark, f"{run}/out",
                           transform=lambda b, _: b.groupBy("batch_seq", "feed")
                           .agg(F.count(F.lit(1)).alias("n_rows")),
                           schema="batch_seq int, feed string, n_rows long")
    run_to_end(foreach_batch_sink(read_batch_stream(spark, src, LABELED_COUNTS), sink,
                                  f"{run}/checkpoint"))
    # A batch split over several micro-batches would appear more than once; add them up.
    return (sink.read().groupBy("batch_seq", "feed")
            .agg(F.sum("n_rows").cast("long").alias("n_rows"))
            .select(F.col("batch_seq").cast("int"), "feed", "n_rows"))


def _nb_trainer(spark: SparkSession, root: str) -> NaiveBayesTrainer:
    return NaiveBayesTrainer(spark, root, _prepare_training, NUM_FEATURES, rejects=training_rejects)


def nb_stream_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model after every micro-batch of the training stream."""
    run = fresh_dir(spark, "nb-stream")
    src = landed(spark, tables_dir, "labeled_counts", run)
    trainer = _nb_trainer(spark, f"{run}/model")
    trainer.run(read_batch_stream(spark, src, LABELED_COUNTS), f"{run}/checkpoint",
                rejects_stream=read_batch_stream(spark, src, LABELED_COUNTS, batches_per_trigger=None))
    return trainer.model_history().select(
        F.col("batch_seq").cast("int"), "class_idx", "label", "log_prior", "log_theta")


SHARED_MODEL_NAME = "shared_naive_bayes"


def nb_shared_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two successive streams, each with its own checkpoint, train one named model."""
    run = fresh_dir(spark, "nb-shared")
    first = landed(spark, tables_dir, "labeled_counts", f"{run}/first", where="batch_seq <= 47")
    second = landed(spark, tables_dir, "labeled_counts", f"{run}/second", where="batch_seq >= 48")
    trainer = _nb_trainer(spark, f"{run}/models/{SHARED_MODEL_NAME}")
    for i, src in enumerate((first, second)):
        trainer.run(read_batch_stream(spark, src, LABELED_COUNTS), f"{run}/checkpoint-{i}",
                    query_name=SHARED_MODEL_NAME,
                    rejects_stream=read_batch_stream(spark, src, LABELED_COUNTS, batches_per_trigger=None))
    return trainer.model()


def nb_concurrent_train_job(spark: SparkSession, tables_dir: str, streams: int = 2, restart_after: int = 5) -> DataFrame:
    """Train one model from several streams at once, each with the rows of its own gateways.

    A gateway's rows go to the stream that its name's hash picks.  Once it has learned from ``restart_after`` batches, the
    first stream is stopped and started again while the others go on, as when it is moved to another
    machine; the model is the same as without that.
    """
    run = fresh_dir(spark, "nb-concurrent")
    joint = JointNaiveBayes(spark, f"{run}/model", _prepare_training, NUM_FEATURES)
    sources = [landed(spark, tables_dir, "labeled_counts", f"{run}/{i}", where=f"pmod(xxhash64(feed), {streams}) = {i}") for i in range(streams)]
    trainers, queries = {}, {}

    def start(i: int) -> None:
        trainers[i] = joint.trainer(f"gateways-{i}")
        queries[i], = trainers[i].start(read_batch_stream(spark, sources[i], LABELED_COUNTS), f"{run}/checkpoint-{i}")

    try:
        for i in range(streams):
            start(i)
        while queries[0].isActive and len(trainers[0].store.versions()) < restart_after:
            time.sleep(0.2)
        queries[0].stop()
        start(0)
        for query in queries.values():
            run_to_end(query)
    finally:
        for i, query in queries.items():
            query.stop()
            trainers[i].store.release()
    return joint.model().select("class_idx", "label", "n_rows", "log_prior", "log_theta")


def nb_score_snapshot_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole request stream with the one model committed after batch 47."""
    run = fresh_dir(spark, "nb-score-snapshot")
    trainer = _nb_trainer(spark, f"{run}/model")
    trainer.backfill(usable_points(training_rows(spark, tables_dir)
                                   .where(F.col("batch_seq") <= SNAPSHOT_BATCH)))
    m = trainer.store.as_of_batch(SNAPSHOT_BATCH)
    if m is None:
        raise RuntimeError("no model committed for the snapshot batch")
    params = nb.NaiveBayesParams.from_model(trainer.model(m.version))
    src = landed(spark, tables_dir, "score_requests", run)
    requests = (spark.readStream.schema(SCORE_REQUESTS).parquet(src)
                .where(vector_qualifies("features", NUM_FEATURES, allow_negative=False)))
    scored = nb.predict(requests, params).select("request_id", "prediction", "predicted_label",
                                                 "max_probability")
    q = (scored.writeStream.format("parquet").option("path", f"{run}/out")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.schema(scored.schema).parquet(f"{run}/out")


def nb_score_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each request batch with the newest model committed up to that batch.

    The model history is committed first (one version per training batch);
    the scoring stream then looks up, for every request batch in each
    micro-batch, the newest committed version as of that batch.
    """
    run = fresh_dir(spark, "nb-score-latest")
    trainer = _nb_trainer(spark, f"{run}/model")
    trainer.backfill(usable_points(training_rows(spark, tables_dir)))
    src = landed(spark, tables_dir, "score_requests", run)

    def score(batch: DataFrame, epoch: int) -> DataFrame:
        requests = batch.where(vector_qualifies("features", NUM_FEATURES, allow_negative=False))
        return score_with_newest(requests, trainer.store, NUM_FEATURES).select("request_id", "batch_seq", "prediction", "predicted_label")

    sink = EpochFolderSink(spark, f"{run}/out", transform=score)
    run_to_end(foreach_batch_sink(read_batch_stream(spark, src, SCORE_REQUESTS, batches_per_trigger=8),
                                  sink, f"{run}/checkpoint"))
    return sink.read().select("request_id", F.col("batch_seq").cast("int"), "prediction",
                              "predicted_label")


def nb_fill_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a label for every unlabelled row of the stream, from the newest model as of its batch.

    Proposed labels never train.  Deliveries of the same record at the same time count once.
    """
    run = fresh_dir(spark, "nb-fill")
    trainer = _nb_trainer(spark, f"{run}/model")
    trainer.backfill(usable_points(training_rows(spark, tables_dir)))
    src = landed(spark, tables_dir, "labeled_counts", run, where="label IS NULL")
    keep = ("row_id", "arrived_at", "batch_seq")

    def score(batch: DataFrame, epoch: int) -> DataFrame:
        # The check of usable rows wants a label; any will do here.
        usable = labeled_points(batch.withColumn("label", F.lit(0.0)), NUM_FEATURES, keep=keep)
        scored = score_with_newest(usable, trainer.store, NUM_FEATURES, features_col="features_dense")
        return scored.select(*keep, "predicted_label", F.col("max_probability").alias("probability"))

    sink = EpochFolderSink(spark, f"{run}/out", transform=score)
    run_to_end(foreach_batch_sink(read_batch_stream(spark, src, LABELED_COUNTS, batches_per_trigger=8),
                                  sink, f"{run}/checkpoint"))
    found = sink.read("row_id long, arrived_at timestamp, batch_seq int, predicted_label double, probability double")
    return found.dropDuplicates(["row_id", "arrived_at"])


def nb_stream_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop training after batch 47, restart from the same checkpoint, and compare with a run without a stop.

    The first run ends without giving up its hold on the model, as after a crash.
    """
    run = fresh_dir(spark, "nb-restart")
    rows = read_table(spark, tables_dir, "labeled_counts")
    src, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    for more, part in enumerate((rows.where(F.col("batch_seq") <= SNAPSHOT_BATCH), rows.where(F.col("batch_seq") > SNAPSHOT_BATCH))):
        land_by_batch(part, src, more=bool(more))
        stopped = _nb_trainer(spark, f"{run}/stopped")
        for query in stopped.start(read_batch_stream(spark, src, LABELED_COUNTS), checkpoint):
            run_to_end(query)
    whole = _nb_trainer(spark, f"{run}/whole")
    whole.run(read_batch_stream(spark, src, LABELED_COUNTS), f"{run}/checkpoint-whole")

    def final(trainer: NaiveBayesTrainer) -> DataFrame:
        counts = trainer.store.read().groupBy("label").agg(F.max("n_rows").alias("n_rows"))
        return trainer.model().join(counts, "label")

    other = final(whole).select("label", *[F.col(c).alias(f"whole_{c}") for c in ("n_rows", "log_prior", "log_theta")])
    apart = F.exists(F.arrays_zip(F.col("log_theta").alias("a"), F.col("whole_log_theta").alias("b")), lambda t: F.abs(t["a"] - t["b"]) > 1e-9)
    same = (F.col("n_rows") == F.col("whole_n_rows")) & (F.abs(F.col("log_prior") - F.col("whole_log_prior")) <= 1e-9) & ~apart
    return (final(stopped).join(other, "label", "left")
            .select("class_idx", "label", "n_rows", "log_prior", "log_theta", F.coalesce(same, F.lit(False)).alias("same_model")))


def live_label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows per label, published whole under a unique name every trigger."""
    run = fresh_dir(spark, "live-labels")
    src = landed(spark, tables_dir, "labeled_counts", run)
    table = LiveTable(spark, f"{run}/table", "live_label_counts")
    agg = (read_batch_stream(spark, src, LABELED_COUNTS)
           .groupBy("label").agg(F.count(F.lit(1)).alias("n_rows")))
    # One row per label value: a single state partition holds it.
    run_to_end(table.start(agg, f"{run}/checkpoint", state_partitions=1))
    return spark.table(table.name).select("label", "n_rows")


# ------------------------------------------------------------- count table

def _token_rows(rows: DataFrame) -> DataFrame:
    """Qualifying training rows as tokens: negatives allowed, values are categories."""
    pts = labeled_points(rows, NUM_FEATURES, keep=("row_id",), allow_negative=True)
    return tc.explode_tokens(pts, keep=("row_id",))


def explode_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _token_rows(training_rows(spark, tables_dir)).select("row_id", "label", "pos", "value")


def token_counts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live (label, pos, value) count table over the training stream."""
    run = fresh_dir(spark, "token-counts")
    src = landed(spark, tables_dir, "labeled_counts", run)
    table = ChangeTable(spark, f"{run}/table", ["label", "pos", "value"], name="token_counts")
    counts = tc.token_counts(_token_rows(read_batch_stream(spark, src, LABELED_COUNTS)))
    # Keys are labels x positions x distinct count values; partial counts are
    # combined before the shuffle, so a few state partitions suffice.
    run_to_end(table.start(counts, f"{run}/checkpoint",
                           state_partitions=max(1, spark.sparkContext.defaultParallelism // 4)))
    return spark.table(table.name).select(*tc.COUNT_COLUMNS)


def token_count_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries of the count table that each micro-batch changed, for copies of the table to follow.

    ``added`` tokens of an entry came with the batch, which makes ``count`` so far.
    """
    run = fresh_dir(spark, "token-changes")
    src = landed(spark, tables_dir, "labeled_counts", run)
    table = ChangeTable(spark, f"{run}/table", ["label", "pos", "value"])
    rows = labeled_points(read_batch_stream(spark, src, LABELED_COUNTS), NUM_FEATURES, keep=("batch_seq",), allow_negative=True)
    counts = (tc.explode_tokens(rows, keep=("batch_seq",)).groupBy("label", "pos", "value")
              .agg(F.count(F.lit(1)).alias("count"), F.max("batch_seq").alias("batch_seq")))
    run_to_end(table.start(counts, f"{run}/checkpoint", state_partitions=max(1, spark.sparkContext.defaultParallelism // 4)))
    before = F.lag("count", 1, 0).over(Window.partitionBy("label", "pos", "value").orderBy("epoch"))
    return table.changes().select("batch_seq", "label", "pos", "value", (F.col("count") - before).alias("added"), "count")


def _count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One committed version of the count table."""
    store = SnapshotStore(spark, fresh_dir(spark, "token-table"))
    m = store.commit(tc.token_counts(_token_rows(training_rows(spark, tables_dir))), batch=None)
    return store.read(m.version)


def token_label_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _count_table(spark, tables_dir)
    return tc.label_totals(counts)


def _qualifying_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    probes = read_table(spark, tables_dir, "probes")
    return probes.where(vector_qualifies("features", NUM_FEATURES, allow_negative=True))


def token_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _count_table(spark, tables_dir)
    return tc.filter_by_probes(counts, _qualifying_probes(spark, tables_dir))


def token_count_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _count_table(spark, tables_dir)
    labels = sorted(r[0] for r in counts.select("label").distinct().collect())
    return tc.lookup(counts, _qualifying_probes(spark, tables_dir), labels)


def token_nb_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every scoring request from one version of the count table, each value taken as a category."""
    requests = read_table(spark, tables_dir, "score_requests").where(vector_qualifies("features", NUM_FEATURES, allow_negative=True))
    return tc.predict(_count_table(spark, tables_dir), requests)



# ------------------------------------------------------ reference SQL (DuckDB)

STREAM_SCAN_SQL = """
SELECT batch_seq, feed, count(*) AS n_rows FROM labeled_counts GROUP BY batch_seq, feed
"""

LIVE_LABEL_COUNTS_SQL = """
SELECT label, count(*) AS n_rows FROM labeled_counts GROUP BY label
"""

_TOKENS_SQL = TOKEN_CHECKS_SQL + """,
tok AS (SELECT row_id, label, generate_subscripts(vec, 1) AS pos, unnest(vec) + 0.0 AS value
        FROM chk WHERE reason IS NULL)
"""

EXPLODE_TOKENS_SQL = _TOKENS_SQL + """
SELECT row_id, label, pos::INTEGER AS pos, value FROM tok
"""

TOKEN_COUNTS_SQL = _TOKENS_SQL + """
SELECT label, pos::INTEGER AS pos, value, count(*) AS count FROM tok GROUP BY label, pos, value
"""

TOKEN_COUNT_CHANGES_SQL = _TOKENS_SQL.replace("SELECT row_id, label, gen", "SELECT batch_seq, label, gen") + """
SELECT batch_seq, label, pos::INTEGER AS pos, value, count(*) AS added,
       (sum(count(*)) OVER (PARTITION BY label, pos, value ORDER BY batch_seq))::BIGINT AS count
FROM tok GROUP BY batch_seq, label, pos, value
"""

TOKEN_LABEL_TOTALS_SQL = _TOKENS_SQL + """
SELECT label, count(*) AS token_total FROM tok GROUP BY label
"""

NB_CONCURRENT_TRAIN_SQL = _VALID_SQL + """,
train AS (SELECT label, x FROM valid),""" + _model_ctes() + """
SELECT class_idx, m.label, n AS n_rows, log_prior, log_theta FROM model m JOIN per ON per.label = m.label
"""

_PER_BATCH_MODEL_SQL = _VALID_SQL + """,
batches AS (SELECT DISTINCT batch_seq AS b FROM labeled_counts),
train AS (SELECT t.b, v.label, v.x FROM batches t JOIN valid v ON v.batch_seq <= t.b),""" \
    + _model_ctes(("b",))

NB_STREAM_TRAIN_SQL = _PER_BATCH_MODEL_SQL + """
SELECT b AS batch_seq, class_idx, label, log_prior, log_theta FROM model
"""

NB_SCORE_LATEST_SQL = _VALID_SQL + """,""" + _REQUESTS_SQL + """,
batches AS (SELECT DISTINCT batch_seq AS b FROM req),
train AS (SELECT t.b, v.label, v.x FROM batches t JOIN valid v ON v.batch_seq <= t.b),""" \
    + _model_ctes(("b",)) + f""",
raw AS (SELECT q.request_id, q.batch_seq, m.class_idx, m.label, {_raw_sql()} AS raw_score
        FROM req q JOIN model m ON m.b = q.batch_seq),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                   ORDER BY raw_score DESC, class_idx) AS rn FROM raw) WHERE rn = 1)
SELECT q.request_id, q.batch_seq, b.class_idx AS prediction, b.label AS predicted_label
FROM req q LEFT JOIN best b ON b.request_id = q.request_id
"""

NB_SCORE_SNAPSHOT_SQL = _VALID_SQL + """,
train AS (SELECT label, x FROM valid WHERE batch_seq <= 47),""" + _model_ctes() + "," + _REQUESTS_SQL + f""",
raw AS (SELECT q.request_id, m.class_idx, m.label, {_raw_sql()} AS raw_score FROM req q CROSS JOIN model m),
shifted AS (SELECT *, raw_score - max(raw_score) OVER (PARTITION BY request_id) AS d FROM raw),
prob AS (SELECT *, exp(d) / sum(exp(d)) OVER (PARTITION BY request_id) AS probability FROM shifted)
SELECT request_id, class_idx AS prediction, label AS predicted_label, probability AS max_probability
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY raw_score DESC, class_idx) AS rn
      FROM prob) WHERE rn = 1
"""

_PROBE_COUNTS_SQL = _TOKENS_SQL + """,
counts AS (SELECT label, pos, value, count(*) AS count FROM tok GROUP BY label, pos, value),
p AS (SELECT probe_id, generate_subscripts(features, 1) AS pos, unnest(features) + 0.0 AS value
      FROM probes WHERE features IS NOT NULL AND len(features) = 12
        AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)"""

TOKEN_FILTER_SQL = _PROBE_COUNTS_SQL + """
SELECT p.probe_id, c.label, c.pos::INTEGER AS pos, c.value, c.count
FROM p JOIN counts c ON c.pos = p.pos AND c.value = p.value
"""

TOKEN_COUNT_LOOKUP_SQL = _PROBE_COUNTS_SQL + """,
labels AS (SELECT DISTINCT label FROM counts)
SELECT p.probe_id, l.label, p.pos::INTEGER AS pos, coalesce(c.count, 0) AS count
FROM p CROSS JOIN labels l
LEFT JOIN counts c ON c.label = l.label AND c.pos = p.pos AND c.value = p.value
"""

TOKEN_NB_PREDICT_SQL = _TOKENS_SQL + """,
k AS (SELECT label, pos, value, count(*) AS n FROM tok GROUP BY ALL),
n AS (SELECT label, count(*) AS n FROM chk WHERE reason IS NULL GROUP BY label),
distinct_values AS (SELECT pos, count(DISTINCT value) AS v FROM tok GROUP BY pos),
r AS (SELECT request_id, generate_subscripts(features, 1) AS pos, unnest(features) + 0.0 AS value
      FROM score_requests WHERE features IS NOT NULL AND len(features) = 12
        AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
s AS (SELECT r.request_id, n.label, ln(any_value(n.n) + 1) - ln((SELECT sum(n) + count(*) FROM n))
             + sum(ln(coalesce(k.n, 0) + 1) - ln(n.n + v.v)) AS score
      FROM r CROSS JOIN n JOIN distinct_values v ON v.pos = r.pos
      LEFT JOIN k ON k.label = n.label AND k.pos = r.pos AND k.value = r.value GROUP BY r.request_id, n.label)
SELECT request_id, label AS predicted_label, 1 / total AS max_probability
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, label) AS rn,
             sum(exp(score - top)) OVER (PARTITION BY request_id) AS total
      FROM (SELECT *, max(score) OVER (PARTITION BY request_id) AS top FROM s)) WHERE rn = 1
"""
