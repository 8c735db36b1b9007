"""Score rows with the newest Naive Bayes model that had been committed when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import naive_bayes as nb
from .snapshots import SnapshotStore


def score_with_newest(rows: DataFrame, store: SnapshotStore, num_features: int, *, features_col: str = "features",
                      batch_col: str = "batch_seq", smoothing: float = 1.0) -> DataFrame:
    """Append ``prediction``, ``predicted_label`` and ``max_probability`` to a batch of any stream.

    Each row takes the newest version of ``store`` as of its own logical batch, so
    scoring can run beside training, or later, with the same result.  The columns
    are NULL where nothing had been trained yet.  Rows need ``num_features`` usable
    features, and ``smoothing`` must be above 0.
    """
    spark = rows.sparkSession
    picked = sorted(store.as_of_batches([r[0] for r in rows.select(batch_col).distinct().collect()]).items())
    if not picked:
        return rows.select("*", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("predicted_label"),
                           F.lit(None).cast("double").alias("max_probability"))
    stats = store.history(versions=[v for _, v in picked])
    models = nb.models_as_arrays(nb.model_from_stats(stats, smoothing, group_cols=["version"]), ["version"])
    chosen = spark.createDataFrame(picked, f"{batch_col} int, version int")
    per_batch, n_classes = nb.models_to_join(chosen.join(models, "version").drop("version"))
    joined = rows.join(per_batch, batch_col, "left")
    scored = joined.withColumn("_raw", nb.raw_scores_unrolled(features_col, "priors", "thetas", n_classes, num_features))
    # Places past a model's number of classes are NULL and count for nothing.
    shares = F.aggregate("_raw", F.lit(0.0), lambda total, r: total + F.coalesce(F.exp(r - F.array_max("_raw")), F.lit(0.0)))
    return (scored.withColumn("prediction", nb.first_argmax_array(F.col("_raw")))
            .withColumn("predicted_label", F.get("labels", F.col("prediction")))
            .withColumn("max_probability", F.when(F.col("prediction").isNotNull(), 1 / shares))
            .select(*rows.columns, "prediction", "predicted_label", "max_probability"))
