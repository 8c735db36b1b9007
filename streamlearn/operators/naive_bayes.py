"""Multinomial Naive Bayes built from additive class statistics.

Training keeps only per-class sufficient statistics: the number of rows and
the per-position feature sums.  They add up across batches, files and
streams, so one update is one keyed aggregation with map-side partial
aggregation (a skewed class costs nothing extra), and merging two states is
a union and a sum.  The model (log priors and log likelihoods) is derived
from the statistics on demand, so smoothing can change without retraining.

Scoring turns a model into literal expressions when it is small (the usual
case: classes x features in the hundreds), which keeps scoring inside
whole-stage code generation with no join at all.  Larger models are sent to
the executors once and score Arrow batches as matrix products, so any model
that fits in an executor's memory scores rows in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sqlexpr import dot_plus, quote_ident
from ..functions.vectors import sparse_parts

INF = float("inf")

# A literal model holds one term per class and feature; above this many the
# generated code grows past what Spark compiles well and batches are scored as matrices.
MAX_LITERAL_CELLS = 4096

# Models for many groups travel to the rows they score up to this many log likelihoods in all.
MAX_SENT_CELLS = 5_000_000
# Vectors up to this length are summed with one aggregate per position, longer ones by position.
MAX_SUMMED_FEATURES = 64

STATS_COLUMNS = ("label", "pos", "n_rows", "feature_sum")
MODEL_COLUMNS = ("class_idx", "label", "log_prior", "log_theta")


# ---------------------------------------------------------------- statistics

def class_stats(points: DataFrame, num_features: int, *, label_col: str = "label",
                features_col: str = "features_dense",
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (label, pos): ``n_rows`` usable rows and ``feature_sum`` of element ``pos``.

    One hash aggregation keyed by label with one sum per position; the
    partial aggregate runs before the shuffle, so the shuffle carries one row
    per label and task whatever the class skew.  ``pos`` is 1-based.  Vectors of more
    than ``MAX_SUMMED_FEATURES`` elements go through :func:`class_stats_by_position`.
    """
    if num_features > MAX_SUMMED_FEATURES:
        kind = points.schema[features_col].dataType
        _, positions, values = sparse_parts(features_col, kind)
        return class_stats_by_position(points.select(*group_cols, F.col(label_col).alias("label"), positions.alias("positions"),
                                                     values.alias("values")), num_features, group_cols=group_cols)
    x = F.col(features_col)
    sums = [F.sum(F.get(x, j)).alias(f"_s{j}") for j in range(num_features)]
    per_label = (points.groupBy(*group_cols, F.col(label_col).alias("label"))
                 .agg(F.count(F.lit(1)).alias("n_rows"), *sums))
    return per_label.select(
        *group_cols, "label",
        F.posexplode(F.array(*[F.col(f"_s{j}").cast("double") for j in range(num_features)]))
        .alias("pos", "feature_sum"),
        "n_rows",
    ).select(*group_cols, "label", (F.col("pos") + 1).cast("int").alias("pos"),
             "n_rows", "feature_sum")


def class_stats_by_position(points: DataFrame, num_features: int, *, group_cols: Sequence[str] = ()) -> DataFrame:
    """:func:`class_stats` for vectors of any length, given as ``positions`` (1-based) and ``values``.

    Only the non-zero elements are aggregated, keyed by label and position, so neither the plan nor
    the rows grow with the zeros.  Position 0 counts the rows.
    """
    key = [*group_cols, "label"]
    elements = F.concat(F.array(F.struct(F.lit(0).alias("pos"), F.lit(1.0).alias("value"))),
                        F.filter(F.arrays_zip(F.col("positions").alias("pos"), F.col("values").alias("value")), lambda e: e["value"] != 0))
    sums = points.select(*key, F.inline(elements)).groupBy(*key, "pos").agg(F.sum("value").alias("feature_sum"))
    every = (sums.where("pos = 0").select(*key, F.col("feature_sum").cast("long").alias("n_rows"),
                                          F.explode(F.sequence(F.lit(1), F.lit(num_features))).alias("pos")))
    return (every.join(sums.where("pos > 0"), [*key, "pos"], "left")
            .select(*key, "pos", "n_rows", F.coalesce("feature_sum", F.lit(0.0)).alias("feature_sum")))


def merge_stats(*stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add class statistics together; a label present on one side keeps its own values."""
    if not stats:
        raise ValueError("merge_stats needs at least one set of statistics")
    cols = [*group_cols, *STATS_COLUMNS]
    unioned = stats[0].select(*cols)
    for s in stats[1:]:
        unioned = unioned.unionByName(s.select(*cols))
    return (unioned.groupBy(*group_cols, "label", "pos")
            .agg(F.sum("n_rows").cast("long").alias("n_rows"),
                 F.sum("feature_sum").alias("feature_sum")))


# --------------------------------------------------------------------- model

def _ln(x: Column) -> Column:
    """Natural log with ln(0) = -inf (Spark's ``ln`` returns NULL there)."""
    return F.when(x == 0, F.lit(-INF)).otherwise(F.ln(x))


def model_from_stats(stats: DataFrame, smoothing: float | str = 1.0,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Log priors and log likelihoods from class statistics.

    ``log_prior = ln(n[c] + a) - ln(N + C*a)`` and
    ``log_theta[j] = ln(S[c,j] + a) - ln(sum_j S[c,j] + D*a)``; ``class_idx``
    numbers labels ascending from 0.  One model per value of ``group_cols``
    (for example one per micro-batch).  ``smoothing`` is a number, or the
    name of a column of ``stats`` (with that column among ``group_cols``) to
    derive several models from one set of statistics.  The input is
    model-sized (groups x classes x features rows), so the windows are cheap.
    """
    if isinstance(smoothing, str):
        a = F.col(smoothing)
    else:
        if smoothing < 0:
            raise ValueError(f"smoothing must be >= 0, got {smoothing}")
        a = F.lit(float(smoothing))
    per_label = (stats.groupBy(*group_cols, "label")
                 .agg(F.max("n_rows").alias("_n"),
                      F.sum("feature_sum").alias("_total"),
                      F.count(F.lit(1)).alias("_d"),
                      F.sort_array(F.collect_list(F.struct("pos", "feature_sum"))).alias("_sums")))
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    denom = F.col("_total") + F.col("_d") * a
    return (per_label
            .withColumn("_n_all", F.sum("_n").over(w))
            .withColumn("_classes", F.count(F.lit(1)).over(w))
            .withColumn("class_idx", (F.dense_rank().over(w.orderBy("label")) - 1).cast("int"))
            .select(
                *group_cols, "class_idx", "label",
                (_ln(F.col("_n") + a) - _ln(F.col("_n_all") + F.col("_classes") * a)).alias("log_prior"),
                F.when(denom == 0, F.raise_error(F.concat(
                    F.lit("class "), F.col("label").cast("string"),
                    F.lit(" has all-zero features and smoothing is 0"))))
                .otherwise(F.transform("_sums", lambda s: _ln(s["feature_sum"] + a) - _ln(denom)))
                .alias("log_theta")))


# ------------------------------------------------------------------- scoring

@dataclass(frozen=True)
class NaiveBayesParams:
    """A fitted model held on the driver for literal scoring expressions."""

    labels: tuple[float, ...]
    log_prior: tuple[float, ...]
    log_theta: tuple[tuple[float, ...], ...]

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    @property
    def num_features(self) -> int:
        return len(self.log_theta[0]) if self.log_theta else 0

    @staticmethod
    def fits_in_literals(num_classes: int, num_features: int) -> bool:
        return num_classes * num_features <= MAX_LITERAL_CELLS

    @classmethod
    def from_model(cls, model: DataFrame) -> "NaiveBayesParams":
        """Collect a model table; it has one row per class, so it is model-sized."""
        rows = model.select(*MODEL_COLUMNS).orderBy("class_idx").collect()
        if not rows:
            raise ValueError("the Naive Bayes model is empty: no usable training row has been seen")
        return cls(tuple(r["label"] for r in rows), tuple(r["log_prior"] for r in rows),
                   tuple(tuple(r["log_theta"]) for r in rows))

    # Expressions -------------------------------------------------------
    def raw_array(self, features_col: str) -> Column:
        """Joint log score of each class: log_prior[c] + sum_j log_theta[c,j] * x[j]."""
        if self.fits_in_literals(self.num_classes, self.num_features):
            return F.expr("array(" + ", ".join(dot_plus(features_col, theta, prior)
                                               for prior, theta in zip(self.log_prior, self.log_theta)) + ")")
        prior, known, unseen = self._matrices()

        @F.pandas_udf("array<double>")
        def score(vectors: pd.Series) -> pd.Series:
            if not len(vectors):
                return pd.Series([], dtype=object)
            x = np.stack(vectors.to_numpy())
            raw = prior + x @ known
            if unseen.any():
                raw[(x != 0).astype(float) @ unseen > 0] = -INF
            return pd.Series(list(raw))

        return score(F.col(features_col))

    def _matrices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log priors, features x classes log likelihoods, and where these are -inf (with 0 in their place).

        They are -inf under zero smoothing; a zero count of such a feature adds nothing.
        """
        theta = np.array(self.log_theta).T
        unseen = np.isneginf(theta)
        return np.array(self.log_prior), np.where(unseen, 0.0, theta), unseen

    def raw_from_parts(self, positions: Column, values: Column) -> Column:
        """:meth:`raw_array` for vectors given by their non-zero elements, which are all that is read."""
        prior, known, unseen = self._matrices()

        @F.pandas_udf("array<double>")
        def score(at: pd.Series, amounts: pd.Series) -> pd.Series:
            if not len(at):
                return pd.Series([], dtype=object)
            row = np.repeat(np.arange(len(at)), at.map(len))
            place, x = np.concatenate(at.to_numpy()).astype(np.int64) - 1, np.concatenate(amounts.to_numpy())
            raw = np.stack([p + np.bincount(row, x * known[place, c], len(at)) for c, p in enumerate(prior)], 1)
            if unseen.any():
                never = unseen[place] & (x != 0)[:, None]
                raw[np.stack([np.bincount(row, never[:, c], len(at)) for c in range(len(prior))], 1) > 0] = -INF
            return pd.Series(list(raw))

        return score(positions, values)

    def label_of(self, idx: Column) -> Column:
        return F.get(F.expr("array(" + ", ".join(f"{float(v)!r}D" for v in self.labels) + ")"), idx)

    def prediction_from(self, raw: Column, prob: Column | None = None,
                        thresholds: Sequence[float] | None = None) -> Column:
        """Predicted class index from the raw-score array (and probabilities for thresholds)."""
        if thresholds is None:
            return first_argmax_array(raw)
        if len(thresholds) != self.num_classes:
            raise ValueError(f"{len(thresholds)} thresholds for {self.num_classes} classes")
        if any(t < 0 for t in thresholds) or sum(1 for t in thresholds if t == 0) > 1:
            raise ValueError("thresholds must be >= 0 with at most one zero")
        if prob is None:
            prob = softmax(raw)
        scale = F.array(*[F.lit(INF if t == 0 else 1.0 / t) for t in thresholds])
        scaled = F.zip_with(prob, scale, lambda p, k: F.when(p == 0, F.lit(0.0)).otherwise(p * k))
        return first_argmax_array(scaled)


def softmax(raw: Column) -> Column:
    """Probabilities from raw scores, shifted by the largest so nothing overflows.

    NULL when every class scores -inf (possible only without smoothing).
    """
    m = F.array_max(raw)
    e = F.transform(raw, lambda r: F.exp(r - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(m == F.lit(-INF), F.lit(None)).otherwise(F.transform(e, lambda v: v / total))


def raw_scores(df: DataFrame, params: NaiveBayesParams, *, id_cols: Sequence[str],
               features_col: str = "features") -> DataFrame:
    """Long form: one row per (input row, class_idx) with ``raw_score``."""
    return (df.select(*id_cols, F.posexplode(params.raw_array(features_col))
                      .alias("class_idx", "raw_score"))
            .withColumn("class_idx", F.col("class_idx").cast("int")))


def probabilities(df: DataFrame, params: NaiveBayesParams, *, id_cols: Sequence[str],
                  features_col: str = "features") -> DataFrame:
    """Long form: one row per (input row, class_idx) with ``probability``."""
    raw = df.select(*id_cols, params.raw_array(features_col).alias("_raw"))
    return (raw.select(*id_cols, F.posexplode(softmax(F.col("_raw"))).alias("class_idx", "probability"))
            .withColumn("class_idx", F.col("class_idx").cast("int")))


def predict(df: DataFrame, params: NaiveBayesParams, *, features_col: str = "features", raw: Column | None = None,
            thresholds: Sequence[float] | None = None, with_vectors: bool = False) -> DataFrame:
    """Append ``prediction`` (class index), ``predicted_label`` and ``max_probability``.

    With ``with_vectors`` also ``rawPrediction`` and ``probability`` arrays,
    as a Spark ML classifier does.  ``raw`` gives the raw scores if they don't come from an array of features.
    """
    out = (df.withColumn("_raw", params.raw_array(features_col) if raw is None else raw)
           .withColumn("_prob", softmax(F.col("_raw"))))
    out = (out.withColumn("prediction", params.prediction_from(F.col("_raw"), F.col("_prob"), thresholds))
           .withColumn("predicted_label", params.label_of(F.col("prediction")))
           .withColumn("max_probability", F.get(F.col("_prob"), F.col("prediction"))))
    if with_vectors:
        return out.withColumnRenamed("_raw", "rawPrediction").withColumnRenamed("_prob", "probability")
    return out.drop("_raw", "_prob")


def raw_scores_unrolled(x_col: str, priors_col: str, thetas_col: str, max_classes: int,
                        num_features: int) -> Column:
    """Raw scores from per-row model arrays, written out term by term.

    Used where rows are scored by different models, for example each
    micro-batch by the model trained before it: the per-batch models are a
    small table joined on the batch key.  Needs finite log likelihoods
    (smoothing > 0).  Entries past a row's number of classes are NULL, which
    the arg-max ignores; the terms are plain expressions that stay inside
    generated code.
    """
    x, p, t = quote_ident(x_col), quote_ident(priors_col), quote_ident(thetas_col)
    per_class = []
    for c in range(max_classes):
        terms = " + ".join(f"get({x}, {j}) * get(get({t}, {c}), {j})" for j in range(num_features))
        per_class.append(f"get({p}, {c}) + {terms}")
    return F.expr("array(" + ", ".join(per_class) + ")")


def first_argmax_array(values: Column) -> Column:
    """Index of the largest element of an array, the lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def cumulative_stats(batch_stats: DataFrame, labels: Sequence[float], num_features: int, *,
                     batch_col: str = "batch_seq", include_current: bool = True,
                     extra_batches: DataFrame | None = None) -> DataFrame:
    """Class statistics as of every batch: over batches <= b (or < b).

    ``batch_stats`` holds per-batch statistics keyed by ``batch_col``; the
    result has one row per (batch, label seen so far, pos).  A grid of
    batches x labels x positions (model-sized: ``labels`` is the list of
    classes) is filled from the per-batch rows and summed with a running
    window per (label, pos), so no pairs of batches are formed.
    ``extra_batches`` (a one-column frame) adds batches without training
    rows, such as scoring batches.
    """
    end = 0 if include_current else -1
    batches = batch_stats.select(batch_col)
    if extra_batches is not None:
        batches = batches.unionByName(extra_batches.select(batch_col))
    grid = (batches.distinct()
            .select(batch_col, F.explode(F.array(*[F.lit(float(v)) for v in labels])).alias("label"))
            .select(batch_col, "label",
                    F.explode(F.sequence(F.lit(1), F.lit(num_features))).alias("pos")))
    filled = grid.join(batch_stats.select(batch_col, *STATS_COLUMNS),
                       [batch_col, "label", "pos"], "left")
    w = (Window.partitionBy("label", "pos").orderBy(batch_col)
         .rowsBetween(Window.unboundedPreceding, end))
    cum = filled.select(
        batch_col, "label", "pos",
        F.coalesce(F.sum("n_rows").over(w), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("feature_sum").over(w), F.lit(0.0)).alias("feature_sum"))
    return cum.where(F.col("n_rows") > 0)


def models_as_arrays(models: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per model: ``labels``, ``priors`` and ``thetas`` arrays in class order."""
    packed = (models.groupBy(*group_cols)
              .agg(F.sort_array(F.collect_list(
                  F.struct("class_idx", "label", "log_prior", "log_theta"))).alias("_m")))
    return packed.select(*group_cols, F.col("_m.label").alias("labels"),
                         F.col("_m.log_prior").alias("priors"),
                         F.col("_m.log_theta").alias("thetas"))


def models_to_join(models: DataFrame) -> tuple[DataFrame, int]:
    """The models of :func:`models_as_arrays`, ready to be joined with the rows they score, and their largest number of classes.

    They are marked for broadcast only if they are few and small enough.  Otherwise Spark shuffles both sides and splits
    the groups with the most rows.
    """
    classes = F.size("labels")
    most, cells = models.agg(F.max(classes), F.sum(classes.cast("long") * F.size(F.get("thetas", F.lit(0))))).first()
    return (F.broadcast(models) if (cells or 0) <= MAX_SENT_CELLS else models), most or 1
