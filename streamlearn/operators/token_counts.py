"""The count table: how often each (label, position, value) token occurs.

Feature values are categories here, matched by exact equality (-0.0 equal
to 0.0), and zeros are tokens too.  The table is a plain aggregate, so the
same functions serve a streaming aggregation (state kept in the checkpoint)
and batch lookups against one published version of it.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keyed_scores import ClassScore, classify

COUNT_COLUMNS = ("label", "pos", "value", "count")


def explode_tokens(points: DataFrame, *, features_col: str = "features_dense",
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per vector element: (keep..., label, pos 1-based, value), zeros included."""
    return (points.select(*keep, "label", F.posexplode(features_col).alias("_i", "_v"))
            .select(*keep, "label", (F.col("_i") + 1).cast("int").alias("pos"),
                    (F.col("_v") + F.lit(0.0)).alias("value")))


def token_counts(tokens: DataFrame) -> DataFrame:
    """(label, pos, value, count); partial counts are combined before the shuffle."""
    return tokens.groupBy("label", "pos", "value").agg(F.count(F.lit(1)).alias("count"))


def label_totals(counts: DataFrame) -> DataFrame:
    """Tokens per label (rows x vector length, not rows)."""
    return counts.groupBy("label").agg(F.sum("count").cast("long").alias("token_total"))


def probe_tokens(probes: DataFrame, *, id_col: str = "probe_id",
                 features_col: str = "features") -> DataFrame:
    """(probe_id, pos, value) for every element of every probe."""
    return (probes.select(id_col, F.posexplode(features_col).alias("_i", "_v"))
            .select(id_col, (F.col("_i") + 1).cast("int").alias("pos"),
                    (F.col("_v") + F.lit(0.0)).alias("value")))


def filter_by_probes(counts: DataFrame, probes: DataFrame, *, id_col: str = "probe_id") -> DataFrame:
    """Count rows whose (pos, value) occurs in each probe: (probe_id, label, pos, value, count)."""
    toks = probe_tokens(probes, id_col=id_col)
    return (toks.join(counts, ["pos", "value"])
            .select(id_col, "label", "pos", "value", "count"))


def lookup(counts: DataFrame, probes: DataFrame, labels: Sequence[float], *,
           id_col: str = "probe_id") -> DataFrame:
    """Label x position matrix of counts per probe, 0 where a value was never seen.

    ``labels`` are the labels of the count table (model-sized); every probe
    token is paired with each of them by exploding that short list, and the
    counts are attached by an equi-join on (label, pos, value).
    """
    toks = probe_tokens(probes, id_col=id_col)
    grid = toks.select(id_col, "pos", "value",
                       F.explode(F.array(*[F.lit(float(v)) for v in labels])).alias("label"))
    joined = grid.join(counts, ["label", "pos", "value"], "left")
    return joined.select(id_col, "label", "pos", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def class_scores(counts: DataFrame) -> list[ClassScore]:
    """Score of every label, ascending, for a vector whose values were never seen with it.

    ``ln(n[c] + 1) - ln(N + C) - sum_j ln(n[c] + V[j])`` for n[c] training rows of a label, N in all, C labels
    and V[j] distinct values at position j.  Every training row has one token per position.
    """
    rows = counts.where(F.col("pos") == 1).groupBy("label").agg(F.sum("count").alias("n")).sort("label").collect()
    values = [r["v"] for r in counts.groupBy("pos").agg(F.count_distinct("value").alias("v")).collect()]
    total = sum(r["n"] for r in rows) + len(rows)
    return [ClassScore(r["label"], math.log(r["n"] + 1) - math.log(total) - sum(math.log(r["n"] + v) for v in values)) for r in rows]


def predict(counts: DataFrame, requests: DataFrame, *, id_col: str = "request_id", features_col: str = "features") -> DataFrame:
    """Classify vectors by how often their values came with each label: (id, ``predicted_label``, ``max_probability``).

    Naive Bayes with add-one smoothing over categories.  ``counts`` is one version of the count table, so that
    totals and counts agree.  Ids are unique, and vectors are as long as the trained ones; ties go to
    the lowest label.
    """
    terms = counts.select("pos", "value", "label", F.ln(F.col("count") + 1).alias("gain"))
    tokens = probe_tokens(requests, id_col=id_col, features_col=features_col).withColumn("amount", F.lit(1.0))
    return classify(tokens, terms, class_scores(counts), id_cols=[id_col], key_cols=["pos", "value"])
