"""Training-row preparation: validation, quarantine and redelivery removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqlexpr

REASON = "reason"


VECTOR = "_vec"


def with_reject_reason(df: DataFrame, size: int, *, label_col: str = "label",
                       features_col: str = "features",
                       sparse_col: str = "sparse_features",
                       allow_negative: bool = False) -> DataFrame:
    """Add the row's vector (``_vec``) and ``reason``: its first failing check, NULL if usable."""
    with_vec = df.withColumn(VECTOR, F.expr(sqlexpr.row_vector(features_col, sparse_col, size)))
    return with_vec.withColumn(REASON, F.expr(sqlexpr.reject_reason(
        label_col, features_col, sparse_col, size, allow_negative=allow_negative, vector_col=VECTOR)))


def labeled_points(df: DataFrame, size: int, *, keep: tuple[str, ...] = ("row_id", "batch_seq"),
                   label_col: str = "label", features_col: str = "features",
                   sparse_col: str = "sparse_features", out_col: str = "features_dense",
                   allow_negative: bool = False) -> DataFrame:
    """Usable rows as labelled points: ``keep`` columns, a double label and a dense vector.

    The vector is the dense form, or the sparse form expanded; -0.0 becomes 0.0.
    Works on batch and streaming frames; rows failing a check are dropped
    here and reported by :func:`labeled_point_rejects`.
    """
    checked = with_reject_reason(df, size, label_col=label_col, features_col=features_col,
                                 sparse_col=sparse_col, allow_negative=allow_negative)
    return (checked.where(F.col(REASON).isNull())
            .select(*keep,
                    F.col(label_col).cast("double").alias("label"),
                    F.expr(sqlexpr.clear_negative_zero(VECTOR, size)).alias(out_col)))


def labeled_point_rejects(df: DataFrame, size: int, *,
                          keep: tuple[str, ...] = ("row_id", "batch_seq", "arrived_at"),
                          label_col: str = "label", features_col: str = "features",
                          sparse_col: str = "sparse_features",
                          allow_negative: bool = False) -> DataFrame:
    """Rows that cannot be used, each with the first reason that applies."""
    checked = with_reject_reason(df, size, label_col=label_col, features_col=features_col,
                                 sparse_col=sparse_col, allow_negative=allow_negative)
    return checked.where(F.col(REASON).isNotNull()).select(*keep, REASON)


def drop_redeliveries(df: DataFrame, key: str = "row_id",
                      order: tuple[str, ...] = ("batch_seq", "arrived_at")) -> DataFrame:
    """Keep the first delivery of every record: smallest ``order`` per ``key``.

    Deliveries that tie on ``order`` are identical copies, so any of them will
    do.  Written as ``row_number() == 1`` so that Spark applies the per-key
    limit on each partition before the shuffle (a window group limit), which
    keeps the shuffle no larger than the distinct records.  The key is a
    producer record id and spreads evenly, so the shuffle is not skewed.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_first", F.row_number().over(w))
            .where(F.col("_first") == 1)
            .drop("_first"))
