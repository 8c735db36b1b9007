"""Linear class scores from terms kept in a table, for models of any width.

A row is given as its entries: one per value that counts, with a key (a position, or a position and a
value) and an amount.  The model is a table of terms: how much a unit of that key adds to the score of
a class, beyond what a key without a term adds.  So both grow in rows rather than in columns, and
a value that no class has seen needs no term at all.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ClassScore(NamedTuple):
    """Score of a class for a row without entries, and what each unit adds whose key has no term."""

    label: Any
    base: float
    per_unit: float = 0.0


def classify(entries: DataFrame, terms: DataFrame, classes: Sequence[ClassScore], *, id_cols: Sequence[str],
             key_cols: Sequence[str], amount_col: str = "amount") -> DataFrame:
    """One row per id: ``predicted_label`` (the first of ``classes`` on ties) and ``max_probability``.

    ``terms`` has the key columns, ``label`` and ``gain``, each key and label once.  It is joined as one row per key,
    so that an entry crosses the shuffle once whatever the number of classes; Spark broadcasts it
    where it is small, and splits frequent keys where it is not.
    """
    if not classes:
        raise ValueError("there are no classes: no usable training row has been seen")
    label_type = terms.schema["label"].dataType
    per_key = terms.groupBy(*key_cols).agg(F.collect_list(F.struct("label", F.col("gain").cast("double").alias("gain"))).alias("_terms"))
    # The entry without a label adds up the amounts.
    units = F.array(F.struct(F.lit(None).cast(label_type).alias("label"), F.lit(1.0).alias("gain")))
    each = (entries.select(*id_cols, *key_cols, F.col(amount_col).alias("_amount")).join(per_key, list(key_cols), "left")
            .select(*id_cols, "_amount", F.inline(F.when(F.col("_terms").isNull(), units).otherwise(F.concat("_terms", units)))))
    sums = each.groupBy(*id_cols, "label").agg(F.sum(F.col("_amount") * F.col("gain")).alias("gain"))
    known = F.when(F.col("label").isNotNull(), F.struct("label", "gain"))
    rows = sums.groupBy(*id_cols).agg(F.map_from_entries(F.collect_list(known)).alias("_gains"),
                                      F.max(F.when(F.col("label").isNull(), F.col("gain"))).alias("_units"))

    def score(c: ClassScore) -> Column:
        return F.lit(c.base) + F.col("_units") * F.lit(c.per_unit) + F.coalesce(F.try_element_at("_gains", F.lit(c.label).cast(label_type)), F.lit(0.0))

    scored = rows.select(*id_cols, F.array(*[score(c) for c in classes]).alias("_scores")).withColumn("_best", F.array_max("_scores"))
    labels = F.array(*[F.lit(c.label).cast(label_type) for c in classes])
    shares = F.aggregate("_scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("_best")))
    return scored.select(*id_cols, F.get(labels, (F.array_position("_scores", F.col("_best")) - 1).cast("int")).alias("predicted_label"),
                         (1 / shares).alias("max_probability"))


def count_model(sums: DataFrame, rows: Mapping[Any, int], width: int, smoothing: float = 1.0) -> tuple[DataFrame, list[ClassScore]]:
    """Terms and classes of a multinomial Naive Bayes model with ``width`` features, most of them never seen.

    ``sums`` has one row per key and ``label`` with its ``feature_sum``, where that is above 0; ``rows`` is the number of
    training rows of each label.  A key that a class never had counts by the smoothing alone, which has
    to be above 0.
    """
    if not smoothing > 0:
        raise ValueError(f"smoothing must be above 0 for features without a term, got {smoothing}")
    totals = {r["label"]: r["total"] for r in sums.groupBy("label").agg(F.sum("feature_sum").alias("total")).collect()}
    everything = math.log(sum(rows.values()) + smoothing * len(rows)) if rows else 0.0
    classes = [ClassScore(label, math.log(n + smoothing) - everything, math.log(smoothing) - math.log(totals.get(label, 0.0) + width * smoothing))
               for label, n in sorted(rows.items())]
    return sums.withColumn("gain", F.ln(F.col("feature_sum") + smoothing) - math.log(smoothing)).drop("feature_sum"), classes
