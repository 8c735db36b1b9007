"""Distinct whole rows per batch, exact or estimated, and distinct values over any span of days.

Rows are equal only when every column is equal, NULL equal to NULL (Spark's
``distinct`` semantics); strings compare by their exact bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 10% error is then about 5 sigma.
APPROX_RSD = 0.02
# Batches whose estimate is at most this are counted exactly instead. With the
# deviation above, that catches every batch with up to 100 distinct rows.
EXACT_BELOW = 120


def exact_distinct_per_batch(df: DataFrame, batch_col: str) -> DataFrame:
    """(batch, distinct_count): one shuffle of the distinct rows, keyed by all columns."""
    return (df.distinct().groupBy(batch_col)
            .agg(F.count(F.lit(1)).alias("distinct_count")))


def approx_distinct_per_batch(df: DataFrame, batch_col: str) -> DataFrame:
    """(batch, distinct_estimate): HyperLogLog++ per batch, exact for small batches.

    The sketch aggregates partially on every task, so the shuffle holds one
    small sketch per task and batch.  Batches whose estimate is small are
    then counted exactly from the same input (only those batches are read
    again), which makes the answer exact wherever the count is small.  Only
    one number per batch reaches the driver.
    """
    spark = df.sparkSession
    row = F.struct(*[F.col(c) for c in df.columns])
    est = {r[0]: r[1] for r in
           df.groupBy(batch_col).agg(F.approx_count_distinct(row, APPROX_RSD)).collect()}
    small = [b for b, e in est.items() if e <= EXACT_BELOW]
    if small:
        exact = exact_distinct_per_batch(df.where(F.col(batch_col).isin(small)), batch_col)
        for b, n in exact.collect():
            est[b] = n
    batch_type = df.schema[batch_col].dataType.simpleString()
    return spark.createDataFrame([(b, float(v)) for b, v in sorted(est.items())],
                                 f"{batch_col} {batch_type}, distinct_estimate double")


# Relative standard deviation 0.8%, and at most 16 KB a summary.
SKETCH_BITS = 14


def store_daily_summaries(rows: DataFrame, path: str, *, day_col: str = "day", value_col: str) -> None:
    """Write one small summary of a column's distinct values for every day in ``rows``, as ``summary``.

    A day that is stored already is replaced, and no other day is touched.  Summaries are made in part by every task,
    so a busy day is no more than one of them in the shuffle.  NULL values count for nothing.
    """
    summaries = rows.where(F.col(value_col).isNotNull()).groupBy(day_col).agg(F.hll_sketch_agg(value_col, SKETCH_BITS).alias("summary"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)


def rolling_distinct(summaries: DataFrame, days: int, *, day_col: str = "day") -> DataFrame:
    """(day, ``estimate``): about how many distinct values each stored day and the ``days - 1`` days before it have together.

    Only the summaries are read.  Days without one give no row, but take their place in the span.
    """
    served = summaries.select(F.explode(F.sequence(F.col(day_col), F.date_add(day_col, days - 1))).alias(day_col), "summary")
    merged = served.groupBy(day_col).agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("estimate"))
    return merged.join(summaries.select(day_col), day_col, "left_semi")
