"""Shapes of the inputs the jobs read, and small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.vectors import vector_qualifies
from ..operators.labeled import labeled_point_rejects, labeled_points
from ..sources.tables import read_table

# Length of every training and scoring count vector.
NUM_FEATURES = 12
# Dimension of the clustering points.
POINT_DIM = 8
# The start set used by the single-model clustering jobs.
WARM_START = "warm-start"


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_counts")


def usable_points(rows: DataFrame, keep=("row_id", "batch_seq")) -> DataFrame:
    """Valid training rows as (keep..., label, features_dense)."""
    return labeled_points(rows, NUM_FEATURES, keep=keep)


def training_rejects(rows: DataFrame) -> DataFrame:
    return labeled_point_rejects(rows, NUM_FEATURES)


def scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests with a usable vector: 12 finite, non-negative counts."""
    req = read_table(spark, tables_dir, "score_requests")
    return req.where(vector_qualifies("features", NUM_FEATURES, allow_negative=False))


def qualifying_points(spark: SparkSession, tables_dir: str, table: str = "points") -> DataFrame:
    """Clustering points whose vector has the model dimension and only finite values."""
    pts = read_table(spark, tables_dir, table)
    return pts.where(vector_qualifies("features", POINT_DIM, allow_negative=True))


def write_then_read(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Inputs a batch-by-batch loop may keep in executor memory between steps.
MAX_PERSIST_BYTES = 2 * 1024 ** 3


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes; no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def persist_if_small(df: DataFrame, limit: int = MAX_PERSIST_BYTES) -> tuple[DataFrame, bool]:
    """Persist ``df`` for repeated passes only when its estimated size is bounded.

    Larger inputs are re-read per pass instead, each pass reading only the
    batch it needs through a filter pushed into the scan.
    """
    from pyspark import StorageLevel
    if estimated_bytes(df) <= limit:
        return df.persist(StorageLevel.MEMORY_AND_DISK), True
    return df, False



# Reference SQL (DuckDB) shared by the jobs' own reference queries: the
# training rows with their vector and first failing check.  ``{negative}``
# is the check for negative counts, or nothing where values are categories.
_TRAINING_CHECKS_SQL = """
WITH v AS (
  SELECT *,
    CASE WHEN features IS NOT NULL THEN features
         ELSE list_transform(range(12), lambda i:
              CASE WHEN list_position(sparse_features.indices, i::INTEGER) IS NOT NULL
                   THEN sparse_features."values"[list_position(sparse_features.indices, i::INTEGER)]
                   ELSE 0.0 END) END AS vec
  FROM labeled_counts),
chk AS (
  SELECT *, CASE
    WHEN label IS NULL THEN 'null_label'
    WHEN features IS NULL AND sparse_features IS NULL THEN 'no_vector'
    WHEN (features IS NOT NULL AND len(features) <> 12)
      OR (features IS NULL AND NOT coalesce(sparse_features.size = 12
          AND sparse_features.indices IS NOT NULL AND sparse_features."values" IS NOT NULL
          AND len(sparse_features.indices) = len(sparse_features."values")
          AND len(list_filter(sparse_features.indices, lambda i: i IS NULL OR i < 0 OR i >= 12)) = 0
          AND len(list_distinct(sparse_features.indices)) = len(sparse_features.indices), false))
      THEN 'bad_length'
    WHEN len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_value'
    {negative}
  END AS reason FROM v)
"""
TRAINING_CHECKS_SQL = _TRAINING_CHECKS_SQL.format(
    negative="WHEN len(list_filter(vec, lambda x: x < 0)) > 0 THEN 'negative'")
TOKEN_CHECKS_SQL = _TRAINING_CHECKS_SQL.format(negative="")
