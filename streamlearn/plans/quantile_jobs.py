"""Approximate per-coordinate quantiles, to bucket continuous values before counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import vector_qualifies
from ..session import fresh_dir
from ..sources.landing import read_batch_stream
from ..sources.tables import POINTS
from ..streaming.sinks import LiveTable, run_to_end
from .common import POINT_DIM, qualifying_points
from .stream_jobs import landed

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
# Greenwald-Khanna accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def feature_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles of each coordinate of the qualifying points, rank error well under 1%.

    ``percentile_approx`` keeps a mergeable sketch, so each task summarises
    its rows before the shuffle and only sketches travel.
    """
    pts = qualifying_points(spark, tables_dir)
    coords = pts.select(F.posexplode("features").alias("_i", "value"))
    per_pos = coords.groupBy((F.col("_i") + 1).cast("int").alias("pos")).agg(
        F.percentile_approx("value", list(DECILES), ACCURACY).alias("_q"))
    return per_pos.select("pos", F.posexplode("_q").alias("_k", "value")).select(
        "pos", F.get(F.array(*[F.lit(q) for q in DECILES]), F.col("_k")).alias("q"), "value")


def token_counts_bucketed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live count table over the point stream, with coordinates bucketed by their deciles.

    At most ten buckets per coordinate are counted, however many points arrive.
    """
    run = fresh_dir(spark, "bucketed-counts")
    deciles = feature_quantiles_approx_job(spark, tables_dir).groupBy("pos").agg(F.sort_array(F.collect_list("value")).alias("cuts"))
    cuts = {r["pos"]: r["cuts"] for r in deciles.collect()}
    bounds = F.array(*[F.array(*[F.lit(c) for c in cuts[pos]]) for pos in sorted(cuts)])
    table = LiveTable(spark, f"{run}/table", "bucketed_counts")
    src = landed(spark, tables_dir, "points", run)
    points = read_batch_stream(spark, src, POINTS).where(vector_qualifies("features", POINT_DIM))
    values = points.select(F.posexplode("features").alias("i", "value")).withColumn("cuts", F.get(bounds, F.col("i")))
    below = sum(((F.get("cuts", F.lit(k)) <= F.col("value")).cast("int") for k in range(len(DECILES))), F.lit(0))
    counts = (values.groupBy((F.col("i") + 1).cast("int").alias("pos"), below.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("count")))
    run_to_end(table.start(counts, f"{run}/checkpoint", state_partitions=1))
    cut = F.get(bounds, F.col("pos") - 1)
    return spark.table(table.name).select("pos", "bucket", F.get(cut, F.col("bucket") - 1).alias("lower"),
                                          F.get(cut, F.col("bucket")).alias("upper"), "count")
