"""Jobs that learn from what customers ordered."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import assemble_features
from ..operators.estimators import Standardizer, StreamingKMeans
from ..operators.kmeans import Centers
from ..operators.keyed_scores import classify, count_model
from ..session import fresh_dir
from .common import write_then_read


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable order lines as (c_custkey, segment, part, amount); lines without a known part, order or customer are left out."""
    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{tables_dir}/{name}.parquet")

    amount = F.col("l_quantity").cast("double")
    lines = table("lineitem").select("l_orderkey", F.col("l_partkey").alias("part"), amount.alias("amount")).where(
        F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("amount") >= 0) & (F.col("amount") < float("inf")))
    customers = table("customer").select("c_custkey", F.col("c_mktsegment").alias("segment"))
    orders = table("orders").select("o_orderkey", F.col("o_custkey").alias("c_custkey")).join(customers, "c_custkey")
    return (lines.join(table("part").select(F.col("p_partkey").alias("part")), "part", "left_semi")
            .join(orders, lines["l_orderkey"] == orders["o_orderkey"]).select("c_custkey", "segment", "part", "amount"))


def nb_purchase_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the market segment of held-out customers from the quantity of every part they bought.

    The model has a feature for each part, and only those that a segment has bought take up a row.  Every fifth customer
    by key, and those without a segment, are classified by what the others bought.
    """
    bought = write_then_read(purchases(spark, tables_dir), fresh_dir(spark, "purchases"))
    asked = (F.col("c_custkey") % 5 == 0) | F.col("segment").isNull()
    known = bought.where(~asked).withColumnRenamed("segment", "label")
    rows = dict(known.groupBy("label").agg(F.count_distinct("c_custkey")).collect())
    sums = known.groupBy("label", "part").agg(F.sum("amount").alias("feature_sum"))
    terms, classes = count_model(sums, rows, spark.read.parquet(f"{tables_dir}/part.parquet").count())
    found = classify(bought.where(asked), terms, classes, id_cols=["c_custkey", "segment"], key_cols=["part"])
    return found.withColumnRenamed("predicted_label", "predicted_segment")


def kmeans_customer_segments_job(spark: SparkSession, tables_dir: str, k: int = 4, tolerance: float = 1e-3, seed: int = 42) -> DataFrame:
    """Group customers by how recently, how often and for how much they ordered.

    Standardising and clustering are one pipeline, which is saved and loaded again before it is applied. It
    starts from ``k`` seeded random centres and goes on until they stand still.
    """
    price = F.col("o_totalprice").cast("double")
    orders = (spark.read.parquet(f"{tables_dir}/orders.parquet").select("o_custkey", F.col("o_orderdate").cast("date").alias("day"), price.alias("price"))
              .where("o_custkey IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND abs(price) < double('Infinity')"))
    customers = orders.groupBy("o_custkey").agg(F.max("day").alias("last"), F.count(F.lit(1)).alias("n_orders"), F.sum("price").alias("total_spent"))
    run = fresh_dir(spark, "customer-segments")
    stored = write_then_read(customers, f"{run}/customers")
    recency = F.date_diff(F.lit(stored.agg(F.max("last")).first()[0]), "last").alias("recency_days")
    rows = stored.select("o_custkey", recency, "n_orders", "total_spent").withColumn("features", assemble_features("recency_days", "n_orders", "total_spent"))
    start = Centers.random(k, 3, 0.0, seed)
    clusters = StreamingKMeans(tol=tolerance, featuresCol="standardized", predictionCol="segment")
    clusters.setInitialCenters([list(c) for c in start.centers], list(start.weights))
    Pipeline(stages=[Standardizer(), clusters]).fit(rows).write().save(f"{run}/pipeline")
    return PipelineModel.load(f"{run}/pipeline").transform(rows).select("o_custkey", "recency_days", "n_orders", "total_spent", "segment")


# Reference SQL (DuckDB).
NB_PURCHASE_SEGMENTS_SQL = """
WITH bought AS (
  SELECT c_custkey, c_mktsegment AS segment, l_partkey AS part, l_quantity::DOUBLE AS amount
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey JOIN part ON l_partkey = p_partkey
  WHERE l_quantity IS NOT NULL AND isfinite(l_quantity::DOUBLE) AND l_quantity >= 0),
known AS (SELECT * FROM bought WHERE c_custkey % 5 <> 0 AND segment IS NOT NULL),
classes AS (SELECT segment, count(DISTINCT c_custkey) AS n, sum(amount) + (SELECT count(*) FROM part) AS total FROM known GROUP BY segment),
sums AS (SELECT segment, part, sum(amount) AS s FROM known GROUP BY ALL),
scores AS (
  SELECT a.c_custkey, a.segment, c.segment AS predicted,
         ln(any_value(c.n) + 1) - ln((SELECT sum(n) + count(*) FROM classes)) + sum(a.amount * (ln(coalesce(s.s, 0) + 1) - ln(c.total))) AS raw
  FROM bought a CROSS JOIN classes c LEFT JOIN sums s ON s.segment = c.segment AND s.part = a.part
  WHERE a.c_custkey % 5 = 0 OR a.segment IS NULL GROUP BY a.c_custkey, a.segment, c.segment),
shares AS (SELECT *, exp(raw - max(raw) OVER (PARTITION BY c_custkey)) AS e,
                  row_number() OVER (PARTITION BY c_custkey ORDER BY raw DESC, predicted) AS place FROM scores)
SELECT c_custkey, segment, predicted AS predicted_segment, probability AS max_probability
FROM (SELECT *, e / sum(e) OVER (PARTITION BY c_custkey) AS probability FROM shares) WHERE place = 1
"""
