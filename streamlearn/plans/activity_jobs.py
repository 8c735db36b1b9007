"""Jobs that count active users from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.distinct import rolling_distinct, store_daily_summaries
from ..session import fresh_dir


def active_users_rolling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many users were active on each day, and in the seven days that end with it.

    The events are read once, for one small summary a day; both figures come from the summaries.
    """
    events = spark.read.parquet(f"{tables_dir}/events.parquet").select(F.to_date("ts").alias("day"), "user_id").where("day IS NOT NULL")
    path = f"{fresh_dir(spark, 'active-users')}/days"
    store_daily_summaries(events, path, value_col="user_id")
    days = spark.read.parquet(path)
    return (rolling_distinct(days, 1).withColumnRenamed("estimate", "users_1d")
            .join(rolling_distinct(days, 7).withColumnRenamed("estimate", "users_7d"), "day"))
