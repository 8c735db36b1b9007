"""Streaming jobs over six of the landed batches, 45 to 50, against reference SQL and plain re-computations."""

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamlearn.operators import kmeans as km
from streamlearn.session import fresh_dir
from streamlearn.sources import landing

FIRST, LAST = 45, 50


def _stepped(points, start, batches):
    model, history = start, {}
    for batch in batches:
        history[batch] = model = km.step(model, points.where(F.col("batch_seq") == batch))
    return history


def test_triggers_take_whole_batches_from_any_number_of_files(spark):
    run = fresh_dir(spark, "test-landing")
    rows = spark.range(0, 900, numPartitions=6).selectExpr("id", "cast(least(id div 100, 5) AS int) AS batch_seq")

    def read(batches):
        seen = []
        query = (landing.read_batch_stream(spark, f"{run}/landed", rows.schema).writeStream
                 .foreachBatch(lambda df, _: seen.append(sorted(map(tuple, df.groupBy("batch_seq").count().collect()))))
                 .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        assert query.exception() is None
        assert seen == [[(b, 400 if b == 5 else 100)] for b in batches]

    landing.land_by_batch(rows.where("batch_seq < 3"), f"{run}/landed")
    assert landing.files_per_batch(spark, f"{run}/landed") == 2
    read(range(3))
    landing.land_by_batch(rows.where("batch_seq >= 3"), f"{run}/landed", more=True)
    assert landing.files_per_batch(spark, f"{run}/landed") == 3
    read(range(3, 6))
