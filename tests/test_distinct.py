"""Distinct whole rows per batch: exact counts, and the estimate within its error bound."""

import pytest
from pyspark.sql import functions as F

from streamlearn.operators import distinct as dc
from streamlearn.operators.distinct import rolling_distinct, store_daily_summaries
from streamlearn.session import fresh_dir


def _events(spark):
    # Made-up rows: batch 0 small with copies and NULLs, batch 1 large.
    small = [(0, 1, "a"), (0, 1, "a"), (0, 2, None), (0, 2, None), (0, 3, "A")]
    big = spark.range(20000).select(F.lit(1).alias("batch_seq"), (F.col("id") % 12000).alias("k"),
                                    F.lit("w").alias("word"))
    return spark.createDataFrame(small, "batch_seq int, k long, word string").unionByName(big)


def test_exact(spark):
    got = {r.batch_seq: r.distinct_count for r in dc.exact_distinct_per_batch(_events(spark), "batch_seq").collect()}
    assert got == {0: 3, 1: 12000}


def test_estimate_exact_when_small_and_close_when_large(spark, monkeypatch):
    got = {r.batch_seq: r.distinct_estimate for r in dc.approx_distinct_per_batch(_events(spark), "batch_seq").collect()}
    assert got[0] == 3.0
    assert abs(got[1] - 12000) <= 0.1 * 12000
    monkeypatch.setattr(dc, "EXACT_BELOW", 0)
    sketch = {r.batch_seq: r.distinct_estimate for r in dc.approx_distinct_per_batch(_events(spark), "batch_seq").collect()}
    assert abs(sketch[1] - 12000) <= 0.1 * 12000


def test_summaries_answer_any_span_of_days(spark):
    path = f"{fresh_dir(spark, 'test-summaries')}/users"
    # Made-up visits: users 0 to 2999 on day 1, the upper half and new ones on day 3; nobody on day 2.
    visits = spark.range(3000).selectExpr("date'2024-02-28' AS day", "id AS user").union(
        spark.range(1500, 5000).selectExpr("date'2024-03-01' AS day", "id AS user"))
    store_daily_summaries(visits.union(visits), path, value_col="user")
    store_daily_summaries(spark.sql("SELECT date'2024-03-02' AS day, explode(array(7L, 8L, NULL)) AS user"), path, value_col="user")
    stored = spark.read.parquet(path)
    for span, want in ((1, [3000, 3500, 2]), (2, [3000, 3500, 3502]), (3, [3000, 5000, 3502]), (4, [3000, 5000, 5000])):
        found = [r.estimate for r in rolling_distinct(stored, span).sort("day").collect()]
        assert found == pytest.approx(want, rel=0.05)
    # Storing a day again replaces that day alone.
    store_daily_summaries(visits.where("day = date'2024-03-01' AND user < 2000"), path, value_col="user")
    assert [r.estimate for r in rolling_distinct(spark.read.parquet(path), 1).sort("day").collect()] == pytest.approx([3000, 500, 2], rel=0.05)
