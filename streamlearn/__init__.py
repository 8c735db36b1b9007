"""streamlearn: learn from data as it arrives, on Spark.

Incremental multinomial Naive Bayes, a live (label, position, value) count
table, mini-batch k-means and per-micro-batch jobs, all written with Spark's
public DataFrame and Structured Streaming APIs.  Models are ordinary tables
kept as versioned Parquet snapshots, so they survive restarts and can be read
while training goes on.
"""

__version__ = "0.1.0"
