"""Connected components of large graphs by rounds of contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.session import scratch_root


#: With this setting, Spark deletes the shuffle files of a query when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def durable(frame: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage; the copy is in the shared checkpoint folder.

    The shuffle files of the computation go at once, so the disk holds those of one step at a time.
    """
    spark = frame.sparkSession
    scratch_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return frame.select("*").checkpoint()  # the setting holds for frames made under it
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, a frame of two long columns; component is the smallest node.

    In each round every node joins its lowest-ranked neighbour, by ranks that change from round to
    round, and the graph shrinks to the nodes joined. That takes a number of rounds logarithmic in
    the longest path. No neighbourhood is ever gathered in one place: hubs are reduced to minima
    before the shuffle. Loops and repeated edges do no harm; NULL ends are left out.
    """
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL").distinct()
    pairs = durable(pairs)
    members = pairs.select("a").union(pairs.select("b")).distinct().select(F.col("a").alias("node"), F.col("a").alias("root"))
    pairs = pairs.where("a <> b")
    turn = 0
    while not pairs.isEmpty():
        def ranked(column: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(column, F.lit(turn)).alias("rank"), F.col(column).alias("node"))

        lowest = (pairs.union(pairs.select("b", "a")).groupBy("a").agg(F.min(ranked("b")).alias("other"))
                  .select(F.col("a").alias("node"), F.least("other", ranked("a"))["node"].alias("into")))
        lowest = durable(lowest)
        members = durable(members.join(lowest.withColumnRenamed("node", "root"), "root", "left")
                          .select("node", F.coalesce("into", "root").alias("root")))
        pairs = durable(pairs.join(lowest.toDF("a", "into_a"), "a").join(lowest.toDF("b", "into_b"), "b")
                        .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
                        .where("a <> b").distinct())
        turn += 1
    smallest = members.groupBy("root").agg(F.min("node").alias("component"))
    return members.join(smallest, "root").select("node", "component")
