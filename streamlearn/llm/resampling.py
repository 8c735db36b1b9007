"""Draw the documents that look most like a target corpus, by importance weights and Gumbel noise.

Word runs are hashed into buckets, and each bucket has a gain: how much more common it is in the
target than in the documents. A document's weight is the sum over its runs. With Gumbel noise
added, the highest scores are a draw without replacement in proportion to the weights.

The cut between drawn and undrawn is found by distributed quickselect: random pivot keys are counted
against all keys (below, equal, above) until the k-th key is one of them. So only the winners are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.checksums import add_byte, add_spans, lower_ascii
from streamlearn.llm.components import durable
from streamlearn.llm.decontaminate import BREAKS
from streamlearn.llm.textbytes import Block, text_blocks, words

BUCKETS = 10_000
LONGEST_RUN = 3
#: Pivots of one round of selection; each round leaves about a tenth of the keys in question.
PIVOTS = 15


def run_buckets(block: Block, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every run of 1 to 3 words, and the number of words of each text.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, with A-Z as a-z. A run's
    bucket is the CRC-32 of its words joined by one space, modulo ``buckets``.
    """
    data = lower_ascii(block.data)
    starts, ends, bounds = words(block, BREAKS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sums = add_spans(np.zeros(len(starts), np.uint32), data, starts, ends)
    texts, found = [text], [sums]
    for size in range(1, LONGEST_RUN):
        if len(starts) <= size:
            break
        # Run i grows by word i + size; runs that would leave their text are dropped after all have grown.
        sums = add_spans(add_byte(sums[:len(starts) - size], 0x20), data, starts[size:], ends[size:])
        inside = text[size:] == text[:-size]
        texts.append(text[:-size][inside])
        found.append(sums[inside])
    return np.concatenate(texts), (np.concatenate(found) % np.uint32(buckets)).astype(np.int64), np.diff(bounds)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(run_buckets(block, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counted = texts.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    result = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        result[bucket] = n
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares of each bucket in target and source, in thousandths, rounded down."""
    size = len(source)
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh_texts(documents: DataFrame, gains: np.ndarray, text_column: str = "text") -> DataFrame:
    """Replace the text column by ``n_words``, ``n_features`` (word runs) and ``weight`` (sum of their gains)."""
    others = [c for c in documents.columns if c != text_column]
    chosen = documents.select(*others, F.col(text_column).cast("string"))
    sent = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.empty(0, np.int64)] for _ in range(3)]
            for block in text_blocks(batch.column(len(others))):
                text, bucket, n_words = run_buckets(block, len(sent.value))
                size = len(n_words)
                # Sums of whole numbers below 2**53 are exact in doubles.
                weight = np.bincount(text, sent.value[bucket], size).astype(np.int64)
                for column, values in zip(columns, (n_words, np.bincount(text, minlength=size), weight)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(np.concatenate(c).astype(np.int64)) for c in columns]],
                                             names=[*others, "n_words", "n_features", "weight"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(weigh, f"{kinds}, n_words long, n_features long, weight long")


def gumbel_noise(identity: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def _literal(key: Row, kind: str) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in key.asDict().items()]).cast(kind)


def kth_smallest(keys: DataFrame, k: int) -> Row:
    """The ``k``-th smallest (from 1) of a frame's one struct column ``key``, whose values are all different."""
    kind = keys.schema["key"].dataType.simpleString()
    turn = 0
    while True:
        drawn = keys.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS)
        pivots = drawn.agg(F.sort_array(F.collect_list("key"))).first()[0]
        literals = [_literal(p, kind) for p in pivots]
        # An even slot lies between two pivots, an odd one is a pivot itself.
        slot = sum((F.when(F.col("key") > p, 2).when(F.col("key") == p, 1).otherwise(0) for p in literals), F.lit(0))
        below = 0
        for place, n in sorted(keys.groupBy(slot.alias("slot")).count().collect()):
            if below + n >= k:
                break
            below += n
        if place % 2:
            return pivots[place // 2]
        k -= below
        if place > 0:
            keys = keys.where(F.col("key") > literals[place // 2 - 1])
        if place // 2 < len(literals):
            keys = keys.where(F.col("key") < literals[place // 2])
        turn += 1


def ranked(rows: DataFrame, key: str) -> DataFrame:
    """All rows in the order of ``key`` with their ``rank`` from 1, numbered by part of the sorted table."""
    parts = durable(rows.orderBy(key)).withColumns({
        "_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    before, starts = 0, []
    for part, n in sorted(parts.groupBy("_part").count().collect()):
        starts.append((part, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(starts, "_part int, _before long")
    return (parts.join(F.broadcast(offsets), "_part").withColumn("rank", F.col("_before") + F.col("_place") + 1)
            .drop("_part", "_place", "_before"))


def resample(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text",
             percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, the likeliest ones under the target first.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank`` for every input row; rank is NULL for those not
    drawn. Equal scores go by the smaller id. A NULL or empty text has no features and weight 0. Repeated
    ids share their noise; each row counts, is weighed and may be drawn for itself. With an empty target, all gains
    still follow from the smoothed shares.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(texts, "text", buckets), bucket_counts(target, target_text_column, buckets))
    weighed = (weigh_texts(texts, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
               .withColumn("key", F.struct((-F.col("score")).alias("fall"), "id", F.monotonically_increasing_id().alias("row"))))
    scored = durable(weighed)
    rivals = scored.where(F.col("n_words") >= least_words)
    k = percent * rivals.count() // 100
    shown = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select(*shown, undrawn)
    last = _literal(kth_smallest(rivals.select("key"), k), scored.schema["key"].dataType.simpleString())
    wins = (F.col("n_words") >= least_words) & (F.col("key") <= last)
    return ranked(scored.where(wins), "key").select(*shown, "rank").union(scored.where(~wins).select(*shown, undrawn))


def target_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts and draw a twentieth of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return resample(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
