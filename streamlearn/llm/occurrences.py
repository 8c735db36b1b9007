"""Which rows repeat: runs of equal keys in sorted partitions, and exact copies of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A list of up to this many ids (8 bytes each) is sent to every task, not shuffled.
SENT_IDS = 1_000_000


def with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For rows of integers that arrive in order of their first column, the run of equal keys each is in.

    Yields the rows, the first row of the run of each, and the place of each in its run. Only the
    first row of the latest run is kept from batch to batch, however long the run is.
    """
    first, place = None, 0
    for batch in batches:
        rows = np.column_stack([column.to_numpy() for column in batch.columns]).astype(np.int64)
        if not len(rows):
            continue
        opens = np.append(first is None or first[0] != rows[0, 0], rows[1:, 0] != rows[:-1, 0])
        numbers = np.arange(len(rows))
        since = np.maximum.accumulate(np.where(opens, numbers, -1))
        firsts, places = rows[since], numbers - since
        if since[0] < 0:
            firsts[since < 0] = first
            places[since < 0] = place + 1 + numbers[since < 0]
        yield rows, firsts, places
        first, place = firsts[-1].copy(), int(places[-1])


def later_copies(texts: DataFrame) -> DataFrame:
    """(id, first, size) of every text that equals one with a smaller id, from (id, text) with distinct ids."""
    named = texts.select("id", F.md5(F.encode("text", "UTF-8")).alias("digest"), F.octet_length("text").cast("long").alias("size"))
    firsts = named.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return named.join(firsts, "digest").where("id <> first").select("id", "first", "size")


def small_side(ids: DataFrame) -> DataFrame:
    """The ids marked for broadcast if they are few enough, else as they are."""
    return F.broadcast(ids) if ids.limit(SENT_IDS + 1).count() <= SENT_IDS else ids
