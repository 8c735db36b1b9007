"""Exact Jaccard self-join of documents on word shingles by a grouped prefix join.

Two sets can only be similar enough if the rarest few of their shingles have one in common. So each
set is cut down to that prefix, sets of equal size and prefix are collapsed into one group, and
groups meet where prefixes do. Only documents that meet bring their whole sets and are compared.

Rare shingles come first in the prefix order. To know what is rare without counting every shingle
of the corpus, occurrences are counted for a fixed share of all shingles, chosen by hash; these lead
the order, and the share is larger than any prefix needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.components import connected_components, durable
from streamlearn.llm.occurrences import small_side
from streamlearn.llm.textbytes import byte_values, mix, shingles, span_hashes, text_blocks, words

WIDTH = 5
PERCENT = 80
#: A comparison in one place takes about this many shingles; larger meetings are divided.
MEETING_SHINGLES = 1 << 20


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, upper and lower case of A-Z being equal."""
    for block in text_blocks(column):
        starts, ends, bounds = words(block)
        hashes = span_hashes(block.data, starts, ends, byte_values(fold_case=True))
        found, bounds = shingles(hashes, bounds, width)
        found = found.view(np.int64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(found[a:b])
            yield own[np.append(True, own[1:] != own[:-1])] if b > a else own


def _set_id(own: np.ndarray) -> int:
    return int(mix(own.view(np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-size * percent // 100) + 1


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64)))


def compare_sets(ids: np.ndarray, sizes: np.ndarray, flat: np.ndarray, hub: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges that connect all similar sets, and the ids not connected with ``hub``.

    Every set is compared with those that no set before it has reached, so copies of one text cost
    one comparison each, and no set that is similar to another is missed.
    """
    starts = np.concatenate(([0], np.cumsum(sizes)))
    names = np.unique(flat, return_inverse=True)[1]
    marked = np.zeros(int(names.max(initial=0)) + 1, np.int64)
    order = np.argsort(ids != hub, kind="stable")
    waiting = np.ones(len(ids), bool)
    edges_a, edges_b, apart = [], [], []
    for root in order:
        if not waiting[root]:
            continue
        waiting[root] = False
        stack = [root]
        reached = [root]
        while stack:
            at = stack.pop()
            # larger sets hold the smaller ones up to the share that may differ
            others = np.flatnonzero(waiting & (100 * np.minimum(sizes, sizes[at]) >= percent * np.maximum(sizes, sizes[at])))
            if not len(others):
                continue
            own = names[starts[at]:starts[at + 1]]
            marked[own] = 1
            lengths = sizes[others]
            ends = np.cumsum(lengths)
            places = np.repeat(starts[others] - ends + lengths, lengths) + np.arange(ends[-1])
            common = np.add.reduceat(marked[names[places]], ends - lengths)
            marked[own] = 0
            new = others[100 * common >= percent * (lengths + sizes[at] - common)]
            waiting[new] = False
            edges_a.append(np.full(len(new), ids[at]))
            edges_b.append(ids[new])
            stack += new.tolist()
            reached += new.tolist()
        if ids[root] != hub:
            apart += ids[reached].tolist()
    none = [np.empty(0, np.int64)]
    return np.concatenate(edges_a + none), np.concatenate(edges_b + none), np.array(apart, np.int64)


def join_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                 percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set has its distinct runs of ``width`` words (fewer words are one run), with A-Z in
    lower case. Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links. Texts that are NULL or without words have no set and link with nothing.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    share = min(1.0, (100 - percent) / 60)
    counted_below = int(-(1 << 63) + share * ((1 << 64) - 1)) if share < 1 else (1 << 63) - 1

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, leading = [], [], []
            for own in shingle_sets(batch.column(1), width):
                sizes.append(len(own))
                names.append(_set_id(own) if len(own) else None)
                leading.append(own[:max(_prefix_length(len(own), percent), int(np.searchsorted(own, counted_below)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), _lists(leading)],
                                             names=["id", "size", "name", "leading"])

    reduced = durable(rows.mapInArrow(reduce, "id long, size long, name long, leading array<long>"))
    filled = reduced.where("name IS NOT NULL")

    # Copies of a set count as one. Shingles of one set only are added up for that set; others keep a row of their own.
    single = F.col("low") == F.col("high")
    tally = durable(
        filled.select("name", F.explode("leading").alias("shingle"))
        .groupBy("shingle").agg(F.min("name").alias("low"), F.max("name").alias("high"), F.count("*").alias("n"))
        .groupBy(F.when(single, F.col("low")).alias("name"), F.when(~single, F.col("shingle")).alias("shingle"))
        .agg(F.max("n").alias("n"), F.count(F.when(F.col("shingle") < counted_below, 1)).alias("alone")))
    shared = tally.where("shingle IS NOT NULL").select("shingle", "n")
    sets = filled.groupBy("name").agg(F.min("id").alias("id"), F.min("size").alias("size"))
    needed = F.col("size") - F.ceil(F.col("size") * percent / F.lit(100)) + 1 - F.coalesce("alone", F.lit(0))
    sets = durable(sets.join(tally.where("name IS NOT NULL").select("name", "alone"), "name", "left")
                   .select("name", "id", "size", needed.cast("int").alias("needed")).where("needed > 0"))

    counted = F.col("shingle") < counted_below
    rarest_first = F.struct(~counted, F.when(counted, F.col("n")), F.col("shingle").alias("shingle"))
    prefixes = (reduced.join(small_side(sets.select("id")), "id", "left_semi").select("name", F.explode("leading").alias("shingle"))
                .join(shared, "shingle").groupBy("name").agg(F.sort_array(F.collect_list(rarest_first)).alias("order"))
                .join(sets, "name").select("name", "id", "size", F.slice("order", 1, F.col("needed"))["shingle"].alias("prefix")))
    prefixes = durable(prefixes.withColumn("group", F.xxhash64("size", "prefix")))

    sent = rows.join(small_side(prefixes.select("id")), "id", "left_semi")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), width))
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(own) for own in found], pa.int64()), _lists(found)], names=["name", "shingles"])

    edges = _linked(_meetings(prefixes), sent.mapInArrow(whole, "name long, shingles array<long>"), percent)
    roots = connected_components(edges).withColumnRenamed("node", "name")
    members = reduced.select("id", "size", "name").join(roots, "name", "left").select("id", "size", F.coalesce("component", "name").alias("root"))
    smallest = members.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "root", "left").select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                                                         F.coalesce("smallest", "id").alias("component_id"))


def _meetings(prefixes: DataFrame) -> DataFrame:
    """(meeting, name, size): sets that have to be compared meet at least once.

    All groups that have a shingle in their prefix meet at the smallest of them. Most shingles of
    near copies lead to the same meeting, so a document takes part in few.
    """
    groups = prefixes.groupBy("group").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    by_shingle = groups.select("group", F.explode("prefix").alias("shingle"))
    place = by_shingle.groupBy("shingle").agg(F.min("group").alias("meeting"), F.count("*").alias("n")).where("n > 1")
    across = by_shingle.join(place, "shingle").select("meeting", "group")
    within = groups.where("members > 1").select(F.col("group").alias("meeting"), "group")
    return durable(across.union(within).distinct().join(prefixes.select("group", "name", "size"), "group").select("meeting", "name", "size"))


def _linked(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect similar sets.

    A large meeting is divided. Its first set goes to every part; a set that a part doesn't connect
    with it goes to every part in a second pass. So any two sets are compared, or connected already.
    """
    leads = meetings.groupBy("meeting").agg(F.min("name").alias("lead"),
                                            F.ceil(F.sum("size") / MEETING_SHINGLES).cast("int").alias("parts"))
    sets = durable(sets)
    divided = durable(meetings.join(leads, "meeting"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        flat = table.column("shingles").combine_chunks()
        flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
        ids = table.column("name").to_numpy()
        a, b, apart = compare_sets(ids, flat.value_lengths().to_numpy().astype(np.int64), flat.flatten().to_numpy(),
                                   table.column("lead")[0].as_py(), percent)
        return pa.table({"meeting": pa.array([key[0].as_py()] * (len(a) + len(apart)), pa.int64()), "a": pa.array(np.concatenate((a, apart))),
                         "b": pa.concat_arrays([pa.array(b), pa.nulls(len(apart), pa.int64())])})

    def hold(rows: DataFrame, everywhere: Column) -> DataFrame:
        part = F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")))
        return durable(rows.withColumn("part", F.explode(part)).join(sets, "name").select("meeting", "part", "lead", "name", "shingles")
                       .groupBy("meeting", "part").applyInArrow(compare, "meeting long, a long, b long"))

    is_lead = F.col("name") == F.col("lead")
    first = hold(divided, is_lead)
    apart = first.where("b IS NULL").select("meeting", F.col("a").alias("name"), F.lit(True).alias("apart")).distinct()
    again = divided.where("parts > 1").join(apart, ["meeting", "name"], "left")
    open_meetings = apart.select("meeting").distinct()
    second = hold(again.join(open_meetings, "meeting", "left_semi"), is_lead | F.coalesce("apart", F.lit(False)))
    return first.union(second).where("b IS NOT NULL").select("a", "b")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return join_similar(spark.read.parquet(f"{tables}/documents.parquet"), width=4, percent=85)
