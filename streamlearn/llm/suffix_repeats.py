"""Exact repeated substrings of a corpus through enhanced suffix arrays.

Texts that share a string of some length also share a 32-byte anchor inside it: the one with the
lowest hash. Documents meet where they have an anchor in common and bring the text around it. Each
meeting builds a suffix array with common-prefix lengths, scans it with a stack for the intervals of
the common-prefix tree, and keeps those whose occurrences differ in the byte before: the maximal
repeats, each with all its occurrences.

An anchor can be so frequent that the text around it is too much for one suffix array. There, the strings
around it are told apart by their hashes, and the first place of each is found by an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.components import durable
from streamlearn.llm.occurrences import SENT_IDS, later_copies, small_side, with_first
from streamlearn.llm.spans import merged_spans
from streamlearn.llm.textbytes import Block, byte_values, mix, span_hashes, text_blocks

LEAST_BYTES = 100
ANCHOR_BYTES = 32
#: A meeting holds about this many bytes of text; the anchors of a larger one are dealt to several.
MEETING_BYTES = 2 << 20
_PLACE = np.uint64((1 << 24) - 1)
_PACKED = 7
#: Part of the anchors that are too frequent to meet.
_CROWDED = -1


def anchors(block: Block, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position in it and hash of the lowest 32-byte string of every ``least``-byte string."""
    size = len(block.data)
    none = np.empty(0, np.int64)
    if size < least:
        return none, none, none
    hashes = byte_values()[block.data]
    step = 1
    while step < ANCHOR_BYTES:
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
        step *= 2
    hashes = mix(hashes)
    places = _PLACE if size <= int(_PLACE) else np.uint64((1 << size.bit_length()) - 1)
    lowest = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    span, width = least - ANCHOR_BYTES + 1, 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))[:len(lowest)]
    inside = np.arange(len(lowest)) + least <= block.bounds[text + 1]
    at = (lowest[inside] & places).astype(np.int64)
    at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
    text = text[at] if len(at) and at[-1] < len(text) else np.searchsorted(block.bounds, at, side="right") - 1
    return text, at - block.bounds[text], hashes[at].view(np.int64)


def suffix_order(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of symbols from 1 to 511, and the ranks by the first 7, 14, 28, ... symbols.

    Suffixes are told apart by their first ``longest`` symbols at least, and not always by later ones.
    """
    size = len(symbols)
    padded = np.concatenate((symbols, np.zeros(_PACKED, np.int64)))
    keys = np.zeros(size, np.int64)
    for step in range(_PACKED):
        keys = keys << 9 | padded[step:step + size]
    order = np.argsort(keys)
    ordered = keys[order]
    heads = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(size), 0))
    levels, reach = [rank.astype(np.int32)], _PACKED
    while True:
        single = heads & np.append(heads[1:], True)
        rows = np.flatnonzero(~single)  # only suffixes that share a rank are sorted on
        if not len(rows) or reach >= longest:
            return order, levels
        suffixes = order[rows]
        ahead = np.where(suffixes + reach < size, rank[np.minimum(suffixes + reach, size - 1)] + 1, 0)
        keys = rank[suffixes] << 32 | ahead
        within = np.argsort(keys)
        order[rows] = suffixes[within]
        ordered = keys[within]
        heads[rows] = np.append(True, ordered[1:] != ordered[:-1])
        starts = np.maximum.accumulate(np.where(heads[rows], rows, 0))
        rank = rank.copy()
        rank[order[rows]] = starts
        levels.append(rank.astype(np.int32))
        reach *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, levels: list[np.ndarray], left: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix has in common with the one before it in the order.

    ``left`` is how far each suffix may go: to the end of its fragment. Less than 7 counts as 0.
    """
    size = len(order)
    lengths = np.zeros(size, np.int64)
    rows = np.flatnonzero(np.append(False, levels[0][order[1:]] == levels[0][order[:-1]]))
    a, b, far = order[rows - 1], order[rows], np.zeros(len(rows), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        i, j = a + far, b + far
        open_ = (i < size) & (j < size)
        same = np.zeros(len(rows), bool)
        same[open_] = ranks[i[open_]] == ranks[j[open_]]
        far[same] += _PACKED << level
    for _ in range(_PACKED - 1):
        i, j = a + far, b + far
        open_ = np.flatnonzero((i < size) & (j < size))
        open_ = open_[symbols[i[open_]] == symbols[j[open_]]]
        going = np.zeros(len(rows), bool)
        going[open_] = True
        if not len(open_):
            break
        far[going] += 1
    lengths[rows] = np.minimum(far, np.minimum(left[a], left[b]))
    return lengths


def repeat_intervals(prefixes: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(first row, last row, length) of every maximal repeat of at least ``least`` symbols.

    ``before`` has the symbol in front of each suffix, in suffix order; 0 stands for none and differs
    from all. Runs in which it never differs have no maximal repeat and are passed over.
    """
    long = prefixes >= least
    diverse = np.append(False, (before[1:] != before[:-1]) | (before[1:] == 0)) & long
    marks = np.cumsum(diverse)
    first = np.flatnonzero(long & ~np.append(False, long[:-1]))
    last = np.flatnonzero(long & ~np.append(long[1:], False))
    some = marks[last] > marks[first] - diverse[first]
    pair = some & (first == last)
    yield from zip((first[pair] - 1).tolist(), first[pair].tolist(), prefixes[first[pair]].tolist())
    for start, end in zip(first[some & ~pair].tolist(), last[some & ~pair].tolist()):
        stack: list[tuple[int, int]] = []  # (length, first row) of the intervals that are open
        for row, length in enumerate([*prefixes[start:end + 1].tolist(), 0], start):
            opened = row - 1
            while stack and stack[-1][0] > length:
                reach, opened = stack.pop()
                if marks[row - 1] > marks[opened]:
                    yield opened, row - 1, reach
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, opened))


def repeats(fragments: list[np.ndarray], least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Maximal repeats in some byte strings: positions in their concatenation with one symbol between, and length."""
    sizes = np.array([len(f) + 1 for f in fragments])
    ends = np.cumsum(sizes)
    symbols = np.ones(ends[-1], np.int64)  # 1 ends a fragment, bytes are from 2, and 0 lies behind the end
    for fragment, end in zip(fragments, ends.tolist()):
        symbols[end - 1 - len(fragment):end - 1] = fragment
        symbols[end - 1 - len(fragment):end - 1] += 2
    left = np.repeat(ends - 1, sizes) - np.arange(ends[-1])
    order, levels = suffix_order(symbols, int(sizes.max()))
    prefixes = common_prefixes(symbols, order, levels, left)
    for low, high, length in repeat_intervals(prefixes, np.append(1, symbols)[order] - 1, least):
        yield order[low:high + 1], length


def covered(fragments: list[np.ndarray], least: int) -> list[np.ndarray]:
    """For every fragment, which bytes lie in a repeat that also occurs earlier, in the order given."""
    depth = np.zeros(sum(len(f) + 1 for f in fragments) + 1, np.int64)
    for places, length in repeats(fragments, least):
        later = places[places != places.min()]
        depth[later] += 1  # the places of one repeat are distinct
        np.subtract.at(depth, later + length, 1)
    inside = np.cumsum(depth)[:-1] > 0
    return np.split(inside, np.cumsum([len(f) + 1 for f in fragments])[:-1])


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _anchor_rows(texts: DataFrame, least: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                text, at, hashes = anchors(block, least)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids[block.first:block.last][text]), pa.array(at)],
                                                 names=["anchor", "id", "at"])

    return texts.mapInArrow(find, "anchor long, id long, at long")


def _shared(found: DataFrame) -> DataFrame:
    """Anchors that occur more than once; they meet at the document that has the first occurrence."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, firsts, places in with_first(batches):
            again = np.concatenate((firsts[places == 1], rows[places > 0]))  # the first one comes with the second
            hosts = np.concatenate((firsts[places == 1], firsts[places > 0]))[:, 1]
            yield pa.RecordBatch.from_arrays([pa.array(hosts), *[pa.array(again[:, i].copy()) for i in range(3)]], names=["host", "anchor", "id", "at"])

    return found.repartition("anchor").sortWithinPartitions("anchor", "id", "at").mapInArrow(keep, "host long, anchor long, id long, at long")


def _crowded_spans(visited: DataFrame, least: int) -> DataFrame:
    """(id, start, end) of what repeats an earlier string around the anchors of part ``_CROWDED``, however many there are.

    Every ``least``-byte string with such an anchor inside counts. Tasks reduce equal strings to one row, and
    look up the first place of those that repeat, ``SENT_IDS`` of them at a time.
    """
    here = F.transform(F.filter("visits", lambda v: v["part"] == _CROWDED), lambda v: v["at"])
    visited = visited.where(F.exists("visits", lambda v: v["part"] == _CROWDED)).select("id", "text", F.array_sort(here).alias("visits"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            at, edges = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            for block in text_blocks(batch.column(1)):
                text = np.repeat(np.arange(block.last - block.first), np.diff(edges[block.first:block.last + 1]))
                anchor = at[edges[block.first]:edges[block.last]]
                first = block.bounds[text] + np.maximum(anchor - (least - ANCHOR_BYTES), 0)
                last = np.minimum(block.bounds[text] + anchor, block.bounds[text + 1] - least)
                open_ = np.zeros(len(block.data) + 1, np.int64)
                np.add.at(open_, first, 1)
                np.subtract.at(open_, last + 1, 1)
                start = np.flatnonzero(np.cumsum(open_)[:-1] > 0)
                owner = np.searchsorted(block.bounds, start, side="right") - 1
                yield (span_hashes(block.data, start, start + least, byte_values()).view(np.int64), ids[block.first:block.last][owner],
                       start - block.bounds[owner])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, starts in strings(batches):
            order = np.lexsort((starts, ids, hashes))
            heads = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(order) else order
            rows = order[heads]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[rows]), pa.array(ids[rows]), pa.array(starts[rows]), pa.array(np.diff(np.append(heads, len(order))))],
                                             names=["hash", "id", "start", "n"])

    firsts = durable(visited.mapInArrow(count, "hash long, id long, start long, n long").groupBy("hash")
                     .agg(F.min(F.struct("id", "start")).alias("first"), F.sum("n").alias("n")).where("n > 1").select("hash", "first.*"))

    def later(part: int, parts: int) -> DataFrame:
        known = firsts.where(F.pmod("hash", F.lit(parts)) == part).toArrow().sort_by("hash")
        sent = visited.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("hash", "id", "start")])

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, first_id, first_start = sent.value
            for hashes, ids, starts in strings(batches):
                place = np.minimum(np.searchsorted(names, hashes), max(len(names) - 1, 0))
                hit = np.flatnonzero(names[place] == hashes) if len(names) else np.empty(0, np.int64)
                hit = hit[(first_id[place[hit]] != ids[hit]) | (first_start[place[hit]] != starts[hit])]
                owner, start = ids[hit], starts[hit]
                heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + least))) if len(hit) else hit
                tails = np.append(heads[1:], len(hit))[:len(heads)] - 1
                yield pa.RecordBatch.from_arrays([pa.array(owner[heads]), pa.array(start[heads]), pa.array(start[tails] + least)], names=["id", "start", "end"])

        return visited.mapInArrow(look_up, "id long, start long, end long")

    parts = max(1, -(-firsts.count() // SENT_IDS))
    return reduce(DataFrame.union, [later(part, parts) for part in range(parts)])


def repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = LEAST_BYTES) -> DataFrame:
    """(id, spans): the bytes of every document that lie in a string of ``least`` bytes that starts earlier, too.

    Earlier means in a document with a smaller id, or further left in the same one; ids must be
    distinct. ``spans`` are merged (start, end) byte offsets in order. Documents without any are left
    out, as are NULL texts and texts shorter than ``least``. ``least`` must be above 32.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.where(F.octet_length("text") >= least)
    copies = durable(later_copies(rows))
    texts = rows.join(small_side(copies.select("id")), "id", "left_anti")

    shared = durable(_shared(_anchor_rows(texts, least)))
    reach = 2 * (least - ANCHOR_BYTES)
    frequent = shared.groupBy("anchor").count().where(F.col("count") * (reach + ANCHOR_BYTES) > MEETING_BYTES).select("anchor", F.lit(_CROWDED).alias("crowded"))
    parts = shared.groupBy("host").agg(F.ceil(F.count("*") * reach / F.lit(MEETING_BYTES)).cast("int").alias("parts"))
    part = F.coalesce("crowded", F.pmod(F.xxhash64("anchor"), F.col("parts")).cast("int"))
    visits = (shared.join(small_side(durable(frequent)), "anchor", "left").join(parts, "host").withColumn("part", part)
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("host", "part", "at"))).alias("visits")))
    visits = durable(visits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            fields = [lists.flatten().field(i).to_numpy() for i in range(3)]
            edges = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            out: tuple[list, ...] = ([], [], [], [], [])
            size = 0
            for block in text_blocks(batch.column(1)):
                for row in range(block.first, block.last):
                    a, b = block.bounds[row - block.first:row - block.first + 2]
                    host, part, at = (f[edges[row]:edges[row + 1]] for f in fields)
                    met = part != _CROWDED
                    if not met.any():
                        continue
                    host, part, at = host[met], part[met], at[met]
                    start = np.maximum(at - (least - ANCHOR_BYTES), 0)
                    end = np.minimum(at + least, b - a)
                    new = np.concatenate(([True], (host[1:] != host[:-1]) | (part[1:] != part[:-1]) | (start[1:] > end[:-1])))
                    opens = np.flatnonzero(new)
                    closes = np.append(opens[1:], len(new)) - 1
                    for i, j in zip(opens.tolist(), closes.tolist()):
                        piece = block.data[a + start[i]:a + end[j]].tobytes()
                        for values, value in zip(out, (host[i], part[i], batch.column(0)[row].as_py(), start[i], piece)):
                            values.append(value)
                        size += len(piece)
                    if size > MEETING_BYTES:
                        yield _pieces(out)
                        out, size = ([], [], [], [], []), 0
            yield _pieces(out)

    wanted = texts.join(small_side(visits.select("id")), "id", "left_semi").join(visits, "id").select("id", "text", "visits")
    pieces = wanted.mapInArrow(cut, "host long, part int, id long, start long, piece binary")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
        inside = covered([np.frombuffer(piece.as_py(), np.uint8) for piece in table.column("piece")], least)
        runs = [_runs(one) for one in inside]
        counts = [len(opens) for opens, _ in runs]
        shift = np.repeat(starts, counts)
        return pa.table({"id": np.repeat(ids, counts), "start": np.concatenate([r[0] for r in runs]) + shift,
                         "end": np.concatenate([r[1] for r in runs]) + shift})

    found = pieces.groupBy("host", "part").applyInArrow(compare, "id long, start long, end long")
    whole = copies.select("id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    return merged_spans(found.union(_crowded_spans(wanted, least)).union(whole), "id").withColumnRenamed("id", id_column)


def _pieces(out: tuple[list, ...]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out, kinds)], names=["host", "part", "id", "start", "piece"])


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once each string of 100 bytes is kept only where it starts first."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    spans = durable(repeated_spans(documents))
    ids = small_side(spans.select("doc_id"))
    cut = documents.join(ids, "doc_id", "left_semi").join(spans, "doc_id")
    untouched = documents.join(ids, "doc_id", "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    spans_or_none = F.coalesce("spans", F.array())
    size = F.octet_length(raw).cast("long")
    opens = F.concat(F.transform("spans", lambda s: s["start"]), F.array(size))
    closes = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    kept = F.aggregate(F.arrays_zip(closes.alias("a"), opens.alias("b")), F.lit(b""),
                       lambda sofar, gap: F.concat(sofar, F.substring(raw, gap["a"] + 1, gap["b"] - gap["a"])))
    removed = F.aggregate(spans_or_none, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "text", "spans").union(untouched).select(
        "doc_id", size.alias("n_bytes"), removed.alias("n_removed"), F.size(spans_or_none).cast("long").alias("n_spans"),
        F.sha2(F.when(F.col("spans").isNull(), raw).otherwise(kept), 256).alias("kept_sha256"))
