"""Find and remove passages of benchmark texts in training documents with full-text indexes.

Each shard of the documents (a block of whole texts inside a task) becomes an FM-index over words:
suffix array, Burrows-Wheeler transform and a wavelet matrix that answers rank queries. All
benchmark phrases are looked up at once by backward search; occurrences are located by walking to
sampled suffix positions. Words that no benchmark text has can't be part of an occurrence, so they
only separate the runs that are indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.spans import without_spans
from streamlearn.llm.textbytes import Block, break_table, byte_values, span_hashes, text_blocks, words

PHRASE_WORDS = 10
#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
BREAKS = break_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
BREAKS[65:91] = False  # A-Z count as a-z
SHARD_BYTES = 2 << 20
#: Benchmarks are looked up in parts of about this many bytes, each sent to the tasks in turn.
PART_BYTES = 16 << 20
SAMPLE = 8
_END, _BREAK, _FIRST = 0, 1, 2

_FOUND = ("struct<n_words: long, n_hit: long, items: array<string>, "
          "spans: array<struct<start: long, end: long>>, hits: binary>")
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("hits", pa.binary())])


class Phrases(NamedTuple):
    """Benchmark items as runs of symbols; item i has words ``bounds[i]`` to ``bounds[i+1]``."""

    vocabulary: np.ndarray  # sorted word hashes; symbol = place + _FIRST
    symbols: np.ndarray
    bounds: np.ndarray
    items: np.ndarray       # place of each item's id in ``item_ids``
    item_ids: np.ndarray    # distinct, in string order


def _symbols(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Symbol of each word, or ``_BREAK`` for one that is not in the vocabulary."""
    if not len(vocabulary):
        return np.full(len(hashes), _BREAK, np.int64)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == hashes, place + _FIRST, _BREAK)


def make_phrases(items: pa.Table) -> Phrases:
    """From a table of item id (string) and text."""
    items = items.combine_chunks().sort_by(items.column_names[0])
    texts = pa.concat_arrays(items.column(1).chunks) if items.num_rows else pa.array([], pa.string())
    hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in text_blocks(texts):
        starts, ends, bounds = words(block, BREAKS)
        hashes.append(span_hashes(block.data, starts, ends, byte_values(fold_case=True)))
        counts.append(np.diff(bounds))
    vocabulary = np.unique(np.concatenate(hashes))
    ids = items.column(0).to_pylist()
    distinct = list(dict.fromkeys(ids))  # rows may repeat an id
    number = {item: i for i, item in enumerate(distinct)}
    return Phrases(vocabulary, _symbols(vocabulary, np.concatenate(hashes)), np.cumsum(np.concatenate(counts)),
                   np.array([number[x] for x in ids], np.int64), np.array(distinct, dtype=object))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling. The last symbol must be unique."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step, size = 1, len(symbols)
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[:size - step] = rank[step:] + 1
        keys = rank * (size + 1) + ahead
        order = np.argsort(keys, kind="stable")
        changes = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        rank[order] = changes
        if changes[-1] == size - 1:
            return order
        step *= 2


class ShardIndex:
    """FM-index of a sequence of symbols that ends in ``_END``."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.sampled = order % SAMPLE == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.levels = []
        row = self.last
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~ones)))))
            row = np.concatenate((row[~ones], row[ones]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end, level by level."""
        starts, size = np.zeros(len(ends), np.int64), len(self.last)
        for bit, zeros in self.levels:
            ones = (symbols >> bit & 1).astype(bool)
            starts = np.where(ones, zeros[size] + starts - zeros[starts], zeros[starts])
            ends = np.where(ones, zeros[size] + ends - zeros[ends], zeros[ends])
        return ends - starts

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row intervals of the suffixes that begin with each phrase, searched from its last word."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[live, column]
            inside = symbols < len(self.before) - 1
            low[live[~inside]] = high[live[~inside]] = 0
            live, symbols = live[inside], symbols[inside]
            low[live] = self.before[symbols] + self.rank(symbols, low[live])
            high[live] = self.before[symbols] + self.rank(symbols, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk back through the text until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        away = np.flatnonzero(~self.sampled[rows])
        while len(away):
            symbols = self.last[rows[away]]
            rows[away] = self.before[symbols] + self.rank(symbols, rows[away])
            steps[away] += 1
            away = away[~self.sampled[rows[away]]]
        return self.samples[self.sample_rank[rows]] + steps


def _windows(phrases: Phrases, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Items and phrases by phrase length: every run of ``width`` words, or a shorter item as a whole."""
    counts = np.diff(phrases.bounds)
    for length in np.unique(np.minimum(counts[counts > 0], width)):
        own = np.flatnonzero(counts >= width if length == width else counts == length)
        made = counts[own] - length + 1
        starts = np.repeat(phrases.bounds[own] - np.concatenate(([0], np.cumsum(made)[:-1])), made) + np.arange(made.sum())
        for part in range(0, len(starts), 1 << 17):
            chosen = starts[part:part + (1 << 17)]
            yield np.repeat(own, made)[part:part + (1 << 17)], phrases.symbols[chosen[:, None] + np.arange(length)]


def find_in_shard(phrases: Phrases, symbols: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Occurrences as rows of (first word, number of words, item). Texts are given by ``bounds``."""
    none = np.empty((0, 3), np.int64)
    counts = np.diff(phrases.bounds)
    if not len(symbols) or not (counts > 0).any():
        return none
    shortest = min(width, int(counts[counts > 0].min()))
    split = symbols == _BREAK
    begins = np.zeros(len(symbols) + 1, bool)
    begins[bounds] = True
    edge = begins[:-1] | split
    edge[1:] |= split[:-1]
    first = np.flatnonzero(edge)
    sizes = np.diff(np.append(first, len(symbols)))
    long = (sizes >= shortest) & ~split[first]
    first, sizes = first[long], sizes[long]
    if not len(first):
        return none
    # the runs, each with a break behind it, and where in the shard every symbol comes from
    ends = np.cumsum(sizes + 1)
    origin = np.repeat(first - (ends - sizes - 1), sizes + 1) + np.arange(ends[-1])
    text = symbols[np.minimum(origin, len(symbols) - 1)]
    text[ends - 1] = _BREAK
    index = ShardIndex(np.append(text, _END))
    found = [none]
    for items, windows in _windows(phrases, width):
        low, high = index.search(windows)
        hits = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(hits)[:-1])), hits) + np.arange(hits.sum())
        at = origin[index.locate(rows)]
        found.append(np.column_stack((at, np.full(len(at), windows.shape[1]), np.repeat(items, hits))))
    return np.concatenate(found)


def _lists(owners: np.ndarray, values: pa.Array, size: int) -> pa.Array:
    offsets = np.searchsorted(owners, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _scan(phrases: Phrases, block: Block, width: int, earlier: pa.Array | None) -> pa.Array:
    """What a block's texts share with the phrases, added to what earlier parts have found."""
    starts, ends, bounds = words(block, BREAKS)
    symbols = _symbols(phrases.vocabulary, span_hashes(block.data, starts, ends, byte_values(fold_case=True)))
    found = find_in_shard(phrases, symbols, bounds, width)
    size = len(bounds) - 1
    depth = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(depth, found[:, 0], 1)
    np.add.at(depth, found[:, 0] + found[:, 1], -1)
    hit = np.cumsum(depth)[:-1] > 0
    pairs = np.unique(np.column_stack((np.searchsorted(bounds, found[:, 0], side="right") - 1, phrases.items[found[:, 2]])), axis=0)
    owners, items = pairs[:, 0], phrases.item_ids[pairs[:, 1]]
    if earlier is not None:
        more = [(i, item) for i, row in enumerate(earlier) if row["n_hit"].as_py() for item in row["items"].as_py()]
        for i, row in enumerate(earlier):
            if row["n_hit"].as_py():
                a, b = bounds[i:i + 2]
                hit[a:b] |= np.unpackbits(np.frombuffer(row["hits"].as_py(), np.uint8), count=b - a).astype(bool)
        both = sorted({*zip(owners.tolist(), items.tolist()), *more}, key=lambda x: (x[0], x[1] or ""))
        owners, items = np.array([x[0] for x in both], np.int64), np.array([x[1] for x in both], dtype=object)
    named = np.array([x is not None for x in items], bool)
    owners, items = owners[named], items[named]
    last = np.zeros(len(hit) + 1, bool)
    last[bounds] = True
    opens = np.flatnonzero(hit & (last[:-1] | ~np.append(False, hit[:-1])))
    closes = np.flatnonzero(hit & (last[1:] | ~np.append(hit[1:], False)))
    text = np.searchsorted(bounds, opens, side="right") - 1
    offsets = block.bounds[text]
    spans = pa.StructArray.from_arrays([pa.array(starts[opens] - offsets), pa.array(ends[closes] - offsets)], ["start", "end"])
    n_hit = np.diff(np.concatenate(([0], np.cumsum(hit)))[bounds])
    bits = [np.packbits(hit[bounds[i]:bounds[i + 1]]).tobytes() if n else b"" for i, n in enumerate(n_hit)]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), pa.array(n_hit), _lists(owners, pa.array(items.tolist(), pa.string()), size),
         _lists(text, spans, size), pa.array(bits, pa.binary())], fields=list(_FOUND_ARROW))


def find_phrases(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                 item_text: str = "text", width: int = PHRASE_WORDS) -> tuple[DataFrame, str]:
    """Add what each document shares with the benchmark as one struct column; returns its name, too.

    A phrase is ``width`` consecutive words of an item; a shorter item is one phrase. The struct has
    ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (distinct ids as strings, sorted),
    and ``spans`` (merged runs of such words as byte offsets). Empty and NULL texts have no words and
    match nothing, as do all texts if the benchmark is empty. Every input row gives one row. A large
    benchmark is looked up in parts, so that what is sent to the tasks keeps its size.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    items = items.where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    name = "phrases"
    while name in documents.columns:
        name += "_"
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    place = documents.columns.index(text_column)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        phrases = documents.sparkSession.sparkContext.broadcast(make_phrases(own.toArrow()))

        def scan(batches: Iterator[pa.RecordBatch], phrases=phrases, again=part > 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = batch.columns[:-1] if again else batch.columns
                earlier = batch.column(batch.num_columns - 1) if again else None
                found = [_scan(phrases.value, block, width, earlier[block.first:block.last] if again else None)
                         for block in text_blocks(batch.column(place), SHARD_BYTES)]
                found = pa.concat_arrays(found) if found else pa.array([], _FOUND_ARROW)
                yield pa.RecordBatch.from_arrays([*columns, found], names=[*batch.schema.names[:len(columns)], name])

        documents = documents.mapInArrow(scan, f"{types}, `{name}` {_FOUND}")
    return documents, name


def remove_phrases(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents without the passages that they share with the benchmark; columns stay as they are."""
    found, name = find_phrases(documents, benchmark, text_column)
    cleaned = without_spans(F.col(text_column), F.col(name)["spans"])
    return found.withColumn(text_column, cleaned).select(*[F.col(f"`{c}`") for c in documents.columns])


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark phrases and whose phrases they are."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found, name = find_phrases(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    of = F.col(name)
    return found.select(
        "doc_id", of["n_words"].alias("n_words"), of["n_hit"].alias("n_hit"),
        F.size(of["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(of["items"], ","), 256).alias("items_sha256"),
        (of["n_hit"] > 0).alias("contaminated"), of["spans"].alias("spans"))
