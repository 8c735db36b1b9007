"""Text quality from a factorisation machine over words, symbols, structure and metadata.

A text is a sparse vector: hashed words and runs of symbols, and the levels of some statistics of its
structure. The machine adds a weight for each feature and, for each pair of them, the product of two short
vectors. By the sum-of-squares identity, all pairs together cost no more than the features themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.decontaminate import BREAKS
from streamlearn.llm.textbytes import Block, break_table, byte_values, span_hashes, text_blocks, words

#: Labelled texts per label that train the model, about, chosen by a hash of the id.
EXAMPLES = 5000
HASH_BITS = 18
#: Statistics of structure, and the levels that each of them and each metadata column is cut into.
STATISTICS, LEVELS = 13, 24
RANK = 8
EPOCHS = 12
BATCH_ROWS = 64
RATE = 0.1
PENALTY = 1e-5

_DIGIT, _UPPER, _SPACE = (~break_table(*r) for r in (((0x00, 0x2F), (0x3A, 0xFF)), ((0x00, 0x40), (0x5B, 0xFF)), ((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))))
_SYMBOL = break_table((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_LINE_ENDS = break_table((0x0A, 0x0A), (0x0D, 0x0D))


class Features(NamedTuple):
    """Sparse rows: entry i is (row, column, value), in order of row; every row has some."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _hashed(block: Block, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of each run between ``breaks``, and the number of runs by text."""
    starts, ends, bounds = words(block, breaks)
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), span_hashes(block.data, starts, ends, byte_values(fold_case=True)), np.diff(bounds)


def text_features(block: Block, metadata: np.ndarray) -> Features:
    """Features of each text and its row of ``metadata`` (numbers, NaN where unknown)."""
    data, bounds = block.data, block.bounds
    size = len(bounds) - 1
    bytes_of = np.maximum(np.diff(bounds), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[bounds]) / bytes_of

    again = np.zeros(len(data), bool)
    again[1:] = (data[1:] == data[:-1]) & _SYMBOL[data[1:]]
    word_text, word, n_words = _hashed(block, BREAKS)
    symbol_text, symbol, n_symbols = _hashed(block, ~_SYMBOL)
    line_text, line, n_lines = _hashed(block, _LINE_ENDS)
    found = [_distinct(word_text, word), _distinct(symbol_text, symbol + np.uint64(1))]
    kinds = np.bincount(found[0][0], minlength=size)
    lines = np.bincount(_distinct(line_text, line)[0], minlength=size)
    shares = [share(_DIGIT[data]), share(_UPPER[data]), share(_SPACE[data]), share(_SYMBOL[data]), share(data > 127), share(again), share(_LINE_ENDS[data]),
              kinds / np.maximum(n_words, 1), lines / np.maximum(n_lines, 1), n_symbols / np.maximum(n_words + n_symbols, 1)]
    amounts = [np.diff(bounds), n_words, n_lines, *metadata.T]
    # Square roots tell small shares apart, logarithms amounts; level 0 is an unknown amount.
    levels = [1 + np.sqrt(s) * (LEVELS - 2) for s in shares] + [np.nan_to_num(1 + np.log2(1 + np.maximum(a, 0)), posinf=LEVELS) for a in amounts]
    level = np.clip(np.array(levels), 0, LEVELS - 1).astype(np.int64)
    columns = (1 << HASH_BITS) + np.arange(len(level))[:, None] * LEVELS + level
    rows = np.concatenate([*[f[0] for f in found], np.tile(np.arange(size), len(level))])
    columns = np.concatenate([*[(f[1] >> np.uint64(64 - HASH_BITS)).astype(np.int64) for f in found], columns.ravel()])
    # Words and symbols of a text together weigh as much as a text of one word.
    lengths = [np.sqrt(np.maximum(np.bincount(f[0], minlength=size), 1)) for f in found]
    values = np.concatenate([*[1 / n[f[0]] for f, n in zip(found, lengths)], np.full(size * len(level), 0.5)])
    order = np.argsort(rows, kind="stable")
    return Features(rows[order], columns[order], values[order], size)


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray  # one per column
    factors: np.ndarray  # a vector of RANK per column
    metadata: tuple[str, ...]


def raw_scores(model: QualityModel, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each row, and its sum of factors."""
    if not features.size:
        return np.empty(0), np.empty((0, model.factors.shape[1]))
    heads = np.searchsorted(features.rows, np.arange(features.size))
    scaled = model.factors[features.columns] * features.values[:, None]
    total = np.add.reduceat(scaled, heads)
    linear = np.add.reduceat(model.weights[features.columns] * features.values, heads)
    pairs = ((total ** 2).sum(1) - np.add.reduceat((scaled ** 2).sum(1), heads)) / 2
    return model.bias + linear + pairs, total


def fit_machine(features: Features, labels: np.ndarray, weights: np.ndarray, metadata: tuple[str, ...]) -> QualityModel:
    """Logistic regression with pairwise factors, by AdaGrad over small batches in a fixed random order."""
    draw = np.random.default_rng(7)
    columns = (1 << HASH_BITS) + (STATISTICS + len(metadata)) * LEVELS
    # A feature and its factors share a row: column 0 is its weight.
    table = draw.normal(0, 0.05, (columns, RANK + 1))
    table[:, 0] = 0
    steps = np.full((columns, RANK + 1), 1e-2)
    share = np.average(labels, weights=weights)
    bias = float(np.log(share / (1 - share)))
    edges = np.searchsorted(features.rows, np.arange(features.size + 1))
    for _ in range(EPOCHS):
        order = draw.permutation(features.size)
        for first in range(0, features.size, BATCH_ROWS):
            rows = order[first:first + BATCH_ROWS]
            sizes = edges[rows + 1] - edges[rows]
            own = np.repeat(np.arange(len(rows)), sizes)
            entry = np.arange(sizes.sum()) + np.repeat(edges[rows] - np.cumsum(sizes) + sizes, sizes)
            column, value = features.columns[entry], features.values[entry]
            raw, total = raw_scores(QualityModel(bias, table[:, 0], table[:, 1:], metadata), Features(own, column, value, len(rows)))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) * weights[rows]
            slope = np.empty((len(entry), RANK + 1))
            slope[:, 0] = value
            slope[:, 1:] = value[:, None] * total[own] - table[column, 1:] * (value ** 2)[:, None]
            slope *= error[own][:, None]
            used, place = np.unique(column, return_inverse=True)
            summed = np.stack([np.bincount(place, slope[:, k], len(used)) for k in range(RANK + 1)], 1) + PENALTY * table[used]
            steps[used] += summed ** 2
            table[used] -= RATE * summed / np.sqrt(steps[used])
            bias -= RATE * float(error.mean())
    return QualityModel(bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32), metadata)


def _numbers(batch: pa.RecordBatch, first: int, block: Block) -> np.ndarray:
    """Metadata of the texts of a block, one row each."""
    columns = [c.slice(block.first, block.last - block.first).fill_null(float("nan")).to_numpy(zero_copy_only=False) for c in batch.columns[first:]]
    return np.stack(columns, 1) if columns else np.empty((block.last - block.first, 0))


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                  metadata: Sequence[str] = (), examples: int = EXAMPLES) -> QualityModel:
    """Fit the machine to labelled documents (label 1 or 0), at most about ``examples`` of each label.

    ``metadata`` names numeric columns that count as features. Rows with a NULL label are left out; where a document
    has several labels, the highest holds. With one label only, every text gets that label's score.
    """
    marked = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    sizes = dict(marked.groupBy("label").count().collect())
    draw = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1_000_000))
    rate = {label: min(1_000_000, -(-1_000_000 * examples // n)) for label, n in sizes.items()}
    chosen = marked.where(draw < F.when(F.col("label") == 1, rate.get(1, 0)).otherwise(rate.get(0, 0)))
    sample = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)])
              .join(F.broadcast(chosen), "id").select(F.xxhash64("id").alias("turn"), "label", "text", *[f"m{i}" for i in range(len(metadata))]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found = text_features(block, _numbers(batch, 3, block))
                edges = pa.array(np.searchsorted(found.rows, np.arange(found.size + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (found.columns.astype(np.int32), found.values.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([*[batch.column(i)[block.first:block.last] for i in range(2)], *lists], names=["turn", "label", "columns", "values"])

    rows = sample.mapInArrow(describe, "turn long, label int, columns array<int>, values array<float>").toArrow().combine_chunks()
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("turn", "ascending"), ("label", "ascending")]))
    label = rows["label"].to_numpy().astype(float)
    if len(set(label)) < 2:
        columns = (1 << HASH_BITS) + (STATISTICS + len(metadata)) * LEVELS
        known = 0.0 if not len(label) else 30.0 * (2 * label[0] - 1)
        return QualityModel(known, np.zeros(columns, np.float32), np.zeros((columns, RANK), np.float32), tuple(metadata))
    owner = np.repeat(np.arange(len(label)), pc.list_value_length(rows["columns"]).to_numpy())
    features = Features(owner, pc.list_flatten(rows["columns"]).to_numpy(), pc.list_flatten(rows["values"]).to_numpy().astype(float), len(label))
    # Each example stands for its share of all labelled documents.
    weight = np.where(label == 1, sizes[1] / (label == 1).sum(), sizes[0] / (label == 0).sum())
    return fit_machine(features, label, weight / weight.mean(), tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``score``): the probability that each whole text is of good quality, one row per input row.

    NULL counts as an empty text, which is scored by its structure and metadata alone; NULL metadata is a level of its own.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(model.metadata)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.empty(0), *[raw_scores(sent.value, text_features(block, _numbers(batch, 2, block)))[0] for block in text_blocks(batch.column(1))]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(raw), -30, 30))))], names=["id", "score"])

    scored = chosen.mapInArrow(score, f"id {chosen.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labelled four fifths whose id hash doesn't hold them out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn_quality(documents, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out), metadata=["n_chars"])
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
