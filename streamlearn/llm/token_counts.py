"""Token counts of whole texts under a byte-fallback BPE model, with the merges run on arrays.

Texts are cut into fragments that no merge can cross, each distinct fragment of a block is
merged once, and its count is added up per text. All fragments are held as one ragged array of
symbols. In every round each fragment merges its lowest-rank pair (the leftmost of equals), all
fragments at the same time, until none has a pair left; the surviving symbols are the tokens.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.textbytes import Block, byte_values, span_hashes, text_blocks

SPACE = 0x20
#: The model writes a space as this character.
SPACE_MARK = "▁"
#: Fragments with more symbols than this are merged one by one, with a heap, in the same order.
LONG_FRAGMENT = 2048
BLOCK_BYTES = 4 << 20
CONTEXT_TOKENS = 4096

_NONE = np.int64(np.iinfo(np.int64).max)


class MergeTable(NamedTuple):
    """A BPE model as arrays. Symbols are numbered; ``cost`` is how many tokens one of them is."""

    of_char: np.ndarray     # code point -> symbol, or -1
    cost: np.ndarray
    pairs: np.ndarray       # sorted: left symbol << 32 | right symbol
    ranks: np.ndarray
    merged: np.ndarray
    joins: np.ndarray       # byte << 8 | next byte -> whether some piece has the two side by side


def load_merges(model_file: str) -> MergeTable:
    """Read a sentencepiece BPE model with byte fallback and no text normalisation."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if (not model.trainer_spec.byte_fallback or model.trainer_spec.model_type != proto.TrainerSpec.BPE
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
        raise ValueError(f"{model_file} is not a byte-fallback BPE model over unnormalised text")
    normal = proto.ModelProto.SentencePiece.NORMAL
    scores = {p.piece.replace(SPACE_MARK, " "): p.score for p in model.pieces if p.type == normal}
    symbols = {piece: number for number, piece in enumerate(scores)}
    for char in {c for piece in scores for c in piece} - set(symbols):
        symbols[char] = len(symbols)
    cost = np.array([1 if s in scores else len(s.encode()) for s in symbols], np.int64)
    of_char = np.full(0x110000, -1, np.int32)
    joins = np.zeros(1 << 16, bool)
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    found = []
    for piece, score in scores.items():
        raw = np.frombuffer(piece.encode(), np.uint8).astype(np.int64)
        joins[raw[:-1] << 8 | raw[1:]] = True
        for cut in range(1, len(piece)):
            left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
            if left is not None and right is not None:
                found.append((left << 32 | right, order[score], symbols[piece]))
    for symbol, number in symbols.items():
        if len(symbol) == 1:
            of_char[ord(symbol)] = number
    pairs, ranks, merged = np.array(sorted(found), np.int64).reshape(-1, 3).T
    joins.reshape(256, 256)[:, 0x80:0xC0] = True  # never cut inside a character
    return MergeTable(of_char, cost, pairs.copy(), ranks.copy(), merged.astype(np.int32), joins)


def _look_up(table: MergeTable, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each pair (``_NONE`` if it can't merge) and its place in the table."""
    keys = left.astype(np.int64) << 32 | right
    place = np.minimum(np.searchsorted(table.pairs, keys), len(table.pairs) - 1)
    known = (left >= 0) & (right >= 0) & (table.pairs[place] == keys)
    return np.where(known, table.ranks[place], _NONE), place


def _merge_long(table: MergeTable, symbols: list[int]) -> int:
    """Tokens of one long fragment: the same merges in the same order, found through a heap."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    ranks, place = _look_up(table, np.array(symbols[:-1]), np.array(symbols[1:]))
    heap = [(int(r), i, symbols[i], symbols[i + 1], int(p)) for i, (r, p) in enumerate(zip(ranks, place)) if r != _NONE]
    heapq.heapify(heap)

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(symbols):
            a, b = symbols[i], symbols[after[i]]
            rank, at = _look_up(table, np.array([a]), np.array([b]))
            if rank[0] != _NONE:
                heapq.heappush(heap, (int(rank[0]), i, a, b, int(at[0])))

    gone = -2
    while heap:
        _, i, left, right, place_of = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
            continue
        symbols[i], symbols[j] = int(table.merged[place_of]), gone
        after[i] = after[j]
        if after[j] < len(symbols):
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return int(table.cost[[s for s in symbols if s >= 0]].sum())


def merge_counts(table: MergeTable, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens of every fragment ``data[start:end]``, each a run of whole UTF-8 characters."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    flat = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    heads = np.flatnonzero((flat & 0xC0) != 0x80)
    width = np.diff(np.append(heads, len(flat)))
    padded = np.concatenate((flat, np.zeros(3, np.uint8))).astype(np.int32)
    code = padded[heads]
    for length, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        at = np.flatnonzero(width == length)
        value = code[at] & mask
        for step in range(1, length):
            value = value << 6 | padded[heads[at] + step] & 0x3F
        code[at] = value
    symbols = table.of_char[code].astype(np.int64)
    unknown = symbols < 0
    owner = np.searchsorted(offsets, heads, side="right") - 1
    counts = np.bincount(owner, np.where(unknown, width, 0), len(starts)).astype(np.int64)

    lengths = np.bincount(owner, minlength=len(starts))
    for long in np.flatnonzero(lengths > LONG_FRAGMENT):
        a, b = np.searchsorted(owner, [long, long + 1])
        whole = symbols[a:b].copy()
        whole[whole < 0] = -1
        counts[long] += _merge_long(table, whole.tolist())
    keep = lengths[owner] <= LONG_FRAGMENT
    symbols, owner = symbols[keep], owner[keep]

    # ranks[i], place[i]: of the pair that begins at symbol i
    ranks, place = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    ranks[inner], place[inner] = _look_up(table, symbols[inner], symbols[inner + 1])
    while len(symbols):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        least = np.minimum.reduceat(ranks, first)
        going = least != _NONE
        spans = np.diff(np.append(first, len(symbols)))
        live = np.repeat(going, spans)
        ended = symbols[~live]
        known = ended >= 0
        counts += np.bincount(owner[~live][known], table.cost[ended[known]], len(counts)).astype(np.int64)
        symbols, owner, ranks, place = symbols[live], owner[live], ranks[live], place[live]
        if not len(symbols):
            break
        lowest = np.flatnonzero(ranks == np.repeat(least[going], spans[going]))
        at = lowest[np.append(True, owner[lowest][1:] != owner[lowest][:-1])]  # the leftmost of each fragment
        symbols[at] = table.merged[place[at]]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        moved = at - np.arange(len(at))  # one symbol has gone before each later merge
        symbols, owner, ranks, place = symbols[stay], owner[stay], ranks[stay], place[stay]
        anew = np.concatenate((moved, moved[moved > 0] - 1))
        inner = anew[anew + 1 < len(symbols)]
        ranks[anew] = _NONE
        inner = inner[owner[inner] == owner[inner + 1]]
        ranks[inner], place[inner] = _look_up(table, symbols[inner], symbols[inner + 1])
    return counts


def _marks_to_spaces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model can't tell its space mark in a text from a space."""
    mark = SPACE_MARK.encode()
    at = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))
    if not len(at):
        return data, bounds
    data = data.copy()
    data[at] = SPACE
    return np.delete(data, np.concatenate((at + 1, at + 2))), bounds - 2 * np.searchsorted(at, bounds)


def text_token_counts(table: MergeTable, block: Block) -> np.ndarray:
    """Tokens of every text of a block. An empty text has none."""
    texts, bounds = _marks_to_spaces(block.data, block.bounds)
    edges = bounds + np.arange(len(bounds))
    data = np.full(edges[-1], SPACE, np.uint8)  # the model puts a space before every text
    own = np.ones(len(data), bool)
    own[edges[:-1]] = False
    data[own] = texts
    cut = np.empty(len(data), bool)
    cut[1:] = ~table.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
    cut[edges[:-1]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    _, which, back = np.unique(span_hashes(data, starts, ends, byte_values()), return_index=True, return_inverse=True)
    counts = merge_counts(table, data, starts[which], ends[which])[back]
    sums = np.concatenate(([0], np.cumsum(counts)))
    made = np.diff(sums[np.searchsorted(starts, edges)])
    return np.where(np.diff(block.bounds) > 0, made, 0)


def count_tokens(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokens of every whole text, as the model's own library counts them without special tokens.

    Returns the id, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row; repeated rows stay
    repeated. NULL and empty texts have 0 of both. Other columns are ignored. The memory of a task
    follows its longest text. The model file is read where this is called and sent to the tasks.
    """
    table = documents.sparkSession.sparkContext.broadcast(load_merges(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                sizes.append(np.diff(block.bounds))
                tokens.append(text_token_counts(table.value, block))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(tokens))],
                names=[id_column, "n_bytes", "n_tokens"])

    chosen = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and whether it is over the context length of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
