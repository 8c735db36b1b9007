"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Examples are kept in blocks with an inverted index, and for every block and term the highest weight is
known. So a block whose best possible cosine is below what a text has found already is never opened,
and the nearest examples are still exact. They vote, nearer ones more, and the votes are calibrated on
the examples themselves, each one judged by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.decontaminate import BREAKS
from streamlearn.llm.textbytes import Block, byte_values, span_hashes, text_blocks, words

#: Examples per label that are used, about, chosen by a hash of the id.
EXAMPLES = 4000
#: Terms are words and their first bytes, so that inflected forms count as well.
STEMS = (4, 5, 6)
TERMS = 2000
#: Terms are used if their share differs between the labels beyond this chi-square value.
LEAST_CHI_SQUARE = 25.0
NEIGHBOURS = 15
BLOCK_ROWS = 64


def term_counts(block: Block, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) for the terms of every text: hashes, or places in the sorted ``terms`` if given."""
    starts, ends, bounds = words(block, BREAKS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    values = byte_values(fold_case=True)
    owners, found = [], []
    for size in (0, *STEMS):
        whole = slice(None) if not size else np.flatnonzero(ends - starts > size)
        hashes = span_hashes(block.data, starts[whole], ends[whole] if not size else starts[whole] + size, values) + np.uint64(size)
        owner = text[whole]
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
            known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
            hashes, owner = place[known].astype(np.uint64), owner[known]
        owners.append(owner)
        found.append(hashes)
    owner, term = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (term[1:] != term[:-1]))) if len(term) else np.empty(0, np.int64)
    return owner[heads], term[heads], np.diff(np.append(heads, len(term)))


class Vectors(NamedTuple):
    """Sparse rows of unit length: entry i is (row, term, weight), in order of row."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    size: int


def unit_vectors(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int, rarity: np.ndarray) -> Vectors:
    weights = (1 + np.log(counts)) * rarity[terms]
    length = np.sqrt(np.bincount(rows, weights ** 2, size))
    return Vectors(rows, terms, weights / length[rows], size)


class BlockMaxIndex:
    """Inverted index of examples in blocks, with the highest weight of each term in each block."""

    def __init__(self, vectors: Vectors, terms: int) -> None:
        self.blocks = -(-vectors.size // BLOCK_ROWS)
        self.terms = terms
        block = vectors.rows // BLOCK_ROWS
        key = block * terms + vectors.terms
        order = np.argsort(key, kind="stable")
        self.slots, self.weights = (vectors.rows % BLOCK_ROWS)[order], vectors.weights[order]
        self.offsets = np.searchsorted(key[order], np.arange(self.blocks * terms + 1))
        self.highest = np.zeros((terms, self.blocks))
        np.maximum.at(self.highest, (vectors.terms, block), vectors.weights)

    def nearest(self, queries: Vectors, k: int, but: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples of every query and their cosines, -1 and 0 where there are fewer.

        Only examples with a cosine above 0 count. ``but`` names one example per query to pass over.
        """
        best, names = np.zeros((queries.size, k)), np.full((queries.size, k), -1)
        if not len(queries.rows):
            return names, best
        limits = np.zeros((queries.size, self.blocks))
        filled = np.unique(queries.rows)
        edges = np.searchsorted(queries.rows, np.append(filled, queries.size))
        for part in range(0, len(filled), 256):
            own = filled[part:part + 256]
            a, b = edges[part], edges[min(part + 256, len(filled))]
            limits[own] = np.add.reduceat(queries.weights[a:b, None] * self.highest[queries.terms[a:b]], edges[part:part + len(own)] - a, axis=0)
        turns = np.argsort(-limits, axis=1, kind="stable")
        live = filled
        first, last = np.searchsorted(queries.rows, np.arange(queries.size)), np.searchsorted(queries.rows, np.arange(queries.size), side="right")
        for turn in range(self.blocks):
            block = turns[live, turn]
            # rounding in the sums must not close a block that holds an equal
            going = (limits[live, block] > 0) & (limits[live, block] * (1 + 1e-9) >= best[live, -1])
            live, block = live[going], block[going]
            if not len(live):
                break
            many = last[live] - first[live]
            entry = np.repeat(first[live] - np.cumsum(many) + many, many) + np.arange(many.sum())
            query = np.repeat(np.arange(len(live)), many)
            key = block[query] * self.terms + queries.terms[entry]
            postings = self.offsets[key + 1] - self.offsets[key]
            at = np.repeat(self.offsets[key] - np.cumsum(postings) + postings, postings) + np.arange(postings.sum())
            cell = np.repeat(query * BLOCK_ROWS, postings) + self.slots[at]
            cosines = np.bincount(cell, np.repeat(queries.weights[entry], postings) * self.weights[at], len(live) * BLOCK_ROWS).reshape(-1, BLOCK_ROWS)
            numbers = block[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
            if but is not None:
                cosines[numbers == but[live][:, None]] = 0
            scores = np.concatenate((best[live], cosines), axis=1)
            numbers = np.concatenate((names[live], np.where(cosines > 0, numbers, -1)), axis=1)
            order = np.lexsort((numbers, -np.round(scores, 12)), axis=1)[:, :k]
            best[live], names[live] = np.take_along_axis(scores, order, 1), np.take_along_axis(numbers, order, 1)
        return names, best


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    rarity: np.ndarray
    index: BlockMaxIndex | None
    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray       # how many labelled rows each example stands for
    steps: np.ndarray         # calibration: votes and the share of toxic examples at them
    shares: np.ndarray
    without: float            # share of toxic ones among examples that have none of the terms


def votes(labels: np.ndarray, weights: np.ndarray, names: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Share of toxic neighbours, each weighted by its inverse distance; NaN without neighbours."""
    heard = np.where(names >= 0, weights[names] / (1.05 - cosines), 0.0)
    total = heard.sum(1)
    return np.divide((heard * labels[names]).sum(1), total, out=np.full(len(total), np.nan), where=total > 0)


def rising_steps(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic calibration: the share of positive labels as a function of the vote that never falls."""
    pools: list[list[float]] = []  # highest vote, positive weight, weight
    for place in np.argsort(votes, kind="stable"):
        pools.append([votes[place], labels[place] * weights[place], weights[place]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            vote, positive, weight = pools.pop()
            pools[-1] = [vote, pools[-1][1] + positive, pools[-1][2] + weight]
    return np.array([p[0] for p in pools]), np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools])


def _one_label(toxic: bool) -> ToxicityModel:
    """What can be learned where all labelled documents are alike, or there are none."""
    none = np.empty(0)
    return ToxicityModel(none.astype(np.uint64), none, None, none, none, none, none, none, float(toxic))


def learn_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", examples: int = EXAMPLES) -> ToxicityModel:
    """Choose examples and terms from labelled documents (label 1 or 0) and index them.

    At most about ``examples`` of each label are used. Documents that are not in ``labels``, or have a
    NULL label there, only count towards how rare terms are. That covers all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    marked = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    sizes = dict(marked.groupBy("label").count().collect())
    if len(sizes) < 2:
        return _one_label(1 in sizes)
    draw = F.pmod(F.xxhash64("id", F.lit("example")), F.lit(1_000_000))
    rate = {label: min(1_000_000, -(-1_000_000 * examples // n)) for label, n in sizes.items()}
    chosen = marked.where(draw < F.when(F.col("label") == 1, rate[1]).otherwise(rate[0]))
    sample = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            for block in text_blocks(batch.column(2)):
                text, term, _ = term_counts(block)
                distinct, place = np.unique(term, return_inverse=True)
                toxic = np.bincount(place, label[block.first:block.last][text], len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(toxic), pa.array(np.bincount(place, minlength=len(distinct)) - toxic)],
                                                 names=["term", "toxic", "clean"])

    drawn = dict(sample.groupBy("label").count().collect())
    if len(drawn) < 2:  # labels may be of documents that aren't there
        return _one_label(1 in drawn)
    a, b = F.col("toxic"), F.col("clean")
    all_toxic, all_clean = F.lit(float(drawn.get(1, 0))), F.lit(float(drawn.get(0, 0)))
    chi_square = ((all_toxic + all_clean) * F.pow(a * all_clean - b * all_toxic, 2)
                  / F.greatest((a + b) * (all_toxic + all_clean - a - b) * all_toxic * all_clean, F.lit(1.0)))
    picked = (sample.mapInArrow(count_labels, "term long, toxic long, clean long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("chi", chi_square)
              .where(F.col("chi") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi"), "term").limit(TERMS).select("term").collect())
    terms = np.sort(np.array([r["term"] for r in picked], np.int64).view(np.uint64))
    sent = spark.sparkContext.broadcast(terms)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, size = np.zeros(len(sent.value), np.int64), 0
        for batch in batches:
            size += batch.num_rows
            for block in text_blocks(batch.column(0)):
                having += np.bincount(term_counts(block, sent.value)[1].astype(np.int64), minlength=len(having))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(having))), pa.array(np.append(size, having))], names=["term", "n"])

    frequency = dict(texts.select("text").mapInArrow(count_documents, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    rarity = np.log((1 + frequency[-1]) / (1 + np.array([frequency[i] for i in range(len(terms))]))) + 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                text, term, count = term_counts(block, sent.value)
                edges = pa.array(np.searchsorted(text, np.arange(block.last - block.first + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int64))) for x in (term, count)]
                yield pa.RecordBatch.from_arrays([*[batch.column(i)[block.first:block.last] for i in range(2)], *lists], names=["id", "label", "terms", "counts"])

    id_type = texts.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(describe, f"id {id_type}, label int, terms array<long>, counts array<long>").toArrow()
    # like examples lie together, so that most blocks stay closed
    rows = sorted(rows.to_pylist(), key=lambda r: (r["terms"], r["id"]))
    size = len(rows)
    owner = np.repeat(np.arange(size), [len(r["terms"]) for r in rows])
    flat = [np.array([x for r in rows for x in r[name]], np.int64) for name in ("terms", "counts")]
    vectors = unit_vectors(owner, *flat, size, rarity)
    label = np.array([r["label"] for r in rows], float)
    weight = np.where(label == 1, sizes[1] / max(drawn.get(1, 0), 1), sizes[0] / max(drawn.get(0, 0), 1))
    index = BlockMaxIndex(vectors, max(len(terms), 1))
    vote = votes(label, weight, *index.nearest(vectors, NEIGHBOURS, but=np.arange(size)))
    heard = ~np.isnan(vote)
    steps, shares = rising_steps(vote[heard], label[heard], weight[heard])
    silent = weight[~heard]
    without = (float((label[~heard] * silent).sum()) + 0.5) / (float(silent.sum()) + 1)
    return ToxicityModel(terms, rarity, index, np.array([r["id"] for r in rows]), label, weight, steps, shares, without)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text", evidence: int = 3) -> DataFrame:
    """Probability that each whole text is toxic, with the nearest examples as evidence.

    Returns the id, ``score`` from 0 to 1 and ``neighbours``, an array of (id as string, cosine, toxic)
    with up to ``evidence`` of them, one row per input row. A text with none of the model's terms, as an
    empty or NULL one, has no neighbours and the score of such examples.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    chosen = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = pa.struct([("id", pa.string()), ("cosine", pa.float64()), ("toxic", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            scores, shown = [np.empty(0)], [pa.array([], pa.list_(kind))]
            for block in text_blocks(batch.column(1)):
                size = block.last - block.first
                result, names, cosines = np.full(size, known.without), np.full((size, 1), -1), np.zeros((size, 1))
                if known.index is not None:
                    text, term, count = term_counts(block, known.terms)
                    queries = unit_vectors(text, term.astype(np.int64), count, size, known.rarity)
                    names, cosines = known.index.nearest(queries, NEIGHBOURS)
                    vote = votes(known.labels, known.weights, names, cosines)
                    heard = ~np.isnan(vote)
                    if len(known.steps):
                        result[heard] = np.interp(vote[heard], known.steps, known.shares)
                scores.append(result)
                names, cosines = names[:, :evidence], cosines[:, :evidence]
                seen = names >= 0
                values = pa.StructArray.from_arrays(
                    [pa.array([str(x) for x in known.ids[names[seen]]] if seen.any() else [], pa.string()), pa.array(cosines[seen]),
                     pa.array(known.labels[names[seen]].astype(np.int32) if seen.any() else np.empty(0, np.int32))], fields=list(kind))
                shown.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(seen.sum(1)))).astype(np.int32)), values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), pa.concat_arrays(shown)], names=[id_column, "score", "neighbours"])

    id_type = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(score, f"`{id_column}` {id_type}, score double, neighbours array<struct<id: string, cosine: double, toxic: int>>")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled four fifths whose id hash doesn't hold them out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scores = score_toxicity(documents, learn_toxicity(documents, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")
