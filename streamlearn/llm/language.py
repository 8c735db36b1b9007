"""Language identification with interpolated Kneser-Ney character models.

One model per language is learned from labelled texts. All models share one table per order: the
hashes of the character sequences seen, sorted, and beside each the log probability of its last
character in every language. A text takes the language with the lowest cross-entropy per character.
It is rejected if even that is about as high as a model's cross-entropy on texts of other languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlearn.llm.textbytes import Block, mix, text_blocks

ORDER = 4
#: Texts per language that a model is learned from, about; half as many more calibrate rejection.
SAMPLE_TEXTS = 1000
#: A text is rejected beyond this part of the way from a language's usual cross-entropy to that of
#: foreign texts. Texts that mix two or three learned languages lie below it.
REJECT_SHARE = 0.75
UNDETERMINED = "und"
_GAP = 0x20


class HashArray(NamedTuple):
    """Sorted 64-bit hashes with a directory of where each run of leading bits begins."""

    hashes: np.ndarray
    directory: np.ndarray
    shift: int
    longest: int
    values: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix(codes)
        order = np.argsort(hashes)
        bits = max(1, int(len(codes)).bit_length())
        directory = np.searchsorted(hashes[order] >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        return cls(hashes[order], directory, 64 - bits, int(np.diff(directory).max(initial=0)), values[order].astype(np.float32))

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code, or -1."""
        wanted = mix(codes)
        place = np.full(len(codes), -1, np.int64)
        if not len(self.hashes):
            return place
        at = self.directory[(wanted >> np.uint64(self.shift)).astype(np.int64)]
        live = np.arange(len(codes))
        for _ in range(self.longest):
            at = np.minimum(at, len(self.hashes) - 1)
            there = self.hashes[at]
            same = there == wanted
            place[live[same]] = at[same]
            on = there < wanted
            live, at, wanted = live[on], at[on] + 1, wanted[on]
            if not len(live):
                break
        return place


class LanguageModels(NamedTuple):
    languages: list[str]
    folds: np.ndarray              # code point -> 16-bit letter
    grams: list[HashArray]         # by order, from 1: log probabilities of the last character
    contexts: list[HashArray]      # by order: log weight left to the next lower order
    unseen: float
    limits: np.ndarray | None      # by language: cross-entropy of own texts, of foreign ones, variance between characters


def fold_table() -> np.ndarray:
    """Letters in lower case by code point, as 16 bits; all else is one gap."""
    table = np.full(0x110000, _GAP, np.uint16)
    for code in range(0x110000):
        if unicodedata.category(char := chr(code))[0] in "LM":
            table[code] = ord(char.lower()[0]) & 0xFFFF
    return table


def gram_codes(folds: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` letters at every character of the texts, in 16 bits each, and the bounds by text.

    Runs of anything but letters count as one gap; texts begin behind gaps.
    """
    data = np.concatenate((block.data, np.zeros(3, np.uint8)))
    heads = np.flatnonzero((block.data & 0xC0) != 0x80)
    lead = data[heads]
    points = lead.astype(np.int32)
    for least, length, bits in ((0xC0, 2, 0x1F), (0xE0, 3, 0x0F), (0xF0, 4, 0x07)):
        at = np.flatnonzero(lead >= least if length == 4 else (lead >= least) & (lead < least + (0x20 if length == 2 else 0x10)))
        value = lead[at].astype(np.int32) & bits
        for step in range(1, length):
            value = value << 6 | data[heads[at] + step] & 0x3F
        points[at] = value
    letters = folds[points]
    starts = np.searchsorted(heads, block.bounds)
    fresh = np.ones(len(letters), bool)
    fresh[1:] = (letters[1:] != _GAP) | (letters[:-1] != _GAP)
    fresh[starts[starts < len(letters)]] = True
    letters = letters[fresh].astype(np.uint64)
    bounds = np.concatenate(([0], np.cumsum(fresh)))[starts]
    codes = letters.copy()
    filled = bounds[:-1][np.diff(bounds) > 0]
    for back in range(1, ORDER):
        earlier = np.full(len(letters), _GAP, np.uint64)
        earlier[back:] = letters[:-back]
        for step in range(back):
            at = filled + step
            earlier[at[at < len(letters)]] = _GAP  # a later text's first letters, if this one is shorter: also gaps
        codes |= earlier << np.uint64(16 * back)
    return codes, bounds


def _grouped(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, the sum of the values of each, and the place of every code among them."""
    distinct, place = np.unique(codes, return_inverse=True)
    sums = np.zeros((len(distinct), values.shape[1]))
    np.add.at(sums, place, values)
    return distinct, sums, place


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> tuple[list[HashArray], list[HashArray], float]:
    """Interpolated models from the counts (by language) of the longest sequences."""
    levels = [(codes, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different letters in front
        codes, counts = levels[0]
        shorter = codes & np.uint64((1 << 16 * order) - 1)
        levels.insert(0, _grouped(shorter, (counts > 0).astype(float))[:2])
    unseen = 1.0 / (len(levels[0][0]) + 1)
    grams, contexts, lower, known = [], [], None, None
    for order, (codes, counts) in enumerate(levels, 1):
        once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        context, total, place = _grouped(codes >> np.uint64(16), counts)
        kinds = _grouped(codes >> np.uint64(16), (counts > 0).astype(float))[1]
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if order == 1:
            below = np.full(counts.shape, unseen)
        else:
            below = lower[np.searchsorted(known, codes & np.uint64((1 << 16 * (order - 1)) - 1))]
        chance = np.maximum(counts - discount, 0) / np.maximum(total, 1)[place] + left[place] * below
        grams.append(HashArray.of(codes, np.log(chance)))
        contexts.append(HashArray.of(context, np.log(left)))
        lower, known = chance, codes
    return grams, contexts, float(np.log(unseen))


def log_chances(models: LanguageModels, codes: np.ndarray) -> np.ndarray:
    """Log probability of each character given those before it, by language."""
    total = np.zeros((len(codes), len(models.languages)), np.float32)
    live = np.arange(len(codes))
    for order in range(ORDER, 0, -1):
        short = codes & np.uint64((1 << 16 * order) - 1 if order < 4 else 0xFFFFFFFFFFFFFFFF)
        place = models.grams[order - 1].find(short)
        seen = place >= 0
        total[live[seen]] += models.grams[order - 1].values[place[seen]]
        live, codes, short = live[~seen], codes[~seen], short[~seen]
        if not len(live):
            return total
        place = models.contexts[order - 1].find(short >> np.uint64(16))
        total[live[place >= 0]] += models.contexts[order - 1].values[place[place >= 0]]
    total[live] += models.unseen
    return total


def text_entropies(models: LanguageModels, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By text: cross-entropy per character in every language, characters, variance between characters."""
    size = len(models.languages)
    means, counts, squares = [np.empty((0, size))], [np.empty(0, np.int64)], [np.empty((0, size))]
    for block in text_blocks(column, max(1 << 16, (1 << 20) // max(size, 4))):
        codes, bounds = gram_codes(models.folds, block)
        bits = -log_chances(models, codes)
        length = np.diff(bounds)
        sums, powers = np.zeros((len(length), size)), np.zeros((len(length), size))
        if len(codes):
            sums[length > 0] = np.add.reduceat(bits, bounds[:-1][length > 0], axis=0, dtype=np.float64)
            powers[length > 0] = np.add.reduceat(bits * bits, bounds[:-1][length > 0], axis=0, dtype=np.float64)
        many = np.maximum(length, 1)[:, None]
        means.append(sums / many)
        squares.append(np.maximum(powers / many - (sums / many) ** 2, 0))
        counts.append(length)
    return np.concatenate(means), np.concatenate(counts), np.concatenate(squares)


def learn_languages(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Learn one model per language from labelled texts; rows with a NULL text or language are left out.

    At most about ``sample_texts`` per language, chosen by a hash of the id, give the counts, so the
    models stay small enough to send to every task. Half as many others calibrate the rejection: every
    third text of a language. One with fewer than three texts never rejects.
    """
    spark = texts.sparkSession
    labelled = texts.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"),
                            F.col(language_column).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    folds = fold_table()
    if not languages:
        return LanguageModels([], folds, [], [], 0.0, None)
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000))
    share: Column = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (
        name, min(1_000_000, -(-1_500_000 * sample_texts // sizes[name])))]), F.col("lang"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id", "text"), "id", "text"))
    sample = labelled.where(draw < share).withColumn("counted", turn % 3 != 0)
    table = spark.sparkContext.broadcast(folds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(0)):
                codes, bounds = gram_codes(table.value, block)
                owner = np.repeat(names[block.first:block.last], np.diff(bounds))
                for name in pd.unique(owner):
                    distinct, number = np.unique(codes[owner == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(distinct), pa.string()), pa.array(distinct.view(np.int64)),
                                                      pa.array(number)], names=["lang", "code", "n"])

    counts = (sample.where("counted").select("text", "lang").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    codes, place = np.unique(counts["code"].to_numpy().view(np.uint64), return_inverse=True)
    matrix = np.zeros((len(codes), len(languages)))
    matrix[place, np.searchsorted(languages, counts["lang"].to_numpy(dtype=str))] = counts["n"]
    models = LanguageModels(languages, folds, *kneser_ney(codes, matrix), None)
    sent = spark.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, length, squares = text_entropies(sent.value, batch.column(0))
            own = np.searchsorted(languages, batch.column(1).to_numpy(zero_copy_only=False).astype(str))
            rows = np.flatnonzero(length)
            size = len(languages)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own[rows], size)), pa.array(np.tile(np.arange(size), len(rows))),
                 pa.array(means[rows].ravel()), pa.array(squares[rows].ravel())], names=["own", "model", "mean", "variance"])

    seen = (sample.where("NOT counted").select("text", "lang").mapInArrow(measure, "own long, model long, mean double, variance double")
            .groupBy("model", (F.col("own") == F.col("model")).alias("same"))
            .agg(F.percentile("mean", 0.5).alias("mean"), F.percentile("variance", 0.5).alias("variance")).collect())
    limits = np.full((len(languages), 3), np.nan)
    limits[:, 1] = -models.unseen  # with one language there are no foreign texts
    for row in seen:
        limits[row["model"], 0 if row["same"] else 1] = row["mean"]
        if row["same"]:
            limits[row["model"], 2] = row["variance"]
    return models._replace(limits=limits)


def identify_languages(documents: DataFrame, models: LanguageModels, text_column: str = "text",
                       reject_share: float = REJECT_SHARE) -> tuple[DataFrame, str]:
    """Add the language of every text as one struct column; returns its name, too.

    The struct has ``language``, ``score`` (its probability among the learned languages),
    ``entropy`` (nats per character) and ``rejected``. A NULL text, one without a letter, and any
    text if no language was learned is ``und`` with score 0, and rejected. Every input row gives one row.
    """
    name = "language"
    while name in documents.columns:
        name += "_"
    sent = documents.sparkSession.sparkContext.broadcast(models)
    place = documents.columns.index(text_column)
    text = F.col(f"`{text_column}`")
    marked = documents.withColumn(name, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("rejected", pa.bool_())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = sent.value
        for batch in batches:
            written = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            if learned.languages:
                means, length, _ = text_entropies(learned, batch.column(place))
                best = means.argmin(1)
                lowest = means.min(1)
                score = 1 / np.exp(-(means - lowest[:, None]) * length[:, None]).sum(1)
                usual, foreign, variance = learned.limits[best].T
                far = lowest > usual + reject_share * (foreign - usual) + 4 * np.sqrt(variance / np.maximum(length, 1))
                names = np.array(learned.languages, dtype=object)[best]
            else:
                written[:] = False
                names, score, lowest, far = np.full(len(written), None), np.zeros(len(written)), np.zeros(len(written)), ~written
            names[~written] = UNDETERMINED
            found = pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.where(written, score, 0.0)), pa.array(lowest), pa.array(far | ~written)],
                fields=list(kind))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=batch.schema.names)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return marked.mapInArrow(
        identify, f"{types}, `{name}` struct<language: string, score: double, entropy: double, rejected: boolean>"), name


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the three quarters whose id hash doesn't hold them out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    models = learn_languages(documents.where(~held_out))
    found, name = identify_languages(documents.select("doc_id", "text"), models)
    of = F.col(name)
    return found.select("doc_id", held_out.alias("held_out"), of["language"].alias("lang_pred"), of["score"].alias("score"),
                        of["rejected"].alias("rejected"), of["entropy"].alias("entropy"))
