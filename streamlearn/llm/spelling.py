"""Group spelling variants: words one edit apart, the rarer one taken for a variant of the more frequent.

Near words are found with an index of variable-length grams. A gram's dictionary entry is pruned by
frequency: while too many words share a gram at one place, it grows by the next letter. One edit
changes at most a known number of a word's grams, so of that number plus one, a near word has at
least one. Only those, the rarest, are indexed; words on the merged lists are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.checksums import lower_ascii
from streamlearn.llm.components import durable
from streamlearn.llm.textbytes import Block, byte_values, span_hashes, text_blocks, words

#: Grams have 3 to 6 letters, but never more than half of their word, so that one edit spares some.
SHORTEST, LONGEST = 3, 6
#: A gram grows while more words of one length have it at one place.
CROWDED = 50
#: Grams that can't grow are joined by list up to this length, and beyond it by what an edit leaves of the words.
LONGEST_LIST = 2000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def letter_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs of A-Z, a-z and U+00C0 to U+00FF, and their lengths in code points."""
    lead = block.data == 0xC3  # the first of the two bytes of U+00C0 to U+00FF
    inside = _LETTER[block.data] | lead
    inside[1:] |= lead[:-1]
    starts, ends, _ = words(block._replace(data=np.where(inside, np.uint8(97), np.uint8(32))))
    leads = np.concatenate(([0], np.cumsum(lead)))
    return starts, ends, ends - starts - (leads[ends] - leads[starts])


def count_words(documents: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of all words of ``least_letters`` that occur ``least_count`` times in the whole texts.

    Words are runs of letters, ASCII and Latin-1, with A-Z as a-z. A NULL text has none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                starts, ends, letters = letter_runs(block)
                starts, ends = starts[letters >= least_letters], ends[letters >= least_letters]
                _, first, n = np.unique(span_hashes(block.data, starts, ends, byte_values(fold_case=True)), return_index=True, return_counts=True)
                size = ends[first] - starts[first]
                edges = np.concatenate(([0], np.cumsum(size)))
                at = np.repeat(starts[first] - edges[:-1], size) + np.arange(edges[-1])
                text = pa.StringArray.from_buffers(len(first), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(lower_ascii(block.data[at])))
                yield pa.RecordBatch.from_arrays([text, pa.array(n)], names=["word", "n"])

    counted = documents.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letters(size: int | str) -> Column:
    return F.expr(f"substring(word, at, {size})")


def variable_grams(vocabulary: DataFrame) -> DataFrame:
    """The grams of every word: (word, frame, place, gram, listed).

    ``frame`` is the length of the words that may share the gram at ``place``: the word's own length, or
    one more, for words with a letter inserted before or after the gram. ``listed`` says how many
    words of that length have it there, NULL for up to ``CROWDED``. Which gram begins at a place
    follows from the frame and the letters alone, so that near words agree on it.
    """
    length = F.length("word")
    places = vocabulary.select("word", length.alias("length"), F.explode(F.sequence(F.lit(1), length - SHORTEST + 1)).alias("at"))
    most = F.least(F.expr("frame div 2"), F.lit(LONGEST))
    own = places.withColumn("frame", F.col("length"))
    sizes = F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(most, F.col("frame") - F.col("at") + 1)))
    crowded = durable(own.select("word", "frame", "at", F.explode(sizes).alias("size"))
                      .groupBy("frame", F.col("at").alias("place"), _letters("size").alias("gram"))
                      .agg(F.count(F.lit(1)).alias("listed")).where(F.col("listed") > CROWDED))
    frames = F.array(*[F.struct((F.col("length") + more).alias("frame"), (F.col("at") + shift).alias("place")) for more, shift in ((0, 0), (1, 0), (1, 1))])
    grams = places.select("word", "at", F.inline(frames)).withColumn("gram", _letters(SHORTEST))
    for size in range(SHORTEST, LONGEST):
        grows = F.col("listed").isNotNull() & (F.length("gram") == size) & (most > size) & (F.col("place") + size <= F.col("frame"))
        grams = grams.join(crowded, ["frame", "place", "gram"], "left").withColumn("gram", F.when(grows, _letters(size + 1)).otherwise(F.col("gram"))).drop("listed")
    return grams.join(crowded, ["frame", "place", "gram"], "left").select("word", "frame", "place", "gram", "listed")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, other), both ways, that differ by one inserted, deleted or replaced code point.

    ``word`` is unique and has at least 6 code points.
    """
    grams = durable(variable_grams(vocabulary))
    own = grams.where(F.col("frame") == F.length("word"))
    lists = own.groupBy("word", "frame").agg(F.sort_array(F.collect_list(F.struct("place", F.length("gram").alias("size"), "listed", "gram"))).alias("grams"))

    def covering(gram: Column, i: Column) -> Column:
        # Grams over the first letter of gram i: those that begin up to LONGEST - 1 places before it and reach it.
        return sum((F.coalesce(F.when(i >= back, F.get("sizes", F.greatest(i - back, F.lit(0))) > back), F.lit(False)).cast("int") for back in range(LONGEST)), F.lit(0))

    changed = F.array_max(F.transform("sizes", covering))
    rarest = F.slice(F.sort_array(F.transform("grams", lambda g: F.struct(g["listed"].alias("listed"), g["place"].alias("place"), g["gram"].alias("gram")))), 1, changed + 1)
    index = lists.withColumn("sizes", F.col("grams.size")).select(F.col("word").alias("other"), "frame", F.inline(rarest))
    crammed = F.coalesce(F.col("listed"), F.lit(0)) > LONGEST_LIST
    met = (index.where(~crammed).drop("listed").join(grams.where(~crammed).drop("listed"), ["frame", "place", "gram"])
           .where(F.levenshtein("word", "other", 1) == 1).select("word", "other"))

    def left_over(rows: DataFrame, name: str) -> DataFrame:
        # What remains of a word without the letter at each place.
        each = rows.where(crammed).select(name).distinct().withColumn("gone", F.explode(F.sequence(F.lit(1), F.length(name))))
        return each.withColumn("rest", F.expr(f"concat(substring({name}, 1, gone - 1), substring({name}, gone + 1))"))

    holders = left_over(index, "other")
    replaced = holders.join(left_over(own, "word"), ["gone", "rest"]).where("word <> other").select("word", "other")
    deleted = holders.join(vocabulary.select("word"), F.col("rest") == F.col("word")).select("word", "other")
    pairs = met.union(replaced).union(deleted)
    return pairs.union(pairs.select("other", "word")).distinct()


def spelling_variants(documents: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """For every frequent word of the texts, the word that it is taken for a variant of.

    Returns ``word``, ``form`` (its most frequent near word, the first in code-point order on ties, if that has
    ``times`` its count, else NULL), ``root`` (the end of the chain of forms, the word itself if it has none), ``n``,
    ``n_near`` (number of near words) and ``form_n``. NULL and empty texts have no words; repeated rows count
    each time.
    """
    if least_letters < 2 * SHORTEST:
        raise ValueError(f"words need at least {2 * SHORTEST} letters, got {least_letters}")
    vocabulary = durable(count_words(documents, text_column, least_letters, least_count))
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("fall"), "other")).alias("best"))
    taken = -F.col("best.fall") >= times * F.col("n")
    found = durable(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.other")).alias("form"), F.when(taken, -F.col("best.fall")).alias("form_n")))
    # Each round doubles the part of the chain that a word has followed.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = durable(roots.join(ahead, "root", "left"))
        roots = followed.select("word", F.coalesce("further", "root").alias("root"))
        if followed.where("further IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
