"""Importance resampling against a plain re-computation, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from streamlearn.llm import checksums, resampling

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = WORDS.findall(lowered)
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def _expected(documents, target, percent=5, least=20):
    runs = [(i, *_runs(t)) for i, t in documents]
    s, t = Counter(b for *_, r in runs for b in r), Counter(b for x in target for b in _runs(x)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in range(10000)]
    rows = []
    for i, n, r in runs:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in r)
        rows.append((i, n, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((-score, i) for i, n, _, _, score in rows if n >= least)
    drawn = {i: rank + 1 for rank, (_, i) in enumerate(order[:percent * len(order) // 100])}
    return sorted((i, f, w, score, drawn.get(i)) for i, n, f, w, score in rows)


def test_resampling_equals_recomputation(spark):
    draw = random.Random(5)
    pool = ["alpha", "Beta", "gämma", "d1", "É", "x" * 70, "日本", "the", "of", "to"]
    texts = [" ".join(draw.choices(pool, k=draw.randint(15, 60))) for _ in range(300)]
    texts += [None, "", " ,.", "One", "one two", texts[0], texts[0], "long " * 30000]
    documents = list(enumerate(texts))
    target = ["alpha Beta the gämma " * 5, None, "", "d1 d1 of"]
    rows = spark.createDataFrame([(i, t, 7, "own") for i, t in documents], "doc_id long, text string, rank int, key string").repartition(7)
    found = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == _expected(documents, target, percent=20)


def test_resampling_of_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    rows = spark.createDataFrame([(1, "word " * 25)] * 30 + [(None, "word " * 25)], "doc_id long, text string")
    found = resampling.resample(rows, empty, percent=50).collect()
    assert len(found) == 31
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 16))


def test_kth_smallest_of_many_keys(spark):
    keys = spark.range(5000).selectExpr("struct(pmod(id * 7919, 100) AS a, id AS b) AS key")
    order = sorted((i * 7919 % 100, i) for i in range(5000))
    for k in (1, 2, 2500, 5000):
        assert tuple(resampling.kth_smallest(keys, k)) == order[k - 1]


def test_checksums_continue(spark):
    draw = np.random.default_rng(2)
    data = draw.integers(0, 256, 5000).astype(np.uint8)
    starts = draw.integers(0, 4000, 200)
    ends = starts + draw.integers(0, 130, 200)
    first = checksums.add_spans(np.zeros(200, np.uint32), data, starts, ends)
    again = checksums.add_spans(checksums.add_byte(first, 0x20), data, starts, ends)
    for i, (a, b) in enumerate(zip(starts, ends)):
        span = data[a:b].tobytes()
        assert first[i] == zlib.crc32(span) and again[i] == zlib.crc32(span + b" " + span)
