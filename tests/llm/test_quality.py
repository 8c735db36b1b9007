"""The quality classifier: its scores term by term, and its accuracy on made-up texts it hasn't seen."""

import random

import numpy as np
import pyarrow as pa
import pytest

from streamlearn.llm import quality
from streamlearn.llm.textbytes import text_blocks


def test_all_pairs_in_linear_time():
    texts = pa.array(["one two %% two", "", None, "A line\nA line\n42"])
    block = next(text_blocks(texts))
    features = quality.text_features(block, np.array([[1.0], [np.nan], [0.0], [7.0]]))
    draw = np.random.default_rng(1)
    columns = (1 << quality.HASH_BITS) + (quality.STATISTICS + 1) * quality.LEVELS
    model = quality.QualityModel(0.3, draw.normal(size=columns), draw.normal(size=(columns, quality.RANK)), ("m",))
    found, _ = quality.raw_scores(model, features)
    for row in range(4):
        mine = [(c, v) for r, c, v in zip(features.rows, features.columns, features.values) if r == row]
        pairs = sum(model.factors[a] @ model.factors[b] * v * w for i, (a, v) in enumerate(mine) for b, w in mine[i + 1:])
        assert found[row] == pytest.approx(0.3 + sum(model.weights[c] * v for c, v in mine) + pairs)


def _texts(draw, size):
    # Made up for the test: junk texts scatter symbols, or repeat one line.
    pool = ["river", "stone", "walks", "under", "bright", "évening", "the", "of", "a"]
    for i in range(size):
        words = draw.choices(pool, k=draw.randint(20, 80))
        if i % 3 == 0:
            words = [w + draw.choice(["##", "!!", "%%"]) for w in words] if i % 2 else [" ".join(words[:5]) + "\n"] * 12
        yield " ".join(words), int(i % 3 != 0)


def test_unseen_texts(spark):
    rows = [(i, text, label, None if i % 7 else i) for i, (text, label) in enumerate(_texts(random.Random(4), 600))]
    rows += [(1000, None, None, None), (1001, "", None, 3), (1002, "word " * 50000, None, 3), (3, rows[3][1], None, 3), (None, "x", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score int")
    model = quality.learn_quality(table, table.where("doc_id % 4 <> 0"), metadata=["score"])
    found = quality.score_quality(table, model)
    assert found.columns == ["doc_id", "score"]
    scores = found.collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    label = {i: q for i, _, q, _ in rows if q is not None and i % 4 == 0}
    right = [(r["score"] >= 0.5) == label[r["doc_id"]] for r in scores if r["doc_id"] in label]
    assert sum(right) >= 0.97 * len(right)


def test_without_examples_of_both_labels(spark):
    table = spark.createDataFrame([(1, "a b", 1), (2, None, None)], "doc_id long, text string, quality int")
    assert [r["score"] > 0.9 for r in quality.score_quality(table, quality.learn_quality(table, table)).collect()] == [True, True]
    model = quality.learn_quality(table.limit(0), table.limit(0))
    assert [r["score"] for r in quality.score_quality(table, model).collect()] == [0.5, 0.5]
    assert quality.score_quality(table.limit(0), model).count() == 0
