"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pytest

from streamlearn.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts, times=5):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if _near(w, o)] for w in words}
    form = {w: min(o, key=lambda x: (-words[x], x)) if o else None for w, o in near.items()}
    form = {w: o if o and words[o] >= times * words[w] else None for w, o in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("crowded, longest_list", [(50, 2000), (2, 2000), (1, 3), (0, 0)])
def test_variants_equal_all_pairs(spark, monkeypatch, crowded, longest_list):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "LONGEST_LIST", longest_list)
    draw = random.Random(crowded)
    counts = Counter()
    for _ in range(60):
        word = "".join(draw.choices(["th", "er", "ä", "on", "ti", "a"], k=draw.randint(3, 7)))
        counts[word] += 5 ** draw.randint(1, 4)
        for _ in range(6):
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "e", "é"]) + word[at + draw.randint(0, 1):]
            counts[word] += 5 ** draw.randint(0, 3)
    counts["w" * 3000] = 6
    texts = []
    for word, n in counts.items():
        texts += [" 日 ".join([word.replace("t", "T")] * n), None, ""]
    rows = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(5)
    found = spelling.spelling_variants(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0
