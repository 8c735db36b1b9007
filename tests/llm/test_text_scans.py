"""Operators that work on each text by itself, against plain re-computations on made-up rows."""

import os
import random
import re

import numpy as np
import pytest

from streamlearn.llm import decontaminate, language, licenses, token_counts, toxicity

ODD = [None, "", " ", "\n\t", "a", "▁▁a b", "ab" * 3000, "日本語 😀 é", "<s> </s> <unk>", "Word " * 40]


def test_token_counts_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    pool = list("abcdeéß ▁  \n,.!=-日本😀0123<>/s")
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices(pool, k=draw.randint(0, 60))) for _ in range(300)] + ODD[:3]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    found = {r["doc_id"]: r for r in token_counts.count_tokens(rows, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i]["n_tokens"] == len(library.encode(text or "")), text
        assert found[i]["n_bytes"] == len((text or "").encode())
    assert token_counts.count_tokens(rows.limit(0), model).count() == 0


def _shared(text, items, width=10):
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own = pattern.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    hit, found = [0] * len(own), set()
    for item, other in items:
        theirs = pattern.findall((other or "").lower())
        for k in range(max(1, len(theirs) - width + 1) if theirs else 0):
            phrase = theirs[k:k + width]
            for at in range(len(own) - len(phrase) + 1):
                if own[at:at + len(phrase)] == phrase:
                    found.add(str(item))
                    hit[at:at + len(phrase)] = [1] * len(phrase)
    return len(own), sum(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [decontaminate.PART_BYTES, 60])
def test_phrases_equal_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    draw = random.Random(3)

    def make(size):
        return "".join(draw.choice(["a", "B", "cé", "d1"]) + draw.choice([" ", ", ", "\n"]) for _ in range(size))

    items = [(i, make(draw.randint(3, 14))) for i in range(5)] + [(5, None), (6, "")]
    texts = ODD + [make(draw.randint(0, 30)) + items[draw.randrange(5)][1] + make(4) for _ in range(40)]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, phrases string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found, name = decontaminate.find_phrases(rows, benchmark)
    for row in found.collect():
        assert row["phrases"] == "kept"
        got = row[name]
        assert (got["n_words"], got["n_hit"], got["items"]) == _shared(texts[row["doc_id"]], items)
    cleaned = decontaminate.remove_phrases(rows, benchmark)
    assert cleaned.columns == rows.columns and cleaned.count() == len(texts)
    unchanged, name = decontaminate.find_phrases(rows, benchmark.limit(0))
    assert unchanged.where(f"{name}.n_hit > 0").count() == 0


def test_items_with_a_repeated_id_are_named_once(spark):
    benchmark = spark.createDataFrame([("q", "one two three"), ("q", "one two three"), ("q", "four five"), ("p", "five six"), (None, "six one")], "item_id string, text string")
    found, name = decontaminate.find_phrases(spark.createDataFrame([("one two three four five six one",)], "text string"), benchmark)
    assert found.first()[name]["items"] == ["p", "q"] and found.first()[name]["n_hit"] == 7


#: Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ran"], "bb": ["schu", "wer", "ble", "ist"], None: ["ka", "wer"]}


def _text(draw, lang, size):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(size))


def test_languages_of_unseen_texts(spark):
    draw = random.Random(4)
    known = [(i, _text(draw, lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 40 + [None] * 3)]
    models = language.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = [(i, _text(draw, lang, 15), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, "none"), (101, "", "none"), (102, "12 !?", "none"), (103, "ZXQJ VXQZ " * 30, "strange")]
    rows = spark.createDataFrame(new + odd, "doc_id long, text string, language string")
    found, name = language.identify_languages(rows, models)
    for row in found.collect():
        got = row[name]
        if row["language"] == "none":
            assert (got["language"], got["score"], got["rejected"]) == ("und", 0.0, True)
        elif row["language"] == "strange":
            assert got["rejected"]
        else:
            assert got["language"] == row["language"] and not got["rejected"] and got["score"] > 0.9
    nothing, name = language.identify_languages(rows, language.learn_languages(rows.limit(0).withColumn("lang", rows["language"])))
    assert {r[name]["language"] for r in nothing.collect()} == {"und"}


def test_a_rare_language_leaves_the_others_as_they_are(spark):
    draw = random.Random(8)
    rows = [(i, _text(draw, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    rare = [(1000, "zyx vuzy xyv zuxy " * 5, "cc")]
    alone, beside = (language.learn_languages(spark.createDataFrame(x, "doc_id long, text string, lang string")) for x in (rows, rows + rare))
    assert beside.languages == ["aa", "bb", "cc"]
    assert np.allclose(alone.limits[:, 0], beside.limits[:2, 0], rtol=0.05)
    found, name = language.identify_languages(spark.createDataFrame([(rare[0][1],), (rows[0][1],)], "text string"), beside)
    assert [(r[name]["language"], r[name]["rejected"]) for r in found.collect()] == [("cc", False), ("aa", False)]


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(5)
    size, terms = 700, 40

    def vectors(rows):
        dense = draw.integers(0, 3, (rows, terms)) * (draw.random((rows, terms)) < 0.1)
        dense[::9] = 0
        row, term = np.nonzero(dense)
        made = toxicity.unit_vectors(row, term, dense[row, term], rows, np.linspace(1, 4, terms))
        full = np.zeros((rows, terms))
        full[made.rows, made.terms] = made.weights
        return made, full

    (examples, all_examples), (queries, all_queries) = vectors(size), vectors(90)
    names, cosines = toxicity.BlockMaxIndex(examples, terms).nearest(queries, 7)
    expected = -np.sort(-(all_queries @ all_examples.T), axis=1)[:, :7]
    assert np.allclose(cosines, expected)
    assert ((names >= 0) == (expected > 1e-12)).all()


def test_toxic_texts_are_told_apart(spark):
    draw = random.Random(6)

    def text(toxic):  # made-up words; "grobber" and its forms stand for insults
        own = ["".join(draw.choices(["ka", "to", "mi", "ran", "sel"], k=3)) for _ in range(50)]
        return " ".join(own + ([draw.choice(["grobber", "grobbest"])] if toxic else []))

    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(600)]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(900, None, 0.1), (901, "", 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i < 400] + [(500, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels)).collect()}
    assert all((found[i]["score"] >= 0.5) == toxic for i, _, toxic in rows if i >= 400)
    assert found[900]["score"] == found[901]["score"] < 0.5 and found[900]["neighbours"] == []
    unlearned = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels.limit(0)))
    assert {r["score"] for r in unlearned.collect()} == {0.0}
    assert toxicity.score_toxicity(documents.limit(0), toxicity.learn_toxicity(documents.limit(0), labels)).count() == 0


def _plain(notice):
    return notice.replace("[", "").replace("]", "")


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(120))
    notices = licenses.common_notices()
    rows = [(f"{license} {n}", f"{filler}\n{_plain(text).upper() if n % 2 else _plain(text)}. {filler}", license)
            for license, texts in notices.items() for n, text in enumerate(texts)]
    odd = [("filler", filler), ("null", None), ("empty", ""), ("short", "the MIT"), ("twice", "Licensed under CC BY-NC 4.0."), ("twice", "Licensed under CC BY-NC 4.0."),
           ("long", f"{filler} " * 2000 + "Released under the MIT License.")]
    documents = spark.createDataFrame(rows + [(i, t, None) for i, t in odd], "doc_id string, text string, license string")
    found = licenses.scan_licenses(documents).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted(
        [(i, license) for i, _, license in rows] + [("twice", "CC-BY-NC-4.0")] * 2 + [("long", "MIT")])
    assert next((r["first_word"], r["last_word"], r["contained"]) for r in found if r["doc_id"] == "long") == (240000, 240004, 1.0)
    assert licenses.scan_licenses(documents.limit(0)).count() == licenses.scan_licenses(documents, {}).count() == 0


def test_versions_and_relatives_of_a_license_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    rows = [("GPL-2.0", header.format("General", "2")), ("GPL-3.0", header.format("General", "3")), ("LGPL-2.1", header.format("Lesser General", "2.1")),
            ("AGPL-3.0", header.format("Affero General", "3")), (None, header.format("General", "9")), ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
            (None, "Licensed under the GNU General Public License, version 1."), ("Apache-2.0", "licensed under the Apache License, version 2.0"),
            (None, "licensed under the Apache License, version 1.1")]
    found = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, license) for i, (license, _) in enumerate(rows) if license]


def test_license_containment_equals_a_plain_count(spark):
    draw = random.Random(7)
    notices = {f"n{size}": [" ".join(f"{size}x{i}" for i in range(size))] for size in (5, 6, 9, 13, 14, 20, 33, 60, 150)}  # made-up words

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    rows, expected = [], {}
    for n in range(400):
        license = draw.choice(sorted(notices))
        own = notices[license][0].split()
        words = list(own)
        for _ in range(draw.randint(0, 1 + len(own) // 20)):
            place = draw.randrange(len(words))
            words[place:place + draw.randint(0, 1)] = ["new"] * draw.randint(0, 1)
        share = len(shingles(own) & shingles(words)) / len(shingles(own))
        before = draw.randint(0, 30)
        rows.append((n, " ".join([f"a{i}" for i in range(before)] + words + [f"b{i}" for i in range(draw.randint(0, 30))])))
        if share >= 0.8:
            expected[n] = (license, share)
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {r["doc_id"]: (r["license"], r["contained"]) for r in found} == expected and 50 < len(expected) < 400
