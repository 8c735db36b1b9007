"""Duplicate and similarity operators, the mix and the pipeline, against brute force on made-up rows."""

import glob
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from streamlearn.llm import components, jaccard_join, mixing, suffix_repeats, vector_links


def _roots(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    links = [x for x in links if None not in x]
    assert {r["node"]: r["component"] for r in found.collect()} == _roots({i for x in links for i in x}, links)


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE_ROWS", 40)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    vectors = np.concatenate((base, base[:30] + draw.normal(size=(30, 16)) * draw.choice([0.05, 0.25, 0.33], (30, 1)), base[:5], 3 * base[:2])).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [float("inf")] + [1.0] * 15), (906, [1.0, 2.0])]
    found = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    roots = _roots(range(len(rows)), zip(*[x.tolist() for x in np.nonzero(linked)]))
    for i, _ in rows:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (linked[i].sum(), roots[i], roots[i] == i)
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i, _ in odd)


def _corpus(draw, count, size=60):
    """Made-up texts, some of them changed copies of others."""
    texts = []
    for _ in range(count):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(0, size))]
        if texts and draw.random() < 0.5:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.randint(0, 1)):
                words[draw.randrange(len(words))] = "New"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("meeting", [jaccard_join.MEETING_SHINGLES, 150])
def test_jaccard_groups(spark, monkeypatch, meeting):
    monkeypatch.setattr(jaccard_join, "MEETING_SHINGLES", meeting)
    texts = _corpus(random.Random(3), 200) + [None, "", "a b", "A  b", "c"]
    found = {r["doc_id"]: r for r in jaccard_join.join_similar(
        spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string"), width=4, percent=85).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    roots = _roots(range(len(texts)), links)
    assert len(links) > 50
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), roots[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("meeting", [suffix_repeats.MEETING_BYTES, 2000, 400])
def test_repeated_strings(spark, monkeypatch, tmp_path, meeting):
    monkeypatch.setattr(suffix_repeats, "MEETING_BYTES", meeting)
    monkeypatch.setattr(suffix_repeats, "SENT_IDS", meeting)
    draw = random.Random(4)
    texts = _corpus(draw, 80) + [None, "", "é" * 300, "ab" * 200, "ab" * 200, "tail " * 40000]
    # A notice that many unlike texts have, sometimes cut short or twice.
    notice = "".join(draw.choices("abcdefgh ", k=260))
    for i in range(60):
        before, after = ("".join(draw.choices("xyz ", k=draw.randint(0, 150))) for _ in range(2))
        texts.append(before + notice[draw.choice([0, 0, 30]):draw.choice([260, 200])] * (1 + i % 9 // 8) + after)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in suffix_repeats.document_repeats(spark, str(tmp_path)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        inside = [0] * len(raw)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                inside[at:at + 100] = [1] * 100
            seen.add(raw[at:at + 100])
        kept = bytes(b for b, x in zip(raw, inside) if not x)
        runs = sum(x and not before for x, before in zip(inside, [0, *inside]))
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (len(raw), sum(inside), runs, hashlib.sha256(kept).hexdigest())


def test_corpus_keeps_changed_passages_once_behind_unlike_variants(spark):
    draw = random.Random(21)

    def fresh(size):
        return [f"u{draw.randrange(10**9)}" for _ in range(size)]

    shared, texts = [fresh(100) for _ in range(10)], []
    for passage in shared:
        texts += [fresh(30) + [f"x{draw.random()}" if i % 9 == start else w for i, w in enumerate(passage)] + fresh(30) for start in range(8)]
    first = len(texts)
    texts += [fresh(20) + passage + fresh(40) for passage in shared]
    texts += [fresh(20) + [f"y{i}" if i in (33, 66) else w for i, w in enumerate(passage)] + fresh(40) for passage in shared]
    rows = [(i, " ".join(t), len(" ".join(t))) for i, t in enumerate(texts)]
    kept = corpus_pipeline.keep_passages_once(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    left = {r["doc_id"]: r["text"].split() for r in kept.collect()}
    assert all(left[i] == texts[i] for i in range(first + 10))
    assert sum(left[i] == texts[i][:20] + texts[i][120:] for i in range(first + 10, first + 20)) >= 9


def test_durable_frames_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")

    def files():
        return {path for top in folder.split(",") for path in glob.glob(f"{top}/**/shuffle_*.data", recursive=True)}

    before, setting = files(), spark.conf.get(components.SHUFFLE_CLEANUP, None)
    frame = spark.range(1000).repartition(3, "id")  # kept, so that no garbage collection can delete its files
    copy = components.durable(frame)
    end = time.monotonic() + 20
    while files() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not files() - before
    assert copy.count() == frame.count() == 1000
    assert spark.conf.get(components.SHUFFLE_CLEANUP, None) == setting


def test_cheapest_flow_spreads_repetition():
    assert mixing.cheapest_flow([100, 100, 50], [[0], [0, 1], [1]], [120, 130], 2) == [100, 100, 50]
    assert mixing.cheapest_flow([10, 100], [[0], [0]], [110], 2) == [10, 100]
    assert sum(mixing.cheapest_flow([10], [[0]], [50], 2)) == 20
    assert mixing.share_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 100, 2) == {"a": 20.0, "b": 80.0}


def test_mix_of_overlapping_sources(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(["w"] * draw.randint(0, 30)), draw.choice([["a"], ["b"], ["a", "b"], ["b", "b"], [None], []])) for i in range(500)]
    documents = spark.createDataFrame([*rows, (900, None, ["a"]), (901, "w w", None)], "doc_id long, text string, source array<string>")
    mix = mixing.plan_mix(documents, {"a": 1, "b": 1, None: 2}, share=0.8)
    taken, name = mixing.take_mix(documents, mix)
    used = {r["doc_id"]: r[name] for r in taken.collect()}
    assert used == {r["doc_id"]: r[name] for r in mixing.take_mix(documents.repartition(5), mixing.plan_mix(documents, {"a": 1, "b": 1, None: 2}, share=0.8))[0].collect()}
    assert all(0 <= x["taken"] <= 2 * x["size"] for x in used.values())
    assert used[900]["taken"] == used[901]["taken"] == 0
    assert sum(x["taken"] for x in used.values()) == pytest.approx(sum(mix.targets.values()), abs=3)
    alone = sum(used[i]["taken"] for i, _, s in rows if s == [None])
    assert alone == pytest.approx(mix.targets[None], abs=1)


def test_mix_keeps_repeated_rows(spark):
    rows = [(7, "w " * 10, "a")] * 4 + [(7, "w " * 3, "a"), (7, "w " * 10, "b"), (None, "w " * 10, "a"), (None, "w " * 10, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share in (0.3, 0.5, 0.9, 1.5):
        mix = mixing.plan_mix(documents, {"a": 1, "b": 1}, share=share)
        taken, name = mixing.take_mix(documents, mix)
        found = taken.collect()
        assert sorted(map(str, [r[:3] for r in found])) == sorted(map(str, rows))
        assert all(0 <= r[name]["taken"] <= 2 * r[name]["size"] for r in found)
        for source in "ab":
            assert sum(r[name]["taken"] for r in found if r["source"] == source) == pytest.approx(mix.targets[source], abs=4)


def test_pipeline(spark, tiny):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    rows = {r["doc_id"]: r for r in documents.collect()}
    result = corpus_pipeline.run(spark, tiny).collect()
    assert len({r["doc_id"] for r in result}) == len(result) > 0.7 * len(rows)
    pattern = re.compile(r"\w+")  # cuts can leave punctuation behind
    for row in result:
        assert set(pattern.findall(row["text"])) <= set(pattern.findall(rows[row["doc_id"]]["text"]))
        assert row["n_chars"] == len(row["text"]) and 0 < row["taken"]
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "aa", "s", 0)], documents.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, tiny).count() <= 2
        assert stage(spark, odd.limit(0), tiny).count() == 0
