"""Hard negatives, collocations and passage removal against brute force on made-up rows that hold
nulls, empty and long texts, ties, repeats and columns named like the operators' own."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import collocations, hard_negatives, hashes, substring_dedup

VECTORS = "vec_id long, embedding array<float>, label int, rank int, bits string"


def vector_rows(seed: int, n: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    # Few different values, so that many scores tie; two rows are far larger than the others.
    rows = [(i, (draw.integers(-3, 6, 9) / 7).tolist(), int(draw.integers(3)), 1, "x")
            for i in range(n)]
    rows[4] = (4, [1e6] * 9, 0, 1, "x")
    rows[5] = (5, [-1e12] * 9, 1, 1, "x")
    odd = [(n, None, 1), (n + 1, [0.1] * 9, None), (n + 2, [0.1] * 8 + [None], 1),
           (n + 3, [float("nan")] * 9, 1), (n + 4, [float("inf")] * 9, 1), (n + 5, [], 1),
           (n + 6, [0.5, 0.5], 1), (None, [0.1] * 9, 1)]
    return [*rows, *[(*row, 1, "x") for row in odd], rows[10], rows[10]]


def negatives_by_brute_force(rows: list[tuple], every: int) -> list[tuple]:
    held = {i: (v, label) for i, v, label, *_ in rows
            if i is not None and label is not None and v and all(
                x is not None and np.isfinite(x) for x in v)}
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, (v, _) in held.items()}
    found = []
    for anchor in [i for i in held if i % every == 0]:
        score = lambda i: sum(a * b for a, b in zip(whole[anchor], whole[i]))
        others = sorted((-score(i), i) for i in held
                        if i != anchor and len(whole[i]) == len(whole[anchor]))
        same = [x for x in others if held[x[1]][1] == held[anchor][1]][:5]
        for high, positive in same:
            fit = [(-s, i) for s, i in others if held[i][1] != held[anchor][1]
                   and 80 * -high <= 100 * -s <= 100 * -high][:5]
            found += [(anchor, positive, rank, i, -high, s)
                      for rank, (s, i) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [16, 32_768])
def test_hard_negatives_equal_all_products(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "LEAST_PER_SHARD", shard)
    rows = vector_rows(shard, 120)
    vectors = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0)
    expected = negatives_by_brute_force(rows, 3)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100
    none = hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 3 == 0)
    assert none.collect() == []


def test_bit_planes_keep_every_number():
    for values in ([[0] * 9], [[-1, 5, -8, 7, 0, 3, 2, 1, 1], [127, -128] * 4 + [1]],
                   [[2 ** 70, -2 ** 71, 3]]):
        numbers = np.array(values, object if max(map(max, values)) > 2 ** 62 else "i8")
        planes = hard_negatives.bit_planes(numbers)
        assert hard_negatives.components(planes)[:, :numbers.shape[1]].tolist() == values
        anchors = hard_negatives.components(planes)
        assert hard_negatives.scores(anchors, planes).tolist() == [
            [sum(a * b for a, b in zip(x, y)) for x in values] for y in values]


TEXTS = "doc_id long, text string, lang string, words int, phrase string, n long"


def phrase_rows() -> list[tuple]:
    draw = np.random.default_rng(5)
    words = ["new", "york", "City", "of", "the", "é́", "a\x00b", "\x1c", "stock", "exchange"]
    texts = [None, "", " ,, .\n", "new york " * 300, "new york stock exchange, " * 40]
    texts += [" ".join(draw.choice(words, draw.integers(1, 60))) + draw.choice(list(".,;:!?\n\r\t "))
              + "the new york City" for _ in range(80)]
    return [(i, t, [None, "en", "de", "und"][i % 4], 1, "x", 1) for i, t in enumerate([*texts, texts[4]])]


def phrases_by_brute_force(rows: list[tuple], least: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5)
                                         for i in range(len(words) - k + 1))
    found = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(
            q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p, a in frequent.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in frequent.items()):
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((lang, " ".join(p), a, c[p[:k]], c[p[k:]],
                              sum(n for q, n in c.items() if len(q) == 1), score))
    return sorted(found)


@pytest.mark.parametrize("least", [1, 4, 30])
def test_collocations_equal_all_phrases(spark, least):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, TEXTS).repartition(3)
    expected = phrases_by_brute_force(rows, least)
    assert sorted(map(tuple, collocations.collocations(docs, least).collect())) == expected
    assert len(expected) > 5
    assert collocations.collocations(docs.limit(0)).collect() == []


def passage_rows() -> list[tuple]:
    draw = np.random.default_rng(6)
    word = lambda: "w%d" % draw.integers(400)
    shared = [[word() for _ in range(n)] for n in (50, 51, 75, 130)]
    texts = [None, "", "  \n", "a " * 200, "a\x0b" * 130, " ".join(shared[3]), " ".join(shared[3][40:])]
    for _ in range(60):
        parts = [[word() for _ in range(draw.integers(0, 30))], shared[draw.integers(4)],
                 [word() for _ in range(draw.integers(0, 70))], shared[draw.integers(4)][:60]]
        texts.append(" ".join(sum(parts, [])))
    ids = draw.permutation(len(texts)).tolist()
    rows = [(i, t, "kept", 1, "x", 1) for i, t in zip(ids, texts)]
    return [*rows, rows[8], rows[8], (None, texts[9], "kept", 1, "x", 1), (ids[9], texts[10], "", 1, "", 1)]


def passages_by_brute_force(rows: list[tuple], length: int) -> list[tuple]:
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    first: dict = {}
    for doc, text, *_ in rows:
        words = split(text)
        for i in range(len(words) - length + 1 if doc is not None else 0):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, doc), doc)
    found = []
    for doc, text, *_ in rows:
        words, gone = split(text), set()
        for i in range(len(words) - length + 1 if doc is not None else 0):
            if first[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        kept = [w for i, w in enumerate(words) if i not in gone]
        found.append((-1 if doc is None else doc, len(words), len(gone), " ".join(kept)))
    return sorted(found)


@pytest.mark.parametrize("length, parts", [(50, 4), (50, 1), (7, 3), (1, 2)])
def test_repeated_passages_go_once(spark, length, parts):
    rows = passage_rows()
    docs = spark.createDataFrame(rows, TEXTS.replace("lang", "starts")).repartition(parts)
    got = substring_dedup.without_repeated_passages(docs, length)
    assert sorted((-1 if r.doc.doc_id is None else r.doc.doc_id, r.n_words, r.n_removed, r.kept)
                  for r in got.collect()) == passages_by_brute_force(rows, length)
    assert substring_dedup.without_repeated_passages(docs.limit(0)).collect() == []


def test_finding_passages_needs_little_memory_per_word():
    words = [str(i) for i in range(200_000)]
    slice_of_texts = pa.RecordBatch.from_pydict({
        "doc_id": pa.array(range(200), pa.int64()), "text_key": pa.array(range(200), pa.int64()),
        "text": [" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]})
    every_cell = np.full(hashes.BITS // 8, 255, "u1")
    session = SimpleNamespace(sparkContext=SimpleNamespace(
        broadcast=lambda value: SimpleNamespace(value=value)))
    find = substring_dedup.repeated_windows(50, every_cell, session)
    tracemalloc.start()
    found = sum(len(columns["high"]) for columns in find(slice_of_texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 200 * 951
    assert peak < 250 * len(words)


def test_bitmaps_lose_no_key(spark):
    keys = np.random.default_rng(7).integers(-2 ** 63, 2 ** 63 - 1, 5000)
    bitmap = hashes.marked(spark.createDataFrame([(int(k),) for k in keys[:2500]], "key long"))
    found = hashes.is_marked(bitmap, keys.view("u8"))
    assert found[:2500].all() and found[2500:].mean() < 0.01
