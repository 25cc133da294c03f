"""Leaked test items, phrases and clusters against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import centroids, decontamination, fmindex, phrases

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text(seed: int, words: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(words))


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(1)
    for _ in range(200):
        symbols = np.append(rng.integers(0, 4, rng.integers(0, 30)), 0)
        stop = [next(e for e in range(i, len(symbols)) if symbols[e] == 0) for i in range(len(symbols))]
        expected = sorted(range(len(symbols)), key=lambda i: (symbols[i : stop[i]].tolist(), stop[i]))
        assert fmindex.suffix_order(symbols).tolist() == expected


def test_index_finds_every_place():
    rng = np.random.default_rng(2)
    symbols = np.append(rng.integers(0, 6, 3000), 0)
    index = fmindex.PhraseIndex(symbols, 9)
    wanted = rng.integers(1, 8, (200, 3))
    found, low, high = index.search(wanted)
    places = {f: sorted(index.locate(np.arange(a, b)).tolist()) for f, a, b in zip(found.tolist(), low.tolist(), high.tolist())}
    for i, phrase in enumerate(wanted):
        assert places.get(i, []) == [k for k in range(len(symbols) - 2) if (symbols[k : k + 3] == phrase).all()]


@pytest.fixture(scope="module")
def leaky(spark):
    items = [(1, _text(1, 30)), (10, _text(2, 12).upper() + "!"), (2, "only three words"), (3, None), (4, " -- "), (5, _text(1, 30)), (None, _text(7, 15)), (2, _text(8, 11))]
    part = " ".join(_text(1, 30).split()[5:18])
    texts = [
        _text(3, 50) + " " + part.title() + ", " + _text(4, 20),
        "x" + part,
        f"{part}\n{part} only\tthree. Words",
        None,
        "",
        "éé only three words ñ",
        _text(7, 15),
        _text(5, 20000) + " " + _text(2, 12) + _text(6, 9),
    ]
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, leaks string, n_words long")
    return docs, spark.createDataFrame(items, "item_id long, text string")


def _leaks(docs, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))

    holders = defaultdict(set)
    for item in items:
        own = words(item.text)
        length = min(10, len(own))
        for k in range(len(own) - length + 1 if length else 0):
            holders[tuple(own[k : k + length])].add(item.item_id)
    out = {}
    for doc in docs:
        own, hit, found = words(doc.text), set(), set()
        for length in {len(w) for w in holders}:
            for k in range(len(own) - length + 1):
                if tuple(own[k : k + length]) in holders:
                    hit |= set(range(k, k + length))
                    found |= holders[tuple(own[k : k + length])]
        ids = sorted(str(i) for i in found if i is not None)
        out[doc.doc_id] = (len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
    return out


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 300])
def test_leaks_equal_brute_force(leaky, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    docs, items = leaky
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.leak_summary(docs, items).collect()}
    assert got == _leaks(docs.collect(), items.collect())
    assert sum(r[4] for r in got.values()) >= 5


def test_removed_leaks_leave_the_rest(leaky):
    docs, items = leaky
    got = decontamination.remove_leaks(docs, items)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.where("leaks = 'mine' and n_words = 5").collect()}
    assert texts[0] == _text(3, 50) + " , " + _text(4, 20)
    assert texts[3] is None and texts[4] == "" and texts[5] == "éé  ñ"
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).where("leaks.n_hit > 0").count() == 0


def _phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        rows = []
        for p, a in found.items():
            if p not in held:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p, -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    texts = [_text(i, 60, "abc") for i in range(40)] + [_text(5, 400, "ab")] * 9
    texts += ["A  b\tc; a b\x0bc", "a a a a a a a a a", "é é. É é", "", None, " . ", "end", _text(9, 30000, "abcdefgh")]
    rows = [(t, ["en", "es", None][i % 3], i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "text string, lang string, a long")
    wanted = _phrases([(r.lang, r.text) for r in docs.collect()], 5, 300)
    assert len(wanted) > 500
    assert sorted(map(tuple, phrases.find_phrases(docs, least=5, top=300).collect())) == wanted
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_loosened_bounds_hold():
    rng = np.random.default_rng(3)
    for _ in range(200):
        old = rng.standard_normal((4, 3)) * 5
        new = old + rng.standard_normal((4, 3)) * rng.choice([0, 0.5, 3])
        radius = rng.random(4) * 3
        most = centroids.loosening(old, new, radius)
        assert (most <= np.linalg.norm(new - old, axis=1).max() + 1e-9).all()
        for i in range(4):
            way = rng.standard_normal((300, 3))
            points = old[i] + way / np.linalg.norm(way, axis=1, keepdims=True) * radius[i] * rng.random((300, 1)) ** 0.1
            for j in {0, 1, 2, 3} - {i}:
                nearer = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                assert nearer.max() <= most[i] + 1e-9


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.standard_normal((12, 64))[rng.integers(0, 12, 500)] + rng.standard_normal((500, 64)) * 0.4, np.zeros((30, 64))])
    points[10:20] = points[9]
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)]
    odd = [(900, None, "x"), (901, [1.0] * 63, "x"), (902, [float("nan")] * 64, "x"), (903, [None] * 64, "x"), (904, [float("inf")] * 64, "x"), (905, [], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    steps = np.floor(points * 1024).astype(np.int64)
    middle = steps[sorted(range(len(steps)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    for last in [False] * 10 + [True]:
        far = np.square(steps[:, None] - middle).sum(2)
        own = far.argmin(1)
        if not last:
            middle = np.array([steps[own == k].sum(0) // (own == k).sum() if (own == k).any() else middle[k] for k in range(8)])
    near = far.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    expected = {(i, int(own[i]), int(near[i]), int(near[own == own[i]].sum()), int(near.sum()), digests[own[i]]) for i in range(len(steps))}
    assert set(map(tuple, centroids.cluster_summary(frame).collect())) == expected
    assert centroids.cluster_summary(frame.where("vec_id < 3")).count() == 3
    assert centroids.cluster_summary(frame.where(F.col("vec_id") >= 900)).count() == 0
