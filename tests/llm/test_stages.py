"""Corpus steps on tables whose columns are named like the steps' own, and near-copies against brute force."""

from __future__ import annotations

import random
import tracemalloc
from itertools import product

from shelfwise.llm import linedup, minhash, mixing, quality, toxicity


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def test_own_columns_survive_names_that_steps_use(spark):
    names = ["doc_id", "text", "source", "size", "copies", "source_size", "target", "n_lines", "n_removed", "n_words", "failures", "row", "mark", "kept", "score"]
    text = " ".join(_words(1, 40))
    rows = [(i, f"{text}\nline {i} is a longer line of its own {' '.join(_words(i, 30))}", f"s{i % 2}", *([i + 100] * 12)) for i in range(30)]
    docs = spark.createDataFrame(rows, names)
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    for step in (lambda d: toxicity.drop_toxic(d, labels), lambda d: linedup.drop_repeated_lines(d, counts=False), minhash.drop_near_copies, mixing.repeated_documents):
        docs = step(docs)
        assert docs.columns == names
        found = docs.select(names).collect()
        assert found and all(r[c] == r.doc_id + 100 for r in found for c in names[3:])
    assert mixing.mix_sources(docs).select("size", "copies").first().size < 100
    assert quality.quality_ledger(docs).select("n_words", "failures").first().n_words > 30
    assert linedup.drop_repeated_lines(docs).select("n_lines").first().n_lines == 1


def test_groups_of_near_copies_equal_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for group in range(6):
        base = _words(group, 90)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(90)] = "changed" + str(rng.randrange(10**6))
            texts.append(copy)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in minhash.near_copies(docs).collect()} == dict(enumerate(group))


def test_learning_toxicity_takes_little_memory_here(spark):
    # Made-up words: one is in every toxic text only, hundreds of others are in several texts.
    words = ["".join(x) for x in product("abcdefgh", repeat=3)]
    rows = [(i, " ".join(words[i * 7 % 256 :: 3]) + (" grobnik" if i % 2 else ""), i % 2) for i in range(120)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tracemalloc.start()
    try:
        model = toxicity.learn_toxicity(sample)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 << 20
    assert model.score(["grobnik"]) > 0 > model.score(["abc"])
