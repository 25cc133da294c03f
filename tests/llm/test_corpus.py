"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import graph, language, linedup, minhash, mixing, packing, quality, repeats, sharding, toxicity, vectors
from shelfwise.llm.suffixes import suffix_array

DOCS = "doc_id long, text string, lang string, source string, row string, size long"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empties, repeats, a long text and columns whose names the operators use themselves."""
    base = _text(1, 80)
    texts = [base, base, base + " end", _text(2, 60) + "\n" + _text(3, 12), _text(4, 5) + "\n" + _text(3, 12), "", None, " \n ", _text(5, 6000), "é ß 12"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, None, None, None, None)], DOCS)


def _empty(docs):
    return docs.limit(0)


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(500):
        s = bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randrange(25)))
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_banded_edits_equal_the_full_table():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
            row = new
        return row[-1]

    rng = random.Random(4)
    for _ in range(2000):
        a, b = (bytes(rng.choices(b"ab", k=rng.randrange(8))) for _ in range(2))
        assert linedup.edits_within(a, b, 2) == (edits(a, b) <= 2)
        most = rng.randrange(1, 8)
        assert linedup.edits_within(a, b, most) == (edits(a, b) <= most)


def test_pairs_compared_together_equal_pairs_compared_alone():
    rng = random.Random(6)
    pairs = [(b"", b""), (b"", b"ab"), (b"", b"abc"), (b"ab", b""), (b"x" * 5200, b"x" * 5190 + b"y" * 200)] * 5
    for size in (1, 20, 59, 60, 101, 400):
        for _ in range(60):
            one = two = bytes(rng.choices(b"abcd", k=size))
            for _ in range(rng.randrange(2 * linedup.edits_allowed(size, size))):
                at = rng.randrange(len(two) + 1)
                two = two[:at] + bytes(rng.choices(b"abcd", k=rng.randrange(2))) + two[at + rng.randrange(2) :]
            pairs.append((one, two))
    near = linedup.near_pairs(*(pa.array(x, pa.binary()) for x in zip(*pairs)))
    assert near.tolist() == [linedup.edits_within(a, b, linedup.edits_allowed(len(a), len(b))) for a, b in pairs]


def test_texts_that_share_a_bucket_but_little_else_are_never_paired(spark):
    """Forty texts with half of their shingles in common, and a copy of one of them with one more."""
    sets = [list(range(50)) + list(range(100 * k, 100 * k + 50)) for k in range(1, 41)]
    sets.append([*sets[0], 7777])
    row = np.repeat(np.arange(41), [len(x) for x in sets])
    bits = minhash.parities(row, minhash.mix(np.concatenate(sets).astype(np.uint64)), 41, minhash.SET_BITS // 64).to_pylist()
    traits = spark.createDataFrame([(i, (len(x), b)) for i, (x, b) in enumerate(zip(sets, bits))], "mark long, traits struct<size int, bits array<long>>")
    shared = spark.createDataFrame([(1, i, 0) for i in range(41)], "bucket long, mark long, lead long")
    seen = []

    def verified(pairs):
        seen.extend((r.a, r.b) for r in pairs.collect())
        return pairs

    groups = minhash.linked(shared, traits, minhash.sets_may_link(0.8), verified)
    assert seen == [(40, 0)]
    assert {(r.id, r.component) for r in groups.collect()} == {(40, 0)}


def test_repeated_passages_go_from_their_second_place_on(docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeat_summary(rows).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in rows.collect()):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert got[doc_id] == (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert repeats.repeat_summary(_empty(docs)).count() == 0


def test_every_document_has_one_slot(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(_empty(docs)).count() == 0


def test_mix_comes_near_its_targets(spark):
    rows = [(i, _text(i, 5 + i % 40), None, ["a", "b", None][i % 3], None, None) for i in range(600)]
    taken = mixing.document_shares(spark.createDataFrame(rows, DOCS))
    sums = taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("most")).collect()
    assert len(sums) == 3
    for r in sums:
        assert abs(r.taken - r.target) < 0.01 * r.target and r.most <= 2
    total = sum(r.source_size for r in sums)
    assert abs(sum(r.target for r in sums) - 1.5 * total) < 1e-6 * total


def test_mix_handles_odd_rows(docs):
    assert mixing.document_shares(docs).count() == docs.count()
    assert mixing.mix_sources(docs).select("row").count() == docs.count()
    assert mixing.document_shares(_empty(docs)).count() == 0


def test_packed_pieces_rebuild_every_document(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs.where("doc_id > 0"), with_ids=True).collect()
    for r in docs.where("doc_id > 0").collect():
        own = sorted((p.piece, p.ids) for p in pieces if p.doc_id == r.doc_id)
        assert [x for _, ids in own for x in ids] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.SEQUENCE
    assert packing.pack_documents(_empty(docs)).count() == 0


def test_lines_within_two_edits_of_an_earlier_one_go(spark):
    line = "one two three four five six"
    rows = [(1, f"{line}\nshort", None, None, None, None), (2, f"{line[:-1]}\nshort\n{line}", None, None, None, None), (3, None, None, None, None, None)]
    got = {r.doc_id: (r.text, r.n_removed) for r in linedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (f"{line}\nshort", 0), 2: ("", 3), 3: (None, 0)}


def test_longer_lines_may_differ_by_more_edits(spark):
    words = [_text(i, 30 + i).split() for i in range(60)]
    changed = [" ".join(["zzzzz" if k == 9 else x for k, x in enumerate(w)]) for w in words]
    other = [" ".join(["zzzzz" if k % 4 == 1 else x for k, x in enumerate(w)]) for w in words]
    texts = ["\n".join(map(" ".join, words)), "\n".join(changed), "\n".join(other)]
    rows = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.n_removed for r in linedup.drop_repeated_lines(rows).collect()}
    assert got == {0: 0, 1: 60, 2: 0}


def test_close_lines_are_those_that_all_pairs_would_give(spark):
    """Lines of 20 to 400 bytes, each with copies that up to two edits or one changed passage tell apart."""
    rng = random.Random(11)
    lines = set()
    for size in (20, 21, 45, 59, 60, 61, 130, 400):
        for _ in range(6):
            line = rng.choices("abcdefg hij", k=size)
            lines.add("".join(line))
            for _ in range(4):
                copy = list(line)
                for _ in range(rng.randint(1, 2)):
                    at = rng.randrange(len(copy))
                    copy[at : at + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
                lines.add("".join(copy))
            at, most = rng.randrange(size - 5), linedup.edits_allowed(size, size)
            lines.add("".join(line[:at]) + "q" * min(most, 5) + "".join(line[at + min(most, 5) :]))
    lines = sorted(x for x in lines if len(x) >= linedup.LEAST_CHARS and x.strip())
    group = {x: x for x in lines}
    for i, x in enumerate(lines):
        for y in lines[:i]:
            if group[x] != group[y] and linedup.edits_within(x.encode(), y.encode(), linedup.edits_allowed(len(x), len(y))):
                old, new = group[x], group[y]
                group = {k: new if g == old else g for k, g in group.items()}
    first, expected = {}, []
    for i, x in enumerate(lines):
        expected.append(int(first.setdefault(group[x], i) != i))
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in linedup.drop_repeated_lines(rows).collect()}
    assert [got[i] for i in range(len(lines))] == expected


def test_lines_of_many_pairs_travel_once_a_tile(spark, monkeypatch):
    lines = spark.range(120).selectExpr("id as mark", "100 as size", "cast(rpad(id, 100, 'x') as binary) as body")
    pairs = lines.select(F.col("mark").alias("a")).join(lines.select(F.col("mark").alias("b")), F.col("a") > F.col("b"))
    for tile_bytes, most in ((1 << 24, 120), (1 << 17, 600)):
        monkeypatch.setattr(linedup, "TILE_BYTES", tile_bytes)
        rows = linedup.tiled(pairs, lines)[0].collect()
        bodies = [(r.tile, r.a) for r in rows if r.b is None]
        assert len(rows) - len(bodies) == 120 * 119 // 2
        assert len(bodies) == len(set(bodies)) <= most
        assert {(r.tile, x) for r in rows if r.b is not None for x in (r.a, r.b)} == set(bodies)


def test_short_lines_go_only_if_equal(spark):
    chinese = "这是一个没有空格的长句子它会在别的文件里再次出现"
    texts = [f"Rights reserved.\n\nPart 1\n{chinese}", f"Part 2\n\n \nRights reserved.\nab{chinese}"]
    rows = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.text, r.n_removed) for r in linedup.drop_repeated_lines(rows).collect()}
    assert got == {0: (texts[0], 0), 1: ("Part 2\n\n ", 2)}


def test_near_copies_share_a_group(docs):
    got = {r.doc_id: r.group_id for r in minhash.near_copies(docs.where("doc_id is not null")).collect()}
    assert got[0] == got[1] == got[2] == 0
    assert got[5] == got[6] == 5
    assert len({got[i] for i in (0, 3, 4, 5, 7, 8, 9)}) == 7
    kept = minhash.drop_near_copies(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns and kept.count() == 7
    assert minhash.near_copies(_empty(docs)).count() == 0


def test_near_copies_with_a_block_repeated_in_one(spark):
    texts = [_text(i, 104) for i in range(12)]
    longer = [f"{t} " + " ".join([_text(100 + i, 11)] * 1000) for i, t in enumerate(texts)]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts + longer)]
    got = {r.doc_id: r.group_id for r in minhash.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: i % 12 for i in range(24)}


def test_texts_under_null_or_repeated_ids_all_stay(spark):
    texts = [_text(i, 40) for i in range(6)]
    rows = [(i, t, None, None, None, None) for i, t in zip([None, None, None, 5, 5, 6], texts)]
    rows += [(None, texts[0], None, None, None, None), (7, texts[3], None, None, None, None)]
    kept = minhash.drop_near_copies(spark.createDataFrame(rows, DOCS)).select("text").collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    got = {r.id: r.component for r in graph.components(links).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and got[91] == 90


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    points = np.repeat(centres, 10, 0) + rng.standard_normal((200, 16)) * 0.13
    points[7] = points[8]
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vectors.link_vectors(frame).collect()}
    exact = points.astype(np.float32).astype(np.float64)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    assert near.sum() > 300
    assert [got[i].n_links for i in range(200)] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_quality_measures_of_a_text(spark):
    rows = [(1, "a b c a b c\n\nx# y\nx# y", None, None, None, None), (2, None, None, None, None, None)]
    got = {r.doc_id: r for r in quality.document_quality(spark.createDataFrame(rows, DOCS)).collect()}
    r = got[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (10, 12, 2, 1, 6, True)
    assert got[2].n_words == 0 and not got[2].kept


def test_policy_ablation_counts_each_rule(docs):
    counts = {r.rule: (r.rejected, r.rejected_alone) for r in quality.ablations(quality.quality_ledger(docs.select("doc_id", "text")), "base").collect()}
    assert counts["few_words"][0] >= counts["few_words"][1] >= 5


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = language.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(docs):
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs).collect()}
    assert got[5] == got[6] == got[7] == "und"


def test_toxicity_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scored.where("held_out").join(labels.where("toxic is not null"), "doc_id").select("toxic", "predicted").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.7
    assert rows.predicted[rows.toxic == 0].mean() < 0.02


def test_toxicity_without_labels_is_low(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert toxicity.score_toxicity(docs, labels).where("predicted = 1").count() == 0
