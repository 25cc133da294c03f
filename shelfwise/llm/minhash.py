"""Find near-copies of texts with ProbMinHash signatures over weighted word shingles."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import components
from shelfwise.llm.tables import stored
from shelfwise.llm.textbytes import Texts, mix, parities
from shelfwise.llm.words import map_texts

WORDS = 5
BANDS = 25
ROWS = 5
#: Bits that tell most pairs of sets apart before the sets are fetched.
SET_BITS = 512


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct five-word shingle; a text of one to four words is one shingle."""
    begin, end = texts.words()
    row, word = texts.row_of(begin), texts.hashes(begin, end)
    count = np.bincount(row, minlength=len(texts.starts))
    first = np.concatenate([[0], np.cumsum(count)])[:-1]
    inside = np.arange(len(word)) - first[row]
    hashes = np.zeros(len(word), np.uint64)
    padded = np.concatenate([word, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        there = inside + k < count[row]
        hashes = mix(hashes + np.where(there, padded[k : k + len(word)], np.uint64(k + 1)))
    whole = (inside + WORDS <= count[row]) | ((inside == 0) & (count[row] < WORDS))
    keys = np.stack([row[whole].astype(np.uint64), hashes[whole]], 1)
    order = np.lexsort([keys[:, 1], keys[:, 0]])
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(1)
    at = np.flatnonzero(new)
    return keys[at, 0].astype(np.int64), keys[at, 1], np.diff(np.append(at, len(keys)))


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """For each text, the element that arrives first at each of ``size`` places.

    Every element sends arrivals at a rate equal to its weight, each to a random place; both are drawn from its hash, so
    equal elements send alike. Two texts agree at a place with their probability Jaccard similarity. An
    element stops once its next arrival comes after the last place of its text was first reached.
    """
    earliest = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, np.uint64)
    time = np.zeros(len(row))
    step = np.uint64(0)
    while len(row):
        step += np.uint64(1)
        draw = mix(element + mix(step[None]))
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        place = row * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        winner[place[won]] = element[won]
        last = earliest.reshape(texts, size).max(1) if step < 8 or step % 16 == 0 else last
        go = time < last[row]
        row, element, weight, time = row[go], element[go], weight[go], time[go]
    return winner.reshape(texts, size)


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """A key for each of ``bands`` equal parts of every signature."""
    found = found.reshape(len(found), bands, found.shape[1] // bands)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), found.shape[:2])
    for k in range(found.shape[2]):
        keys = mix(keys + found[:, :, k])
    return keys


def key_lists(keys: np.ndarray, text: np.ndarray, texts: int) -> pa.ListArray:
    """For each of ``texts`` texts the list of its different keys."""
    order = np.lexsort([keys, text])
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    ends = np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=texts))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, keys[new])


def _bands(texts: Texts) -> dict[str, object]:
    """The buckets of every text; none for a text without words.

    Bands with all weights 1 find texts by the similarity of their shingle sets, however often one of them repeats a
    passage. Texts with repeated shingles also have weighted bands; for all others these would be the same.
    """
    row, element, count = shingles(texts)
    some, skewed = np.unique(row), np.unique(row[count > 1])
    keys, text = [], []
    for chosen, weight in ((some, np.ones(len(row))), (skewed, 1 + np.log(count))):
        own = np.isin(row, chosen)
        found = signatures(np.searchsorted(chosen, row[own]), element[own], weight[own], len(chosen), BANDS * ROWS)
        keys.append(band_keys(found, BANDS).ravel().view(np.int64))
        text.append(np.repeat(chosen, BANDS))
    return {"bands": key_lists(np.concatenate(keys), np.concatenate(text), len(texts.starts))}


def _sets(texts: Texts) -> dict[str, object]:
    row, element, _ = shingles(texts)
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts.starts)))]).astype(np.int32)
    return {"shingles": pa.ListArray.from_arrays(ends, element.view(np.int64)), "bits": parities(row, element, len(texts.starts), SET_BITS // 64)}


def bits_apart(one: Column, two: Column, size: int) -> Column:
    """In how many bits two lists of ``size`` longs differ."""
    return reduce(add, (F.bit_count(one[k].bitwiseXOR(two[k])) for k in range(size)))


def sets_may_link(similarity: float) -> Callable[[Column, Column], Column]:
    """Whether two sets can be this similar, judged by their sizes and the bits of ``parities``."""

    def may_link(one: Column, two: Column) -> Column:
        both = one["size"] + two["size"]
        apart = F.greatest(bits_apart(one["bits"], two["bits"], SET_BITS // 64), F.abs(one["size"] - two["size"]))
        return apart * (1 + similarity) <= both * (1 - similarity) + 1e-6

    return may_link


def _verifier(sets: DataFrame, similarity: float) -> Callable[[DataFrame], DataFrame]:
    """Keep the pairs (a, b) whose shingle sets have at least this Jaccard similarity."""

    def verified(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("mark").alias("a"), F.col("shingles").alias("of_a"))
        two = sets.select(F.col("mark").alias("b"), F.col("shingles").alias("of_b"))
        both = F.size(F.array_intersect("of_a", "of_b"))
        near = both >= similarity * (F.size("of_a") + F.size("of_b") - both)
        return pairs.join(one, "a").join(two, "b").where(near).select("a", "b")

    return verified


def linked(shared: DataFrame, traits: DataFrame, may_link: Callable[[Column, Column], Column], verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Groups (id, component) of marks that share a bucket and pass ``verified``, which filters pairs (a, b).

    ``shared`` has bucket, mark and lead (the smallest mark of the bucket). ``traits`` has mark and a small value, traits;
    ``may_link`` tells from the values of two marks whether ``verified`` could keep them, so that most other pairs are never
    made. Each mark is first held against the lead of its bucket; only where a bucket still spans several groups are its
    members of different groups compared with each other, so large groups cost little and no link is left out.
    """
    stars = shared.where("mark <> lead").select(F.col("mark").alias("a"), F.col("lead").alias("b")).distinct()
    stars = stars.join(traits.toDF("a", "of_a"), "a").join(traits.toDF("b", "of_b"), "b").where(may_link(F.col("of_a"), F.col("of_b")))
    stars = stored(verified(stored(stars.select("a", "b"), "star-pairs")), "stars")
    groups = components(stars)
    placed = shared.join(groups, F.col("mark") == F.col("id"), "left")
    placed = placed.select("bucket", "mark", F.coalesce("component", "mark").alias("component"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_rows = stored(placed.join(open_buckets.select("bucket"), "bucket").join(traits, "mark"), "open")
    one = open_rows.select("bucket", F.col("mark").alias("a"), F.col("component").alias("x"), F.col("traits").alias("of_a"))
    two = open_rows.select("bucket", F.col("mark").alias("b"), F.col("component").alias("y"), F.col("traits").alias("of_b"))
    rest = one.join(two, "bucket").where((F.col("x") < F.col("y")) & may_link(F.col("of_a"), F.col("of_b"))).select("a", "b").distinct()
    return components(stars.union(verified(stored(rest, "rest-pairs"))))


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose five-word shingle sets are at least ``similarity`` alike.

    Equal texts are one class from the start. Classes that share a band of their signatures are candidates.
    Links are transitive. Returns doc_id, mark (a hash of the text), component (the group, told apart even where ids are
    null or repeated), group_id (smallest doc_id of the group) and kept (true for that document). A text without words is linked only with equal texts; null counts as empty.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = docs.select("doc_id", text).withColumn("mark", F.xxhash64("text"))
    signed = stored(map_texts(docs, "bands array<long>", _bands), "bands")
    classes = signed.groupBy("mark").agg(F.min("bands").alias("bands"))
    members = stored(classes.select("mark", F.explode("bands").alias("bucket")), "members")
    leads = members.groupBy("bucket").agg(F.min("mark").alias("lead"), F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(leads, "bucket").select("bucket", "mark", "lead"), "shared")
    needed = shared.select(F.col("mark").alias("of_mark")).distinct()
    texts = docs.join(needed, F.col("mark") == F.col("of_mark"), "left_semi").select("mark", "text")
    sets = stored(map_texts(texts, "shingles array<long>, bits array<long>", _sets).dropDuplicates(["mark"]), "shingles")
    traits = sets.select("mark", F.struct(F.size("shingles").alias("size"), "bits").alias("traits"))
    groups = linked(shared, traits, sets_may_link(similarity), _verifier(sets, similarity))
    named = signed.select("doc_id", "mark").join(groups, F.col("mark") == F.col("id"), "left")
    named = stored(named.select("doc_id", "mark", F.coalesce("component", "mark").alias("component")), "groups")
    first = named.groupBy(F.col("component").alias("of_group")).agg(F.min("doc_id").alias("group_id"))
    named = named.join(first, F.col("component") == F.col("of_group"))
    return named.select("doc_id", "mark", "component", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near-copies; columns are kept."""
    kept = near_copies(docs, similarity).where("kept").groupBy("component").agg(F.min("mark").alias("mark"), F.min("group_id").alias("group_id"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"), F.col("doc_id").alias("group_id"))
    same = (rows["mark"] == kept["mark"]) & rows["group_id"].eqNullSafe(kept["group_id"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["mark"]).select("row.*")
