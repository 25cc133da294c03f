"""Find phrases: words that follow each other far more often than their parts occur."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.llm.textbytes import Texts, joined, mix, slices

#: Most words of a phrase. Chunks overlap by one word less, so a phrase starts in one chunk only and lies in it whole.
LONGEST = 4
#: About how many words lie between two places where chunks begin.
CHUNK_WORDS = 24
#: Bits of the filter that keeps rare phrases out of the shuffles. If it fills up, they carry more rows and the result is the same.
FILTER_BITS = 1 << 27

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True


def parse(texts: Texts) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Cut texts into chunks at places that their own words choose.

    A piece of text ends at a mark or line end. A chunk begins where a piece begins and wherever the hash of the next three
    words is a multiple of CHUNK_WORDS, and it runs on over the first three words of the next chunk of its piece. So
    equal passages give equal chunks wherever they stand. Gives for each chunk its row, the number of its words
    before the next chunk's, and all its words in lower case with spaces between.
    """
    data = _PLAIN[texts.data]
    stop = _STOP[data]
    begin, end = Texts(data, texts.starts, texts.ends).runs(~stop & (data != 32))
    n = len(begin)
    if not n:
        return begin, begin, []
    row, stops = texts.row_of(begin), np.cumsum(stop)[begin]
    piece = np.concatenate([[True], (row[1:] != row[:-1]) | (stops[1:] != stops[:-1])])
    last = np.cumsum(end - begin + 1) - 1
    first = last - (end - begin)
    plain = data[np.minimum(np.arange(last[-1] + 1) - np.repeat(first - begin, end - begin + 1), len(data) - 1)]
    plain[last] = 32
    piece_end = np.append(np.flatnonzero(piece)[1:], n)[np.cumsum(piece) - 1]
    fits = np.flatnonzero(np.arange(n) + LONGEST - 1 <= piece_end)
    words = Texts(plain, np.zeros(1, np.int64), np.array([len(plain)]))
    start = piece.copy()
    start[fits[words.hashes(first[fits], last[fits + LONGEST - 2]) % np.uint64(CHUNK_WORDS) == 0]] = True
    start = np.flatnonzero(start)
    own = np.diff(np.append(start, n))
    final = np.minimum(start + own + LONGEST - 1, piece_end[start]) - 1
    together = plain.tobytes()
    return row[start], own, [together[b:e] for b, e in zip(first[start].tolist(), last[final].tolist())]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, texts in slices(batch["text"]):
            row, own, chunks = parse(texts)
            columns = [batch["lang"].take(pa.array(row + first)), pa.array(own, pa.int64()), pa.array(chunks, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "own", "chunk"])


class _Runs:
    """Runs of words that start in one batch of distinct chunks, with how often each occurs."""

    def __init__(self, batch: pa.RecordBatch, first: int, last: int, texts: Texts, frequent: np.ndarray | None):
        self.texts, self.frequent = texts, frequent
        self.begin, self.end = texts.runs(texts.data != 32)
        self.row = texts.row_of(self.begin)
        words = np.bincount(self.row, minlength=last - first)
        own = batch["own"].to_numpy()[first:last][self.row]
        self.starts = np.arange(len(self.row)) - (np.cumsum(words) - words)[self.row] < own
        self.times = batch["times"].to_numpy()[first:last][self.row]
        langs = batch["lang"].slice(first, last - first).dictionary_encode()
        names = joined([x.encode() for x in langs.dictionary.to_pylist()])
        self.salt = mix(names.hashes(names.starts, names.ends) + np.uint64(1))[langs.indices.to_numpy()][self.row]

    def usual(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each length up to ``longest``: starts and keys of runs whose two next shorter runs are both in the filter."""
        at = np.arange(len(self.row))
        for length in range(1, longest + 1):
            key = mix(self.texts.hashes(self.begin[at], self.end[at + length - 1]) ^ self.salt[at])
            yield at, key, length
            if length < longest:
                passed = np.zeros(len(self.row) + 1, bool)
                passed[at[self.known(key)]] = True
                at = np.flatnonzero(passed[:-1] & passed[1:])
                at = at[self.row[at] == self.row[at + 1]] if length == 1 else at

    def known(self, key: np.ndarray) -> np.ndarray:
        bit = key & np.uint64(FILTER_BITS - 1)
        return self.frequent[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0

    def counted(self, at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of the runs that start here, one start of each, and how often it occurs."""
        here = self.starts[at]
        at, key = at[here], key[here]
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        times = np.add.reduceat(self.times[at[order]], new) if len(new) else np.zeros(0, np.int64)
        return key[new], at[order][new], times


def _keys(length: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that counts runs of ``length`` words by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent.value, np.uint8) if frequent else None
        for batch in batches:
            for first, last, texts in slices(batch["chunk"]):
                runs = _Runs(batch, first, last, texts, bits)
                *_, (at, key, _) = runs.usual(length)
                key, _, times = runs.counted(at, key)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(times)], ["key", "times"])

    return run


def _phrases(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that counts runs of words of every length that are in the filter, by their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent.value, np.uint8)
        for batch in batches:
            for first, last, texts in slices(batch["chunk"]):
                runs, data = _Runs(batch, first, last, texts, bits), texts.data.tobytes()
                for at, key, length in runs.usual(LONGEST):
                    some = runs.known(key)
                    _, at, times = runs.counted(at[some], key[some])
                    words = [data[b:e] for b, e in zip(runs.begin[at].tolist(), runs.end[at + length - 1].tolist())]
                    columns = [batch["lang"].take(pa.array(runs.row[at] + first)), pa.array(words, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(at), length, np.int32)), pa.array(times)], ["lang", "phrase", "words", "times"])

    return run


def frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """Runs of 1 to LONGEST words that occur at least ``least`` times in their language: lang, phrase, words, f.

    ``chunks`` are distinct, with the number of their ``times``. Runs of one length are counted by hash before the next:
    a run can only be frequent if its two next shorter runs are. Frequent hashes set bits in a filter of fixed size, which alone
    reaches the driver and the tasks. What passes it in the end is counted by its words, so no hash decides a result.
    """
    context = chunks.sparkSession.sparkContext
    bits, shared = np.zeros(FILTER_BITS // 8, np.uint8), None
    for length in range(1, LONGEST + 1):
        found = chunks.mapInArrow(_keys(length, shared), "key long, times long").groupBy("key").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
        place = F.pmod("key", F.lit(FILTER_BITS)) + 1
        parts = found.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        for r in parts.toLocalIterator():
            size = len(r.bits)
            bits[(r.part - 1) * size : r.part * size] |= np.frombuffer(bytes(r.bits), np.uint8)
        if shared:
            shared.unpersist()
        shared = context.broadcast(bits.tobytes())
    rows = chunks.mapInArrow(_phrases(shared), "lang string, phrase string, words int, times long")
    return rows.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("f")).where(F.col("f") >= least)


def find_phrases(docs: DataFrame, least: int = 30, top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language in ``docs`` (text, lang).

    Words are runs of anything but spaces and tabs, with A-Z in lower case; a phrase does not cross ``.,;:!?`` or a line
    end. Null languages count as ``und``, null texts as empty. Every phrase with at least ``least`` places is scored: cut in two
    where it scores lowest (of equals at the first place), its score is 2,000,000 x a / (l + r), rounded down, for a places
    of the phrase and l and r of its parts. A phrase is dropped if a longer candidate that holds it has at least
    ``share`` percent of its places.

    Texts are parsed into overlapping chunks, and words are counted once in each distinct chunk, times the chunk's places.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_parse, "lang string, own long, chunk string")
    chunks = stored(rows.groupBy("lang", "own", "chunk").agg(F.count("*").alias("times")), "chunks")
    counts = stored(frequent_phrases(chunks, least), "phrases")
    long = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("split"))

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("cut"), F.array_join(F.slice("split", F.lit(1), k), " ").alias("left"), F.array_join(F.slice("split", k + 1, F.col("words") - k), " ").alias("right")))
    parts = long.select("lang", "phrase", "words", "a", F.inline(cuts))
    single = counts.select("lang", "phrase", "f")
    parts = parts.join(single.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    parts = parts.join(single.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    exact = F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    parts = parts.withColumn("score", F.call_function("div", exact, F.col("l").cast("decimal(20,0)") + F.col("r")))
    best = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("split", at, size), " ")))),
        lambda x: x != F.col("phrase"))
    held = long.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    share_of = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * share
    kept = best.join(held, ["lang", "phrase"], "left").where(~F.coalesce(share_of, F.lit(False)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score", F.pmod(F.xxhash64("phrase"), F.lit(256)).alias("deal"))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
