"""Find and remove passages of test items in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.fmindex import PhraseIndex
from shelfwise.llm.tables import running_total, stored
from shelfwise.llm.textbytes import Texts, joined, slices

#: Words of a passage that must occur in a row; a shorter item must occur whole.
WINDOW = 10
#: Bytes of text that share one index.
SHARD_BYTES = 4 << 20
#: Bytes of test items that are searched for at once, so that no task holds more of them.
BLOCK_BYTES = 16 << 20

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

LEAKS = "struct<n_words: long, n_hit: long, spans: array<struct<first: long, words: long, begin: long, end: long>>, items: array<string>>"


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of each word: a run of digits, letters and non-ASCII characters, A-Z in lower case."""
    plain = Texts(_PLAIN[texts.data], texts.starts, texts.ends)
    begin, end = plain.runs(_IN_WORD[plain.data])
    return begin, end, plain.hashes(begin, end)


class Phrases:
    """All distinct windows of some test items as numbered words, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        items = items or [(None, None)]
        texts = joined([(text or "").encode() for _, text in items])
        begin, _, hashes = words_of(texts)
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(np.bincount(texts.row_of(begin), minlength=len(items)))
        self.ids = sorted({i for i, _ in items if i is not None})
        number = {x: i for i, x in enumerate(self.ids)}
        holders: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
        words = (symbols + 1).astype(np.int32)
        for (item, _), first, last in zip(items, np.concatenate([[0], ends]).tolist(), ends.tolist()):
            length = min(window, last - first)
            for k in range(first, last - length + 1 if length else first):
                own = holders[length][words[k : k + length].tobytes()]
                if item is not None:
                    own.add(number[item])
        self.by_length = []
        for length, found in sorted(holders.items()):
            table = np.frombuffer(b"".join(found), np.int32).reshape(-1, length)
            counts = np.array([len(x) for x in found.values()])
            self.by_length.append((table, np.cumsum(counts) - counts, counts, np.array([i for x in found.values() for i in sorted(x)], np.int64)))


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each range, end to end."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def search_shard(texts: Texts, phrases: Phrases, known: list[dict | None]) -> pa.StructArray:
    """Index one shard, search all phrases in it and merge what they cover with the leaks that are ``known`` already.

    Words that no phrase holds only part stretches of the others, so just stretches as long as the shortest phrase are indexed.
    """
    begin, end, hashes = words_of(texts)
    row = texts.row_of(begin)
    n_words = np.bincount(row, minlength=len(known))
    first_word = np.cumsum(n_words) - n_words
    edges = np.zeros(len(begin) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    if len(begin) and phrases.by_length:
        at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        symbol = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
        starts = (symbol > 0) & np.concatenate([[True], (symbol[:-1] == 0) | (row[1:] != row[:-1])])
        stops = (symbol > 0) & np.concatenate([(symbol[1:] == 0) | (row[1:] != row[:-1]), [True]])
        start, length = np.flatnonzero(starts), np.flatnonzero(stops) - np.flatnonzero(starts) + 1
        long = length >= phrases.by_length[0][0].shape[1]
        start, length = start[long], length[long]
        if len(start):
            word = _spread(start, length + 1)  # one place more for the 0 that ends a stretch
            symbols = symbol[np.minimum(word, len(symbol) - 1)]
            symbols[np.cumsum(length + 1) - 1] = 0
            index = PhraseIndex(symbols, len(phrases.vocabulary))
            for table, first, counts, items in phrases.by_length:
                found, low, high = index.search(table)
                hit = word[index.locate(_spread(low, high - low))]
                np.add.at(edges, hit, 1)
                np.add.at(edges, hit + table.shape[1], -1)
                places = np.unique(np.stack([row[hit], np.repeat(found, high - low)], 1), axis=0)
                times = counts[places[:, 1]]
                pairs.append(np.stack([np.repeat(places[:, 0], times), items[_spread(first[places[:, 1]], times)]], 1))
    listed: list[set[str]] = [set(k["items"]) if k else set() for k in known]
    for i, item in np.unique(np.concatenate(pairs), axis=0).tolist():
        listed[i].add(phrases.ids[item])
    for i, k in enumerate(known):
        for s in k["spans"] if k else []:
            edges[first_word[i] + s["first"]] += 1
            edges[first_word[i] + s["first"] + s["words"]] -= 1
    hit = np.cumsum(edges)[:-1] > 0
    change = np.concatenate([[True], row[1:] != row[:-1]])[: len(row)]
    opens = np.flatnonzero(hit & (change | ~np.concatenate([[False], hit[:-1]])[: len(hit)]))
    closes = np.flatnonzero(hit & (np.append(change[1:], True)[: len(row)] | ~np.append(hit[1:], False)[: len(hit)]))
    of = row[opens]
    spans = [opens - first_word[of], closes - opens + 1, begin[opens] - texts.starts[of], end[closes] - texts.starts[of]]
    spans = pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in spans], ["first", "words", "begin", "end"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(known)))]).astype(np.int32)
    n_hit = np.bincount(row[hit], minlength=len(known))
    columns = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.ListArray.from_arrays(ends, spans)]
    return pa.StructArray.from_arrays([*columns, pa.array([sorted(x) for x in listed], pa.list_(pa.string()))], ["n_words", "n_hit", "spans", "items"])


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, out: str = "leaks") -> DataFrame:
    """Add to each document what it shares with test ``items`` (item_id, text), in a column ``leaks`` (or ``out``).

    A passage leaks if ``window`` words of an item occur in a row, or all words of an item that has fewer. ``leaks`` holds
    n_words, n_hit (words inside any such passage), spans (merged runs of them: first word, number of words, begin and end in
    bytes) and the ids of the items as text, sorted. Null and empty texts have no words. Items that share an id count as one;
    an item without id leaks, but is not listed. A column of ``docs`` that is called so is replaced.

    Documents are not shuffled: each task indexes its own texts shard by shard. Items are searched for in blocks
    of bounded size, each over the documents as the block before has left them.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long") + 64
    items = stored(running_total(items, [], ["item_id", "text"], "before", value=size).withColumn("block", F.floor(F.col("before") / BLOCK_BYTES)), "items")
    blocks = [r.block for r in items.select("block").distinct().orderBy("block").collect()]
    docs = docs.drop(out)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{out}` {LEAKS}"])

    def search(phrases: Phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = [n for n in batch.schema.names if n != out]
                known = batch[out] if out in batch.schema.names else pa.nulls(len(batch))
                for first, last, texts in slices(batch["text"], SHARD_BYTES):
                    part = batch.slice(first, last - first)
                    leaks = search_shard(texts, phrases, known.slice(first, last - first).to_pylist())
                    yield pa.RecordBatch.from_arrays([*(part[n] for n in names), leaks], [*names, out])

        return run

    found = None
    for block in blocks or [None]:
        rows = [(r.item_id, r.text) for r in items.where(F.col("block") == block).select("item_id", "text").toLocalIterator()]
        found = (docs if found is None else stored(found, "leaks")).mapInArrow(search(Phrases(rows, window)), schema)
    return found


def _cut(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside the spans."""
    data = F.encode(text, "UTF-8")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(F.octet_length(text).cast("long")))
    kept = F.zip_with(begins, ends, lambda b, e: F.decode(F.substring(data, (b + 1).cast("int"), (e - b).cast("int")), "UTF-8"))
    return F.array_join(kept, "")


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages that find_leaks finds; all columns and rows stay."""
    out = "_".join(["leaks", *docs.columns])
    found = find_leaks(docs, items, window, out)
    text = F.when(F.col(f"`{out}`.n_hit") > 0, _cut(F.col("text"), F.col(f"`{out}`.spans"))).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*(F.col(f"`{c}`") for c in docs.columns))


def leak_summary(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document leaks, with a digest of the items."""
    found = find_leaks(docs.select("doc_id", "text"), items)
    listed = F.col("leaks.items")
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )
