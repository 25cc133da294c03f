"""Remove passages that occur earlier in the corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.suffixes import suffix_array
from shelfwise.llm.tables import stored
from shelfwise.llm.textbytes import Texts, joined
from shelfwise.llm.words import map_texts

LENGTH = 100
#: Bytes hashed at an anchor. Every string of LENGTH bytes holds LENGTH - GRAM + 1 of them.
GRAM = 32
#: Bytes of contexts that are judged together, unless one anchor has more.
BLOCK_BYTES = 1 << 20
_LOW = np.uint64((1 << 32) - 1)


def anchors(texts: Texts) -> dict[str, object]:
    """Cut the strings of LENGTH bytes of every text into runs that share an anchor.

    A string's anchor is the smallest hash among its grams, the leftmost if several are equal, so equal strings have
    equal anchors wherever they stand. Gives for each run: anchor, hash of all its bytes, first start and number of strings.
    """
    n, strings = len(texts.data), len(texts.data) - LENGTH + 1
    found = np.zeros((0, 4), np.int64)
    row = np.zeros(0, np.int64)
    if strings > 0:
        grams = texts.hashes(np.arange(n - GRAM + 1), np.arange(GRAM, n + 1))
        least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        reach, width = 1, LENGTH - GRAM + 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[:strings], least[width - reach : width - reach + strings])
        inside = np.zeros(n + 1, np.int64)
        long = texts.ends - texts.starts >= LENGTH
        np.add.at(inside, texts.starts[long], 1)
        np.add.at(inside, texts.ends[long] - LENGTH + 1, -1)
        start = np.flatnonzero(np.cumsum(inside)[:strings])
        at = (least[start] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(start) else start
        first, count = start[new], np.diff(np.append(new, len(start)))
        row = texts.row_of(first)
        body = texts.hashes(first, first + count + LENGTH - 1)
        found = np.stack([grams[at[new]].view(np.int64), body.view(np.int64), first - texts.starts[row], count], 1)
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts.starts)))]).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], ["anchor", "body", "start", "strings"])
    return {"runs": pa.ListArray.from_arrays(ends, runs)}


def later_strings(bodies: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs of strings of LENGTH bytes that also start earlier in ``bodies``: index, first start, number of strings.

    Strings whose hash occurs once are left out, equal stretches of the others are taken once, and a suffix array of what
    remains puts equal strings next to each other.
    """
    texts = joined(bodies)
    count = texts.ends - texts.starts - LENGTH + 1
    body = np.repeat(np.arange(len(bodies)), count)
    offset = np.arange(len(body)) - np.repeat(np.cumsum(count) - count, count)
    start = texts.starts[body] + offset
    _, back, times = np.unique(texts.hashes(start, start + LENGTH), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[back] > 1)
    if not len(again):
        return []
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(again) > 1) | (np.diff(body[again]) > 0)]))
    length = np.diff(np.append(cut, len(again)))
    first = again[cut]
    key = texts.hashes(start[first], start[first] + length + LENGTH - 1)
    _, one, kind = np.unique(key, return_index=True, return_inverse=True)
    data = texts.data.tobytes()
    stretches = [data[b:e] for b, e in zip(start[first[one]].tolist(), (start[first[one]] + length[one] + LENGTH - 1).tolist())]
    starts = np.cumsum([0, *(len(s) for s in stretches)])[:-1]
    together = b"".join(stretches)
    usable = np.zeros(len(together), bool)
    for s, n in zip(starts.tolist(), length[one].tolist()):
        usable[s : s + n] = True
    order = np.array(suffix_array(together), np.int64)
    order = order[usable[order]]
    windows = sliding_window_view(np.frombuffer(together, np.uint8), LENGTH)
    same = np.zeros(len(order), bool)
    for k in range(1, len(order), 1 << 16):
        some = slice(k, min(k + (1 << 16), len(order)))
        same[some] = (windows[order[some]] == windows[order[k - 1 : some.stop - 1]]).all(1)
    string = np.zeros(len(together), np.int64)
    string[order] = np.cumsum(~same)
    place = np.repeat(starts[kind], length) + np.arange(len(again)) - np.repeat(np.cumsum(length) - length, length)
    earliest = np.unique(string[place], return_index=True)[1]
    later = np.delete(again, earliest)
    if not len(later):
        return []
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(later) > 1) | (np.diff(body[later]) > 0)]))
    return list(zip(body[later[cut]].tolist(), offset[later[cut]].tolist(), np.diff(np.append(cut, len(later))).tolist()))


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge whole groups of contexts with a common anchor, several groups at a time; rows arrive sorted by anchor."""
    held: list[pd.DataFrame] = []

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "mark", "start"], ignore_index=True)
        found = later_strings(rows["bytes"].tolist())
        at = [i for i, _, _ in found]
        begin = rows["start"].to_numpy()[at] + [o for _, o, _ in found] if found else []
        end = begin + np.array([n for _, _, n in found]) + LENGTH - 1 if found else []
        return pd.DataFrame({"id": rows["id"].to_numpy()[at], "mark": rows["mark"].to_numpy()[at], "begin": begin, "end": end})

    for batch in batches:
        held.append(batch)
        if sum(b["bytes"].str.len().sum() for b in held) > BLOCK_BYTES:
            rows = pd.concat(held)
            last = rows["anchor"] == rows["anchor"].iat[-1]
            if not last.all():
                yield judged(rows[~last])
                held = [rows[last]]
    if held:
        yield judged(pd.concat(held))


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for id_, mark, text, runs in zip(batch["id"], batch["mark"], batch["text"], batch["runs"]):
            data = text.encode()
            rows = [(r["anchor"], r["start"], data[r["start"] : r["start"] + r["strings"] + LENGTH - 1]) for r in runs]
            yield pd.DataFrame(rows, columns=["anchor", "start", "bytes"]).assign(id=id_, mark=mark)[["anchor", "id", "mark", "start", "bytes"]]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed ranges out of each text."""
    for batch in batches:
        rows = []
        for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
            data = (text or "").encode()
            kept, at, removed, spans = [], 0, 0, 0
            end = -1
            for r in sorted(ranges or [], key=lambda r: r["begin"]):
                if r["begin"] > end:
                    spans += 1
                    kept.append(data[at : r["begin"]])
                    end = r["begin"]
                removed += max(0, r["end"] - end)
                end = at = max(end, r["end"])
            kept.append(data[at:])
            rows.append((len(data), removed, spans, b"".join(kept)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) that lies in a string of 100 bytes which also starts earlier.

    Earlier means a smaller doc_id, or the same document and a smaller start; strings are judged on the input and never cross
    documents. Texts are cut into short contexts around content-defined anchors, so that equal strings meet under
    one anchor. Equal contexts are settled by their first place; different contexts with a common anchor are
    judged by a suffix array. Null texts count as empty; rows that repeat both id and text count as one document.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes).
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("id"), F.hash("text").alias("mark"), text)
    listed = map_texts(docs.select("id", "mark", "text"), "runs array<struct<anchor: long, body: long, start: long, strings: long>>", anchors)
    runs = listed.select("id", "mark", F.inline("runs"))
    place = F.struct("id", "mark", "start")
    alike, anchored = Window.partitionBy("anchor", "body"), Window.partitionBy("anchor")
    runs = runs.repartition("anchor").select(
        "*",
        F.min(place).over(alike).alias("first"),
        F.min("body").over(anchored).alias("low"),
        F.max("body").over(anchored).alias("high"),
    )
    copied = (place != F.col("first")).alias("copied")
    runs = stored(runs.select("anchor", "id", "mark", "start", "strings", copied, (F.col("low") != F.col("high")).alias("mixed")).where("copied or mixed"), "runs")
    keys = [F.col("id").alias("of_id"), F.col("mark").alias("of_mark")]
    same = (F.col("id") == F.col("of_id")) & (F.col("mark") == F.col("of_mark"))
    wanted = runs.where("mixed and not copied").groupBy(*keys).agg(F.collect_set(F.struct("anchor", "start", "strings")).alias("runs"))
    contexts = docs.join(wanted, same).dropDuplicates(["id", "mark"]).select("id", "mark", "text", "runs")
    contexts = contexts.mapInPandas(_contexts, "anchor long, id long, mark int, start long, bytes binary")
    judged = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_judge, "id long, mark int, begin long, end long")
    whole = runs.where("copied").select("id", "mark", F.col("start").alias("begin"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    ranges = whole.union(judged).groupBy(*keys).agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    rows = docs.join(ranges, same, "left").select("doc_id", "text", "ranges")
    return rows.mapInArrow(_remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_summary(docs: DataFrame) -> DataFrame:
    """What remove_repeats does to each document, with a SHA-256 digest of the remaining bytes in their place."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
