"""Values of distinct words, worked out once per worker and looked up for whole slices of text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import Texts, slices

_MOST = 500_000
_NOT_LETTERS = re.compile(r"[^\w\n]+|[\d_]+")
_known: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def letters_of(words: list[str]) -> list[str]:
    """Each word in lower case without anything but letters, so inserted marks and digits do not hide it."""
    plain = _NOT_LETTERS.sub("", "\n".join(words).lower()).split("\n")
    return [w if not w or w.isalpha() else "".join(c for c in w if c.isalpha()) for w in plain]


def letter_runs(words: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """Cut very long words into runs of at most ``most`` letters; also gives the word that each run is from."""
    runs = [(w[k : k + most], i) for i, w in enumerate(words) for k in range(0, len(w), most)]
    return [r for r, _ in runs], np.array([i for _, i in runs], np.int64)


def word_values(texts: Texts, model: str, score: Callable[[list[str]], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The row of every word of a slice, and its values: ``score`` maps letter strings to rows of numbers.

    ``model`` names the scorer; words that the worker has met before are not scored again.
    """
    begin, end = texts.words()
    hashes, first, back = np.unique(texts.hashes(begin, end), return_index=True, return_inverse=True)
    keys, values = _known.get(model, (np.zeros(0, np.uint64), None))
    if len(keys) > _MOST:
        keys, values = keys[:0], None
    at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
    new = keys[at] != hashes if len(keys) else np.ones(len(hashes), bool)
    if new.any() or values is None:
        data = texts.data.tobytes()
        words = [data[b:e].decode("utf-8", "replace") for b, e in zip(begin[first[new]].tolist(), end[first[new]].tolist())]
        fresh = score(letters_of(words) if words else []).astype(np.float32)
        keys = np.concatenate([keys, hashes[new]])
        order = np.argsort(keys, kind="stable")
        values = fresh if values is None else np.concatenate([values, fresh])
        keys, values = keys[order], values[order]
        _known.clear()  # a worker outlives its job, whose model is then of no use
        _known[model] = (keys, values)
        at = np.searchsorted(keys, hashes)
    return texts.row_of(begin), values[at[back]]


def map_texts(docs: DataFrame, schema: str, rows: Callable[[Texts], dict[str, object]]) -> DataFrame:
    """Apply ``rows`` to slices of the text column; it returns the new columns, which follow the others of ``docs``."""
    kept = [c for c in docs.columns if c != "text"]
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in slices(batch["text"]):
                part = batch.slice(first, last - first)
                found = rows(texts)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *map(pa.array, found.values())], [*kept, *found])

    return docs.mapInArrow(run, f"{types}, {schema}" if kept else schema)


def held_out() -> Column:
    """Whether a document is kept out of all learning: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def class_sample(docs: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` documents of each label, chosen by a hash of their id; all where there are fewer."""
    counts = docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return docs.where(F.lit(False))
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[label], per_class / r["count"])))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) < share[F.col(label)])
