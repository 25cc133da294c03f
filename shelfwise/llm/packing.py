"""Pack tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import running_total, stored

SEQUENCE = 4096
END = 1
#: Chunks whose ids a worker keeps; the first that it meets are the most frequent ones.
_KNOWN = 500_000
#: A character that is always a token of its own; it keeps chunks apart that are encoded together.
_MARK = "\x01"
_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_encoders: dict[str, tuple[object, dict[str, bytes]]] = {}


def _encoder(path: str) -> tuple[object, dict[str, bytes]]:
    """The tokenizer of a worker process and the ids of the chunks it has met."""
    if path not in _encoders:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        _encoders[path] = (Tokenizer.from_file(path), {})
    return _encoders[path]


def _encoded(tokenizer: object, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each chunk and its ids; one call encodes many chunks, which costs less than a call for each."""
    plain = [c for c in chunks if _MARK not in c]
    groups = [plain[k : k + 256] for k in range(0, len(plain), 256)] + [[c] for c in chunks if _MARK in c]
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
    together = tokenizer.encode_batch_fast([f" {_MARK} ".join(g) for g in groups], add_special_tokens=False)
    for group, found in zip(groups, together, strict=True):
        ids = np.array(found.ids, "<u4")
        data, breaks = ids.tobytes(), (np.flatnonzero(ids == mark) if len(group) > 1 else np.zeros(0, int)) * 4
        yield from zip(group, (data[b:e] for b, e in zip([0, *(breaks + 4).tolist()], [*breaks.tolist(), len(data)])), strict=True)


def token_bytes(texts: list[str | None], path: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers, without special tokens.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its
    space-separated chunks in turn; frequent chunks are encoded once per worker.
    """
    tokenizer, known = _encoder(path)
    chunks = [(t or "").replace("\n", " ").split(" ") for t in texts]
    fresh = set().union(*chunks).difference(known)
    found = dict(_encoded(tokenizer, list(fresh)))
    if len(known) < _KNOWN:
        known |= found
        found = known
    else:
        found |= {c: known[c] for c in set().union(*chunks).difference(found)}
    return [b"".join(map(found.__getitem__, row)) for row in chunks]


def tokenized_pieces(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Cut every document of ``docs`` (doc_id, text) into pieces of at most one sequence.

    A document's ids end with an end mark; a null text counts as empty and is one piece of that mark.
    Returns doc_id, piece, start, length and ids_crc32, and the ids themselves when asked for.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows: list[tuple] = []
                ids: list[bytes] = []
                for doc, one in zip(part["doc_id"].to_pylist(), token_bytes(part["text"].to_pylist(), tokenizer), strict=True):
                    one += end
                    for k, at in enumerate(range(0, len(one), 4 * SEQUENCE)):
                        piece = one[at : at + 4 * SEQUENCE]
                        rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
                        if with_ids:
                            ids.append(piece)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4")))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, _SCHEMA + (", ids array<int>" if with_ids else ""))


def plan_sequences(counts: dict[int, int], room: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``counts`` pieces of each length, in rounds from the longest length down.

    Pieces of one length are alike, and so are sequences with the same gap, so both are kept as classes with
    counts: at most ``room`` of either, however many documents there are. In a round, the pieces of one length sweep
    the gaps upwards from the smallest that fits; pieces that compete for a gap class take its sequences by
    rank; the gaps are updated; what fits nowhere opens new sequences.
    Returns rows (length, first rank, pieces per sequence, first sequence, sequences, offset).
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, gap = counts[length], 0, length
        while left:
            while gap < room and not gaps[gap]:
                gap += 1
            if gaps[gap]:
                first, n = gaps[gap].pop()
            else:
                first, n = opened, -(-left // (room // length))
                opened += n
            for each in (gap // length, left % (gap // length)):
                uses = min(n, left // each) if each else 0
                if uses:
                    plan.append((length, rank, each, first, uses, room - gap))
                    gaps[gap - each * length].append((first, uses))
                    first, n, rank, left = first + uses, n - uses, rank + uses * each, left - uses * each
            if n:
                gaps[gap].append((first, n))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Give every piece of every document of ``docs`` (doc_id, text) a sequence_id and an offset in it.

    ``tokenizer`` is the path of a tokenizer file, by default word_bpe_49k.json in TOKENIZER_DIR. Sequences
    hold at most 4096 ids and have no gaps before their end. Only counts by length reach the driver. Repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, path, with_ids)
    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    slim = numbered.drop("ids")  # places are worked out without the ids, which then move once
    counts = {r["length"]: r["count"] for r in slim.groupBy("length").count().collect()}
    names = "of_length long, first_rank long, each long, first_sequence long, sequences long, used long"
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts), names))
    ranked = running_total(slim, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    at = F.col("rank") - F.col("first_rank")
    hit = (F.col("length") == F.col("of_length")) & (at >= 0) & (at < F.col("each") * F.col("sequences"))
    sequence = (F.col("first_sequence") + F.floor(at / F.col("each"))).cast("long")
    offset = (F.col("used") + at % F.col("each") * F.col("length")).cast("long")
    placed = ranked.join(plan, hit).select(*slim.columns, sequence.alias("sequence_id"), offset.alias("offset"))
    if with_ids:
        placed = placed.join(numbered.select("row", "ids"), "row")
    return placed.select(*pieces.columns, "sequence_id", "offset")
