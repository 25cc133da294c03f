"""Remove lines that repeat an earlier line but for a few edits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.minhash import linked
from shelfwise.llm.tables import stored
from shelfwise.llm.textbytes import Texts, mix, slices
from shelfwise.llm.words import map_texts

#: Edits (bytes inserted, dropped or changed) within which two lines count as equal, whatever their length.
EDITS = 2
#: Longer lines may differ by one edit for so many bytes of the shorter one.
BYTES_AN_EDIT = 20
#: Bytes of the pieces whose sets are compared by signature, and the signature's bands and places a band.
PIECE = 6
BANDS = 30
ROWS = 4
#: Lines with fewer characters and fewer words must be equal: a few edits there make another line.
LEAST_CHARS = 20
LEAST_WORDS = 5
#: Bytes of the lines that are compared at once. Fewer pairs, and those that allow more edits, are compared one by one.
BLOCK_BYTES = 1 << 19
FEW_PAIRS = 4
FEW_EDITS = 250
#: Bytes of lines, each counted once a pair, that are compared in one tile, and of those whose pairs are laid out at a time.
TILE_BYTES = 1 << 24
PAIR_BYTES = 1 << 22


def edits_within(one: bytes, two: bytes, most: int) -> bool:
    """Whether two byte strings are at most ``most`` edits apart.

    Common ends are dropped first. The table of distances is kept only in a band of 2 * most + 1 cells around its
    diagonal, as bits that say where neighbouring cells rise or fall, and a column is updated with a few operations on them.
    """
    if abs(len(one) - len(two)) > most:
        return False
    first, last, short = 0, 0, min(len(one), len(two))
    while first < short and one[first] == two[first]:
        first += 1
    while last < short - first and one[-1 - last] == two[-1 - last]:
        last += 1
    one, two = one[first : len(one) - last], two[first : len(two) - last]
    if len(one) > len(two):
        one, two = two, one
    width = 2 * most + 1
    full = (1 << width) - 1
    places: dict[int, int] = {}
    for i, c in enumerate(one):
        places[c] = places.get(c, 0) | 1 << (i + most)
    # Bit t of column j is row j - most + t. Rows above the text count as a rising edge, so the band starts as the first column.
    rise, fall = full & ~((1 << most) - 1), 0
    score = most
    for j, c in enumerate(two):
        match = places.get(c, 0) >> j & full
        diagonal = (((match & rise) + rise) ^ rise | match | fall) & full
        up = fall | ~(diagonal | rise) & full
        down = diagonal & rise
        score += not diagonal >> (width - 1) & 1
        shifted = diagonal >> 1
        rise = (down | ~(shifted | up)) & full
        fall = shifted & up
    # ``score`` is the distance at the lowest row of the band; walk up to the last row of the text.
    for t in range(width - 1, most + len(one) - len(two), -1):
        score -= (rise >> (t - 1) & 1) - (fall >> (t - 1) & 1)
    return score <= most


def _sums(marks: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(marks)])


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every line with a word, and whether it is long enough to be compared with edits."""
    begin, end = texts.lines()
    first = np.zeros(len(texts.data), bool)
    first[texts.words()[0]] = True
    words, chars = _sums(first), _sums(texts.data & 0xC0 != 0x80)
    words, chars = words[end] - words[begin], chars[end] - chars[begin]
    some = words > 0
    begin, end, long = begin[some], end[some], ((words >= LEAST_WORDS) | (chars >= LEAST_CHARS))[some]
    return begin, end, texts.hashes(begin, end), long


def _places(texts: Texts) -> dict[str, object]:
    """For every text, the hashes of its lines and their numbers among all its lines."""
    begin, _, line, _ = _lines(texts)
    row = texts.row_of(begin)
    breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts.starts)))]).astype(np.int32)
    number = (breaks[begin] - breaks[texts.starts[row]]).astype(np.int32)
    return {
        "lines": pa.ListArray.from_arrays(ends, line.view(np.int64)),
        "numbers": pa.ListArray.from_arrays(ends, number),
    }


def _distinct(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begin, end, line, long = _lines(texts)
    begin, end = begin[long], end[long]
    line, first = np.unique(line[long], return_index=True)
    return begin[first], end[first], line


def _segment(size: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of segment k when a line of this size is cut in EDITS + 1 parts."""
    return size * k // (EDITS + 1), size * (k + 1) // (EDITS + 1) - size * k // (EDITS + 1)


def _segments(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Keys that lines within EDITS of each other share, and the line of each; every text is one line.

    A line has the keys of its own segments and of those that a line of the same or a slightly smaller length would have. Of EDITS + 1 segments at least one is untouched by the edits, and it can only have moved as far as the edits before
    and after it allow, which leaves a few substrings for each segment and length.
    """
    begin, size = texts.starts, texts.ends - texts.starts
    keys, lines = [], []
    for less in range(EDITS + 1):
        for k in range(EDITS + 1):
            at, length = _segment(size - less, k)
            for move in range(max(-k, less - (EDITS - k)), min(k, less + EDITS - k) + 1):
                fits = np.flatnonzero((at + move >= 0) & (at + move + length <= size) & (size > less))
                start = (begin + at + move)[fits]
                place = mix(((size - less)[fits] * (EDITS + 1) + k).astype(np.uint64))
                keys.append(mix(texts.hashes(start, start + length[fits]) + place))
                lines.append(fits)
    return np.concatenate(keys), np.concatenate(lines)


def piece_signatures(row: np.ndarray, piece: np.ndarray, lines: int) -> np.ndarray:
    """The least hash of each line's pieces at each of BANDS places, ROWS times over.

    Each time, a piece is dealt to one place only, so the cost is ROWS hashes a piece. A place that no piece was dealt to takes
    the hash of the next place that has one.
    """
    empty = np.uint64(2**64 - 1)
    found = np.full((ROWS, lines * BANDS), empty)
    for k in range(ROWS):
        draw = mix(piece + mix(np.array([k + 1], np.uint64)))
        np.minimum.at(found[k], row * BANDS + (draw % np.uint64(BANDS)).astype(np.int64), draw)
    found = found.reshape(ROWS * lines, BANDS)
    open_rows = np.flatnonzero((found == empty).any(1) & (found != empty).any(1))
    while len(open_rows):
        some = found[open_rows]
        some = np.where(some == empty, np.roll(some, -1, 1), some)
        found[open_rows] = some
        open_rows = open_rows[(some == empty).any(1)]
    return found.reshape(ROWS, lines, BANDS)


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Signature bands over the pieces of every line that allows more than EDITS edits, and the line of each."""
    size = texts.ends - texts.starts
    long = np.flatnonzero(size >= (EDITS + 1) * BYTES_AN_EDIT)
    pieces = size[long] - PIECE + 1
    row = np.repeat(np.arange(len(long)), pieces)
    begin = np.arange(len(row)) + (texts.starts[long] - np.cumsum(pieces) + pieces)[row]
    found = piece_signatures(row, texts.hashes(begin, begin + PIECE), len(long))
    keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), found.shape[1:])
    for k in range(ROWS):
        keys = mix(keys + found[k])
    return keys.ravel(), np.repeat(long, BANDS)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values``, which end at ``ends``."""
    offsets = (np.concatenate([[0], ends]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _key_packer(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the keys of lines to ``parts`` parts: 4 bytes for a key, 2 for its line's place in a block of 65,536 marks."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in slices(batch["body"]):
                mark = batch["mark"].slice(first, last - first).to_numpy()
                keys, line = map(np.concatenate, zip(_segments(texts), _pieces(texts)))
                mark = mark[line]
                part = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
                order = np.lexsort([part, mark >> 16])
                keys, mark, part = keys[order], mark[order], part[order].astype(np.int32)
                new = (part[1:] != part[:-1]) | (mark[1:] >> 16 != mark[:-1] >> 16)
                ends = np.append(np.flatnonzero(new) + 1, len(keys)) if len(keys) else np.zeros(0, np.int64)
                columns = [pa.array(part[ends - 1]), pa.array(mark[ends - 1] >> 16)]
                columns += [_packed((keys >> np.uint64(32)).astype(np.uint32), ends), _packed((mark & 0xFFFF).astype(np.uint16), ends)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "keys", "places"])

    return packed


def _shared_keys(rows: pa.Table) -> pa.Table:
    """Of the keys of one part, those that several lines have: bucket, mark and lead (the bucket's smallest mark)."""
    rows = rows.combine_chunks()
    keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32)
    places = np.frombuffer(b"".join(rows["places"].to_pylist()), np.uint16)
    counts = np.array([len(x) // 2 for x in rows["places"].to_pylist()])
    mark = np.repeat(rows["block"].to_numpy() << 16, counts) + places
    order = np.argsort(keys, kind="stable")
    keys, mark = keys[order], mark[order]
    again = keys[1:] == keys[:-1]
    some = np.append(again, False) | np.append(False, again)
    keys, mark = keys[some], mark[some]
    order = np.lexsort([mark, keys])
    keys, mark = keys[order], mark[order]
    begins = np.ones(len(keys), bool)
    begins[1:] = keys[1:] != keys[:-1]
    once = begins.copy()
    once[1:] |= mark[1:] != mark[:-1]
    lead = mark[begins][np.cumsum(begins) - 1]
    bucket = (rows["part"][0].as_py() << 32 if len(rows) else 0) + keys.astype(np.int64)
    return pa.table({"bucket": bucket[once], "mark": mark[once], "lead": lead[once]})


def _bodies(texts: Texts) -> dict[str, object]:
    begin, end, line = _distinct(texts)
    data = texts.data.tobytes()
    return {"line": line.view(np.int64), "body": pa.array([data[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.binary())}


def edits_allowed(one: int, two: int) -> int:
    """Edits within which lines of these sizes in bytes count as equal."""
    return max(EDITS, min(one, two) // BYTES_AN_EDIT)


def _padded(texts: pa.Array, size: int, around: int) -> np.ndarray:
    """Byte strings as the columns of one matrix of ``size`` rows, with so many empty rows before and after them."""
    rows = np.frombuffer(b"".join(x.ljust(size, b"\0") for x in texts.to_pylist()), np.uint8).reshape(len(texts), size)
    return np.ascontiguousarray(np.pad(rows, ((0, 0), (around, around))).T)


def _near(one: pa.Array, two: pa.Array, most: np.ndarray) -> np.ndarray:
    """``edits_within`` for many pairs at once; no pair's sizes differ by more than ``most``, which is below FEW_EDITS.

    The tables of distances are filled along the lines i + j = s, whose cells do not depend on each other, for all pairs
    together. Only cells with j - i between -band and band matter: ``even`` and ``odd`` hold the latest one for every even and
    odd j - i. Pairs that have passed ``most`` everywhere are dropped on the way.
    """
    band = int(most.max()) + int(most.max()) % 2
    n, m = (pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (one, two))
    longest = int(max(n.max(), m.max()))
    one, two = _padded(one, longest, band + 1)[::-1].copy(), _padded(two, longest, band + 1)
    far = np.uint8(band + 1)  # no distance above it matters
    even, odd = (np.full((band + k, len(m)), far) for k in (1, 2))
    even[band // 2] = 0
    near, pair, ends = np.zeros(len(m), bool), np.arange(len(m)), n + m
    near[ends == 0] = True
    for s in range(1, int(ends.max()) + 1):
        cells, beside = (odd[1:-1], even) if s % 2 else (even, odd)
        i, j = (s + band - s % 2) // 2, (s - band + s % 2) // 2  # of the first cell
        first = longest + band + 1 - i
        other = one[first : first + len(cells)] != two[band + j : band + j + len(cells)]
        beside = np.minimum(beside[:-1], beside[1:])
        beside += np.uint8(1)
        cells += other.view(np.uint8)
        np.minimum(cells, beside, out=cells)
        np.minimum(cells, far, out=cells)
        done = np.flatnonzero(ends == s)
        near[pair[done]] = cells[((m - n)[done] + band - s % 2) // 2, done] <= most[done]
        if s % 32 == 0:
            keep = np.flatnonzero((np.minimum(even.min(0), odd.min(0)) <= most) & (ends > s))
            if not len(keep):
                break
            if len(keep) < len(m) * 0.8:
                one, two, even, odd = (x.take(keep, axis=1) for x in (one, two, even, odd))
                n, m, most, pair, ends = n[keep], m[keep], most[keep], pair[keep], ends[keep]
    return near


def near_pairs(one: pa.Array, two: pa.Array) -> np.ndarray:
    """Which pairs of lines are within the edits allowed for their sizes."""
    sizes = np.stack([pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (one, two)])
    size, most = sizes.max(0), np.maximum(EDITS, sizes.min(0) // BYTES_AN_EDIT)
    near = np.zeros(len(size), bool)
    order = np.argsort(-size, kind="stable")
    order = order[(size - sizes.min(0) <= most)[order]]
    longest_first = -size[order]
    first = 0
    while first < len(order):
        longest = size[order[first]]
        last = min(first + max(1, BLOCK_BYTES // max(1, longest)), int(np.searchsorted(longest_first, -(longest * 3 // 4), side="right")))
        some = order[first : max(last, first + 1)]
        x, y = one.take(pa.array(some)), two.take(pa.array(some))
        if len(some) < FEW_PAIRS or most[some].max() >= FEW_EDITS:
            near[some] = [edits_within(a, b, k) for a, b, k in zip(x.to_pylist(), y.to_pylist(), most[some].tolist())]
        else:
            near[some] = _near(x, y, most[some])
        first += len(some)
    return near


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close pairs (a, b) of the lines that came to this task; a row holds either a pair or a line's body, under its mark a."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    pairs, lines = rows.filter(pc.is_valid(rows["b"])), rows.filter(pc.is_null(rows["b"]))
    mark, first = np.unique(lines["a"].to_numpy(), return_index=True)
    bodies = lines["body"].take(pa.array(first)).combine_chunks()
    size = pc.binary_length(bodies).to_numpy(zero_copy_only=False).astype(np.int64)
    a, b = (np.searchsorted(mark, pairs[c].to_numpy()) for c in ("a", "b"))
    order = np.argsort(size[a], kind="stable")
    a, b = a[order], b[order]
    for some in np.split(np.arange(len(a)), np.flatnonzero(np.diff(np.cumsum(size[a]) // PAIR_BYTES)) + 1):
        near = near_pairs(bodies.take(pa.array(a[some])), bodies.take(pa.array(b[some])))
        yield pa.RecordBatch.from_arrays([pa.array(mark[x[some][near]]) for x in (a, b)], ["a", "b"])


def tiled(pairs: DataFrame, lines: DataFrame) -> tuple[DataFrame, int]:
    """Deal the pairs (a, b) of ``lines`` (mark, size, body) over tiles, with each line's body once a tile and not once a pair.

    Lines that resemble each other are brought together by the smallest mark that each is paired with, its home; the pairs of a
    large home are dealt over a square of tiles, so that a tile holds few bodies and many pairs of them. Rows (tile, a, b, body)
    are either a pair or a body, under its mark a. Also returns over how many tasks to spread them.
    """
    homes = pairs.union(pairs.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
    # Once written, the marks have a known size, by which Spark sends them to the lines or, if there are too many, shuffles both.
    homes = stored(homes.select(F.col("a").alias("mark"), F.least("a", "b").alias("home")), "paired-marks")
    bodies = stored(lines.join(homes, "mark").select("mark", "home", "size", "body"), "paired-lines", "zstd")
    placed = stored(pairs.join(bodies.select(F.col("mark").alias("a"), "home", "size"), "a"), "placed-pairs")
    homes = placed.groupBy("home").agg(F.sum("size").alias("bytes"))
    large = homes.where(F.col("bytes") > TILE_BYTES).select("home", F.ceil(F.sqrt(F.col("bytes") / TILE_BYTES)).alias("sides"))
    sides = F.coalesce("sides", F.lit(1))
    tile = F.xxhash64("home", *(F.pmod(F.xxhash64(c), sides) for c in ("a", "b"))).alias("tile")
    # There are at most as many large homes as tiles' worth of bytes, so they fit everywhere.
    pairs = placed.join(F.broadcast(large), "home", "left").select(tile, "a", "b")
    needed = stored(pairs.select("tile", F.explode(F.array("a", "b")).alias("mark")).distinct(), "tiles")
    texts = needed.join(bodies, "mark").select("tile", F.col("mark").alias("a"), F.lit(None).cast("long").alias("b"), "body")
    tasks = 64 + (placed.agg(F.sum("size")).first()[0] or 0) // TILE_BYTES
    return pairs.withColumn("body", F.lit(None).cast("binary")).union(texts), tasks


def _verifier(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keep the pairs (a, b) of lines that are close."""

    def verified(pairs: DataFrame) -> DataFrame:
        rows, tasks = tiled(pairs, lines)
        return rows.repartition(tasks, "tile").select("a", "b", "body").mapInArrow(_verify, "a long, b long")

    return verified


def _may_link(one: Column, two: Column) -> Column:
    """Whether lines of these sizes can be close."""
    return F.abs(one - two) <= F.greatest(F.lit(EDITS), F.floor(F.least(one, two) / BYTES_AN_EDIT))


def close_lines(texts: DataFrame) -> DataFrame:
    """Groups of different lines of ``texts`` (text) that are close: id (a line's hash) and component (that of one line of the group).

    Lines within EDITS edits always meet under a key. Of lines that differ by more, those with one changed passage practically
    always do; with all edits they may have, spread evenly so that they break the most pieces, about nine in ten pairs do.
    Most keys belong to one line only, so they travel packed, and only those that lines share become rows.
    """
    lines = map_texts(texts, "line long, body binary", _bodies).repartition("line").dropDuplicates(["line"])
    lines = stored(lines.withColumns({"size": F.length("body"), "mark": F.monotonically_increasing_id()}), "lines", "zstd")
    parts = 256 + lines.count() // 50_000
    keys = lines.select("mark", "body").mapInArrow(_key_packer(parts), "part int, block long, keys binary, places binary")
    shared = keys.groupBy("part").applyInArrow(_shared_keys, "bucket long, mark long, lead long")
    shared = stored(shared.where("bucket is not null"), "shared-lines")
    groups = linked(shared, lines.select("mark", F.col("size").alias("traits")), _may_link, _verifier(lines))
    lines = lines.select("mark", "line")
    named = groups.join(lines.select(F.col("mark").alias("id"), "line"), "id")
    leads = lines.select(F.col("mark").alias("component"), F.col("line").alias("lead"))
    return named.join(leads, "component").select(F.col("line").alias("id"), F.col("lead").alias("component"))


def drop_repeated_lines(docs: DataFrame, counts: bool = True) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines that come within a few edits of an earlier line.

    Two edits are allowed, and in longer lines one for every 20 bytes. Lines of fewer than 20 characters and five words
    go only if they are equal to an earlier one; blank lines stay. Near-equal lines form groups, links being transitive;
    the first line of a group stays, by doc_id and then by place. Every document
    stays, even if no line is left. With ``counts``, adds n_lines and n_removed (lines with a word, and how many of them went),
    to which columns of the same names give way; other
    columns are kept, and a column n_chars follows the new text. Null texts stay null; repeated rows count as one document.
    """
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    rows = docs.select(whole, F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"))
    texts = docs.select("text")
    listed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"), "text")
    listed = stored(map_texts(listed, "lines array<long>, numbers array<int>", _places), "line-places")
    each = listed.select("id", "mark", F.inline(F.arrays_zip("lines", "numbers")))
    close = close_lines(texts)
    each = each.join(close, F.col("lines") == close["id"], "left").select(
        listed["id"], "mark", "numbers", F.coalesce("component", "lines").alias("group")
    )
    place = F.struct("id", "mark", "numbers")
    firsts = each.groupBy(F.col("group").alias("of_group")).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = each.join(firsts, F.col("group") == F.col("of_group")).where(place != F.col("first"))
    gone = later.groupBy(F.col("id").alias("of_id"), F.col("mark").alias("of_mark")).agg(F.collect_set("numbers").alias("gone"))
    totals = listed.select("id", "mark", F.size("lines").alias("n_lines")).distinct()
    gone = totals.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("mark") == F.col("of_mark")), "left")
    gone = gone.select(F.col("id").alias("of_id"), F.col("mark").alias("of_mark"), "n_lines", "gone")
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("mark") == F.col("of_mark")), "left")
    left = F.expr("array_join(filter(split(row.text, '\n'), (x, i) -> not array_contains(gone, i)), '\n')")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    added = {"n_lines": F.coalesce("n_lines", F.lit(0)), "n_removed": F.coalesce(F.size("gone"), F.lit(0))} if counts else {}
    columns = [new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return joined.select(*columns, *(value.alias(name) for name, value in added.items()))
