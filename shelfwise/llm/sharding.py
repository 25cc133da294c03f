"""Deal documents into shards of equal bytes by splitting their metadata space (a k-d tree)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import running_total, stored

CELLS = 4096
_STEPS = 1 << 24
_NEVER = 1 << 62


def split_shards(rows: DataFrame, dims: list[str], shards: int, precision: float = 1e-4) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) to every row of ``rows``, which has ``size`` and integer coordinates ``dims``.

    Starting from one box that holds everything, each box with n shards is cut along the dimension in which its
    rows spread widest, at the weighted quantile that leaves floor(n / 2) of n parts of its bytes below.
    All boxes of a level are cut together: cells of the chosen dimension are summed, and the cell in which the
    quantile lies is divided again until it holds less than ``precision`` of a shard. Only bounds and cuts, at
    most two per shard, reach the driver; they return as literals of the expression that places a row.
    """
    boxes, levels = [(0, shards)], []
    while any(n > 1 for _, n in boxes):
        placed = rows.withColumn("box", _box(dims, levels))
        bounds = placed.groupBy("box").agg(
            F.sum("size").alias("bytes"), *(f(d).alias(f"{n}_{d}") for d in dims for n, f in (("lo", F.min), ("hi", F.max)))
        )
        search: dict[int, tuple] = {}
        for r in bounds.collect():
            if (n := boxes[r["box"]][1]) > 1:
                dim = max(range(len(dims)), key=lambda i: r[f"hi_{dims[i]}"] - r[f"lo_{dims[i]}"])
                low, high = r[f"lo_{dims[dim]}"], r[f"hi_{dims[dim]}"]
                search[r["box"]] = (dim, low, (high - low) // CELLS + 1, r["bytes"] * (n // 2) / n, r["bytes"] / n * precision)
        cuts = _quantiles(placed, dims, search)
        levels.append([cuts.get(k, (0, _NEVER)) for k in range(len(boxes))])
        boxes = [half for first, n in boxes for half in ((first, n // 2 or n), (first + n // 2, n - n // 2 if n > 1 else 0))]
    return rows.withColumn("shard", F.element_at(F.lit([first for first, _ in boxes]), _box(dims, levels) + 1))


def _box(dims: list[str], levels: list[list[tuple[int, int]]]) -> Column:
    """The box of a row: at each level it goes to the lower or upper half of its box."""
    if not levels:
        return F.lit(0)
    cuts = ", ".join(f"array({', '.join(f'struct({d} as dim, {c}L as cut)' for d, c in level)})" for level in levels)
    value = f"element_at(array({', '.join(dims)}), element_at(level, box + 1).dim + 1)"
    return F.expr(f"aggregate(array({cuts}), 0, (box, level) -> 2 * box + int({value} >= element_at(level, box + 1).cut))")


def _quantiles(placed: DataFrame, dims: list[str], search: dict[int, tuple]) -> dict[int, tuple[int, int]]:
    """Where to cut each box: dimension and coordinate below which it has its wanted bytes.

    search: dimension, lowest coordinate, width of a cell, wanted bytes below, and the bytes of a cell that need
    no further division.
    """
    cuts: dict[int, tuple[int, int]] = {}
    while search:
        find = ", ".join(f"{k}, struct({s[0]} as dim, {s[1]}L as low, {s[2]}L as width, {s[3]}D as wanted)" for k, s in search.items())
        rows = placed.withColumn("find", F.expr(f"element_at(map({find}), box)")).where("find is not null")
        cell = F.expr(f"floor((element_at(array({', '.join(dims)}), find.dim + 1) - find.low) / find.width)")
        sums = rows.withColumn("cell", cell).where(f"cell between 0 and {CELLS - 1}").groupBy("box", "cell")
        sums = sums.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.first("find.wanted").alias("wanted"))
        upto = F.sum("bytes").over(Window.partitionBy("box").orderBy("cell"))
        crossed = sums.withColumn("upto", upto).where(F.col("upto") >= F.col("wanted"))
        for r in crossed.groupBy("box").agg(F.min(F.struct("cell", "upto", "bytes", "rows")).alias("at")).collect():
            dim, low, width, below, slack = search.pop(r["box"])
            cell, upto_cell, held, count = r["at"]
            low, below = low + cell * width, below - (upto_cell - held)
            if width == 1 or count == 1 or held <= slack:
                cuts[r["box"]] = (dim, low + width if 2 * below >= held else low)
            else:
                search[r["box"]] = (dim, low, (width - 1) // CELLS + 1, float(below), slack)
    return cuts


def coordinate(value: Column, low: object, high: object) -> Column:
    """Scale a number to an integer coordinate; a hash of ``id`` orders rows that share a value."""
    spread = F.greatest(F.lit(high) - F.lit(low), F.lit(1e-9))
    scaled = F.floor((F.coalesce(value, F.lit(low)) - low) / spread * (_STEPS - 1))
    return (scaled * _STEPS + F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(_STEPS))).cast("long")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document of ``docs`` (doc_id, text, lang, source) in a shard; shards have nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; null text: 8), text_crc32 (null text: 0), law
    ``bytes``, shard, slot (place in the shard, gapless from 0) and grown_shard (null: another number of
    shards moves documents freely). Boxes are cut over text size, source and language, so a shard holds
    documents that are alike. Repeated rows are separate rows; null metadata sorts lowest; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            (F.crc32(F.coalesce("source", F.lit(""))) / 2.0**32).alias("source"),
            (F.crc32(F.coalesce("lang", F.lit(""))) / 2.0**32).alias("lang"),
        ),
        "shard-rows",
    )
    rows = rows.select(
        "doc_id", "size", "text_crc32",
        coordinate(F.log2("size"), 3.0, 35.0).alias("by_size"),
        coordinate(F.col("source"), 0.0, 1.0).alias("by_source"),
        coordinate(F.col("lang"), 0.0, 1.0).alias("by_lang"),
    )
    rows = split_shards(rows, ["by_size", "by_source", "by_lang"], shards)
    rows = rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"))
    slotted = running_total(rows, ["shard"], ["doc_id", "text_crc32"], "slot")
    return slotted.select("*", F.lit(None).cast("int").alias("grown_shard"))
