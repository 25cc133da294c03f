"""Link near-equal vectors: random hyperplanes bring candidates together, rotated binary codes judge them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import components
from shelfwise.llm.tables import stored

#: Bits of a binary code, at least; more bits make estimates closer and exact products rarer.
CODE_BITS = 256
#: Half-width of the confidence interval of an estimate, in standard deviations.
CONFIDENCE = 5.0
#: Rows of a bucket that one task compares with each other at most; larger buckets are compared block by block.
BLOCK = 1024


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthonormal frame of at least CODE_BITS dimensions, of which vectors fill the first ``size``."""
    bits = max(CODE_BITS, -(-size // 8) * 8)
    frame, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))
    return frame[:size]


def binary_codes(unit: np.ndarray, frame: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors, packed, and the correction factor of each: its product with its own code."""
    turned = unit @ frame
    factor = np.abs(turned).sum(1) / math.sqrt(frame.shape[1])
    return np.packbits(turned > 0, axis=1), factor


def estimates(codes: np.ndarray, factor: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of every coded vector (row) with every rotated vector (column), and each row's error bound.

    A code's product with a query, divided by the code's factor, has no bias, and its error shrinks with the number of bits.
    """
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    product = signs @ turned.T.astype(np.float32) / np.float32(math.sqrt(bits)) / factor[:, None].astype(np.float32)
    return product, CONFIDENCE * np.sqrt((1 - factor**2).clip(0) / factor**2 / (bits - 1))


def table_shape(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket key and number of tables: buckets stay small as rows grow, and recall holds for the least cosine."""
    bits = max(1, min(24, int(math.log2(max(rows, 1) / 256 + 1))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _bucket_rows(bits: int, tables: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Repeat every vector once per table, with its bucket there and its buckets in all tables."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].str.len()):
                planes = np.random.default_rng(11).standard_normal((int(size), bits * tables))
                side = (np.stack(part["embedding"]) @ planes > 0).reshape(len(part), tables, bits)
                keys = (side @ (1 << np.arange(bits))).astype(np.int32)
                for k in range(tables):
                    yield part.assign(size=int(size), trial=k, bucket=keys[:, k], buckets=list(keys))

    return run


def _compare(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Count the links of each vector in a bucket, and tie it to the smallest id that links reach within the bucket."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        frame = rotation(unit.shape[1])
        codes, factor = binary_codes(unit, frame)
        product, error = estimates(codes, factor, unit @ frame)
        one, two = np.nonzero(np.triu(product + error[:, None] >= cosine, 1))
        if rows["low"].iat[0] != rows["high"].iat[0]:
            apart = block[one] != block[two]
            one, two = one[apart], two[apart]
        near = np.einsum("ij,ij->i", unit[one], unit[two]) >= cosine
        one, two = one[near], two[near]
        trial, buckets = int(rows["trial"].iat[0]), np.stack(rows["buckets"])
        new = ~(buckets[one, :trial] == buckets[two, :trial]).any(1)
        links = np.bincount(one[new], copies[two[new]], len(ids)) + np.bincount(two[new], copies[one[new]], len(ids))
        root = ids.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, one, before[two])
            np.minimum.at(root, two, before[one])
            if (root == before).all():
                break
        linked = np.union1d(one, two)
        return pd.DataFrame({"id": ids[linked], "root": root[linked], "links": links[linked].astype(np.int64)})

    return run


def link_vectors(rows: DataFrame, cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """Link the vectors of ``rows`` (vec_id, embedding, label) with equal labels and a cosine of at least ``cosine``.

    Equal vectors are compared as one, with their number of copies. Random hyperplanes put close vectors in
    a common bucket of at least one of several tables, with probability ``recall`` for a pair at the threshold and
    more for closer ones. In a bucket, binary codes of the rotated vectors bound every product, and pairs that may
    reach the threshold are worked out in double precision. Large buckets are compared in blocks.
    Returns vec_id, n_links (other vectors linked), component_id (smallest id reachable) and kept (it is its own component).
    Null labels, null or zero vectors and those with null or non-finite parts link with nothing.
    """
    marks = [F.xxhash64("embedding").alias("mark"), F.xxhash64(F.lit(1), "embedding").alias("mark2")]
    rows = rows.select("vec_id", "label", "embedding", *marks)
    fine = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    classes = rows.where(fine).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("mark").alias("mark"), F.first("mark2").alias("mark2")
    )
    classes = stored(classes, "vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_shape(largest, cosine, recall)
    names = "label, id, copies, embedding"
    kinds = ", ".join(f"{c} {classes.schema[c].dataType.simpleString()}" for c in names.split(", "))
    spread = classes.select(*names.split(", ")).mapInPandas(
        _bucket_rows(bits, tables), f"{kinds}, size int, trial int, bucket int, buckets array<int>"
    )
    cell = ["label", "size", "trial", "bucket"]
    spread = stored(spread, "buckets")
    blocks = spread.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = spread.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = other.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = stored(pairs.groupBy(*cell, "low", "high").applyInPandas(_compare(cosine), "id long, root long, links long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = classes.join(links, "id", "left").join(groups, "id", "left").select(
        F.col("mark").alias("of_mark"), F.col("mark2").alias("of_mark2"), F.col("label").alias("of_label"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
    )
    same = (F.col("mark") == F.col("of_mark")) & (F.col("mark2") == F.col("of_mark2")) & (F.col("label") == F.col("of_label"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
