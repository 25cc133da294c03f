"""Shared steps: tables written in the shared folder, and numbering that no single task has to carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import work_path

WORD = r"[^\x20\x09-\x0D]+"


def stored(rows: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write rows once to the shared checkpoint folder and read them back.

    Later steps then neither repeat the work nor depend on an executor that may be lost. Tables of texts take half the room
    with the codec ``zstd``.
    """
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def running_total(
    rows: DataFrame, keys: list[str], order: list[str], out: str, value: Column | None = None, bucket: Column | None = None
) -> DataFrame:
    """Add the sum of ``value`` (default 1: a rank from 0) over the rows before this one in its key.

    Rows of a key are ordered by ``bucket`` (default: a hash of the order columns), then by ``order``.
    Each bucket is summed first and only the bucket sums are accumulated per key, so a key that holds
    a third of all rows is still spread over many tasks.
    """
    value = F.lit(1).cast("long") if value is None else value
    bucket = F.pmod(F.xxhash64(*order), F.lit(512)) if bucket is None else bucket
    rows = rows.withColumns({"_bucket": bucket, "_value": value})
    sums = rows.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_sum")
    sums = sums.select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_bucket").alias("_of_bucket"), before.alias("_before"))
    same = F.col("_bucket") == F.col("_of_bucket")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    helpers = ["_bucket", "_value", "_before", "_of_bucket", *(f"_of_{k}" for k in keys)]
    return rows.join(sums, same).withColumn(out, total).drop(*helpers)
