"""Merges of incoming fact rows into a stored fact, as pure DataFrame functions.

Plain Parquet tables have no MERGE, so each merge computes the new content
of the touched partitions from ``(stored, incoming)`` with one full outer
join on the key and presence markers; the caller rewrites those partitions.
Stock columns of the rotation fact are protected: stock is a reading of the
day that cannot be recomputed later, so a locked reading is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_KEY = ["company", "day", "store", "warehouse", "item"]
# Labels that a load may lack; a missing one never replaces a stored one.
LABELS = ["category_name", "line1_name", "store_name", "item_name"]
# Stock columns a merge may protect; snapshot_locked guards them.
STOCK_COLUMNS = ["stock_month", "stock_available", "last_purchase", "last_receipt", "unit_cost", "snapshot_day"]
LOCK = "snapshot_locked"


def check_keys(incoming: DataFrame, key) -> None:
    """Reject incoming rows with a NULL key column or a repeated key (one aggregation)."""
    key = list(key)
    stats = incoming.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull())
        .alias("null_keys"),
        F.count_distinct(F.struct(*key)).alias("distinct_keys"),
    ).first()
    if stats.null_keys:
        raise ValueError(f"{stats.null_keys} incoming rows have a NULL key column {key}")
    if stats.distinct_keys != stats.n - stats.null_keys:
        raise ValueError(f"incoming rows repeat keys: {stats.n} rows, {stats.distinct_keys} distinct keys {key}")


def merge(stored: DataFrame, incoming: DataFrame, key, protect=(), protect_if_locked: bool = True,
          keep_first=("loaded_at",), new_lock: bool | None = False) -> DataFrame:
    """Merge ``incoming`` into ``stored`` on ``key``; nothing stored is deleted.

    * incoming-only keys are inserted whole, with ``snapshot_locked`` set to
      ``new_lock`` when given;
    * stored-only keys stay as stored;
    * matched keys take incoming values, except the ``protect`` columns, which
      keep the stored value (always, or only where the stored row is locked
      when ``protect_if_locked``), the lock flag, which keeps its stored
      value, ``keep_first`` columns (the first load time), and labels that the
      incoming row lacks.
    """
    key = list(key)
    cols = [c for c in stored.columns if c not in key]
    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s"))
    i = incoming.select(*key, *[F.col(c).alias(f"_i_{c}") for c in cols if c in incoming.columns],
                        F.lit(True).alias("_i"))
    j = s.join(i, key, "full")
    in_s, in_i = F.coalesce(F.col("_s"), F.lit(False)), F.coalesce(F.col("_i"), F.lit(False))
    locked = F.coalesce(F.col(f"_s_{LOCK}"), F.lit(False)) if LOCK in cols else F.lit(False)
    out = []
    for c in cols:
        sv = F.col(f"_s_{c}")
        iv = F.col(f"_i_{c}") if c in incoming.columns else F.lit(None).cast(stored.schema[c].dataType)
        if c == LOCK:
            new_value = F.lit(new_lock) if new_lock is not None else iv
            matched = sv
        elif c in protect:
            new_value = iv
            matched = F.when(locked, sv).otherwise(iv) if protect_if_locked else sv
        elif c in keep_first:
            new_value = iv
            matched = F.coalesce(sv, iv)
        else:
            new_value = iv
            matched = F.coalesce(iv, sv) if c in LABELS else iv
        out.append(F.when(in_s & in_i, matched).when(in_i, new_value).otherwise(sv)
                   .cast(stored.schema[c].dataType).alias(c))
    return j.select(*key, *out).select(*stored.columns)


def upsert_protected(stored: DataFrame, incoming: DataFrame, key=FACT_KEY, new_lock: bool = False) -> DataFrame:
    """Sales and labels always update; the stock columns update only where the stored row is unlocked."""
    return merge(stored, incoming, key, STOCK_COLUMNS, protect_if_locked=True, new_lock=new_lock)


def upsert_sales_only(stored: DataFrame, incoming: DataFrame, key=FACT_KEY, preserve=STOCK_COLUMNS) -> DataFrame:
    """Matched rows keep their stock columns, locked or not; new keys are inserted whole, unlocked."""
    return merge(stored, incoming, key, preserve, protect_if_locked=False, new_lock=False)


def upsert(stored: DataFrame, incoming: DataFrame, key) -> DataFrame:
    """Insert new keys and overwrite matched ones, NULLs included; never delete. NULLs in a key match each other."""
    keys = incoming.select(*[F.col(k).alias(f"_{k}") for k in key])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return stored.join(keys, same, "left_anti").unionByName(incoming.select(*stored.columns))


def lock_rows(fact: DataFrame, in_scope) -> DataFrame:
    """Lock the stock snapshot of the rows in scope; newly locked rows get ``snapshot_day`` = their day."""
    was_locked = F.coalesce(F.col(LOCK), F.lit(False))
    newly = in_scope & ~was_locked
    cols = []
    for c in fact.columns:
        if c == LOCK:
            cols.append(F.when(in_scope, F.lit(True)).otherwise(F.col(LOCK)).alias(c))
        elif c == "snapshot_day":
            cols.append(F.when(newly, F.col("day")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return fact.select(*cols)


def lock_counts(fact: DataFrame, in_scope) -> DataFrame:
    """Per company: rows in scope that were unlocked (newly locked) and all rows in scope."""
    was_locked = F.coalesce(F.col(LOCK), F.lit(False))
    return fact.where(in_scope).groupBy("company").agg(
        F.count_if(~was_locked).alias("newly_locked"), F.count(F.lit(1)).alias("total"))


def reprocess_rows(source: DataFrame, stored: DataFrame, first_load: DataFrame, key=("company", "day", "store", "item"),
                   refresh: bool = False) -> DataFrame:
    """Rebuild stored store-level rows of a day from new source rows.

    ``first_load`` lists (company, day) pairs with no stored row; those, and
    every pair when ``refresh``, take the source rows as they are. Otherwise,
    per key: on both sides, new sales with stored stock; source only, kept
    with stock 0 if it sold; stored only, kept with sales 0 if it has stock.
    """
    key = list(key)
    fresh_src = source if refresh else source.join(first_load, ["company", "day"], "left_semi")
    if refresh:
        return fresh_src
    rest_src = source.join(first_load, ["company", "day"], "left_anti")
    s = stored.select(*key, F.col("stock_available").alias("_stock"), F.lit(True).alias("_s"))
    i = rest_src.select(*key, "qty_sold", "revenue", F.lit(True).alias("_i"))
    j = s.join(i, key, "full")
    both = F.col("_s").isNotNull() & F.col("_i").isNotNull()
    zero = F.lit(0).cast("decimal(18,4)")
    qty, rev = F.coalesce("qty_sold", zero), F.coalesce("revenue", zero)
    sold = (qty != 0) | (rev != 0)
    stock = F.coalesce("_stock", zero)
    merged = j.select(
        *key,
        F.when(F.col("_i").isNotNull(), qty).otherwise(zero).cast("decimal(18,4)").alias("qty_sold"),
        F.when(F.col("_i").isNotNull(), rev).otherwise(zero).cast("decimal(18,4)").alias("revenue"),
        F.when(F.col("_s").isNotNull(), stock).otherwise(zero).cast("decimal(18,4)").alias("stock_available"),
        F.when(both, F.lit(True)).when(F.col("_i").isNotNull(), sold).otherwise(stock != 0).alias("_keep"),
    ).where("_keep").drop("_keep")
    return fresh_src.select(*merged.columns).unionByName(merged)
