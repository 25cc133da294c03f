"""Audits and profiles of the sources and the stored rotation fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY, pct
from shelfwise.sources import clean
from shelfwise.functions.text import code

FACT_KEY = ["company", "day", "store", "warehouse", "item"]


def integrity_audit(item_master: DataFrame, product_lines: DataFrame, pos_raw: DataFrame,
                    snapshots_raw: DataFrame, store_master: DataFrame) -> DataFrame:
    """One row per referential check with the number of offending items, keys or groups."""
    items = clean.item_master(item_master)
    lines = clean.product_lines(product_lines)
    line_keys = lines.select(F.col("code").alias("line1"), "category").distinct()
    no_line = (items.join(line_keys, ["line1", "category"], "left_anti")
               .select("item").distinct().agg(F.count(F.lit(1)).alias("n")))
    no_criterion = (items.where(F.col("criterion").isNull()).select("item").distinct()
                    .agg(F.count(F.lit(1)).alias("n")))
    sold = pos_raw.select(*[code(c).alias(c) for c in ("company", "store", "item")]).distinct()
    stocked = snapshots_raw.select(*[code(c).alias(c) for c in ("company", "store", "item")]).distinct()
    sold_no_stock = sold.join(stocked, ["company", "store", "item"], "left_anti").agg(F.count(F.lit(1)).alias("n"))
    dup_line = (lines.groupBy("code", "category", "level").count().where("count > 1")
                .agg(F.count(F.lit(1)).alias("n")))
    dup_wh = (clean.store_master(store_master).groupBy("company", "warehouse").count().where("count > 1")
              .agg(F.count(F.lit(1)).alias("n")))
    checks = [("item_no_line", no_line), ("item_no_criterion", no_criterion), ("sold_no_stock", sold_no_stock),
              ("dup_line_code", dup_line), ("dup_warehouse", dup_wh)]
    out = None
    for name, df in checks:
        df = df.select(F.lit(name).alias("check"), F.col("n").cast("bigint").alias("n"))
        out = df if out is None else out.unionByName(df)
    return out


def source_profile(pos_raw: DataFrame) -> DataFrame:
    """Per company and warehouse: line count, competing revenue totals and discount range;
    plus the number of distinct stores of the company."""
    pos = pos_raw.select(code("company").alias("company"), code("warehouse").alias("warehouse"),
                         code("store").alias("store"), "gross", "net", "tax", "discount")
    per_wh = pos.groupBy("company", "warehouse").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("gross").cast(MONEY).alias("gross"),
        F.sum("net").cast(MONEY).alias("net"),
        F.sum(F.col("net") + F.coalesce(F.col("tax"), F.lit(0))).cast(MONEY).alias("net_plus_tax"),
        F.min("discount").cast(MONEY).alias("discount_min"),
        F.max("discount").cast(MONEY).alias("discount_max"),
        F.avg(F.col("discount").cast("double")).alias("discount_mean"),
    )
    stores = pos.groupBy("company").agg(F.countDistinct("store").alias("stores"))
    return per_wh.join(stores, "company", "left")


def fact_totals(fact: DataFrame) -> DataFrame:
    """Rows, revenue, cost, margin and margin percent (0 on zero revenue) per company."""
    agg = fact.groupBy("company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return agg.select("*", margin.alias("margin"), pct(margin, "revenue", zero_value=0).alias("margin_pct"))


def ordered_preview(fact: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows in full key order (a top-n sort, not a full sort)."""
    return (fact.orderBy(*FACT_KEY).limit(n)
            .select(*FACT_KEY, F.col("qty_sold").cast(QTY), F.col("stock_available").cast(QTY)))
