"""Line-level margin fact and the margin reports built on it.

One row per counted POS line with its item hierarchy, customer,
excise-adjusted revenue and a repaired cost. Kit cost is aggregated per kit
before it meets the lines, and each item and variant is reduced to one row
before the join, so the join never multiplies lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY, pct
from shelfwise.functions.dates import as_date
from shelfwise.operators.items import join_spread, kit_cost
from shelfwise.sources import clean

# Product lines whose excise tax is part of revenue.
EXCISE_LINES = ("11", "17", "23")

COLUMNS = ["line_id", "company", "day", "store", "item", "category", "line1", "customer", "qty", "revenue",
           "line_total", "unit_price", "cost"]


def excise_revenue(gross, excise, line1, lines=EXCISE_LINES):
    """Gross plus excise (NULL as 0) for the listed product lines, else gross."""
    gross, excise, line1 = F.col(gross), F.coalesce(F.col(excise), F.lit(0)), F.col(line1)
    return F.when(line1.isin(list(lines)), gross + excise).otherwise(gross)


def line_cost(booked, qty, unit_cost):
    """Booked cost when positive; otherwise quantity x unit cost rounded to 2 places."""
    booked, qty = F.col(booked), F.col(qty)
    return F.when(booked > 0, booked).otherwise(F.round(qty * unit_cost, 2))


def margin_lines(pos_raw: DataFrame, item_master: DataFrame, product_lines: DataFrame, kit_parts: DataFrame,
                 start, end, excise_lines=EXCISE_LINES, category: str = "", line1: str = "") -> DataFrame:
    """Margin fact rows for ``[start, end]``, of all items or of one category or line, with ``invoice_no`` kept for reports."""
    start, end = as_date(start), as_date(end)
    items = clean.item_master(item_master)
    lines_dim = clean.product_lines(product_lines).select("code", "category").distinct()
    mapped = _mapped_items(items, lines_dim).where(clean.in_scope(category, line1))
    kits = kit_cost(clean.kit_parts(kit_parts), items).select(F.col("parent").alias("item"),
                                                              F.col("cost").alias("kit_cost"))
    pos = clean.pos_lines(pos_raw, start, end)
    pos = pos.where(F.col("doc_type").isNotNull() & ~F.col("doc_type").startswith("Z"))
    rows = join_spread(pos, mapped.join(kits, "item", "left"), ["item", "variant"])
    unit_cost = F.coalesce(F.col("kit_cost"), F.col("variant_last_cost"), F.lit(0))
    total = F.col("gross") + F.coalesce(F.col("excise"), F.lit(0))
    return rows.select(
        "line_id", "company", "day", "store", "item", "category", "line1", "customer", "invoice_no", "branch", "doc_no",
        F.col("qty").cast(QTY).alias("qty"),
        excise_revenue("gross", "excise", "line1", excise_lines).cast(MONEY).alias("revenue"),
        total.cast(MONEY).alias("line_total"),
        F.when(F.col("qty") != 0, F.round(total / F.col("qty"), 2)).cast("decimal(18,2)").alias("unit_price"),
        line_cost("cost", "qty", unit_cost).cast(MONEY).alias("cost"),
    )


def _mapped_items(items: DataFrame, lines_dim: DataFrame) -> DataFrame:
    """Items and variants whose level-1 line exists for the same category, one row each."""
    best = items.groupBy("item", "variant").agg(F.min(F.struct("category", "line1", "last_cost")).alias("_r"))
    found = best.select("item", "variant", "_r.category", "_r.line1", F.col("_r.last_cost").alias("variant_last_cost"))
    return found.join(lines_dim.withColumnRenamed("code", "line1"), ["line1", "category"], "left_semi")


def invoice_margin(lines: DataFrame) -> DataFrame:
    """Revenue, cost, margin and margin percent per company, invoice and item."""
    agg = (lines.where(F.col("invoice_no").isNotNull())
           .groupBy("company", "invoice_no", "item")
           .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("cost").cast(MONEY).alias("cost")))
    return agg.select("*", (F.col("revenue") - F.col("cost")).cast(MONEY).alias("margin"),
                      pct(F.col("revenue") - F.col("cost"), "revenue").alias("margin_pct"))


def customer_margin(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, cost and margin per company, customer and branch, with the customer's lowest name.

    A missing or blank code is NULL and a group of its own, so cash sales stay. Names are reduced to one per
    customer and branch before they meet the sums, so a customer listed twice counts once.
    """
    who = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("customer", "branch")]
    agg = lines.select("company", *who, "doc_no", "revenue", "cost").groupBy("company", "customer", "branch").agg(
        F.count_distinct("doc_no").alias("documents"), F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("cost").cast(MONEY).alias("cost"))
    names = clean.customers(customers).groupBy("customer", "branch").agg(F.min("name").alias("name"))
    margin = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return agg.join(names, ["customer", "branch"], "left").select(
        "company", "customer", "branch", "name", "documents", "revenue", "cost", margin.alias("margin"), pct(margin, "revenue").alias("margin_pct"))


def margin_variation(lines: DataFrame) -> DataFrame:
    """Margin percent per company, item and day against the item's previous day with lines."""
    daily = (lines.groupBy("company", "item", "day")
             .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("cost").cast(MONEY).alias("cost"))
             .withColumn("margin_pct", pct(F.col("revenue") - F.col("cost"), "revenue")))
    w = Window.partitionBy("company", "item").orderBy("day")
    return (daily.withColumn("prev_day", F.lag("day").over(w))
            .withColumn("prev_margin_pct", F.lag("margin_pct").over(w))
            .withColumn("change", F.col("margin_pct") - F.col("prev_margin_pct")))


def line_profitability(lines: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin percent (0 on zero revenue) per company, day, store, category and line."""
    agg = (lines.groupBy("company", "day", "store", "category", "line1")
           .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("cost").cast(MONEY).alias("cost")))
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return agg.select("*", profit.alias("profit"), pct(profit, "revenue", zero_value=0).alias("margin_pct"))
