"""Daily inventory rotation: stock as of the latest monthly snapshot, with that day's sales.

Rotation answers "for each item, store and day, what sold and what was in
stock?". The grid comes from stock: snapshot rows are aggregated per key and
month, expanded to the days each month serves, and left-joined to the day's
sales aggregated per key and day. Sales are aggregated before any join, so
the largest table crosses the network only as partial aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY, first_nonzero, nz, repair_daily_cost
from shelfwise.functions.dates import as_date
from shelfwise.operators.items import attach_line_name, collapse_variants
from shelfwise.operators.sales import daily_item_sales, last_sale_date
from shelfwise.operators.stock import KEY, asof_days, stock_position
from shelfwise.sources import clean

ROTATION_COLUMNS = [
    "company", "day", "store", "warehouse", "item", "qty_sold", "revenue", "cost", "stock_month",
    "stock_available", "unit_cost",
]

FACT_COLUMNS = [
    "company", "day", "store", "warehouse", "item", "store_name", "item_name", "unit", "category",
    "category_name", "line1", "line1_name", "qty_sold", "revenue", "cost", "last_sale_pos", "last_sale_stock",
    "sale_status", "stock_month", "stock_available", "last_purchase", "last_receipt", "unit_cost",
    "snapshot_day", "snapshot_locked", "loaded_at", "updated_at",
]

SOLD, NOT_SOLD, NO_SALE_UNIT = "VENDIDO", "SIN VENTA", "SIN VENTA"


@dataclass(frozen=True)
class RotationSources:
    """Raw source tables a rotation reads."""

    pos_lines: DataFrame
    stock_snapshots: DataFrame
    item_master: DataFrame
    store_master: DataFrame | None = None
    product_lines: DataFrame | None = None
    categories: DataFrame | None = None

    @classmethod
    def from_tables(cls, tables) -> RotationSources:
        return cls(tables.pos_lines, tables.stock_snapshots, tables.item_master, tables.store_master,
                   tables.product_lines, tables.read("categories"))


def item_costs(items: DataFrame, category: str | None) -> DataFrame:
    """One row per item in scope with its lowest average and last cost over variants."""
    agg = items.groupBy("item").agg(
        F.max(F.col("category") == F.lit(category)).alias("_in_scope") if category is not None
        else F.lit(True).alias("_in_scope"),
        F.min("avg_cost").alias("item_avg_cost"),
        F.min("last_cost").alias("item_last_cost"),
    )
    return agg.where("_in_scope").drop("_in_scope")


def rotation_sales(pos_raw: DataFrame, start, end, keep_null_z: bool = True, revenue: str = "gross") -> DataFrame:
    """Sales per key and day for rotation: main warehouses, no internal (``Z``) accumulation documents."""
    lines = (
        clean.pos_lines(pos_raw, start, end)
        .where(clean.main_warehouse("warehouse"))
        .where(clean.not_z("accum_doc", keep_null=keep_null_z))
    )
    return daily_item_sales(lines, revenue=revenue)


def rotation_stock(snap_raw: DataFrame, items: DataFrame, start, end, category: str | None = "4",
                   year_floor: bool = True) -> DataFrame:
    """Stock grid: one row per key and day that has an as-of snapshot month, with item costs."""
    first = as_date(start).replace(month=1, day=1) if year_floor else None
    snaps = clean.stock_snapshots(snap_raw, first, end).where(clean.main_warehouse("warehouse"))
    position = stock_position(snaps).join(item_costs(items, category), "item")
    return asof_days(position, start, end, year_floor=year_floor)


def rotation_daily(src: RotationSources, start, end, category: str | None = "4", year_floor: bool = True,
                   keep_zero_cost: bool = False, labels: bool = False) -> DataFrame:
    """The daily rotation fact for every company and day of ``[start, end]`` in one plan.

    One row per company, day, store, main warehouse and item having stock as
    of a snapshot month; sales of the key that day (gross revenue, booked
    cost), 0 when none; a zero booked cost on positive quantity is repaired
    from the first non-zero of snapshot, average and last cost. Rows with no
    quantity, revenue or stock are dropped (``keep_zero_cost`` also keeps
    rows with a unit cost). ``labels=True`` adds the descriptive columns of
    the stored fact.
    """
    start, end = as_date(start), as_date(end)
    items = clean.item_master(src.item_master)
    grid = rotation_stock(src.stock_snapshots, items, start, end, category, year_floor)
    sales = rotation_sales(src.pos_lines, start, end)
    rows = grid.join(sales, [*KEY, "day"], "left")
    qty, revenue = nz("qty_sold"), nz("revenue", MONEY)
    fallback = first_nonzero("unit_cost", "item_avg_cost", "item_last_cost")
    rows = rows.select(
        *[F.col(c) for c in KEY], "day", "stock_month",
        qty.alias("qty_sold"), revenue.alias("revenue"),
        repair_daily_cost(nz("cost", MONEY), qty, fallback).alias("cost"),
        F.col("available").cast(QTY).alias("stock_available"),
        F.col("unit_cost").cast(MONEY).alias("unit_cost"),
        "sold_unit", "last_purchase", "last_receipt", F.col("last_sale").alias("last_sale_stock"),
    )
    keep = (F.col("qty_sold") != 0) | (F.col("revenue") != 0) | (F.col("stock_available") != 0)
    if keep_zero_cost:
        keep = keep | (F.coalesce(F.col("unit_cost"), F.lit(0)) != 0)
    rows = rows.where(keep)
    if not labels:
        return rows.select(*ROTATION_COLUMNS)
    return add_labels(rows, src, items, start, end)


def add_labels(rows: DataFrame, src: RotationSources, items: DataFrame, start, end) -> DataFrame:
    """Names, hierarchy, unit and last-sale columns of the stored rotation fact."""
    dim = collapse_variants(items)
    if src.product_lines is not None:
        dim = attach_line_name(dim, clean.product_lines(src.product_lines), 1, "line1", "line1_name")
    else:
        dim = dim.withColumn("line1_name", F.lit(None).cast("string"))
    dim = dim.select("item", F.col("name").alias("item_name"), "category", "line1", "line1_name",
                     F.col("stock_unit").alias("_su"), F.col("purchase_unit").alias("_pu"))
    out = rows.join(dim, "item", "left")
    if src.categories is not None:
        named = clean.categories(src.categories).groupBy("category").agg(F.min("category_name").alias("category_name"))
        out = out.join(named, "category", "left")
    else:
        out = out.withColumn("category_name", F.lit(None).cast("string"))
    if src.store_master is not None:
        names = (clean.store_master(src.store_master).groupBy("company", "store")
                 .agg(F.min("store_name").alias("store_name")))
        out = out.join(names, ["company", "store"], "left")
    else:
        out = out.withColumn("store_name", F.lit(None).cast("string"))
    sold_today = (F.col("qty_sold") != 0) | (F.col("revenue") != 0)
    moved = [c for c in ("last_sale_move", "last_receipt_move") if c in rows.columns]
    return out.select(
        "company", "day", "store", "warehouse", "item", "store_name", "item_name",
        F.coalesce("sold_unit", "_su", "_pu", F.lit(NO_SALE_UNIT)).alias("unit"),
        "category", "category_name", "line1", "line1_name",
        "qty_sold", "revenue", "cost",
        F.when(sold_today, F.col("day")).alias("last_sale_pos"),
        "last_sale_stock",
        F.when(sold_today, F.lit(SOLD)).otherwise(F.lit(NOT_SOLD)).alias("sale_status"),
        "stock_month", "stock_available", "last_purchase", "last_receipt", "unit_cost",
        F.lit(None).cast("date").alias("snapshot_day"),
        F.lit(False).alias("snapshot_locked"),
        F.current_timestamp().alias("loaded_at"),
        F.current_timestamp().alias("updated_at"), *moved,
    )


def relabelled(fact: DataFrame, store_master: DataFrame, item_master: DataFrame, categories: DataFrame,
               product_lines: DataFrame) -> DataFrame:
    """A stored fact with the labels that its master tables give now; ``_changed`` marks rows where one differs.

    Where a master table lists several names for a code, the lowest counts. A blank or missing one keeps the stored label.
    """
    def lowest(c: str) -> F.Column:
        return F.min(F.when(F.col(c) != "", F.col(c)))

    items = clean.item_master(item_master).groupBy("item").agg(
        lowest("name").alias("_item_name"), lowest("category").alias("_category"), lowest("line1").alias("_line1"))
    stores = clean.store_master(store_master).groupBy("company", "store").agg(lowest("store_name").alias("_store_name"))
    named = clean.categories(categories).groupBy(F.col("category").alias("_of")).agg(lowest("category_name").alias("_category_name"))
    lines = clean.product_lines(product_lines).where("level = 1").groupBy(F.col("code").alias("_code"), F.col("category").alias("_in")).agg(
        lowest("name").alias("_line1_name"))
    rows = fact.join(items, "item", "left").join(stores, ["company", "store"], "left")
    rows = rows.withColumns({"_new_category": F.coalesce("_category", "category"), "_new_line1": F.coalesce("_line1", "line1")})
    rows = rows.join(named, F.col("_new_category") == F.col("_of"), "left")
    rows = rows.join(lines, (F.col("_new_line1") == F.col("_code")) & (F.col("_new_category") == F.col("_in")), "left")
    labels = ("store_name", "item_name", "category", "category_name", "line1", "line1_name")
    same = F.lit(True)
    for c in labels:
        same = same & F.coalesce(F.col(f"_{c}"), F.col(c)).eqNullSafe(F.col(c))
    return rows.select(*[F.coalesce(f"_{c}", c).alias(c) if c in labels else F.col(c) for c in fact.columns], (~same).alias("_changed"))


def sales_without_stock(src: RotationSources, start, end, category: str | None = "4",
                        year_floor: bool = True) -> DataFrame:
    """Sales that the stock-led rotation loses: key-days with sales but no stock row that day.

    Only items in the rotation's category scope count, as the rotation
    itself would count them.
    """
    start, end = as_date(start), as_date(end)
    items = clean.item_master(src.item_master)
    grid = rotation_stock(src.stock_snapshots, items, start, end, category, year_floor).select(*KEY, "day")
    scope = item_costs(items, category).select("item")
    sales = rotation_sales(src.pos_lines, start, end).join(scope, "item")
    return sales.join(grid, [*KEY, "day"], "left_anti").select(*KEY[:1], "day", *KEY[1:], "qty_sold", "revenue")


def last_sale_labels(pos_raw: DataFrame, start, end, scope: str = "year") -> DataFrame:
    """Running last-sale day per company, store and item across main warehouses.

    Lines count when their day is valid and their accumulation document is not
    internal, whatever their quantity. For the year scope the scan starts on
    1 January of ``start``'s year.
    """
    start, end = as_date(start), as_date(end)
    scan_from = start.replace(month=1, day=1) if scope == "year" else start
    lines = (clean.pos_lines(pos_raw, scan_from, end)
             .where(clean.main_warehouse("warehouse")).where(clean.not_z("accum_doc", keep_null=True)))
    days = lines.select("company", "store", "item", "day").distinct()
    return last_sale_date(days, start, end, scope=scope)

