"""Rotation variants that differ from the daily rotation in grain, sides kept, or cost source.

* ``rotation_catalog`` — variants collapsed, level-2 line, retail stores only,
  zero-stock rows with a cost kept.
* ``rotation_movements`` — cost of goods sold and last dates from stock
  movements, with the last receipt date and cost.
* ``rotation_full`` — per variant, sales and stock full-joined, with flags.
* ``rotation_sales_led`` — only key-days that sold, with that exact month's stock.
* ``rotation_store`` — per store and item against the previous day's
  snapshot month, with a carried last-sale date.
* ``rotation_dashboard`` — a period summary per store and item.
* ``slow_movers`` — stocked items that are not moving, from the stored fact.
* ``rotation_by_line`` — stock, stock value, sales and days of stock per
  store and level-1 line and day, from the stored fact.
* ``stock_flag_runs`` — runs of consecutive stock-out or idle days per key,
  from the stored fact; ``stock_flag_summary`` counts them per store and day.

Every variant aggregates the POS lines before joining them, and all
"latest so far" values are running windows over one key's days, never joins
of a day against all earlier days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY, first_nonzero, nz, pct, repair_daily_cost, stock_value_cost
from shelfwise.functions.dates import as_date, date_lit
from shelfwise.operators.items import collapse_variants, criterion_names
from shelfwise.operators.movements import RECEIPT, SALE_ISSUE
from shelfwise.operators.sales import daily_item_sales
from shelfwise.operators.stock import KEY, asof_days, stock_position
from shelfwise.plans.rotation import RotationSources, add_labels, item_costs, rotation_daily, rotation_sales, rotation_stock
from shelfwise.sources import clean

VKEY = [*KEY, "variant"]


def _active(*cols) -> F.Column:
    test = None
    for c in cols:
        t = F.coalesce(F.col(c), F.lit(0)) != 0
        test = t if test is None else (test | t)
    return test


def rotation_catalog(src: RotationSources, start, end, category: str = "4") -> DataFrame:
    """Rotation per item with variants collapsed, retail stores only and zero-stock rows with a cost kept."""
    start, end = as_date(start), as_date(end)
    items = collapse_variants(clean.item_master(src.item_master))
    scope = items.where(F.col("category") == category).select(
        "item", "line2", F.col("avg_cost").alias("item_avg_cost"), F.col("last_cost").alias("item_last_cost"))
    stores = clean.store_master(src.store_master).groupBy("company", "store").agg(
        F.max(F.col("is_retail")).alias("_retail"))
    non_retail = stores.where(~F.col("_retail")).select("company", "store")
    snaps = (clean.stock_snapshots(src.stock_snapshots, start.replace(month=1, day=1), end).where(clean.main_warehouse("warehouse"))
             .where((F.col("store") != "") & (F.col("item") != "")))
    grid = asof_days(stock_position(snaps).join(scope, "item"), start, end, year_floor=True)
    grid = grid.join(non_retail, ["company", "store"], "left_anti")
    rows = grid.join(rotation_sales(src.pos_lines, start, end), [*KEY, "day"], "left")
    qty = nz("qty_sold")
    out = rows.select(
        "company", "day", "store", "warehouse", "item", "line2",
        qty.alias("qty_sold"), nz("revenue", MONEY).alias("revenue"),
        repair_daily_cost(nz("cost", MONEY), qty,
                          first_nonzero("unit_cost", "item_avg_cost", "item_last_cost")).alias("cost"),
        F.col("available").cast(QTY).alias("stock_available"), F.col("unit_cost").cast(MONEY).alias("unit_cost"),
    )
    return out.where(_active("qty_sold", "revenue", "stock_available", "unit_cost"))


def _same_year(c) -> F.Column:
    """The date when it falls in the row day's year, else NULL."""
    return F.when(F.year(c) == F.year("day"), c)


def _move_days(moves: DataFrame) -> DataFrame:
    """Per key and day with movements: sale-issue cost and presence, receipt costs of the day."""
    is_rv = F.col("move_type") == SALE_ISSUE
    is_ea = F.col("move_type") == RECEIPT
    return moves.where(is_rv | is_ea).groupBy(*KEY, "day").agg(
        F.sum(F.when(is_rv, F.coalesce(F.col("cost"), F.lit(0)))).cast(MONEY).alias("rv_cost"),
        F.max(is_rv).alias("has_rv"),
        F.max(is_ea).alias("has_ea"),
        F.max(F.when(is_ea, F.col("unit_cost"))).alias("ea_cost"),
        F.max(F.when(is_ea & (F.col("unit_cost") > 0), F.col("unit_cost"))).alias("ea_pos_cost"),
    )


def rotation_movements(src: RotationSources, moves_raw: DataFrame, start, end, category: str = "4",
                       labels: bool = False) -> DataFrame:
    """Rotation whose cost and last dates come from stock movements, with last receipt date and cost.

    Movement history up to ``end`` is reduced to one row per key and day,
    stacked under the rotation grid and read with running windows ordered by
    day, so "latest receipt up to the day" needs no join against earlier days.
    ``labels=True`` gives the columns of the stored fact instead, whose receipt
    date is the snapshot's, with the movements' dates in ``last_sale_move`` and
    ``last_receipt_move``.
    """
    start, end = as_date(start), as_date(end)
    items = clean.item_master(src.item_master)
    grid = rotation_stock(src.stock_snapshots, items, start, end, category, True)
    rows = grid.join(rotation_sales(src.pos_lines, start, end), [*KEY, "day"], "left")
    moves = clean.stock_moves(moves_raw, until=end, types=(SALE_ISSUE, RECEIPT)).where(F.col("day").isNotNull())
    mdays = _move_days(moves)
    # Movement days of keys with stock in scope only; the grid rows carry _out = true.
    grid_rows = rows.select(*KEY, "day", F.lit(True).alias("_out"), "qty_sold", "revenue",
                            F.col("available").alias("stock_available"), "unit_cost", "item_avg_cost",
                            "item_last_cost", "stock_month", "sold_unit", "last_purchase",
                            F.col("last_receipt").alias("stock_receipt"), F.col("last_sale").alias("last_sale_stock"))
    snaps = clean.stock_snapshots(src.stock_snapshots, start.replace(month=1, day=1), end)
    keys = snaps.select(*KEY).distinct().join(item_costs(items, category), "item", "left_semi")
    hist = mdays.join(keys, KEY, "left_semi")
    stacked = grid_rows.unionByName(hist.withColumn("_out", F.lit(False)), allowMissingColumns=True)
    w = (Window.partitionBy(*KEY).orderBy(F.unix_date("day"))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last_rv = F.max(F.when(F.col("has_rv"), F.col("day"))).over(w)
    last_ea = F.max(F.when(F.col("has_ea"), F.col("day"))).over(w)
    latest_ea = F.max(F.when(F.col("has_ea"), F.struct(F.col("day").alias("d"), F.col("ea_cost").alias("c")))).over(w)
    latest_pos = F.max(F.when(F.col("ea_pos_cost").isNotNull(),
                              F.struct(F.col("day").alias("d"), F.col("ea_pos_cost").alias("c")))).over(w)
    day_cost = F.sum(F.when(~F.col("_out"), F.col("rv_cost"))).over(
        Window.partitionBy(*KEY, "day"))
    enriched = stacked.select(
        "*", _same_year(last_rv).alias("last_sale_move"), _same_year(last_ea).alias("last_receipt"),
        latest_ea.getField("c").alias("receipt_cost"), latest_pos.getField("c").alias("pos_receipt_cost"),
        day_cost.alias("move_cost"),
    ).where("_out")
    qty = nz("qty_sold")
    fallback = first_nonzero("unit_cost", "item_avg_cost", "item_last_cost", "pos_receipt_cost")
    out = enriched.select(
        *KEY[:1], "day", *KEY[1:], qty.alias("qty_sold"), nz("revenue", MONEY).alias("revenue"),
        repair_daily_cost(nz("move_cost", MONEY), qty, fallback).alias("cost"),
        F.col("stock_available").cast(QTY).alias("stock_available"), F.col("unit_cost").cast(MONEY).alias("unit_cost"),
        "last_sale_move", "last_receipt", F.col("receipt_cost").cast(MONEY).alias("receipt_cost"),
        "stock_month", "sold_unit", "last_purchase", "stock_receipt", "last_sale_stock",
    ).where(_active("qty_sold", "revenue", "stock_available", "unit_cost"))
    if labels:
        out = out.withColumnsRenamed({"last_receipt": "last_receipt_move", "stock_receipt": "last_receipt"})
        return add_labels(out, src, items, start, end)
    return out.drop("unit_cost", "stock_month", "sold_unit", "last_purchase", "stock_receipt", "last_sale_stock")


def rotation_parallel_check(src: RotationSources, moves_raw: DataFrame, start, end, category: str = "4") -> DataFrame:
    """Where the rotation from stock movements (B) differs from the one from snapshots (A), per company, day and store."""
    key = ["company", "day", "store", "warehouse", "item"]
    a = rotation_daily(src, start, end, category).select(*key, F.col("cost").alias("a"), F.lit(1).alias("_a"))
    b = rotation_movements(src, moves_raw, start, end, category).select(*key, F.col("cost").alias("b"), F.lit(1).alias("_b"))
    in_a, in_b = F.col("_a").isNotNull(), F.col("_b").isNotNull()

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)

    return a.join(b, key, "full").groupBy("company", "day", "store").agg(
        F.count("_a").alias("rows_a"), F.count("_b").alias("rows_b"),
        F.count_if(in_a & ~in_b).alias("only_a"), F.count_if(in_b & ~in_a).alias("only_b"),
        total("a").alias("cost_a"), total("b").alias("cost_b"),
        F.count_if(F.col("a") != F.col("b")).alias("cost_differs"),
        F.count_if((F.col("a") == 0) & (F.col("b") > 0)).alias("cost_found"))


def _variant_stock(snap_raw: DataFrame, first=None, last=None) -> DataFrame:
    """Per key, variant and month: on-hand, stock value (unit cost, else last cost) and latest sale date."""
    snaps = clean.stock_snapshots(snap_raw, first, last).where(clean.main_warehouse("warehouse") & F.col("month").isNotNull())
    return snaps.groupBy(*VKEY, "month").agg(
        F.sum("on_hand").cast(QTY).alias("on_hand"),
        F.sum(F.col("on_hand") * stock_value_cost("unit_cost", "last_cost")).cast(MONEY).alias("stock_value"),
        F.max("last_sale").alias("last_sale"),
    )


def _variant_sales(pos_raw: DataFrame, start, end, z_filter: bool) -> DataFrame:
    lines = clean.pos_lines(pos_raw, start, end).where(clean.main_warehouse("warehouse"))
    if z_filter:
        lines = lines.where(clean.not_z("accum_doc", keep_null=True))
    return daily_item_sales(lines, keys=VKEY, revenue="net").drop("cost", "sold_unit")


def rotation_full(pos_raw: DataFrame, snap_raw: DataFrame, start, end) -> DataFrame:
    """Per variant, sales and stock full-joined with stock-out and idle flags and days without sale."""
    start, end = as_date(start), as_date(end)
    grid = asof_days(_variant_stock(snap_raw, last=end), start, end, keys=VKEY, year_floor=False)
    grid = grid.where((F.col("on_hand") > 0) | (F.col("stock_value") > 0))
    sales = _variant_sales(pos_raw, start, end, z_filter=True)
    rows = grid.join(sales, [*VKEY, "day"], "full")
    qty, on_hand = nz("qty_sold"), nz("on_hand")
    last_sale = F.col("last_sale")
    dws = (F.when(qty > 0, F.lit(0))
           .when(last_sale.isNull() | (last_sale > F.col("day")), F.lit(None))
           .otherwise(F.datediff("day", last_sale)))
    return rows.select(
        *KEY[:1], "day", *VKEY[1:], qty.alias("qty_sold"), nz("revenue", MONEY).alias("revenue"),
        on_hand.alias("on_hand"), nz("stock_value", MONEY).alias("stock_value"),
        ((qty > 0) & (on_hand <= 0)).alias("stock_out"), ((qty == 0) & (on_hand > 0)).alias("idle"),
        dws.cast("int").alias("days_without_sale"),
    )


def rotation_sales_led(pos_raw: DataFrame, snap_raw: DataFrame, start, end) -> DataFrame:
    """Key-days per variant with POS lines, with stock of exactly that day's month (0 when none)."""
    start, end = as_date(start), as_date(end)
    sales = _variant_sales(pos_raw, start, end, z_filter=False).withColumn("month", F.trunc("day", "month"))
    stock = _variant_stock(snap_raw, start, end).drop("last_sale")
    rows = sales.join(stock, [*VKEY, "month"], "left")
    return rows.select(
        *KEY[:1], "day", *VKEY[1:], "qty_sold", "revenue",
        nz("on_hand").alias("on_hand"), nz("stock_value", MONEY).alias("stock_value"),
    )


SKEY = ["company", "store", "item"]
# Label of items whose criterion has no name.
NO_CRITERION = "SIN CATEGORIA"


def rotation_store(pos_raw: DataFrame, snap_raw: DataFrame, store_master: DataFrame, item_master: DataFrame, start, end,
                   seed_days: int = 90) -> DataFrame:
    """Per company, store and item: sales, stock against the previous day's snapshot month, carried last sale.

    The last sale is the day itself when it sold; else the snapshot's latest
    valid sale date; else the latest earlier day in the range with sales;
    else the latest day with positive quantity within ``seed_days`` before.
    Stores and items that their master tables lack are dropped.
    """
    start, end = as_date(start), as_date(end)
    snaps = clean.stock_snapshots(snap_raw, last=end).where(clean.main_warehouse("warehouse", "store"))
    monthly = snaps.where(F.col("month").isNotNull()).groupBy(*SKEY, "month").agg(
        F.sum("available").cast(QTY).alias("stock_available"),
        F.sum(F.coalesce(F.col("available") * F.col("unit_cost"), F.lit(0))).cast(MONEY).alias("stock_value"),
        F.max("last_sale").alias("snap_last_sale"),
    )
    stock = asof_days(monthly, start, end, keys=SKEY, year_floor=False, lag_days=1)
    seed_from = start - dt.timedelta(days=seed_days)
    lines = clean.pos_lines(pos_raw, seed_from, end).where(clean.not_z("accum_doc", keep_null=True))
    daily = lines.groupBy(*SKEY, "day").agg(
        F.sum("qty").cast(QTY).alias("qty_sold"), F.sum("net").cast(MONEY).alias("revenue"))
    in_range = daily.where(F.col("day") >= date_lit(start))
    known = clean.store_master(store_master).select("company", "store").distinct()
    items = clean.item_master(item_master).select("item").distinct()
    rows = (stock.join(in_range, [*SKEY, "day"], "full")
            .join(known, ["company", "store"], "left_semi").join(items, "item", "left_semi")
            .withColumn("_out", F.lit(True)))
    before = daily.where(F.col("day") < date_lit(start)).withColumn("_out", F.lit(False))
    stacked = rows.unionByName(before, allowMissingColumns=True)
    qty, rev = nz("qty_sold"), nz("revenue", MONEY)
    sold = (qty != 0) | (rev != 0)
    order = F.unix_date("day")
    w_prev = Window.partitionBy(*SKEY).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    w_seed = Window.partitionBy(*SKEY).orderBy(order).rangeBetween(-seed_days, -1)
    prev_in_range = F.max(F.when(sold & F.col("_out"), F.col("day"))).over(w_prev)
    seed = F.max(F.when(qty > 0, F.col("day"))).over(w_seed)
    out = stacked.select(
        *SKEY, "day", "_out", qty.alias("qty_sold"), rev.alias("revenue"),
        nz("stock_available").alias("stock_available"), nz("stock_value", MONEY).alias("stock_value"),
        F.when(sold, F.col("day")).otherwise(F.coalesce("snap_last_sale", prev_in_range, seed)).alias("last_sale"),
    ).where("_out")
    out = out.where(_active("qty_sold", "revenue", "stock_available", "stock_value"))
    return out.select("company", "day", "store", "item", "qty_sold", "revenue", "stock_available", "last_sale")


def rotation_dashboard(pos_raw: DataFrame, snap_raw: DataFrame, start, end, as_of=None) -> DataFrame:
    """Per company, store and item over a period: sales full-joined to the period's first-month stock."""
    start, end = as_date(start), as_date(end)
    as_of = as_date(as_of) if as_of is not None else end
    lines = (clean.pos_lines(pos_raw, start, end).where(clean.main_warehouse("warehouse"))
             .where(clean.not_z("accum_doc", keep_null=True)))
    sales = lines.groupBy(*SKEY).agg(
        F.sum("qty").cast(QTY).alias("units"), F.sum("net").cast(MONEY).alias("revenue"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0))).cast(MONEY).alias("cost"))
    snaps = (clean.stock_snapshots(snap_raw, start, start).where(clean.main_warehouse("warehouse"))
             .where(F.col("month") == date_lit(start.replace(day=1))))
    stock = snaps.groupBy(*SKEY).agg(
        F.sum("on_hand").cast(QTY).alias("on_hand"), F.max("unit_cost").alias("unit_cost"),
        F.max("last_sale").alias("last_sale"), F.max("last_receipt").alias("last_receipt"))
    rows = sales.join(stock, SKEY, "full")
    units, revenue, cost = nz("units"), nz("revenue", MONEY), nz("cost", MONEY)
    avg_cost = (F.when(F.col("unit_cost") > 0, F.col("unit_cost").cast("double"))
                .when(units > 0, cost.cast("double") / units.cast("double")).otherwise(F.lit(0.0)))
    return rows.select(
        *SKEY, units.alias("units"), revenue.alias("revenue"), cost.alias("cost"), nz("on_hand").alias("on_hand"),
        avg_cost.alias("avg_cost"), pct(revenue - cost, revenue).alias("margin_pct"),
        F.datediff(date_lit(as_of), "last_sale").alias("days_since_sale"),
        F.datediff(date_lit(as_of), "last_receipt").alias("days_since_receipt"),
    )


def inventory_turnover(pos_raw: DataFrame, snap_raw: DataFrame, item_master: DataFrame, criteria: DataFrame, start, end) -> DataFrame:
    """Units sold against average monthly stock per company, store and item, with days of stock and the item's criterion."""
    start, end = as_date(start), as_date(end)
    lines = clean.pos_lines(pos_raw, start, end).where(clean.main_warehouse("warehouse")).where(clean.not_z("accum_doc", keep_null=True))
    sold = lines.groupBy(*SKEY).agg(F.sum("qty").alias("units"))
    snaps = clean.stock_snapshots(snap_raw, start, end).where(clean.main_warehouse("warehouse")).where(F.col("month").isNotNull())
    # Sums stay exact until they are divided, so the average does not depend on the order of rows.
    stock = snaps.groupBy(*SKEY).agg((F.coalesce(F.sum("available"), F.lit(0)).cast("double") / F.count_distinct("month")).alias("avg_stock"))
    rows = sold.join(stock, SKEY, "full").join(criterion_names(clean.item_master(item_master), clean.criteria(criteria)), "item", "left")
    rows = rows.withColumn("units", nz("units"))
    rows = rows.withColumn("turnover", F.when(F.col("avg_stock") > 0, F.col("units").cast("double") / F.col("avg_stock")))
    days = F.when(F.col("turnover") > 0, F.lit((end - start).days + 1) / F.col("turnover"))
    return rows.select(*SKEY, F.coalesce("criterion_name", F.lit(NO_CRITERION)).alias("criterion_name"), "units", "avg_stock", "turnover", days.alias("days_of_stock"))


def slow_movers(fact: DataFrame, day, threshold: float = 0.05, window_days: int = 90) -> DataFrame:
    """Stocked keys on ``day`` that are not moving, with the sorted list of reasons.

    One aggregation per key over the stored fact up to ``day`` gives the
    day's stock and last sale, the quantity sold in the last ``window_days``
    days and whether it ever sold before.
    """
    day = as_date(day)
    d = date_lit(day)
    hist = fact.where(F.col("day") <= d)
    agg = hist.groupBy(*KEY).agg(
        F.max(F.when(F.col("day") == d, F.col("stock_available"))).alias("stock_available"),
        F.max(F.col("day") == d).alias("_has_day"),
        F.max(F.when(F.col("day") == d, F.col("last_sale_pos"))).alias("_last_sale"),
        F.coalesce(F.sum(F.when(F.col("day") >= F.date_sub(d, window_days - 1), F.col("qty_sold"))),
                   F.lit(0)).cast(QTY).alias("sold_90"),
        F.max((F.col("day") < d) & (F.col("qty_sold") > 0)).alias("_sold_before"),
    ).where(F.col("_has_day") & (F.col("stock_available") > 0))
    reasons = F.array_compact(F.array(
        F.when(F.col("sold_90") == 0, F.lit("no_sales_90d")),
        F.when(F.col("_last_sale") < F.date_sub(d, window_days), F.lit("stale_last_sale")),
        F.when(F.col("_last_sale").isNull() & ~F.col("_sold_before"), F.lit("never_sold")),
        F.when(F.col("sold_90").cast("double") / F.col("stock_available").cast("double") < threshold,
               F.lit("low_ratio")),
    ))
    out = agg.select(*KEY, F.col("stock_available").cast(QTY).alias("stock_available"), "sold_90",
                     F.array_sort(reasons).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def rotation_by_line(fact: DataFrame, start=None, end=None, cover_days: int = 7) -> DataFrame:
    """Stock, stock value, sales and days of stock per company, day, store and level-1 line.

    The stored fact (one row per warehouse and item) is summed to one row per
    item and day, then to one row per line and day, so the trailing sales
    window runs over one line's days only. ``days_of_stock`` divides the units
    on hand by the average daily units sold over the ``cover_days`` calendar
    days ending on the day (days without a row sold nothing); it is NULL when
    nothing sold in that span. Without ``start``/``end`` the whole fact is used.
    """
    if cover_days < 1:
        raise ValueError("cover_days must be at least 1")
    rows = fact
    if start is not None:
        rows = rows.where(F.col("day") >= F.date_sub(date_lit(as_date(start)), cover_days - 1))
    if end is not None:
        rows = rows.where(F.col("day") <= date_lit(as_date(end)))
    line_key = ["company", "store", "line1"]
    # Items are summed over warehouses first, so an item stocked in two
    # warehouses of a store counts once without a distinct aggregate.
    per_item = rows.groupBy(*line_key, "day", "item").agg(
        F.sum("stock_available").alias("stock_units"),
        F.sum(F.col("stock_available") * F.col("unit_cost")).alias("stock_value"),
        F.sum("qty_sold").alias("qty_sold"),
        F.sum("revenue").alias("revenue"),
    )
    per_line = per_item.groupBy(*line_key, "day").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("stock_units") > 0).alias("items_in_stock"),
        F.sum("stock_units").cast(QTY).alias("stock_units"),
        F.sum("stock_value").cast(MONEY).alias("stock_value"),
        F.sum("qty_sold").cast(QTY).alias("qty_sold"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    trailing = Window.partitionBy(*line_key).orderBy(F.unix_date("day")).rangeBetween(-(cover_days - 1), 0)
    out = per_line.withColumn("sold_trailing", F.sum("qty_sold").over(trailing).cast(QTY))
    out = out.withColumn("days_of_stock", F.when(
        F.col("sold_trailing") > 0,
        F.col("stock_units").cast("double") * F.lit(float(cover_days)) / F.col("sold_trailing").cast("double")))
    if start is not None:
        out = out.where(F.col("day") >= date_lit(as_date(start)))
    return out.select(*line_key[:2], "day", "line1", "items", "items_in_stock", "stock_units", "stock_value",
                      "qty_sold", "revenue", "sold_trailing", "days_of_stock")


def _flagged_days(fact: DataFrame, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Flagged key-days with the island number of their run, and the rows read.

    A day is a stock-out when it sold (quantity > 0) with stock at or below
    zero, and idle when it sold nothing with stock above zero. Each flagged
    day is numbered within its key and flag; day number minus that row number
    is constant along a run of consecutive calendar days (gaps and islands).
    A day missing from the fact ends a run.
    """
    rows = fact
    if start is not None:
        rows = rows.where(F.col("day") >= date_lit(as_date(start)))
    if end is not None:
        rows = rows.where(F.col("day") <= date_lit(as_date(end)))
    # One row per key and day, summed over repeated rows, before flagging.
    daily = rows.groupBy(*KEY, "day").agg(
        F.sum("qty_sold").alias("qty_sold"), F.sum("stock_available").alias("stock_available"),
        F.sum(F.col("stock_available") * F.col("unit_cost")).alias("stock_value"))
    flag = (F.when((F.col("qty_sold") > 0) & (F.col("stock_available") <= 0), F.lit("stock_out"))
            .when((F.coalesce(F.col("qty_sold"), F.lit(0)) == 0) & (F.col("stock_available") > 0), F.lit("idle")))
    flagged = daily.select(*KEY, "day", "stock_available", "stock_value", flag.alias("flag")).where(
        F.col("flag").isNotNull() & F.col("day").isNotNull())
    order = Window.partitionBy(*KEY, "flag").orderBy("day")
    return flagged.withColumn("_island", F.unix_date("day") - F.row_number().over(order)), rows


def stock_flag_runs(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Maximal runs of consecutive days a key was out of stock while selling, or stocked and idle.

    Flags and runs are those of ``_flagged_days``; a run is one group of an
    aggregation over its island. ``open_at_end`` tells whether the run
    reaches the last day read for its company.
    """
    flagged, rows = _flagged_days(fact, start, end)
    runs = flagged.groupBy(*KEY, "flag", "_island").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"))
    last_read = rows.groupBy("company").agg(F.max("day").alias("_last_read"))
    return runs.join(last_read, "company", "left").select(
        *KEY, "flag", "first_day", "last_day", "days",
        (F.col("last_day") == F.col("_last_read")).alias("open_at_end"))


def stock_flag_summary(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Per company, store, day and flag: warehouse-item keys in a stock-out or idle run that day, stock and value.

    ``longest_run_days`` is the longest run reaching the day, counted from
    its first day. The day within a run comes from a window over the run's
    island, which shares the flag window's partitioning, so only the final
    per-store aggregation (combined map-side) shuffles again.
    """
    flagged, _ = _flagged_days(fact, start, end)
    island = Window.partitionBy(*KEY, "flag", "_island")
    run_day = F.datediff(F.col("day"), F.min("day").over(island)) + 1
    return flagged.withColumn("_run_day", run_day).groupBy("company", "store", "day", "flag").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("stock_available").cast(QTY).alias("stock_units"),
        F.sum("stock_value").cast(MONEY).alias("stock_value"),
        F.max("_run_day").alias("longest_run_days"),
    )
