"""Stock costing by first in, first out, and refilling warehouses from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY
from shelfwise.functions.dates import as_date, date_lit
from shelfwise.operators.movements import KEY, SALE_ISSUE
from shelfwise.operators.unit_matching import match_units
from shelfwise.sources import clean

VALUE = "decimal(38,8)"


def fifo_costing(moves_raw: DataFrame, snapshots_raw: DataFrame, opening_month, start, end) -> DataFrame:
    """Cost of goods sold and closing stock value per key, each unit out costing what the oldest unit left had cost.

    The opening month's stock comes first, at its highest unit cost, then the units received. A unit may go out before
    it comes in; units out beyond all units in are ``short_units`` and cost nothing. ``booked_cogs`` is the cost on the sale issues themselves.
    """
    month = as_date(opening_month)
    stock = clean.stock_snapshots(snapshots_raw, month, month).where(F.col("month") == date_lit(month))
    opening = stock.groupBy(*KEY).agg(F.sum("on_hand").cast(QTY).alias("qty"), F.max("unit_cost").alias("unit_cost"))
    moves = clean.stock_moves(moves_raw, as_date(start), as_date(end)).where("qty > 0 and direction in (1, 2)")
    received = F.col("direction") == 1
    cost = F.coalesce("unit_cost", F.lit(0)).cast(MONEY)
    rows = moves.select(
        *KEY, "day", "move_id", "qty", F.when(received, cost).alias("giver"), F.when(~received, F.col("move_type") == SALE_ISSUE).alias("taker"),
        F.when(~received & (F.col("move_type") == SALE_ISSUE), F.col("cost")).alias("booked"))
    rows = rows.unionByName(opening.where("qty > 0").select(*KEY, "qty", cost.alias("giver")), allowMissingColumns=True)
    matched = match_units(rows, KEY, [F.asc_nulls_first("day"), "move_id"])
    sold, left, short = F.col("unit_taker"), F.col("unit_taker").isNull(), F.col("unit_giver").isNull()

    def total(value, of, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(of, value)), F.lit(0)).cast(kind)

    value = F.col("units") * F.col("unit_giver")
    return matched.groupBy(*KEY).agg(
        total(value, sold, VALUE).alias("cogs"), total(value, ~sold, VALUE).alias("other_cost"),
        F.coalesce(F.sum("booked"), F.lit(0)).cast(MONEY).alias("booked_cogs"), total(F.col("units"), short, QTY).alias("short_units"),
        total(F.col("units"), left, QTY).alias("closing_units"), total(value, left, VALUE).alias("closing_value"))


def replenishment_plan(pos_raw: DataFrame, snapshots_raw: DataFrame, start, end, first_month) -> DataFrame:
    """Units that each warehouse short of an item gets from the company's other warehouses, and what is left to buy.

    A warehouse needs what it sold in the range beyond its latest stock, and can spare stock beyond what it sold. The largest need is
    served first, from the largest spare stock; ``from_warehouse`` is NULL for purchases.
    """
    key = ["company", "warehouse", "item"]
    start, end = as_date(start), as_date(end)
    lines = clean.pos_lines(pos_raw, start, end).where(clean.not_z("accum_doc", keep_null=True))
    sold = lines.groupBy(*key).agg(F.greatest(F.sum("qty"), F.lit(0)).alias("sold"))
    months = clean.stock_snapshots(snapshots_raw, as_date(first_month), end).groupBy(*key, "month").agg(F.sum("available").alias("stock"))
    stock = months.groupBy(*key).agg(F.max_by("stock", "month").alias("stock"))
    lack = (F.coalesce("sold", F.lit(0)) - F.coalesce("stock", F.lit(0))).cast(QTY)
    rows = sold.join(stock, key, "full").select(*key, lack.alias("lack")).where("lack <> 0")
    rows = rows.select(
        *key, F.abs("lack").alias("qty"), F.when(F.col("lack") < 0, F.col("warehouse")).alias("giver"),
        F.when(F.col("lack") > 0, F.col("warehouse")).alias("taker"))
    matched = match_units(rows, ["company", "item"], [F.desc("qty"), "warehouse"])
    return matched.where("unit_taker is not null and units > 0").select(
        "company", "item", F.col("unit_taker").alias("to_warehouse"), F.col("unit_giver").alias("from_warehouse"), "units")
