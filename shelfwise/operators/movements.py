"""Operators over stock movements (sale issues ``RV``, receipts ``EA``, transfers, adjustments)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY
from shelfwise.functions.dates import as_date, date_lit

KEY = ["company", "store", "warehouse", "item"]
SALE_ISSUE, RECEIPT = "RV", "EA"
IN, OUT = 1, 2


def movement_dates(moves: DataFrame, cutoff, since=None) -> DataFrame:
    """Latest sale-issue and receipt day per key between ``since`` (1 January of the cutoff's year) and ``cutoff``."""
    cutoff = as_date(cutoff)
    since = as_date(since) if since is not None else cutoff.replace(month=1, day=1)
    m = moves.where(F.col("day").between(date_lit(since), date_lit(cutoff)))
    return m.groupBy(*KEY).agg(
        F.max(F.when(F.col("move_type") == SALE_ISSUE, F.col("day"))).alias("last_issue"),
        F.max(F.when(F.col("move_type") == RECEIPT, F.col("day"))).alias("last_receipt"),
    )


def movement_cogs(moves: DataFrame, keys=None) -> DataFrame:
    """Cost of goods sold and quantity per key and day, from sale-issue movements (NULL cost as 0)."""
    keys = list(keys or KEY)
    return (
        moves.where((F.col("move_type") == SALE_ISSUE) & F.col("day").isNotNull())
        .groupBy(*keys, "day")
        .agg(
            F.sum("qty").cast(QTY).alias("qty"),
            F.sum(F.coalesce(F.col("cost"), F.lit(0))).cast(MONEY).alias("cogs"),
        )
    )


def last_receipt_cost(moves: DataFrame) -> DataFrame:
    """Per key, the latest receipt day and the highest unit cost among that day's receipts.

    ``max`` over ``struct(day, unit_cost)`` picks the latest day and, within
    it, the highest cost (NULL costs order lowest), in one aggregation.
    """
    latest = (
        moves.where((F.col("move_type") == RECEIPT) & F.col("day").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(F.struct("day", "unit_cost")).alias("_m"))
    )
    return latest.select(*KEY, F.col("_m.day").alias("receipt_day"), F.col("_m.unit_cost").alias("unit_cost"))


def signed_qty() -> F.Column:
    """Movement quantity, positive for inbound and negative for outbound."""
    d = F.col("direction")
    return F.when(d == IN, F.col("qty")).when(d == OUT, -F.col("qty")).otherwise(F.lit(0))


def rebuild_daily_stock(moves: DataFrame, opening: DataFrame, month) -> DataFrame:
    """Daily stock per key for one month: opening balance plus the running sum of signed movements.

    ``moves`` are cleaned, deduplicated movements; ``opening`` has one row per
    key with ``opening`` (the previous month's closing on-hand). Every key
    with an opening row or a movement in the month gets one row per day. The
    running window is per key and holds at most 31 rows.
    """
    first = as_date(month).replace(day=1)
    last = F.last_day(date_lit(first))
    in_month = moves.where(F.col("day").between(date_lit(first), last))
    daily = in_month.groupBy(*KEY, "day").agg(F.sum(signed_qty()).cast(QTY).alias("moved"))
    keys = opening.select(*KEY).unionByName(in_month.select(*KEY)).distinct()
    grid = keys.select(*KEY, F.explode(F.sequence(date_lit(first), last, F.expr("INTERVAL 1 DAY"))).alias("day"))
    rows = (grid.join(daily, [*KEY, "day"], "left")
            .join(opening, KEY, "left")
            .withColumn("moved", F.coalesce("moved", F.lit(0).cast(QTY)).cast(QTY)))
    running = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        *KEY, "day", "moved",
        (F.coalesce(F.col("opening"), F.lit(0)) + F.sum("moved").over(running)).cast(QTY).alias("stock"),
    )
