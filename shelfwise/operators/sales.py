"""Sales operators over cleaned POS lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY
from shelfwise.functions.dates import as_date, date_lit

KEY = ["company", "store", "warehouse", "item"]


def daily_item_sales(lines: DataFrame, keys=None, revenue: str = "gross") -> DataFrame:
    """Quantity, revenue and booked cost per key and day, all units and variants summed.

    ``revenue`` names the line measure reported as revenue (``gross`` or
    ``net``). A NULL measure adds nothing; a key-day whose lines are all NULL
    gets 0. The highest unit code is kept for display. Partial aggregation
    runs before the shuffle, so a very frequent key (a carrier bag on every
    ticket) reaches the exchange as one row per task and day.
    """
    keys = list(keys or KEY)
    return lines.groupBy(*keys, "day").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast(QTY).alias("qty_sold"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("cost"),
        F.max(F.when(F.col("unit") != "", F.col("unit"))).alias("sold_unit"),
    )


def last_sale_date(sale_days: DataFrame, start, end, keys=None, scope: str = "day") -> DataFrame:
    """Running latest sale day per key for each day of ``[start, end]``.

    ``sale_days`` holds one row per key and day with a sale; with
    ``scope="year"`` it must include the days from 1 January of ``start``'s
    year, which seed the running value. Each key gets a row for every day in
    the range (made by ``explode``, not a join); ``last_sale`` is the latest
    sale day up to the day within the same year, or only the day itself with
    ``scope="day"``; ``sold`` says whether it is the day.
    """
    keys = list(keys or ["company", "store", "item"])
    start, end = as_date(start), as_date(end)
    sales = sale_days.select(*keys, F.col("day").alias("sale_day")).distinct()
    key_rows = sales.where(F.col("sale_day") <= date_lit(end)).select(*keys).distinct()
    grid = key_rows.select(
        *keys, F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    if scope == "day":
        in_range = sales.where(F.col("sale_day").between(date_lit(start), date_lit(end)))
        out = grid.join(in_range.withColumnRenamed("sale_day", "day").withColumn("last_sale", F.col("day")),
                        [*keys, "day"], "left")
    elif scope == "year":
        seed = sales.where(
            (F.col("sale_day") < date_lit(start)) & (F.col("sale_day") >= F.trunc(date_lit(start), "year"))
        ).select(*keys, F.col("sale_day").alias("day"), F.col("sale_day"), F.lit(False).alias("_out"))
        hits = sales.where(F.col("sale_day").between(date_lit(start), date_lit(end)))
        rows = (
            grid.join(hits.withColumn("day", F.col("sale_day")), [*keys, "day"], "left")
            .withColumn("_out", F.lit(True))
            .unionByName(seed)
        )
        window = (Window.partitionBy(*keys, F.year("day")).orderBy("day")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = (rows.withColumn("last_sale", F.max("sale_day").over(window))
               .where("_out").drop("_out", "sale_day"))
    else:
        raise ValueError(f"scope must be 'day' or 'year', not {scope!r}")
    out = out.select(*keys, "day", "last_sale")
    return out.withColumn("sold", F.coalesce(F.col("last_sale") == F.col("day"), F.lit(False)))
