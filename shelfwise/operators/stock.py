"""Stock operators over monthly snapshots.

The source keeps one mutable stock balance per key and month. Daily stock is
read "as of" the latest snapshot month not after the day's month. Instead of
a range join of days against months, each snapshot month is turned into its
interval of validity (until the key's next snapshot month, optionally cut at
the year end) with one window over the key, clipped to the requested range
and exploded to days. The window partitions hold one row per month of a key,
so no key can make a partition large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY, stock_value_cost
from shelfwise.functions.dates import as_date, date_lit, year_end

KEY = ["company", "store", "warehouse", "item"]


def stock_position(snapshots: DataFrame, keys=None) -> DataFrame:
    """Per key and month: summed stock, highest unit cost and latest valid dates.

    ``snapshots`` is the cleaned snapshot table. Variants are summed into the
    key. Dates were parsed to NULL when invalid, so ``max`` takes the latest
    valid one.
    """
    keys = list(keys or KEY)
    return (
        snapshots.where(F.col("month").isNotNull())
        .groupBy(*keys, "month")
        .agg(
            F.sum("available").cast(QTY).alias("available"),
            F.sum("on_hand").cast(QTY).alias("on_hand"),
            F.sum("booked_value").cast(MONEY).alias("booked_value"),
            F.max("unit_cost").cast(MONEY).alias("unit_cost"),
            F.max("last_cost").cast(MONEY).alias("last_cost"),
            F.max("last_purchase").alias("last_purchase"),
            F.max("last_receipt").alias("last_receipt"),
            F.max("last_sale").alias("last_sale"),
        )
    )


def asof_days(monthly: DataFrame, start, end, keys=None, year_floor: bool = True,
              month_col: str = "month", lag_days: int = 0) -> DataFrame:
    """Expand per-key monthly rows to one row per key and day in ``[start, end]``.

    A day takes the latest month row of its key whose month is not after the
    day's month (or, with ``lag_days=1``, not after the month of the day
    before). With ``year_floor`` a month never serves days of a later year, so
    January days before a new-year snapshot get no row. The chosen month is
    kept as ``stock_month``.
    """
    keys = list(keys or KEY)
    start, end = as_date(start), as_date(end)
    m = F.col(month_col)
    window = Window.partitionBy(*keys).orderBy(m)
    next_month = F.lead(m).over(window)
    # Days whose reference date (the day, or the day before it) falls in
    # [month, next_month) use this month.
    shift = F.lit(lag_days)
    valid_from = F.date_add(m, shift)
    valid_to = F.date_add(F.coalesce(F.date_sub(next_month, 1), date_lit(end)), shift)
    if year_floor:
        valid_to = F.least(valid_to, F.date_add(year_end(m), shift))
    lo = F.greatest(valid_from, date_lit(start))
    hi = F.least(valid_to, date_lit(end))
    first_month = F.trunc(F.date_sub(date_lit(start), lag_days), "year") if year_floor else None
    pruned = monthly.where(m <= F.trunc(date_lit(end), "month"))
    if first_month is not None:
        pruned = pruned.where(m >= first_month)
    spans = pruned.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    return (
        spans.withColumn("day", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))))
        .withColumnRenamed(month_col, "stock_month")
        .drop("_lo", "_hi")
    )


def stock_valuation(snapshots: DataFrame) -> DataFrame:
    """Stock value per company, store and month by three methods.

    ``value_available`` = available x unit cost; ``value_on_hand`` = on hand x
    (unit cost if non-zero, else last cost); ``value_booked`` = booked value.
    NULL factors leave a row out of a sum; an empty sum is 0.
    """
    avail = (F.col("available") * F.col("unit_cost")).cast("decimal(38,8)")
    onhand = (F.col("on_hand") * stock_value_cost("unit_cost", "last_cost")).cast("decimal(38,8)")
    return (
        snapshots.where(F.col("month").isNotNull())
        .groupBy("company", "store", "month")
        .agg(
            F.coalesce(F.sum(avail), F.lit(0).cast("decimal(38,8)")).cast("decimal(38,8)").alias("value_available"),
            F.coalesce(F.sum(onhand), F.lit(0).cast("decimal(38,8)")).cast("decimal(38,8)").alias("value_on_hand"),
            F.coalesce(F.sum("booked_value"), F.lit(0)).cast(MONEY).alias("value_booked"),
        )
    )
