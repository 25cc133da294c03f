"""POS lines that came late or came twice: what they change, and which days to load again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY
from shelfwise.functions.dates import parse_day
from shelfwise.functions.text import code
from shelfwise.plans.sales import sales_lines

DAY_MICROS = 86_400_000_000
LOAD_HOUR = 12
DAYS_COVERED = 5


def _utc_day(moment: str) -> Column:
    """Days from 1970-01-01 to the moment's UTC date, whatever the session's zone."""
    return F.floor(F.unix_micros(moment) / DAY_MICROS).cast("int")


def late_sales_impact(pos_raw: DataFrame, item_master: DataFrame) -> DataFrame:
    """Net sales per store and day in the first and in the last daily load that covers the day, and as they stand now.

    The daily load runs at 12:00 UTC over the five days before. Lines that came at or after a day's last load are
    ``lines_missed``. Hours are counted in UTC, whatever the session's zone.
    """

    def before_load(days: int) -> Column:
        return F.unix_micros("loaded_at") < (F.unix_date("day") + days).cast("long") * DAY_MICROS + LOAD_HOUR * DAY_MICROS // 24

    def net(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("net"))), F.lit(0)).cast(MONEY)

    return sales_lines(pos_raw, item_master).groupBy("company", "store", "day").agg(
        net(before_load(1)).alias("first_net"), net(before_load(DAYS_COVERED)).alias("last_net"), net(F.lit(True)).alias("net"),
        F.count_if(~before_load(DAYS_COVERED)).alias("lines_missed"),
        F.max(_utc_day("loaded_at") - F.unix_date("day")).cast("int").alias("days_late"))


def missed_days(impact: DataFrame) -> DataFrame:
    """Company-days with lines that no daily load picked up, in the columns of the reload plan."""
    return impact.where("lines_missed > 0").select("company", "day", F.lit("late").alias("reason")).distinct()


def mark_resent(pos_raw: DataFrame) -> DataFrame:
    """Add ``original_id`` and ``days_after`` to every POS line; both are NULL unless the line is a re-sent copy.

    Lines are equal if all but their id and load time agree. Copies are those loaded on a later UTC date than the first of
    their equals; equal lines of that first date are real repeats.
    """
    alike = Window.partitionBy(*(c for c in pos_raw.columns if c not in ("line_id", "loaded_at")))
    first = F.min(F.struct(_utc_day("loaded_at").alias("sent"), "line_id")).over(alike)
    marked = pos_raw.withColumn("_first", first)
    after = _utc_day("loaded_at") - F.col("_first.sent")
    return marked.withColumns({
        "original_id": F.when(after > 0, F.col("_first.line_id")), "days_after": F.when(after > 0, after)}).drop("_first")


def resent_lines(marked: DataFrame) -> DataFrame:
    """The re-sent copies among marked lines, with the sales that they would count twice."""
    return marked.where("original_id is not null").select(
        "line_id", "original_id", "days_after", code("company").alias("company"), code("store").alias("store"),
        parse_day("day").alias("day"), "net", "gross")
