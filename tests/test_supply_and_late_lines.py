"""Unit matching, costing, late and re-sent POS lines on small rows made up for the tests, and their laws on the tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.unit_matching import match_units
from shelfwise.plans import late_lines
from shelfwise.sources.tables import Tables


def test_each_unit_taken_is_the_oldest_left(spark):
    rows = [("a", 1, 5, "x", None), ("a", 2, 3, "y", None), ("a", 1, 2, None, "p"), ("a", 3, 3, None, "q"), ("a", 4, 4, None, "r"),
            ("b", 1, 1, "z", None), ("c", 1, 2, None, "s")]
    table = spark.createDataFrame(rows, "k string, at int, qty int, giver string, taker string")
    table = table.withColumn("qty", F.col("qty").cast("decimal(18,4)"))
    got = match_units(table, ["k"], ["at"]).where("units > 0")
    assert sorted((r.k, r.unit_giver or "", r.unit_taker or "", int(r.units)) for r in got.collect()) == [
        ("a", "", "r", 1), ("a", "x", "p", 2), ("a", "x", "q", 3), ("a", "y", "r", 3), ("b", "z", "", 1), ("c", "", "s", 2)]


def test_all_units_in_are_sold_used_or_left(spark, sf001):
    got = jobs.fifo_costing(spark, sf001)
    assert got.where("cogs < 0 or other_cost < 0 or closing_value < 0 or short_units < 0").count() == 0
    assert got.where("short_units > 0 and closing_units > 0").count() == 0


def test_nothing_is_bought_while_another_warehouse_can_spare_it(spark, sf001):
    plan = jobs.replenishment_plan(spark, sf001).cache()
    assert plan.where("units <= 0 or to_warehouse = from_warehouse").count() == 0
    givers = plan.where("from_warehouse is not null").select("company", "item", F.col("from_warehouse").alias("to_warehouse"))
    assert plan.join(givers, ["company", "item", "to_warehouse"]).count() == 0


def test_copies_and_clean_lines_are_all_lines(spark, sf001, scratch):
    copies = jobs.resent_lines(spark, sf001, target=scratch)
    clean = spark.read.parquet(f"{scratch}/pos_lines.parquet")
    source = Tables(spark, sf001).pos_lines
    assert clean.columns == source.columns
    assert copies.count() + clean.count() == source.count()
    assert late_lines.resent_lines(late_lines.mark_resent(clean)).count() == 0
    assert copies.join(clean, F.col("original_id") == clean["line_id"], "left_anti").count() == 0


def test_a_copy_is_a_line_sent_again_on_a_later_day(spark, sf001):
    line = Tables(spark, sf001).pos_lines.orderBy("line_id").limit(1)
    sent = [(1, "2026-01-05 09:00:00"), (2, "2026-01-05 23:59:59"), (3, "2026-01-06 00:00:00"), (4, "2026-01-09 10:00:00")]
    times = spark.createDataFrame(sent, "line_id long, at string").select("line_id", F.to_timestamp("at").alias("loaded_at"))
    rows = times.join(line.drop("line_id", "loaded_at"), F.lit(True))
    got = late_lines.resent_lines(late_lines.mark_resent(rows)).orderBy("line_id").collect()
    assert [(r.line_id, r.original_id, r.days_after) for r in got] == [(3, 1, 1), (4, 1, 4)]


def test_days_with_missed_lines_enter_the_reload_plan(spark, sf001, scratch):
    source = Tables(spark, sf001)
    counted = late_lines.sales_lines(source.pos_lines, source.item_master).orderBy("line_id").first()
    line = source.pos_lines.where(F.col("line_id") == counted.line_id).drop("loaded_at", "net", "day")
    # The day's loads run from 2026-01-11 12:00 to 2026-01-15 12:00.
    sent = [("2026-01-11 11:59:59", 1), ("2026-01-11 12:00:00", 2), ("2026-01-15 11:59:59", 4), ("2026-01-15 12:00:00", 8)]
    times = spark.createDataFrame(sent, "at string, n int")
    rows = times.select(F.to_timestamp("at").alias("loaded_at"), F.col("n").cast("decimal(18,4)").alias("net"), F.lit("20260110").alias("day"))
    rows.join(line, F.lit(True)).select(source.pos_lines.columns).write.parquet(f"{scratch}/in/pos_lines.parquet")
    source.item_master.write.parquet(f"{scratch}/in/item_master.parquet")
    (row,) = jobs.late_sales_impact(spark, f"{scratch}/in", target=f"{scratch}/out").collect()
    assert (row.first_net, row.last_net, row.net, row.lines_missed, row.days_late) == (Decimal(1), Decimal(7), Decimal(15), 1, 5)
    plan = jobs.reload_plan(spark, sf001, late_days=f"{scratch}/out/reload_days")
    reasons = {r.reason for r in plan.where((F.col("company") == row.company) & (F.col("day") == F.lit(row.day))).collect()}
    assert len(reasons) == 1 and reasons.pop().endswith("late")
