"""Loads keep their verdict, checks read little, and old layouts gain the declared columns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.formats import duration_text
from shelfwise.operators import quality
from shelfwise.plans import loads
from shelfwise.sources import writers


def test_sales_load_replaces_its_days_and_keeps_a_verdict(spark, sf001, scratch):
    target = os.path.join(scratch, "sales")
    first = jobs.sales_by_line(spark, sf001, target=target).count()
    assert first > 0 and jobs.sales_by_line(spark, sf001, target=target).count() == first
    companies = {r.company for r in jobs.sales_by_line(spark, sf001, target=target).select("company").distinct().collect()}
    verdict = jobs.load_verdict(spark, target).collect()
    assert {r.company for r in verdict} == companies
    assert all((r.status == "ok") == (not r.reasons) for r in verdict)


def test_snapshot_months_reach_the_scan(spark, sf001):
    plan = jobs.rotation_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(month,202601)" in plan and "LessThanOrEqual(month,202603)" in plan


def test_health_is_the_worst_check(spark):
    companies = spark.createDataFrame([("A",), ("B",), ("C",)], "company string")
    flags = {"failed": companies.where("company = 'A'"), "stale": companies.where("company <> 'C'")}
    got = {r.company: (r.status, r.reasons) for r in quality.load_health(companies, flags).collect()}
    assert got == {"A": ("error", ["failed", "stale"]), "B": ("warning", ["stale"]), "C": ("ok", [])}


def test_missing_store_days_and_causes(spark):
    day = dt.date(2026, 1, 1)
    source = spark.createDataFrame([("A", day, "1"), ("A", day, "1"), ("A", day, "2")], "company string, day date, store string")
    assert [r.store for r in quality.missing_stores(source, source.where("store = '1'")).collect()] == ["2"]
    counts = spark.createDataFrame([("A", dt.date(2026, 1, 2), 5)], "company string, day date, rows long")
    causes = quality.empty_load_cause(counts, source.select("company", "day"), source.select("company").distinct(), day, "2026-01-03")
    assert {(r.day.day, r.source_rows, r.cause) for r in causes.collect()} == {(2, 5, "load_lost"), (3, 0, "source_empty")}


def test_old_layout_gains_the_declared_columns(spark):
    old = spark.createDataFrame([("A", dt.date(2026, 1, 1), dt.date(2025, 12, 31))], "company string, day date, last_purchase_pos date")
    row = loads.evolve_schema(old).first()
    assert row.__fields__ == loads.FACT_SCHEMA.fieldNames()
    assert (row.last_sale_pos, row.qty_sold, row.revenue) == (dt.date(2025, 12, 31), 0, None)


def test_monthly_rollup_sums_the_days(spark, sf001, scratch):
    days = jobs.store_day_sales(spark, sf001)
    months = jobs.refresh_rollup(spark, sf001, target=scratch)
    total = [F.sum("documents"), F.sum("net"), F.sum("gross")]
    assert months.agg(*total).first() == days.agg(*total).first()


def test_preview_is_the_head_of_the_ordered_fact(spark, sf001):
    rows = jobs.ordered_preview(spark, sf001).collect()
    keys = [(r.company, r.day) for r in rows]
    assert len(rows) == 15 and keys == sorted(keys)


def test_tables_without_rows_are_read_as_empty(spark, scratch):
    path = os.path.join(scratch, "none")
    writers.ensure_table(spark, path, loads.STORE_DAY_SCHEMA, loads.PARTITIONS)
    assert writers.read_days(spark, path, loads.STORE_DAY_SCHEMA, dt.date(2026, 1, 1), dt.date(2026, 1, 2)).count() == 0


def test_durations_round_exact_values_to_even(spark):
    seconds = {"0": "0.0s", "2.15": "2.2s", "2.25": "2.2s", "59.99": "60.0s", "60": "1.0m", "750": "12.5m", "3600": "1.00h", "5418": "1.50h", "5454": "1.52h"}
    rows = spark.createDataFrame([(s,) for s in [*seconds, None]], "s string")
    got = {r.s: r.text for r in rows.select("s", duration_text(F.expr("cast(cast(s as decimal(12,2)) * 1000000 as long)")).alias("text")).collect()}
    assert got == seconds | {None: None}
