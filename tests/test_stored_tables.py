"""Stored tables keep their rows, and values their digits, where a load could lose them."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.dates import parse_hhmm
from shelfwise.functions.redact import MASK, redact
from shelfwise.operators import merge
from shelfwise.operators.items import join_spread, kit_cost
from shelfwise.plans.loads import FACT_SCHEMA, write_monthly
from shelfwise.sources import writers


def test_times_of_any_other_length_are_null(spark):
    texts = ["930", "0930", "2359", "093000", "12345", "", "  ", "2460", "9", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_hhmm("t")).collect()
    assert [r[0] for r in got] == ["09:30:00", "09:30:00", "23:59:00", None, None, None, None, None, None, None]


def _fact(spark, rows):
    names = ["company", "day", "store", "warehouse", "item", "category_name", "qty_sold"]
    return writers.conform(spark.createDataFrame(rows, "company string, day date, store string, warehouse string, item string, category_name string, qty_sold int").select(*names), FACT_SCHEMA)


def test_recreated_partitioned_table_is_empty(spark, scratch):
    path = os.path.join(scratch, "fact")
    rows = _fact(spark, [("E", dt.date(2026, 1, 1), "1", "101", "7", "Food", 1)])
    writers.append(rows, path, FACT_SCHEMA, ["company", "day"])
    writers.ensure_table(spark, path, FACT_SCHEMA, ["company", "day"])
    assert writers.read_table(spark, path, FACT_SCHEMA).count() == 1
    writers.ensure_table(spark, path, FACT_SCHEMA, ["company", "day"], recreate=True)
    assert writers.read_table(spark, path, FACT_SCHEMA).count() == 0


def test_only_a_missing_path_counts_as_an_absent_table(spark, scratch):
    missing = os.path.join(scratch, "none")
    assert writers.read_partitions(spark, missing, FACT_SCHEMA, {"company": None}).count() == 0
    with pytest.raises(AnalysisException) as other:
        spark.range(1).select("nothing")
    assert not writers._is_missing(other.value)


def test_second_monthly_write_drops_months_that_are_gone(spark, scratch):
    path = os.path.join(scratch, "monthly")
    rows = [("E", dt.date(2026, m, 1), "1", "101", "7", None, 1) for m in (1, 2, 3)]
    write_monthly(spark, _fact(spark, rows), path)
    out = write_monthly(spark, _fact(spark, rows[:2]), path)
    assert sorted((r.month.month, r.rows_out) for r in out.collect()) == [(1, 1), (2, 1)]


def test_merge_keeps_a_stored_label_that_the_load_lacks(spark):
    day = dt.date(2026, 1, 1)
    stored = _fact(spark, [("E", day, "1", "101", "7", "Food", 1)])
    merged = merge.upsert_protected(stored, _fact(spark, [("E", day, "1", "101", "7", None, 5)])).first()
    assert (merged.category_name, merged.qty_sold) == ("Food", 5)
    merged = merge.upsert_protected(stored, _fact(spark, [("E", day, "1", "101", "7", "Drink", 5)])).first()
    assert merged.category_name == "Drink"


def test_kit_cost_keeps_eight_decimals(spark):
    dec = "decimal(18,4)"
    kits = spark.createDataFrame([("k", "c", Decimal("0.1234"), Decimal("0.3333"))], f"parent string, component string, qty {dec}, factor {dec}")
    items = spark.createDataFrame([("c", Decimal("1.2345"))], f"item string, last_cost {dec}")
    assert kit_cost(kits, items).first().cost == Decimal("0.05077402")


def test_hot_item_reaches_many_parts_and_loses_no_line(spark):
    lines = spark.range(1000).select(F.col("id").alias("line_id"), F.lit("7").alias("item"))
    items = spark.createDataFrame([("7", "bag"), ("8", "pen")], "item string, name string")
    joined = join_spread(lines, items, ["item"])
    assert joined.count() == 1000 and joined.select("line_id").distinct().count() == 1000


@pytest.mark.parametrize(("text", "masked"), [
    # Made-up secrets of repeated characters.
    ("bot " + "1" * 9 + ":" + "a" * 35 + " on", f"bot {MASK} on"),
    ("key sk-" + "b" * 24, f"key {MASK}"),
    ("ghp_" + "c" * 22 + " AIza" + "d" * 22 + " xoxb-" + "e" * 12, f"{MASK} {MASK} {MASK}"),
    ("postgres://ana:hunter@db/x", f"postgres://ana:{MASK}@db/x"),
    ("postgres://" + "u" * 300 + ":hunter@db/x", "postgres://" + "u" * 300 + f":{MASK}@db/x"),  # made up for the test
    ("http://host:8080/a?b=c", "http://host:8080/a?b=c"),
    ('DB_PASSWORD="abc", next', f'DB_PASSWORD="{MASK}", next'),
    ("api-key : zzz and Private_Key=yyy", f"api-key : {MASK} and Private_Key={MASK}"),
    ("rows: 12 tokens seen", "rows: 12 tokens seen"),
    ("", ""),
    (None, None),
])
def test_masking(spark, text, masked):
    assert spark.createDataFrame([(text,)], "t string").select(redact("t")).first()[0] == masked


def test_results_do_not_follow_the_session_zone(spark, sf001):
    def taken():
        delays = jobs.format_measures(spark, sf001).orderBy("run_id").collect()
        due = jobs.expected_day(spark, sf001).select("job_id", "company", F.unix_micros("ready_at"), "expected_day")
        return delays, sorted(map(str, due.collect()))

    before = taken()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        assert taken() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
