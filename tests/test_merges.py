"""Merges, locks, day reprocessing and partition rewrites on small tables built here."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import merge, quality
from shelfwise.plans import loads
from shelfwise.sources import writers

DAY = dt.date(2026, 1, 10)
KEY = ("E1", DAY, "001", "00101", "I1")


def _fact(spark, rows):
    """Fact rows from (key, qty_sold, stock_available, locked) tuples, other columns default."""
    full = []
    for key, qty, stock, locked in rows:
        r = {f.name: None for f in loads.FACT_SCHEMA.fields}
        r.update(dict(zip(merge.FACT_KEY, key)))
        r.update(qty_sold=D(qty), revenue=D(qty), cost=D(0), stock_available=D(stock), snapshot_locked=locked,
                 loaded_at=dt.datetime(2026, 1, 11), updated_at=dt.datetime(2026, 1, 11))
        full.append(tuple(r[f.name] for f in loads.FACT_SCHEMA.fields))
    return spark.createDataFrame(full, loads.FACT_SCHEMA)


@pytest.mark.parametrize("locked,expected", [(True, (D(4), D(10))), (False, (D(4), D(99)))])
def test_protected_upsert(spark, locked, expected):
    stored = _fact(spark, [(KEY, "1", "10", locked)])
    incoming = _fact(spark, [(KEY, "4", "99", False)])
    row = merge.upsert_protected(stored, incoming).first()
    assert (row.qty_sold, row.stock_available, row.snapshot_locked) == (*expected, locked)


@pytest.mark.parametrize("locked", [True, False])
def test_sales_only_upsert_keeps_stock(spark, locked):
    stored = _fact(spark, [(KEY, "1", "10", locked)])
    incoming = _fact(spark, [(KEY, "4", "99", False), ((*KEY[:4], "I2"), "2", "7", False)])
    got = {r.item: (r.qty_sold, r.stock_available, r.snapshot_locked)
           for r in merge.upsert_sales_only(stored, incoming).collect()}
    assert got == {"I1": (D(4), D(10), locked), "I2": (D(2), D(7), False)}


def test_merge_is_idempotent_and_keeps_stored_only_rows(spark):
    stored = _fact(spark, [(KEY, "1", "10", True), ((*KEY[:4], "I9"), "0", "5", False)])
    incoming = _fact(spark, [(KEY, "4", "99", False)])
    once = merge.upsert_protected(stored, incoming)
    twice = merge.upsert_protected(once, incoming)
    cols = ["item", "qty_sold", "stock_available", "snapshot_locked"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())
    assert {r.item for r in once.collect()} == {"I1", "I9"}


def test_lock_counts_then_nothing_new(spark):
    stored = _fact(spark, [(KEY, "1", "10", False), ((*KEY[:4], "I2"), "1", "1", True)])
    first = merge.lock_counts(stored, F.lit(True)).first()
    locked = merge.lock_rows(stored, F.lit(True))
    second = merge.lock_counts(locked, F.lit(True)).first()
    assert (first.newly_locked, first.total, second.newly_locked) == (1, 2, 0)
    assert {r.snapshot_day for r in locked.where(F.col("item") == "I1").collect()} == {DAY}


def test_reprocess_combines_new_sales_with_stored_stock(spark):
    ddl = "company string, day date, store string, item string, qty_sold decimal(18,4), revenue decimal(18,4)," \
          " stock_available decimal(18,4)"
    source = spark.createDataFrame([("E1", DAY, "001", "A", D(2), D(2), D(9)), ("E1", DAY, "001", "B", D(0), D(0), D(9)),
                                    ("E1", DAY, "001", "E", D(5), D(5), D(1))], ddl)
    stored = spark.createDataFrame([("E1", DAY, "001", "C", D(3), D(3), D(5)), ("E1", DAY, "001", "D", D(3), D(3), D(0)),
                                    ("E1", DAY, "001", "E", D(1), D(1), D(7))], ddl)
    no_first = spark.createDataFrame([], "company string, day date")
    got = {r.item: (r.qty_sold, r.stock_available)
           for r in merge.reprocess_rows(source, stored, no_first).collect()}
    assert got == {"A": (D(2), D(0)), "C": (D(0), D(5)), "E": (D(5), D(7))}


def test_reject_repeated_or_null_keys(spark):
    with pytest.raises(ValueError):
        merge.check_keys(_fact(spark, [(KEY, "1", "1", False), (KEY, "2", "2", False)]), merge.FACT_KEY)
    with pytest.raises(ValueError):
        merge.check_keys(_fact(spark, [((None, DAY, "001", "00101", "I1"), "1", "1", False)]), merge.FACT_KEY)


def test_partition_rewrite_touches_only_its_days_and_empties_partitions(spark, scratch):
    path = os.path.join(scratch, "fact")
    other = (KEY[0], DAY + dt.timedelta(days=1), *KEY[2:])
    writers.replace_partitions(spark, path, _fact(spark, [(KEY, "1", "1", False), (other, "2", "2", False)]),
                               loads.FACT_SCHEMA, loads.PARTITIONS)
    touched = spark.createDataFrame([(KEY[0], DAY)], "company string, day date")
    empty = _fact(spark, [])
    writers.replace_partitions(spark, path, empty, loads.FACT_SCHEMA, loads.PARTITIONS, touched=touched)
    left = writers.read_table(spark, path, loads.FACT_SCHEMA).collect()
    assert [(r.day, r.qty_sold) for r in left] == [(other[1], D(2))]
    assert not os.path.exists(os.path.join(path, "company=E1", f"day={DAY.isoformat()}")) or not [
        f for f in os.listdir(os.path.join(path, "company=E1", f"day={DAY.isoformat()}")) if f.endswith(".parquet")]


def test_volume_median_and_silence(spark):
    base = dt.date(2026, 1, 1)
    counts = [(base + dt.timedelta(days=7 * i), n) for i, n in enumerate([80, 100, 120, 140, 65])]
    counts.append((base + dt.timedelta(days=35), 66))
    counts.append((base + dt.timedelta(days=35 + 7), 200))
    df = spark.createDataFrame([("C", d, n) for d, n in counts], "company string, day date, rows long")
    got = {r.day: (r.baseline, r.warn)
           for r in quality.volume_anomaly(df, base + dt.timedelta(days=28), base + dt.timedelta(days=42)).collect()}
    assert got[base + dt.timedelta(days=28)] == (110.0, True)
    store_days = spark.createDataFrame(
        [("C", "s1", dt.date(2026, 3, 30)), ("C", "s2", dt.date(2026, 3, 29)), ("C", "s3", dt.date(2026, 2, 19))],
        "company string, store string, day date")
    watched = spark.createDataFrame([("C", "s1"), ("C", "s2"), ("C", "s3")], "company string, store string")
    got = {r.store: (r.days_silent, r.warn) for r in quality.silent_stores(store_days, watched, "2026-03-31").collect()}
    assert got == {"s1": (1, False), "s2": (2, True), "s3": (None, True)}


def test_run_window_modes():
    as_of = "2026-03-09"
    assert loads.run_window("single", as_of) == (dt.date(2026, 3, 8), dt.date(2026, 3, 8))
    assert loads.run_window("daily", as_of) == (dt.date(2026, 3, 4), dt.date(2026, 3, 8))
    assert loads.run_window("weekly", as_of) == (dt.date(2026, 3, 1), dt.date(2026, 3, 8))
    assert loads.run_window("monthly", as_of) == (dt.date(2026, 3, 1), dt.date(2026, 3, 8))
    assert loads.run_window("rolling", as_of) == (dt.date(2026, 2, 22), dt.date(2026, 3, 8))
