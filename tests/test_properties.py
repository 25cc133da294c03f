"""Properties: keys are unique, and a range equals the union of its days."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs

KEYS = {
    "rotation_daily": ["company", "day", "store", "warehouse", "item"],
    "rotation_catalog": ["company", "day", "store", "warehouse", "item"],
    "rotation_movements": ["company", "day", "store", "warehouse", "item"],
    "rotation_full": ["company", "day", "store", "warehouse", "item", "variant"],
    "rotation_sales_led": ["company", "day", "store", "warehouse", "item", "variant"],
    "rotation_store": ["company", "day", "store", "item"],
    "rotation_dashboard": ["company", "store", "item"],
    "sales_by_line": ["company", "store", "branch", "till", "day", "doc_type", "doc_no", "seller", "category", "line1"],
    "margin_lines": ["line_id"],
    "asof_snapshot": ["company", "store", "warehouse", "item", "day"],
    "stock_position": ["company", "store", "warehouse", "item", "month"],
    "item_dimension": ["item"],
    "last_sale_date": ["company", "store", "item", "day"],
    "rebuild_daily_stock": ["company", "store", "warehouse", "item", "day"],
    "dedupe_moves": ["move_id"],
    "parse_unit_states": ["dump_id", "unit"],
    "job_status": ["company", "job_id"],
    "load_ledger_state": ["company", "pipeline", "day"],
    "volume_anomaly": ["company", "day"],
    "silent_stores": ["company", "store"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_unique(spark, data_root, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, folder))
    dup = df.groupBy(*KEYS[name]).count()
    assert dup.where("count > 1").count() == 0


def test_rotation_range_equals_union_of_days(spark, sf01):
    whole = jobs.rotation_daily(spark, sf01, start="2026-02-26", end="2026-03-03")
    days = None
    for d in ["2026-02-26", "2026-02-27", "2026-02-28", "2026-03-01", "2026-03-02", "2026-03-03"]:
        one = jobs.rotation_daily(spark, sf01, start=d, end=d)
        days = one if days is None else days.unionByName(one)
    assert whole.exceptAll(days).count() == 0 and days.exceptAll(whole).count() == 0
