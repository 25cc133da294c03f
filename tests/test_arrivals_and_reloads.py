"""Arrival checks, service records, nightly loads and reloads of stored tables, by hand-worked cases and plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import arrivals, merge, monitor, service_record
from shelfwise.operators.items import join_spread, kit_cost
from shelfwise.plans import loads, nightly
from shelfwise.plans.rotation import RotationSources
from shelfwise.plans.rotation_variants import rotation_store
from shelfwise.sources import writers
from shelfwise.sources.tables import Tables

UTC = dt.timezone.utc
CALENDAR = "ready_after string, timezone string, run_days array<int>, skip_dates array<string>, day_offset int"
ALL_DAYS = [1, 2, 3, 4, 5, 6, 7]


def _python_day(now, ready_after, zone, run_days, skip_dates, day_offset):
    try:
        at, zone = dt.datetime.strptime(ready_after, "%H:%M").time(), ZoneInfo(zone)
    except (ValueError, KeyError, OSError):
        return None
    for back in range(-1, 400):
        day = now.date() - dt.timedelta(days=back)
        if dt.datetime.combine(day, at, zone) <= now and day.isoweekday() in run_days and day.isoformat() not in (skip_dates or []):
            return day - dt.timedelta(days=day_offset)
    return None


def test_expected_day_across_clock_changes_and_holidays(spark):
    cases = [
        ("06:00", "America/New_York", ALL_DAYS, None, 1),
        ("06:00", "Pacific/Auckland", ALL_DAYS, [], 0),
        ("23:30", "America/Bogota", [1], ["2026-03-02", "2026-02-23"], 1),
        ("10:00", "Europe/Madrid", [6, 7], ["2026-03-07"], 2),
        ("06:00", "Nowhere/Town", ALL_DAYS, None, 1),
        ("25:00", "America/Bogota", ALL_DAYS, None, 1),
        ("06:00", "America/Bogota", [], None, 1),
    ]
    frame = spark.createDataFrame(cases, CALENDAR)
    expected = {}
    for hour in (9, 10, 11):  # clocks in New York go forward on 8 March: 06:00 is 11:00 UTC before it and 10:00 after
        for day in (7, 8, 9):
            now = dt.datetime(2026, 3, day, hour, tzinfo=UTC)
            got = [r[0] for r in frame.select(arrivals.expected_day(now)).collect()]
            assert got == [_python_day(now, *c) for c in cases]
            expected[day, hour] = got[0]
    assert expected[7, 10] == dt.date(2026, 3, 5) and expected[8, 10] == dt.date(2026, 3, 7)


def _unit(name, state="inactive", result="success"):
    return f"Id={name}.service\nResult={result}\nExecMainStatus=0\nExecMainExitTimestamp=Thu 2026-01-29 07:00:00 -05\nActiveState={state}"


def test_every_outcome_of_an_arrival_check(spark):
    now = dt.datetime(2026, 1, 29, 13, tzinfo=UTC)
    names = ["full", "few", "zero", "none", "busy", "far", "never"]
    rules = [(n, n, "srv", "C", "", f"{n}.service", ("600", "900"), "sales") for n in names] + [("", "x", "srv", "C", "", "x.service", None, "sales")]
    rules = spark.createDataFrame(rules, "job_id string, name string, server string, company string, schedule string, unit string, "
                                         "freshness struct<warn_minutes: string, critical_minutes: string>, dataset string")
    text = "\n\n".join(_unit(n, "active" if n == "busy" else "inactive", "failed" if n == "full" else "success") for n in names)
    dumps = spark.createDataFrame([(1, "srv", now - dt.timedelta(minutes=30), text), (2, "srv", now + dt.timedelta(hours=1), "")],
                                  "dump_id long, server string, observed_at timestamp, text string")
    table = {"far": "cloud_copy", "zero": "rotation_facts", "none": "pos_lines"}
    offsets = {"none": 2}
    checks = [("C", n, table.get(n, "pos_lines"), "06:00", "America/Bogota", [] if n == "never" else ALL_DAYS, None, offsets.get(n, 1), 3 if n == "few" else None) for n in names]
    checks = spark.createDataFrame([*checks, ("C", "unknown", "pos_lines", "06:00", "UTC", ALL_DAYS, None, 1, None)],
                                   f"company string, job_id string, table_name string, {CALENDAR}, min_rows long")
    pos = spark.createDataFrame([("C ", "20260128", Decimal(0)), ("C ", "20260128", Decimal(5))], "company string, day string, gross decimal(18,4)")
    fact = spark.createDataFrame([("C", dt.date(2026, 1, 28), Decimal(0))], "company string, day date, revenue decimal(18,4)")
    got = arrivals.destination_status(checks, monitor.valid_jobs(rules), dumps, pos, fact, now).collect()
    assert {r.job_id: (r.outcome, r.severity, r.job_severity) for r in got} == {
        "full": ("ok", "INFO", "CRITICAL"),
        "few": ("failed", "WARNING", "WARNING"),
        "zero": ("failed", "CRITICAL", "CRITICAL"),
        "none": ("failed", "CRITICAL", "CRITICAL"),
        "busy": ("not_yet", "INFO", "INFO"),
        "far": ("unverifiable", "INFO", "INFO"),
        "never": ("unverifiable", "INFO", "INFO"),
    }


def test_an_outage_across_a_month_end_counts_in_both_months(spark):
    start = dt.datetime(2026, 1, 31, 20, tzinfo=UTC)
    checks = [(0, "INFO"), (1, "WARNING"), (2, "CRITICAL"), (6, "INFO"), (7, "CRITICAL"), (8, "INFO")]
    rows = spark.createDataFrame([("C", "j", start + dt.timedelta(hours=h), s) for h, s in checks], "company string, job_id string, observed_at timestamp, severity string")
    got = {r.month: tuple(r)[3:] for r in service_record.monthly_record(rows, start + dt.timedelta(hours=10)).collect()}
    assert got == {
        dt.date(2026, 1, 1): (240.0, 60.0, 120.0, 25.0, 1, 180.0),
        dt.date(2026, 2, 1): (360.0, 0.0, 180.0, 50.0, 1, 120.0),
    }


def test_of_dumps_at_one_time_the_lowest_counts(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=UTC)
    dumps = spark.createDataFrame([(3, "a", at, "x"), (2, "a", at, "y"), (4, "b", at, "z")], "dump_id long, server string, observed_at timestamp, text string")
    assert sorted(r.dump_id for r in monitor.first_dumps(dumps).collect()) == [2, 4]


def test_a_silent_server_is_one_critical_incident(spark):
    known = spark.createDataFrame([("j1", "C", "up", "u1"), ("j2", "C", "down", "u2"), ("j3", "C", "down", "u3")], "job_id string, company string, server string, unit string")
    statuses = spark.createDataFrame([("j1", "C", "up", "WARNING")], "job_id string, company string, server string, severity string")
    dumps = spark.createDataFrame([("up",)], "server string")
    got = sorted(tuple(r) for r in monitor.open_incidents(statuses, known, dumps).collect())
    assert got == [("j1", "C", "up", "WARNING"), ("server:down", None, "down", "CRITICAL")]


def test_strict_catalogue_is_the_callers_choice(spark, sf01):
    assert jobs.expected_day(spark, sf01).count() > 0
    with pytest.raises(ValueError, match="duplicate_id"):
        jobs.expected_day(spark, sf01, strict=True)


def test_a_failed_load_leaves_its_verdict_and_the_next_one_runs(spark, sf01, scratch):
    t = Tables(spark, sf01)

    def fails():
        raise RuntimeError("cannot reach postgres://etl:hunter@db/x")  # made up for the test

    def works():
        loads.sales_fact_load(spark, t.pos_lines, t.item_master, t.store_master, f"{scratch}/sales", f"{scratch}/ledger", f"{scratch}/rollups", "daily", "2026-03-09")

    todo = [nightly.Load("margin", f"{scratch}/margin", loads.MARGIN_SCHEMA, "revenue", "weekly", fails),
            nightly.Load("sales", f"{scratch}/sales", loads.SALES_SCHEMA, "gross", "daily", works)]
    got = nightly.run_loads(spark, todo, t.pos_lines, t.store_master, f"{scratch}/ledger", f"{scratch}/verdicts", "2026-03-09").collect()
    companies = t.store_master.select("company").distinct().count()
    assert [r.status for r in got if r.table_name == "margin"] == ["error"] * companies
    assert all(r.rows > 0 and r.last_day == dt.date(2026, 3, 8) for r in got if r.table_name == "sales")
    failed = writers.read_table(spark, f"{scratch}/ledger", loads.LEDGER_SCHEMA).where("status = 'failed'")
    assert failed.count() == companies * 8 and "hunter" not in failed.first().error


def test_reasons_of_a_verdict(spark):
    day = dt.date(2026, 3, 8)
    names = "company string, store string, day date"
    stores = spark.createDataFrame([("ok",), ("lost",), ("empty",), ("zero",), ("late",)], "company string")
    lines = spark.createDataFrame([(c, "1", day) for c in ("ok", "lost", "zero")] + [("late", "2", day)], names)
    stored = spark.createDataFrame([("ok", "1", day, 5), ("zero", "1", day, 0), ("late", "1", dt.date(2026, 3, 7), 5)], f"{names}, net int")
    got = nightly.verdicts(stored, lines, stores, stores.where("company = 'late'"), day, "net").collect()
    assert {r.company: (r.rows, r.reasons) for r in got} == {
        "ok": (1, []), "lost": (0, ["load_lost", "missing_store"]), "empty": (0, ["source_empty"]), "zero": (1, ["zero_measure"]),
        "late": (1, ["missing_store", "silent_store", "stale"]),
    }


def test_category_and_line_narrow_the_margin_table_alike(spark, sf01, scratch):
    whole = jobs.margin_lines(spark, sf01, target=f"{scratch}/all").where("category = '4' and line1 = '10'")
    assert whole.count() > 0
    part = jobs.reload_margin_line(spark, sf01, f"{scratch}/part").select(whole.columns)
    assert part.exceptAll(whole).count() == 0 and whole.exceptAll(part).count() == 0


@pytest.fixture()
def stored_fact(spark, sf01, scratch):
    path = f"{scratch}/fact"
    rows = writers.conform(Tables(spark, sf01).rotation_facts.where("day >= '2026-01-10'"), loads.FACT_SCHEMA)
    writers.replace_partitions(spark, path, rows, loads.FACT_SCHEMA, loads.PARTITIONS)
    return path


def test_relabelling_loses_no_name_and_runs_once(spark, sf01, stored_fact):
    t = Tables(spark, sf01)
    masters = (t.store_master, t.item_master.where("item not like '1000%'"), t.read("categories"), t.product_lines)
    before = writers.read_table(spark, stored_fact, loads.FACT_SCHEMA).checkpoint()
    assert loads.relabel_rotation(spark, stored_fact, *masters) > 0
    after = writers.read_table(spark, stored_fact, loads.FACT_SCHEMA)
    kept = [c for c in after.columns if c not in ("store_name", "item_name", "category", "category_name", "line1", "line1_name")]
    assert before.select(kept).exceptAll(after.select(kept)).count() == 0 and before.count() == after.count()
    both = before.select(*merge.FACT_KEY, *(F.col(c).alias(f"_{c}") for c in merge.LABELS)).join(after, merge.FACT_KEY)
    assert both.where(" or ".join(f"(_{c} is not null and {c} is null)" for c in merge.LABELS)).count() == 0
    files = {r[0] for r in after.select(F.input_file_name()).distinct().collect()}
    assert loads.relabel_rotation(spark, stored_fact, *masters) == 0
    again = writers.read_table(spark, stored_fact, loads.FACT_SCHEMA)
    assert {r[0] for r in again.select(F.input_file_name()).distinct().collect()} == files


def test_movement_load_keeps_locked_stock_and_repeats_itself(spark, sf01, stored_fact, scratch):
    t = Tables(spark, sf01)
    src = RotationSources.from_tables(t)
    before = writers.read_table(spark, stored_fact, loads.MOVEMENT_FACT_SCHEMA).checkpoint()
    states = []
    for _ in range(2):
        counts = loads.movement_rotation_load(spark, src, t.stock_moves, stored_fact, f"{scratch}/ledger", "2026-01-29").collect()
        states.append(writers.read_table(spark, stored_fact, loads.MOVEMENT_FACT_SCHEMA).drop("loaded_at", "updated_at").checkpoint())
    assert all(r.newly_locked == 0 and r.total > 0 for r in counts)
    assert states[0].exceptAll(states[1]).count() == 0 and states[1].exceptAll(states[0]).count() == 0
    stock = ["stock_available", "unit_cost", "last_receipt"]
    locked = before.where("snapshot_locked").select(*merge.FACT_KEY, *stock)
    assert locked.count() > 0 and locked.exceptAll(states[1].select(locked.columns)).count() == 0
    assert states[1].where("day = '2026-01-28' and not snapshot_locked").count() == 0
    old = before.drop("loaded_at", "updated_at").where("day < '2026-01-15'")
    assert old.exceptAll(states[1]).count() == 0
    moved = jobs.rotation_movements(spark, sf01, "2026-01-15", "2026-01-28").select(*merge.FACT_KEY, "cost", F.col("last_receipt").alias("last_receipt_move"))
    assert moved.where("last_receipt_move is not null").count() > 0 and moved.exceptAll(states[1].select(moved.columns)).count() == 0


def test_store_rotation_drops_items_without_master_row(spark, sf01):
    t = Tables(spark, sf01)
    args = (t.pos_lines, t.stock_snapshots, t.store_master)
    rows = rotation_store(*args, t.item_master.where("trim(item) <> '100000'"), "2026-03-01", "2026-03-02")
    assert rows.where("item = '100000'").count() == 0
    assert rotation_store(*args, t.item_master, "2026-03-01", "2026-03-02").where("item = '100000'").count() > 0


def test_kit_of_twenty_million_parts(spark):
    dec = "decimal(18,4)"
    rows = [("k", "c", Decimal("20000000"), Decimal("1.5")), ("k", "c", Decimal("0.0001"), Decimal("0.0001")), ("n", "c", Decimal(2), Decimal("-1.25"))]
    kits = spark.createDataFrame(rows, f"parent string, component string, qty {dec}, factor {dec}")
    items = spark.createDataFrame([("c", Decimal("12345.6789"))], f"item string, last_cost {dec}")
    assert {r.parent: r.cost for r in kit_cost(kits, items).collect()} == {"k": Decimal("370370367000.00012346"), "n": Decimal("-30864.19725")}


def test_lines_of_a_hot_item_reach_many_tasks(spark):
    lines = spark.range(4000).select(F.col("id").alias("line_id"), F.lit("7").alias("item"))
    items = spark.createDataFrame([("7", "bag")], "item string, name string").hint("shuffle_hash")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # so that tasks of few rows are not put together
    try:
        assert join_spread(lines, items, ["item"]).select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.set(merging, before)
