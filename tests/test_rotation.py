from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise import jobs
from shelfwise.operators.stock import asof_days


def test_rotation_daily_keys_unique(spark, sf01):
    df = jobs.rotation_daily(spark, sf01)
    assert df.count() == df.select("company", "day", "store", "warehouse", "item").distinct().count()


def test_asof_year_floor_and_month_gap(spark):
    # Snapshots in 2025-12 and 2026-02 for one key.
    monthly = spark.createDataFrame(
        [("c", "s", "w", "i", dt.date(2025, 12, 1), Decimal("1")),
         ("c", "s", "w", "i", dt.date(2026, 2, 1), Decimal("2"))],
        "company string, store string, warehouse string, item string, month date, available decimal(18,4)",
    )
    with_floor = {r.day: r.stock_month for r in asof_days(monthly, "2026-01-10", "2026-03-05").collect()}
    assert dt.date(2026, 1, 10) not in with_floor
    assert with_floor[dt.date(2026, 3, 5)] == dt.date(2026, 2, 1)
    no_floor = {r.day: r.stock_month for r in
                asof_days(monthly, "2026-01-10", "2026-03-05", year_floor=False).collect()}
    assert no_floor[dt.date(2026, 1, 10)] == dt.date(2025, 12, 1)


def test_rotation_by_line_against_brute_force(spark):
    from shelfwise.plans.rotation_variants import rotation_by_line

    d = dt.date(2026, 1, 1)
    D = Decimal
    # (day offset, store, warehouse, item, line1, stock, unit cost, qty sold, revenue)
    raw = [
        (0, "s1", "w1", "a", "L1", D("10"), D("2"), D("1"), D("5")),
        (0, "s1", "w2", "a", "L1", D("5"), D("2"), D("0"), D("0")),   # same item, second warehouse
        (0, "s1", "w1", "b", "L1", D("0"), D("3"), D("2"), D("8")),   # sold out
        (3, "s1", "w1", "a", "L1", D("8"), D("2"), D("3"), D("15")),  # gap of two days
        (9, "s1", "w1", "a", "L1", D("8"), D("2"), D("0"), D("0")),   # trailing window has no sales
        (1, "s1", "w1", "c", None, D("4"), D("1"), D("2"), D("2")),   # item without a line
        (1, "s1", "w1", "c", None, D("4"), D("1"), D("2"), D("2")),   # repeated row
        (2, "s2", "w1", "d", "L1", None, D("1"), D("1"), D("1")),     # NULL stock
    ]
    fact = spark.createDataFrame(
        [("c", d + dt.timedelta(days=o), s, w, i, l, st, uc, q, r) for o, s, w, i, l, st, uc, q, r in raw],
        "company string, day date, store string, warehouse string, item string, line1 string, "
        "stock_available decimal(18,4), unit_cost decimal(18,4), qty_sold decimal(18,4), revenue decimal(18,4)")
    got = {(r.store, r.day, r.line1): r for r in rotation_by_line(fact, cover_days=3).collect()}

    groups = {}
    for o, s, w, i, l, st, uc, q, r in raw:
        groups.setdefault((s, d + dt.timedelta(days=o), l), []).append((i, st, uc, q, r))
    assert set(got) == set(groups)
    for (s, day, l), rows in groups.items():
        g = got[(s, day, l)]
        items = {}
        for i, st, uc, q, r in rows:
            items.setdefault(i, []).append(st)
        assert g.items == len(items)
        assert g.items_in_stock == sum(1 for v in items.values() if sum(x for x in v if x is not None) > 0)
        stocks = [st for _, st, _, _, _ in rows if st is not None]
        assert g.stock_units == (sum(stocks) if stocks else None)
        assert g.qty_sold == sum(q for *_, q, _ in rows)
        trailing = sum(q for (s2, day2, l2), rs in groups.items() if s2 == s and l2 == l
                       and 0 <= (day - day2).days < 3 for *_, q, _ in rs)
        assert g.sold_trailing == trailing
        if trailing > 0 and g.stock_units is not None:
            assert abs(g.days_of_stock - float(g.stock_units) * 3 / float(trailing)) < 1e-9
        else:
            assert g.days_of_stock is None
    assert got[("s1", d, "L1")].stock_value == Decimal("30")
    assert got[("s1", d + dt.timedelta(days=9), "L1")].days_of_stock is None


def test_stock_flag_runs_against_brute_force(spark):
    from shelfwise.plans.rotation_variants import stock_flag_runs

    d = dt.date(2026, 1, 1)
    D = Decimal
    # (day offset, item, qty sold, stock) for one store and warehouse
    raw = [
        (0, "a", D("1"), D("0")), (1, "a", D("2"), D("-1")), (2, "a", D("0"), D("5")),   # stock-out x2, idle
        (3, "a", D("0"), D("5")), (5, "a", D("0"), D("5")),                             # gap on day 4 splits
        (0, "b", D("0"), D("3")), (0, "b", D("0"), D("3")),                             # repeated row
        (1, "b", D("1"), D("3")), (2, "b", D("0"), D("0")),                             # sold, then nothing
        (4, "c", D("2"), D("0")), (5, "c", D("1"), D("0")),                             # open at the end
    ]
    fact = spark.createDataFrame(
        [("c1", d + dt.timedelta(days=o), "s", "w", i, q, st, D("2")) for o, i, q, st in raw],
        "company string, day date, store string, warehouse string, item string, "
        "qty_sold decimal(18,4), stock_available decimal(18,4), unit_cost decimal(18,4)")
    got = {(r.item, r.flag, r.first_day): (r.last_day, r.days, r.open_at_end)
           for r in stock_flag_runs(fact).collect()}

    daily = {}
    for o, i, q, st in raw:
        q0, s0 = daily.get((i, o), (D("0"), D("0")))
        daily[(i, o)] = (q0 + q, s0 + st)
    flags = {}
    for (i, o), (q, st) in daily.items():
        f = "stock_out" if q > 0 and st <= 0 else "idle" if q == 0 and st > 0 else None
        if f:
            flags[(i, o)] = f
    want = {}
    for (i, o), f in flags.items():
        if flags.get((i, o - 1)) == f:
            continue
        e = o
        while flags.get((i, e + 1)) == f:
            e += 1
        want[(i, f, d + dt.timedelta(days=o))] = (d + dt.timedelta(days=e), e - o + 1, e == 5)
    assert got == want
    assert got[("a", "stock_out", d)] == (d + dt.timedelta(days=1), 2, False)
    assert got[("b", "idle", d)] == (d, 1, False)


def test_stock_flag_summary_against_brute_force(spark):
    from shelfwise.plans.rotation_variants import stock_flag_summary

    d = dt.date(2026, 1, 1)
    D = Decimal
    # (day offset, warehouse, item, qty sold, stock, unit cost) for one store
    raw = [
        (0, "w1", "a", D("0"), D("4"), D("2")), (1, "w1", "a", D("0"), D("4"), D("2")),   # idle, two days
        (2, "w1", "a", D("0"), D("4"), D("2")),
        (1, "w2", "a", D("0"), D("1"), D("3")), (2, "w2", "a", D("0"), D("1"), D("3")),   # same item, second warehouse
        (0, "w1", "b", D("1"), D("-2"), D("1")), (1, "w1", "b", D("1"), D("-2"), D("1")),  # stock-out
        (1, "w1", "b", D("1"), D("-2"), D("1")),                                         # repeated row
        (3, "w1", "b", D("1"), D("-1"), D("1")),                                         # after a gap: new run
        (2, "w1", "c", D("3"), D("5"), D("1")),                                          # sold with stock: no flag
    ]
    fact = spark.createDataFrame(
        [("c1", d + dt.timedelta(days=o), "s", w, i, q, st, uc) for o, w, i, q, st, uc in raw],
        "company string, day date, store string, warehouse string, item string, "
        "qty_sold decimal(18,4), stock_available decimal(18,4), unit_cost decimal(18,4)")
    got = {(r.day, r.flag): (r.items, r.stock_units, r.stock_value, r.longest_run_days)
           for r in stock_flag_summary(fact).collect()}

    daily = {}
    for o, w, i, q, st, uc in raw:
        q0, s0, v0 = daily.get((w, i, o), (D("0"), D("0"), D("0")))
        daily[(w, i, o)] = (q0 + q, s0 + st, v0 + st * uc)
    flags = {k: ("stock_out" if q > 0 and st <= 0 else "idle" if q == 0 and st > 0 else None)
             for k, (q, st, _) in daily.items()}
    want = {}
    for (w, i, o), f in flags.items():
        if f is None:
            continue
        first = o
        while flags.get((w, i, first - 1)) == f:
            first -= 1
        _, st, v = daily[(w, i, o)]
        n, su, sv, longest = want.get((d + dt.timedelta(days=o), f), (0, D("0"), D("0"), 0))
        want[(d + dt.timedelta(days=o), f)] = (n + 1, su + st, sv + v, max(longest, o - first + 1))
    assert got == want
    assert got[(d + dt.timedelta(days=3), "stock_out")][3] == 1
