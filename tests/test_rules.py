"""Hand-worked cases for the row rules and operators, on small inputs built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_day, parse_hhmm, parse_month
from shelfwise.functions.formats import delay_text, duration_text, thousands_dot
from shelfwise.operators.documents import doc_class
from shelfwise.operators.items import kit_cost
from shelfwise.operators.sales import daily_item_sales
from shelfwise.plans.margin import excise_revenue, line_cost
from shelfwise.sources.clean import not_z
from shelfwise.functions.costs import first_nonzero, repair_daily_cost


def test_day_parsing_rejects_blank_zero_and_impossible_dates(spark):
    df = spark.createDataFrame([("20260115",), ("00000000",), ("20260231",), ("",), (None,), (" 20260115",),
                                ("30260101",)], "d string")
    got = [r[0] for r in df.select(parse_day("d")).collect()]
    assert got == [dt.date(2026, 1, 15), None, None, None, None, None, None]


def test_month_and_time_parsing(spark):
    df = spark.createDataFrame([("202602", "930"), ("202613", "2575"), (" 202512 ", "0000"), (None, None)],
                               "m string, t string")
    got = [tuple(r) for r in df.select(parse_month("m"), parse_hhmm("t")).collect()]
    assert got == [(dt.date(2026, 2, 1), "09:30:00"), (None, None), (dt.date(2025, 12, 1), "00:00:00"),
                   (None, None)]


def test_internal_documents_keep_or_drop_null(spark):
    df = spark.createDataFrame([("ZA",), ("FV",), (None,)], "c string")
    keep = [r.c for r in df.where(not_z("c", keep_null=True)).collect()]
    drop = [r.c for r in df.where(not_z("c", keep_null=False)).collect()]
    assert sorted(keep, key=str) == ["FV", None] or set(keep) == {"FV", None}
    assert drop == ["FV"]


def test_daily_sales_sum_all_units(spark):
    lines = spark.createDataFrame(
        [("c", "s", "w", "i", dt.date(2026, 1, 1), "KG", D("2"), D("10"), D("1")),
         ("c", "s", "w", "i", dt.date(2026, 1, 1), "UN", D("3"), D("15"), None)],
        "company string, store string, warehouse string, item string, day date, unit string, qty decimal(18,4),"
        " gross decimal(18,4), cost decimal(18,4)")
    row = daily_item_sales(lines).first()
    assert (row.qty_sold, row.revenue, row.cost, row.sold_unit) == (D("5"), D("25"), D("1"), "UN")


def test_kit_cost_defaults(spark):
    kits = spark.createDataFrame([("K", "A", D("2"), None), ("K", "B", D("1"), D("3")), ("K", "X", D("9"), D("1"))],
                                 "parent string, component string, qty decimal(18,4), factor decimal(18,4)")
    items = spark.createDataFrame([("A", D("10")), ("B", D("5"))], "item string, last_cost decimal(18,4)")
    assert kit_cost(kits, items).first().cost == D("35")


def test_cost_repair_only_for_positive_quantity(spark):
    df = spark.createDataFrame([(D("0"), D("3")), (D("0"), D("-3"))], "cost decimal(18,4), qty decimal(18,4)")
    df = df.withColumn("u", first_nonzero(F.lit(D("0")), F.lit(D("7")), F.lit(None).cast("decimal(18,4)")))
    got = [r[0] for r in df.select(repair_daily_cost("cost", "qty", "u")).collect()]
    assert got == [D("21"), D("0")]


def test_line_cost_and_excise(spark):
    df = spark.createDataFrame(
        [(D("-8"), D("-2"), None, D("5")), (D("0"), D("2"), D("0"), D("5"))],
        "booked decimal(18,4), qty decimal(18,4), kit decimal(38,8), last decimal(18,4)")
    got = [r[0] for r in df.select(line_cost("booked", "qty", F.coalesce("kit", "last", F.lit(0)))).collect()]
    assert got == [D("-10"), D("0")]
    rev = spark.createDataFrame([(D("100"), D("8"), "11"), (D("100"), D("8"), "40")],
                                "gross decimal(18,4), excise decimal(18,4), line1 string")
    assert [r[0] for r in rev.select(excise_revenue("gross", "excise", "line1")).collect()] == [D("108"), D("100")]


def test_document_classes(spark):
    df = spark.createDataFrame([("Nota de crédito factura",), ("Devolución",), ("Ventas diarias",),
                                ("nota  debito",), ("  FACTURA electrónica ",), (None,)], "d string")
    assert [r[0] for r in df.select(doc_class("d")).collect()] == [
        "credit_note", "return", "other", "debit_note", "invoice", "other"]


def test_report_formats(spark):
    df = spark.createDataFrame([(45.0, 45.4, 1469196.0), (750.0, 413.0, 999.0), (5400.0, 1560.0, None),
                                (None, 1440.0, 0.0)], "s double, m double, v double")
    got = [tuple(r) for r in df.select(duration_text(F.col("s") * 1_000_000), delay_text("m"), thousands_dot("v")).collect()]
    assert got == [("45.0s", "45m", "1.469.196"), ("12.5m", "6h 53m", "999"), ("1.50h", "1d 2h", None),
                   (None, "1d", "0")]
