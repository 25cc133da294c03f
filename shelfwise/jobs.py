"""Scheduled jobs: each reads the tables of one folder and returns its result DataFrame.

Every job has the signature ``job(spark, source_dir, **params)``. The keyword
defaults are the parameters of the standard run; a scheduler overrides them
(a date range, an ``as_of`` day, a category). Jobs that write (loads, merges,
maintenance) take the target location as a parameter and return what they
read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.costs import QTY
from shelfwise.functions.dates import as_date
from shelfwise.functions import formats
from shelfwise.functions.redact import redact
from shelfwise.functions.text import code
from shelfwise.operators import arrivals, documents, monitor, quality, service_record, stock
from shelfwise.operators import ledger as ledger_ops
from shelfwise.operators import items as items_ops
from shelfwise.operators import movements as moves_ops
from shelfwise.plans import audits, late_lines, loads, margin, nightly, rotation, sales, supply
from shelfwise.plans import rotation_variants as variants
from shelfwise.sources import clean
from shelfwise.session import work_path
from shelfwise.sources import writers
from shelfwise.sources.tables import Tables


def _src(spark: SparkSession, source_dir: str) -> rotation.RotationSources:
    return rotation.RotationSources.from_tables(Tables(spark, source_dir))


def rotation_daily(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08",
                   category="4") -> DataFrame:
    """Daily inventory rotation for every company and day of the range."""
    return rotation.rotation_daily(_src(spark, source_dir), start, end, category=category)


def sales_without_stock(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08",
                        category="4") -> DataFrame:
    """Sales the stock-led rotation loses because the key has no stock that day."""
    return rotation.sales_without_stock(_src(spark, source_dir), start, end, category=category)


# --- stock, items and movements -------------------------------------------------------------

def asof_snapshot(spark: SparkSession, source_dir: str, start="2025-12-20", end="2026-01-10",
                  year_floor=True) -> DataFrame:
    """Stock per key and day from the latest monthly snapshot not after the day's month."""
    t = Tables(spark, source_dir)
    first = as_date(start).replace(month=1, day=1) if year_floor else None
    position = stock.stock_position(clean.stock_snapshots(t.stock_snapshots, first, end))
    days = stock.asof_days(position, start, end, year_floor=year_floor)
    return days.select("company", "store", "warehouse", "item", "day", "stock_month", "available")


def stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per key and month with highest unit cost and latest valid dates."""
    t = Tables(spark, source_dir)
    return stock.stock_position(clean.stock_snapshots(t.stock_snapshots)).select(
        "company", "store", "warehouse", "item", "month", "available", "unit_cost", "last_purchase",
        "last_receipt", "last_sale")


def stock_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock value per store and month by three methods."""
    return stock.stock_valuation(clean.stock_snapshots(Tables(spark, source_dir).stock_snapshots))


def item_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item with variants collapsed and line names attached."""
    t = Tables(spark, source_dir)
    return items_ops.item_dimension(clean.item_master(t.item_master), clean.product_lines(t.product_lines))


def kit_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of each kit from its components."""
    t = Tables(spark, source_dir)
    return items_ops.kit_cost(clean.kit_parts(t.kit_parts), clean.item_master(t.item_master))


def dedupe_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock movements without re-sent copies."""
    m = clean.stock_moves(Tables(spark, source_dir).stock_moves)
    return m.select("move_id", "company", "store", "warehouse", "item", "day", "move_type", "direction", "qty",
                    "cost")


def movement_dates(spark: SparkSession, source_dir: str, cutoff="2026-02-15") -> DataFrame:
    """Latest sale-issue and receipt day per key since 1 January, up to the cut-off."""
    cutoff_d = as_date(cutoff)
    m = clean.stock_moves(Tables(spark, source_dir).stock_moves, cutoff_d.replace(month=1, day=1), cutoff_d,
                          dedupe=False)
    return moves_ops.movement_dates(m, cutoff_d)


def movement_cogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of goods sold per key and day from sale-issue movements."""
    return moves_ops.movement_cogs(clean.stock_moves(Tables(spark, source_dir).stock_moves, types=(moves_ops.SALE_ISSUE,)))


def last_receipt_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit cost of each key's latest goods receipt."""
    return moves_ops.last_receipt_cost(clean.stock_moves(Tables(spark, source_dir).stock_moves, dedupe=False))


def rebuild_daily_stock(spark: SparkSession, source_dir: str, month="2026-02-01") -> DataFrame:
    """Daily stock rebuilt from signed movements on top of the previous month's closing on-hand."""
    t = Tables(spark, source_dir)
    first = as_date(month).replace(day=1)
    prev = (first - dt.timedelta(days=1)).replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    snaps = clean.stock_snapshots(t.stock_snapshots, prev, prev).where(F.col("month") == F.lit(prev))
    opening = snaps.groupBy(*moves_ops.KEY).agg(F.sum("on_hand").alias("opening"))
    moves = clean.stock_moves(t.stock_moves, first, last)
    return moves_ops.rebuild_daily_stock(moves, opening, first)


def last_sale_date(spark: SparkSession, source_dir: str, start="2026-01-10", end="2026-01-31",
                   scope="year") -> DataFrame:
    """Running latest sale day per store and item across main warehouses."""
    return rotation.last_sale_labels(Tables(spark, source_dir).pos_lines, start, end, scope)


def normalize_pos_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw POS extract cleaned: trimmed text ('' for NULL), parsed day and time, NULL measures as 0.

    The load time stays on the cleaned lines (``clean.pos_lines``); this report shows the cleaned values.
    """
    pos = clean.pos_lines(Tables(spark, source_dir).pos_lines)
    text = ["company", "store", "warehouse", "item", "unit", "doc_type"]
    return pos.select(
        "line_id", F.coalesce("company", F.lit("")).alias("company"), "day", "time",
        *[F.coalesce(c, F.lit("")).alias(c) for c in text[1:]],
        *[F.coalesce(c, F.lit(0).cast(QTY)).cast(QTY).alias(c) for c in ("qty", "gross", "tax", "excise", "cost")],
    )


# --- sales and margin facts -----------------------------------------------------------------

def sales_by_line(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08",
                  target: str | None = None) -> DataFrame:
    """Daily sales fact per store, branch, till, day, document, seller, category and line.

    The loaded company-days of the sales table in ``target`` are replaced, the load is checked, and the stored
    rows of the range are returned. The verdict per company is kept in ``target`` (see ``load_verdict``).
    """
    t = Tables(spark, source_dir)
    fact = sales.sales_by_line(t.pos_lines, t.item_master, t.store_master, start, end)
    return _replace_days(spark, fact, _out(spark, "sales", target), start, end, "net")


def reconcile_sales_totals(spark: SparkSession, source_dir: str, start="2026-02-22",
                           end="2026-03-08") -> DataFrame:
    """Sales fact totals per company and day against the POS lines they came from."""
    t = Tables(spark, source_dir)
    fact = sales.sales_by_line(t.pos_lines, t.item_master, t.store_master, start, end)
    return sales.reconcile_sales_totals(t.pos_lines, t.item_master, fact, start, end)


def _margin(spark, source_dir, start, end):
    t = Tables(spark, source_dir)
    return margin.margin_lines(t.pos_lines, t.item_master, t.product_lines, t.kit_parts, start, end)


def margin_lines(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08",
                 target: str | None = None) -> DataFrame:
    """Line-level margin fact, written over its company-days of the margin table in ``target``, checked and read back."""
    lines = _margin(spark, source_dir, start, end).select(*margin.COLUMNS)
    return _replace_days(spark, lines, _out(spark, "margin", target), start, end, "revenue")


def invoice_margin(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08") -> DataFrame:
    """Margin per invoice and item."""
    return margin.invoice_margin(_margin(spark, source_dir, start, end))


def margin_variation(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08") -> DataFrame:
    """Margin per item and day against the item's previous day with sales."""
    return margin.margin_variation(_margin(spark, source_dir, start, end))


def customer_margin(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08") -> DataFrame:
    """Revenue, cost and margin per customer and branch."""
    return margin.customer_margin(_margin(spark, source_dir, start, end), Tables(spark, source_dir).read("customers"))


def returns_by_item(spark: SparkSession, source_dir: str, start="2025-10-01", end="2026-03-31") -> DataFrame:
    """Units and value returned or credited against those invoiced, per company and item."""
    t = Tables(spark, source_dir)
    return sales.returns_by_item(t.pos_lines, t.item_master, t.doc_types, start, end)


def inventory_turnover(spark: SparkSession, source_dir: str, start="2025-10-01", end="2026-03-31") -> DataFrame:
    """Units sold against average monthly stock per store and item."""
    t = Tables(spark, source_dir)
    return variants.inventory_turnover(t.pos_lines, t.stock_snapshots, t.item_master, t.read("criteria"), start, end)


def fifo_costing(spark: SparkSession, source_dir: str, opening_month="2025-12-01", start="2026-01-01",
                 end="2026-03-31") -> DataFrame:
    """Cost of goods sold and closing stock value by first in, first out, beside the booked cost."""
    t = Tables(spark, source_dir)
    return supply.fifo_costing(t.stock_moves, t.stock_snapshots, opening_month, start, end)


def replenishment_plan(spark: SparkSession, source_dir: str, start="2026-03-02", end="2026-03-31",
                       first_month="2026-01-01") -> DataFrame:
    """Units to move between a company's warehouses, and units to buy, so that each covers its recent sales."""
    t = Tables(spark, source_dir)
    return supply.replenishment_plan(t.pos_lines, t.stock_snapshots, start, end, first_month)


def late_sales_impact(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """What late POS lines change per store and day; company-days to load again are written to ``reload_days``."""
    t = Tables(spark, source_dir)
    root = _out(spark, "late-sales", target)
    late_lines.late_sales_impact(t.pos_lines, t.item_master).write.mode("overwrite").parquet(f"{root}/impact")
    impact = spark.read.parquet(f"{root}/impact")
    late_lines.missed_days(impact).write.mode("overwrite").parquet(f"{root}/reload_days")
    return impact


def resent_lines(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """POS lines sent again under a new id: copies go to ``quarantine``, all others to ``pos_lines`` for the loads."""
    root = _out(spark, "resent-lines", target)
    late_lines.mark_resent(Tables(spark, source_dir).pos_lines).write.mode("overwrite").parquet(f"{root}/marked")
    marked = spark.read.parquet(f"{root}/marked")
    marked.where("original_id is null").drop("original_id", "days_after").write.mode("overwrite").parquet(f"{root}/pos_lines.parquet")
    late_lines.resent_lines(marked).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def line_profitability(spark: SparkSession, source_dir: str, start="2026-02-22",
                       end="2026-03-08") -> DataFrame:
    """Revenue, cost, profit and margin percent per day, store, category and line."""
    return margin.line_profitability(_margin(spark, source_dir, start, end))


# --- documents and audits -------------------------------------------------------------------

def classify_document_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document types with their class."""
    return documents.classify_documents(Tables(spark, source_dir).doc_types)


def doc_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of document types per class."""
    return documents.doc_class_counts(documents.classify_documents(Tables(spark, source_dir).doc_types))


def unclassified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """POS lines per unknown or unclassified document type, largest first."""
    t = Tables(spark, source_dir)
    return documents.unclassified_documents(t.pos_lines, t.doc_types)


def integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referential audit counts."""
    t = Tables(spark, source_dir)
    return audits.integrity_audit(t.item_master, t.product_lines, t.pos_lines, t.stock_snapshots, t.store_master)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the POS source per company and warehouse."""
    return audits.source_profile(Tables(spark, source_dir).pos_lines)


def fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and totals of the stored rotation fact per company."""
    return audits.fact_totals(Tables(spark, source_dir).rotation_facts)


def ordered_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 15 rows of the stored rotation fact in key order."""
    return audits.ordered_preview(Tables(spark, source_dir).rotation_facts)


# --- rotation variants ----------------------------------------------------------------------

def rotation_catalog(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08",
                     category="4", target: str | None = None) -> DataFrame:
    """Rotation per item with variants collapsed, retail stores only, zero-stock rows with a cost kept.

    The loaded company-days of the catalog rotation table in ``target`` are replaced and the stored rows of the
    range are returned.
    """
    rows = variants.rotation_catalog(_src(spark, source_dir), start, end, category)
    return _replace_days(spark, rows, _out(spark, "catalog", target), start, end, "revenue")


def _replace_days(spark: SparkSession, rows: DataFrame, target: str, start, end, measure: str) -> DataFrame:
    """Write rows over their company-days of the table in ``target``, keep the load's verdict beside it, read the range back."""
    schema, table = rows.schema, f"{target}/table"
    writers.replace_partitions(spark, table, rows, schema, loads.PARTITIONS)
    stored = writers.read_days(spark, table, schema, as_date(start), as_date(end))
    loads.keep_verdict(stored, target, start, end, measure)
    return stored


def load_verdict(spark: SparkSession, target: str) -> DataFrame:
    """Verdict per company of the last load into ``target``: status and the checks that fired."""
    return spark.read.schema(loads.VERDICT_SCHEMA).parquet(f"{target}/verdict")


def rotation_movements(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08",
                       category="4") -> DataFrame:
    """Rotation with cost and last dates from stock movements."""
    t = Tables(spark, source_dir)
    return variants.rotation_movements(_src(spark, source_dir), t.stock_moves, start, end, category)


def rotation_parallel_check(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08", category="4") -> DataFrame:
    """Rows and costs that differ between the rotations from snapshots and from movements, per company, day and store."""
    return variants.rotation_parallel_check(_src(spark, source_dir), Tables(spark, source_dir).stock_moves, start, end, category)


def rotation_full(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08") -> DataFrame:
    """Rotation per variant with both sides kept and stock-out and idle flags."""
    t = Tables(spark, source_dir)
    return variants.rotation_full(t.pos_lines, t.stock_snapshots, start, end)


def rotation_sales_led(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08") -> DataFrame:
    """Rotation of the key-days that sold, with that exact month's stock."""
    t = Tables(spark, source_dir)
    return variants.rotation_sales_led(t.pos_lines, t.stock_snapshots, start, end)


def rotation_store(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08") -> DataFrame:
    """Per store and item rotation against the previous day's snapshot month, with carried last sale."""
    t = Tables(spark, source_dir)
    return variants.rotation_store(t.pos_lines, t.stock_snapshots, t.store_master, t.item_master, start, end)


def rotation_dashboard(spark: SparkSession, source_dir: str, start="2026-02-01", end="2026-02-28",
                       as_of=None) -> DataFrame:
    """Period summary per store and item: sales against the first month's stock."""
    t = Tables(spark, source_dir)
    return variants.rotation_dashboard(t.pos_lines, t.stock_snapshots, start, end, as_of)


def slow_movers(spark: SparkSession, source_dir: str, day="2026-01-28", threshold=0.05) -> DataFrame:
    """Stocked items in the stored rotation fact that are not moving."""
    return variants.slow_movers(Tables(spark, source_dir).rotation_facts, day, threshold)


def rotation_by_line(spark: SparkSession, source_dir: str, start=None, end=None, cover_days=7) -> DataFrame:
    """Stock value, units sold and days of stock per company, day, store and level-1 line (stored fact)."""
    return variants.rotation_by_line(Tables(spark, source_dir).rotation_facts, start, end, cover_days)


def stock_flag_runs(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Runs of consecutive stock-out or idle days per key of the stored rotation fact."""
    return variants.stock_flag_runs(Tables(spark, source_dir).rotation_facts, start, end)


def stock_flag_summary(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Items, stock and value in stock-out or idle runs per company, store and day (stored fact)."""
    return variants.stock_flag_summary(Tables(spark, source_dir).rotation_facts, start, end)


# --- data checks ----------------------------------------------------------------------------

def _pos_day_counts(pos_raw: DataFrame, start=None, end=None, by=("company",)) -> DataFrame:
    """POS line counts per group and valid day (the raw day filter reaches the scan)."""
    lines = clean.pos_lines(pos_raw, start, end).where(F.col("day").isNotNull())
    return lines.groupBy(*by, "day").agg(F.count(F.lit(1)).alias("rows"))


def range_stats(spark: SparkSession, source_dir: str, start="2026-01-20", end="2026-01-31") -> DataFrame:
    """Freshness of the stored rotation fact."""
    return quality.range_stats(Tables(spark, source_dir).rotation_facts, start, end)


def zero_measure(spark: SparkSession, source_dir: str, start="2025-10-01", end="2026-01-28",
                 measure="revenue") -> DataFrame:
    """Days of the stored rotation fact whose measure sums to zero."""
    return quality.zero_measure(Tables(spark, source_dir).rotation_facts, start, end, measure)


def yesterday_loaded(spark: SparkSession, source_dir: str, as_of="2026-01-29", start="2026-01-24",
                     end="2026-01-28") -> DataFrame:
    """Rows loaded for yesterday per company."""
    return quality.yesterday_loaded(Tables(spark, source_dir).rotation_facts, as_of, start, end)


def volume_anomaly(spark: SparkSession, source_dir: str, start="2025-12-01", end="2026-03-31",
                   lookback=56, threshold=0.6) -> DataFrame:
    """Daily POS line counts against the same-weekday median of the previous weeks."""
    scan_from = as_date(start) - dt.timedelta(days=lookback)
    counts = _pos_day_counts(Tables(spark, source_dir).pos_lines, scan_from, end)
    return quality.volume_anomaly(counts, start, end, lookback, threshold)


def source_gaps(spark: SparkSession, source_dir: str, start="2025-10-01", end="2026-03-31") -> DataFrame:
    """POS line counts per company and calendar day, including empty days."""
    pos = Tables(spark, source_dir).pos_lines
    companies = pos.select(code("company").alias("company")).distinct()
    return quality.source_gaps(_pos_day_counts(pos, start, end), companies, start, end)


def empty_load_cause(spark: SparkSession, source_dir: str, start="2026-01-01", end="2026-01-28") -> DataFrame:
    """Cause of each company-day missing from the stored rotation fact."""
    t = Tables(spark, source_dir)
    fact = t.rotation_facts
    return quality.empty_load_cause(_pos_day_counts(t.pos_lines, start, end), fact.select("company", "day"),
                                    fact.select("company").distinct(), start, end)


def _watched_retail(store_master: DataFrame) -> DataFrame:
    return clean.store_master(store_master).where(F.col("is_retail")).select("company", "store").distinct()


def silent_stores(spark: SparkSession, source_dir: str, as_of="2026-03-31", lookback=30) -> DataFrame:
    """Days since each store last sent POS lines."""
    t = Tables(spark, source_dir)
    lo = as_date(as_of) - dt.timedelta(days=lookback - 1)
    days = clean.pos_lines(t.pos_lines, lo, as_of).select("company", "store", "day").distinct()
    return quality.silent_stores(days, _watched_retail(t.store_master), as_of, lookback)


def missing_stores(spark: SparkSession, source_dir: str, start="2026-01-01", end="2026-01-28") -> DataFrame:
    """Store-days present in the POS source but absent from the stored rotation fact."""
    t = Tables(spark, source_dir)
    src_days = clean.pos_lines(t.pos_lines, start, end).select("company", "day", "store")
    tgt = t.rotation_facts.where(F.col("day").between(as_date(start), as_date(end)))
    return quality.missing_stores(src_days, tgt.select("company", "day", code("store").alias("store")))


def load_health(spark: SparkSession, source_dir: str, as_of="2026-01-29", pipeline="rotation",
                range_start="2026-01-20", range_end="2026-01-31", zero_start="2025-10-01",
                zero_end="2026-01-28", y_start="2026-01-24", y_end="2026-01-28", missing_start="2026-01-01",
                missing_end="2026-01-28", lookback=30) -> DataFrame:
    """Overall verdict per company of the rotation load, with the checks that fired."""
    t = Tables(spark, source_dir)
    fact = t.rotation_facts
    y = as_date(as_of) - dt.timedelta(days=1)
    state = ledger_ops.load_ledger_state(t.load_ledger.where(F.col("pipeline") == pipeline))
    failed = state.where((F.col("day") == F.lit(y)) & (F.col("status") == ledger_ops.FAILED))
    stale = quality.range_stats(fact, range_start, range_end, by=["company"]).where("stale")
    zero = quality.zero_measure(fact, zero_start, zero_end, by=["company"]).where("zero")
    y_empty = quality.yesterday_loaded(fact, as_of, y_start, y_end).where("warn")
    lo = as_date(as_of) - dt.timedelta(days=lookback - 1)
    store_days = clean.pos_lines(t.pos_lines, lo, as_of).select("company", "store", "day").distinct()
    silent = quality.silent_stores(store_days, _watched_retail(t.store_master), as_of, lookback).where("warn")
    src_days = clean.pos_lines(t.pos_lines, missing_start, missing_end).select("company", "day", "store")
    tgt = fact.where(F.col("day").between(as_date(missing_start), as_date(missing_end)))
    missing = quality.missing_stores(src_days, tgt.select("company", "day", code("store").alias("store")))
    flags = {"failed": failed, "stale": stale, "zero_measure": zero, "yesterday_empty": y_empty,
             "silent_store": silent, "missing_store": missing}
    return quality.load_health(fact.select("company"), flags)


# --- load ledger ----------------------------------------------------------------------------

def load_ledger_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest load status per company, pipeline and day."""
    state = ledger_ops.load_ledger_state(Tables(spark, source_dir).load_ledger)
    return state.select("company", "pipeline", "day", "status", "rows", "error", "attempts")


def reload_plan(spark: SparkSession, source_dir: str, pipeline="rotation", check_start="2025-12-01",
                check_end="2026-01-28", rolling_start="2026-01-24", rolling_end="2026-01-28",
                late_days: str | None = None) -> DataFrame:
    """Company-days to load: rolling days united with missing or failed days, and those of a ``late_days`` table, as
    ``late_sales_impact`` writes it."""
    late = spark.read.parquet(late_days) if late_days else None
    return ledger_ops.reload_plan(Tables(spark, source_dir).load_ledger, pipeline, check_start, check_end,
                                  rolling_start, rolling_end, late=late)


def run_summary(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Runs, successes, failures and rows loaded per pipeline, parsed from run logs, written as JSON.

    The summary has one row per pipeline, so it is written as one JSON file and read back.
    """
    summary = ledger_ops.run_summary(Tables(spark, source_dir).load_ledger)
    path = _out(spark, "run-summary", target)
    summary.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(summary.schema).json(path)


def format_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report text for each run's duration, start delay and row count."""
    led = Tables(spark, source_dir).load_ledger
    took = F.unix_micros(F.col("ended_at")) - F.unix_micros(F.col("started_at"))
    due = F.unix_date(F.date_add(F.col("day"), 1)).cast("long") * 86_400_000_000  # midnight UTC in any session zone
    delay = (F.unix_micros(F.col("started_at")) - due) / F.lit(60e6)
    return led.select("run_id", formats.duration_text(took).alias("duration_text"),
                      formats.delay_text(delay).alias("delay_text"), formats.thousands_dot("rows").alias("rows_text"))


def redact_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load errors, run logs and service dumps with secrets masked."""
    t = Tables(spark, source_dir)
    led = t.load_ledger
    parts = [
        led.select(F.lit("error").alias("source"), F.col("run_id").alias("id"), redact("error").alias("masked")),
        led.select(F.lit("log_text").alias("source"), F.col("run_id").alias("id"),
                   redact("log_text").alias("masked")),
        t.unit_dumps.select(F.lit("text").alias("source"), F.col("dump_id").alias("id"),
                            redact("text").alias("masked")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- job monitoring -------------------------------------------------------------------------

def validate_job_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The job catalogue with defaults applied and violations listed per row."""
    v = monitor.validate_job_rules(Tables(spark, source_dir).job_rules)
    return v.select("job_id", "company", "server", "name", "warn_minutes", "critical_minutes", "errors", "valid")


def _jobs(t: Tables, strict: bool = False) -> DataFrame:
    """Valid catalogue rows; ``strict`` rejects the whole catalogue, listing every violation, if any row is invalid."""
    if strict:
        return monitor.require_valid_catalogue(t.job_rules).where("valid")
    return monitor.valid_jobs(t.job_rules)


def job_freshness(spark: SparkSession, source_dir: str, now="2026-04-01T06:00:00Z", strict=False) -> DataFrame:
    """Minutes since each valid job's dataset was last loaded, and its severity."""
    t = Tables(spark, source_dir)
    return monitor.job_freshness(_jobs(t, strict), t.load_ledger, now)


def parse_unit_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-state dumps parsed to one row per dump and unit."""
    return monitor.parse_unit_states(Tables(spark, source_dir).unit_dumps)


def job_status(spark: SparkSession, source_dir: str, strict=False) -> DataFrame:
    """Status of each monitored job from the latest dump of its server."""
    t = Tables(spark, source_dir)
    s = monitor.job_status(_jobs(t, strict), t.unit_dumps)
    return s.select("job_id", "company", "server", "observed_at", "delay_minutes", "severity")


def open_incidents(spark: SparkSession, source_dir: str, strict=False) -> DataFrame:
    """Jobs at WARNING or worse, plus servers that gave no dump."""
    t = Tables(spark, source_dir)
    jobs = _jobs(t, strict)
    return monitor.open_incidents(monitor.job_status(jobs, t.unit_dumps), jobs, t.unit_dumps)


def incident_changes(spark: SparkSession, source_dir: str, previous_before="2026-03-31T00:00:00Z", strict=False) -> DataFrame:
    """Incident changes between the check before a moment and the check on all dumps."""
    t = Tables(spark, source_dir)
    jobs = _jobs(t, strict)
    cut = monitor._ts(previous_before)
    prev = monitor.job_status(jobs, t.unit_dumps.where(F.col("observed_at") < F.lit(cut)))
    return monitor.incident_changes(prev, monitor.job_status(jobs, t.unit_dumps))


def status_digest(spark: SparkSession, source_dir: str, strict=False) -> DataFrame:
    """Daily digest per company of the monitored jobs."""
    t = Tables(spark, source_dir)
    jobs = _jobs(t, strict)
    return monitor.status_digest(monitor.job_status(jobs, t.unit_dumps), jobs.where(F.col("company").isNotNull()))


def escalate_persistent(spark: SparkSession, source_dir: str, checks=6, strict=False) -> DataFrame:
    """Every job check with its WARNING streak and the escalated severity."""
    t = Tables(spark, source_dir)
    return monitor.escalate_persistent(monitor.evaluate_dumps(_jobs(t, strict), monitor.first_dumps(t.unit_dumps)), checks)


def expected_day(spark: SparkSession, source_dir: str, now="2026-03-31T10:00:00Z", utc_offset_hours=-5,
                 day_offset=1, strict=False) -> DataFrame:
    """The data day each job should have loaded by now."""
    return monitor.expected_day(_jobs(Tables(spark, source_dir), strict), now, utc_offset_hours, day_offset)


def destination_verdict(spark: SparkSession, source_dir: str, day="2026-01-28") -> DataFrame:
    """Whether each company's expected day landed in the stored rotation fact."""
    return monitor.destination_verdict(Tables(spark, source_dir).rotation_facts, day)


def destination_status(spark: SparkSession, source_dir: str, now="2026-01-29T13:00:00Z", strict=False) -> DataFrame:
    """Whether the data of each monitored job arrived in its table, by the job's calendar."""
    t = Tables(spark, source_dir)
    return arrivals.destination_status(t.read("destination_checks"), _jobs(t, strict), t.unit_dumps, t.pos_lines,
                                       t.rotation_facts, monitor._ts(now))


def job_sla_monthly(spark: SparkSession, source_dir: str, until="2026-04-01T00:00:00Z", strict=False) -> DataFrame:
    """Monthly service record of each monitored job: time healthy, in warning and critical, incidents, longest outage."""
    t, until = Tables(spark, source_dir), monitor._ts(until)
    dumps = monitor.first_dumps(t.unit_dumps.where(F.col("observed_at") < F.lit(until)))
    return service_record.monthly_record(monitor.evaluate_dumps(_jobs(t, strict), dumps), until)


# --- loads that create their own output tables ----------------------------------------------

def _out(spark: SparkSession, name: str, target: str | None) -> str:
    return target or work_path(spark, name)


def sales_fact_load(spark: SparkSession, source_dir: str, mode="daily", as_of="2026-03-09",
                    target: str | None = None) -> DataFrame:
    """Scheduled sales load into the sales table; returns the table after the load.

    ``target`` is the folder holding the sales table, its rollups and the
    load ledger (a fresh folder under the checkpoint root when not given).
    """
    t = Tables(spark, source_dir)
    root = _out(spark, "sales-load", target)
    sales_path = f"{root}/sales"
    health = loads.sales_fact_load(spark, t.pos_lines, t.item_master, t.store_master, sales_path, f"{root}/ledger",
                                   f"{root}/rollups", mode, as_of)
    health.write.mode("overwrite").parquet(f"{root}/verdict")
    return writers.read_table(spark, sales_path, loads.SALES_SCHEMA).select(
        "company", "store", "branch", "till", "day", "doc_type", "doc_no", "seller", "category", "line1", "net",
        "gross")


def margin_fact_load(spark: SparkSession, source_dir: str, mode="weekly", as_of="2026-03-09",
                     target: str | None = None) -> DataFrame:
    """Scheduled margin load into the margin table; returns the table after the load."""
    t = Tables(spark, source_dir)
    root = _out(spark, "margin-load", target)
    health = loads.margin_fact_load(spark, t.pos_lines, t.item_master, t.product_lines, t.kit_parts, f"{root}/margin",
                                    f"{root}/ledger", mode, as_of)
    health.write.mode("overwrite").parquet(f"{root}/verdict")
    return writers.read_table(spark, f"{root}/margin", loads.MARGIN_SCHEMA).select(
        "line_id", "company", "day", "revenue", "cost")


def nightly_fact_loads(spark: SparkSession, source_dir: str, as_of="2026-03-09", target: str | None = None) -> DataFrame:
    """Run the sales and margin loads of a night; returns the verdict per company and table.

    ``target`` is the folder of the sales and margin tables, their rollups, the load ledger and the ``verdicts`` table,
    which keeps every night's verdicts, also of loads that failed.
    """
    t = Tables(spark, source_dir)
    root = _out(spark, "nightly", target)
    ledger = f"{root}/ledger"
    todo = [
        nightly.Load("sales", f"{root}/sales", loads.SALES_SCHEMA, "gross", "daily", lambda: loads.sales_fact_load(
            spark, t.pos_lines, t.item_master, t.store_master, f"{root}/sales", ledger, f"{root}/rollups", "daily", as_of)),
        nightly.Load("margin", f"{root}/margin", loads.MARGIN_SCHEMA, "revenue", "weekly", lambda: loads.margin_fact_load(
            spark, t.pos_lines, t.item_master, t.product_lines, t.kit_parts, f"{root}/margin", ledger, "weekly", as_of)),
    ]
    rows = nightly.run_loads(spark, todo, t.pos_lines, t.store_master, ledger, f"{root}/verdicts", as_of)
    return rows.select("company", "table_name", "rows", "last_day", "status", "reasons")


def reload_sales_line(spark: SparkSession, source_dir: str, target: str, start="2026-02-22", end="2026-03-08", category="4",
                      line1="10") -> DataFrame:
    """Reload one category and line of the sales table in ``target`` over a range; every other row stays. Returns the table."""
    t = Tables(spark, source_dir)
    rows = sales.sales_by_line(t.pos_lines, t.item_master, t.store_master, start, end, category, line1)
    loads.reload_lines(spark, target, rows, loads.SALES_SCHEMA, sales.GROUP)
    return writers.read_table(spark, target, loads.SALES_SCHEMA)


def reload_margin_line(spark: SparkSession, source_dir: str, target: str, start="2026-02-22", end="2026-03-08", category="4",
                       line1="10") -> DataFrame:
    """The same for the margin table, whose rows are POS lines."""
    t = Tables(spark, source_dir)
    rows = margin.margin_lines(t.pos_lines, t.item_master, t.product_lines, t.kit_parts, start, end, category=category, line1=line1)
    loads.reload_lines(spark, target, rows, loads.MARGIN_SCHEMA, ["company", "day", "line_id"])
    return writers.read_table(spark, target, loads.MARGIN_SCHEMA)


def refresh_rollup(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08",
                   target: str | None = None) -> DataFrame:
    """Sales fact for a range, then its daily and monthly store rollups refreshed in dependency order."""
    t = Tables(spark, source_dir)
    root = _out(spark, "rollups", target)
    fact = sales.sales_by_line(t.pos_lines, t.item_master, t.store_master, start, end)
    return loads.refresh_store_rollup(spark, fact, root, start, end)


def classify_and_store_document_types(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Classify document types and upsert them by code into the document type table."""
    classified = documents.classify_documents(Tables(spark, source_dir).doc_types)
    return loads.upsert_table(spark, _out(spark, "doc-types", target), classified, loads.DOC_TYPE_SCHEMA, ["code"])


def store_load_ledger_state(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Latest status per company, pipeline and day, upserted into the ledger state table."""
    state = load_ledger_state(spark, source_dir)
    return loads.upsert_table(spark, _out(spark, "ledger-state", target), state, loads.LEDGER_STATE_SCHEMA,
                              ["company", "pipeline", "day"])


def write_monthly(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The stored rotation fact written by month, with row counts verified per month."""
    return loads.write_monthly(spark, Tables(spark, source_dir).rotation_facts, _out(spark, "monthly", target))


def evolve_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored rotation fact brought to the declared schema (renames first, then added defaults)."""
    return loads.evolve_schema(Tables(spark, source_dir).rotation_facts)


def store_day_sales(spark: SparkSession, source_dir: str, start="2026-02-22", end="2026-03-08") -> DataFrame:
    """Documents, net and gross per company, day and store: the daily rollup of the sales fact."""
    t = Tables(spark, source_dir)
    return loads.store_day_rollup(sales.sales_by_line(t.pos_lines, t.item_master, t.store_master, start, end))
