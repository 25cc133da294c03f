"""Scheduled loads: compute a fact for a window, merge or replace it in the stored table, check, record.

Stored tables are Parquet folders partitioned by company and day, so every
load rewrites only the company-days it touched. Each load is one Spark plan
for its whole window (no loop over days), and records one ledger row per
company and day it loaded.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType,
)

from shelfwise.functions.dates import as_date, date_lit
from shelfwise.operators import ledger as ledger_ops
from shelfwise.operators import merge, quality
from shelfwise.plans import margin, sales
from shelfwise.plans.rotation import RotationSources, relabelled, rotation_daily
from shelfwise.plans.rotation_variants import rotation_movements, rotation_store
from shelfwise.sources import writers

Q = DecimalType(18, 4)


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "date": DateType(), "dec": Q, "bool": BooleanType(), "long": LongType(),
             "ts": TimestampType()}
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, types[typ]))
    return StructType(fields)


# The stored daily rotation fact.
FACT_SCHEMA = _schema(
    "company string, day date, store string, warehouse string, item string, store_name string, item_name string,"
    " unit string, category string, category_name string, line1 string, line1_name string, qty_sold dec,"
    " revenue dec, cost dec, last_sale_pos date, last_sale_stock date, sale_status string, stock_month date,"
    " stock_available dec, last_purchase date, last_receipt date, unit_cost dec, snapshot_day date,"
    " snapshot_locked bool, loaded_at ts, updated_at ts")
PARTITIONS = ["company", "day"]

# The store-level rotation table rebuilt by day reprocessing.
STORE_FACT_SCHEMA = _schema("company string, day date, store string, item string, qty_sold dec, revenue dec,"
                            " stock_available dec")

LEDGER_SCHEMA = _schema("run_id long, company string, pipeline string, day date, status string, rows long,"
                        " error string, log_text string, started_at ts, ended_at ts")

SALES_SCHEMA = _schema("company string, store string, branch string, till string, day date, doc_type string,"
                       " doc_no string, seller string, category string, line1 string, net dec, tax dec,"
                       " net_plus_tax dec, gross dec, last_time string, store_name string")

MARGIN_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("company", StringType()), StructField("day", DateType()),
    StructField("store", StringType()), StructField("item", StringType()), StructField("category", StringType()),
    StructField("line1", StringType()), StructField("customer", StringType()),
    StructField("invoice_no", StringType()), StructField("qty", Q), StructField("revenue", Q),
    StructField("line_total", Q), StructField("unit_price", DecimalType(18, 2)), StructField("cost", Q),
])

# Run windows by mode, as (days back from yesterday to start, start at the first of the month).
MODES = {"single": 0, "daily": 4, "weekly": 7, "rolling": 14}


def run_window(mode: str, as_of, start=None, end=None) -> tuple[dt.date, dt.date]:
    """The inclusive day range a run covers. Yesterday is the day before ``as_of`` (a local date)."""
    if mode == "range":
        return as_date(start), as_date(end)
    y = as_date(as_of) - dt.timedelta(days=1)
    if mode == "monthly":
        return y.replace(day=1), y
    if mode not in MODES:
        raise ValueError(f"unknown run mode {mode!r}")
    return y - dt.timedelta(days=MODES[mode]), y


def record_runs(spark: SparkSession, ledger_path: str, loaded: DataFrame, pipeline: str, started: dt.datetime,
                status: str = ledger_ops.DONE, error: str | None = None) -> None:
    """Append one ledger row per (company, day) of ``loaded`` (which has ``company, day, rows``)."""
    base = int(time.time() * 1000) * 1000
    rows = loaded.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("run_id"), "company", F.lit(pipeline).alias("pipeline"),
        "day", F.lit(status).alias("status"), F.col("rows").cast("long"), F.lit(error).cast("string").alias("error"),
        F.concat(F.lit("RECORDS_LOADED: "), F.col("rows").cast("string")).alias("log_text"),
        F.lit(started).alias("started_at"), F.current_timestamp().alias("ended_at"))
    writers.append(rows, ledger_path, LEDGER_SCHEMA, ["pipeline"])


def _day_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("company", "day").agg(F.count(F.lit(1)).alias("rows"))


def _incoming_fact(src: RotationSources, start, end) -> DataFrame:
    """The window's new fact rows, computed once into the checkpoint folder.

    The key check and the merge both read the checkpointed rows, so the
    rotation plan (the scan and aggregation of the window's POS lines) runs
    once per load rather than once per action.
    """
    incoming = writers.conform(rotation_daily(src, start, end, labels=True), FACT_SCHEMA).checkpoint(eager=True)
    merge.check_keys(incoming, merge.FACT_KEY)
    return incoming


def _stored_days(spark: SparkSession, path: str, start, end) -> DataFrame:
    return writers.read_days(spark, path, FACT_SCHEMA, as_date(start), as_date(end))


def daily_rotation_load(spark: SparkSession, src: RotationSources, fact_path: str, ledger_path: str,
                        as_of) -> DataFrame:
    """Load yesterday: protected merge into the stored fact, then lock yesterday's stock snapshot.

    Returns the newly-locked and total row counts per company.
    """
    started = dt.datetime.now(dt.timezone.utc)
    y = as_date(as_of) - dt.timedelta(days=1)
    merged = merge.upsert_protected(_stored_days(spark, fact_path, y, y), _incoming_fact(src, y, y))
    # The checkpoint cuts the lineage to the stored partitions being replaced;
    # the counts and locked rows below read it, not the table.
    merged = merged.checkpoint(eager=True)
    counts = merge.lock_counts(merged, F.col("day") == date_lit(y))
    locked = merge.lock_rows(merged, F.col("day") == date_lit(y))
    writers.replace_partitions(spark, fact_path, locked, FACT_SCHEMA, PARTITIONS, staged=True)
    record_runs(spark, ledger_path, _day_counts(locked), "rotation", started)
    return counts


def rolling_rotation_reload(spark: SparkSession, src: RotationSources, fact_path: str, ledger_path: str, as_of,
                            days: int = 15) -> None:
    """Reload the last ``days`` days to absorb late sales; stored stock columns and locks never change."""
    started = dt.datetime.now(dt.timezone.utc)
    y = as_date(as_of) - dt.timedelta(days=1)
    lo = y - dt.timedelta(days=days - 1)
    preserve = [*merge.STOCK_COLUMNS, merge.LOCK]
    merged = merge.merge(_stored_days(spark, fact_path, lo, y), _incoming_fact(src, lo, y), merge.FACT_KEY,
                         preserve, protect_if_locked=False, new_lock=False)
    merged = merged.checkpoint(eager=True)
    writers.replace_partitions(spark, fact_path, merged, FACT_SCHEMA, PARTITIONS, staged=True)
    record_runs(spark, ledger_path, _day_counts(merged), "rotation", started)


def backfill_rotation(spark: SparkSession, src: RotationSources, fact_path: str, start, end) -> None:
    """Backfill a range in one plan: protected merge without locking; nothing is deleted."""
    merged = merge.upsert_protected(_stored_days(spark, fact_path, start, end), _incoming_fact(src, start, end))
    writers.replace_partitions(spark, fact_path, merged, FACT_SCHEMA, PARTITIONS)


# The stored fact with the receipt day that stock movements tell; older partitions lack the column and read it as NULL.
MOVEMENT_FACT_SCHEMA = StructType([*FACT_SCHEMA.fields, StructField("last_receipt_move", DateType())])


def movement_rotation_load(spark: SparkSession, src: RotationSources, moves_raw: DataFrame, fact_path: str,
                           ledger_path: str, as_of, days: int = 14) -> DataFrame:
    """Bring the last ``days`` days of the stored fact up to date from stock movements, then lock yesterday's stock.

    Sales, costs and movement dates always follow the new rows, stock only where it was not locked; a name that the
    new rows lack stays. Returns the newly locked and total rows of yesterday per company.
    """
    started = dt.datetime.now(dt.timezone.utc)
    y = as_date(as_of) - dt.timedelta(days=1)
    lo = y - dt.timedelta(days=days - 1)
    incoming = rotation_movements(src, moves_raw, lo, y, labels=True).withColumn("last_sale_pos", F.col("last_sale_move"))
    incoming = writers.conform(incoming, MOVEMENT_FACT_SCHEMA).checkpoint(eager=True)
    merge.check_keys(incoming, merge.FACT_KEY)
    stored = writers.read_days(spark, fact_path, MOVEMENT_FACT_SCHEMA, lo, y)
    merged = merge.upsert_protected(stored, incoming).checkpoint(eager=True)
    yesterday = F.col("day") == date_lit(y)
    locked = merge.lock_rows(merged, yesterday)
    writers.replace_partitions(spark, fact_path, locked, MOVEMENT_FACT_SCHEMA, PARTITIONS, staged=True)
    record_runs(spark, ledger_path, _day_counts(locked), "rotation", started)
    return merge.lock_counts(merged, yesterday)


def reload_lines(spark: SparkSession, path: str, incoming: DataFrame, schema: StructType, key) -> None:
    """Merge reloaded rows into a sales or margin table: same keys are replaced, new ones added, nothing is deleted.

    Only company-days with incoming rows are read and rewritten. NULLs in a key match each other.
    """
    incoming = writers.conform(incoming, schema).checkpoint(eager=True)
    touched = incoming.select(*PARTITIONS).distinct()
    lo, hi = incoming.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return
    stored = writers.read_days(spark, path, schema, lo, hi).join(touched, PARTITIONS, "left_semi")
    writers.replace_partitions(spark, path, merge.upsert(stored, incoming, key), schema, PARTITIONS)


def relabel_rotation(spark: SparkSession, path: str, store_master: DataFrame, item_master: DataFrame,
                     categories: DataFrame, product_lines: DataFrame) -> int:
    """Bring names and labels of the whole stored fact up to date with the master tables; returns the rows changed.

    A label that the master tables lack stays as stored. Only company-days with a changed row are written, so a
    second run writes nothing.
    """
    stored = writers.read_table(spark, path, FACT_SCHEMA)
    labelled = relabelled(stored, store_master, item_master, categories, product_lines)
    changed = labelled.where("_changed").groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    total = changed.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first().rows
    if total:
        rows = labelled.join(changed.select(*PARTITIONS), PARTITIONS, "left_semi")
        writers.replace_partitions(spark, path, rows, FACT_SCHEMA, PARTITIONS)
    return total


def replace_by_date(spark: SparkSession, src: RotationSources, fact_path: str, start, end) -> None:
    """Replace every company-day present in the incoming fact; other company-days stay untouched."""
    writers.replace_partitions(spark, fact_path, _incoming_fact(src, start, end), FACT_SCHEMA, PARTITIONS,
                               staged=True)


def lock_snapshot(spark: SparkSession, fact_path: str, day) -> DataFrame:
    """Lock the stock snapshot of a day for every company; returns newly locked and total rows per company."""
    d = as_date(day)
    stored = _stored_days(spark, fact_path, d, d).checkpoint(eager=True)
    counts = merge.lock_counts(stored, F.lit(True))
    locked = merge.lock_rows(stored, F.lit(True))
    writers.replace_partitions(spark, fact_path, locked, FACT_SCHEMA, PARTITIONS, staged=True)
    return counts


def reprocess_day(spark: SparkSession, pos_raw: DataFrame, snap_raw: DataFrame, store_master: DataFrame,
                  item_master: DataFrame, store_path: str, day, as_of, force: bool = False) -> DataFrame:
    """Rebuild one day of the store-level rotation table; emptied company-days are removed.

    Returns the rebuilt rows of the day.
    """
    d = as_date(day)
    refresh = force or d == as_date(as_of) - dt.timedelta(days=1)
    source = rotation_store(pos_raw, snap_raw, store_master, item_master, d, d).select(*STORE_FACT_SCHEMA.fieldNames())
    stored = writers.read_days(spark, store_path, STORE_FACT_SCHEMA, d, d).checkpoint(eager=True)
    first_load = source.select("company", "day").distinct().join(
        stored.select("company", "day").distinct(), ["company", "day"], "left_anti")
    rebuilt = merge.reprocess_rows(source, stored, first_load, refresh=refresh).checkpoint(eager=True)
    touched = stored.select("company", "day").unionByName(source.select("company", "day")).distinct()
    writers.replace_partitions(spark, store_path, rebuilt, STORE_FACT_SCHEMA, PARTITIONS, touched=touched,
                               staged=True)
    return writers.read_days(spark, store_path, STORE_FACT_SCHEMA, d, d)


def sales_fact_load(spark: SparkSession, pos_raw: DataFrame, item_master: DataFrame, store_master: DataFrame,
                    sales_path: str, ledger_path: str, rollup_path: str, mode: str = "daily", as_of=None,
                    start=None, end=None) -> DataFrame:
    """Scheduled sales load: window, extract and aggregate, replace company-days, refresh the rollup, check.

    Returns the health verdict per company of the loaded window.
    """
    started = dt.datetime.now(dt.timezone.utc)
    lo, hi = run_window(mode, as_of, start, end)
    writers.ensure_table(spark, sales_path, SALES_SCHEMA, PARTITIONS)
    fact = sales.sales_by_line(pos_raw, item_master, store_master, lo, hi)
    writers.replace_partitions(spark, sales_path, fact, SALES_SCHEMA, PARTITIONS)
    stored = writers.read_days(spark, sales_path, SALES_SCHEMA, lo, hi)
    refresh_store_rollup(spark, stored, rollup_path, lo, hi)
    record_runs(spark, ledger_path, _day_counts(stored), "sales", started)
    return post_load_health(stored, lo, hi, "net", _companies(spark, sales_path, SALES_SCHEMA))


def margin_fact_load(spark: SparkSession, pos_raw: DataFrame, item_master: DataFrame, product_lines: DataFrame,
                     kit_parts: DataFrame, margin_path: str, ledger_path: str, mode: str = "weekly", as_of=None,
                     start=None, end=None) -> DataFrame:
    """Scheduled margin load: margin lines of the window written over their company-days, checked, recorded."""
    started = dt.datetime.now(dt.timezone.utc)
    lo, hi = run_window(mode, as_of, start, end)
    writers.ensure_table(spark, margin_path, MARGIN_SCHEMA, PARTITIONS)
    lines = margin.margin_lines(pos_raw, item_master, product_lines, kit_parts, lo, hi)
    writers.replace_partitions(spark, margin_path, lines, MARGIN_SCHEMA, PARTITIONS)
    stored = writers.read_days(spark, margin_path, MARGIN_SCHEMA, lo, hi)
    record_runs(spark, ledger_path, _day_counts(stored), "margin", started)
    return post_load_health(stored, lo, hi, "revenue", _companies(spark, margin_path, MARGIN_SCHEMA))


def _companies(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Companies of a stored table, from its folder names: no column is read from the files."""
    return writers.read_table(spark, path, schema).select("company").distinct()


def post_load_health(stored: DataFrame, lo, hi, measure: str, companies: DataFrame) -> DataFrame:
    """Health verdict per company after a load: stale range, zero-measure days, days of the window left empty.

    ``stored`` holds the loaded days only; a company without a row in them is stale.
    """
    fresh = quality.range_stats(stored, lo, hi, by=["company"]).where("not stale")
    stale = companies.join(fresh, "company", "left_anti")
    zero = quality.zero_measure(stored, lo, hi, measure, by=["company"]).where("zero")
    empty = (companies.select("company", F.explode(F.sequence(date_lit(lo), date_lit(hi),
                                                               F.expr("INTERVAL 1 DAY"))).alias("day"))
             .join(stored, ["company", "day"], "left_anti"))
    return quality.load_health(companies, {"stale": stale, "zero_measure": zero, "empty_day": empty})


VERDICT_SCHEMA = "company string, status string, reasons array<string>"


def keep_verdict(stored: DataFrame, target: str, start, end, measure: str) -> None:
    """Check the loaded range and write the verdict per company to ``target``, where it replaces the last one."""
    health = post_load_health(stored, as_date(start), as_date(end), measure, stored.select("company").distinct())
    health.write.mode("overwrite").parquet(f"{target}/verdict")


# --- derived tables -------------------------------------------------------------------------

STORE_DAY_SCHEMA = _schema("company string, day date, store string, documents long, net dec, gross dec")
STORE_MONTH_SCHEMA = _schema("company string, month date, store string, documents long, net dec, gross dec")


def store_day_rollup(fact: DataFrame) -> DataFrame:
    """Sales per company, day and store from the sales fact."""
    return fact.groupBy("company", "day", "store").agg(
        F.count_distinct("doc_type", "doc_no").alias("documents"),
        F.sum("net").cast(Q).alias("net"), F.sum("gross").cast(Q).alias("gross"))


def store_month_rollup(daily: DataFrame) -> DataFrame:
    """Sales per company, month and store, from the daily rollup (its dependant)."""
    return daily.groupBy("company", F.trunc("day", "month").alias("month"), "store").agg(
        F.sum("documents").alias("documents"), F.sum("net").cast(Q).alias("net"),
        F.sum("gross").cast(Q).alias("gross"))


def refresh_store_rollup(spark: SparkSession, fact: DataFrame, root: str, lo, hi) -> DataFrame:
    """Refresh the derived tables of the sales fact for the loaded range, dependants after what they read.

    The daily rollup is recomputed for the loaded company-days only; the
    monthly rollup is then recomputed for the months those days fall in,
    from the refreshed daily rollup. Returns the monthly rollup.
    """
    lo, hi = as_date(lo), as_date(hi)
    day_path, month_path = f"{root.rstrip('/')}/store_day", f"{root.rstrip('/')}/store_month"
    writers.ensure_table(spark, day_path, STORE_DAY_SCHEMA, PARTITIONS)
    writers.ensure_table(spark, month_path, STORE_MONTH_SCHEMA, ["company", "month"])
    window_fact = fact.where(F.col("day").between(date_lit(lo), date_lit(hi)))
    writers.replace_partitions(spark, day_path, store_day_rollup(window_fact), STORE_DAY_SCHEMA, PARTITIONS)
    daily = writers.read_table(spark, day_path, STORE_DAY_SCHEMA)
    months = daily.where(F.col("day").between(date_lit(lo.replace(day=1)), F.last_day(date_lit(hi))))
    writers.replace_partitions(spark, month_path, store_month_rollup(months), STORE_MONTH_SCHEMA,
                               ["company", "month"])
    return writers.read_table(spark, month_path, STORE_MONTH_SCHEMA)


# --- table maintenance ----------------------------------------------------------------------

def apply_retention(spark: SparkSession, ledger_path: str, as_of, retention_days: int = 31) -> DataFrame:
    """Delete ledger rows older than the retention period; returns kept and deleted counts per pipeline.

    The ledger is partitioned by pipeline; every pipeline partition is
    rewritten without its expired rows, and a pipeline left with none is
    emptied.
    """
    ledger = writers.read_table(spark, ledger_path, LEDGER_SCHEMA).checkpoint(eager=True)
    counts = ledger_ops.retention_counts(ledger, as_of, retention_days).checkpoint(eager=True)
    kept = ledger.where(~ledger_ops.expired(as_of, retention_days)).checkpoint(eager=True)
    writers.replace_partitions(spark, ledger_path, kept, LEDGER_SCHEMA, ["pipeline"],
                               touched=ledger.select("pipeline").distinct(), staged=True)
    return counts


def write_monthly(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by month (rows with no day go to a catch-all partition) and verify counts.

    Returns rows in and rows read back per month; raises if any month differs.
    """
    staged = fact.withColumn("month", F.trunc("day", "month"))
    # Static, so that months of an earlier write that are gone from the fact go too.
    (writers.rebalanced(staged, ["month"]).sortWithinPartitions("month", "company", "store", "item")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path))
    schema = StructType([*fact.schema.fields, StructField("month", DateType())])
    back = spark.read.schema(schema).parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("rows_out"))
    src = staged.groupBy("month").agg(F.count(F.lit(1)).alias("rows_in"))
    out = src.join(back, src["month"].eqNullSafe(back["month"]), "full").select(
        F.coalesce(src["month"], back["month"]).alias("month"),
        F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"))
    out = out.withColumn("ok", F.col("rows_in") == F.col("rows_out")).checkpoint(eager=True)
    if out.where(~F.col("ok")).limit(1).count():
        raise RuntimeError(f"monthly rewrite of {path} lost or gained rows")
    return out


# Older column names of the stored fact and the names they became.
FACT_RENAMES = {"last_purchase_pos": "last_sale_pos"}
# Defaults of fact columns added after the first version.
FACT_DEFAULTS = {"qty_sold": 0}


def evolve_schema(stored: DataFrame, schema: StructType = FACT_SCHEMA, renames=None, defaults=None) -> DataFrame:
    """Bring a stored table to the declared schema.

    An old column is renamed only when the new name is absent (renaming
    first, so a column is never added before the rename could fill it); any
    declared column still missing is added with its default (or NULL); all
    columns are cast to the declared types, in declared order.
    """
    renames = FACT_RENAMES if renames is None else renames
    defaults = FACT_DEFAULTS if defaults is None else defaults
    df = stored
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    missing = {f.name: F.lit(defaults.get(f.name)).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    if missing:
        df = df.withColumns(missing)
    return writers.conform(df, schema)


def upsert_table(spark: SparkSession, path: str, incoming: DataFrame, schema: StructType, key) -> DataFrame:
    """Upsert rows into an unpartitioned table by key (new keys inserted, matched ones overwritten)."""
    writers.ensure_table(spark, path, schema)
    stored = writers.read_table(spark, path, schema)
    merged = merge.upsert(stored, writers.conform(incoming, schema), key).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)
    return writers.read_table(spark, path, schema)


DOC_TYPE_SCHEMA = _schema("code string, description string, doc_class string")
LEDGER_STATE_SCHEMA = _schema("company string, pipeline string, day date, status string, rows long,"
                              " error string, attempts long")
