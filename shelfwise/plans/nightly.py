"""The nightly run of the sales and margin loads, which leaves one verdict per company and table.

The loads do not depend on each other: one that fails is recorded and the next still runs. Verdicts are kept in a
table of their own, so users see why a table is incomplete even when nothing was loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from shelfwise.functions.dates import as_date, date_lit
from shelfwise.functions.redact import redact
from shelfwise.operators import ledger, quality
from shelfwise.plans import loads
from shelfwise.sources import clean, writers

#: Longest error text that a ledger row keeps.
ERROR_LENGTH = 4000
VERDICT_SCHEMA = StructType([
    StructField("as_of", DateType()), StructField("company", StringType()), StructField("table_name", StringType()),
    StructField("rows", LongType()), StructField("last_day", DateType()), StructField("status", StringType()),
    StructField("reasons", ArrayType(StringType())),
])


@dataclass(frozen=True)
class Load:
    """One load of the night: what it fills, from which day on, and how to run it."""

    name: str
    path: str
    schema: StructType
    measure: str
    mode: str
    run: Callable[[], object]


def verdicts(stored: DataFrame, lines: DataFrame, stores: DataFrame, silent: DataFrame, yesterday, measure: str) -> DataFrame:
    """Rows, latest day, status and reasons per company of ``stores`` for one loaded table.

    ``stored`` holds the table's rows and ``lines`` the source's (company, store, day), both of the loaded days. Each is reduced
    to one row per store and day first. ``silent`` lists companies with a store that stopped sending lines.
    """
    key = ["company", "store", "day"]
    source = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("_lines"))
    loaded = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).alias("_total"))
    both = source.join(loaded, key, "full").groupBy("company").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("_lines"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.max(F.when(F.col("rows").isNotNull(), F.col("day"))).alias("last_day"), F.coalesce(F.sum("_total"), F.lit(0)).alias("_total"),
        F.max(F.col("rows").isNull()).alias("_missing"))
    out = stores.select("company").distinct().join(both, "company", "left").join(
        silent.select("company", F.lit(True).alias("_silent")).distinct(), "company", "left")
    rows, source_lines = (F.coalesce(c, F.lit(0)) for c in ("rows", "_lines"))
    checks = {
        "load_lost": (rows == 0) & (source_lines > 0),
        "missing_store": F.col("_missing"),
        "silent_store": F.col("_silent"),
        "source_empty": (rows == 0) & (source_lines == 0),
        "stale": F.col("last_day") < date_lit(yesterday),
        "zero_measure": (rows > 0) & (F.col("_total") == 0),
    }
    reasons = F.array_compact(F.array(*[F.when(fired, F.lit(name)) for name, fired in checks.items()]))
    return out.select("company", rows.alias("rows"), "last_day", F.when(F.size(reasons) > 0, "warning").otherwise("ok").alias("status"), reasons.alias("reasons"))


def run_loads(spark: SparkSession, todo: list[Load], pos_raw: DataFrame, store_master: DataFrame, ledger_path: str,
              verdict_path: str, as_of) -> DataFrame:
    """Run every load, whatever becomes of the others, and keep this run's verdicts, which are returned.

    A failed load leaves a ledger row per company and day with status ``failed`` and its masked error, and verdicts with
    status ``error``. The verdicts of a repeated run replace those of the same night.
    """
    as_of = as_date(as_of)
    yesterday = as_of - dt.timedelta(days=1)
    stores = clean.store_master(store_master)
    companies = stores.select("company").distinct()
    retail = stores.where("is_retail").select("company", "store")
    recent = clean.pos_lines(pos_raw, yesterday - dt.timedelta(days=29), yesterday).select("company", "store", "day")
    silent = quality.silent_stores(recent, retail, yesterday).where("warn")
    found = None
    for load in todo:
        started = dt.datetime.now(dt.timezone.utc)
        lo, hi = loads.run_window(load.mode, as_of)
        try:
            load.run()
            stored = writers.read_days(spark, load.path, load.schema, lo, hi)
            lines = clean.pos_lines(pos_raw, lo, hi).select("company", "store", "day")
            rows = writers.conform(verdicts(stored, lines, stores, silent, yesterday, load.measure).select(
                F.lit(as_of).alias("as_of"), F.lit(load.name).alias("table_name"), "*"), VERDICT_SCHEMA).checkpoint(eager=True)
        except Exception as error:  # any failure is this load's verdict, and must not stop the other loads
            text = spark.range(1).select(redact(F.lit(str(error)))).first()[0][:ERROR_LENGTH]
            days = companies.select("company", F.explode(F.sequence(date_lit(lo), date_lit(hi))).alias("day"), F.lit(0).alias("rows"))
            loads.record_runs(spark, ledger_path, days, load.name, started, ledger.FAILED, text)
            rows = writers.conform(companies.select(F.lit(as_of).alias("as_of"), "company", F.lit(load.name).alias("table_name"),
                                                    F.lit("error").alias("status"), F.array(F.lit("failed")).alias("reasons")), VERDICT_SCHEMA)
        found = rows if found is None else found.unionByName(rows)
    writers.replace_partitions(spark, verdict_path, found, VERDICT_SCHEMA, ["as_of"])
    return writers.read_partitions(spark, verdict_path, VERDICT_SCHEMA, {"as_of": [as_of]})
