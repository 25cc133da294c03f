"""Load ledger: latest status per company, pipeline and day; work plans; retention; run summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_lit

LEDGER_KEY = ["company", "pipeline", "day"]
ERROR_LIMIT = 4000
DONE, FAILED, RUNNING = "done", "failed", "running"


def load_ledger_state(ledger: DataFrame) -> DataFrame:
    """Latest attempt per company, pipeline and day (latest ``started_at``, ties by higher ``run_id``).

    ``max`` over a struct led by the ordering columns picks the latest
    attempt in one aggregation, with no window and no self-join.
    """
    latest = ledger.groupBy(*LEDGER_KEY).agg(
        F.max(F.struct("started_at", "run_id", "status", "rows", "error")).alias("_l"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return latest.select(
        *LEDGER_KEY, F.col("_l.status").alias("status"), F.col("_l.rows").alias("rows"),
        F.substring(F.col("_l.error"), 1, ERROR_LIMIT).alias("error"), "attempts",
        F.col("_l.run_id").alias("run_id"), F.col("_l.started_at").alias("started_at"),
    )


def reload_plan(ledger: DataFrame, pipeline: str, check_start, check_end, rolling_start, rolling_end,
                companies: DataFrame | None = None, late: DataFrame | None = None) -> DataFrame:
    """Company-days to load: rolling days united with days whose latest attempt is not ``done``.

    Companies default to those in the ledger for the pipeline. ``late`` adds company-days whose source rows came after
    their last load. ``reason`` joins those that hold of ``rolling``, ``missing`` and ``late`` with ``+``.
    """
    led = ledger.where(F.col("pipeline") == pipeline)
    if companies is None:
        companies = led.select("company").distinct()
    done = (load_ledger_state(led).where(F.col("status") == DONE).select("company", "day"))
    days = F.explode(F.sequence(date_lit(check_start), date_lit(check_end), F.expr("INTERVAL 1 DAY")))
    missing = (companies.select("company", days.alias("day"))
               .join(done, ["company", "day"], "left_anti").withColumn("_m", F.lit("missing")))
    rdays = F.explode(F.sequence(date_lit(rolling_start), date_lit(rolling_end), F.expr("INTERVAL 1 DAY")))
    rolling = companies.select("company", rdays.alias("day")).withColumn("_r", F.lit("rolling"))
    both = rolling.join(missing, ["company", "day"], "full")
    reasons = ["_r", "_m"]
    if late is not None:
        both = both.join(late.select("company", "day", F.lit("late").alias("_l")).distinct(), ["company", "day"], "full")
        reasons.append("_l")
    return both.select("company", "day", F.concat_ws("+", *reasons).alias("reason"))


def expired(as_of, retention_days: int) -> F.Column:
    """Ledger rows that started before ``as_of`` minus the retention period."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    cutoff = as_of - dt.timedelta(days=retention_days)
    return F.coalesce(F.col("started_at") < F.lit(cutoff), F.lit(False))


def retention_counts(ledger: DataFrame, as_of, retention_days: int = 31) -> DataFrame:
    """Kept and deleted row counts per pipeline under the retention rule."""
    gone = expired(as_of, retention_days)
    return ledger.groupBy("pipeline").agg(
        F.count_if(~gone).alias("kept"), F.count_if(gone).alias("deleted"))


def _to_count(x: F.Column) -> F.Column:
    """A count written with optional thousands commas, or NULL when it does not parse."""
    return F.regexp_replace(x, ",", "").try_cast("bigint")


def _last(a: F.Column) -> F.Column:
    return F.when(F.size(a) > 0, F.element_at(a, -1))


def records_loaded(log_text) -> F.Column:
    """Rows loaded according to a run log.

    The number of the last ``RECORDS_LOADED: N`` line whose N parses once
    thousands commas are removed; else the last ``Upsert: N``; else 0.
    """
    log = F.col(log_text) if isinstance(log_text, str) else log_text
    rec = F.regexp_extract_all(log, F.lit(r"RECORDS_LOADED:[ \t]*([^\s]*)"), 1)
    rec_n = F.filter(F.transform(rec, _to_count), lambda x: x.isNotNull())
    ups = F.regexp_extract_all(log, F.lit(r"Upsert:[ \t]*([0-9][0-9,]*)"), 1)
    ups_n = F.filter(F.transform(ups, _to_count), lambda x: x.isNotNull())
    return F.coalesce(_last(rec_n), _last(ups_n), F.lit(0)).cast("bigint")


def run_summary(ledger: DataFrame) -> DataFrame:
    """Runs, successes, failures and total rows loaded per pipeline."""
    rows = ledger.select("pipeline", "status", records_loaded("log_text").alias("records"))
    return rows.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == DONE).alias("successes"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("total_records"),
    )

