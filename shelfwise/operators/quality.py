"""Post-load data checks: freshness, volume, zero measures, silent stores, source against target.

Each check returns one row per dataset, company, day or store rather than a
single verdict, so a scheduler can alert on any of them and
:func:`load_health` can combine them. Every check first reduces its input to
counts per company and day (or store), so the windows and joins after that
work on small tables however large the facts are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY
from shelfwise.functions.dates import as_date, date_lit

CHECK_NAMES = ("failed", "stale", "zero_measure", "yesterday_empty", "silent_store", "missing_store")


def _days(start, end) -> F.Column:
    return F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 DAY")))


def range_stats(fact: DataFrame, start, end, by=()) -> DataFrame:
    """Rows in the range, latest day, total rows, and ``stale`` when the latest day is NULL or before ``end``."""
    d = F.col("day")
    agg = fact.groupBy(*by).agg(
        F.count_if(d.between(date_lit(start), date_lit(end))).alias("rows_in_range"),
        F.max(d).alias("latest_day"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    stale = F.col("latest_day").isNull() | (F.col("latest_day") < date_lit(end))
    return agg.withColumn("stale", stale)


def zero_measure(fact: DataFrame, start, end, measure: str = "revenue", by=()) -> DataFrame:
    """Per day in range with rows: row count, measure total (NULL as 0) and ``zero`` when it sums to 0."""
    agg = (fact.where(F.col("day").between(date_lit(start), date_lit(end)))
           .groupBy(*by, "day")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(measure), F.lit(0)).cast(MONEY).alias("total")))
    return agg.withColumn("zero", (F.col("rows") > 0) & (F.col("total") == 0))


def yesterday_loaded(fact: DataFrame, as_of, start, end) -> DataFrame:
    """Rows per company for yesterday; ``warn`` when there are none and the range covers yesterday."""
    y = as_date(as_of) - dt.timedelta(days=1)
    covers = as_date(start) <= y <= as_date(end)
    agg = fact.groupBy("company").agg(F.count_if(F.col("day") == date_lit(y)).alias("rows"))
    return agg.withColumn("warn", (F.col("rows") == 0) & F.lit(covers))


def volume_anomaly(day_counts: DataFrame, start, end, lookback: int = 56, threshold: float = 0.6,
                   by=("company",)) -> DataFrame:
    """Daily row counts against the median of the same weekday over the previous ``lookback`` days.

    ``day_counts`` has one row per group and day with rows (``rows``); days
    without rows are neither measured nor part of any median. The median is
    the exact interpolated one, over a window per group and weekday.
    """
    by = list(by)
    w = (Window.partitionBy(*by, F.dayofweek("day")).orderBy(F.unix_date("day"))
         .rangeBetween(-lookback, -1))
    with_base = day_counts.withColumn("baseline", F.percentile(F.col("rows").cast("double"), 0.5).over(w))
    ratio = F.when(F.col("baseline") > 0, F.col("rows") / F.col("baseline"))
    return (with_base.where(F.col("day").between(date_lit(start), date_lit(end)))
            .select(*by, "day", "rows", "baseline", ratio.alias("ratio"),
                    F.coalesce(ratio < threshold, F.lit(False)).alias("warn")))


def source_gaps(day_counts: DataFrame, companies: DataFrame, start, end) -> DataFrame:
    """Rows per company and calendar day of the range, including days with none (``missing``)."""
    grid = companies.select("company", _days(start, end).alias("day"))
    out = grid.join(day_counts, ["company", "day"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("company", "day", rows.alias("rows"), (rows == 0).alias("missing"))


def empty_load_cause(day_counts: DataFrame, target_days: DataFrame, companies: DataFrame, start, end) -> DataFrame:
    """For each company-day of the range the target lacks: the source's row count and the likely cause."""
    grid = companies.select("company", _days(start, end).alias("day"))
    loaded = target_days.where(F.col("day").between(date_lit(start), date_lit(end))).distinct()
    lacking = grid.join(loaded, ["company", "day"], "left_anti")
    out = lacking.join(day_counts, ["company", "day"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    cause = F.when(rows == 0, F.lit("source_empty")).otherwise(F.lit("load_lost"))
    return out.select("company", "day", rows.alias("source_rows"), cause.alias("cause"))


def silent_stores(store_days: DataFrame, watched: DataFrame, as_of, lookback: int = 30,
                  warn_days: int = 2) -> DataFrame:
    """Days since each store's latest row within the look-back, warning for watched stores at ``warn_days``.

    ``store_days`` has (company, store, day) rows; ``watched`` has (company,
    store). A watched store with no row in the look-back warns as absent.
    """
    as_of = as_date(as_of)
    lo = as_of - dt.timedelta(days=lookback - 1)
    last = (store_days.where(F.col("day").between(date_lit(lo), date_lit(as_of)))
            .groupBy("company", "store").agg(F.max("day").alias("last_day")))
    w = watched.select("company", "store").distinct().withColumn("_watched", F.lit(True))
    out = last.join(w, ["company", "store"], "full")
    silent = F.datediff(date_lit(as_of), F.col("last_day"))
    watched_flag = F.coalesce(F.col("_watched"), F.lit(False))
    warn = watched_flag & (F.col("last_day").isNull() | (silent >= warn_days))
    return out.select("company", "store", "last_day", silent.alias("days_silent"), warn.alias("warn"))


def missing_stores(source_store_days: DataFrame, target_store_days: DataFrame) -> DataFrame:
    """(company, day, store) present in the source and absent from the target; presence only.

    Both sides are reduced to distinct store-days first, so raw lines never meet in the comparison.
    """
    days = ["company", "day", "store"]
    return source_store_days.select(*days).distinct().subtract(target_store_days.select(*days).distinct())


def load_health(companies: DataFrame, flags: dict[str, DataFrame]) -> DataFrame:
    """Verdict per company: ``error`` on a failed load, ``warning`` if any check fired, else ``ok``.

    ``flags`` maps a check name to a DataFrame of the companies for which it
    fired. Reasons are the sorted distinct names.
    """
    fired = None
    for name, df in flags.items():
        part = df.select("company").distinct().withColumn("reason", F.lit(name))
        fired = part if fired is None else fired.unionByName(part)
    reasons = fired.groupBy("company").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    out = companies.select("company").distinct().join(reasons, "company", "left")
    r = F.coalesce(F.col("reasons"), F.array().cast("array<string>"))
    status = (F.when(F.array_contains(r, "failed"), F.lit("error"))
              .when(F.size(r) > 0, F.lit("warning")).otherwise(F.lit("ok")))
    return out.select("company", status.alias("status"), r.alias("reasons"))
