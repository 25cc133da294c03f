"""Monthly service record of monitored jobs from the checks of their service dumps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.monitor import CRITICAL, INCIDENT, WARNING

DAY_MICROS = 86_400_000_000


def _utc_month(micros: Column) -> Column:
    """First day of the UTC month of a moment, whatever the session's zone."""
    return F.trunc(F.date_from_unix_date(F.floor(micros / DAY_MICROS).cast("int")), "month")


def _by_month(spans: DataFrame) -> DataFrame:
    """Split spans (``begin`` to ``end`` in microseconds) where a UTC month ends; adds month and minutes."""
    months = F.sequence(_utc_month(F.col("begin")), _utc_month(F.col("end") - 1), F.expr("INTERVAL 1 MONTH"))
    parts = spans.withColumn("month", F.explode(months))
    first = F.unix_date("month").cast("long") * DAY_MICROS
    following = F.unix_date(F.add_months("month", 1)).cast("long") * DAY_MICROS
    return parts.withColumn("minutes", (F.least("end", following) - F.greatest("begin", first)) / F.lit(60e6))


def monthly_record(checks: DataFrame, until: dt.datetime) -> DataFrame:
    """Per company, job and UTC month: time watched, in warning and critical, incidents opened, longest outage.

    ``checks`` (company, job_id, observed_at, severity) has one row per check of a job, all before ``until``. A severity holds
    until the job's next check, the last one until ``until``. An outage is unbroken time in WARNING or CRITICAL; in each
    month only its part there counts. Windows hold one job's checks.
    """
    job = Window.partitionBy("company", "job_id").orderBy("begin")
    rows = checks.select("company", "job_id", "severity", F.unix_micros("observed_at").alias("begin"), F.col("severity").isin(*INCIDENT).alias("out"))
    end = (until - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    rows = rows.select("*", F.lead("begin", 1, end).over(job).alias("end"), F.coalesce(F.lag("out").over(job), F.lit(False)).alias("_before"))
    rows = rows.withColumn("_turn", F.sum(F.when(F.col("out") != F.col("_before"), 1).otherwise(0)).over(job))
    key = ["company", "job_id", "month"]

    def minutes(severity: str) -> Column:
        return F.sum(F.when(F.col("severity") == severity, F.col("minutes")).otherwise(F.lit(0.0)))

    times = _by_month(rows).groupBy(*key).agg(
        F.sum("minutes").alias("minutes"), minutes(WARNING).alias("warning_minutes"), minutes(CRITICAL).alias("critical_minutes"),
        F.count_if(F.col("out") & ~F.col("_before") & (F.col("month") == _utc_month(F.col("begin")))).alias("incidents"))
    outages = rows.where("out").groupBy("company", "job_id", "_turn").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    longest = _by_month(outages).groupBy(*key).agg(F.max("minutes").alias("longest_outage"))
    healthy = F.col("minutes") - F.col("warning_minutes") - F.col("critical_minutes")
    return times.join(longest, key, "left").select(
        *key, "minutes", "warning_minutes", "critical_minutes", (100 * healthy / F.col("minutes")).alias("healthy_pct"),
        "incidents", F.coalesce("longest_outage", F.lit(0.0)).alias("longest_outage"))
