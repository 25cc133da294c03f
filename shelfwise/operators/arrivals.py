"""Whether each monitored job's data arrived in its table, by the job's own calendar.

A destination check names the table a job fills, the local time by which a
run day's data must be there, its run days and holidays. The calendar search
is an array expression within each check's row, so no calendar table is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import day_text, iso_weekday, parse_day
from shelfwise.functions.text import code
from shelfwise.operators.monitor import CRITICAL, INFO, WARNING, job_status, latest_dumps, rank, severity_of_rank, unit_states

OK, FAILED, NOT_YET, UNVERIFIABLE = "ok", "failed", "not_yet", "unverifiable"


def expected_day(now: dt.datetime, ready_after="ready_after", zone="timezone", run_days="run_days",
                 skip_dates="skip_dates", day_offset="day_offset") -> Column:
    """The data day a check should find by ``now``; NULL without run days or with an invalid time or zone.

    It is the latest run day whose local ready time has passed, less the offset. Any seven days in a row
    hold a run day and each holiday takes away one day at most, so a week for each holiday and one more are searched.
    The ready time is read with its zone's name, so changes of clocks count.
    """
    last = now.astimezone(dt.timezone.utc).date() + dt.timedelta(days=1)  # the latest local date anywhere
    holidays = F.coalesce(skip_dates, F.array().cast("array<string>"))
    days = F.sequence(F.lit(last), F.date_sub(F.lit(last), (F.size(holidays) + 1) * 7 + 2), F.expr("INTERVAL -1 DAY"))

    def due(day: Column) -> Column:
        at = F.concat_ws(" ", day.cast("string"), F.concat(F.btrim(ready_after), F.lit(":00")), F.btrim(zone)).try_cast("timestamp")
        runs = F.array_contains(run_days, iso_weekday(day)) & ~F.array_contains(holidays, day.cast("string"))
        return F.coalesce(runs & F.btrim(ready_after).rlike(r"^\d{1,2}:\d{2}$") & (F.btrim(zone) != "") & (at <= F.lit(now)), F.lit(False))

    return F.date_sub(F.array_max(F.filter(days, due)), F.col(day_offset))


def arrivals(wanted: DataFrame, pos_raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows per company of each wanted day (``table_name``, ``day``) in its table, and whether any has a non-zero measure.

    There are no more wanted days than checks in the catalogue, so they are listed in the filter that reaches each scan.
    """
    days = {"pos_lines": [], "rotation_facts": []}
    for r in wanted.where(F.col("day").isNotNull() & F.col("table_name").isin(list(days))).select("table_name", "day").distinct().collect():
        days[r.table_name].append(r.day)
    lines = pos_raw.where(F.col("day").isin([day_text(d) for d in days["pos_lines"]]))
    facts = fact.where(F.col("day").isin(days["rotation_facts"]))

    def counted(rows: DataFrame, name: str, day: Column, measure: str) -> DataFrame:
        return rows.groupBy(F.lit(name).alias("table_name"), code("company").alias("company"), day.alias("day")).agg(
            F.count(F.lit(1)).alias("rows"), F.max(F.coalesce(F.col(measure) != 0, F.lit(False))).alias("filled"))

    return counted(lines, "pos_lines", parse_day("day"), "gross").unionByName(counted(facts, "rotation_facts", F.col("day"), "revenue"))


def destination_status(checks: DataFrame, jobs: DataFrame, dumps: DataFrame, pos_raw: DataFrame, fact: DataFrame,
                       now: dt.datetime) -> DataFrame:
    """Outcome of every check of a valid job at ``now``, with the worst severity of the job's checks and its own status.

    ``unverifiable``: no expected day, or a table not at hand. ``not_yet``: the job's unit is still active in the latest
    dump of its server. ``failed``: no row of the day has a non-zero measure (CRITICAL), or fewer rows than declared
    arrived (WARNING). Else ``ok``.
    """
    dumps = latest_dumps(dumps.where(F.col("observed_at") <= F.lit(now)))
    units = dumps.select("server", F.explode(unit_states("text")).alias("u")).where(F.col("u.active_state") == "active")
    active = jobs.join(units.select("server", F.col("u.unit").alias("_unit")), "server").where(F.btrim("unit") == F.col("_unit"))
    active = active.select("company", "job_id", F.lit(True).alias("_active")).distinct()
    checks = checks.join(jobs.select("company", "job_id"), ["company", "job_id"], "left_semi")
    checks = checks.select("company", "job_id", "table_name", "min_rows", expected_day(now).alias("day"))
    found = arrivals(checks, pos_raw, fact)
    rows = checks.join(found, ["table_name", "company", "day"], "left").join(active, ["company", "job_id"], "left")
    known = F.col("day").isNotNull() & F.coalesce(F.col("table_name").isin("pos_lines", "rotation_facts"), F.lit(False))
    empty = ~F.coalesce("filled", F.lit(False))
    few = F.coalesce(F.coalesce("rows", F.lit(0)) < F.col("min_rows"), F.lit(False))
    outcome = (F.when(~known, UNVERIFIABLE).when(F.col("_active"), NOT_YET).when(empty | few, FAILED).otherwise(OK))
    severity = F.when(F.col("outcome") != FAILED, INFO).when(empty, CRITICAL).otherwise(WARNING)
    rows = rows.withColumn("outcome", outcome).withColumn("severity", severity)
    states = rows.select("company", "job_id", "severity").unionByName(job_status(jobs, dumps).select("company", "job_id", "severity"))
    worst = states.groupBy("company", "job_id").agg(F.max(rank("severity")).alias("_worst"))
    return rows.join(worst, ["company", "job_id"]).select(
        "company", "job_id", "table_name", F.col("day").alias("expected_day"), "outcome", "severity",
        severity_of_rank("_worst").alias("job_severity"))
