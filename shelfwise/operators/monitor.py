"""Job monitoring over tables of observations.

Rules (the job catalogue) are validated once; service-state dumps are parsed
into one row per dump and unit with higher-order array functions; each dump
is then evaluated for every job of its server by one equi-join on the server.
Severities carry an integer rank and are never compared as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.redact import redact

INFO, WARNING, CRITICAL, SECURITY = "INFO", "WARNING", "CRITICAL", "SECURITY"
# Severity order, lowest first.
SEVERITY_ORDER = (INFO, WARNING, CRITICAL, SECURITY)
INCIDENT = (WARNING, CRITICAL)
RUNNING_STATES = ("active", "activating", "reloading")
ALERT, SILENT, RECOVERED = "alert", "silent", "recovered"


def rank(sev) -> Column:
    """Integer rank of a severity (INFO 0 .. SECURITY 3); unknown text is NULL."""
    s = F.col(sev) if isinstance(sev, str) else sev
    expr = None
    for i, name in enumerate(SEVERITY_ORDER):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr


def severity_of_rank(r) -> Column:
    r = F.col(r) if isinstance(r, str) else r
    expr = None
    for i, name in enumerate(SEVERITY_ORDER):
        expr = F.when(r == i, F.lit(name)) if expr is None else expr.when(r == i, F.lit(name))
    return expr


def _blank(c: Column) -> Column:
    return c.isNull() | (F.btrim(c) == "")


# --- catalogue --------------------------------------------------------------------------------

def validate_job_rules(rules: DataFrame) -> DataFrame:
    """One row per catalogue row with defaults applied and the sorted list of violated rules."""
    warn = F.btrim(F.col("freshness.warn_minutes")).try_cast("double")
    crit = F.btrim(F.col("freshness.critical_minutes")).try_cast("double")
    job_id, company, server = F.col("job_id"), F.col("company"), F.col("server")
    dup_window = Window.partitionBy("company", "job_id")
    dup = F.when(company.isNotNull() & job_id.isNotNull() & ~_blank(job_id), F.count(F.lit(1)).over(dup_window))
    errors = F.array_compact(F.array(
        F.when(_blank(job_id), F.lit("missing_id")),
        F.when(_blank(company), F.lit("missing_company")),
        F.when(_blank(server), F.lit("missing_server")),
        F.when(F.col("freshness").isNull() | warn.isNull() | crit.isNull(), F.lit("bad_threshold")),
        F.when(warn.isNotNull() & crit.isNotNull() & (warn > crit), F.lit("warn_above_critical")),
        F.when(dup > 1, F.lit("duplicate_id")),
    ))
    name = F.when(_blank(F.col("name")), job_id).otherwise(F.btrim(F.col("name")))
    out = rules.select(
        "job_id", "company", "server", name.alias("name"), warn.alias("warn_minutes"),
        crit.alias("critical_minutes"), F.array_sort(F.array_distinct(errors)).alias("errors"),
        "schedule", "unit", "dataset",
    )
    return out.withColumn("valid", F.size("errors") == 0)


def valid_jobs(rules: DataFrame) -> DataFrame:
    return validate_job_rules(rules).where("valid")


def catalogue_violations(validated: DataFrame) -> list[str]:
    """Violations of a validated catalogue as text lines (the catalogue is small by nature)."""
    bad = validated.where(~F.col("valid")).select("job_id", "company", "errors").collect()
    return [f"{r.company}/{r.job_id}: {', '.join(r.errors)}" for r in bad]


def require_valid_catalogue(rules: DataFrame) -> DataFrame:
    """The validated catalogue, or an error listing every violation when any row is invalid."""
    validated = validate_job_rules(rules)
    problems = catalogue_violations(validated)
    if problems:
        raise ValueError("job catalogue rejected:\n" + "\n".join(problems))
    return validated


# --- service-state dumps ----------------------------------------------------------------------

def _key_value(block: Column, key: str) -> Column:
    """Value of the last ``key=...`` line of a block, NULL when absent."""
    lines = F.split(block, r"\r?\n")
    hits = F.filter(lines, lambda ln: ln.contains("=") & (F.btrim(F.substring_index(ln, "=", 1)) == F.lit(key)))
    vals = F.transform(hits, lambda ln: F.btrim(F.regexp_extract(ln, r"^[^=]*=([^\r\n]*)", 1)))
    return F.try_element_at(vals, F.lit(-1))


# Exit time text: weekday, date and time, then a numeric offset +HH, -HH, +HHMM or +HH:MM.
EXIT_TIME = r"^\S+\s+(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+([+-])(\d{2}):?(\d{2})?$"


def parse_exit_time(text) -> Column:
    """``Www YYYY-MM-DD HH:MM:SS +HH[[:]MM]`` to a UTC timestamp; no numeric offset or ``n/a`` gives NULL."""
    t = F.btrim(F.col(text) if isinstance(text, str) else text)
    ok = t.rlike(EXIT_TIME)
    local = F.regexp_extract(t, EXIT_TIME, 1)
    sign = F.regexp_extract(t, EXIT_TIME, 2)
    hh = F.regexp_extract(t, EXIT_TIME, 3)
    mm = F.regexp_extract(t, EXIT_TIME, 4)
    iso = F.concat(local, sign, hh, F.lit(":"), F.when(mm == "", F.lit("00")).otherwise(mm))
    return F.when(ok, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


UNIT_STATE = "struct<unit:string,result:string,exit_status:int,exit_at:timestamp,active_state:string>"


def unit_states(text) -> Column:
    """The units of one dump as an array of structs, computed within the row (no shuffle).

    Blocks are split at blank lines; within a block a repeated key keeps its
    last value; blocks without an ``Id`` are dropped; when a unit appears in
    two blocks, the later block wins.
    """
    blocks = F.split(F.col(text) if isinstance(text, str) else text, r"\r?\n[ \t]*\r?\n")
    parsed = F.transform(blocks, lambda blk: F.struct(
        _key_value(blk, "Id").alias("unit"),
        F.when(_blank(_key_value(blk, "Result")), F.lit("unknown")).otherwise(_key_value(blk, "Result"))
        .alias("result"),
        F.when(_key_value(blk, "ExecMainStatus").rlike(r"^[+-]?\d+$"),
               _key_value(blk, "ExecMainStatus").try_cast("int")).alias("exit_status"),
        parse_exit_time(_key_value(blk, "ExecMainExitTimestamp")).alias("exit_at"),
        _key_value(blk, "ActiveState").alias("active_state"),
    ))
    with_id = F.filter(parsed, lambda s: ~_blank(s["unit"]))
    return F.filter(with_id, lambda s, i: ~F.exists(
        F.slice(with_id, i + 2, F.greatest(F.size(with_id) - i - 1, F.lit(1))),
        lambda later: later["unit"] == s["unit"]) | (i + 1 == F.size(with_id)))


def parse_unit_states(dumps: DataFrame) -> DataFrame:
    """One row per dump and unit: result, exit status, exit time (UTC) and active state."""
    return dumps.select("dump_id", "server", "observed_at", F.explode(unit_states("text")).alias("u")).select(
        "dump_id", "server", "observed_at", "u.unit", "u.result", "u.exit_status", "u.exit_at", "u.active_state")


# --- evaluation -------------------------------------------------------------------------------

def freshness_severity(delay, warn, crit) -> Column:
    """CRITICAL when the delay is unknown or at least the critical threshold; WARNING at the warning one."""
    delay, warn, crit = (F.col(x) if isinstance(x, str) else x for x in (delay, warn, crit))
    return (F.when(delay.isNull() | (delay >= crit), F.lit(CRITICAL))
            .when(delay >= warn, F.lit(WARNING)).otherwise(F.lit(INFO)))


def minutes_between(later, earlier) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(60_000_000.0)


def job_freshness(jobs: DataFrame, ledger: DataFrame, now) -> DataFrame:
    """Minutes since each job's dataset was last loaded (latest ``done`` end time) and the severity."""
    now = _ts(now)
    latest = (ledger.where(F.col("status") == "done")
              .groupBy("company", F.col("pipeline").alias("dataset"))
              .agg(F.max("ended_at").alias("latest_at")))
    out = jobs.join(latest, ["company", "dataset"], "left")
    delay = minutes_between(F.lit(now), F.col("latest_at"))
    return out.select("job_id", "company", "latest_at", delay.alias("delay_minutes"),
                      freshness_severity(delay, "warn_minutes", "critical_minutes").alias("severity"))


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def evaluate_dumps(jobs: DataFrame, dumps: DataFrame) -> DataFrame:
    """Every dump evaluated for every valid job with a unit on its server (``now`` = the dump's time).

    One row per job and dump. The unit's state is looked up by (dump, unit);
    a unit missing from the dump is CRITICAL, as is a result other than
    ``success``; with no exit time the unit is INFO only while running;
    otherwise the delay since its last exit is graded by the job's thresholds.
    """
    with_unit = jobs.where(~_blank(F.col("unit"))).select(
        "job_id", "company", "server", F.btrim("unit").alias("unit"), "warn_minutes", "critical_minutes")
    checks = with_unit.join(dumps.select("dump_id", "server", "observed_at", unit_states("text").alias("_units")),
                            "server")
    found = F.try_element_at(F.filter("_units", lambda u: u["unit"] == F.col("unit")), F.lit(1))
    rows = checks.select("*", found.alias("_u")).select(
        "*", *[F.col("_u")[c].alias(c) for c in ("result", "exit_status", "exit_at", "active_state")])
    delay = minutes_between(F.col("observed_at"), F.col("exit_at"))
    missing = F.col("result").isNull()
    severity = (F.when(missing | (F.col("result") != "success"), F.lit(CRITICAL))
                .when(F.col("exit_at").isNull(),
                      F.when(F.col("active_state").isin(*RUNNING_STATES), F.lit(INFO)).otherwise(F.lit(CRITICAL)))
                .otherwise(freshness_severity(delay, "warn_minutes", "critical_minutes")))
    computed = ~missing & (F.col("result") == "success") & F.col("exit_at").isNotNull()
    evidence = F.when(missing, F.concat(F.lit("unit "), F.col("unit"), F.lit(" missing from dump"))).otherwise(
        F.concat_ws(" ", F.concat(F.lit("Result="), F.col("result")),
                    F.concat(F.lit("ExecMainStatus="), F.col("exit_status").cast("string")),
                    F.concat(F.lit("ActiveState="), F.col("active_state"))))
    return rows.select(
        "job_id", "company", "server", "dump_id", "observed_at",
        F.when(computed, delay).alias("delay_minutes"), severity.alias("severity"),
        redact(evidence).alias("evidence"),
    )


def first_dumps(dumps: DataFrame) -> DataFrame:
    """One dump of each server and time, the one with the lowest id: later ones of that time are not newer checks."""
    best = dumps.groupBy("server", "observed_at").agg(F.min("dump_id").alias("dump_id"))
    return dumps.join(best.select("server", "dump_id"), ["server", "dump_id"], "left_semi")


def latest_dumps(dumps: DataFrame) -> DataFrame:
    """The latest dump of each server (ties by higher dump id)."""
    best = dumps.groupBy("server").agg(F.max(F.struct("observed_at", "dump_id")).alias("_l"))
    return dumps.join(best.select("server", F.col("_l.dump_id").alias("dump_id")), ["server", "dump_id"], "left_semi")


def job_status(jobs: DataFrame, dumps: DataFrame) -> DataFrame:
    """Status of each valid job with a unit from the latest dump of its server."""
    return evaluate_dumps(jobs, latest_dumps(dumps))


def open_incidents(statuses: DataFrame, jobs: DataFrame, dumps: DataFrame) -> DataFrame:
    """Statuses at WARNING or worse, plus one CRITICAL row per server of a job that gave no dump."""
    inc = statuses.where(F.col("severity").isin(*INCIDENT)).select("job_id", "company", "server", "severity")
    servers = jobs.where(~_blank(F.col("unit"))).select("server").distinct()
    down = servers.join(dumps.select("server").distinct(), "server", "left_anti").select(
        F.concat(F.lit("server:"), F.col("server")).alias("job_id"), F.lit(None).cast("string").alias("company"),
        "server", F.lit(CRITICAL).alias("severity"))
    return inc.unionByName(down)


def incident_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two checks' statuses: alert on new or changed incident severity, recovered when it clears.

    A job that was an incident and was not evaluated now keeps its incident
    silently. ``next_severity`` is the state to keep for the next check.
    """
    prev = previous.where(F.col("severity").isin(*INCIDENT)).select(
        "job_id", "company", F.col("severity").alias("prev_severity"))
    cur = current.select("job_id", "company", F.col("severity").alias("_now"), F.lit(True).alias("_evaluated"))
    both = prev.join(cur, ["company", "job_id"], "full")
    now_inc = F.when(F.col("_now").isin(*INCIDENT), F.col("_now"))
    evaluated = F.coalesce(F.col("_evaluated"), F.lit(False))
    p = F.col("prev_severity")
    change = (F.when(~evaluated, F.lit(SILENT))
              .when(p.isNull(), F.lit(ALERT))
              .when(now_inc.isNull(), F.lit(RECOVERED))
              .when(now_inc != p, F.lit(ALERT)).otherwise(F.lit(SILENT)))
    nxt = F.when(~evaluated, p).otherwise(now_inc)
    out = both.where(p.isNotNull() | now_inc.isNotNull())
    return out.select("job_id", "company", "prev_severity", now_inc.alias("severity"), change.alias("change"),
                      nxt.alias("next_severity"))


def status_digest(statuses: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: worst severity (INFO if none), incident and warning counts, notify flag and actions."""
    agg = statuses.groupBy("company").agg(
        F.max(rank("severity")).alias("_worst"),
        F.count_if(F.col("severity").isin(CRITICAL, SECURITY)).alias("incidents"),
        F.count_if(F.col("severity") == WARNING).alias("warnings"),
    )
    out = companies.select("company").distinct().join(agg, "company", "left")
    worst = F.coalesce(severity_of_rank(F.col("_worst")), F.lit(INFO))
    inc, warn = F.coalesce("incidents", F.lit(0)), F.coalesce("warnings", F.lit(0))
    actions = (F.when(inc > 0, F.array(F.lit("investigate"), F.lit("approve")))
               .when(warn > 0, F.array(F.lit("watch"))).otherwise(F.array().cast("array<string>")))
    return out.select("company", worst.alias("worst"), inc.cast("bigint").alias("incidents"),
                      warn.cast("bigint").alias("warnings"), (worst != INFO).alias("notify"), actions.alias("actions"))


def escalate_persistent(evaluations: DataFrame, checks: int = 6) -> DataFrame:
    """Streak of consecutive WARNING checks per job; CRITICAL once the streak reaches ``checks``.

    Runs are numbered by a running count of non-WARNING checks, so each
    streak is a running count inside its run: two windows over one job's
    checks, no self-join.
    """
    key = ["company", "job_id"]
    order = [F.col("observed_at"), F.col("dump_id")]
    upto = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_warn = F.col("severity") == WARNING
    runs = evaluations.withColumn("_run", F.sum(F.when(is_warn, 0).otherwise(1)).over(upto))
    in_run = Window.partitionBy(*key, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    streak = F.when(is_warn, F.sum(F.when(is_warn, 1).otherwise(0)).over(in_run)).otherwise(0).cast("int")
    out = runs.withColumn("streak", streak)
    effective = F.when(F.col("streak") >= checks, F.lit(CRITICAL)).otherwise(F.col("severity"))
    return out.select("company", "job_id", "observed_at", "severity", "streak", effective.alias("effective"))


def expected_day(jobs: DataFrame, now, utc_offset_hours: float = -5, day_offset: int = 1) -> DataFrame:
    """Per job with a daily schedule ``*-*-* HH:MM:SS``: when its data became due (UTC) and the day it covers.

    The local clock is UTC plus a fixed offset. ``ready_at`` is the latest
    local time at the scheduled hour not after ``now``; the expected day is
    its local date minus ``day_offset``.
    """
    now = _ts(now).astimezone(dt.timezone.utc).replace(tzinfo=None)
    local_now = now + dt.timedelta(hours=utc_offset_hours)
    pattern = r"^\*-\*-\*\s+(\d{2}):(\d{2}):(\d{2})$"
    sched = F.btrim(F.col("schedule"))
    hh, mi, ss = (F.regexp_extract(sched, pattern, i).cast("int") for i in (1, 2, 3))
    ok = sched.rlike(pattern) & (hh < 24) & (mi < 60) & (ss < 60)
    today = F.make_timestamp_ntz(F.lit(local_now.year), F.lit(local_now.month), F.lit(local_now.day), hh, mi, ss)
    local_ready = F.when(today > F.lit(local_now.isoformat()).cast("timestamp_ntz"), today - F.expr("INTERVAL 1 DAY")).otherwise(today)
    local_seconds = F.unix_date(F.to_date(local_ready)).cast("long") * 86400 + hh * 3600 + mi * 60 + ss
    ready_at = F.timestamp_seconds(local_seconds - F.lit(int(utc_offset_hours * 3600)))
    out = jobs.where(ok)
    return out.select("job_id", "company", ready_at.alias("ready_at"),
                      F.date_sub(F.to_date(local_ready), day_offset).alias("expected_day"))


def destination_verdict(fact: DataFrame, day) -> DataFrame:
    """Whether each company's expected day landed with real measures and enough rows.

    CRITICAL when the day has no rows or no non-zero measure; WARNING when
    rows fall under half the company's smallest earlier daily count; else INFO.
    """
    d = F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day)))
    daily = fact.groupBy("company", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.coalesce(F.col("qty_sold"), F.lit(0)) != 0) | (F.coalesce(F.col("revenue"), F.lit(0)) != 0))
        .alias("nz"))
    agg = daily.groupBy("company").agg(
        F.coalesce(F.max(F.when(F.col("day") == d, F.col("n"))), F.lit(0)).alias("rows"),
        F.coalesce(F.max(F.when(F.col("day") == d, F.col("nz"))), F.lit(False)).alias("nonzero"),
        (F.min(F.when(F.col("day") < d, F.col("n"))) / 2.0).alias("floor"),
    )
    verdict = (F.when((F.col("rows") == 0) | ~F.col("nonzero"), F.lit(CRITICAL))
               .when(F.col("floor").isNotNull() & (F.col("rows") < F.col("floor")), F.lit(WARNING))
               .otherwise(F.lit(INFO)))
    return agg.select("company", F.col("rows").cast("bigint").alias("rows"), "nonzero",
                      F.col("floor").cast("double").alias("floor"), verdict.alias("verdict"))
