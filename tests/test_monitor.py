"""Monitoring: thresholds, dump parsing, job states, incident changes, digest, masking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.redact import MASK, redact
from shelfwise.operators import monitor
from shelfwise.streaming.incidents import incident_transitions

RULES_DDL = ("job_id string, name string, server string, company string, schedule string, unit string,"
             " freshness struct<warn_minutes:string,critical_minutes:string>, dataset string")


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULES_DDL)


def test_freshness_thresholds_are_inclusive(spark):
    df = spark.createDataFrame([(10.0,), (60.0,), (75.0,), (200.0,), (None,)], "d double")
    got = [r[0] for r in df.select(monitor.freshness_severity("d", F.lit(60.0), F.lit(120.0))).collect()]
    assert got == ["INFO", "WARNING", "WARNING", "CRITICAL", "CRITICAL"]


def test_catalogue_rules(spark):
    rows = [
        ("a", None, "srv", "C", None, "etl-a.service", ("60", "120"), "sales"),
        ("", None, "srv", "C", None, None, ("60", "120"), "sales"),
        ("b", " ", None, None, None, None, ("300", "100"), "sales"),
        ("c", None, "srv", "C", None, None, ("una hora", "120"), "sales"),
        ("d", None, "srv", "C", None, None, None, "sales"),
        ("a", None, "srv2", "C", None, None, ("1", "2"), "sales"),
    ]
    got = {(r.job_id, r.server): (r.name, r.errors, r.valid)
           for r in monitor.validate_job_rules(_rules(spark, rows)).collect()}
    assert got[("a", "srv")] == ("a", ["duplicate_id"], False)
    assert got[("", "srv")][1] == ["missing_id"]
    assert got[("b", None)][1] == ["missing_company", "missing_server", "warn_above_critical"]
    assert got[("c", "srv")][1] == ["bad_threshold"]
    assert got[("d", "srv")][1] == ["bad_threshold"]


# Service dumps below are made up for the test.
DUMP = (
    "Id=ok.service\nResult=success\nExecMainStatus=3\nExecMainExitTimestamp=Mon 2026-07-06 07:56:59 -05\n"
    "ActiveState=inactive\n\n"
    "Id=bad.service\nResult=exit-code\nExecMainStatus=x\nExecMainExitTimestamp=n/a\nActiveState=failed\n\n"
    "Result=success\n\n"
    "Id=run.service\nResult=success\nResult=\nExecMainExitTimestamp=\nActiveState=activating\n\n"
    "Id=zone.service\nResult=success\nExecMainExitTimestamp=Mon 2026-07-06 07:56:59 COT\nActiveState=inactive"
)


def _dumps(spark, text=DUMP, when=dt.datetime(2026, 7, 6, 13, 26, 59)):
    return spark.createDataFrame([(1, "srv", when, text)], "dump_id long, server string, observed_at timestamp, text string")


def test_parse_unit_states(spark):
    got = {r.unit: r for r in monitor.parse_unit_states(_dumps(spark)).collect()}
    assert set(got) == {"ok.service", "bad.service", "run.service", "zone.service"}
    assert got["ok.service"].exit_at == dt.datetime(2026, 7, 6, 12, 56, 59)
    assert got["ok.service"].exit_status == 3
    assert got["bad.service"].exit_status is None and got["bad.service"].exit_at is None
    assert got["run.service"].result == "unknown"
    assert got["zone.service"].exit_at is None


def test_job_status_cases(spark):
    jobs = monitor.valid_jobs(_rules(spark, [
        ("ok", None, "srv", "C", None, "ok.service", ("1500", "1560"), "sales"),
        ("late", None, "srv", "C", None, "ok.service", ("10", "20"), "sales"),
        ("bad", None, "srv", "C", None, "bad.service", ("1500", "1560"), "sales"),
        ("run", None, "srv", "C", None, "run.service", ("1500", "1560"), "sales"),
        ("gone", None, "srv", "C", None, "missing.service", ("1500", "1560"), "sales"),
        ("nounit", None, "srv", "C", None, " ", ("1500", "1560"), "sales"),
    ]))
    got = {r.job_id: r.severity for r in monitor.job_status(jobs, _dumps(spark)).collect()}
    assert got == {"ok": "INFO", "late": "CRITICAL", "bad": "CRITICAL", "run": "CRITICAL", "gone": "CRITICAL"}


def test_incident_changes(spark):
    ddl = "job_id string, company string, severity string"
    prev = spark.createDataFrame([("a", "C", "CRITICAL"), ("b", "C", "WARNING"), ("c", "C", "CRITICAL"),
                                  ("d", "C", "WARNING")], ddl)
    cur = spark.createDataFrame([("a", "C", "CRITICAL"), ("b", "C", "CRITICAL"), ("c", "C", "INFO"),
                                 ("e", "C", "WARNING")], ddl)
    got = {r.job_id: (r.change, r.next_severity) for r in monitor.incident_changes(prev, cur).collect()}
    assert got == {"a": ("silent", "CRITICAL"), "b": ("alert", "CRITICAL"), "c": ("recovered", None),
                   "d": ("silent", "WARNING"), "e": ("alert", "WARNING")}


def test_digest_ranks_by_order_not_text(spark):
    statuses = spark.createDataFrame([("C1", "SECURITY"), ("C1", "CRITICAL"), ("C2", "WARNING")],
                                     "company string, severity string")
    companies = spark.createDataFrame([("C1",), ("C2",), ("C3",)], "company string")
    got = {r.company: (r.worst, r.incidents, r.warnings, r.notify, r.actions)
           for r in monitor.status_digest(statuses, companies).collect()}
    assert got == {"C1": ("SECURITY", 2, 0, True, ["investigate", "approve"]),
                   "C2": ("WARNING", 0, 1, True, ["watch"]), "C3": ("INFO", 0, 0, False, [])}


def test_escalation_after_six_warnings(spark):
    base = dt.datetime(2026, 1, 1)
    sev = ["WARNING"] * 7 + ["INFO", "WARNING"]
    rows = [("C", "j", i, base + dt.timedelta(hours=i), s) for i, s in enumerate(sev)]
    ev = spark.createDataFrame(rows, "company string, job_id string, dump_id long, observed_at timestamp, severity string")
    got = [(r.streak, r.effective) for r in monitor.escalate_persistent(ev).orderBy("observed_at").collect()]
    assert got == [(1, "WARNING"), (2, "WARNING"), (3, "WARNING"), (4, "WARNING"), (5, "WARNING"),
                   (6, "CRITICAL"), (7, "CRITICAL"), (0, "INFO"), (1, "WARNING")]


def test_transitions_none_before_first(spark):
    base = dt.datetime(2026, 1, 1)
    sev = ["INFO", "WARNING", "WARNING", "CRITICAL", "INFO", "INFO"]
    rows = [("C", "j", i, base + dt.timedelta(hours=i), s) for i, s in enumerate(sev)]
    ev = spark.createDataFrame(rows, "company string, job_id string, dump_id long, observed_at timestamp, severity string")
    got = [(r.severity, r.change) for r in incident_transitions(ev).orderBy("observed_at").collect()]
    assert got == [("WARNING", "alert"), ("CRITICAL", "alert"), ("INFO", "recovered")]


def test_redaction(spark):
    # Every secret below is made up for the test, built from repeated characters.
    bot = "1" * 9 + ":" + "A" * 35
    key = "sk-" + "b" * 24
    text = [
        ("",), (None,), ("nothing secret here",),
        (f"token {bot} ready",),
        (f"using {key} now",),
        ("postgres://etl_user:" + "p" * 12 + "@db:5432/x",),
        ("DB_PASSWORD=" + "q" * 10 + " next",),
        ('api-key: "' + "r" * 10 + '", more',),
    ]
    got = [r[0] for r in spark.createDataFrame(text, "t string").select(redact("t")).collect()]
    assert got[:3] == ["", None, "nothing secret here"]
    assert got[3] == f"token {MASK} ready"
    assert got[4] == f"using {MASK} now"
    assert got[5] == f"postgres://etl_user:{MASK}@db:5432/x"
    assert got[6] == f"DB_PASSWORD={MASK} next"
    assert got[7] == f'api-key: "{MASK}", more'


class _State:
    """A stand-in for the stream's per-job state, holding one tuple."""

    def __init__(self, value=None):
        self.value = value

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_transitions_skip_seen_and_repeated_evaluations():
    import pandas as pd

    from shelfwise.streaming.incidents import _transitions

    t = pd.Timestamp("2026-01-05 10:00:00")
    micros = (t - pd.Timestamp(0)) // pd.Timedelta(microseconds=1)
    state = _State((int(micros), "CRITICAL"))
    batch = pd.DataFrame({
        "observed_at": [t - pd.Timedelta(minutes=5), t, t + pd.Timedelta(minutes=5),
                        t + pd.Timedelta(minutes=5), t + pd.Timedelta(minutes=10), t + pd.Timedelta(minutes=10)],
        "dump_id": [4, 6, 6, 6, 7, 8],
        "severity": ["INFO", "WARNING", "INFO", "INFO", "WARNING", "CRITICAL"],
    })
    out = pd.concat(list(_transitions(("c", "job"), iter([batch.iloc[3:], batch.iloc[:3]]), state)))
    assert list(zip(out["severity"], out["change"])) == [("INFO", "recovered"), ("WARNING", "alert")]
    assert state.get == (int(micros) + 10 * 60 * 1_000_000, "WARNING")
    # Replaying the same rows changes nothing.
    assert list(_transitions(("c", "job"), iter([batch]), state)) == []
