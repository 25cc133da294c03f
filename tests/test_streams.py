"""Both streams against their batch forms, over small landings that the tests write."""

from __future__ import annotations

import datetime as dt

from compare import assert_same
from pyspark.sql import functions as F

from shelfwise.operators import monitor
from shelfwise.sources.tables import Tables
from shelfwise.streaming import incidents


def test_streamed_incidents_equal_batch_transitions(spark, sf001, scratch):
    t = Tables(spark, sf001)
    for part in range(2):  # the second half arrives after a stop and a restart from the checkpoint
        half = t.unit_dumps.where((F.col("observed_at") >= F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))) == F.lit(bool(part)))
        half.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        incidents.start_incidents(spark, f"{scratch}/landing", t.unit_dumps.schema, t.job_rules, f"{scratch}/out", f"{scratch}/check").awaitTermination()
    got = spark.read.schema(incidents.CHANGE_SCHEMA).parquet(f"{scratch}/out")
    wanted = incidents.incident_transitions(monitor.evaluate_dumps(monitor.valid_jobs(t.job_rules), t.unit_dumps))
    assert wanted.count() > 0
    assert_same(got.select(wanted.columns), [r.asDict() for r in wanted.collect()])
