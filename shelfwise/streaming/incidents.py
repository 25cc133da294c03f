"""Streaming incident alerts: a change row whenever a job's incident state appears, changes or clears.

Each arriving service dump is evaluated for every valid job of its server
(a stream-static join with the catalogue). Per job, a small state holds the
last evaluation seen and the open incident severity; ``applyInPandasWithState``
walks the job's new evaluations in time order and emits only transitions.
The state store commits with the batch, after the file sink has written
the batch's rows, so a failed batch is replayed without losing or doubling
a change. Open incidents never expire (no state timeout).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shelfwise.operators.monitor import ALERT, INCIDENT, RECOVERED, evaluate_dumps, valid_jobs

CHANGE_SCHEMA = "job_id string, company string, observed_at timestamp, severity string, change string"
STATE_SCHEMA = "last_micros long, incident string"


def _transitions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Change rows of one job's new evaluations, with column operations over the batch's rows.

    Rows at or before the time of the last evaluation in the state are skipped, and of
    several dumps of one time only the lowest counts. A row is a change when its
    incident severity (NULL when not an incident) differs from the previous
    row's, the first row comparing with the incident held in the state.
    """
    company, job_id = key
    if state.exists:
        last_micros, incident = state.get
        incident = incident or None
    else:
        last_micros, incident = None, None
    frame = pd.concat(list(batches), ignore_index=True).sort_values(["observed_at", "dump_id"], kind="stable")
    micros = (frame["observed_at"] - pd.Timestamp(0)) // pd.Timedelta(microseconds=1)
    keep = ~micros.duplicated(keep="first")
    if last_micros is not None:
        keep &= micros > last_micros
    frame, micros = frame[keep], micros[keep]
    if frame.empty:
        return
    now = frame["severity"].where(frame["severity"].isin(INCIDENT)).fillna("")
    prev = now.shift(1, fill_value=incident or "")
    changed = now != prev
    state.update((int(micros.iloc[-1]), now.iloc[-1]))
    if changed.any():
        rows = frame[changed]
        yield pd.DataFrame({
            "job_id": job_id, "company": company, "observed_at": rows["observed_at"].to_numpy(),
            "severity": rows["severity"].to_numpy(),
            "change": (now[changed] != "").map({True: ALERT, False: RECOVERED}).to_numpy(),
        })


def incident_stream(evaluations: DataFrame) -> DataFrame:
    """Transitions of a streaming table of evaluations, keyed by company and job."""
    return (evaluations.select("company", "job_id", "dump_id", "observed_at", "severity")
            .groupBy("company", "job_id")
            .applyInPandasWithState(_transitions, CHANGE_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def incident_transitions(evaluations: DataFrame) -> DataFrame:
    """The same transitions computed in batch over a whole table of evaluations (one window per job)."""
    w = Window.partitionBy("company", "job_id").orderBy("observed_at")
    evaluations = evaluations.groupBy("company", "job_id", "observed_at").agg(F.min_by("severity", "dump_id").alias("severity"))
    inc = F.when(F.col("severity").isin(*INCIDENT), F.col("severity"))
    rows = evaluations.withColumn("_inc", inc).withColumn("_prev", F.lag("_inc").over(w))
    changed = ~F.coalesce(F.col("_inc"), F.lit("")).eqNullSafe(F.coalesce(F.col("_prev"), F.lit("")))
    return rows.where(changed).select(
        "job_id", "company", "observed_at", "severity",
        F.when(F.col("_inc").isNotNull(), F.lit(ALERT)).otherwise(F.lit(RECOVERED)).alias("change"))


def start_incidents(spark: SparkSession, landing_path: str, dump_schema: StructType, job_rules: DataFrame,
                    out_path: str, checkpoint_path: str, max_files_per_batch: int = 1,
                    available_now: bool = True) -> StreamingQuery:
    """Start the alert stream over dump files landing in ``landing_path``, writing change rows to ``out_path``."""
    dumps = spark.readStream.schema(dump_schema).option("maxFilesPerTrigger", max_files_per_batch).parquet(landing_path)
    # A few dumps already make a row for every job of their servers, so they are dealt over all tasks first.
    changes = incident_stream(evaluate_dumps(valid_jobs(job_rules), dumps.repartition("dump_id")))
    writer = (changes.writeStream.format("parquet").outputMode("append").option("path", out_path)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
