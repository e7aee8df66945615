"""Progress and restart reports of the trade backfill job's batch log.

The log has one row per written batch. A job that stopped on an error was
restarted and redid that day from batch 0, so a day can hold an error row and
a second set of batches; the batches written before the failure stay in the
table and are written again by the redo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ticklake.functions.timecols import add_seconds

OK, ERROR = "ok", "error"


def backfill_progress(batches: DataFrame) -> DataFrame:
    """Rows, seconds, cumulative rows and rows/s per job and day."""
    ok = F.col("status") == F.lit(OK)
    d = batches.groupBy("job_id", "event_date").agg(
        F.sum(F.when(ok, F.col("rows_written")).otherwise(F.lit(0))).cast("long").alias("rows"),
        F.sum("seconds").alias("seconds"),
        F.count(F.when(ok, F.lit(1))).alias("batches"),
        F.count(F.when(F.col("status") == F.lit(ERROR), F.lit(1))).alias("errors"))
    w = Window.partitionBy("job_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select("job_id", "event_date", "rows", "seconds", F.sum("rows").over(w).cast("long").alias("cum_rows"),
                    F.when(F.col("seconds") != F.lit(0.0), F.col("rows") / F.col("seconds")).alias("rows_per_s"),
                    "batches", "errors")


BACKFILL_PROGRESS_SQL = """
WITH d AS (SELECT job_id, event_date, sum(CASE WHEN status = 'ok' THEN rows_written ELSE 0 END)::BIGINT AS rows,
                  sum(seconds) AS seconds, count(CASE WHEN status = 'ok' THEN 1 END) AS batches,
                  count(CASE WHEN status = 'error' THEN 1 END) AS errors
           FROM backfill_batches GROUP BY 1, 2)
SELECT job_id, event_date, rows, seconds,
       (sum(rows) OVER (PARTITION BY job_id ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cum_rows,
       CASE WHEN seconds <> 0 THEN rows / seconds END AS rows_per_s, batches, errors
FROM d
"""


def backfill_restarts(batches: DataFrame) -> DataFrame:
    """Failed batches, when the job resumed, rows written before the failure and whether the day was redone."""
    ok = F.col("status") == F.lit(OK)
    us = F.unix_micros("started_at")
    day = Window.partitionBy("job_id", "event_date").orderBy(us)
    job = Window.partitionBy("job_id").orderBy("started_at", "event_date", "batch_no")
    b = batches.select(
        "*",
        F.coalesce(F.sum(F.when(ok, F.col("rows_written"))).over(day.rangeBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.max(ok & (F.col("batch_no") == F.lit(0))).over(day.rangeBetween(1, Window.unboundedFollowing)),
                   F.lit(False)).alias("redone"),
        F.lead("started_at").over(job).alias("resumed_at"))
    return b.where(F.col("status") == F.lit(ERROR)).select(
        "job_id", "event_date", "batch_no", F.regexp_replace("error", r"^\s+|\s+$", "").alias("error"),
        add_seconds("started_at", "seconds").alias("failed_at"), "resumed_at", "rows_before", "redone")


BACKFILL_RESTARTS_SQL = """
WITH b AS (SELECT *,
                  lead(started_at) OVER (PARTITION BY job_id ORDER BY started_at, event_date, batch_no) AS resumed_at
           FROM backfill_batches)
SELECT e.job_id, e.event_date, e.batch_no, trim(e.error, E' \\t\\n\\r\\f\\v') AS error,
       e.started_at + to_microseconds(CAST(round(e.seconds * 1e6) AS BIGINT)) AS failed_at, e.resumed_at,
       coalesce((SELECT sum(o.rows_written) FROM backfill_batches o WHERE o.job_id = e.job_id
                 AND o.event_date = e.event_date AND o.status = 'ok' AND o.started_at < e.started_at), 0)::BIGINT AS rows_before,
       coalesce((SELECT bool_or(o.batch_no = 0) FROM backfill_batches o WHERE o.job_id = e.job_id
                 AND o.event_date = e.event_date AND o.status = 'ok' AND o.started_at > e.started_at), false) AS redone
FROM b e WHERE e.status = 'error'
"""
