"""Latency and throughput summaries over the query benchmark's run log.

A run log has one row per executed query (``run_id`` is a benchmark
session). Exactly repeated log rows count once. Failed executions carry a
duration and count in every time and rate, since they used that time;
``include_failed=False`` leaves them out of the latency summary.

Percentiles interpolate linearly at rank (n-1)*p and are exact. No task holds
all durations of a query, however long its log.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.operators.quantiles import exact_percentiles

ERROR_PREFIX = "ERROR:"


def failed() -> Column:
    """True when the logged result is an error message instead of a row count."""
    return F.col("result_rows").startswith(F.lit(ERROR_PREFIX))


def wall_seconds() -> Column:
    """First start to last finish in seconds, computed in microseconds for precision."""
    start_us = F.unix_micros("started_at").cast("double")
    end_us = start_us + F.col("seconds") * F.lit(1e6)
    return (F.max(end_us) - F.min(start_us)) / F.lit(1e6)


def query_run_report(runs: DataFrame) -> DataFrame:
    """Executions, successes, failures, wall time, summed and mean time, queries/s per session."""
    r = runs.distinct()
    out = r.groupBy("run_id").agg(
        F.max("table_name").alias("table_name"),
        F.count(F.lit(1)).alias("executions"),
        F.count(F.when(failed(), F.lit(1))).alias("failures"),
        wall_seconds().alias("wall_s"),
        F.sum("seconds").alias("summed_s"))
    return out.select(
        "run_id", "table_name", "executions", (F.col("executions") - F.col("failures")).alias("successes"),
        "failures", "wall_s", "summed_s", (F.col("summed_s") / F.col("executions")).alias("mean_s"),
        F.when(F.col("wall_s") != F.lit(0.0), F.col("executions") / F.col("wall_s")).alias("queries_per_s"))


QUERY_RUN_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM query_runs),
     a AS (SELECT run_id, max(table_name) AS table_name, count(*) AS executions,
                  count(CASE WHEN starts_with(result_rows, 'ERROR:') THEN 1 END) AS failures,
                  (max(epoch_us(started_at) + seconds * 1e6) - min(epoch_us(started_at))) / 1e6 AS wall_s, sum(seconds) AS summed_s
           FROM r GROUP BY run_id)
SELECT run_id, table_name, executions, executions - failures AS successes, failures, wall_s, summed_s,
       summed_s / executions AS mean_s, CASE WHEN wall_s <> 0 THEN executions / wall_s END AS queries_per_s
FROM a
"""


def workload_summary(runs: DataFrame, include_failed: bool = True) -> DataFrame:
    """One row over the whole log: executions, successes, failures, wall, summed and mean time, queries/s.

    Wall time is the sum of the sessions' own, so idle time between them does not count.
    """
    r = runs.distinct()
    if not include_failed:
        r = r.where(~failed())
    sessions = r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count(F.when(failed(), F.lit(1))).alias("failures"),
        wall_seconds().alias("wall_s"),
        F.sum("seconds").alias("summed_s"))
    out = sessions.agg(F.coalesce(F.sum("executions"), F.lit(0)).alias("executions"),
                       F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"),
                       F.sum("wall_s").alias("wall_s"), F.sum("summed_s").alias("summed_s"))
    return out.select(
        "executions", (F.col("executions") - F.col("failures")).alias("successes"), "failures", "wall_s",
        "summed_s", F.when(F.col("executions") > 0, F.col("summed_s") / F.col("executions")).alias("mean_s"),
        F.when(F.col("wall_s") != F.lit(0.0), F.col("executions") / F.col("wall_s")).alias("queries_per_s"))


WORKLOAD_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM query_runs),
     s AS (SELECT count(*) AS executions, count(CASE WHEN starts_with(result_rows, 'ERROR:') THEN 1 END) AS failures,
                  (max(epoch_us(started_at) + seconds * 1e6) - min(epoch_us(started_at))) / 1e6 AS wall_s,
                  sum(seconds) AS summed_s FROM r GROUP BY run_id),
     a AS (SELECT sum(executions) AS executions, sum(failures) AS failures, sum(wall_s) AS wall_s, sum(summed_s) AS summed_s FROM s)
SELECT executions, executions - failures AS successes, failures, wall_s, summed_s, summed_s / executions AS mean_s,
       CASE WHEN wall_s <> 0 THEN executions / wall_s END AS queries_per_s
FROM a
"""


def write_run_report(runs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the detail log and the per-session totals as UTF-8 CSV datasets.

    ``<path>/detail`` has the header ``id,name,repeat,seconds,result_rows``;
    ``<path>/totals`` holds ``query_run_report``. By default neither may
    exist yet; pass ``mode="overwrite"`` to replace them.
    """
    detail = runs.distinct().select(F.col("query_id").alias("id"), "name", "repeat", "seconds", "result_rows")
    detail.write.mode(mode).option("header", True).option("encoding", "UTF-8").csv(f"{path}/detail")
    query_run_report(runs).write.mode(mode).option("header", True) \
        .option("encoding", "UTF-8").csv(f"{path}/totals")


def duration_percentiles(runs: DataFrame, column: str = "seconds", ps: Iterable[float] = (50, 95, 99)) -> DataFrame:
    """Exact interpolated percentiles (given in percent) of a duration per query."""
    ps = list(ps)
    names = [f"p{p:g}" for p in ps]
    rows = runs.distinct().select("query_id", column)
    return exact_percentiles(rows, ["query_id"], column, [p / 100.0 for p in ps], names, store=True).select("query_id", "n", *names)


DURATION_PERCENTILES_SQL = """
SELECT query_id, count(*) AS n, quantile_cont(seconds, 0.5) AS p50, quantile_cont(seconds, 0.95) AS p95,
       quantile_cont(seconds, 0.99) AS p99
FROM (SELECT DISTINCT * FROM query_runs) GROUP BY query_id
"""


def latency_summary(runs: DataFrame, only: Iterable[int] | None = None,
                    include_failed: bool = True) -> DataFrame:
    """Min, mean, p50, p95, p99, max and count of durations per query."""
    r = runs.distinct()
    if only is not None:
        r = r.where(F.col("query_id").isin(list(only)))
    if not include_failed:
        r = r.where(~failed())
    out = exact_percentiles(
        r.select("query_id", "name", "seconds"), ["query_id", "name"], "seconds", [0.5, 0.95, 0.99], ["p50_s", "p95_s", "p99_s"],
        extra_aggs=[F.min("seconds").alias("min_s"), F.avg("seconds").alias("avg_s"), F.max("seconds").alias("max_s"),
                    F.count(F.lit(1)).alias("runs")], store=True)
    return out.select("query_id", "name", "min_s", "avg_s", "p50_s", "p95_s", "p99_s", "max_s", "runs")


LATENCY_SUMMARY_SQL = """
SELECT query_id, name, min(seconds) AS min_s, avg(seconds) AS avg_s, quantile_cont(seconds, 0.5) AS p50_s,
       quantile_cont(seconds, 0.95) AS p95_s, quantile_cont(seconds, 0.99) AS p99_s, max(seconds) AS max_s,
       count(*) AS runs
FROM (SELECT DISTINCT * FROM query_runs) GROUP BY query_id, name
"""


LATENCY_SUMMARY_SUCCESSES_SQL = """
SELECT query_id, name, min(seconds) AS min_s, avg(seconds) AS avg_s, quantile_cont(seconds, 0.5) AS p50_s,
       quantile_cont(seconds, 0.95) AS p95_s, quantile_cont(seconds, 0.99) AS p99_s, max(seconds) AS max_s,
       count(*) AS runs
FROM (SELECT DISTINCT * FROM query_runs) WHERE NOT starts_with(result_rows, 'ERROR:') GROUP BY query_id, name
"""


def query_error_summary(runs: DataFrame) -> DataFrame:
    """Failed executions grouped by query and error text, with sessions and first/last time."""
    prefix = ERROR_PREFIX + " "
    r = runs.distinct().where(F.col("result_rows").startswith(F.lit(prefix)))
    r = r.withColumn("error", F.expr(f"substring(result_rows, {len(prefix) + 1})"))
    return r.groupBy("query_id", "error").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("run_id").alias("sessions"),
        F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"))


QUERY_ERROR_SUMMARY_SQL = """
SELECT query_id, substr(result_rows, 8) AS error, count(*) AS failures, count(DISTINCT run_id) AS sessions,
       min(started_at) AS first_at, max(started_at) AS last_at
FROM (SELECT DISTINCT * FROM query_runs) WHERE starts_with(result_rows, 'ERROR: ') GROUP BY 1, 2
"""


def latency_regression(runs: DataFrame) -> DataFrame:
    """Each session's median duration per query against the previous session on the same table.

    The previous session is the latest one that started strictly earlier on
    the same table and ran the query, ties on start going to the larger
    run_id: a ``max_by`` over a range frame ending one microsecond before.
    """
    r = runs.distinct()
    start = r.groupBy("run_id").agg(F.min("started_at").alias("_start"))
    session = ["table_name", "query_id", "run_id"]
    med = exact_percentiles(r.select(*session, "seconds"), session, "seconds", [0.5], ["p50_s"], store=True).drop("n")
    j = med.join(start, "run_id").withColumn("_us", F.unix_micros("_start"))
    w = Window.partitionBy("table_name", "query_id").orderBy("_us") \
        .rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max_by(F.struct("run_id", "p50_s"), F.struct("_us", "run_id")).over(w)
    out = j.withColumn("_prev", prev).select(
        "table_name", "query_id", "run_id", "p50_s",
        F.col("_prev.run_id").alias("prev_run_id"), F.col("_prev.p50_s").alias("prev_p50_s"))
    return out.withColumn("change", F.when(F.col("prev_p50_s") != F.lit(0.0),
                                           F.col("p50_s") / F.col("prev_p50_s") - F.lit(1.0)))


LATENCY_REGRESSION_SQL = """
WITH r AS (SELECT DISTINCT * FROM query_runs),
     s AS (SELECT run_id, min(started_at) AS st FROM r GROUP BY run_id),
     m AS (SELECT table_name, query_id, run_id, quantile_cont(seconds, 0.5) AS p50_s FROM r GROUP BY 1, 2, 3),
     j AS (SELECT m.*, s.st FROM m JOIN s USING (run_id)),
     p AS (SELECT a.table_name, a.query_id, a.run_id, a.p50_s,
                  arg_max(b.run_id, (b.st, b.run_id)) AS prev_run_id, arg_max(b.p50_s, (b.st, b.run_id)) AS prev_p50_s
           FROM j a LEFT JOIN j b ON a.table_name = b.table_name AND a.query_id = b.query_id AND b.st < a.st
           GROUP BY 1, 2, 3, 4)
SELECT table_name, query_id, run_id, p50_s, prev_run_id, prev_p50_s,
       CASE WHEN prev_p50_s <> 0 THEN p50_s / prev_p50_s - 1 END AS change FROM p
"""


def slowest_runs(runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` slowest executions; a distributed top-k, no global sort."""
    r = runs.distinct().select("run_id", "query_id", "name", "repeat", "seconds", failed().alias("failed"))
    return r.orderBy(F.desc("seconds"), "run_id", "query_id", "repeat").limit(k)


SLOWEST_RUNS_SQL = """
SELECT run_id, query_id, name, "repeat", seconds, starts_with(result_rows, 'ERROR:') AS failed
FROM (SELECT DISTINCT * FROM query_runs) ORDER BY seconds DESC, run_id, query_id, "repeat" LIMIT 20
"""
