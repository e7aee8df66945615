"""The trade query benchmark: run the twelve queries on a table chosen by name.

Each query result is written to its own Parquet folder, and every execution
is logged with the run-log schema (``run_id, table_name, query_id, name,
repeat, seconds, result_rows, started_at``) that the run-log reports read.
A failed query is logged with ``ERROR: `` and the message, and still carries
its duration.

With ``share_daily`` the daily aggregate is computed once and kept in
Spark's cache for the queries that need it, so the table is scanned four
times instead of twelve. The loop is over the twelve queries, not over data:
every query is a distributed job.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ticklake.operators import trade_queries as tq
from ticklake.operators.daily import daily_symbol_stats
from ticklake.operators.runlog import write_run_report
from ticklake.sources.tables import read_trades

RUN_LOG_SCHEMA = ("run_id bigint, table_name string, query_id int, name string, repeat int, "
                  "seconds double, result_rows string, started_at timestamp")


def run_suite(spark: SparkSession, source: str, out_dir: str, run_id: int = 1, repeats: int = 1,
              only: Iterable[int] | None = None, share_daily: bool = True) -> DataFrame:
    """Run the benchmark queries against ``source`` and return the run log.

    Results go to ``<out_dir>/q<id>/repeat=<n>``; the log and session totals
    are written as CSV under ``<out_dir>/report``. Nothing under ``out_dir``
    may exist yet; the suite never replaces earlier output.
    """
    wanted = set(only) if only is not None else None
    trades = read_trades(spark, source)
    daily = daily_symbol_stats(trades).persist() if share_daily else None
    log = []
    try:
        for repeat in range(1, repeats + 1):
            for query_id, name, fn in tq.SUITE:
                if wanted is not None and query_id not in wanted:
                    continue
                started = dt.datetime.now(dt.timezone.utc)
                t0 = time.perf_counter()
                try:
                    kwargs = {"daily": daily} if daily is not None and query_id in tq.USES_DAILY else {}
                    result = fn(trades, **kwargs)
                    seen = Observation(f"q{query_id}_{repeat}")
                    result.observe(seen, F.count(F.lit(1)).alias("rows")) \
                        .write.parquet(f"{out_dir}/q{query_id}/repeat={repeat}")
                    outcome = str(seen.get["rows"])
                except Exception as exc:
                    outcome = "ERROR: " + str(exc)
                log.append((run_id, source, query_id, name, repeat, time.perf_counter() - t0, outcome,
                            started))
    finally:
        if daily is not None:
            daily.unpersist()
    runs = spark.createDataFrame(log, RUN_LOG_SCHEMA)
    write_run_report(runs, f"{out_dir}/report")
    return runs
