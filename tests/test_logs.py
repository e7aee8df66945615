"""Run-log, load-log and backfill reports against DuckDB and hand-computed cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ticklake.operators import backfill, loads, runlog
from ticklake.plans import jobs
from tests.compare import assert_matches_sql
from tests.conftest import data_dir, duck_for

CASES = [
    (jobs.query_run_report, runlog.QUERY_RUN_REPORT_SQL),
    (jobs.duration_percentiles, runlog.DURATION_PERCENTILES_SQL),
    (jobs.latency_summary, runlog.LATENCY_SUMMARY_SQL),
    (jobs.query_error_summary, runlog.QUERY_ERROR_SUMMARY_SQL),
    (jobs.latency_regression, runlog.LATENCY_REGRESSION_SQL),
    (jobs.slowest_runs, runlog.SLOWEST_RUNS_SQL),
    (jobs.load_attempt_outcomes, loads.LOAD_ATTEMPT_OUTCOMES_SQL),
    (jobs.load_failure_reasons, loads.LOAD_FAILURE_REASONS_SQL),
    (jobs.load_run_report, loads.LOAD_RUN_REPORT_SQL),
    (jobs.load_label_check, loads.LOAD_LABEL_CHECK_SQL),
    (jobs.load_day_coverage, loads.LOAD_DAY_COVERAGE_SQL),
    (jobs.backfill_progress, backfill.BACKFILL_PROGRESS_SQL),
    (jobs.backfill_restarts, backfill.BACKFILL_RESTARTS_SQL),
    (jobs.workload_summary, runlog.WORKLOAD_SUMMARY_SQL),
    (jobs.load_concurrency_summary, loads.LOAD_CONCURRENCY_SUMMARY_SQL),
    (jobs.latency_summary_successes, runlog.LATENCY_SUMMARY_SUCCESSES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), duck_for(folder), sql, rel=1e-9, abs_tol=1e-9)


def _runs(spark, seconds, failures):
    # Made-up run log for the test.
    start = dt.datetime(2025, 1, 1)
    rows = [(1, "t", 1, "q1", i + 1, s, ("ERROR: boom" if i in failures else "10"), start)
            for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "run_id long, table_name string, query_id int, name string, "
                                       "repeat int, seconds double, result_rows string, started_at timestamp")


def test_latency_summary_hand_values(spark):
    runs = _runs(spark, [1.0, 2.0, 3.0, 10.0], failures={3})
    r = runlog.latency_summary(runs).collect()[0]
    assert (r.min_s, r.avg_s, r.p50_s, r.max_s, r.runs) == (1.0, 4.0, 2.5, 10.0, 4)
    assert r.p95_s == pytest.approx(8.95) and r.p99_s == pytest.approx(9.79)
    r = runlog.latency_summary(runs, include_failed=False).collect()[0]
    assert (r.avg_s, r.runs) == (2.0, 3)


def test_load_run_report_hand_values(spark):
    # Made-up loader log for the test.
    start = dt.datetime(2025, 1, 1)
    ok = '{"Status": "Success", "NumberLoadedRows": 5}'
    rows = [("a_1_2025-01-01_0000000a", 1, dt.date(2025, 1, 1), 3, start, 2.0, 200, ok, 10 ** 9),
            ("a_1_2025-01-02_0000000b", 1, dt.date(2025, 1, 2), 3, start, 4.0, 200, ok, 10 ** 9),
            ("a_1_2025-01-03_0000000c", 1, dt.date(2025, 1, 3), 3, start, 5.0, 500, '{"status":"Fail"}', 10 ** 9)]
    attempts = spark.createDataFrame(rows, "label string, request_id long, event_date date, concurrency int, "
                                           "started_at timestamp, seconds double, http_status int, reply string, "
                                           "file_bytes long")
    r = loads.load_run_report(attempts).collect()[0]
    assert (r.successes, r.failures, r.total_gb, r.wall_s) == (2, 1, 2.0, 5.0)
    assert r.gb_per_s == pytest.approx(0.4) and r.gb_per_min == pytest.approx(24.0)


def test_write_run_report(spark):
    folder = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runlog.write_run_report(spark.read.parquet(os.path.join(folder, "query_runs.parquet")), out)
    detail = spark.read.option("header", True).csv(f"{out}/detail")
    assert detail.columns == ["id", "name", "repeat", "seconds", "result_rows"]
    assert detail.count() == duck_for(folder).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM query_runs)").fetchall()[0][0]
    assert spark.read.option("header", True).csv(f"{out}/totals").count() > 0
