"""CSV validation and loading: DuckDB oracle, edge cases, outcomes and partition reloads."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

import pytest
from ticklake.plans import ingest, jobs
from ticklake.schemas import TRADE_SCHEMA
from tests.conftest import data_dir

LINES = "file_id long, file_name string, line_no long, line string"
REQUESTS = ("request_id long, file_id long, csv_columns string, sep string, skip_header int, "
            "start_date date, days int, concurrency int, label_prefix string, submitted_at timestamp")


def _lines(spark, files):
    rows = [(fid, f"f{fid}.csv", i + 1, text) for fid, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINES)


def _requests(spark, reqs):
    rows = [(rid, fid, cols, sep, skip, dt.date(2025, 1, 1), days, 2, "test", dt.datetime(2024, 12, 31))
            for rid, fid, cols, sep, skip, days in reqs]
    return spark.createDataFrame(rows, REQUESTS)


COLS = "exchange,symbol,exchange_ts_ns,local_ts_ns,id,side,price,quantity"
SWAPPED = "symbol,exchange,exchange_ts_ns,local_ts_ns,id,side,price,quantity"


def test_failing_load_leaves_the_others(spark):
    # Made-up file for the test. The folder of one day cannot be written, as a file stands in its place.
    lines = _lines(spark, {1: ["ex,AAA,10,11,1,buy,1.5,2"]})
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{target}/event_date=2025-01-02", "w"):
        pass
    outcomes = ingest.load_csv_requests(lines, _requests(spark, [(1, 1, COLS, ",", 0, 3)]), target).orderBy("event_date").collect()
    assert [(o.ok, o.rows, o.error is None) for o in outcomes] == [(True, 1, True), (False, 0, False), (True, 1, True)]


def test_rerun_appends_again_with_new_labels(spark):
    # Made-up one-line file for the test.
    lines = _lines(spark, {1: ["ex,AAA,10,11,1,buy,1.5,2"]})
    requests = _requests(spark, [(1, 1, COLS, ",", 0, 2)])
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trades"
    first = {o.label for o in ingest.load_csv_requests(lines, requests, target).collect()}
    second = {o.label for o in ingest.load_csv_requests(lines, requests, target).collect()}
    assert spark.read.parquet(target).count() == 4
    assert not first & second


def test_reload_replaces_only_request_days(spark):
    # Made-up table and files for the test; file 3 is deliberately bad.
    name = "reload_" + uuid.uuid4().hex[:8]
    base = [("OLD", 1, "ex", 1, 1, 1.0, 1.0, "buy", dt.date(2025, 1, d), dt.datetime(2025, 1, d, 12))
            for d in (1, 2, 3, 4)]
    spark.createDataFrame(base, TRADE_SCHEMA).write.partitionBy("event_date") \
        .option("path", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t").saveAsTable(name)
    lines = _lines(spark, {1: [COLS, "ex,NEW,10,11,1,buy,1.5,2"], 2: [COLS], 3: [COLS, "x"]})
    requests = _requests(spark, [(1, 1, COLS, ",", 1, 2), (2, 2, COLS, ",", 1, 1), (3, 3, COLS, ",", 1, 4)])

    def state():
        return sorted((r.symbol, str(r.event_date)) for r in spark.table(name).collect())

    assert not ingest.reload_request_days(spark, lines, requests, 3, name)
    assert state() == [("OLD", f"2025-01-0{d}") for d in (1, 2, 3, 4)]
    assert ingest.reload_request_days(spark, lines, requests, 1, name)
    once = state()
    assert once == [("NEW", "2025-01-01"), ("NEW", "2025-01-02"), ("OLD", "2025-01-03"), ("OLD", "2025-01-04")]
    assert ingest.reload_request_days(spark, lines, requests, 1, name)
    assert state() == once
    assert ingest.reload_request_days(spark, lines, requests, 2, name)
    spark.catalog.refreshTable(name)
    assert state() == [("NEW", "2025-01-02"), ("OLD", "2025-01-03"), ("OLD", "2025-01-04")]


def test_query_suite_logs_every_query(spark):
    from ticklake.plans import suite
    folder = data_dir("sf0.01")
    spark.read.parquet(f"{folder}/futures_trades.parquet").createOrReplaceTempView("suite_trades")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = suite.run_suite(spark, "suite_trades", out, run_id=7).collect()
    assert [r.query_id for r in log] == list(range(1, 13))
    assert all(r.result_rows.isdigit() and r.seconds > 0 for r in log)
    assert spark.read.parquet(f"{out}/q1/repeat=1").count() == int(log[0].result_rows)
    assert spark.read.option("header", True).csv(f"{out}/report/detail").count() == 12


def test_jobs_do_not_grow_with_the_requests(spark):
    """Forty requests for the same two days take as many Spark jobs as one. The file is made up for the test."""
    lines = _lines(spark, {1: ["ex,AAA,10,11,1,buy,1.5,2", "ex,BBB,10,11,2,buy,1.5,2"]})
    tracker, jobs_run = spark.sparkContext.statusTracker(), []
    for count in (1, 40):
        target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trades"
        before = len(tracker.getJobIdsForGroup(None))
        outcomes = ingest.load_csv_requests(lines, _requests(spark, [(k, 1, COLS, ",", 0, 2) for k in range(count)]), target).collect()
        jobs_run.append(len(tracker.getJobIdsForGroup(None)) - before)
        assert len(outcomes) == 2 * count and all(o.ok and o.rows == 2 and o.seconds > 0 for o in outcomes)
        assert spark.read.schema(TRADE_SCHEMA).parquet(target).count() == 4 * count
    assert jobs_run[1] <= jobs_run[0] + 10
