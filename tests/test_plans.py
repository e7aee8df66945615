"""Physical plans: one scan per benchmark query, no Python UDFs, pruned columns."""

from __future__ import annotations

import re

import pytest

from ticklake.plans import jobs
from tests.conftest import data_dir

TWELVE = [jobs.symbol_vwap, jobs.daily_vwap_deviation, jobs.day_over_day, jobs.side_imbalance,
          jobs.top_volume_days, jobs.volume_rollup, jobs.trade_size_p99, jobs.price_anomalies,
          jobs.trade_count, jobs.symbol_counts, jobs.distinct_trade_ids, jobs.symbol_daily_counts]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The executed physical plan; for adaptive plans, the final plan only."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", TWELVE, ids=[j.__name__ for j in TWELVE])
def test_benchmark_query_scans_trades_once(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert len(re.findall(r"FileScan parquet", plan)) == 1, plan
    assert not any(node in plan for node in PYTHON_NODES)


ALL = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
       and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__]
NO_WRITE = [n for n in ALL if n not in {"trade_dedup", "csv_line_validation", "csv_trade_load", "trade_query_suite",
                                        "message_meter_stream", "transaction_ts_stream", "message_dedup_stream",
                                        "csv_load_outcomes", "message_stream_totals", "hot_keys_approx",
                                        "load_duration_model", "message_dedup_window", "topic_trades_stream",
                                        "feed_price_check", "consumer_speed_report", "generated_trades", "curated_trades",
                                        "trade_csv_export", "feed_table_reconciliation", "liquidation_cascades"}
            and n != "return_correlation"]  # multiplies matrices in tasks that are sent daily returns only


@pytest.mark.parametrize("name", NO_WRITE)
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_vwap_reads_only_needed_columns(spark):
    plan = _plan(jobs.symbol_vwap(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert {c.split(":")[0] for c in schema.split(",")} == {"symbol", "price", "quantity"}


def test_minute_bars_shuffle_only_aggregates(spark):
    plan = _plan(jobs.minute_bars(spark, data_dir("sf0.01")))
    assert _exchanges_over_raw_rows(plan) == [], plan


def test_dedup_write_collapses_copies_before_any_shuffle(spark):
    from ticklake.operators import quality
    trades = spark.read.parquet(f"{data_dir('sf0.01')}/futures_trades.parquet")
    plan = _plan(quality.dedup_trades_by_day(trades))
    assert "rangepartitioning" in plan
    assert _exchanges_over_raw_rows(plan) == [] and "Exchange rangepartitioning" not in plan.split("HashAggregate")[-1]


def test_exact_percentile_scales_without_whole_group_sort(spark):
    plan = _plan(jobs.trade_size_p99_exact(spark, data_dir("sf0.01")))
    assert "percentile(" not in plan.replace("percentile_approx(", "")


def _exchanges_over_raw_rows(plan: str) -> list[str]:
    """Hash exchanges that would shuffle raw scanned rows: no aggregate between them and the scan."""
    lines = [ln for ln in plan.split("\n") if ln.strip()]
    bad = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        for below in lines[i + 1:]:
            if "Aggregate" in below:
                break
            if "FileScan" in below:
                bad.append(line.strip()[:120])
                break
    return bad


@pytest.mark.parametrize("job", [j for j in TWELVE if j is not jobs.distinct_trade_ids], ids=lambda j: j.__name__)
def test_only_partial_aggregates_cross_a_shuffle(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "Exchange hashpartitioning" in plan or "Exchange SinglePartition" in plan or job is jobs.trade_count
    assert _exchanges_over_raw_rows(plan) == [], plan
