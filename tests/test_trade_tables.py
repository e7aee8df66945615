"""Tables built from trades: backfilled, curated, reconciled, and correlated returns."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir, duck_for
from ticklake.operators import correlation, loads, quality
from ticklake.plans import backfill, curate, jobs
from ticklake.schemas import TRADE_COLUMNS, TRADE_SCHEMA
from ticklake.session import fresh_path

SQL_CASES = [(jobs.generated_trades, backfill.GENERATED_TRADES_SQL), (jobs.curated_trades, curate.CURATED_TRADES_SQL),
             (jobs.return_correlation, curate.RETURN_CORRELATION_SQL), (jobs.load_reconciliation, loads.LOAD_RECONCILIATION_SQL),
             (jobs.canonical_symbol_vwap, quality.CANONICAL_SYMBOL_VWAP_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), duck_for(folder), sql, rel=1e-7, abs_tol=1e-7)


PLANS = """plan_id long, seed long, exchange string, start_date date, days int, first_id long, rows_per_day long, batch_rows long,
           symbols array<string>, symbol_upto array<double>, price_low array<double>, price_high array<double>, price_upto array<double>"""


def test_backfill_is_the_same_in_any_batches(spark):
    """Values by hand, batches that do not divide the day, and progress rows."""
    def plan(batch_rows: int) -> tuple:
        return (3, 42, "ex", dt.date(2025, 11, 14), 2, 5, 10, batch_rows, ["A", "B"], [0.3, 1.0], [1.0, 10.0], [2.0, 20.0], [0.5, 1.0])

    tables = []
    for batch_rows in (4, 100):
        out = fresh_path(spark, "backfill")
        progress = backfill.backfill_trades(spark.createDataFrame([plan(batch_rows)], PLANS), out)
        tables.append(sorted(rows_of(backfill.backfilled_trades(spark, out)), key=lambda r: (r[9], r[2])))
        if batch_rows == 4:
            got = [(r.event_date.day, r.batch_no, r.first_id, r.rows, r.day_rows) for r in progress.collect()]
            assert got == [(d, k, 5 + 4 * k, n, t) for d in (14, 15) for k, (n, t) in enumerate([(4, 4), (4, 8), (2, 10)])]
    assert tables[0] == tables[1] and len(tables[0]) == 20

    def u(column: str) -> float:
        return int(hashlib.md5(f"42|2025-11-14|{column}|7".encode()).hexdigest()[:13], 16) / 2**52

    low, high = (1.0, 2.0) if u("band") < 0.5 else (10.0, 20.0)
    midnight = 1763078400 * 10**9
    assert tables[0][2] == (3, "A" if u("symbol") < 0.3 else "B", 7, "ex", midnight + int(8.64e13 * u("exchange_ts_ns")),
                            midnight + int(8.64e13 * u("local_ts_ns")), low + u("price") * (high - low), 10 * u("quantity"),
                            "buy" if u("side") < 0.5 else "sell", dt.date(2025, 11, 14), dt.datetime(2025, 11, 14, 12))


def test_backfill_takes_as_many_jobs_for_any_number_of_batches(spark, monkeypatch):
    """Overlapping plans with one batch and with many, some of them written by several tasks."""
    monkeypatch.setattr(backfill, "TASK_ROWS", 3)
    tracker, jobs_run = spark.sparkContext.statusTracker(), []
    for batch_rows in (10, 4, 1):
        plans = [(k, 42, "ex", dt.date(2025, 11, 14), 2, 5, 10, batch_rows, ["A"], [1.0], [1.0], [2.0], [1.0]) for k in (1, 2)]
        out, before = fresh_path(spark, "backfill"), len(tracker.getJobIdsForGroup(None))
        progress = backfill.backfill_trades(spark.createDataFrame(plans, PLANS), out).collect()
        jobs_run.append(len(tracker.getJobIdsForGroup(None)) - before)
        assert len(progress) == 4 * -(-10 // batch_rows) and all(0 <= r.seconds < 600 and r.rows <= batch_rows for r in progress)
        made = backfill.backfilled_trades(spark, out).select("plan_id", "event_date", "id").collect()
        assert sorted(made) == [(k, dt.date(2025, 11, d), i) for k in (1, 2) for d in (14, 15) for i in range(5, 15)]
    assert max(jobs_run) <= min(jobs_run) + 5


def trade(id: int, symbol="A", side="buy", price=1.0, quantity=1.0, day=1) -> tuple:
    return symbol, id, "ex", id, None, price, quantity, side, dt.date(2025, 1, day), dt.datetime(2025, 1, day, 12)


def test_curated_tables_agree_and_stay_the_same(spark):
    rows = [trade(1, " btc\t", "BUY "), trade(1, " btc\t", "BUY "), trade(2, None), trade(3, " \n"), trade(4, side=None), trade(5, side="b uy"),
            trade(6, price=None), trade(7, quantity=math.nan), trade(8, quantity=0.0, day=2), trade(8, quantity=0.0, day=2)]
    first = curate.curate_trades(spark.createDataFrame(rows, TRADE_SCHEMA), fresh_path(spark, "curated"))
    assert sorted((r.id, r.symbol, r.side) for r in first.trades.collect()) == [(1, "BTC", "buy"), (8, "A", "buy")]
    assert sorted((r.id, r.reason) for r in first.quarantine.collect()) == [
        (2, "no_symbol"), (3, "no_symbol"), (4, "bad_side"), (5, "bad_side"), (6, "no_price"), (7, "no_quantity")]
    assert [r.symbol for r in first.quarantine.where("id = 3").collect()] == [" \n"]
    assert sorted(rows_of(first.days.select("event_date", "read", "repeated", "quarantined", "kept"))) == [
        (dt.date(2025, 1, 1), 8, 1, 6, 1), (dt.date(2025, 1, 2), 2, 1, 0, 1)]
    again = curate.curate_trades(first.trades, fresh_path(spark, "curated"))
    assert_rows_equal(rows_of(again.trades.select(*TRADE_COLUMNS)), rows_of(first.trades))
    assert again.quarantine.count() == 0


def test_correlation_in_blocks_matches_brute_force(spark):
    """Blocks of two symbols, missing days, constant returns and prices of 0."""
    pick, closes = random.Random(6), {}
    for symbol in "ABCDEFG":
        for day in range(1, 15):
            if pick.random() < 0.8:
                closes[symbol, day] = 2.0**day if symbol == "G" else pick.choice([0.0, 1.0, 1.5, 2.0, 3.0, 5.0])
    trades = spark.createDataFrame([trade(d, s, price=p, day=d) for (s, d), p in closes.items()], TRADE_SCHEMA)
    returns = {(s, d): math.log(p / closes[s, d - 1]) for (s, d), p in closes.items() if p > 0 and closes.get((s, d - 1), 0) > 0}
    expected = []
    for a in "ABCDEFG":
        for b in "ABCDEFG":
            days = [d for d in range(15) if a < b and (a, d) in returns and (b, d) in returns]
            if len(days) >= 2:
                x, y = [returns[a, d] for d in days], [returns[b, d] for d in days]
                flat = len(set(x)) == 1 or len(set(y)) == 1
                expected.append((a, b, len(days), None if flat else statistics.correlation(x, y)))
    assert_rows_equal(rows_of(correlation.return_correlation(trades, block_symbols=2)), expected)
    assert correlation.return_correlation(trades.where(F.lit(False))).count() == 0


def test_correlation_of_equal_returns_is_undefined():
    days, found = correlation.correlate(np.array([0.1, 0.1, np.nan]), np.array([[1.0, 2.0, 3.0], [1.0, np.nan, 3.0]]))
    assert days.tolist() == [2, 1] and np.isnan(found).all()
