"""Market and data-quality reports against DuckDB and brute-force computations."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from ticklake.operators import market, quality
from ticklake.plans import jobs
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir, duck_for

CASES = [
    (jobs.minute_bars, market.MINUTE_BARS_SQL),
    (jobs.daily_ohlc, market.DAILY_OHLC_SQL),
    (jobs.rolling_vwap_7d, market.ROLLING_VWAP_7D_SQL),
    (jobs.exchange_daily_notional, market.EXCHANGE_DAILY_NOTIONAL_SQL),
    (jobs.daily_top_symbols, market.DAILY_TOP_SYMBOLS_SQL),
    (jobs.trade_size_histogram, market.TRADE_SIZE_HISTOGRAM_SQL),
    (jobs.cross_venue_price_spread, market.CROSS_VENUE_PRICE_SPREAD_SQL),
    (jobs.duplicate_trade_report, quality.DUPLICATE_TRADE_REPORT_SQL),
    (jobs.event_date_mismatch, quality.EVENT_DATE_MISMATCH_SQL),
    (jobs.side_value_audit, quality.SIDE_VALUE_AUDIT_SQL),
    (jobs.symbol_spelling_audit, quality.SYMBOL_SPELLING_AUDIT_SQL),
    (jobs.trade_date_gaps, quality.TRADE_DATE_GAPS_SQL),
    (jobs.feed_latency_stats, quality.FEED_LATENCY_STATS_SQL),
    (jobs.large_trades, quality.LARGE_TRADES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), duck_for(folder), sql, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_dedup_round_trip(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    out = jobs.trade_dedup(spark, folder)
    expected = con.execute(quality.TRADE_DEDUP_SQL).fetchall()
    assert_rows_equal(rows_of(out), expected)
    assert out.count() == out.distinct().count()


def _ewma_by_recursion(frame: pd.DataFrame, alpha: float) -> list[tuple]:
    out = []
    for symbol, g in frame.groupby("symbol", sort=False):
        e = None
        for _, r in g.sort_values("event_date").iterrows():
            x = None if pd.isna(r["avg_p"]) else float(r["avg_p"])
            if x is not None:
                e = x if e is None else alpha * x + (1 - alpha) * e
            out.append((symbol, r["event_date"], x, e))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ewma_matches_recursion(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    daily = pd.DataFrame(con.execute("SELECT symbol, event_date, avg(price) AS avg_p FROM futures_trades "
                                     "WHERE symbol IS NOT NULL GROUP BY 1, 2").fetchall(),
                         columns=["symbol", "event_date", "avg_p"])
    expected = _ewma_by_recursion(daily, 0.2)
    assert_rows_equal(rows_of(jobs.ewma_price(spark, folder)), expected, rel=1e-9)


def test_ewma_carries_over_null_days(spark):
    # Made-up daily prices for the test.
    rows = [("A", "2025-01-01", 10.0), ("A", "2025-01-02", None), ("A", "2025-01-04", 20.0),
            ("B", "2025-01-01", None), ("B", "2025-01-02", 5.0)]
    df = spark.createDataFrame(rows, "symbol string, event_date string, price double") \
        .selectExpr("symbol", "cast(event_date as date) as event_date", "price")
    got = {(r.symbol, str(r.event_date)): r.ewma for r in market.ewma_price(df, 0.5).collect()}
    assert got[("A", "2025-01-01")] == 10.0
    assert got[("A", "2025-01-02")] == 10.0
    assert got[("A", "2025-01-04")] == 15.0
    assert got[("B", "2025-01-01")] is None
    assert got[("B", "2025-01-02")] == 5.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_price_quantiles_rank_bounds(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    prices = con.execute("SELECT symbol, event_date, list(price ORDER BY price) FROM futures_trades "
                         "WHERE symbol IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2").fetchall()
    exact = {(s, d): v for s, d, v in prices}
    got = jobs.daily_price_quantiles(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.symbol, r.event_date)]
        n = len(values)
        assert r.n == n
        assert r.p01 <= r.p50 <= r.p99
        for p, x in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for v in values if v < x)
            hi = sum(1 for v in values if v <= x)
            assert x in values
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n, (r, p)


def test_histogram_bucket_edges(spark):
    # Made-up trades for the test, on and next to powers of ten.
    rows = [("A", 10.0, 10.0), ("A", 1.0, 0.999), ("A", 0.1, 1.0), ("A", 5.0, 0.0), ("B", None, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, price double, quantity double")
    got = sorted((r.symbol, r.bucket, r.trades) for r in market.trade_size_histogram(df).collect())
    assert got == [("A", -1, 2), ("A", 2, 1)]
    assert math.isclose(0.1 * 1.0, 0.1)
