"""Gaps and cascades in time, volatility, reconciliation with the feed, value checks and CSV export."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir, duck_for
from ticklake.operators import quality, time_gaps, value_check, volatility
from ticklake.plans import curate, export, ingest, jobs
from ticklake.schemas import CSV_FIELD_TYPES, TRADE_COLUMNS, TRADE_SCHEMA
from ticklake.session import fresh_path
from ticklake.sources.tables import read_table

SQL_CASES = [(jobs.feed_outages, time_gaps.FEED_OUTAGES_SQL), (jobs.realized_volatility, curate.REALIZED_VOLATILITY_SQL),
             (jobs.load_value_check, value_check.LOAD_VALUE_CHECK_SQL)]
DAY, NOON = dt.date(2025, 11, 3), dt.datetime(2025, 11, 3, 12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), duck_for(folder), sql, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_reports_match_duckdb(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    con.register("feed", jobs.topic_trades_stream(spark, folder).toPandas())
    assert_matches_sql(jobs.liquidation_cascades(spark, folder), con, time_gaps.LIQUIDATION_CASCADES_SQL)
    assert_matches_sql(jobs.feed_table_reconciliation(spark, folder), con, quality.FEED_TABLE_RECONCILIATION_SQL)


def test_cascades_match_a_walk_in_order(spark):
    """Gaps of exactly the limit, times below 0 and at both ends of their range, ties and other sides."""
    pick = random.Random(6)
    rows = [(pick.choice("ab"), pick.choice(["buy", "sell", "Buy"]), float(pick.randint(1, 9)), 2.0, pick.randint(-300, 300)) for _ in range(120)]
    rows += [("c", "buy", 1.0, 1.0, t) for t in (-2**63, -2**63 + 5, 0, 5, 11, 2**63 - 1)]
    expected = []
    for symbol in "abc":
        cascades: list[list] = []
        for row in sorted((r for r in rows if r[0] == symbol), key=lambda r: r[4]):
            if not cascades or row[4] - cascades[-1][-1][4] > 5:
                cascades.append([])
            cascades[-1].append(row)
        for c in cascades:
            sums = [sum(r[2] * r[3] for r in c if r[1] == side) for side in ("buy", "sell")]
            expected.append((symbol, c[0][4], c[-1][4], len(c), *sums, min(r[2] for r in c), max(r[2] for r in c)))
    feed = spark.createDataFrame(rows, "symbol string, side string, price double, quantity double, transaction_ts long")
    assert_rows_equal(rows_of(time_gaps.liquidation_cascades(feed, dt.timedelta(milliseconds=5))), expected)


def trade(exchange: str | None, id_: int, ts: int, symbol: str | None = "A", price: float = 1.0, side: str | None = "buy") -> tuple:
    return symbol, id_, exchange, ts, ts, price, 2.5, side, DAY, NOON


def test_outages_by_hand(spark):
    """A gap of exactly the limit counts, one below it doesn't; a repeated row and trades at a gap's ends don't count as others'."""
    second = 10**9
    rows = [trade("x", 1, 0), trade("x", 2, 60 * second), trade("x", 3, 120 * second - 1), trade("y", 1, 0), trade("y", 2, 30 * second),
            trade("y", 2, 30 * second), trade("y", 3, 60 * second), trade("z", 1, 59 * second), trade("y", 4, 86_400 * second)]
    found = time_gaps.feed_outages(spark.createDataFrame(rows, TRADE_SCHEMA), dt.timedelta(minutes=1))
    assert_rows_equal(rows_of(found), [("x", 0, 60 * second, 60.0, 2), ("y", 60 * second, 86_400 * second, 86_340.0, 1)])


def test_volatility_by_hand(spark):
    """Empty intervals are skipped, no return crosses midnight, and the larger id closes an interval."""
    minute, day = 60 * 10**9, 86_400 * 10**9
    rows = [trade("x", 1, 0, price=5.0), trade("x", 2, minute, price=9.0), trade("x", 3, minute, price=2.0), trade("x", 4, 20 * minute, price=4.0),
            trade("x", 5, 26 * minute, price=1.0), trade("x", 6, day, price=8.0), trade("y", 7, 0)]
    found = volatility.realized_volatility(spark.createDataFrame(rows, TRADE_SCHEMA))
    assert_rows_equal(rows_of(found), [("A", "x", dt.date(1970, 1, 1), 2, math.hypot(math.log(2), math.log(4)))])


def test_exported_days_load_again(spark):
    """Files of one day give back its trades, with null for empty text; trades that no line can hold are set apart."""
    odd = [trade("x", 1, 5, symbol=' "a" '), trade("", 2, 6, symbol=None, price=9.9e-05), trade("#x", 3, 7, symbol="\\\t'", side=""),
           trade("x", 3, 7, price=1e300), trade("x", 3, 7, price=1e300), trade(None, 4, 8, price=0.1 + 0.2)]
    bad = [trade("x,y", 5, 9), trade("x", 6, 9, symbol="a\rb"), trade("x", 7, 9, price=math.nan), trade("x", 8, 9, price=-math.inf)]
    stored = read_table(spark, data_dir("odd"), "futures_trades").select(*TRADE_COLUMNS)
    trades, out = stored.unionByName(spark.createDataFrame(odd + bad, TRADE_SCHEMA)), fresh_path(spark, "export")
    lines = export.export_trades(trades, out)
    left_out = spark.read.parquet(f"{out}/left-out")
    assert {r[1]: r["reason"] for r in left_out.where(F.col("etl_time") == F.lit(NOON)).collect() if r[1] in (5, 6, 7, 8)} == {
        5: "separator_in_text", 6: "separator_in_text", 7: "not_finite", 8: "not_finite"}
    assert lines.count() + left_out.count() == trades.count()
    texts = [F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in CSV_FIELD_TYPES.items()]
    kept = trades.exceptAll(left_out.drop("reason"))
    for day in (DAY, stored.agg(F.max("event_date")).head()[0]):
        target = f"{out}/loaded-{day}"
        outcome = ingest.load_csv_files(spark, f"{out}/files/event_date={day}", list(CSV_FIELD_TYPES), target, day).head()
        assert outcome.ok, outcome.error
        loaded = spark.read.schema(TRADE_SCHEMA).parquet(target)
        assert_rows_equal(rows_of(loaded.select(*CSV_FIELD_TYPES)), rows_of(kept.where(F.col("event_date") == F.lit(day)).select(*texts)), rel=0, abs_tol=0)


def test_empty_tables(spark):
    none = spark.createDataFrame([], TRADE_SCHEMA)
    assert export.export_trades(none, fresh_path(spark, "export")).count() == 0
    assert time_gaps.feed_outages(none, dt.timedelta(minutes=1)).count() == volatility.realized_volatility(none).count() == 0
