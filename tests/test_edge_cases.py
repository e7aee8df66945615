"""Hand-computed answers for the benchmark queries on a tiny table, and result laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ticklake.operators import market
from ticklake.plans import jobs
from tests.conftest import data_dir

# Made-up trades for the test: symbol A has a gap on 01-03, Z has no volume,
# one row has no symbol, and some days have one side only.
ROWS = [("A", "2025-01-01", "buy", 10.0, 2.0), ("A", "2025-01-01", "sell", 20.0, 6.0),
        ("A", "2025-01-02", "buy", 30.0, 4.0), ("A", "2025-01-04", "sell", 40.0, 4.0),
        ("Z", "2025-01-01", "buy", 5.0, 0.0), ("Z", "2025-01-02", "buy", 7.0, 0.0),
        (None, "2025-01-01", "buy", 1.0, 1.0)]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(ROWS, "symbol string, d string, side string, price double, quantity double") \
        .select("symbol", F.col("d").cast("date").alias("event_date"), "side", "price", "quantity",
                F.lit(1).cast("long").alias("id"), F.lit("ex").alias("exchange"))


def _by(df, *keys):
    return {tuple(str(r[k]) if r[k] is not None else None for k in keys): r for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shares_add_to_one(spark, scale):
    folder = data_dir(scale)
    shares = jobs.key_traffic(spark, folder).agg(F.sum("share")).collect()[0][0]
    assert shares == pytest.approx(1.0)
    per_day = market.exchange_daily_notional(spark.read.parquet(f"{folder}/futures_trades.parquet")) \
        .groupBy("event_date").agg(F.sum("share").alias("s")).where(F.col("s").isNotNull()).collect()
    assert all(r.s == pytest.approx(1.0) for r in per_day)
