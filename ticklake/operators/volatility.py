"""Realised volatility from returns within the day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from ticklake.functions.timecols import NS_PER_MICRO, ns_floor_timestamp, ns_utc_date


def realized_volatility(trades: DataFrame, interval: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Square root of the summed squared log returns per symbol, venue and UTC day of the exchange time.

    ``trades`` are clean trades; prices of 0 and below are left out. An
    interval's close is its last trade's price (at one time that of the larger
    id, then of the later load day). Returns compare an interval with the
    latest earlier one of the day that has trades. ``interval`` must divide a day.
    """
    start = ns_floor_timestamp("exchange_ts_ns", interval // timedelta(microseconds=1) * NS_PER_MICRO)
    closes = trades.where("price > 0") \
        .groupBy("symbol", "exchange", ns_utc_date("exchange_ts_ns").alias("day"), start.alias("start")) \
        .agg(F.max_by("price", F.struct("exchange_ts_ns", "id", "event_date")).alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol", "exchange", "day").orderBy("start"))
    returns = closes.select("symbol", "exchange", "day", F.log(F.col("close") / before).alias("r")).where("r IS NOT NULL")
    return returns.groupBy("symbol", "exchange", "day").agg(
        F.count("r").cast("int").alias("returns"), F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("volatility"))
