"""The shared daily aggregate: one row per symbol and load day.

Most trade reports only need per-day sums, so they start from this aggregate
instead of raw trades. Spark computes it with a partial aggregation on every
scan task and a shuffle of the tiny partial results; the hot symbol never
lands whole in one task. Everything downstream (windows, joins, rollups) works
on symbols x days rows, whatever the size of the trade table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BUY, SELL = "buy", "sell"


def _side_sum(side: str) -> Column:
    # Other rows add 0, so a day with rows but none of this side gives 0.
    return F.sum(F.when(F.col("side") == F.lit(side), F.col("quantity")).otherwise(F.lit(0.0)))


def daily_symbol_stats(trades: DataFrame) -> DataFrame:
    """Trade count, volume, notional, mean price and per-side figures per symbol-day.

    Symbols group as stored (case and spaces matter, null is one group) and
    repeated rows count each time. Sums and means skip nulls and are null over
    no values, except the per-side volumes, which are 0 on a day with rows but
    none of that side. A side is exactly 'buy' or 'sell'.
    """
    return (trades.groupBy("symbol", "event_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").alias("qty"),
        F.sum(F.col("price") * F.col("quantity")).alias("notional"),
        F.avg("price").alias("avg_price"),
        _side_sum(BUY).alias("buy_qty"),
        _side_sum(SELL).alias("sell_qty"),
        F.avg(F.when(F.col("side") == F.lit(BUY), F.col("price"))).alias("buy_avg_price"),
        F.avg(F.when(F.col("side") == F.lit(SELL), F.col("price"))).alias("sell_avg_price"),
    ))


DAILY_SYMBOL_STATS_SQL = """
SELECT symbol, event_date,
       count(*) AS trades,
       sum(quantity) AS qty,
       sum(price * quantity) AS notional,
       avg(price) AS avg_price,
       sum(CASE WHEN side = 'buy' THEN quantity ELSE 0 END) AS buy_qty,
       sum(CASE WHEN side = 'sell' THEN quantity ELSE 0 END) AS sell_qty,
       avg(CASE WHEN side = 'buy' THEN price END) AS buy_avg_price,
       avg(CASE WHEN side = 'sell' THEN price END) AS sell_avg_price
FROM futures_trades
GROUP BY symbol, event_date
"""
