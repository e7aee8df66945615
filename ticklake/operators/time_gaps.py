"""Gaps in time: where a venue's trades stopped, and which liquidations followed closely on one another.

Rows are summed up by key and time slice first. Slices are so narrow that two
rows of one slice never lie a gap apart, so only the ends of successive slices
are compared. However many rows a key has, one task sees one row per slice of it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.functions.timecols import NS_PER_MICRO, NS_PER_MINUTE


def _slice(time: str, width: int) -> Column:
    """Number of the slice of ``width`` units that holds ``time``, rounded down; exact over the whole range of ``bigint``."""
    return F.expr(f"{time} DIV {width} - IF({time} % {width} < 0, 1, 0)")


def _trades_up_to(trades: DataFrame, times: DataFrame) -> DataFrame:
    """For each of ``times`` (``ts``, each the time of a trade): distinct trades at it (``n``) and up to it (``upto``).

    Trades are counted by minute and summed up over the minutes. Only minutes
    that hold one of ``times`` are looked at more closely.
    """
    counts = trades.select("event_date", "exchange", "id", F.col("exchange_ts_ns").alias("ts")).distinct() \
        .groupBy("ts").agg(F.count(F.lit(1)).alias("n")).withColumn("minute", _slice("ts", NS_PER_MINUTE))
    # One row per minute with trades: its number depends on the calendar, not on the volume.
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = counts.groupBy("minute").agg(F.sum("n").alias("_n")) \
        .select("minute", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    asked = times.select(_slice("ts", NS_PER_MINUTE).alias("minute")).distinct()
    so_far = Window.partitionBy("minute").orderBy("ts")
    return counts.join(asked, "minute", "left_semi").withColumn("_own", F.sum("n").over(so_far)) \
        .join(minutes, "minute").select("ts", "n", (F.col("_before") + F.col("_own")).alias("upto"))


def feed_outages(trades: DataFrame, min_gap: timedelta) -> DataFrame:
    """Stretches of at least ``min_gap`` between two successive trade times of a venue.

    ``other_trades`` counts the distinct trades of other venues strictly in
    between: many of them point to an outage of the feed, none to a quiet
    market. The time before a venue's first trade and after its last is no gap.
    """
    width = max(min_gap // timedelta(microseconds=1) * NS_PER_MICRO, 1)
    timed = trades.where(F.col("exchange_ts_ns").isNotNull())
    ends = timed.groupBy("exchange", _slice("exchange_ts_ns", width).alias("slice")).agg(
        F.min("exchange_ts_ns").alias("next_ts_ns"), F.max("exchange_ts_ns").alias("_last"))
    last = F.lag("_last").over(Window.partitionBy("exchange").orderBy("slice"))
    gaps = ends.select("exchange", last.alias("last_ts_ns"), "next_ts_ns") \
        .where(F.col("next_ts_ns") - F.col("last_ts_ns") >= width)
    # The venue itself has no trade inside its gap, so all trades in between are others'.
    both = gaps.select("*", F.explode(F.array("last_ts_ns", "next_ts_ns")).alias("ts"))
    inside = F.when(F.col("ts") == F.col("next_ts_ns"), F.col("upto") - F.col("n")).otherwise(-F.col("upto"))
    return both.join(_trades_up_to(timed, both.select("ts")), "ts") \
        .groupBy("exchange", "last_ts_ns", "next_ts_ns").agg(F.sum(inside).alias("other_trades")) \
        .select("exchange", "last_ts_ns", "next_ts_ns",
                ((F.col("next_ts_ns") - F.col("last_ts_ns")) / 1e9).alias("gap_s"), "other_trades")


# For gaps of at least one minute.
FEED_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT exchange, exchange_ts_ns AS ts FROM futures_trades),
     g AS (SELECT exchange, ts AS last_ts_ns, lead(ts) OVER (PARTITION BY exchange ORDER BY ts) AS next_ts_ns FROM t),
     d AS (SELECT DISTINCT * FROM futures_trades)
SELECT g.exchange, last_ts_ns, next_ts_ns, (next_ts_ns - last_ts_ns) / 1e9 AS gap_s, count(d.exchange) AS other_trades
FROM g LEFT JOIN d ON d.exchange <> g.exchange AND d.exchange_ts_ns > last_ts_ns AND d.exchange_ts_ns < next_ts_ns
WHERE next_ts_ns - last_ts_ns >= 60000000000 GROUP BY ALL
"""


def liquidation_cascades(liquidations: DataFrame, gap: timedelta) -> DataFrame:
    """Each symbol's liquidations in cascades: one belongs to that before it if at most ``gap`` lies between them.

    ``liquidations`` has ``transaction_ts`` in epoch milliseconds. A lone
    liquidation is a cascade too. Notionals count rows whose side is exactly
    ``buy`` or ``sell``.
    """
    width = gap // timedelta(milliseconds=1)

    def notional(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("price") * F.col("quantity")).otherwise(0.0)).alias(f"{side}_notional")

    parts = liquidations.groupBy("symbol", _slice("transaction_ts", width + 1).alias("slice")).agg(
        F.min("transaction_ts").alias("first_ts"), F.max("transaction_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("liquidations"), notional("buy"), notional("sell"),
        F.min("price").alias("low_price"), F.max("price").alias("high_price"))
    in_order = Window.partitionBy("symbol").orderBy("slice")
    between = F.col("first_ts").cast("decimal(20,0)") - F.lag("last_ts").over(in_order)
    numbered = parts.withColumn("_starts", F.when(between > width, 1).otherwise(0)) \
        .withColumn("_cascade", F.sum("_starts").over(in_order))
    return numbered.groupBy("symbol", "_cascade").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("liquidations").alias("liquidations"),
        F.sum("buy_notional").alias("buy_notional"), F.sum("sell_notional").alias("sell_notional"),
        F.min("low_price").alias("low_price"), F.max("high_price").alias("high_price")).drop("_cascade")


# ``feed`` holds the landed trades of all topics; gaps are 30 minutes.
LIQUIDATION_CASCADES_SQL = """
WITH l AS (SELECT *, lag(transaction_ts) OVER w AS before FROM feed WHERE topic = 'mkt.liquidations.v1'
           WINDOW w AS (PARTITION BY symbol ORDER BY transaction_ts)),
     c AS (SELECT *, sum(CASE WHEN transaction_ts - before > 1800000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY symbol ORDER BY transaction_ts) AS cascade FROM l)
SELECT symbol, min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts, count(*) AS liquidations,
       coalesce(sum(price * quantity) FILTER (side = 'buy'), 0) AS buy_notional,
       coalesce(sum(price * quantity) FILTER (side = 'sell'), 0) AS sell_notional, min(price) AS low_price, max(price) AS high_price
FROM c GROUP BY symbol, cascade
"""
