"""The clean trade table: one copy of each trade, one spelling per symbol and side, unusable rows set apart."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from ticklake.operators.quality import canonical_side, canonical_symbol
from ticklake.schemas import TRADE_COLUMNS

KEPT, QUARANTINE = "kept", "quarantine"


class CuratedTables(NamedTuple):
    """``trades`` in the trade table's columns, ``quarantine`` rows as stored with a ``reason``, and counts per day."""

    trades: DataFrame
    quarantine: DataFrame
    days: DataFrame


def _unusable() -> Column:
    """Why a row with ``_symbol`` and ``_side`` in canonical form can't be used; null if it can."""
    def missing(column: str) -> Column:
        return F.col(column).isNull() | F.isnan(column)

    return (F.when(F.coalesce("_symbol", F.lit("")) == "", F.lit("no_symbol"))
            .when(~F.coalesce(F.col("_side").isin("buy", "sell"), F.lit(False)), F.lit("bad_side"))
            .when(missing("price"), F.lit("no_price")).when(missing("quantity"), F.lit("no_quantity")))


def judged_trades(trades: DataFrame) -> DataFrame:
    """Trade rows with ``reason``; usable ones (null) have symbol and side in canonical form."""
    judged = trades.withColumns({"_symbol": canonical_symbol("symbol"), "_side": canonical_side("side")}) \
        .withColumn("reason", _unusable())
    usable = F.col("reason").isNull()
    return judged.withColumns({"symbol": F.when(usable, F.col("_symbol")).otherwise(F.col("symbol")),
                               "side": F.when(usable, F.col("_side")).otherwise(F.col("side"))}).drop("_symbol", "_side")


def usable_trades(trades: DataFrame) -> DataFrame:
    """The rows that the clean table holds, with their repeats, without writing anything."""
    return judged_trades(trades).where(F.col("reason").isNull()).drop("reason")


def curate_trades(trades: DataFrame, path: str) -> CuratedTables:
    """Write the clean table, the quarantine and the day counts below ``path``, which must be unused.

    One pass counts the copies of each stored row, judges it, and writes it
    with its count to ``path``/trades, partitioned into kept and quarantined
    rows and by ``event_date``. The day counts (``days``) are summed up from
    there, so the three always agree. They are complete when this returns.
    Equal input gives equal tables.

    Kept and quarantined rows together are the distinct stored rows, so a
    second run on the clean table changes nothing.
    """
    spark = trades.sparkSession
    copies = trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    part = F.when(F.col("reason").isNull(), F.lit(KEPT)).otherwise(F.lit(QUARANTINE))
    judged_trades(copies).withColumn("part", part).hint("rebalance", "part", "event_date") \
        .write.partitionBy("part", "event_date").parquet(f"{path}/trades")
    stored = spark.read.schema(copies.schema.add("reason", "string").add("part", "string")).parquet(f"{path}/trades")
    kept = F.col("part") == KEPT
    stored.groupBy("event_date").agg(
        F.sum("copies").alias("read"), F.sum(F.col("copies") - 1).alias("repeated"),
        F.count(F.when(~kept, F.lit(1))).alias("quarantined"), F.count(F.when(kept, F.lit(1))).alias("kept")) \
        .write.parquet(f"{path}/days")
    return CuratedTables(stored.where(kept).select(*TRADE_COLUMNS), stored.where(~kept).select(*TRADE_COLUMNS, "reason"),
                         spark.read.parquet(f"{path}/days"))


_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM futures_trades),
     c AS (SELECT * REPLACE (upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
                             lower(regexp_replace(side, '^\\s+|\\s+$', '', 'g')) AS side) FROM d),
     k AS (SELECT * FROM c WHERE symbol <> '' AND side IN ('buy', 'sell') AND price IS NOT NULL AND NOT isnan(price)
                             AND quantity IS NOT NULL AND NOT isnan(quantity))
"""
CURATED_TRADES_SQL = _CLEAN_SQL + "SELECT * FROM k"

RETURN_CORRELATION_SQL = _CLEAN_SQL + """,
     o AS (SELECT symbol, event_date, arg_max(price, (exchange_ts_ns, id, exchange)) AS close FROM k GROUP BY symbol, event_date),
     r AS (SELECT a.symbol, a.event_date, ln(a.close / b.close) AS r FROM o a JOIN o b
           ON a.symbol = b.symbol AND a.event_date = b.event_date + 1 WHERE a.close > 0 AND b.close > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INTEGER AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.event_date = b.event_date AND a.symbol < b.symbol GROUP BY 1, 2 HAVING count(*) >= 2
"""

REALIZED_VOLATILITY_SQL = _CLEAN_SQL + """,
     s AS (SELECT symbol, exchange, exchange_ts_ns // 300000000000 AS i, arg_max(price, (exchange_ts_ns, id, event_date)) AS close
           FROM k WHERE price > 0 GROUP BY ALL),
     r AS (SELECT symbol, exchange, DATE '1970-01-01' + (i // 288)::INTEGER AS day,
                  ln(close / lag(close) OVER (PARTITION BY symbol, exchange, i // 288 ORDER BY i)) AS r FROM s)
SELECT symbol, exchange, day, count(r)::INTEGER AS returns, sqrt(sum(r * r)) AS volatility
FROM r GROUP BY ALL HAVING count(r) > 0
"""
