"""Market reports over the trade table: bars, rolling prices and venue views.

Rules shared by these plans:

* Aggregate raw trades first (with partial aggregation on every scan task)
  and run windows only on the small per-day or per-venue results.
* Where exact repeats must count once, deduplicate with a shuffle keyed on
  the needed columns plus the trade key, which spreads a hot symbol evenly,
  before aggregating.
* Order statistics (open/close) use ``min_by``/``max_by`` on a struct of the
  tie-break columns instead of sorting a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.functions.timecols import NS_PER_MINUTE, ns_floor_timestamp


# Columns the bar reports need. They include the trade key (event_date,
# exchange, id): rows equal in the key are copies of one trade, so distinct
# rows of these columns are exactly the distinct trades, with a narrower shuffle.
_BAR_COLUMNS = ["symbol", "exchange", "id", "exchange_ts_ns", "price", "quantity", "event_date"]


def _notional() -> Column:
    return F.col("price") * F.col("quantity")


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLC, volume and trade count per symbol and venue.

    Exact repeats count once; rows need a symbol and a price. Minutes are UTC
    floors of ``exchange_ts_ns``. Open is the earliest trade (ties: smaller id,
    then earlier load day), close the latest (ties: larger id, later day).

    De-duplication runs as an aggregation with a map-side partial step, so
    even a row repeated across a third of the table crosses the shuffle once
    per task; the bars then aggregate partially before their own shuffle. No
    raw rows are ever partitioned by a key that could be hot.
    """
    rows = trades.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()) \
        .select(*_BAR_COLUMNS).distinct() \
        .withColumn("minute", ns_floor_timestamp("exchange_ts_ns", NS_PER_MINUTE))
    order = F.struct("exchange_ts_ns", "id", "event_date")
    return rows.groupBy("symbol", "exchange", "minute").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("trades"))


MINUTE_BARS_SQL = """
WITH d AS (SELECT DISTINCT * FROM futures_trades WHERE symbol IS NOT NULL AND price IS NOT NULL),
     m AS (SELECT *, make_timestamp((exchange_ts_ns - ((exchange_ts_ns % 60000000000) + 60000000000) % 60000000000) // 1000) AS minute FROM d)
SELECT symbol, exchange, minute,
       arg_min(price, (exchange_ts_ns, id, event_date)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (exchange_ts_ns, id, event_date)) AS close, sum(quantity) AS volume, count(*) AS trades
FROM m GROUP BY symbol, exchange, minute
"""


def daily_ohlc(trades: DataFrame) -> DataFrame:
    """Daily OHLC, volume, notional and trade count per symbol and load day.

    Exact repeats count once; rows need a symbol and a price. Open ties go to
    the smaller id then the venue name ascending, close ties to the larger id
    then the venue name descending.
    """
    rows = trades.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()).select(*_BAR_COLUMNS).distinct()
    order = F.struct("exchange_ts_ns", "id", "exchange")
    return rows.groupBy("symbol", "event_date").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.sum(_notional()).alias("notional"),
        F.count(F.lit(1)).alias("trades"))


DAILY_OHLC_SQL = """
WITH d AS (SELECT DISTINCT * FROM futures_trades WHERE symbol IS NOT NULL AND price IS NOT NULL)
SELECT symbol, event_date,
       arg_min(price, (exchange_ts_ns, id, exchange)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (exchange_ts_ns, id, exchange)) AS close, sum(quantity) AS volume,
       sum(price * quantity) AS notional, count(*) AS trades
FROM d GROUP BY symbol, event_date
"""


def rolling_vwap_7d(trades: DataFrame, days: int = 7) -> DataFrame:
    """VWAP, volume and active days over the ``days`` calendar days ending each day.

    Only rows with both price and quantity count; a symbol-day with rows but
    none counted still gets a row. The calendar frame is a range window on
    the day number over the small daily aggregate.
    """
    counted = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    d = trades.where(F.col("symbol").isNotNull()).groupBy("symbol", "event_date").agg(
        F.sum(F.when(counted, _notional())).alias("_pv"),
        F.sum(F.when(counted, F.col("quantity"))).alias("_q"),
        F.count(F.when(counted, F.lit(1))).alias("_nc"))
    w = Window.partitionBy("symbol").orderBy(F.unix_date("event_date")) \
        .rangeBetween(-(days - 1), Window.currentRow)
    qty = F.sum("_q").over(w)
    return d.select(
        "symbol", "event_date",
        F.when(qty != F.lit(0), F.sum("_pv").over(w) / qty).alias("vwap_7d"),
        qty.alias("qty_7d"),
        F.sum(F.when(F.col("_nc") > F.lit(0), F.lit(1)).otherwise(F.lit(0))).over(w).cast("int").alias("days_7d"))


ROLLING_VWAP_7D_SQL = """
WITH d AS (SELECT symbol, event_date,
                  sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END) AS pv,
                  sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN quantity END) AS q,
                  count(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN 1 END) AS nc
           FROM futures_trades WHERE symbol IS NOT NULL GROUP BY symbol, event_date)
SELECT a.symbol, a.event_date,
       sum(b.pv) / nullif(sum(b.q), 0) AS vwap_7d, sum(b.q) AS qty_7d,
       CAST(count(CASE WHEN b.nc > 0 THEN 1 END) AS INTEGER) AS days_7d
FROM d a JOIN d b ON a.symbol = b.symbol AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY a.symbol, a.event_date
"""


def exchange_daily_notional(trades: DataFrame) -> DataFrame:
    """Notional and trade count per venue and day, with the venue's share of the day."""
    d = trades.groupBy("event_date", "exchange").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(_notional()), F.lit(0.0)).alias("notional"))
    day_total = F.sum("notional").over(Window.partitionBy("event_date"))
    return d.withColumn("share", F.when(day_total != F.lit(0), F.col("notional") / day_total))


EXCHANGE_DAILY_NOTIONAL_SQL = """
WITH d AS (SELECT event_date, exchange, count(*) AS trades, coalesce(sum(price * quantity), 0) AS notional
           FROM futures_trades GROUP BY event_date, exchange)
SELECT event_date, exchange, trades, notional,
       notional / nullif(sum(notional) OVER (PARTITION BY event_date), 0) AS share FROM d
"""


def daily_top_symbols(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest notional on each load day, ranked from 1."""
    d = trades.where(F.col("symbol").isNotNull()).groupBy("event_date", "symbol") \
        .agg(F.sum(_notional()).alias("notional"))
    w = Window.partitionBy("event_date").orderBy(F.col("notional").desc_nulls_last(), "symbol")
    return d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k)) \
        .select("event_date", F.col("rank").cast("int").alias("rank"), "symbol", "notional")


DAILY_TOP_SYMBOLS_SQL = """
WITH d AS (SELECT event_date, symbol, sum(price * quantity) AS notional FROM futures_trades
           WHERE symbol IS NOT NULL GROUP BY event_date, symbol),
     r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY notional DESC NULLS LAST, symbol) AS rank FROM d)
SELECT event_date, CAST(rank AS INTEGER) AS rank, symbol, notional FROM r WHERE rank <= 10
"""


def trade_size_histogram(trades: DataFrame) -> DataFrame:
    """Trades and notional per symbol in powers-of-ten notional buckets.

    The bucket b satisfies 10^b <= notional < 10^(b+1); ``log10`` is corrected
    by one step where floating point lands it on the wrong side of a power.
    """
    n = _notional()
    rows = trades.where(F.col("symbol").isNotNull() & (n > F.lit(0))).select("symbol", n.alias("_n"))
    b0 = F.floor(F.log10("_n")).cast("int")
    bucket = (F.when(F.pow(F.lit(10.0), b0) > F.col("_n"), b0 - F.lit(1))
              .when(F.pow(F.lit(10.0), b0 + F.lit(1)) <= F.col("_n"), b0 + F.lit(1))
              .otherwise(b0))
    return rows.groupBy("symbol", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("_n").alias("notional_sum"))


TRADE_SIZE_HISTOGRAM_SQL = """
WITH r AS (SELECT symbol, price * quantity AS n FROM futures_trades
           WHERE symbol IS NOT NULL AND price * quantity > 0),
     b AS (SELECT symbol, n, CAST(floor(log10(n)) AS INTEGER) AS b0 FROM r)
SELECT symbol,
       CASE WHEN pow(10.0, b0) > n THEN b0 - 1 WHEN pow(10.0, b0 + 1) <= n THEN b0 + 1 ELSE b0 END AS bucket,
       count(*) AS trades, sum(n) AS notional_sum
FROM b GROUP BY 1, 2
"""


def daily_price_quantiles(trades: DataFrame, ps=(0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th price percentiles per symbol and day.

    One mergeable sketch per group; each result is an actual price whose rank
    is within n/accuracy of the exact one.
    """
    rows = trades.where(F.col("symbol").isNotNull())
    q = F.percentile_approx("price", list(ps), accuracy)
    out = rows.groupBy("symbol", "event_date").agg(F.count("price").alias("n"), q.alias("_q")) \
        .where(F.col("n") >= F.lit(1))
    return out.select("symbol", "event_date", "n", F.col("_q")[0].alias("p01"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))


def ewma_price(trades: DataFrame, alpha: float) -> DataFrame:
    """Exponentially weighted moving average of each symbol's daily mean price.

    The recursion ewma = alpha*x + (1-alpha)*ewma_prev is carried day by day
    with Spark's ``aggregate`` over the symbol's date-sorted days, inside the
    JVM. A day with no price carries the previous value; missing calendar days
    are skipped. Each array holds one entry per trading day of one symbol,
    so its size is bounded by the calendar, not by the trade volume.
    """
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")
    d = trades.where(F.col("symbol").isNotNull()).groupBy("symbol", "event_date") \
        .agg(F.avg("price").alias("avg_p"))
    days = d.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("event_date", "avg_p"))).alias("_days"))
    a = F.lit(float(alpha))

    def step(acc, x):
        nxt = (F.when(x["avg_p"].isNull(), acc["e"])
               .when(acc["e"].isNull(), x["avg_p"])
               .otherwise(a * x["avg_p"] + (F.lit(1.0) - a) * acc["e"]))
        return F.struct(nxt.alias("e"), F.concat(acc["out"], F.array(nxt)).alias("out"))

    start = F.struct(F.lit(None).cast("double").alias("e"),
                     F.array().cast("array<double>").alias("out"))
    series = days.select("symbol", "_days", F.aggregate("_days", start, step)["out"].alias("_ewma"))
    return series.select("symbol", F.inline(F.arrays_zip("_days", "_ewma"))) \
        .select("symbol", F.col("_days.event_date").alias("event_date"),
                F.col("_days.avg_p").alias("avg_p"), F.col("_ewma").alias("ewma"))


def cross_venue_price_spread(trades: DataFrame) -> DataFrame:
    """Gap between the highest and lowest venue VWAP per symbol-day, in basis points."""
    rows = trades.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                        & F.col("quantity").isNotNull())
    venue = rows.groupBy("symbol", "event_date", "exchange").agg(
        F.sum(_notional()).alias("_pv"), F.sum("quantity").alias("_q")) \
        .where(F.col("_q") > F.lit(0)).withColumn("_vwap", F.col("_pv") / F.col("_q"))
    out = venue.groupBy("symbol", "event_date").agg(
        F.count(F.lit(1)).cast("int").alias("venues"),
        F.min("_vwap").alias("min_vwap"), F.max("_vwap").alias("max_vwap")) \
        .where(F.col("venues") >= F.lit(2))
    return out.withColumn("spread_bps", F.when(
        F.col("min_vwap") > F.lit(0),
        (F.col("max_vwap") - F.col("min_vwap")) / F.col("min_vwap") * F.lit(10000.0)))


CROSS_VENUE_PRICE_SPREAD_SQL = """
WITH v AS (SELECT symbol, event_date, exchange, sum(price * quantity) / sum(quantity) AS vwap
           FROM futures_trades WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
           GROUP BY symbol, event_date, exchange HAVING sum(quantity) > 0)
SELECT symbol, event_date, CAST(count(*) AS INTEGER) AS venues, min(vwap) AS min_vwap, max(vwap) AS max_vwap,
       CASE WHEN min(vwap) > 0 THEN (max(vwap) - min(vwap)) / min(vwap) * 10000 END AS spread_bps
FROM v GROUP BY symbol, event_date HAVING count(*) >= 2
"""
