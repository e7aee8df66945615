"""Data-quality reports and clean-up of the trade table.

At-least-once delivery leaves exact repeats; replays and late arrivals leave
trades whose exchange time falls on another day than their load day; feeds
disagree on spelling of symbols and sides. These plans measure and repair
that. Deduplication always shuffles on the whole row, so a hot symbol is
spread evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.functions.timecols import ns_utc_date
from ticklake.operators.quantiles import exact_percentiles
from ticklake.schemas import TRADE_COLUMNS, TRADE_SCHEMA

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def dedup_trades(trades: DataFrame) -> DataFrame:
    """Every distinct trade row once; rows differing in any column stay apart."""
    return trades.select(*TRADE_COLUMNS).distinct()


def dedup_trades_by_day(trades: DataFrame) -> DataFrame:
    """Distinct trade rows, range-partitioned on (event_date, exchange, id) for writing by day.

    ``distinct`` first: its map-side partial step collapses copies before the
    shuffle, so a row repeated across a third of the table costs one row per
    task. Only then are the distinct rows range-partitioned, which keeps each
    task to a slice of one or two days and splits a large day by sampled bounds.
    """
    return dedup_trades(trades).repartitionByRange("event_date", "exchange", "id")


TRADE_DEDUP_SQL = "SELECT DISTINCT * FROM futures_trades"


def write_dedup_trades(trades: DataFrame, target: str) -> DataFrame:
    """Write the deduplicated table, partitioned by ``event_date``, and read it back.

    Distinct rows are range-partitioned on (event_date, exchange, id), so
    each task writes one or two day folders instead of one file per day. The
    write replaces the whole target, so a rerun leaves the same table.
    """
    dedup_trades_by_day(trades).write.mode("overwrite").partitionBy("event_date").parquet(target)
    return trades.sparkSession.read.schema(TRADE_SCHEMA).parquet(target).select(*TRADE_COLUMNS)


def duplicate_trade_report(trades: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats per load day and venue."""
    copies = trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return copies.groupBy("event_date", "exchange").agg(
        F.sum("_c").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


DUPLICATE_TRADE_REPORT_SQL = """
WITH c AS (SELECT event_date, exchange, count(*) AS n FROM futures_trades
           GROUP BY symbol, id, exchange, exchange_ts_ns, local_ts_ns, price, quantity, side, event_date, etl_time)
SELECT event_date, exchange, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, sum(n)::BIGINT - count(*) AS repeated
FROM c GROUP BY event_date, exchange
"""


def event_date_mismatch(trades: DataFrame) -> DataFrame:
    """Trades whose exchange time falls on another UTC day than their load day."""
    ts_date = ns_utc_date("exchange_ts_ns")
    rows = trades.select("event_date", ts_date.alias("ts_date")) \
        .where(F.col("ts_date") != F.col("event_date"))
    return rows.groupBy("event_date", "ts_date").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("days_off", F.datediff("ts_date", "event_date"))


EVENT_DATE_MISMATCH_SQL = """
WITH r AS (SELECT event_date,
                  DATE '1970-01-01' + CAST((exchange_ts_ns - ((exchange_ts_ns % 86400000000000) + 86400000000000) % 86400000000000) // 86400000000000 AS INTEGER) AS ts_date
           FROM futures_trades)
SELECT event_date, ts_date, count(*) AS rows, CAST(ts_date - event_date AS INTEGER) AS days_off
FROM r WHERE ts_date <> event_date GROUP BY event_date, ts_date
"""


def side_value_audit(trades: DataFrame) -> DataFrame:
    """Rows per day and raw side value; only exactly 'buy' or 'sell' is valid."""
    out = trades.groupBy("event_date", "side").agg(F.count(F.lit(1)).alias("rows"))
    return out.withColumn("valid", F.coalesce(F.col("side").isin("buy", "sell"), F.lit(False)))


SIDE_VALUE_AUDIT_SQL = """
SELECT event_date, side, count(*) AS rows, coalesce(side IN ('buy', 'sell'), false) AS valid
FROM futures_trades GROUP BY event_date, side
"""


def canonical_symbol(col) -> F.Column:
    """A symbol without surrounding white space, with ASCII letters upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(c, r"^\s+|\s+$", ""), _LOWER, _UPPER)


def canonical_side(col) -> F.Column:
    """A side without surrounding white space, with ASCII letters lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(c, r"^\s+|\s+$", ""), _UPPER, _LOWER)


def symbol_spelling_audit(trades: DataFrame) -> DataFrame:
    """Symbols stored in several spellings differing only in case or surrounding spaces."""
    spellings = trades.where(F.col("symbol").isNotNull()) \
        .groupBy(canonical_symbol("symbol").alias("canonical"), F.col("symbol").alias("spelling")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    kinds = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return spellings.withColumn("_k", kinds).where(F.col("_k") >= F.lit(2)).drop("_k")


SYMBOL_SPELLING_AUDIT_SQL = """
WITH s AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS canonical, symbol AS spelling, count(*) AS rows
           FROM futures_trades WHERE symbol IS NOT NULL GROUP BY 1, 2)
SELECT canonical, spelling, rows FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) >= 2)
"""


def canonical_symbol_vwap(trades: DataFrame) -> DataFrame:
    """VWAP and volume of each stored spelling of a symbol, next to those of all its spellings.

    Spellings that differ in case or surrounding white space are one symbol; a
    null symbol is a spelling of its own. Trades are summed by spelling first,
    so the second step works on one row per spelling.
    """
    def vwap(notional: str, quantity: str) -> Column:
        return F.when(F.col(quantity) > 0, F.col(notional) / F.col(quantity))

    sums = trades.groupBy(F.col("symbol").alias("spelling")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("pv"), F.sum("quantity").alias("qty")) \
        .withColumn("canonical", canonical_symbol("spelling"))
    together = Window.partitionBy("canonical")
    sums = sums.withColumns({"canonical_pv": F.sum("pv").over(together), "canonical_qty": F.sum("qty").over(together)})
    return sums.select("canonical", "spelling", vwap("pv", "qty").alias("vwap"), "qty",
                       vwap("canonical_pv", "canonical_qty").alias("canonical_vwap"), "canonical_qty")


CANONICAL_SYMBOL_VWAP_SQL = """
WITH t AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS canonical, symbol AS spelling, price * quantity AS pv, quantity
           FROM futures_trades),
     s AS (SELECT canonical, spelling, sum(pv) AS pv, sum(quantity) AS qty FROM t GROUP BY ALL),
     c AS (SELECT canonical, sum(pv) AS pv, sum(quantity) AS qty FROM t GROUP BY ALL)
SELECT s.canonical, s.spelling, CASE WHEN s.qty > 0 THEN s.pv / s.qty END AS vwap, s.qty,
       CASE WHEN c.qty > 0 THEN c.pv / c.qty END AS canonical_vwap, c.qty AS canonical_qty
FROM s JOIN c ON s.canonical IS NOT DISTINCT FROM c.canonical
"""


def trade_date_gaps(trades: DataFrame) -> DataFrame:
    """Calendar days missing strictly inside each symbol's first and last load day."""
    days = trades.where(F.col("symbol").isNotNull()).select("symbol", "event_date").distinct()
    span = days.groupBy("symbol").agg(F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi")) \
        .where(F.datediff("_hi", "_lo") >= F.lit(2))
    inside = span.select("symbol", F.explode(F.sequence(
        F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("missing_date"))
    return inside.join(days.withColumnRenamed("event_date", "missing_date"),
                       ["symbol", "missing_date"], "left_anti")


TRADE_DATE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT symbol, event_date FROM futures_trades WHERE symbol IS NOT NULL),
     s AS (SELECT symbol, min(event_date) AS lo, max(event_date) AS hi FROM d GROUP BY symbol),
     c AS (SELECT symbol, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
           FROM s WHERE hi - lo >= 2)
SELECT symbol, missing_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = c.symbol AND d.event_date = c.missing_date)
"""


def feed_latency_stats(trades: DataFrame) -> DataFrame:
    """Receive latency (local minus exchange time, ms) per venue and day.

    Exact repeats count once. Rows equal in (event_date, exchange, id) are
    copies of one trade, so de-duplicating the five columns used here gives
    the same rows as de-duplicating whole rows, with half the shuffle. The
    interpolated median and 99th percentile come from the bracketed selection
    in ``exact_percentiles``, with the other statistics in its first pass, so
    a venue holding most trades is never sorted in a single task.
    """
    rows = trades.where(F.col("local_ts_ns").isNotNull() & F.col("exchange_ts_ns").isNotNull()) \
        .select("exchange", "event_date", "id", "local_ts_ns", "exchange_ts_ns").distinct() \
        .select("exchange", "event_date",
                ((F.col("local_ts_ns") - F.col("exchange_ts_ns")) / F.lit(1_000_000.0)).alias("latency_ms"))
    out = exact_percentiles(rows, ["exchange", "event_date"], "latency_ms", [0.5, 0.99], ["p50_ms", "p99_ms"],
                            extra_aggs=[F.min("latency_ms").alias("min_ms"), F.max("latency_ms").alias("max_ms"),
                                        F.count(F.when(F.col("latency_ms") < F.lit(0), F.lit(1))).alias("negative")], store=True)
    return out.select("exchange", "event_date", "n", "p50_ms", "p99_ms", "min_ms", "max_ms", "negative")


FEED_LATENCY_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM futures_trades),
     r AS (SELECT exchange, event_date, (local_ts_ns - exchange_ts_ns) / 1000000.0 AS l FROM d
           WHERE local_ts_ns IS NOT NULL AND exchange_ts_ns IS NOT NULL)
SELECT exchange, event_date, count(*) AS n, quantile_cont(l, 0.5) AS p50_ms, quantile_cont(l, 0.99) AS p99_ms,
       min(l) AS min_ms, max(l) AS max_ms, count(CASE WHEN l < 0 THEN 1 END) AS negative
FROM r GROUP BY exchange, event_date
"""


def large_trades(trades: DataFrame, min_notional: float) -> DataFrame:
    """Distinct trades whose notional (price x quantity) reaches ``min_notional``."""
    if not min_notional > 0:
        raise ValueError("min_notional must be positive")
    n = F.col("price") * F.col("quantity")
    return trades.where(n >= F.lit(float(min_notional))).select(*TRADE_COLUMNS).distinct() \
        .withColumn("notional", F.col("price") * F.col("quantity"))


LARGE_TRADES_SQL = """
SELECT DISTINCT *, price * quantity AS notional FROM futures_trades WHERE price * quantity >= 1000000
"""


def feed_table_reconciliation(feed: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades and quantity per symbol and day in a message feed and in the trade table.

    ``feed`` holds landed trades with ``day``. Stored trades count once each, on
    their load day, if they have a symbol, a price and a quantity. Symbols are
    compared without surrounding white space and case. A side without trades has
    0; both are added up before they meet, so no join is needed.
    """
    def usable(column: str) -> Column:
        return F.col(column).isNotNull() & ~F.isnan(column)

    stored = trades.where(F.col("symbol").isNotNull() & usable("price") & usable("quantity")) \
        .select("event_date", "exchange", "id", "symbol", "quantity").distinct()
    none, no_quantity = F.lit(0).cast("long"), F.lit(0.0)
    one, quantity = F.lit(1).cast("long"), F.col("quantity")
    sides = [(feed, "day", (one, none, quantity, no_quantity)), (stored, "event_date", (none, one, no_quantity, quantity))]
    names = ["feed_trades", "table_trades", "feed_qty", "table_qty"]
    rows = [side.select(canonical_symbol("symbol").alias("symbol"), F.col(day).alias("day"), *[v.alias(n) for v, n in zip(values, names)])
            for side, day, values in sides]
    return rows[0].unionByName(rows[1]).groupBy("symbol", "day").agg(*[F.sum(n).alias(n) for n in names])


# ``feed`` holds the landed trades of all topics.
FEED_TABLE_RECONCILIATION_SQL = """
WITH f AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, day, count(*) AS n, sum(quantity) AS q
           FROM feed WHERE topic = 'mkt.trades.v2' GROUP BY 1, 2),
     t AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, event_date AS day, count(*) AS n, sum(quantity) AS q
           FROM (SELECT DISTINCT * FROM futures_trades) WHERE symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
                 AND quantity IS NOT NULL AND NOT isnan(quantity) GROUP BY 1, 2)
SELECT symbol, day, coalesce(f.n, 0) AS feed_trades, coalesce(t.n, 0) AS table_trades,
       coalesce(f.q, 0) AS feed_qty, coalesce(t.q, 0) AS table_qty
FROM f FULL JOIN t USING (symbol, day)
"""
