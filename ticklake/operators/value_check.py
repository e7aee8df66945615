"""Check the values of CSV lines against the trade table before they are loaded.

Columns given in the wrong order often parse without an error: a price is a
valid quantity, and a side a valid symbol. Counts of known values show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ticklake.operators.csv_ingest import PARSED_CSV_LINES_SQL, parse_lines, request_lines


def load_value_check(lines: DataFrame, requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Per request without bad lines: its lines, and how many of them have values that fit the trade table.

    Venue and symbol fit if the table holds them exactly so, the side if it is
    ``buy`` or ``sell``, the price if it lies within the symbol's stored prices,
    and the exchange time if it lies within the table's. Null never fits.
    """
    number = F.when(~F.isnan("price"), F.col("price"))
    symbols = trades.where("symbol IS NOT NULL").groupBy("symbol").agg(
        F.min(number).alias("_low"), F.max(number).alias("_high"), F.lit(True).alias("_symbol"))
    exchanges = trades.where("exchange IS NOT NULL").select("exchange").distinct().withColumn("_exchange", F.lit(True))
    first, last = (trades.select(f("exchange_ts_ns")).scalar() for f in (F.min, F.max))

    def fits(condition: Column) -> Column:
        return F.count(F.when(condition, F.lit(1)))

    checked = parse_lines(request_lines(lines, requests)).join(symbols, "symbol", "left").join(exchanges, "exchange", "left")
    counts = checked.groupBy("request_id").agg(
        F.count("reason").alias("_bad"), F.count(F.lit(1)).alias("rows"),
        fits(F.col("_exchange")).alias("known_exchange"), fits(F.col("_symbol")).alias("known_symbol"),
        fits(F.col("side").isin("buy", "sell")).alias("known_side"),
        fits(F.col("price").between(F.col("_low"), F.col("_high"))).alias("price_in_range"),
        fits(F.col("exchange_ts_ns").between(first, last)).alias("ts_in_range"))
    return requests.select("request_id").join(counts, "request_id", "left").na.fill(0).where("_bad = 0").drop("_bad")


LOAD_VALUE_CHECK_SQL = PARSED_CSV_LINES_SQL + """,
s AS (SELECT symbol, min(price) FILTER (NOT isnan(price)) AS low, max(price) FILTER (NOT isnan(price)) AS high
      FROM futures_trades WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT r.request_id, count(c.line_no) AS rows,
       count(*) FILTER (c.exchange_raw IN (SELECT exchange FROM futures_trades WHERE exchange <> '')) AS known_exchange,
       count(*) FILTER (c.symbol_raw <> '' AND s.symbol IS NOT NULL) AS known_symbol,
       count(*) FILTER (c.side_raw IN ('buy', 'sell')) AS known_side,
       count(*) FILTER (c.symbol_raw <> '' AND c.price BETWEEN s.low AND s.high) AS price_in_range,
       count(*) FILTER (c.exchange_ts_ns BETWEEN (SELECT min(exchange_ts_ns) FROM futures_trades)
                                             AND (SELECT max(exchange_ts_ns) FROM futures_trades)) AS ts_in_range
FROM load_requests r LEFT JOIN checked c USING (request_id) LEFT JOIN s ON s.symbol = c.symbol_raw
GROUP BY r.request_id HAVING count(c.reason) = 0
"""
