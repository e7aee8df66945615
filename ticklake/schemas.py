"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# The trade table: ten columns, partitioned by the load day event_date.
TRADE_COLUMNS = ["symbol", "id", "exchange", "exchange_ts_ns", "local_ts_ns",
                 "price", "quantity", "side", "event_date", "etl_time"]

TRADE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("exchange_ts_ns", T.LongType()),
    T.StructField("local_ts_ns", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("etl_time", T.TimestampType()),
])

# Types of the eight fields a trade CSV carries, by field name.
CSV_FIELD_TYPES = {
    "exchange": "string",
    "symbol": "string",
    "exchange_ts_ns": "bigint",
    "local_ts_ns": "bigint",
    "id": "bigint",
    "side": "string",
    "price": "double",
    "quantity": "double",
}

# Records of a message topic, with the column names of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TABLES = ["futures_trades", "trade_csv_lines", "load_requests", "load_attempts",
          "market_messages", "query_runs", "backfill_batches", "backfill_plans"]
